"""From raw documents to training shards: language, near duplicates, benchmark leaks, source mix, shards.

Each stage takes the documents that its predecessor kept and returns the same columns; the last one adds
the shard and the place in it. A doc_id is expected to be unique; a decision on it holds for all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlens.llm import decontamination, language, mixing, near_duplicates, queries, resharding
from pathlens.llm.storage import broadcast_if_small, shared_folder, stored

LEAST_LANGUAGE_SCORE = 0.35


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(broadcast_if_small(ids.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without letters and those in which no language stands out. Without labels all texts stay."""
    model = language.train_language_model(docs)
    if model is None:
        return docs
    found = language.identify_language(docs, model)
    return _without(docs, found.where((F.col("lang_pred") == "und") | (F.col("score") < LEAST_LANGUAGE_SCORE)))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near duplicates, and one row per doc_id."""
    found = stored(near_duplicates.near_duplicates(docs))
    rest = _without(docs, found.where("doc_id != component_id"))
    repeated = found.groupBy("doc_id").count().where("count > 1").limit(1).count()
    return rest.dropDuplicates(["doc_id"]) if repeated else rest


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return _without(docs, decontamination.contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that text forms, languages and sources get their shares of the tokens."""
    return mixing.take_copies(docs, mixing.mix_sources(docs, queries.mixture_levels(), queries.FORM_WEIGHTS))


def write_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deals the documents into shards of equal size and returns them from there, with shard and slot."""
    return resharding.rewrite_shards(docs, resharding.plan_shards(docs, F.col("_metadata.file_path"), [1.0] * queries.SHARDS))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixture", mix_to_weights),
    ("shards", write_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; each result is stored in the shared folder before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        folder = shared_folder(spark)
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs

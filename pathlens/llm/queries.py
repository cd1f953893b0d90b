"""The corpus operators over a folder with `documents`, `benchmark` and `pages`, with production settings.

Each query reads its whole table and returns one flat row per result, so that results can be compared
by value; texts, spans and files stay with the operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlens.llm import (class_ngrams, decontamination, fingerprints, language, mixing, near_duplicates, personal_data, repeated_bytes,
                          resharding, site_lines, url_filter)

SHARDS = 8
#: Sites whose pages are always or never taken, whatever their addresses say.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
FORM_WEIGHTS = {("long",): 0.3, ("article",): 0.5, ("note",): 0.2}


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def mixture_levels() -> dict[str, Column]:
    """The tree of the training mix: the text's form by its length, its language and its source."""
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    return {"form": F.when(size > 12_000, "long").when(size > 1_200, "article").otherwise("note"), "lang": F.col("lang"), "source": F.col("source")}


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is taken into a mix with fixed weights of text forms and tempered ones below."""
    return mixing.mix_sources(_documents(spark, folder), mixture_levels(), FORM_WEIGHTS)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The files of `documents` dealt anew into eight shards of equal bytes, read back from the written shards."""
    docs = _documents(spark, folder)
    plan = resharding.plan_shards(docs, F.col("_metadata.file_path"), [1.0] * SHARDS)
    rows = resharding.rewrite_shards(docs, plan)
    return rows.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                       F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
                       F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it."""
    return decontamination.contaminated(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all texts under class bigrams learned from six sevenths of them."""
    docs, part = _documents(spark, folder), language.fold(7)
    model = class_ngrams.train_class_model(docs.where(part != 2))
    return class_ngrams.score_texts(docs, model).select(
        "doc_id", (part == 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text, learned from the labels of three quarters of them."""
    docs, part = _documents(spark, folder), language.fold(4)
    model = language.train_language_model(docs.where(part != 2))
    return language.identify_language(docs, model).select("doc_id", (part == 2).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The text of all web pages without their sites' boilerplate lines."""
    return site_lines.drop_site_lines(spark.read.parquet(f"{folder}/pages.parquet"))


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each text without the 400-byte strings that occur more than once."""
    return repeated_bytes.remove_repeated(_documents(spark, folder)).drop("kept")


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every text: counts and places of the fixed patterns, and all spans found."""
    found = personal_data.personal_data(_documents(spark, folder))
    strict = F.filter("spans", lambda x: x["strict"])
    count = lambda kind: F.size(F.filter(strict, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(personal_data.listed(strict), 256).alias("base_sha256"),
                        personal_data.listed(F.col("spans")).alias("spans"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every text and of its edited form, and how alike they are."""
    found = fingerprints.edit_likeness(_documents(spark, folder))
    return found.select("doc_id", "n_chars", "edited_sha256", fingerprints.as_text(F.col("marks")).alias("fingerprint"),
                        fingerprints.as_text(F.col("edited_marks")).alias("edited_fingerprint"), "near_edited", "near_next")


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents connected by 85 percent of common four-word shingles."""
    return near_duplicates.near_duplicates(_documents(spark, folder), size=4, alike=85)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which web pages to take, by their addresses alone."""
    found = url_filter.judge_urls(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url"), SITE_RULES)
    return found.select("page_id", "judged.*")

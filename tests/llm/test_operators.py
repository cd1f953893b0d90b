"""Every corpus operator on small texts made up for the tests, against direct computations."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pathlens.llm import class_ngrams, decontamination, fingerprints, language, mixing, near_duplicates, personal_data, repeated_bytes, resharding, site_lines
from pathlens.llm.components import components
from pathlens.llm.running import TOP, running_total
from pathlens.llm import words as hashing
from pathlens.llm.suffix_order import suffix_array

SCHEMA = "doc_id long, text string, shard string, slot string, id string"
ODD = [None, "", " \n\t", "one", "one", "a a a a a a a a", "é😀 ß", "x" * 5000]


def table(spark, texts):
    """Documents with columns whose names clash with those that the operators use."""
    return spark.createDataFrame([(i, x, "s", None, "k") for i, x in enumerate(texts)], SCHEMA)


def prose(seed, n, letters="abcdefgh"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(n))


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_suffix_array_orders_suffixes():
    rng = random.Random(1)
    for _ in range(500):
        s = [rng.randint(0, rng.choice([0, 1, 5])) for _ in range(rng.randint(0, 30))]
        assert suffix_array(np.array(s, int)).tolist() == sorted(range(len(s)), key=lambda i: s[i:])


def test_components_follow_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 101), (101, 100)], "a long, b long")
    assert dict(map(tuple, components(links).collect())) == {i: 0 for i in range(41)} | {100: 100, 101: 100}
    assert components(links.limit(0)).count() == 0


def test_running_total_spreads_a_group(spark):
    rows = spark.range(500).select(F.lit("g").alias("g"), (F.col("id") * (TOP // 500)).alias("place"), F.col("id").alias("v"))
    found = {r["v"]: r["before"] for r in running_total(rows, "g", "place", "v", rows_at_once=50).collect()}
    assert found == {i: i * (i - 1) // 2 for i in range(500)}


def assert_near_duplicates(spark, texts, size, alike):
    """Holds the components against links found by comparing all pairs."""
    sets = []
    for text in texts:
        w = words(text)
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= alike * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicates(table(spark, texts), size, alike).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("size, alike", [(4, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, size, alike):
    texts = list(ODD)
    for k in range(12):
        base = prose(k, 60 + 10 * k).split()
        for edits in range(5):
            copy = list(base)
            for i in range(edits):
                copy[(7 * i + k) % len(copy)] = f"new{i}{edits}"
            texts.append(" ".join(copy))
    assert_near_duplicates(spark, texts, size, alike)


@pytest.mark.parametrize("size, alike, shingles", [(4, 85, [61, 115, 127, 243, 253, 498, 1020]), (5, 80, [15, 31, 60, 124, 250, 319, 509])])
def test_near_duplicates_where_the_number_of_blocks_doubles(spark, size, alike, shingles):
    texts = []
    for n in shingles:
        text = prose(n, n + size - 1, "abcdefghijklmnop").split()
        texts += [" ".join(x) for x in (text, text + prose(n + 1, 7).split(), text[:-n // 20])]
    assert_near_duplicates(spark, texts, size, alike)


def test_linked_sets_list_a_common_block_at_the_least_similarity():
    for alike in (60, 80, 85):
        for n in range(20, 1500, 37):
            found = np.random.default_rng(n).integers(0, 1 << 63, n).astype(np.uint64)
            part = found[:-(-n * alike // 100)]
            assert set(near_duplicates.block_keys(np.sort(found), alike)) & set(near_duplicates.block_keys(np.sort(part), alike))


def test_crowds_of_small_or_partly_common_texts_list_nothing_in_common(spark):
    one_word = table(spark, [f"w{k}" for k in range(20_000)])
    assert near_duplicates.near_duplicates(one_word).where("doc_id != component_id").count() == 0
    shared = prose(1, 120, "ijklmnop")
    texts = [f"{prose(2 * k, 150)} {shared} {prose(2 * k + 1, 150)}" for k in range(100)]
    marks = near_duplicates.common_shingles(table(spark, texts).select("text"), 5)
    sets = [near_duplicates.shingle_set(hashing.words(data, np.array([0, len(data)]))[0], 5) for data in (np.frombuffer(x.encode(), np.uint8) for x in texts)]
    listed = lambda marks: Counter(int(key) for found in sets for key in near_duplicates.block_keys(found, 80, marks))
    # A few texts may run into the passage with the same word.
    assert max(listed(marks).values()) < 10 < max(listed(None).values())
    assert_near_duplicates(spark, [*texts, texts[0] + " more", shared, shared + " more"], 5, 80)


def test_long_texts_below_the_threshold_do_not_become_pairs(spark, monkeypatch):
    base, texts = prose(5, 3000, "abcdefghijklmnop").split(), []
    for k in range(24):
        text = list(base)
        for place in random.Random(k).sample(range(len(text)), 55):
            text[place] = f"new{k}x{place}"
        texts.append(" ".join(text))
    texts.append(texts[-1] + " more")
    compared, linked = [], near_duplicates._linked
    monkeypatch.setattr(near_duplicates, "_linked", lambda pairs, *args: compared.append(pairs.count()) or linked(pairs, *args))
    found = near_duplicates.near_duplicates(table(spark, texts)).where("doc_id != component_id").collect()
    assert [(r["doc_id"], r["component_id"]) for r in found] == [(24, 23)]
    # First each text with its groups' pivots, then the others: only the two that link are near enough.
    assert compared[1] <= 1


def test_keys_of_the_same_documents_are_one_group(spark):
    listed = spark.createDataFrame([(k, d) for k in range(50) for d in (3, 8, 9)] + [(50, 3), (50, 9), (51, 4)], "key long, doc_id long")
    found = near_duplicates._groups(listed).groupBy("key", "pivot").agg(F.sort_array(F.collect_list("doc_id")).alias("ids")).collect()
    assert sorted((r["pivot"], r["ids"]) for r in found) == [(3, [3, 8, 9]), (3, [3, 9])]


@pytest.mark.parametrize("crowd", [50_000, 0])
def test_repeated_bytes_match_every_window(spark, crowd):
    shared, n = prose(50, 200), 300
    texts = [*ODD, prose(51, 150) + shared, shared[100:900] + prose(52, 150), prose(53, 90) + shared[300:599], prose(54, 100) + shared[50:450] + "é" + shared[50:450]]
    data = [(x or "").encode() for x in texts]
    seen = Counter(x[i:i + n] for x in data for i in range(len(x) - n + 1))
    want = {}
    for k, x in enumerate(data):
        gone = {i + j for i in range(len(x) - n + 1) if seen[x[i:i + n]] > 1 for j in range(n)}
        kept = bytes(b for i, b in enumerate(x) if i not in gone)
        want[k] = len(x), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest()
    found = repeated_bytes.remove_repeated(table(spark, texts), n, crowd).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in found} == want


def test_reordered_benchmark_passages_are_found(spark):
    item = prose(60, 30).split()
    moved = " ".join(item[20:] + ["between"] + item[:10] + ["these"] + item[10:20])
    texts = [*ODD, prose(61, 80) + " " + moved + " " + prose(62, 50), prose(63, 300), " ".join(item[:12]) + " " + prose(64, 40)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "one"), (1, " ".join(item))], "item_id long, text string")
    found = decontamination.contaminated(table(spark, texts), benchmark).collect()
    assert [(r["doc_id"], r["item_id"], r["n_covered"]) for r in found] == [(len(ODD), 1, 30)]
    assert decontamination.contaminated(table(spark, texts), benchmark.limit(0)).count() == 0


def test_class_bigrams_beat_unigrams_on_unseen_texts(spark):
    docs = table(spark, ODD + [prose(k, 80, "abcd" if k % 2 else "wxyz") for k in range(200)])
    training = docs.where("doc_id % 5 != 0")
    model = class_ngrams.train_class_model(training, classes=6)
    counts = Counter(w for r in training.collect() for w in [*words(r["text"]), None])
    assert (model.total, model.distinct) == (sum(counts.values()), len(counts))
    assert np.allclose((10 ** model.moves).sum(1), 1)
    rows = class_ngrams.score_texts(docs, model).collect()
    texts = {r["doc_id"]: [*words(r["text"]), None] for r in docs.collect()}
    for r in rows:
        own = texts[r["doc_id"]]
        base = sum(np.log10((counts[w] + 1) / (model.total + model.distinct + 1)) for w in own)
        assert (r["n_tokens"], r["n_known"]) == (len(own), sum(w in counts for w in own)) and abs(r["base_score"] - base) < 1e-6
    unseen = [r for r in rows if r["doc_id"] % 5 == 0]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)


def test_class_bigrams_do_not_depend_on_the_words_held_in_memory(spark, monkeypatch):
    docs = table(spark, ODD + [prose(k, 60, "abc" if k % 2 else "xyz") for k in range(60)])
    found = []
    for summed_up, looked_up in ((1 << 15, 1 << 19), (40, 200), (0, 0)):
        monkeypatch.setattr(class_ngrams, "SUMMED_UP", summed_up)
        monkeypatch.setattr(class_ngrams, "LOOKED_UP", looked_up)
        model = class_ngrams.train_class_model(docs.where("doc_id % 5 != 0"), classes=5, sweeps=3)
        found.append([tuple(r) for r in class_ngrams.score_texts(docs, model).orderBy("doc_id").collect()])
    assert np.allclose(found[0], found[1]) and np.allclose(found[0], found[2])


def test_class_bigrams_leave_no_tables_of_single_sweeps(spark, monkeypatch):
    docs = table(spark, [prose(k, 60) for k in range(30)])
    monkeypatch.setattr(class_ngrams, "SUMMED_UP", 40)
    kept = []
    for sweeps in (1, 4):
        folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
        before = set(os.listdir(folder))
        class_ngrams.train_class_model(docs, classes=5, sweeps=sweeps)
        kept.append(len(set(os.listdir(folder)) - before))
    assert kept[0] == kept[1] <= 2


def test_languages_of_held_out_and_mixed_texts(spark):
    letters = {"one": "abcdefg", "two": "stuvwxy"}
    rows = [(k, prose(k, 60, letters[lang]), lang) for k, lang in enumerate(["one", "two"] * 60)] + [(500, None, "one"), (501, "12 34", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_language_model(docs.where(language.fold(4) != 2))
    found = {r["doc_id"]: r for r in language.identify_language(docs, model).collect()}
    assert all(found[k]["lang_pred"] == lang for k, text, lang in rows[:120])
    assert found[500]["lang_pred"] == found[501]["lang_pred"] == "und"
    mixed = spark.createDataFrame([(1, prose(900, 60, letters["one"]) + " " + prose(901, 30, letters["two"]))], "doc_id long, text string")
    (row,) = language.identify_language(mixed, model).collect()
    assert row["lang_pred"] == "one" and 0.6 < row["score"] < 0.75
    assert language.train_language_model(docs.limit(0)) is None


def test_labelling_takes_no_more_memory_for_more_texts():
    model = language.LanguageModel(list("abcde"), np.ones((language.BUCKETS, 5), np.float32), np.eye(5, dtype=np.float32))
    most = []
    for n in (3500, 7000):
        batch = pa.RecordBatch.from_pydict({"doc_id": list(range(n)), "text": ["a bc " * 100] * n, "has_letter": [True] * n})
        tracemalloc.start()
        assert sum(x.num_rows for x in language._labeller(model)(iter([batch]))) == n
        most.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert most[1] < 1.3 * most[0] and most[1] < 150 << 20


def test_site_lines_by_share_of_pages(spark):
    page = lambda k: f"<head><title>t</title></head><nav>Menu</nav><p>Own line {k}</p><p>{'Rare' if k == 3 else 'x' + str(k)}</p>"
    rows = [(k, "http://User@Site.example:80/a", page(k)) for k in range(10)] + [(20, None, None), (21, "http://other.example/", "<p>Menu")]
    found = {r["page_id"]: r for r in site_lines.drop_site_lines(spark.createDataFrame(rows, "page_id long, url string, html string"), 0.5).collect()}
    assert found[3]["text"] == "Own line 3\nRare" and found[3]["host"] == "site.example" and found[3]["n_dropped"] == 1
    assert found[21]["text"] == "Menu" and found[20]["text"] == "" and len(found) == 12


def test_site_lines_of_small_sites_are_on_all_pages(spark):
    rows = [(10 * n + k, f"http://site{n}.example/", f"<p>Menu<p>{'Most' if k else 'Own'}<p>Line {k}") for n in (2, 3, 4) for k in range(n)]
    found = {r["page_id"]: r["text"] for r in site_lines.drop_site_lines(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[21] == "Menu\nMost\nLine 1" and found[31] == found[41] == "Most\nLine 1"


def test_broken_pages_are_read_in_one_pass(spark):
    htmls = ["a<p>b" + "<!--" * 250_000, "<script>" * 100_000, "a" + "<p " * 300_000, "a" + " " * 500_000 + "b", "<head><title>t<body>c<!-- d --> e",
             "<p>x</p><style>y</style >z<head>w</head>v"]
    pages = spark.createDataFrame([(k, "http://a.example/", x) for k, x in enumerate(htmls)], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in site_lines.drop_site_lines(pages).collect()}
    assert found[0] == "a\nb" and found[1] == "" and len(found[2]) == 900_000 and len(found[3]) == 500_002
    assert found[4] == "c  e" and found[5] == "x\nz v"


def test_long_runs_of_personal_data(spark):
    texts = ["a@b" + ".c" * 50_000, "a [at] b" + " [dot] c" * 20_000, "1." * 50_000, "+1" + "-2" * 50_000, "4 " * 50_000]
    found = {r["doc_id"]: [tuple(x) for x in r["spans"] if x["strict"]] for r in personal_data.personal_data(table(spark, texts)).collect()}
    assert found[0] == [("email", 0, 100_003, True)] and not found[1] and not found[3] and not found[4]
    assert found[2][:2] == [("ip", 0, 7, True), ("ip", 8, 15, True)] and len(found[2]) == 12_500


def test_personal_data_in_made_up_texts(spark):
    texts = [*ODD, "a@b.com_x@y.org, x@local 1.2.3.4.5.6.7.8 300.1.1.1 é +1 (876) 555-7384 and 4111 1111 1111 1111.", "4111111111111111  4111111111111112"]
    found = {r["doc_id"]: [tuple(x) for x in r["spans"] if x["strict"]] for r in personal_data.personal_data(table(spark, texts)).collect()}
    own = texts[len(ODD)]
    assert [own[a:b] for _, a, b, _ in found[len(ODD)]] == ["a@b.com", "_x@y.org", "1.2.3.4", "5.6.7.8", "4111 1111 1111 1111", "+1 (876) 555-7384"]
    assert found[len(ODD) + 1] == [("card", 0, 16, True)] and not any(found[k] for k in range(len(ODD)))


def test_fingerprints_estimate_weighted_similarity(spark):
    texts = [*ODD, *(prose(k, 300) for k in range(70, 90))]
    found = {r["doc_id"]: r for r in fingerprints.edit_likeness(table(spark, texts)).collect()}
    bag = lambda x: Counter(zip(words(x), words(x)[1:]))
    errors = []
    for k, text in enumerate(texts):
        text, after = text or "", texts[(k + 1) % len(texts)] or ""
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        assert found[k]["n_chars"] == len(text) and found[k]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        if k >= len(ODD):
            a, b = bag(text), bag(edited)
            errors.append(found[k]["near_edited"] - sum((a & b).values()) / sum((a | b).values()))
    assert abs(np.mean(errors)) < 0.05 and found[3]["marks"] == found[4]["marks"] and found[3]["near_next"] == 1


def test_fingerprints_are_shuffled_once_to_meet_the_next_ones(spark):
    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = fingerprints.edit_likeness(table(spark, [prose(k, 50) for k in range(9)]))
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)
    assert plan.count("Exchange hashpartitioning") == 2


def test_shortages_go_to_siblings_first(spark):
    rows = [("r", "a", 10, 1.0), ("r", "b", 1000, 1.0), ("r", "c", 1000, 2.0)]
    nodes = spark.createDataFrame(rows, "above string, node string, capacity long, weight double").withColumn("budget", F.lit(310))
    assert {r["node"]: r["given"] for r in mixing.share_out(nodes, "above").collect()} == {"a": 10, "b": 100, "c": 200}


def test_mixture_meets_its_weights(spark):
    docs = table(spark, ODD + [prose(k, 40) for k in range(300)]).withColumn("side", F.when(F.col("doc_id") % 3 == 0, "small").otherwise("large"))
    taken = mixing.mix_sources(docs, {"side": F.col("side")}, {("small",): 0.5, ("large",): 0.5})
    tokens = {r["side"]: r["n"] for r in taken.groupBy("side").agg(F.sum(F.col("n_tokens") * F.col("copies")).alias("n")).collect()}
    assert abs(tokens["small"] - tokens["large"]) < 90
    mixed = mixing.take_copies(docs, taken)
    assert mixed.columns == docs.columns and mixed.count() == taken.agg(F.sum("copies")).first()[0]


def test_flow_and_shards(spark):
    assert resharding.cheapest_flow([10, 0, 5], [5, 5, 5], [[0, 1, 1], [1, 0, 1], [1, 1, 0]]) == [[5, 5, 0], [0, 0, 0], [0, 0, 5]]
    docs = table(spark, ODD[:-1] + [prose(k, 40) for k in range(300)])
    docs = docs.unionByName(docs.limit(1))
    plan = resharding.plan_shards(docs, F.col("doc_id") % 3, [1, 1, 2])
    rows = resharding.rewrite_shards(docs, plan).collect()
    sizes = Counter()
    for r in rows:
        sizes[r["shard"]] += len((r["text"] or "").encode()) + 1
    assert len(rows) == docs.count() and max(abs(sizes[0] - sizes[1]), abs(sizes[2] - 2 * sizes[0])) < 1000
    for k in range(3):
        assert sorted(r["slot"] for r in rows if r["shard"] == k) == list(range(sum(r["shard"] == k for r in rows)))
    # The third that is largest anyway keeps all it can: only what no longer fits has moved.
    moved = plan.groupBy("old_shard", "shard").agg(F.sum("size").alias("n")).collect()
    assert len(moved) <= 5


def test_contexts_are_compared_in_parts_of_a_steady_size(monkeypatch):
    sizes, whole = [], repeated_bytes.repeated_parts
    monkeypatch.setattr(repeated_bytes, "CONTEXTS_AT_ONCE", 1 << 18)
    monkeypatch.setattr(repeated_bytes, "repeated_parts", lambda grams, offsets, texts, length: sizes.append(sum(map(len, texts))) or whole(grams, offsets, texts, length))
    rng = random.Random(3)
    texts = [rng.randbytes(250) for _ in range(3000)]
    rows = pa.table({"gram": np.repeat(np.arange(3000), 2), "context": np.arange(6000), "offset": np.full(6000, 100), "bytes": [x for x in texts for _ in "ab"]})
    found = [x for batch in repeated_bytes._compare(240)(iter(rows.to_batches())) for x in batch["context"].to_pylist()]
    assert found == list(range(6000))
    assert sum(sizes) == 6000 * 250 and max(sizes) < 3 * (1 << 18)

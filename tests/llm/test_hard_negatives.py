"""Hard negatives against all scores computed at once."""

import random

import pytest
from pyspark.sql import functions as F

from pathlens.llm import hard_negatives

SCHEMA = "id long, label long, vector array<long>, positives string, part string, block string"


def expected(rows, anchor, share):
    rows = {i: (label, vector) for i, label, vector in sorted((r for r in rows if None not in r), reverse=True)}
    out = set()
    for a, (label, vector) in rows.items():
        if anchor(a):
            ranked = sorted((-sum(x * y for x, y in zip(vector, other)), i) for i, (_, other) in rows.items() if i != a)
            for p, i in [x for x in ranked if rows[x[1]][0] == label][:5]:
                fits = [(n, j) for n, j in ranked if rows[j][0] != label and share * -p <= 100 * -n <= 100 * -p]
                out |= {(a, i, k, j, -p, -n) for k, (n, j) in enumerate(fits[:5], 1)}
    return out


@pytest.mark.parametrize("anchors_at_once", [4096, 30])
def test_negatives_match_all_scores(spark, monkeypatch, anchors_at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", anchors_at_once)
    rng = random.Random(5)
    rows = [(i, rng.randrange(4), [rng.randint(-9, 20) for _ in range(19)]) for i in range(3000)]
    rows += [(3000 + i, i % 2, [3] * 19) for i in range(40)]
    rows += [(None, 1, [1]), (5000, None, [1]), (5001, 1, None), (5010, 9, [50] * 19), (5020, 1, []), (5030, 1, [7] * 25), rows[0], (50, 3, [1])]
    table = spark.createDataFrame([(*r, "p", "p", "b") for r in rows], SCHEMA)
    found = hard_negatives.hard_negatives(table, F.col("id") % 50 == 0).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected(rows, lambda i: i % 50 == 0, 80)
    assert hard_negatives.hard_negatives(table.limit(0), F.col("id") % 50 == 0).count() == 0


def test_quantised_vectors(spark):
    rows = [([0.5, -0.001],), ([],), (None,), ([1.0, None],), ([float("nan")],), ([float("-inf"), 1.0],)]
    found = spark.createDataFrame(rows, "v array<float>").select(hard_negatives.quantised(F.col("v")).alias("q")).collect()
    assert [r["q"] for r in found] == [[128, -1], [], None, None, None, None]

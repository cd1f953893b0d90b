"""Which sides of a join are broadcast."""

import pytest

from pathlens.llm.storage import broadcast_if_small


@pytest.mark.parametrize("limits, small", [({}, True), ({"rows": 2}, False), ({"size": 200}, False)])
def test_sides_are_broadcast_within_both_limits(spark, capsys, limits, small):
    side = spark.createDataFrame([(1, "x" * 90), (2, None), (3, "y" * 90)], "id long, text string")
    broadcast_if_small(side, **limits).explain("extended")
    assert ("strategy=broadcast" in capsys.readouterr().out) == small


def test_an_empty_side_is_small(spark):
    assert broadcast_if_small(spark.createDataFrame([], "id long")).count() == 0

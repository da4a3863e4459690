"""The left join that spreads frequent keys gives the rows of a plain left join."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import rows_of, same_rows
from shelfline.operators.skew import left_join_spread


def test_rows_are_those_of_a_left_join(spark):
    left = spark.range(400).select(F.expr("CASE WHEN id < 250 THEN 1 WHEN id < 270 THEN NULL ELSE id % 50 END").alias("k"), "id")
    right = spark.createDataFrame([(1, 10, "a"), (1, 300, "b"), (2, 0, "c"), (None, 0, "d"), (99, 0, "e")], "k long, low long, v string")
    for condition in (None, F.col("id") >= F.col("low")):
        for share in (3, 1000):
            got = left_join_spread(left, right, "k", condition, share)
            on = left["k"] == right["k"]
            expected = left.join(right, on if condition is None else on & condition, "left").select(left["k"], "id", "low", "v")
            assert same_rows(rows_of(got), rows_of(expected))

"""Connected components of an undirected graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.tables import kept


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node to its smaller one; self-links dropped."""
    return (
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .filter("a != b")
        .distinct()
    )


def _hook_larger(links: DataFrame) -> DataFrame:
    """Every node passes its larger neighbours on to the smallest node it knows."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _hook_smaller(links: DataFrame) -> DataFrame:
    """Every node passes its smaller neighbours, and itself, on to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    passed = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return passed.unionByName(smallest.withColumnRenamed("low", "b"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node that is not itself the smallest of its component.

    ``links`` has two columns of one orderable type, read by position. Links
    are rewired towards smaller nodes in alternating steps until each
    component is a star around its smallest node, which takes a number of
    steps logarithmic in the component size. Links with a NULL end are
    ignored. Each step is stored, so the plan stays short, and nothing but a
    count and a checksum reaches the driver.
    """
    state = kept(_downward(links.toDF("a", "b").dropna()))
    seen = None
    while True:
        mark = state.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if mark == seen or mark[0] == 0:
            return state.toDF("node", "root")
        seen = mark
        state = kept(_downward(_hook_smaller(_downward(_hook_larger(state)))))

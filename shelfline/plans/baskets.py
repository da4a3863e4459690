"""Which products are bought together: association rules over all orders."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.session import stored
from shelfline.sources.tables import SourceTables

MIN_SUPPORT, MIN_CONFIDENCE = "0.0005", 0.1

# A rule needs more than one basket, however few there are.
FEWEST_BASKETS = 2


def baskets_of(orders: DataFrame) -> DataFrame:
    """``items``: the distinct products of each order that has any."""
    lines = orders.select("order_id", "product_id").dropna()
    return lines.groupBy("order_id").agg(F.collect_set("product_id").alias("items")).select("items")


def basket_rules(baskets: DataFrame, min_support: str = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``antecedent, consequent, baskets, confidence, lift`` of every rule.

    The frequent sets of products are grown from prefix trees. Products are dealt
    out in groups, and a group's tree holds of each basket only the products more
    frequent than its own. So even one that is in every basket costs no task more
    than a short path in its tree. A rule is a frequent set with one of its products
    as the consequent.
    """
    cached = baskets.persist()
    try:
        count = cached.count()
        fewest = max(FEWEST_BASKETS, math.ceil(Fraction(min_support) * count))
        # The share lies half a basket below the number, so that rounding cannot change it.
        share = min(1.0, (fewest - 0.5) / count) if count else 1.0
        partitions = int(cached.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        growth = FPGrowth(itemsCol="items", minSupport=share, minConfidence=1.0, numPartitions=partitions)
        found = growth.fit(cached).freqItemsets
        sets = stored(found.select(F.array_sort("items").alias("items"), "freq").filter(F.col("freq") >= fewest), "product-sets")
    finally:
        cached.unpersist()
    rules = sets.filter("size(items) > 1").select(
        F.explode("items").alias("consequent"), "items", F.col("freq").alias("baskets")
    ).withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    confidence = F.col("baskets") / F.col("with_antecedent")
    single = sets.filter("size(items) = 1").select(F.col("items")[0].alias("consequent"), F.col("freq").alias("with_consequent"))
    known = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("with_antecedent"))
    strong = rules.join(known, "antecedent").withColumn("confidence", confidence).filter(F.col("confidence") >= min_confidence)
    lift = F.col("confidence") / (F.col("with_consequent") / F.lit(count))
    return strong.join(single, "consequent").select("antecedent", "consequent", "baskets", "confidence", lift.alias("lift"))


def run_basket_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rules of all orders in ``source_dir``."""
    return basket_rules(baskets_of(SourceTables(spark, source_dir).retail("orders")))

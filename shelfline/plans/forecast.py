"""Daily demand for each product over the next four weeks.

A product's level is its recent daily demand, drawn towards that of similar
products: those which sold about as much over the whole history. How far it is drawn
follows from the demand itself. A product whose days vary much and differ little from its
group is taken mostly as its group, and one with a clear level of its own as
itself. A weekly profile is shared by each group as well, since single products have too
few sales per weekday. Everything is summed per product and day first, so a product
with a large share of all orders is no larger afterwards than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.columns import utc_date
from shelfline.plans.current import latest_order_lines
from shelfline.session import stored
from shelfline.sources.tables import SourceTables

FIRST_DAY = "2026-12-04"
DAYS = 28

# After so many days a day counts half as much for a product's level.
HALF_LIFE = 120


def daily_demand(orders: DataFrame, first_day: str = FIRST_DAY) -> DataFrame:
    """``product_id, day, units`` known before ``first_day``: units ordered before it, by rows loaded before it."""
    start = F.to_timestamp(F.lit(f"{first_day} 00:00:00+00:00"))
    known = orders.filter((F.col("order_ts") < start) & (F.col("loaded_at") < start))
    lines = latest_order_lines(known.select("order_id", "line_no", "loaded_at", "product_id", "quantity", "order_ts"))
    per_day = lines.filter("product_id IS NOT NULL").groupBy("product_id", utc_date("order_ts").alias("day"))
    return per_day.agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("units"))


def demand_forecast(demand: DataFrame, first_day: str = FIRST_DAY, days: int = DAYS) -> DataFrame:
    """``product_id, day, units`` for every product with demand on record and each of ``days`` days."""
    start = F.lit(first_day).cast("date")
    oldest = demand.agg(F.min("day")).first()[0]
    if oldest is None:
        return demand.limit(0)
    span = F.datediff(start, F.lit(oldest))
    half_lives = F.log(F.lit(0.5)) / HALF_LIFE
    # The weights of all days of the history, days without a sale included.
    total_weight = (1 - F.exp(half_lives * span)) / (1 - F.exp(half_lives))
    weight = F.exp(half_lives * (F.datediff(start, "day") - 1))
    products = demand.groupBy("product_id").agg(
        F.sum("units").alias("sold"),
        (F.sum(weight * F.col("units")) / total_weight).alias("level"),
        (F.sum(weight * F.col("units") ** 2) / total_weight).alias("square"),
    )
    # Similar products sold within the same factor of two.
    group = F.when(F.col("sold") > 0, F.floor(F.log2("sold"))).otherwise(-1).alias("group")
    products = products.select("*", group, (F.greatest(F.col("square") - F.col("level") ** 2, F.lit(0.0))).alias("noise"))
    effective_days = total_weight**2 * (1 - F.exp(2 * half_lives)) / (1 - F.exp(2 * half_lives * span))
    groups = products.groupBy("group").agg(
        F.avg("level").alias("usual"), F.coalesce(F.var_samp("level"), F.lit(0.0)).alias("spread"), F.avg("noise").alias("noise")
    )
    # The spread of the levels that chance alone would not explain.
    error = F.col("noise") / effective_days
    real = F.greatest(F.col("spread") - error, F.lit(0.0))
    own_share = F.coalesce(F.try_divide(real, real + error), F.lit(1.0))
    groups = groups.select("group", "usual", own_share.alias("own_share"))

    weekday = F.weekday("day")
    sold = demand.join(products.select("product_id", "group"), "product_id")
    week = sold.groupBy("group", weekday.alias("weekday")).agg(F.sum("units").alias("units"))
    calendar = demand.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(oldest), F.date_sub(start, 1))).alias("day")
    ).groupBy(weekday.alias("weekday")).agg(F.count("*").alias("days"))
    daily = week.join(calendar, "weekday").withColumn("rate", F.greatest(F.col("units") / F.col("days"), F.lit(0.0)))
    rates = daily.groupBy("group").agg(F.map_from_entries(F.collect_list(F.struct("weekday", "rate"))).alias("rates"))
    mean_rate = F.aggregate(F.map_values("rates"), F.lit(0.0), lambda total, rate: total + rate) / 7

    level = F.col("usual") + F.col("own_share") * (F.col("level") - F.col("usual"))
    ahead = F.explode(F.sequence(start, F.date_add(start, days - 1))).alias("day")
    rows = products.join(groups, "group").join(rates, "group").select("product_id", level.alias("level"), "rates", mean_rate.alias("mean"), ahead)
    profile = F.try_divide(F.coalesce(F.col("rates")[weekday], F.lit(0.0)), F.col("mean"))
    units = F.greatest(F.col("level") * F.coalesce(profile, F.lit(1.0)), F.lit(0.0))
    return rows.select("product_id", "day", (units + 0.0).alias("units"))


def run_product_demand_forecast(spark: SparkSession, source_dir: str, first_day: str = FIRST_DAY) -> DataFrame:
    """Four weeks of demand from ``first_day`` on; from the source tables in ``source_dir``."""
    demand = stored(daily_demand(SourceTables(spark, source_dir).retail("orders"), first_day), "daily-demand")
    return demand_forecast(demand, first_day)

"""How things were over time: client versions, stock-out episodes, films out at once, sales lost.

The gold tables show one state per run. These jobs read the versions and dated
records behind them and return periods, so questions about the past have an
answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.functions.columns import exact_total, iso_date, money_product, utc_date
from shelfline.operators.skew import left_join_spread
from shelfline.plans.current import latest_order_lines
from shelfline.sources.feed import feed_records, landed_replies
from shelfline.sources.tables import SourceTables


def client_history(clients: DataFrame) -> DataFrame:
    """Each client's name and area with the period in which they held.

    ``clients`` holds distinct versions. Successive versions with the same name
    and area form one period; ``valid_to`` is exclusive and NULL for the last.
    """
    by_client = Window.partitionBy("id").orderBy("updated_at")
    state = F.struct("fullname", "location_area_id")
    changed = ~state.eqNullSafe(F.lag(state).over(by_client))
    valid_to = F.lead("updated_at").over(by_client)
    starts = clients.withColumn("changed", changed).filter("changed")
    return starts.select(
        F.col("id").alias("client_id"),
        F.col("fullname").alias("client_name"),
        "location_area_id",
        F.col("updated_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def orders_with_client_history(orders: DataFrame, periods: DataFrame) -> DataFrame:
    """Each order line with the client's name and area at the time of the order.

    ``periods`` comes from :func:`client_history`. An order from before the first
    period of its client takes that one; lines without a known client have NULLs.
    """
    first = F.row_number().over(Window.partitionBy("client_id").orderBy("valid_from")) == 1
    since = F.when(~first, F.col("valid_from"))
    spans = periods.select("client_id", "client_name", "location_area_id", since.alias("since"), F.col("valid_to").alias("until"))
    holds = F.expr("(since IS NULL OR order_ts >= since) AND (until IS NULL OR order_ts < until)")
    return left_join_spread(orders, spans, "client_id", holds).select(*orders.columns, "client_name", "location_area_id")


def stockout_episodes(records: DataFrame, feed_days: DataFrame) -> DataFrame:
    """Longest runs of successive feed days on which a product was out at a store.

    ``feed_days`` has one ``run_date`` per day with records. Days without any
    neither end nor lengthen an episode; ``back_on`` is the next feed day.
    """
    # One row per calendar day of the feed, so a window over all of them is small.
    in_order = Window.orderBy("run_date")
    days = feed_days.select(
        "run_date", F.row_number().over(in_order).alias("number"), F.lead("run_date").over(in_order).alias("next_day")
    )
    out = records.select("product_id", "store_id", "run_date").dropna().distinct().join(days, "run_date")
    run = F.col("number") - F.row_number().over(Window.partitionBy("product_id", "store_id").orderBy("number"))
    return (
        out.withColumn("run", run)
        .groupBy("product_id", "store_id", "run")
        .agg(
            F.min("run_date").alias("first_day"),
            F.max("run_date").alias("last_day"),
            F.count("*").alias("feed_days"),
            F.max_by("next_day", "run_date").alias("back_on"),
        )
        .drop("run")
    )


def film_peak_demand(rentals: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per film: the copies owned, and the most of its rentals out at one time with the first such instant.

    Rentals are counted up and down at the instants at which they start and
    end. Each day is summed on its own and then added to the days before it, so
    not even a film with a large share of all rentals is one task's work.
    """
    copies = inventory.filter("film_id IS NOT NULL").groupBy("film_id").agg(F.count("*").alias("copies"))
    owned = inventory.filter("film_id IS NOT NULL").select("inventory_id", "film_id")
    out = rentals.filter("return_date IS NULL OR return_date > rental_date").join(owned, "inventory_id")
    steps = F.array(
        F.struct(F.col("rental_date").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("return_date").alias("at"), F.lit(-1).alias("step")),
    )
    instants = (
        out.select("film_id", F.inline(steps))
        .filter("at IS NOT NULL")
        .groupBy("film_id", utc_date("at").alias("day"), "at")
        .agg(F.sum("step").alias("step"))
    )
    earlier = Window.partitionBy("film_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = instants.groupBy("film_id", "day").agg(F.sum("step").alias("step"))
    before = days.select("film_id", "day", F.coalesce(F.sum("step").over(earlier), F.lit(0)).alias("before"))
    within = F.sum("step").over(Window.partitionBy("film_id", "day").orderBy("at"))
    counted = instants.withColumn("within", within).join(before, ["film_id", "day"])
    count = F.col("before") + F.col("within")
    peaks = counted.groupBy("film_id").agg(
        F.max(count).alias("peak_out"), F.max_by("at", F.struct(count, -F.unix_micros("at"))).alias("peak_at")
    )
    return copies.join(peaks, "film_id", "left").select(
        "film_id", "copies", F.coalesce("peak_out", F.lit(0)).alias("peak_out"), "peak_at"
    )


def lost_sales_estimate(versions: DataFrame, records: DataFrame) -> DataFrame:
    """Sales on stock-out days against what the other days of the period let expect, per product and store.

    ``versions`` holds the order lines with all their versions, of which the
    latest counts. The period runs from the first to the last order date of any
    version; a stock-out day is a valid date inside a feed record.
    """
    keys = ["product_id", "store_id"]
    day = utc_date("order_ts")
    dated = latest_order_lines(versions).withColumn("day", day)
    period = versions.agg(F.min(day).alias("first"), F.max(day).alias("last"))
    first, last = period.first() or (None, None)
    sold = dated.filter("quantity > 0 AND unit_price IS NOT NULL").dropna(subset=keys)
    daily = sold.groupBy(*keys, "day").agg(exact_total(money_product("quantity", "unit_price")).alias("sales"))
    out = records.select(*keys, iso_date("date").alias("day")).dropna().distinct()
    out = out.filter(F.col("day").between(F.lit(first), F.lit(last)))
    # Every day of the pairs that were ever out, with whether it was a stock-out day.
    both = out.withColumn("out", F.lit(1)).join(daily, [*keys, "day"], "full")
    sums = both.groupBy(*keys).agg(
        F.count("out").alias("stockout_days"),
        exact_total(F.when(F.col("out") == 1, F.col("sales"))).alias("actual_sales"),
        exact_total(F.when(F.col("out").isNull(), F.col("sales"))).alias("normal_sales"),
    )
    normal_days = F.datediff(F.lit(last), F.lit(first)) + 1 - F.col("stockout_days")
    per_day = F.try_divide(F.col("normal_sales").cast("double"), normal_days.cast("double"))
    expected = F.col("stockout_days") * per_day
    return sums.filter("stockout_days > 0").select(
        *keys,
        "stockout_days",
        expected.alias("expected_sales"),
        "actual_sales",
        (expected - F.col("actual_sales").cast("double")).alias("lost_sales"),
    )


# --- jobs over a folder of source tables ------------------------------------------


def run_client_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every client's names and areas over time; from the source tables in ``source_dir``."""
    src = SourceTables(spark, source_dir)
    return client_history(src.distinct_versions("clients", "fullname", "location_area_id"))


def run_orders_with_client_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with the client as of the order; from the source tables in ``source_dir``."""
    src = SourceTables(spark, source_dir)
    periods = client_history(src.distinct_versions("clients", "fullname", "location_area_id"))
    return orders_with_client_history(src.retail("orders").distinct(), periods)


def run_stockout_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each product ran out at a store, and when it was back; from the feed in ``source_dir``."""
    replies = SourceTables(spark, source_dir).replies()
    days = landed_replies(replies).select(F.col("request_date").cast("date").alias("run_date"))
    return stockout_episodes(feed_records(replies), days)


def run_film_peak_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films by copies owned and most rentals out at once; from the source tables in ``source_dir``."""
    src = SourceTables(spark, source_dir)
    return film_peak_demand(src.raw("rental"), src.raw("inventory"))


def run_lost_sales_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lost to stock-outs per product and store; from the source tables in ``source_dir``."""
    src = SourceTables(spark, source_dir)
    columns = ["product_id", "store_id", "quantity", "unit_price", "order_ts"]
    return lost_sales_estimate(src.distinct_versions("orders", *columns), feed_records(src.replies()))


# --- results stated in SQL ----------------------------------------------------------

CLIENT_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT id, updated_at, fullname, location_area_id FROM shoppers),
c AS (SELECT *, lag(updated_at) OVER w IS NULL OR fullname IS DISTINCT FROM lag(fullname) OVER w
             OR location_area_id IS DISTINCT FROM lag(location_area_id) OVER w AS changed
      FROM v WINDOW w AS (PARTITION BY id ORDER BY updated_at)),
p AS (SELECT *, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to FROM c WHERE changed)
SELECT id, fullname, location_area_id, updated_at, valid_to, valid_to IS NULL FROM p
"""

ORDERS_WITH_CLIENT_HISTORY_SQL = f"""
WITH p AS ({CLIENT_HISTORY_SQL}),
h AS (SELECT id, fullname, location_area_id, valid_to,
             CASE WHEN lag(updated_at) OVER (PARTITION BY id ORDER BY updated_at) IS NOT NULL THEN updated_at END AS since
      FROM p)
SELECT o.*, h.fullname, h.location_area_id FROM (SELECT DISTINCT * FROM shop_orders) o
LEFT JOIN h ON o.client_id = h.id AND (h.since IS NULL OR o.order_ts >= h.since)
                                  AND (h.valid_to IS NULL OR o.order_ts < h.valid_to)
"""

FILM_PEAK_DEMAND_SQL = """
WITH out AS (
    SELECT i.film_id, r.rental_date, r.return_date FROM rental r JOIN inventory i USING (inventory_id)
    WHERE i.film_id IS NOT NULL AND (r.return_date IS NULL OR r.return_date > r.rental_date)),
counted AS (
    SELECT a.film_id, a.rental_date AS instant, count(*) AS n
    FROM (SELECT DISTINCT film_id, rental_date FROM out) a JOIN out b
      ON a.film_id = b.film_id AND b.rental_date <= a.rental_date
         AND (b.return_date IS NULL OR b.return_date > a.rental_date)
    GROUP BY ALL),
peaks AS (SELECT film_id, max(n) AS n FROM counted GROUP BY film_id)
SELECT f.film_id, f.copies, coalesce(p.n, 0),
       (SELECT min(instant) FROM counted c WHERE c.film_id = f.film_id AND c.n = p.n)
FROM (SELECT film_id, count(*) AS copies FROM inventory WHERE film_id IS NOT NULL GROUP BY film_id) f
LEFT JOIN peaks p USING (film_id)
"""

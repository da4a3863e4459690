"""Film recommendations and demand forecasts: allowed errors on later rows, which must have no influence."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from conftest import duckdb_over
from shelfline.plans import forecast, recommendations

# Hits of a list that offers everyone the most-rented films still new to them, and of the films recommended.
HITS_SQL = """
WITH r AS (SELECT customer_id, film_id, min(rental_date) AS first FROM rental JOIN inventory USING (inventory_id)
           WHERE film_id IS NOT NULL GROUP BY ALL),
known AS (SELECT * FROM r WHERE first < '2026-12-01'),
later AS (SELECT * FROM r WHERE first >= '2026-12-01' AND customer_id IN (SELECT customer_id FROM known)
                            AND film_id IN (SELECT film_id FROM known)),
popular AS (SELECT film_id, count(*) AS n FROM rental JOIN inventory USING (inventory_id)
            WHERE film_id IS NOT NULL AND rental_date < '2026-12-01' GROUP BY film_id),
plain AS (SELECT customer_id, film_id,
                 row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, film_id) AS rank
          FROM (SELECT DISTINCT customer_id FROM known) c, popular p
          WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.customer_id = c.customer_id AND k.film_id = p.film_id))
SELECT (SELECT count(*) FROM later), (SELECT count(*) FROM plain JOIN later USING (customer_id, film_id) WHERE rank <= 10),
       (SELECT count(*) FROM offered JOIN later USING (customer_id, film_id)),
       (SELECT count(*) FROM offered JOIN known USING (customer_id, film_id)), (SELECT count(*) FROM plain WHERE rank <= 10)
"""

# Root mean square error of four weeks' demand: of the forecast, and of the mean daily demand so far.
ERRORS_SQL = """
WITH latest AS (SELECT * FROM shop_orders
                QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1),
known AS (SELECT * FROM shop_orders WHERE order_ts < '2026-12-04' AND loaded_at < '2026-12-04'
          QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) = 1),
truth AS (SELECT product_id, sum(quantity) AS units FROM latest
          WHERE order_ts >= '2026-12-04' AND order_ts < '2027-01-01' GROUP BY product_id),
mean AS (SELECT product_id, coalesce(sum(quantity), 0) * 28.0
                / (SELECT date_diff('day', min(order_ts)::DATE, DATE '2026-12-04') FROM known) AS units
         FROM known WHERE product_id IS NOT NULL GROUP BY product_id),
ahead AS (SELECT product_id, sum(units) AS units FROM forecast GROUP BY product_id)
SELECT count(*), (SELECT count(*) FROM mean), sqrt(avg((a.units - coalesce(t.units, 0)) ** 2)),
       sqrt(avg((m.units - coalesce(t.units, 0)) ** 2))
FROM ahead a JOIN mean m USING (product_id) LEFT JOIN truth t USING (product_id)
"""


def test_recommended_films_are_rented_later(spark, data_dir):
    offered = recommendations.run_film_recommendations(spark, f"{data_dir}/sf0.01").toPandas()
    con = duckdb_over(f"{data_dir}/sf0.01")
    con.register("offered", offered)
    later, plain_hits, hits, known, rows = con.execute(HITS_SQL).fetchall()[0]
    assert later >= 300 and hits >= 0.7 * plain_hits
    assert known == 0 and len(offered) == rows
    assert not offered.duplicated(["customer_id", "film_id"]).any() and set(offered["rank"]) == set(range(1, 11))


def test_films_follow_the_customers_own_taste(spark):
    """Two groups of customers, made up for the test, rent from two shelves; nobody is offered the other shelf first."""
    rnd = random.Random(1)
    rented = [(c, f + 100 * (c % 2), 1) for c in range(60) for f in rnd.sample(range(25), 12)]
    rented += [(1000, film, 1) for film in range(25)] + [(1000, film + 100, 1) for film in range(22)]
    films = recommendations.recommended_films(spark.createDataFrame(rented, "customer_id long, film_id long, times long"))
    got = {}
    for row in films.collect():
        got.setdefault(row.customer_id, []).append(row.film_id)
    own = sum((film >= 100) == bool(c % 2) for c, listed in got.items() if c < 60 for film in listed)
    assert own >= 0.95 * 600
    assert sorted(got[1000]) == [122, 123, 124]
    assert recommendations.recommended_films(films.limit(0).withColumn("times", F.lit(1))).count() == 0


def test_films_for_customers_with_long_ids(spark):
    """Ids beyond 32 bits, made up for the test, get the lists that short ones get: only films of their own shelf are left."""
    far = 7_000_000_000
    rented = [(far * (c + 1), far + f, 1) for c in range(20) for f in range(25) if (c + f) % 5]
    found = recommendations.recommended_films(spark.createDataFrame(rented, "customer_id long, film_id long, times long")).collect()
    expected = {(far * (c + 1), far + f) for c in range(20) for f in range(25) if not (c + f) % 5}
    assert len(found) == len(expected) and {(row.customer_id, row.film_id) for row in found} == expected


def test_forecast_keeps_its_error_bound(spark, data_dir):
    con = duckdb_over(f"{data_dir}/sf0.01")
    found = forecast.run_product_demand_forecast(spark, f"{data_dir}/sf0.01").toPandas()
    con.register("forecast", found)
    products, known, error, plain_error = con.execute(ERRORS_SQL).fetchall()[0]
    assert products == known == len(found) / 28 and error <= 1.1 * plain_error
    assert found["units"].notna().all() and (found["units"] >= 0).all()


def test_later_rows_do_not_change_results(spark, data_dir):
    orders = spark.read.parquet(f"{data_dir}/sf0.001/shop_orders.parquet")
    start = F.to_timestamp(F.lit("2026-12-04 00:00:00+00:00"))
    known = orders.filter((F.col("order_ts") < start) & (F.col("loaded_at") < start))
    results = []
    for rows in (orders, known, known.union(known)):
        ahead = forecast.demand_forecast(forecast.daily_demand(rows)).collect()
        results.append({(row.product_id, row.day): round(row.units, 9) for row in ahead})
    assert results[0] == results[1] == results[2] and results[0]
    assert forecast.demand_forecast(forecast.daily_demand(orders.limit(0))).count() == 0
    rentals, copies = (spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet") for name in ("rental", "inventory"))
    before = rentals.filter(F.col("rental_date") < F.to_timestamp(F.lit("2026-12-01 00:00:00+00:00")))
    whole, cut = (set(recommendations.rented_films(rows, copies).collect()) for rows in (rentals, before))
    assert whole == cut

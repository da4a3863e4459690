"""Ranking reports over the film-rental database.

The reports follow rentals and payments through copies (``inventory``) to
films, and from films to their cast (``film_actor``) or categories
(``film_category``). None of them deduplicates its inputs: a rental counts
once per cast row of its film, and a payment is credited in full to every
category row of its film.

Scale: ``rental`` and ``payment`` grow with the business while the catalogue
tables stay small. Every report therefore aggregates the large tables first
(per rental, then per copy, then per film) and only then walks the bridge
tables. The result is identical to aggregating the fully joined rows, because
each join only repeats a group's partial count or sum once per matching
bridge row. A hot copy or film is collapsed by map-side partial aggregation
before any shuffle, and the joins after it see at most one row per copy or
film.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.columns import full_name, utc_month
from shelfline.operators.bucketing import catalog_reader, co_locate
from shelfline.operators.ranking import ranked
from shelfline.sources.tables import SourceTables

REPORT_SIZE = 10


# --- building blocks -------------------------------------------------------


def rentals_per_film(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """``film_id, rentals``: joined rental-inventory rows per film."""
    per_copy = rental.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("rentals"))
    return (
        per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id")
        .agg(F.sum("rentals").alias("rentals"))
    )


def payments_per_film(
    payment: DataFrame, rental: DataFrame, inventory: DataFrame, keys: dict | None = None
) -> DataFrame:
    """``film_id, [keys], payments, revenue`` over payment-rental-inventory rows.

    ``payments`` counts non-NULL amounts and ``revenue`` is their exact decimal
    sum (NULL when every amount is NULL). ``keys`` maps extra grouping columns
    to expressions over ``payment``, such as the payment month.
    """
    keys = keys or {}
    extra = list(keys)
    per_rental = (
        payment.select("rental_id", "amount", *[expr.alias(name) for name, expr in keys.items()])
        .groupBy("rental_id", *extra)
        .agg(F.count("amount").alias("payments"), F.sum("amount").alias("revenue"))
    )
    per_copy = (
        per_rental.join(rental.select("rental_id", "inventory_id"), "rental_id")
        .groupBy("inventory_id", *extra)
        .agg(F.sum("payments").alias("payments"), F.sum("revenue").alias("revenue"))
    )
    return (
        per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id", *extra)
        .agg(F.sum("payments").alias("payments"), F.sum("revenue").alias("revenue"))
    )


def _actor_names(actor: DataFrame) -> DataFrame:
    return actor.select("actor_id", full_name("first_name", "last_name").alias("actor_name"))


def _per_category(per_film: DataFrame, film_category: DataFrame, categories: DataFrame, extra=()):
    return (
        per_film.join(film_category.select("film_id", "category_id"), "film_id")
        .join(categories.select("category_id", "name"), "category_id")
        .groupBy(F.col("name").alias("category_name"), *extra)
        .agg(F.sum("payments").cast("bigint").alias("payments"), F.sum("revenue").alias("revenue"))
    )


# --- reports ---------------------------------------------------------------


def films_per_category(film_category: DataFrame, categories: DataFrame) -> DataFrame:
    """``category_name, num_films``, largest first.

    Links whose category has no row form one NULL-named group; categories
    without films are absent; a repeated category row counts its films again.
    """
    joined = film_category.select("film_id", "category_id").join(
        categories.select("category_id", "name"), "category_id", "left"
    )
    counts = joined.groupBy(F.col("name").alias("category_name")).agg(
        F.count("film_id").alias("num_films")
    )
    return ranked(counts, "num_films", [F.asc_nulls_last("category_name")])


def top_actors(
    rental: DataFrame,
    inventory: DataFrame,
    film_actor: DataFrame,
    actor: DataFrame,
    k: int = REPORT_SIZE,
    by_id: bool = False,
) -> DataFrame:
    """The ``k`` actors whose films were rented most.

    By default actors are told apart by full name, so namesakes merge;
    ``by_id=True`` keeps every actor id apart.
    """
    per_actor = (
        rentals_per_film(rental, inventory)
        .join(film_actor.select("film_id", "actor_id"), "film_id")
        .groupBy("actor_id")
        .agg(F.sum("rentals").alias("rentals"))
        .join(_actor_names(actor), "actor_id")
    )
    if by_id:
        counts = per_actor.groupBy("actor_id", "actor_name").agg(
            F.sum("rentals").cast("bigint").alias("num_rentals")
        )
        return ranked(counts, "num_rentals", [F.asc("actor_id")], k)
    counts = per_actor.groupBy("actor_name").agg(F.sum("rentals").cast("bigint").alias("num_rentals"))
    return ranked(counts, "num_rentals", [F.asc_nulls_last("actor_name")], k)


def category_spend(
    payment: DataFrame,
    rental: DataFrame,
    inventory: DataFrame,
    film_category: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """``category_name, payments, revenue`` (exact decimal) for every category reached."""
    per_film = payments_per_film(payment, rental, inventory)
    return _per_category(per_film, film_category, categories)


def top_category_by_payment_count(payment, rental, inventory, film_category, categories) -> DataFrame:
    """The category with the most payments: it counts payments rather than adding their amounts."""
    spend = category_spend(payment, rental, inventory, film_category, categories)
    top = ranked(spend, "payments", [F.asc_nulls_last("category_name")], 1)
    return top.select("category_name", F.col("payments").alias("money_spent_on_category"))


def top_category_by_revenue(payment, rental, inventory, film_category, categories) -> DataFrame:
    """The category on which the most money was spent (exact sum, returned as a double)."""
    spend = category_spend(payment, rental, inventory, film_category, categories)
    top = ranked(spend, "revenue", [F.asc_nulls_last("category_name")], 1)
    return top.select(
        "category_name", F.col("revenue").cast("double").alias("money_spent_on_category")
    )


def revenue_per_category(payment, rental, inventory, film_category, categories) -> DataFrame:
    """Every category ranked by money spent, with its payment count."""
    spend = category_spend(payment, rental, inventory, film_category, categories)
    return ranked(spend, "revenue", [F.asc_nulls_last("category_name")]).select(
        "category_name", "payments", F.col("revenue").cast("double").alias("revenue")
    )


def monthly_category_revenue(payment, rental, inventory, film_category, categories) -> DataFrame:
    """Money spent and payments per category and UTC calendar month of payment."""
    per_film = payments_per_film(payment, rental, inventory, {"month": utc_month("payment_date")})
    spend = _per_category(per_film, film_category, categories, extra=("month",))
    return spend.select(
        "month", "category_name", "payments", F.col("revenue").cast("double").alias("revenue")
    ).orderBy("month", F.asc_nulls_last("category_name"))


def top_actors_by_revenue(
    payment, rental, inventory, film_actor, actor, k: int = REPORT_SIZE
) -> DataFrame:
    """The ``k`` actors, by id, whose films brought in the most money."""
    per_actor = (
        payments_per_film(payment, rental, inventory)
        .join(film_actor.select("film_id", "actor_id"), "film_id")
        .groupBy("actor_id")
        .agg(F.sum("revenue").alias("revenue"))
        .join(_actor_names(actor), "actor_id")
        .groupBy("actor_id", "actor_name")
        .agg(F.sum("revenue").alias("revenue"))
    )
    return ranked(per_actor, "revenue", [F.asc("actor_id")], k).select(
        "actor_id", "actor_name", F.col("revenue").cast("double").alias("revenue")
    )


# (link name, left table, left key, right table, right key) of every join the reports use.
RENTAL_LINKS = (
    ("payment_to_rental", "payment", "rental_id", "rental", "rental_id"),
    ("rental_to_inventory", "rental", "inventory_id", "inventory", "inventory_id"),
    ("inventory_to_film_category", "inventory", "film_id", "film_category", "film_id"),
    ("inventory_to_film_actor", "inventory", "film_id", "film_actor", "film_id"),
    ("film_actor_to_actor", "film_actor", "actor_id", "actor", "actor_id"),
    ("film_category_to_category", "film_category", "category_id", "category", "category_id"),
)


def link_orphans(name: str, left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """``link, null_keys, unmatched`` for one join: left rows it loses, by cause.

    Left rows are first counted per key and right keys deduplicated, both by
    partial aggregation before any shuffle, so the anti-join sees each key at
    most once per side however often it repeats.
    """
    per_key = left.groupBy(F.col(left_key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    right_keys = right.select(F.col(right_key).alias("k")).distinct()
    lost = per_key.join(right_keys, "k", "left_anti")
    return lost.agg(
        F.lit(name).alias("link"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.coalesce(F.sum(F.when(F.col("k").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("unmatched"),
    )


def rental_chain_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows each link of the rental reports drops because its key is NULL or unmatched."""
    parts = [
        link_orphans(name, tables[left], lkey, tables[right], rkey)
        for name, left, lkey, right, rkey in RENTAL_LINKS
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# --- co-location --------------------------------------------------------------

# Tables joined on rental_id by every money report.
RENTAL_KEYED = ("payment", "rental")


def co_locate_rentals(src: SourceTables, database: str, buckets: int) -> SourceTables:
    """Bucket ``payment`` and ``rental`` by ``rental_id`` and read them from the catalog from now on.

    Returns source tables whose ``payment`` and ``rental`` are the bucketed
    copies; with them the payments-per-rental aggregate and its join with
    ``rental`` run bucket by bucket, without shuffling either table.
    """
    names = co_locate({n: src.raw(n) for n in RENTAL_KEYED}, database, "rental_id", buckets)
    return SourceTables(src.spark, reader=catalog_reader(src.spark, names, src.raw))


# --- jobs over a folder of source tables ------------------------------------


def _tables(spark: SparkSession, source_dir: str):
    src = SourceTables(spark, source_dir)
    return src, src.code_table("category")


def run_films_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films per category name, largest first; links to unknown categories form one NULL group.

    Reads the source tables in ``source_dir``.
    """
    src, categories = _tables(spark, source_dir)
    return films_per_category(src.raw("film_category"), categories)


def run_top_actors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten actor names whose films were rented most (namesakes merge).

    Reads the source tables in ``source_dir``.
    """
    src = SourceTables(spark, source_dir)
    return top_actors(src.raw("rental"), src.raw("inventory"), src.raw("film_actor"), src.raw("actor"))


def run_top_actors_by_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten actors, by id, whose films were rented most; from the source tables in ``source_dir``."""
    src = SourceTables(spark, source_dir)
    return top_actors(
        src.raw("rental"), src.raw("inventory"), src.raw("film_actor"), src.raw("actor"), by_id=True
    )


def _spend_inputs(spark, source_dir):
    src, categories = _tables(spark, source_dir)
    return (src.raw("payment"), src.raw("rental"), src.raw("inventory"), src.raw("film_category"), categories)


def run_top_category_by_payment_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category with the most payments (a count, not money); from the source tables in ``source_dir``."""
    return top_category_by_payment_count(*_spend_inputs(spark, source_dir))


def run_top_category_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category on which the most money was spent; from the source tables in ``source_dir``."""
    return top_category_by_revenue(*_spend_inputs(spark, source_dir))


def run_revenue_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every category by money spent, with its payment count; from the source tables in ``source_dir``."""
    return revenue_per_category(*_spend_inputs(spark, source_dir))


def run_monthly_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money and payments per category and UTC month of payment; from the source tables in ``source_dir``."""
    return monthly_category_revenue(*_spend_inputs(spark, source_dir))


def run_top_actors_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten actors, by id, whose films brought in the most money.

    Reads the source tables in ``source_dir``.
    """
    src = SourceTables(spark, source_dir)
    return top_actors_by_revenue(
        src.raw("payment"), src.raw("rental"), src.raw("inventory"), src.raw("film_actor"), src.raw("actor")
    )


def run_rental_chain_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows each join of the rental reports loses to a NULL or unmatched key.

    Reads the source tables in ``source_dir``.
    """
    src, categories = _tables(spark, source_dir)
    tables = {name: src.raw(name) for name in ("payment", "rental", "inventory", "film_category", "film_actor", "actor")}
    tables["category"] = categories
    return rental_chain_orphans(tables)


# --- results stated in SQL ----------------------------------------------------------
# What each report must return, stated over the raw source tables in plain SQL
# (ANSI, runs in Spark SQL and DuckDB); tests compare the jobs with it.

_CATEGORY_CTE = "category AS (SELECT code_id AS category_id, label AS name FROM lookups WHERE source_table = 'category')"

_SPEND_CTE = f"""{_CATEGORY_CTE},
spend AS (
  SELECT c.name AS category_name, p.amount, p.payment_date
  FROM payment p
  JOIN rental r ON p.rental_id = r.rental_id
  JOIN inventory i ON r.inventory_id = i.inventory_id
  JOIN film_category fc ON i.film_id = fc.film_id
  JOIN category c ON fc.category_id = c.category_id)"""

_RENTED_CAST = """
FROM rental r
JOIN inventory i ON r.inventory_id = i.inventory_id
JOIN film_actor fa ON i.film_id = fa.film_id
JOIN actor a ON fa.actor_id = a.actor_id"""

FILMS_PER_CATEGORY_SQL = f"""
WITH {_CATEGORY_CTE}
SELECT c.name AS category_name, count(fc.film_id) AS num_films
FROM film_category fc LEFT JOIN category c ON fc.category_id = c.category_id
GROUP BY c.name
ORDER BY num_films DESC, category_name ASC NULLS LAST
"""

TOP_ACTORS_SQL = f"""
SELECT a.first_name || ' ' || a.last_name AS actor_name, count(*) AS num_rentals
{_RENTED_CAST}
GROUP BY a.first_name || ' ' || a.last_name
ORDER BY num_rentals DESC, actor_name ASC NULLS LAST
LIMIT 10
"""

TOP_ACTORS_BY_ID_SQL = f"""
SELECT a.actor_id, a.first_name || ' ' || a.last_name AS actor_name, count(*) AS num_rentals
{_RENTED_CAST}
GROUP BY a.actor_id, a.first_name || ' ' || a.last_name
ORDER BY num_rentals DESC, a.actor_id ASC
LIMIT 10
"""

TOP_CATEGORY_BY_PAYMENT_COUNT_SQL = f"""
WITH {_SPEND_CTE}
SELECT category_name, count(amount) AS money_spent_on_category
FROM spend GROUP BY category_name
ORDER BY money_spent_on_category DESC, category_name ASC NULLS LAST
LIMIT 1
"""

TOP_CATEGORY_BY_REVENUE_SQL = f"""
WITH {_SPEND_CTE}
SELECT category_name, CAST(sum(amount) AS DOUBLE) AS money_spent_on_category
FROM spend GROUP BY category_name
ORDER BY sum(amount) DESC NULLS LAST, category_name ASC NULLS LAST
LIMIT 1
"""

REVENUE_PER_CATEGORY_SQL = f"""
WITH {_SPEND_CTE}
SELECT category_name, count(amount) AS payments, CAST(sum(amount) AS DOUBLE) AS revenue
FROM spend GROUP BY category_name
ORDER BY sum(amount) DESC NULLS LAST, category_name ASC NULLS LAST
"""

MONTHLY_CATEGORY_REVENUE_SQL = f"""
WITH {_SPEND_CTE}
SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(epoch_us(payment_date) / 86400000000) AS INTEGER)) AS DATE) AS month,
       category_name, count(amount) AS payments, CAST(sum(amount) AS DOUBLE) AS revenue
FROM spend GROUP BY 1, 2
ORDER BY 1, 2 NULLS LAST
"""

TOP_ACTORS_BY_REVENUE_SQL = """
SELECT a.actor_id, a.first_name || ' ' || a.last_name AS actor_name, CAST(sum(p.amount) AS DOUBLE) AS revenue
FROM payment p
JOIN rental r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id
JOIN film_actor fa ON i.film_id = fa.film_id
JOIN actor a ON fa.actor_id = a.actor_id
GROUP BY a.actor_id, a.first_name || ' ' || a.last_name
ORDER BY sum(p.amount) DESC NULLS LAST, a.actor_id ASC
LIMIT 10
"""


def _orphan_sql(link: str, left: str, lkey: str, right: str, rkey: str) -> str:
    return (
        f"SELECT '{link}' AS link, count(*) FILTER (WHERE l.{lkey} IS NULL) AS null_keys, "
        f"count(*) FILTER (WHERE l.{lkey} IS NOT NULL AND l.{lkey} NOT IN "
        f"(SELECT {rkey} FROM {right} WHERE {rkey} IS NOT NULL)) AS unmatched FROM {left} l"
    )


RENTAL_CHAIN_ORPHANS_SQL = f"WITH {_CATEGORY_CTE}\n" + "\nUNION ALL\n".join(
    _orphan_sql(*link) for link in RENTAL_LINKS
)

"""Films for each rental customer, from what customers with similar rentals chose."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.session import stored
from shelfline.sources.tables import SourceTables

CUTOFF = "2026-12-01"
FILMS = 10

# Traits learnt per customer and film, how much a rental counts against none, and how strongly traits are held back.
TRAITS, CONFIDENCE, RESTRAINT, SWEEPS = 12, 1.0, 1.0, 8

# Ids are numbered within so many groups, so that no task has to sort them all.
ID_GROUPS = 4096


def rented_films(rentals: DataFrame, inventory: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """``customer_id, film_id, times`` of all rentals before the cutoff (a UTC date) whose film is known."""
    before = rentals.filter(F.col("rental_date") < F.to_timestamp(F.lit(f"{cutoff} 00:00:00+00:00")))
    copies = inventory.select("inventory_id", "film_id").dropna()
    return before.join(copies, "inventory_id").groupBy("customer_id", "film_id").agg(F.count("*").alias("times"))


def trained_traits(rented: DataFrame) -> ALSModel:
    """Traits of customers and films whose products tell who rents what: implicit ratings, factorised.

    The ids have to fit into 32 bits.
    """
    return ALS(
        userCol="customer_id", itemCol="film_id", ratingCol="times", implicitPrefs=True, seed=5,
        rank=TRAITS, alpha=CONFIDENCE, regParam=RESTRAINT, maxIter=SWEEPS,
    ).fit(rented)


def short_numbers(rented: DataFrame, column: str) -> DataFrame | None:
    """``column, number`` with a number of 32 bits for each id; None if the ids themselves are as short."""
    if rented.filter(~F.col(column).between(-(2**31), 2**31 - 1)).isEmpty():
        return None
    ids = rented.select(column, F.pmod(F.xxhash64(column), F.lit(ID_GROUPS)).alias("group")).distinct()
    place = F.row_number().over(Window.partitionBy("group").orderBy(column)) - 1
    return stored(ids.select(column, (place * ID_GROUPS + F.col("group")).cast("int").alias("number")), "short-ids")


def recommended_films(rented: DataFrame, films: int = FILMS) -> DataFrame:
    """``customer_id, rank, film_id``: for each customer the best films that they have not rented.

    A customer's best films include some they know already, so as many more are
    asked for as they have rented. Customers are taken together whose numbers of
    films lie between two powers of two, so that one with very many films makes
    the lists of no one else longer.
    """
    rented = stored(rented, "rented-films")
    size = F.ceil(F.log2(F.count("*"))).cast("int").alias("size")
    sizes = rented.groupBy("customer_id").agg(size)
    met = [row["size"] for row in sizes.select("size").distinct().collect()]
    if not met:
        return rented.sparkSession.createDataFrame([], "customer_id BIGINT, rank INT, film_id BIGINT")

    rated, numbered = rented, {}
    for column in ("customer_id", "film_id"):
        numbers = short_numbers(rented, column)
        if numbers is not None:
            numbered[column] = numbers
            rated = rated.join(numbers, column).drop(column).withColumnRenamed("number", column)
    if "customer_id" in numbered:
        sizes = sizes.join(numbered["customer_id"], "customer_id").select(F.col("number").alias("customer_id"), "size")
    model = trained_traits(rated)
    lists = [model.recommendForUserSubset(sizes.filter(F.col("size") == size), films + 2**size) for size in met]
    offered = reduce(DataFrame.union, lists).select("customer_id", F.inline("recommendations"))
    for column, numbers in numbered.items():
        offered = offered.withColumnRenamed(column, "number").join(numbers, "number").drop("number")
    offered = offered.withColumns({column: F.col(column).cast("bigint") for column in ("customer_id", "film_id")})
    new = offered.join(rented, ["customer_id", "film_id"], "left_anti")
    # Lists are short, also for the customer with the longest one: at most all films.
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("rating"), "film_id"))
    return new.select("customer_id", rank.alias("rank"), "film_id").filter(F.col("rank") <= films)


def run_film_recommendations(spark: SparkSession, source_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Ten films for each customer who rented before ``cutoff``; from the source tables in ``source_dir``."""
    src = SourceTables(spark, source_dir)
    return recommended_films(rented_films(src.raw("rental"), src.raw("inventory"), cutoff))

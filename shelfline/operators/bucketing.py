"""Co-located tables: bucketed by a join key so joins on it skip the shuffle.

Two catalog tables bucketed on the same key into the same number of buckets
are already hash-partitioned alike: Spark joins them bucket by bucket, and an
aggregation grouped by the key needs no exchange either. Bucketing costs one
shuffle when the tables are written, and pays back on every later job that
joins or groups them on that key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def write_bucketed(df: DataFrame, table: str, key: str, buckets: int) -> None:
    """Replace catalog table ``table`` with ``df`` bucketed and sorted by ``key``."""
    df.write.mode("overwrite").bucketBy(buckets, key).sortBy(key).saveAsTable(table)


def co_locate(tables: Mapping[str, DataFrame], database: str, key: str, buckets: int) -> dict[str, str]:
    """Write every table bucketed alike on ``key``; returns table name -> catalog name."""
    names = {}
    for name, df in tables.items():
        names[name] = f"{database}.{name}"
        write_bucketed(df, names[name], key, buckets)
    return names


def catalog_reader(spark: SparkSession, catalog_names: Mapping[str, str], fallback):
    """A table reader that takes co-located tables from the catalog and the rest from ``fallback``."""

    def read(name: str) -> DataFrame:
        if name in catalog_names:
            return spark.table(catalog_names[name])
        return fallback(name)

    return read

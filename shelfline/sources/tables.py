"""Source tables of the retail and rental databases.

The source databases arrive as one Parquet export per table in a folder. The
retail database's five small code tables are stored together in ``lookups``
(``source_table``, ``code_id``, ``label``); :meth:`SourceTables.code_table`
gives each back under its own column names, so jobs see the eight retail
tables the warehouse expects.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Code tables kept in ``lookups``: table name -> (id column, label column).
CODE_TABLES: dict[str, tuple[str, str]] = {
    "location_areas": ("area_id", "area"),
    "store_types": ("store_type_id", "type"),
    "aisles": ("aisle_id", "aisle"),
    "departments": ("department_id", "department"),
    "category": ("category_id", "name"),
}

# Retail tables with a table of their own: warehouse name -> source table name.
RETAIL_SOURCES: dict[str, str] = {
    "orders": "shop_orders",
    "clients": "shoppers",
    "products": "products",
    "stores": "stores",
}

# Columns that tell the versions of a row apart; rows equal in them are copies.
VERSION_KEYS: dict[str, tuple[str, ...]] = {
    "orders": ("order_id", "line_no", "loaded_at"),
    "clients": ("id", "updated_at"),
}

# The retail tables landed every day, in landing order.
RETAIL_TABLES: tuple[str, ...] = (
    "orders",
    "clients",
    "products",
    "stores",
    "location_areas",
    "store_types",
    "aisles",
    "departments",
)

# The tables of the rental database; ``category`` is a code table.
RENTAL_TABLES: tuple[str, ...] = ("actor", "film_actor", "film_category", "inventory", "rental", "payment", "category")

# Column names and types of the order lines, as declared by the source.
ORDERS_DDL = (
    "order_id BIGINT, line_no INT, client_id BIGINT, store_id BIGINT, product_id BIGINT, "
    "quantity INT, unit_price DECIMAL(10,2), status STRING, promo_code STRING, note STRING, "
    "order_ts TIMESTAMP, loaded_at TIMESTAMP"
)

# Declared schemas of the retail tables, used to read their snapshots back.
RETAIL_SCHEMAS: dict[str, str] = {
    "orders": ORDERS_DDL,
    "clients": (
        "id BIGINT, fullname STRING, location_area_id INT, email STRING, "
        "created_at TIMESTAMP, updated_at TIMESTAMP"
    ),
    "products": "product_id BIGINT, product_name STRING, aisle_id INT, department_id INT",
    "stores": "store_id BIGINT, store_type_id INT, location_area_id INT, store_name STRING, opened_on DATE",
    **{name: f"{id_col} INT, {label_col} STRING" for name, (id_col, label_col) in CODE_TABLES.items()},
}


class SourceTables:
    """The source tables of both databases, by source name.

    By default tables are read from a folder holding ``<name>.parquet``
    exports. ``reader`` replaces that with any function from a table name to a
    DataFrame, for example :meth:`shelfline.sources.jdbc.JdbcTables.read` to
    copy the tables straight from the database. ``names`` gives the source's
    own name of a retail table (``orders``, ``aisles``, ...) where it differs
    from the export's; a code table named there is read as a table of its own.
    ``feed`` replaces the recorded replies of the out-of-stock API.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str | None = None,
        reader: Callable[[str], DataFrame] | None = None,
        names: Mapping[str, str] | None = None,
        feed: Callable[[], DataFrame] | None = None,
    ):
        if source_dir is None and reader is None:
            raise ValueError("give a source folder or a table reader")
        self.spark = spark
        self.source_dir = source_dir.rstrip("/") if source_dir else None
        self._reader = reader
        self._names = dict(names or {})
        self._feed = feed

    def raw(self, name: str) -> DataFrame:
        """A source table exactly as the source holds it."""
        if self._reader is not None:
            return self._reader(name)
        return self.spark.read.parquet(f"{self.source_dir}/{name}.parquet")

    def code_table(self, name: str) -> DataFrame:
        """One code table out of ``lookups``, with its own column names.

        Rows are passed on as they are: repeated rows and codes with two labels
        stay, so deduplication remains the caller's decision.
        """
        id_col, label_col = CODE_TABLES[name]
        return (
            self.raw("lookups")
            .filter(F.col("source_table") == F.lit(name))
            .select(F.col("code_id").alias(id_col), F.col("label").alias(label_col))
        )

    def retail(self, name: str) -> DataFrame:
        """A retail table under its warehouse name (``orders``, ``clients``, ...)."""
        if name in self._names:
            return self.raw(self._names[name])
        if name in RETAIL_SOURCES:
            return self.raw(RETAIL_SOURCES[name])
        if name in CODE_TABLES:
            return self.code_table(name)
        raise KeyError(f"unknown retail table {name!r}")

    def distinct_versions(self, name: str, *columns: str) -> DataFrame:
        """The distinct rows of ``orders`` or ``clients``, with their version key and ``columns`` only.

        Rows that agree in the version key are copies, so neither the scan nor
        the shuffle has to carry the other columns.
        """
        key = VERSION_KEYS[name]
        return self.retail(name).select(*key, *(c for c in columns if c not in key)).distinct()

    def retail_tables(self, names: tuple[str, ...] = RETAIL_TABLES) -> dict[str, DataFrame]:
        return {name: self.retail(name) for name in names}

    def rental_tables(self) -> dict[str, DataFrame]:
        return {name: self.code_table(name) if name in CODE_TABLES else self.raw(name) for name in RENTAL_TABLES}

    def replies(self) -> DataFrame:
        """The replies of the out-of-stock API: recorded ones, unless another feed was given."""
        return self._feed() if self._feed else self.raw("oos_replies")

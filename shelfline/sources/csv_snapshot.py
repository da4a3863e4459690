"""Headed CSV snapshots that read back exactly as written.

Spark's CSV defaults are lossy for raw snapshots: the writer trims leading and
trailing whitespace, timestamps keep only milliseconds, and on reading an
empty string and a NULL look the same. The options below keep every value:

* whitespace is never trimmed, fields holding a delimiter, quote or line
  break are quoted, and a quote inside a value is doubled;
* a NULL is written as an unquoted empty field and an empty string as ``""``;
  the reader maps only the unquoted form back to NULL;
* timestamps are written with microseconds and an explicit UTC offset;
* the reader takes a declared schema, so codes such as ``007`` are never
  re-typed, and ``multiLine`` so quoted line breaks stay inside their field.

A ``multiLine`` file cannot be split between tasks, so the reader's
parallelism is the number of part files. The writer caps each part file at
:data:`MAX_ROWS_PER_FILE` rows, so even a very large write task leaves files
that many read tasks can share. As no file has to be split, all are compressed:
order lines take several times more space as text than in the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# What the reader reports for an unquoted empty field, the written form of a
# NULL; a quoted empty field reads as "". Only a value made of this single
# control character would be mistaken for a NULL.
NULL_MARKER = "\u0000"

# Rows per CSV part file: a few hundred MB of order lines.
MAX_ROWS_PER_FILE = 1_000_000

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "maxRecordsPerFile": str(MAX_ROWS_PER_FILE),
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the CSV snapshot at ``path`` with the rows of ``df``."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a snapshot written by :func:`write_csv` with its declared schema."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)

"""Reading the corpus tables, and keeping an intermediate result on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.session import checkpoint_root


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole ``documents`` table."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored under the shared checkpoint folder.

    Later uses read the stored rows, so Python code and shuffles above them do
    not run twice and a lost executor costs no recomputation. Spark removes
    the files when the DataFrame is no longer referenced, if its cleaner is
    told to (``spark.cleaner.referenceTracking.cleanCheckpoints``).
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()

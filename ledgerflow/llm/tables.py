"""Tables as the operators read and keep them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.sources.store import storage_root


def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


# Removes the files of a query's shuffles when it ends, not when the session gets to it.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, computed once and kept as Parquet in the shared checkpoint folder.

    What reads it needs no earlier shuffle, so a lost executor costs only its own tasks, and the
    files of those shuffles can go at once.
    """
    spark = df.sparkSession
    path = f"{storage_root(spark)}/llm-{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)

"""Relational tables over JDBC: publishing a dataset for dashboard tools and reading it back.

Writes go through Spark's JDBC sink in parallel (one connection per task,
batched inserts); reads are split into ``num_partitions`` ranges of a numeric
column so that no single task pulls the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, url: str, table: str, mode: str = "overwrite", batch_size: int = 10_000,
                num_partitions: int | None = None, properties: dict | None = None) -> None:
    """Writes ``df`` to ``table``; ``num_partitions`` caps concurrent connections."""
    out = df if num_partitions is None else df.coalesce(num_partitions)
    writer = out.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode(mode).save()


def read_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
               lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int = 1,
               properties: dict | None = None) -> DataFrame:
    """Reads ``table``, split on ``partition_column`` ranges when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def publish(df: DataFrame, url: str, table: str, **options) -> DataFrame:
    """Writes a dataset to a relational table and returns the table as read back."""
    write_table(df, url, table, **options)
    return read_table(df.sparkSession, url, table)

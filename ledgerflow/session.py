"""Spark session settings the warehouse is designed for.

Adaptive execution stays on: it coalesces small shuffle partitions, turns
joins whose side turns out small into broadcasts at run time, and splits
skewed partitions (a hot customer holds a large share of transactions).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The sales datasets are over 100 columns wide; keep them in whole-stage codegen.
    "spark.sql.codegen.maxFields": "1000",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "ledgerflow",
                  extra: dict | None = None) -> SparkSession:
    """A local session with the recommended settings (for tests and single-node runs)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()

"""Staged flat files: headed, ``;``-separated text with day-first dates.

Commas are data (names such as "Acme, Inc."), so the separator is ``;``. A text that holds separators,
quotes or line breaks is quoted, with quotes inside it doubled; backslashes are plain characters. Files
are read with a declared schema and FAILFAST, so a line that doesn't fit it stops the load instead of
turning silently into NULLs. An empty number or date is NULL, an empty text stays an empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

DAY_FIRST_DATE = "dd/MM/yyyy"
DAY_FIRST_TIMESTAMP = "dd/MM/yyyy[ HH:mm:ss]"


def _exact(name: str, kind: DecimalType) -> Column:
    """A decimal as written; anything else stops the load (the file reader would take ``1,5`` for 15)."""
    text = F.col(name)
    value = text.try_cast(kind)
    same = value == text.try_cast(DecimalType(38, 38 - kind.precision + kind.scale))
    wrong = F.raise_error(F.concat(F.lit(f"{name} is not a {kind.simpleString()}: "), text))
    return F.when(text.isNotNull(), F.when(F.coalesce(same, F.lit(False)), value).otherwise(wrong)).alias(name)


def read_staging(spark: SparkSession, path: str, schema: StructType, sep: str = ";") -> DataFrame:
    """Reads a staged file (or folder of files) with ``schema``. One file is read by one task, as quoted line breaks need."""
    decimals = {f.name: f.dataType for f in schema.fields if isinstance(f.dataType, DecimalType)}
    rows = (
        spark.read.schema(StructType([StructField(f.name, StringType()) if f.name in decimals else f for f in schema.fields]))
        .option("header", "true")
        .option("sep", sep)
        .option("dateFormat", DAY_FIRST_DATE)
        .option("timestampNTZFormat", DAY_FIRST_TIMESTAMP)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("lineSep", "\n")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    texts = {f.name for f in schema.fields if isinstance(f.dataType, StringType)}
    return rows.select(*(F.coalesce(c, F.lit("")).alias(c) if c in texts else _exact(c, decimals[c]) if c in decimals else c
                         for c in rows.columns))

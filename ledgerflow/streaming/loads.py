"""Streaming folds of arriving extracts into stored histories and the current fact.

The files of one extract can arrive in any order and over several micro-batches. A control row says
which number an extract has and how many different rows each of its tables holds; an extract counts as
complete once that many have arrived, and is applied only when all extracts before it are complete too.

Each micro-batch (``foreachBatch``):

1. keeps its rows in staging, partitioned by batch and id range, so a repeated batch overwrites itself;
2. finds the newest extract up to which everything is complete;
3. builds the id ranges that the newly complete extracts touch from all their staged rows, and
   overwrites just those partitions of the target;
4. logs how far it came.

A range is always built from staging and never from the target, so a batch that failed half-way is made
good by its repetition. Extracts that become complete together are applied in one pass: the state at the
newest is what applying them one by one leaves.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from ledgerflow.operators import incremental, scd
from ledgerflow.operators.security import RULE_COLUMNS
from ledgerflow.sources import extracts as ex
from ledgerflow.sources import schemas
from ledgerflow.sources.store import RangeTable, read_if_there

KIND, BATCH, RANGE = "_kind", "_batch", "_range"
CONTROL, TOMBSTONES = "control", "tombstones"
CONTROL_SCHEMA = StructType([
    StructField("number", LongType()),
    StructField("table_name", StringType()),
    StructField(ex.EXTRACTED_AT, TimestampNTZType()),
    StructField("row_count", LongType()),
])
PROGRESS = "batch long, number long, until timestamp_ntz, pending_from long"


def control_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """The control rows of extracts that come without: number, table, time, and how many different rows it has.

    Every extract gets a row for every table, also for one that it has no rows of.
    """
    sent = reduce(DataFrame.unionByName, (
        df.groupBy(ex.EXTRACTED_AT).agg(F.count_distinct(F.struct(*df.columns)).alias("row_count")).withColumn("table_name", F.lit(name))
        for name, df in tables.items()))
    per_time = sent.groupBy(ex.EXTRACTED_AT).pivot("table_name", list(tables)).agg(F.first("row_count")).fillna(0)
    # There are few extracts, so one task can number them.
    numbered = per_time.withColumn("number", F.row_number().over(Window.orderBy(ex.EXTRACTED_AT)).cast("long"))
    return numbered.unpivot(["number", ex.EXTRACTED_AT], list(tables), "table_name", "row_count").select(*CONTROL_SCHEMA.fieldNames())


@dataclass(frozen=True)
class Progress:
    """Where a stream stands: its last batch, the last extract applied, and the first batch with rows not applied yet."""

    batch: int = -1
    number: int = 0
    until: dt.datetime | None = None
    pending_from: int = 0


class ExtractStream:
    """Folds whole extracts of some tables into targets that are stored in ranges of ``key``.

    Without a key, the (small) targets are one range.
    """

    WHOLE = "whole"

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, StructType], key: str | None,
                 targets: dict[str, list[str]], width: int = 250_000):
        """``tables``: schema by name. ``targets``: the order of rows by name; the first is the result."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = tables
        self.key = key
        self.width = width
        self.targets = {name: RangeTable(spark, f"{self.root}/{name}", key or self.WHOLE, order, width) for name, order in targets.items()}

    def build(self, staged: dict[str, DataFrame], until: dt.datetime) -> dict[str, DataFrame]:
        """The rows of every target as of ``until``, given all staged rows of some id ranges."""
        raise NotImplementedError

    def result(self) -> DataFrame | None:
        """The stored target, None before the first complete extract."""
        rows = next(iter(self.targets.values())).read()
        return None if rows is None else rows.drop(self.WHOLE)

    def progress(self) -> Progress:
        log = read_if_there(self.spark.read.schema(PROGRESS), f"{self.root}/_progress")
        row = None if log is None else log.orderBy(F.col("batch").desc()).first()
        return Progress() if row is None else Progress(**row.asDict())

    def _schema(self, kind: str) -> StructType:
        return {CONTROL: CONTROL_SCHEMA, TOMBSTONES: schemas.DELETED_RECORDS, **self.tables}[kind]

    def _range(self):
        return F.coalesce(F.floor(F.col(self.key) / self.width), F.lit(-1)).cast("long") if self.key else F.lit(0).cast("long")

    def _stage(self, batch: DataFrame, batch_id: int, kind: str) -> None:
        rows = batch.where(F.col(KIND) == kind).select(*self._schema(kind).fieldNames())
        place = F.lit(0).cast("long") if kind == CONTROL else self._range()
        (rows.withColumns({BATCH: F.lit(batch_id).cast("long"), RANGE: place}).repartition(RANGE)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH, RANGE)
         .parquet(f"{self.root}/_staged/{kind}"))

    def _staged(self, kind: str) -> DataFrame:
        schema = StructType([*self._schema(kind).fields, StructField(BATCH, LongType()), StructField(RANGE, LongType())])
        rows = read_if_there(self.spark.read.schema(schema), f"{self.root}/_staged/{kind}")
        return self.spark.createDataFrame([], schema) if rows is None else rows

    def _advanced(self, last: Progress, batch_id: int) -> Progress:
        """Progress once every extract that is complete now has been applied."""
        after = F.lit(True) if last.until is None else F.col(ex.EXTRACTED_AT) > F.lit(last.until)
        arrived = {}
        for name, schema in self.tables.items():
            rows = self._staged(name).where((F.col(BATCH) >= last.pending_from) & after)
            for at, n, first in rows.groupBy(ex.EXTRACTED_AT).agg(
                    F.count_distinct(F.struct(*schema.fieldNames())), F.min(BATCH)).collect():
                arrived[name, at] = n, first
        announced: dict[int, dict] = {}
        for row in self._staged(CONTROL).where(F.col("number") > last.number).collect():
            announced.setdefault(row["number"], {})[row["table_name"]] = row
        number, until = last.number, last.until
        while set(announced.get(number + 1, ())) >= set(self.tables):
            sent = announced[number + 1]
            if any(arrived.get((t, sent[t][ex.EXTRACTED_AT]), (0,))[0] < sent[t]["row_count"] for t in self.tables):
                break
            number, until = number + 1, next(iter(sent.values()))[ex.EXTRACTED_AT]
        waiting = [first for (_, at), (_, first) in arrived.items() if until is None or at is not None and at > until]
        return Progress(batch_id, number, until, min(waiting, default=batch_id + 1))

    def _touched(self, last: Progress, now: Progress) -> list[int]:
        """Id ranges whose state may have changed since ``last``."""
        fresh = F.col(ex.EXTRACTED_AT) <= F.lit(now.until)
        if last.until is not None:
            fresh &= F.col(ex.EXTRACTED_AT) > F.lit(last.until)
        places = [self._staged(t).where((F.col(BATCH) >= last.pending_from) & fresh).select(RANGE) for t in self.tables]
        return sorted(r[0] for r in reduce(DataFrame.unionByName, places).distinct().collect())

    def fold(self, batch: DataFrame, batch_id: int) -> None:
        last = self.progress()
        if batch_id <= last.batch:
            return
        batch.persist()
        for kind in [r[0] for r in batch.select(KIND).distinct().collect()]:
            self._stage(batch, batch_id, kind)
        batch.unpersist()
        now = self._advanced(last, batch_id)
        ranges = [] if now.until is None else self._touched(last, now)
        if ranges:
            staged = {kind: self._staged(kind).where(F.col(RANGE).isin(ranges)).drop(BATCH, RANGE) for kind in (*self.tables, TOMBSTONES)}
            for name, rows in self.build(staged, now.until).items():
                rows = rows.where(F.col(self.key).isNotNull()) if self.key else rows.withColumn(self.WHOLE, F.lit(0).cast("long"))
                self.targets[name].replace_ranges(ranges, rows)
        entry = self.spark.createDataFrame([(now.batch, now.number, now.until, now.pending_from)], PROGRESS)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/_progress")

    def start(self, landings: dict[str, str], checkpoint: str, max_files_per_trigger: int = 1,
              available_now: bool = True) -> StreamingQuery:
        """Starts the stream over the folders in which tables, control rows and tombstones land.

        All folders feed one query, so one checkpoint holds all progress; rerun with it to go on.
        """
        def read(kind: str, path: str) -> DataFrame:
            return (self.spark.readStream.schema(self._schema(kind)).option("maxFilesPerTrigger", max_files_per_trigger)
                    .option("recursiveFileLookup", "true").parquet(path).withColumn(KIND, F.lit(kind)))

        stream = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (read(k, p) for k, p in landings.items()))
        writer = stream.writeStream.foreachBatch(self.fold).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()


class HistoryStream(ExtractStream):
    """The history of one dimension; keys absent from an extract stay open."""

    def __init__(self, spark: SparkSession, root: str, table: str, schema: StructType, key: str, attrs: list[str], width: int = 250_000):
        super().__init__(spark, root, {table: schema}, key, {"history": [key, scd.VALID_FROM]}, width)
        self.table, self.attrs = table, attrs

    def build(self, staged: dict[str, DataFrame], until: dt.datetime) -> dict[str, DataFrame]:
        return {"history": scd.scd2_from_extracts(staged[self.table], self.key, self.attrs, until)}


class RuleHistoryStream(ExtractStream):
    """The history of access rules; a rule missing from an extract is closed.

    Every extract can close any rule, so the history isn't split into ranges.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, {"user_rls": schemas.USER_RLS}, None, {"history": [*RULE_COLUMNS, scd.VALID_FROM]})

    def build(self, staged: dict[str, DataFrame], until: dt.datetime) -> dict[str, DataFrame]:
        return {"history": scd.rule_history_from_extracts(staged["user_rls"], RULE_COLUMNS, until)}


class FactStream(ExtractStream):
    """The current transaction-line fact, from headers, lines and tombstones.

    Headers without lines go to a table of their own, ``set_aside``.
    """

    def __init__(self, spark: SparkSession, root: str, width: int = 250_000):
        tables = {"erp_transaction": schemas.TRANSACTION, "erp_transaction_line": schemas.TRANSACTION_LINE}
        super().__init__(spark, root, tables, ex.HEADER_KEY, {"fact": ex.FACT_KEY, "set_aside": [ex.HEADER_KEY]}, width)

    def build(self, staged: dict[str, DataFrame], until: dt.datetime) -> dict[str, DataFrame]:
        valid, _ = ex.stage_deleted_records(staged[TOMBSTONES])
        state = ex.source_lines_at(staged["erp_transaction"], staged["erp_transaction_line"], valid, until)
        fact, aside = incremental.split_loadable(state.drop(ex.EXTRACTED_AT))
        return {"fact": fact, "set_aside": aside}

    def _touched(self, last: Progress, now: Progress) -> list[int]:
        """Also the ranges of tombstones that arrived, or whose day came, since ``last``."""
        valid = self._staged(TOMBSTONES).withColumn("deleted_date", ex.parsed_deleted_date())
        due = F.col("deleted_date") <= F.lit(now.until.date())
        if last.until is not None:
            due &= (F.col(BATCH) > last.batch) | (F.col("deleted_date") > F.lit(last.until.date()))
        return sorted({*super()._touched(last, now), *(r[0] for r in valid.where(due).select(RANGE).distinct().collect())})

"""Stored tables: Parquet folders under one warehouse root.

Parquet has no row-level DELETE or MERGE. A small table that changes is written whole to a new folder;
the fact is partitioned by ranges of its id (``RangeTable``), and a refresh overwrites only the
partitions that it touches. The monthly history gains partitions (``SnapshotTable``) and is read with
schema merging, so columns added later appear and columns removed later stay.

Tables are compressed with Zstandard.

Each run logs its start and, once all its tables are stored and checked, their locations
(``TableStore.start_run``, ``finish_run``). Another process opens the same root and goes on from there.

The root comes from the session's ``spark.checkpoint.dir`` (a shared folder on
a cluster). Only a local session without that setting gets a private
temporary folder.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F


COMPRESSION = "zstd"


class KeyViolation(ValueError):
    """NULL or repeated keys in a keyed table; what was written is not published."""


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without it gets a fresh temporary folder (as tests do);
    a cluster session without it is an error, since a machine-local folder
    is not visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for warehouse tables")
    root = tempfile.mkdtemp(prefix="ledgerflow-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def read_if_there(reader: DataFrameReader, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was ever written there; any other failure is raised."""
    try:
        return reader.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


class TableStore:
    """Named Parquet tables under ``root``; every rewrite goes to a new folder."""

    RUNS = "number long, run_at timestamp_ntz, finished boolean, tables map<string, string>"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._locations: dict[str, str] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse") -> "TableStore":
        """A store in a new folder under the storage root (one per run)."""
        stamp = dt.datetime.now().strftime("%Y%m%d%H%M%S")
        return cls(spark, f"{storage_root(spark)}/{label}-{stamp}-{uuid.uuid4().hex[:8]}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def new_folder(self, name: str) -> str:
        return f"{self.path(name)}/{uuid.uuid4().hex[:12]}"

    def location(self, name: str) -> str:
        """The folder with the current rows of ``name``."""
        return self._locations[name]

    def write(self, name: str, df: DataFrame, sort_by: list[str] | None = None) -> DataFrame:
        """Writes ``df`` as the next version of ``name`` and returns the stored rows."""
        target = self.new_folder(name)
        out = df
        if sort_by:
            out = out.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
        out.write.mode("errorifexists").parquet(target, compression=COMPRESSION)
        self._locations[name] = target
        return self.read(name)

    def rewrite(self, name: str, df: DataFrame, turn: int) -> DataFrame:
        """Writes ``df`` as the state of ``name`` after its ``turn``-th rewrite and returns the stored rows.

        Two folders take turns, so ``df`` may read the state before this one; the state before that goes.
        """
        target = f"{self.path(name)}/turn-{turn % 2}"
        df.write.mode("overwrite").parquet(target, compression=COMPRESSION)
        return self.spark.read.schema(df.schema).parquet(target)

    def adopt(self, name: str, location: str) -> DataFrame:
        """Goes on with a table that an earlier run left at ``location``."""
        self._locations[name] = location
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        if name not in self._locations:
            raise KeyError(f"table {name} has not been written in this store")
        return self.spark.read.parquet(self._locations[name])

    def _log(self, run_at: dt.datetime, finished: bool, tables: dict[str, str]) -> None:
        last = self._last_entry()
        row = (0 if last is None else last["number"] + 1, run_at, finished, tables)
        self.spark.createDataFrame([row], self.RUNS).coalesce(1).write.mode("append").parquet(self.path("_runs"))

    def _last_entry(self, finished: bool = False):
        log = read_if_there(self.spark.read.schema(self.RUNS), self.path("_runs"))
        if log is None:
            return None
        return (log.where("finished") if finished else log).orderBy(F.col("number").desc()).first()

    def start_run(self, run_at: dt.datetime) -> None:
        """Notes that the run at ``run_at`` may change stored tables from now on."""
        self._log(run_at, False, {})

    def finish_run(self, run_at: dt.datetime, tables: dict[str, str]) -> None:
        """Publishes the run's tables (name to location): they are what the next process finds."""
        self._log(run_at, True, tables)

    def last_run(self) -> tuple[dt.datetime, dict[str, str]] | None:
        """Time and tables of the last finished run, or None."""
        row = self._last_entry(finished=True)
        return None if row is None else (row["run_at"], dict(row["tables"]))

    def was_stopped(self) -> bool:
        """Whether a run started after the last finished one and never finished itself."""
        row = self._last_entry()
        return row is not None and not row["finished"]


class RangeTable:
    """A keyed table in partitions of ``width`` consecutive ids.

    Replacing the rows of some ids overwrites only the partitions that hold them, so a refresh that
    changes recent transactions leaves the others alone. A partition that lost its last row keeps one
    row without an id, which readers leave out: Spark overwrites no partition that gets no rows.
    """

    RANGE = "id_range"

    def __init__(self, spark: SparkSession, path: str, key: str, sort_by: list[str], width: int):
        self.spark = spark
        self.path = path
        self.key = key
        self.sort_by = sort_by
        self.width = width
        self._schema = None

    def range_of(self, key) -> "F.Column":
        return F.floor(key / F.lit(self.width)).cast("long")

    def read(self, ranges: list[int] | None = None) -> DataFrame | None:
        """The stored rows, or those of some ranges; None if nothing was ever stored."""
        reader = self.spark.read if self._schema is None else self.spark.read.schema(self._schema)
        rows = read_if_there(reader, self.path)
        if rows is None:
            return None
        if ranges is not None:
            rows = rows.where(F.col(self.RANGE).isin(ranges))
        return rows.where(F.col(self.key).isNotNull()).drop(self.RANGE)

    def write_all(self, rows: DataFrame, dealt: bool = False) -> DataFrame:
        """Stores every row of a new table, in key order.

        ``dealt`` says that the rows already come in parts of close ids; they are then written without an exchange.
        """
        parts = rows if dealt else rows.repartitionByRange(*self.sort_by)
        out = parts.withColumn(self.RANGE, self.range_of(F.col(self.key))).sortWithinPartitions(self.RANGE, *self.sort_by)
        out.write.mode("errorifexists").partitionBy(self.RANGE).parquet(self.path, compression=COMPRESSION)
        # An empty table has no file to read the columns from.
        self._schema = out.schema
        return self.read()

    def ranges(self, keys: DataFrame) -> list[int]:
        """The ranges that hold ``keys``; there are as many as the table has partitions at most."""
        found = keys.select(self.range_of(F.col(self.key)).alias("r")).where("r IS NOT NULL").distinct().collect()
        return sorted(row[0] for row in found)

    def _met(self, stored: DataFrame, keys: DataFrame, rows: DataFrame) -> DataFrame:
        """Stored rows, new rows and the keys to replace in one table, so that a single exchange brings them together."""
        gone = keys.select(self.key, F.lit("key").alias("_from"))
        return (stored.withColumn("_from", F.lit("stored")).unionByName(rows.withColumn("_from", F.lit("new")))
                .unionByName(gone, allowMissingColumns=True))

    @staticmethod
    def _current(dealt: DataFrame, *together: str) -> DataFrame:
        """The new rows of ``_met``, and the stored ones whose key is not replaced."""
        marked = dealt.withColumn("_gone", F.max(F.col("_from") == "key").over(Window.partitionBy(*together)))
        # A range's own row without a key comes from none of the three.
        return marked.where("_from IS NULL OR _from = 'new' OR (_from = 'stored' AND NOT _gone)").drop("_from", "_gone")

    def replaced(self, stored: DataFrame, keys: DataFrame, rows: DataFrame) -> DataFrame:
        """``rows`` and those of ``stored`` whose id is not among ``keys``, in parts of close ids."""
        return self._current(self._met(stored, keys, rows).repartitionByRange(self.key), self.key)

    def replace(self, keys: DataFrame, rows: DataFrame) -> DataFrame:
        """Stored rows of ``keys`` go and ``rows``, whose ids are all among ``keys``, come in."""
        ranges = self.ranges(keys)
        if ranges:
            # They meet by the ranges that the table is stored in.
            self.replace_ranges(ranges, self._met(self.read(ranges), keys, rows), lambda dealt: self._current(dealt, self.RANGE, self.key))
        return self.read()

    def replace_ranges(self, ranges: list[int], rows: DataFrame,
                       chosen: Callable[[DataFrame], DataFrame] = lambda dealt: dealt) -> None:
        """Makes ``rows``, which may come from the table itself, all that the given ranges hold.

        ``chosen`` picks the rows to store once those of a range are together.
        """
        marked = rows.withColumn(self.RANGE, self.range_of(F.col(self.key)))
        empty = self.spark.createDataFrame([(r,) for r in ranges], f"{self.RANGE} long")
        out = marked.unionByName(empty, allowMissingColumns=True)
        (chosen(out.repartition(self.RANGE)).sortWithinPartitions(self.RANGE, *self.sort_by)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(self.RANGE)
         .parquet(self.path, compression=COMPRESSION))


class SnapshotTable:
    """An append-only table of dated snapshots, most of whose rows are also in the snapshot before.

    The partition of a snapshot holds the rows that are new in it, and a row without ``part`` for each key
    whose earlier rows are no longer in it. A snapshot can also be stored whole; all earlier rows end there.
    Stored partitions stay as they are, and readers see each row once for every snapshot that has it.
    """

    DATE, STAMP, HELD = "snapshot_date", "loaded_at", "_held"

    def __init__(self, spark: SparkSession, path: str, key: str, part: str):
        self.spark = spark
        self.path = path
        self.key = key
        self.part = part

    def append(self, day: dt.date, loaded_at: dt.datetime, rows: DataFrame, whole: bool = False) -> None:
        """Adds the snapshot of ``day``. The rows are written as they come, without an exchange or a sort.

        A run that is repeated after a failure writes the same partition again.
        """
        rows.write.mode("overwrite").parquet(f"{self.path}/rows/{self.DATE}={day}", compression=COMPRESSION)
        entry = self.spark.range(1, numPartitions=1).select(
            F.lit(loaded_at).cast("timestamp_ntz").alias(self.STAMP), F.lit(whole).alias("whole"))
        entry.write.mode("overwrite").parquet(f"{self.path}/log/{self.DATE}={day}")

    def log(self) -> list:
        """Date, load time and whether it is whole, of every snapshot in order."""
        log = read_if_there(self.spark.read, f"{self.path}/log")
        return [] if log is None else log.orderBy(self.DATE).collect()

    def newest(self) -> dt.date | None:
        """Date of the last snapshot, None before the first."""
        return max((entry[self.DATE] for entry in self.log()), default=None)

    def held(self) -> DataFrame:
        """Every stored row once; ``HELD`` lists date and load time of the snapshots that have it."""
        since, taken = None, []
        for entry in self.log():
            since = entry[self.DATE] if entry["whole"] else since
            taken.append(F.struct(F.lit(entry[self.DATE]).alias(self.DATE), F.lit(since).alias("since"),
                                  F.lit(entry[self.STAMP]).cast("timestamp_ntz").alias(self.STAMP)))
        stored = self.spark.read.option("mergeSchema", "true").parquet(f"{self.path}/rows")
        start = F.col(self.DATE)
        ends = stored.where(F.col(self.part).isNull()).groupBy(self.key).agg(F.collect_set(self.DATE).alias("_ends"))
        rows = stored.where(F.col(self.part).isNotNull()).join(ends, self.key, "left").withColumn(
            "_end", F.array_min(F.filter("_ends", lambda day: day > start)))
        has = F.filter(F.array(*taken), lambda s: (s["since"] <= start) & (s[self.DATE] >= start)
                       & (F.col("_end").isNull() | (s[self.DATE] < F.col("_end"))))
        held = F.transform(has, lambda s: F.struct(s[self.DATE].alias(self.DATE), s[self.STAMP].alias(self.STAMP)))
        return rows.withColumn(self.HELD, held).drop(self.DATE, "_ends", "_end")

    def read(self) -> DataFrame:
        """The rows of all snapshots."""
        return self.held().select(F.inline(self.HELD), "*").drop(self.HELD)

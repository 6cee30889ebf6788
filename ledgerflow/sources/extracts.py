"""Reading the ERP extracts and the rules that give their state at a time.

- The state of a transaction at time R is its header row from the latest
  ``extracted_at`` at or before R, with the line rows sent in that same extract.
- A transaction is deleted at R when a valid tombstone dated d satisfies
  date(header extracted_at) <= d <= date(R); a re-extract after d revives it.
- Rows repeated within one extract are copies and count once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.functions.keys import hash_key, key_part
from ledgerflow.sources import schemas

HEADER_KEY = "transaction_nsid"
LINE_KEY = "transaction_line_nsid"
EXTRACTED_AT = "extracted_at"

HEADER_COLUMNS = [f.name for f in schemas.TRANSACTION.fields if f.name != EXTRACTED_AT]
LINE_COLUMNS = [f.name for f in schemas.TRANSACTION_LINE.fields if f.name not in (EXTRACTED_AT, HEADER_KEY)]
# Columns of a loaded fact line, in order.
FACT_COLUMNS = HEADER_COLUMNS + LINE_COLUMNS + ["bu_amount", "loaded_at"]
FACT_KEY = [HEADER_KEY, LINE_KEY]
MODIFIED = ["transaction_last_modified_date", "transaction_line_last_modified_date"]


def extract_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Reads one extract with its declared schema (the FX extract as it is), then any columns added since."""
    path = extract_path(source_dir, name)
    sent = spark.read.parquet(path)
    declared = schemas.EXTRACTS.get(name)
    if declared is None:
        return sent
    added = [f for f in sent.schema.fields if f.name not in declared.fieldNames()]
    return spark.read.schema(StructType([*declared.fields, *added])).parquet(path)


def added_columns(df: DataFrame, known: list[str]) -> list[str]:
    """Columns of ``df`` that nothing names: attributes that the source has added."""
    return [c for c in df.columns if c not in known]


def extracted_until(df: DataFrame, at: dt.datetime | Column | None) -> DataFrame:
    """Rows of extracts taken at or before ``at`` (all when ``at`` is None)."""
    if at is None:
        return df
    bound = at if isinstance(at, Column) else F.lit(at)
    return df.filter(F.col(EXTRACTED_AT) <= bound)


# ---------------------------------------------------------------------------
# Tombstones
# ---------------------------------------------------------------------------

DAY_FIRST = "dd/MM/yyyy"
DAY_FIRST_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def parsed_deleted_date() -> Column:
    text = F.col("deleted_date")
    parsed = F.try_to_date(text, DAY_FIRST)
    # Exact shape and a round trip: rejects ISO dates, padding and impossible days.
    valid = text.rlike(DAY_FIRST_PATTERN) & (F.date_format(parsed, DAY_FIRST) == text)
    return F.when(valid, parsed)


def stage_deleted_records(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits the tombstone extract into (valid, quarantined).

    Valid rows are distinct (transaction_nsid, deleted_date as a date); a
    transaction deleted on two dates keeps both. Quarantined rows are the
    invalid ones, unchanged.
    """
    marked = raw.withColumn("_parsed", parsed_deleted_date())
    valid = (
        marked.filter(F.col("_parsed").isNotNull())
        .select(F.col(HEADER_KEY), F.col("_parsed").alias("deleted_date"))
        .dropDuplicates()
    )
    quarantined = marked.filter(F.col("_parsed").isNull()).drop("_parsed")
    return valid, quarantined


def tombstones_until(tombstones: DataFrame, day: dt.date | Column) -> DataFrame:
    bound = day if isinstance(day, Column) else F.lit(day)
    return tombstones.filter(F.col("deleted_date") <= bound)


# ---------------------------------------------------------------------------
# Transaction state
# ---------------------------------------------------------------------------


def latest_headers(headers: DataFrame, at: dt.datetime) -> DataFrame:
    """Per transaction, its header row from the latest extract at or before ``at``."""
    visible = extracted_until(headers, at)
    w = Window.partitionBy(HEADER_KEY).orderBy(F.col(EXTRACTED_AT).desc())
    return visible.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def drop_deleted(live: DataFrame, tombstones: DataFrame, at_day: Column) -> DataFrame:
    """Removes transactions whose header extract is covered by a tombstone.

    ``at_day`` may be a literal or a column of ``live`` (several run times at once).
    """
    t = tombstones.select(F.col(HEADER_KEY).alias("_t_key"), F.col("deleted_date").alias("_t_day"))
    cond = (
        (F.col(HEADER_KEY) == F.col("_t_key"))
        & (F.col("_t_day") >= F.to_date(F.col(EXTRACTED_AT)))
        & (F.col("_t_day") <= at_day)
    )
    return live.join(t, cond, "left_anti")


def with_line_measures(df: DataFrame, loaded_at: dt.datetime | Column) -> DataFrame:
    """BU amount (exact decimal product) and the load stamp."""
    stamp = loaded_at if isinstance(loaded_at, Column) else F.lit(loaded_at)
    return df.withColumn("bu_amount", F.col("foreign_amount") * F.col("bu_rate")).withColumn(
        "loaded_at", stamp.cast("timestamp_ntz")
    )


def join_header_lines(live: DataFrame, lines: DataFrame) -> DataFrame:
    """Left join of live headers to the lines sent in the same extract.

    A header without lines gives one row with NULL line fields; lines of
    other extracts or without a live header are dropped. Line rows equal in
    (transaction, line, extract) are copies, so repeated rows are removed with
    a plain ``distinct`` on the join output: a hash aggregate inside the
    join's partitioning, with no further shuffle.
    """
    return live.join(lines, [HEADER_KEY, EXTRACTED_AT], "left").distinct()


def source_lines_at(headers: DataFrame, lines: DataFrame, tombstones: DataFrame, at: dt.datetime) -> DataFrame:
    """Live transactions at ``at`` joined to their lines; FACT_COLUMNS, added columns and ``extracted_at``."""
    live = drop_deleted(latest_headers(headers, at), tombstones, F.lit(at.date()))
    joined = join_header_lines(live, extracted_until(lines, at))
    out = with_line_measures(joined, at)
    return out.select(*FACT_COLUMNS, *added_columns(out, [*FACT_COLUMNS, EXTRACTED_AT]), EXTRACTED_AT)


def with_fact_hash_keys(df: DataFrame) -> DataFrame:
    """fk_item, fk_bu and fk_customer: never-NULL hash keys of the three ids."""
    return df.withColumns(
        {
            "fk_item": hash_key(key_part(F.col("item_nsid"))),
            "fk_bu": hash_key(key_part(F.col("bu_nsid"))),
            "fk_customer": hash_key(key_part(F.col("customer_nsid"))),
        }
    )


def source_lines_at_many(headers: DataFrame, lines: DataFrame, tombstones: DataFrame,
                         run_times: list[dt.datetime], run_col: str = "run_at") -> DataFrame:
    """``source_lines_at`` for several run times in one pass, tagged by ``run_col``."""
    if not run_times:
        raise ValueError("run_times must not be empty")
    return lines_at_many(transaction_states(headers, lines, tombstones, max(run_times)), run_times, run_col)


def lines_at_many(states: DataFrame, run_times: list[dt.datetime], run_col: str = "run_at") -> DataFrame:
    """The lines of the states live at each run time, tagged by ``run_col``; a state without lines gives one row.

    A state is expanded to the times at which it is live only once its lines are with it, so no
    exchange and no join sees a row more than once, whatever the number of runs.
    """
    runs = F.array(*[F.lit(t).cast("timestamp_ntz") for t in sorted(set(run_times))])
    nxt = F.col("_next_extracted_at")
    during = F.filter(runs, lambda r: (r >= F.col(EXTRACTED_AT)) & (nxt.isNull() | (r < nxt)))
    live = live_at(states.withColumn(run_col, F.explode(during)), F.col(run_col))
    out = _with_lines(live, F.explode_outer, F.col(run_col))
    return out.select(run_col, *FACT_COLUMNS, *added_columns(out, [run_col, *FACT_COLUMNS, EXTRACTED_AT]), EXTRACTED_AT)


# What ``transaction_states`` adds to a header.
STATE_COLUMNS = ["lines", "_next_extracted_at", "_deleted_on", "_last_day"]


def transaction_states(headers: DataFrame, lines: DataFrame, tombstones: DataFrame, until: dt.datetime) -> DataFrame:
    """Every state that a transaction had up to ``until``: header columns, its ``lines`` as an array, and when it holds.

    A state is live from its extract until ``_next_extracted_at``, or until the day ``_deleted_on``. ``_last_day``
    is the latest day on which its header or a line was modified. States come in parts of close transaction ids.
    """
    states = _dealt_once(extracted_until(headers, until), extracted_until(lines, until), tombstones)
    of_transaction = Window.partitionBy(HEADER_KEY)
    extract_day = F.to_date(EXTRACTED_AT)
    changes = F.transform("lines", lambda line: F.to_date(line["transaction_line_last_modified_date"]))
    return (
        states
        .withColumn("_next_extracted_at", F.lead(EXTRACTED_AT).over(of_transaction.orderBy(EXTRACTED_AT)))
        .withColumn("_days", F.first("_days", ignorenulls=True).over(of_transaction))
        .filter(F.col("_header").isNotNull())
        .select(HEADER_KEY, EXTRACTED_AT, "_header.*", "lines", "_next_extracted_at", "_days")
        .withColumn("_deleted_on", F.array_min(F.filter("_days", lambda day: day >= extract_day)))
        .withColumn("_last_day", F.greatest(F.to_date("transaction_last_modified_date"), F.array_max(changes)))
        .drop("_days")
    )


def _dealt_once(headers: DataFrame, lines: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Each ``_header`` beside the ``lines`` of its extract, and per deleted transaction a row with its ``_days`` alone.

    All rows of a transaction meet in one exchange, by ranges of its id.
    """
    def packed(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(HEADER_KEY, EXTRACTED_AT, F.struct(*added_columns(rows, [HEADER_KEY, EXTRACTED_AT])).alias(name))

    deleted = tombstones.select(HEADER_KEY, F.lit(None).cast("timestamp_ntz").alias(EXTRACTED_AT), F.col("deleted_date").alias("_day"))
    met = (packed(headers, "_header").unionByName(packed(lines, "_line"), allowMissingColumns=True)
           .unionByName(deleted, allowMissingColumns=True).repartitionByRange(HEADER_KEY))
    # Equal rows of one extract are copies.
    sent = met.distinct().groupBy(HEADER_KEY, EXTRACTED_AT).agg(
        *(F.collect_list(c).alias(c) for c in ("_header", "_line", "_day")))
    some = {name: F.when(F.size(c) > 0, F.col(c)).alias(name) for name, c in (("lines", "_line"), ("_days", "_day"))}
    return (sent.filter((F.size("_header") > 0) | (F.size("_day") > 0))
            .select(HEADER_KEY, EXTRACTED_AT, F.explode_outer("_header").alias("_header"), *some.values()))


def live_at(states: DataFrame, run_at: Column) -> DataFrame:
    """The states that are live at ``run_at`` (a literal or a column), at most one for each transaction and time."""
    return states.filter(is_live(run_at))


def is_live(run_at: Column) -> Column:
    """Whether a state is live at ``run_at``; it is from its extract on, until it is replaced or deleted."""
    return (
        (F.col(EXTRACTED_AT) <= run_at)
        & (F.col("_next_extracted_at").isNull() | (F.col("_next_extracted_at") > run_at))
        & (F.col("_deleted_on").isNull() | (F.col("_deleted_on") > F.to_date(run_at)))
    )


def _with_lines(states: DataFrame, explode: Callable[[str], Column], run_at: dt.datetime | Column) -> DataFrame:
    """The header columns of every state beside each of its lines, with the line measures."""
    rows = states.select("*", explode("lines").alias("_line")).drop(*STATE_COLUMNS).select("*", "_line.*").drop("_line")
    return with_line_measures(rows, run_at)


def fact_lines_of(states: DataFrame, run_at: dt.datetime, explode: Callable[[str], Column] = F.explode) -> DataFrame:
    """One fact row for each line of the given states, with added columns.

    States without lines give none, or one without a line id if ``explode`` is ``explode_outer``.
    """
    out = _with_lines(states, explode, run_at)
    return out.select(*FACT_COLUMNS, *added_columns(out, [*FACT_COLUMNS, EXTRACTED_AT]))


def last_modified_per_key(source: DataFrame) -> DataFrame:
    """Latest change per transaction across its header and lines (day precision kept as timestamp)."""
    return source.groupBy(HEADER_KEY).agg(
        F.greatest(
            F.max("transaction_last_modified_date"), F.max("transaction_line_last_modified_date")
        ).alias("last_modified")
    )

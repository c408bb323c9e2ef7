"""Feed jobs: snapshot loads, conversion, history and per-delivery audits.

Deliveries come as *numbered lines* (``path, modified_at, line_no, line``) - an archive of
lines kept as a table (``feed_lines``, which the ``*_job`` functions read), or a folder read with
``apnlens.sources.landing.read_landing_lines`` - or as a ``Landing``, whose listing lets jobs
that need only some deliveries (the newest, the ones not yet loaded) read just those files.
Only metadata reaches the driver: the listing, the newest path, a few headers.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType, TimestampType

from apnlens.functions.feed_schema import (DEFAULT_LABEL, FEED_COLUMNS, STAGING_COLUMNS)
from apnlens.operators import feed as ops
from apnlens.operators.landing_files import landing_files, modified_second, newest_file
from apnlens.operators.lookups import lookup
from apnlens.operators.records import dropped_records, feed_values, file_headers, value_at
from apnlens.session import run_dir
from apnlens.sinks.committed import current_version, read_log, replace_table, write_once
from apnlens.sinks.jdbc import DatabaseTable, truncate_reload
from apnlens.sources.landing import list_landing_files, read_landing_lines
from apnlens.sources.tables import read_table

log = logging.getLogger(__name__)

STAGING_SCHEMA = StructType([StructField(c, StringType()) for c in STAGING_COLUMNS])
HISTORY_SCHEMA = StructType([StructField("path", StringType())] + STAGING_SCHEMA.fields)


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines")


@dataclass(frozen=True)
class Landing:
    """A landing folder as a listing (path, modified_at) plus a reader of numbered lines for
    chosen deliveries, so jobs that need one or a few files read only those. ``lines`` takes a list
    of paths, ``lines_of`` a table of any number of deliveries.

    ``persist_reads`` marks sources whose lines are costly to recompute (text files, numbered
    on every read); jobs keep such lines persisted while they work on them."""

    files: DataFrame
    lines: Callable[[list[str]], DataFrame]
    lines_of: Callable[[DataFrame], DataFrame]
    persist_reads: bool = False

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "Landing":
        """Deliveries kept as a table of numbered lines."""
        files = lines.groupBy("path").agg(F.max("modified_at").alias("modified_at"))
        return cls(files, lambda paths: lines.where(F.col("path").isin(paths)),
                   lambda chosen: lines.join(chosen, "path", "left_semi"))

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Landing":
        """A folder of files: the listing reads no contents; paths are full URIs."""
        def read(paths: list[str]) -> DataFrame:
            return read_landing_lines(spark, folder, paths=paths)

        return cls(list_landing_files(spark, folder), read,
                   lambda chosen: read([r["path"] for r in chosen.select("path").collect()]), persist_reads=True)


@contextmanager
def _held(lines: DataFrame, landing: Landing) -> Iterator[DataFrame]:
    """``lines``, persisted (memory, then disk) for the duration of a job when the source is
    costly to re-read; released afterwards. Lost blocks are recomputed from the lineage."""
    if not landing.persist_reads:
        yield lines
        return
    held = lines.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield held
    finally:
        held.unpersist()


def as_landing(source: "Landing | DataFrame") -> "Landing":
    return source if isinstance(source, Landing) else Landing.from_lines(source)


def _listing(landing: Landing) -> list:
    """Every delivery, oldest first: path, modified_at (one small row per file)."""
    return (landing.files.withColumn("modified_second", modified_second())
            .orderBy("modified_second", "path").select("path", "modified_at").collect())


def _headers(lines: DataFrame) -> dict[str, list[str]]:
    return {r["path"]: list(r["header"]) for r in file_headers(lines).select("path", "header").collect()}


def _missing(header: list[str] | None) -> list[str]:
    return [c for c in FEED_COLUMNS if c not in (header or [])]


# The newest delivery --------------------------------------------------------------------------

def latest_file(lines: "Landing | DataFrame") -> DataFrame:
    """path, modified_at, modified_second, line_count of the newest delivery. From a folder,
    the newest file is chosen from the listing and only that file is read to count lines."""
    if isinstance(lines, Landing):
        lines = lines.lines([_newest_path(lines)])
    return newest_file(landing_files(lines)).select(
        "path", "modified_at", "modified_second", "line_count")


def newest_delivery(landing: Landing) -> Row:
    """The newest delivery as listed: path, modified_at and, from a folder, length."""
    row = newest_file(landing.files.withColumn("modified_second", modified_second())).first()
    if row is None:
        raise FileNotFoundError("the landing folder holds no delivery")
    return row


def _newest_path(landing: Landing) -> str:
    return newest_delivery(landing)["path"]


def _parsed_with_header(lines: DataFrame) -> tuple[ops.ParsedFeed, list[str]]:
    feed = ops.parse_feed(lines)
    head = feed.headers.select("header").first()
    return feed, (list(head["header"]) if head else [])


def _snapshot_from(feed: ops.ParsedFeed, header: list[str], label: str) -> DataFrame:
    missing = [c for c in FEED_COLUMNS if c not in header]
    if missing:
        raise ops.FeedHeaderError(f"newest delivery lacks feed columns {missing}")
    return ops.staging_rows(feed.surviving, label)


def snapshot_rows(lines: "Landing | DataFrame", label: str = DEFAULT_LABEL) -> DataFrame:
    """Cleaned rows of the newest delivery; raises ``FeedHeaderError`` if its header lacks a
    feed column (before anything is written)."""
    landing = as_landing(lines)
    return _snapshot_from(*_parsed_with_header(landing.lines([_newest_path(landing)])), label)


def load_snapshot(lines: "Landing | DataFrame", staging_table: "str | DatabaseTable",
                  label: str = DEFAULT_LABEL, quarantine_table: str | None = None,
                  counts: Observation | None = None) -> str:
    """Replace the staging table with the cleaned newest delivery; returns the new version, or
    the name of a database table (see ``truncate_reload`` for what a load does there).

    The header is validated before anything is written, and the new version becomes current
    only once fully committed, so an unreadable or incomplete delivery leaves staging as it was.
    A header-only delivery empties staging. With ``quarantine_table``, the records the load
    skips (more fields than the header) are stored there too, as a new version. ``counts`` observes
    how many records the load writes (``loaded``) and skips (``skipped``).
    """
    landing = as_landing(lines)
    with _held(landing.lines([_newest_path(landing)]), landing) as newest:
        feed, header = _parsed_with_header(newest)
        rows = _snapshot_from(ops.observed(feed, counts) if counts else feed, header, label)
        if isinstance(staging_table, DatabaseTable):
            truncate_reload(rows, staging_table)
            version = staging_table.name
        else:
            version = replace_table(rows, staging_table)
        if quarantine_table:
            replace_table(_skipped(feed), quarantine_table)
        return version


def convert_newest_to_parquet(lines: "Landing | DataFrame", dest_table: str) -> str:
    """Write the newest delivery as Parquet with all its columns, as named in its header and
    in file order, values as text and nulls kept; returns the committed version folder."""
    landing = as_landing(lines)
    with _held(landing.lines([_newest_path(landing)]), landing) as newest:
        feed, header = _parsed_with_header(newest)
        if not header or any(not name for name in header) or len(set(header)) != len(header):
            raise ops.FeedHeaderError(f"header {header!r} cannot name Parquet columns")
        rows = feed.surviving.select(*[value_at(i).alias(name) for i, name in enumerate(header)])
        return replace_table(rows, dest_table)


# Every delivery ----------------------------------------------------------------------------------

def all_records(lines: DataFrame) -> DataFrame:
    """Every surviving record of every delivery: path, line_no, the 20 feed columns by name."""
    return feed_values(ops.parse_feed(lines).surviving)


def bad_lines(lines: DataFrame) -> DataFrame:
    """Records dropped for having more fields than their file's header."""
    return _skipped(ops.parse_feed(lines))


def _skipped(feed: ops.ParsedFeed) -> DataFrame:
    return dropped_records(feed.parsed).select(
        "path", "line_no", F.col("field_count").cast("int").alias("field_count"),
        F.col("header_count").cast("int").alias("header_count"), "record")


def quarantine_bad_lines(lines: DataFrame, quarantine_table: str) -> str:
    """Store the dropped records beside the load, for audit; returns the version folder."""
    return replace_table(bad_lines(lines), quarantine_table)


def header_check(lines: DataFrame) -> DataFrame:
    return ops.header_report(ops.parse_feed(lines))


def null_token_profile(lines: DataFrame) -> DataFrame:
    return ops.null_profile(ops.parse_feed(lines))


#: What identifies a delivery: a file that changes counts as another one.
DELIVERY = "path string, modified_at timestamp"


def _handled(spark: SparkSession, log: str) -> DataFrame:
    """path, modified_at of the deliveries that a log has taken in."""
    return read_log(spark, log, "r", DELIVERY + ", is_delivery boolean").where("is_delivery").drop("is_delivery")


@contextmanager
def _new_deliveries(source: "Landing | DataFrame", log: str) -> Iterator[tuple[DataFrame, DataFrame]]:
    """The deliveries that ``log`` hasn't taken in (path, modified_at), chosen from the listing alone,
    and their numbered lines, held for the duration of the block."""
    landing = as_landing(source)
    handled = _handled(landing.files.sparkSession, log)
    new = lookup(landing.files.select("path", "modified_at").join(handled, ["path", "modified_at"], "left_anti"))
    with _held(landing.lines_of(new), landing) as lines:
        yield new, lines


def _take_in(deliveries: DataFrame, log: str, rows: DataFrame | None = None) -> None:
    """Store ``rows`` and the fact that ``deliveries`` are handled, in one commit: either both are
    there after a crash or neither."""
    entry = deliveries.withColumn("is_delivery", F.lit(True))
    if rows is not None:
        entry = entry.unionByName(rows.withColumn("is_delivery", F.lit(False)), allowMissingColumns=True)
    write_once(entry, log, "r", uuid.uuid4().hex)


def _stored_rows(spark: SparkSession, log: str, schema: StructType) -> DataFrame:
    return read_log(spark, log, "r", StructType(schema.fields + [StructField("is_delivery", BooleanType())])) \
        .where("NOT is_delivery").drop("is_delivery")


def append_history(lines: "Landing | DataFrame", history_log: str) -> tuple[list[str], list[str]]:
    """Append every delivery not yet in the history, each stamped with the dates in its own
    file name; repeated rows stay. One commit per run takes in all new deliveries, so each (path and
    modification time) is written once, also across restarts. Deliveries lacking feed columns give
    no rows and are reported once. Returns (appended paths oldest first, skipped paths)."""
    with _new_deliveries(lines, history_log) as (new, read):
        if new.isEmpty():
            return [], []
        feed = ops.parse_feed(read)
        _take_in(new, history_log, ops.history_rows(feed).select("path", *STAGING_COLUMNS))
        complete = ops.loadable(feed.headers).select("path", F.lit(True).alias("complete"))
        found = new.join(complete, "path", "left").orderBy(modified_second(), "path").collect()
        skipped = [r["path"] for r in found if not r["complete"]]
        if skipped:
            log.warning("history skips deliveries without all feed columns: %s", skipped)
        return [r["path"] for r in found if r["complete"]], skipped


def read_history(spark: SparkSession, history_log: str) -> DataFrame:
    return _stored_rows(spark, history_log, HISTORY_SCHEMA)


def history(lines: DataFrame) -> DataFrame:
    """The rows ``append_history`` stores, with line_no and modified_second, computed directly."""
    return ops.history_rows(ops.parse_feed(lines))


def delivery_changes(source: "Landing | DataFrame", probe: int = 4) -> DataFrame:
    """Subscribers added or removed between the two newest loadable deliveries. Headers are
    read newest first, ``probe`` files at a time, until two loadable deliveries are found."""
    landing = as_landing(source)
    newest_first = [r["path"] for r in reversed(_listing(landing))]
    loadable: list[str] = []
    for start in range(0, len(newest_first), probe):
        batch = newest_first[start:start + probe]
        headers = _headers(landing.lines(batch))
        loadable += [p for p in batch if headers.get(p) and not _missing(headers[p])]
        if len(loadable) >= 2:
            break
    if not loadable:
        raise FileNotFoundError("no loadable delivery")
    wanted = loadable[:2]
    rows = history(landing.lines(wanted))
    return ops.delivery_diff(rows, wanted[0], wanted[1] if len(wanted) > 1 else None)


ORDER_COLUMNS = ("modified_second", "path", "line_no")


def merge_latest_subscribers(lines: "Landing | DataFrame", current_table: str, applied_log: str) -> str:
    """Merge every delivery not yet applied into the per-msisdn current table; returns the
    current version. The table keeps each row's delivery order (modified second, path,
    line_no), so merging is a ``max_by`` per msisdn, and re-applying a delivery (after a crash
    between the merge and its record in ``applied_log``) changes nothing.
    """
    with _new_deliveries(lines, applied_log) as (new, read):
        spark = read.sparkSession
        existing = current_version(spark, current_table)
        if existing and new.isEmpty():
            return existing
        candidates = history(read).select(*ORDER_COLUMNS, *STAGING_COLUMNS)
        if existing:
            candidates = candidates.unionByName(spark.read.parquet(existing))
        version = replace_table(ops.latest_per_subscriber(candidates, keep=ORDER_COLUMNS), current_table)
        _take_in(new, applied_log)
        return version


STATUS_SCHEMA = StructType([StructField("msisdn", StringType()), StructField("path", StringType()),
                            StructField("modified_second", TimestampType()),
                            StructField("mvpn_status", StringType())])


def append_delivery_statuses(lines: "Landing | DataFrame", status_log: str) -> list[str]:
    """Record each new delivery's per-subscriber mvpn_status, once per delivery (also across
    restarts); returns the paths taken in."""
    with _new_deliveries(lines, status_log) as (new, read):
        if not new.isEmpty():
            _take_in(new, status_log, ops.delivery_statuses(history(read)))
        return [r["path"] for r in new.orderBy(modified_second(), "path").collect()]


def read_status_changes(spark: SparkSession, status_log: str) -> DataFrame:
    """The change history over every delivery recorded so far. Being a view over the
    per-delivery statuses, it stays right when a late delivery with an older mtime arrives."""
    return ops.changes_from_statuses(_stored_rows(spark, status_log, STATUS_SCHEMA))


# Jobs over the feed_lines table ------------------------------------------------------------------

def latest_feed_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest delivery, the one every snapshot job reads."""
    return latest_file(feed_lines(spark, tables_dir))


def staging_snapshot_load_job(spark: SparkSession, tables_dir: str,
                              label: str = DEFAULT_LABEL, staging_table: str | None = None) -> DataFrame:
    """Load the cleaned newest delivery into staging; returns staging's rows."""
    table = staging_table or run_dir(spark, "staging")
    return spark.read.parquet(load_snapshot(feed_lines(spark, tables_dir), table, label))


def feed_csv_to_parquet_job(spark: SparkSession, tables_dir: str, dest_table: str | None = None) -> DataFrame:
    """Convert the newest delivery to Parquet and read the written dataset back."""
    dest = dest_table or run_dir(spark, "feed_parquet")
    return spark.read.parquet(convert_newest_to_parquet(feed_lines(spark, tables_dir), dest))


def feed_records_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery parsed into records matched by column name."""
    return all_records(feed_lines(spark, tables_dir))


def feed_bad_lines_job(spark: SparkSession, tables_dir: str, quarantine_table: str | None = None) -> DataFrame:
    """Quarantine over-long records of every delivery beside the load; returns them."""
    table = quarantine_table or run_dir(spark, "feed_quarantine")
    return spark.read.parquet(quarantine_bad_lines(feed_lines(spark, tables_dir), table))


def feed_header_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header validation and record counts for every delivery."""
    return header_check(feed_lines(spark, tables_dir))


def feed_null_token_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts per delivery and feed column."""
    return null_token_profile(feed_lines(spark, tables_dir))


def feed_history_append_job(spark: SparkSession, tables_dir: str, history_log: str | None = None) -> DataFrame:
    """Append every delivery to the staging history (each once); returns the history."""
    table = history_log or run_dir(spark, "staging_history")
    append_history(feed_lines(spark, tables_dir), table)
    return read_history(spark, table)


def feed_delivery_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers added or removed by the newest loadable delivery."""
    return delivery_changes(feed_lines(spark, tables_dir))


def subscriber_latest_upsert_job(spark: SparkSession, tables_dir: str, current_table: str | None = None) -> DataFrame:
    """Merge every delivery into the current-subscriber table; returns its 21 staging columns."""
    base = current_table or run_dir(spark, "subscribers")
    version = merge_latest_subscribers(feed_lines(spark, tables_dir), base + "/current", base + "/applied")
    return spark.read.parquet(version).select(*STAGING_COLUMNS)


def subscriber_status_history_job(spark: SparkSession, tables_dir: str,
                                  status_log: str | None = None) -> DataFrame:
    """Record every delivery's statuses (each once) and return the mvpn_status changes."""
    log_dir = status_log or run_dir(spark, "subscriber_statuses")
    append_delivery_statuses(feed_lines(spark, tables_dir), log_dir)
    return read_status_changes(spark, log_dir)


def subscriber_company_moves_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers whose company code changes from one delivery of transfers to the next."""
    return ops.company_moves(ops.parse_feed(read_table(spark, tables_dir, "transfer_feed_lines")))

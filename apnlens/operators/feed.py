"""Feed deliveries: parsing, validation and the cleaned staging shape.

All functions take numbered lines (``path, modified_at, line_no, line``) of one or more
deliveries; see ``apnlens.sources.landing``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from apnlens.functions.feed_schema import (FEED_COLUMNS, FILE_DATE, NULL_TOKENS, STAGING_COLUMNS,
                                           delivery_label, filled)
from apnlens.operators.landing_files import landing_files
from apnlens.operators.lookups import lookup
from apnlens.operators.records import (MOST_HEADERS, assemble_records, extra_columns, file_headers,
                                       missing_feed_columns, parsed_records, surviving_records,
                                       value_by_name)


class FeedHeaderError(ValueError):
    """A delivery's header lacks feed columns, so it cannot be loaded."""


@dataclass(frozen=True)
class ParsedFeed:
    """Lazy views of parsed deliveries."""

    files: DataFrame    # path, modified_at, modified_second, line_count
    headers: DataFrame  # path, modified_second, header, header_count, has_bom, feed_positions
    parsed: DataFrame   # path, line_no, record, raw, field_count, and the columns of headers

    @property
    def surviving(self) -> DataFrame:
        return surviving_records(self.parsed)


def parse_feed(lines: DataFrame) -> ParsedFeed:
    headers = lookup(file_headers(lines), MOST_HEADERS)
    return ParsedFeed(landing_files(lines), headers, parsed_records(assemble_records(lines), headers))


def observed(feed: ParsedFeed, counts: Observation) -> ParsedFeed:
    """``feed``, whose records ``counts`` counts while they are written: ``loaded`` survive, ``skipped``
    are dropped for having more fields than their header."""
    dropped = F.col("field_count") > F.col("header_count")
    return replace(feed, parsed=feed.parsed.observe(
        counts, F.count_if(~dropped).alias("loaded"), F.count_if(dropped).alias("skipped")))


def header_report(feed: ParsedFeed) -> DataFrame:
    """Per file: has_bom, column_count, missing_columns, extra_columns, record_count, loadable."""
    counts = feed.surviving.groupBy("path").agg(F.count(F.lit(1)).alias("record_count"))
    empty = F.array().cast("array<string>")
    header = F.coalesce(F.col("header"), empty)
    return (feed.files.select("path")
            .join(feed.headers, "path", "left")
            .join(counts, "path", "left")
            .select("path",
                    F.coalesce(F.col("has_bom"), F.lit(False)).alias("has_bom"),
                    F.size(header).cast("int").alias("column_count"),
                    missing_feed_columns(header).alias("missing_columns"),
                    extra_columns(header).alias("extra_columns"),
                    F.coalesce(F.col("record_count"), F.lit(0)).cast("bigint").alias("record_count"),
                    (F.size(missing_feed_columns(header)) == 0).alias("loadable")))


def loadable(parsed: DataFrame) -> DataFrame:
    """Records, or headers, of files whose header holds all 20 feed columns."""
    return parsed.where(F.forall("feed_positions", lambda position: position > 0))


def staging_rows(parsed: DataFrame, label: str | None) -> DataFrame:
    """Cleaned staging rows: 20 feed columns by name, nulls filled, then FileDate.

    With ``label`` None, FileDate is the delivery's own date pair taken from its file name.
    """
    stamp = F.lit(label) if label is not None else delivery_label(F.col("path"))
    return parsed.select(*[filled(c, value_by_name(c)) for c in FEED_COLUMNS],
                         stamp.alias(FILE_DATE))


def history_rows(feed: ParsedFeed) -> DataFrame:
    """Rows of every loadable delivery: path, line_no, modified_second, then the staging columns
    with FileDate from each file name."""
    return loadable(feed.surviving).select("path", "line_no", "modified_second",
                                           *[filled(c, value_by_name(c)) for c in FEED_COLUMNS],
                                           delivery_label(F.col("path")).alias(FILE_DATE))


def null_profile(feed: ParsedFeed) -> DataFrame:
    """Per file and feed column present in its header: surviving records and nulls among them."""
    counts = feed.surviving.groupBy("path").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(value_by_name(c).isNull()).alias("n_" + c) for c in FEED_COLUMNS])
    per_column = F.create_map(*[x for c in FEED_COLUMNS for x in (F.lit(c), F.col("n_" + c))])
    present = F.filter(F.array(*[F.lit(c) for c in FEED_COLUMNS]),
                       lambda c: F.array_contains(F.col("header"), c))
    return (feed.headers.select("path", F.explode(present).alias("column_name"))
            .join(counts, "path", "left")
            .select("path", "column_name",
                    F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
                    F.coalesce(F.element_at(per_column, F.col("column_name")), F.lit(0))
                    .cast("bigint").alias("nulls")))


def latest_per_subscriber(history: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per msisdn: its record from the newest delivery holding it (modified second,
    then path), and within that delivery the record with the greatest line_no.

    A ``max_by`` aggregation, merged map-side, so a hot msisdn (such as '0' from filled nulls)
    costs one partial row per task.
    """
    order = F.struct("modified_second", "path", "line_no")
    columns = list(keep) + list(STAGING_COLUMNS)
    return (history.groupBy("msisdn")
            .agg(F.max_by(F.struct(*columns), order).alias("r"))
            .select(*[F.col("r." + c).alias(c) for c in columns]))


def delivery_statuses(history: DataFrame) -> DataFrame:
    """msisdn, path, modified_second, mvpn_status: each subscriber's status in each delivery
    holding it (the record with the greatest line_no)."""
    return (history.groupBy("msisdn", "path", "modified_second")
            .agg(F.max_by("mvpn_status", "line_no").alias("mvpn_status")))


def changes_from_statuses(per_delivery: DataFrame) -> DataFrame:
    """The change history from ``delivery_statuses`` rows. After the reduction to one row per
    (msisdn, delivery), a window per msisdn holds at most one row per delivery, even for a hot
    msisdn such as '0' (filled nulls)."""
    by_subscriber = Window.partitionBy("msisdn").orderBy("modified_second", "path")
    return (per_delivery
            .withColumn("previous_status", F.lag("mvpn_status").over(by_subscriber))
            .withColumn("first", F.row_number().over(by_subscriber) == 1)
            .where(F.col("first") | ~F.col("mvpn_status").eqNullSafe(F.col("previous_status")))
            .select("msisdn", "path", F.col("modified_second").alias("valid_from"),
                    "mvpn_status", "previous_status"))


def company_moves(feed: ParsedFeed) -> DataFrame:
    """msisdn, path, moved_at, old_code, new_code: one row per delivery that shows a subscriber under
    another company code than the last earlier delivery that has the subscriber.

    Records without msisdn or code are left out, since a missing code is no move. Within a delivery
    a subscriber's last record counts.
    """
    code = F.trim(value_by_name("economic_code_"))
    rows = (loadable(feed.surviving)
            .select("path", "line_no", F.col("modified_second").alias("moved_at"),
                    value_by_name("msisdn").alias("msisdn"),
                    F.when((code != "") & ~code.isin(*NULL_TOKENS), code).alias("code"))
            .where(F.col("msisdn").isNotNull() & F.col("code").isNotNull()))
    by_subscriber = Window.partitionBy("msisdn").orderBy("moved_at", "path")
    return (rows.groupBy("msisdn", "moved_at", "path").agg(F.max_by("code", "line_no").alias("new_code"))
            .withColumn("old_code", F.lag("new_code").over(by_subscriber))
            .where(F.col("new_code") != F.col("old_code"))
            .select("msisdn", "path", "moved_at", "old_code", "new_code"))


def delivery_diff(history: DataFrame, newest: str, previous: str | None) -> DataFrame:
    """msisdn and change ('added' or 'removed') between two deliveries, by distinct msisdn."""
    def keys(path: str | None, flag: str) -> DataFrame:
        rows = history.where(F.col("path") == F.lit(path)) if path else history.limit(0)
        return rows.select("msisdn").distinct().withColumn(flag, F.lit(True))

    both = keys(newest, "in_new").join(keys(previous, "in_old"), "msisdn", "full")
    return (both.where(F.col("in_new").isNull() | F.col("in_old").isNull())
            .select("msisdn", F.when(F.col("in_new"), F.lit("added"))
                    .otherwise(F.lit("removed")).alias("change")))


__all__ = [
    "FeedHeaderError", "ParsedFeed", "changes_from_statuses", "delivery_diff",
    "delivery_statuses", "header_report", "history_rows", "latest_per_subscriber",
    "loadable", "null_profile", "parse_feed", "staging_rows",
]

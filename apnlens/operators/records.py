"""CSV records from numbered lines, and the feed's per-file headers.

A record starts on a line that is neither inside a quoted value nor blank; a quoted value left
open at the end of a line continues on the next one. A quote opens a value only at the start of a
field; elsewhere it is text.

Almost every record is one line and is parsed where it lies. Which lines are not follows from the
lines with quotes alone, since others change nothing. Whether a line leaves a value open depends on
whether it began inside one, so each has two answers. Lines with one answer for both settle the
state; between them it turns over with every line whose answers are the opposite of its beginning.
The state before a line thus follows from the last settling line and a running count of turns.
It is found without the lines' text and in two levels, so no file is ever funnelled through one
task: within blocks of ``block_lines``, and across blocks from one small row for each. Only the
lines of records that span several lines are moved, to be joined.

Parsing rules: a line may end in CRLF or LF; line 0, minus a leading U+FEFF, is the header; blank lines outside quotes are
skipped; a record with more fields than its file's header is dropped (see ``dropped_records``);
missing trailing fields are null; empty fields and the null tokens are null; values stay text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apnlens.functions.csv_fields import clean_value, header_names, open_after, raw_fields
from apnlens.functions.feed_schema import BOM, FEED_COLUMNS
from apnlens.operators.landing_files import modified_second
from apnlens.operators.lookups import lookup
from apnlens.session import shared_dir

BLOCK_LINES = 1 << 20
#: Most files whose headers, of about a kilobyte each, go to every executor.
MOST_HEADERS = 50_000


def without_cr(line: Column) -> Column:
    """The line without a carriage return before its newline (CRLF files)."""
    return F.regexp_replace(line, r"\r\z", "")


def _with_state(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """Add to ``rows`` (``settles``: the state after a row that doesn't depend on the one before,
    else null; ``turns``: 1 if the row turns the state over) what the state after each row follows
    from: ``settled``, the state at the group's start that the last settling row is as good as (null
    if there is none yet), and ``turned``, the turns since that start. ``settled_before`` leaves the
    row itself out."""
    so_far = Window.partitionBy(*group).orderBy(order)
    up_to, before = (so_far.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    counted = rows.withColumn("turned", F.sum("turns").over(up_to))
    anchor = F.when(F.col("settles").isNotNull(), F.struct(order, ((F.col("settles") + F.col("turned")) % 2).alias("state")))
    return counted.select("*", F.max(anchor).over(up_to)["state"].alias("settled"),
                          F.max(anchor).over(before)["state"].alias("settled_before"))


def _state_at_start(placed: DataFrame) -> DataFrame:
    """path, block, start: whether each block begins inside a quoted value (1) or not (0), from
    ``_with_state`` of its lines."""
    last = placed.groupBy("path", "block").agg(F.max_by(F.struct("settled", "turned"), "line_no").alias("last"))
    blocks = _with_state(last.select(
        "path", "block", ((F.col("last.settled") + F.col("last.turned")) % 2).alias("settles"),
        F.when(F.col("last.settled").isNull(), F.col("last.turned")).otherwise(0).alias("turns")), ["path"], "block")
    return blocks.select("path", "block", _state_before(F.lit(0)).alias("start"))


def _state_before(start: Column) -> Column:
    """The state before a row of ``_with_state`` whose group begins in the state ``start``."""
    return (F.coalesce("settled_before", start) + F.col("turned") - F.col("turns")) % 2


def long_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """path, start, end: first and last line of every record that spans several lines. ``end`` is null
    if a file ends inside a quoted value, which then holds the rest of the file."""
    outside, inside = F.col("from_outside"), F.col("from_inside")
    quoted = lines.where(F.contains("line", F.lit('"'))).select(
        "path", "line_no", F.floor(F.col("line_no") / F.lit(block_lines)).alias("block"),
        open_after(F.col("line"), False).cast("int").alias("from_outside"),
        open_after(F.col("line"), True).cast("int").alias("from_inside"))
    several_blocks = not lines.where(F.col("line_no") >= block_lines).isEmpty()
    if several_blocks:
        shared_dir(lines.sparkSession)
        quoted = quoted.checkpoint()  # read several times below, and far smaller than the lines
    placed = _with_state(quoted.withColumns({
        "settles": F.when(outside == inside, outside), "turns": (outside > inside).cast("int")}), ["path", "block"], "line_no")
    if several_blocks:
        placed = placed.join(_state_at_start(placed), ["path", "block"])
    before = _state_before(F.col("start") if several_blocks else F.lit(0))
    changes = placed.withColumn("opens", before == 0) \
        .where(F.when(F.col("opens"), outside == 1).otherwise(inside == 0))

    in_block, in_file = (Window.partitionBy(*group).orderBy("line_no") for group in (["path", "block"], ["path"]))
    paired = changes.select("path", "line_no", "opens", F.lead("line_no").over(in_block).alias("end"),
                            F.lag("line_no").over(in_block).alias("earlier"))
    if several_blocks:
        # Openings and closings take turns, so at most one of each is left alone in a block.
        alone = F.when(F.col("opens"), F.col("end").isNull()).otherwise(F.col("earlier").isNull())
        paired = paired.where(~alone).unionByName(paired.where(alone).withColumn("end", F.lead("line_no").over(in_file)))
    return paired.where("opens").select("path", F.col("line_no").alias("start"), "end")


def assemble_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """path, line_no (of the record's first line), record (its lines joined by '\\n').

    The lines of records that span several lines are found at once; the records themselves are lazy.
    """
    ends = lines.groupBy("path").agg(F.max("line_no").alias("last_line"))
    members = lookup(long_records(lines, block_lines).join(ends, "path").select(
        "path", F.explode(F.sequence("start", F.coalesce("end", "last_line"))).alias("line_no"),
        F.col("start").alias("record_no")))
    line = F.col("line")
    single = (lines.where(~line.rlike(r"^[ \t]*\r?\z")).join(members, ["path", "line_no"], "left_anti")
              .select("path", "line_no", without_cr(line).alias("record")))
    several = (lines.join(members, ["path", "line_no"]).groupBy("path", "record_no")
               .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("lines"))
               .select("path", F.col("record_no").alias("line_no"),
                       without_cr(F.array_join(F.col("lines.line"), "\n")).alias("record")))
    return single.unionByName(several)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: path, modified_second, header (names on line 0), header_count, has_bom, and
    feed_positions (1-based position of each feed column in the header, 0 if absent).

    Reads line 0 of each file only, a filter that reaches the scan.
    """
    head = lines.where(F.col("line_no") == 0).withColumn("line", without_cr(F.col("line")))
    header = header_names(F.col("line"))
    positions = F.array(*[F.array_position(header, F.lit(c)).cast("int") for c in FEED_COLUMNS])
    return head.select(
        "path", modified_second().alias("modified_second"),
        header.alias("header"),
        F.size(header).alias("header_count"),
        F.col("line").startswith(BOM).alias("has_bom"),
        positions.alias("feed_positions"))


def parsed_records(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Data records with their fields as in the file (``raw``) and their file's ``headers``.
    ``value_by_name`` and ``value_at`` read ``raw`` and clean only the fields picked."""
    data = records.where(F.col("line_no") > 0).withColumn("raw", raw_fields(F.col("record"))) \
        .withColumn("field_count", F.coalesce(F.size("raw"), F.lit(0)))
    return data.join(headers, "path")


def surviving_records(parsed: DataFrame) -> DataFrame:
    """Records with no more fields than their file's header."""
    return parsed.where(F.col("field_count") <= F.col("header_count"))


def dropped_records(parsed: DataFrame) -> DataFrame:
    """Records with more fields than their file's header (the ones a load skips)."""
    return parsed.where(F.col("field_count") > F.col("header_count"))


def value_by_name(name: str) -> Column:
    """The record's value for header column ``name``; null if absent or beyond a short record.
    Feed columns use the positions computed once per file with the header."""
    if name in FEED_COLUMNS:
        position = F.col("feed_positions")[FEED_COLUMNS.index(name)]
    else:
        position = F.array_position(F.col("header"), F.lit(name)).cast("int")
    return clean_value(F.get("raw", position - 1))


def value_at(index: int) -> Column:
    """The record's value at 0-based ``index``; null beyond a short record."""
    return clean_value(F.get("raw", F.lit(index)))


def feed_values(parsed: DataFrame, keep: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """``keep`` columns then the 20 feed columns, matched by exact header name."""
    return parsed.select(*keep, *[value_by_name(c).alias(c) for c in FEED_COLUMNS])


def missing_feed_columns(header: Column) -> Column:
    """Feed columns absent from ``header``, in feed order."""
    return F.filter(F.array(*[F.lit(c) for c in FEED_COLUMNS]),
                    lambda c: ~F.array_contains(header, c))


def extra_columns(header: Column) -> Column:
    """Header names that are not feed columns, in header order."""
    feed = F.array(*[F.lit(c) for c in FEED_COLUMNS])
    return F.filter(header, lambda h: ~F.array_contains(feed, h))

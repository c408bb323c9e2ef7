"""CSV tokenising as column expressions, so parsing stays inside the JVM and splits freely.

Dialect: comma separated, double quotes quote, a doubled quote inside quotes is a literal
quote, and quoted fields may contain commas and newlines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from apnlens.functions.feed_schema import BOM, NULL_TOKENS

# A quoted run (doubled quotes allowed inside), without backtracking, so length is no limit.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'

# One field after its separating comma: a quoted run with any text up to the next comma, or any
# run of non-commas. Records are matched with a comma put in front, so every match consumes at
# least its separator and no field is ever an empty match (which the regex engine would step over).
FIELD_PATTERN = rf',({QUOTED}[^,]*+|[^,]*+)'

# Whole fields only: a quote opens a value at the start of a field and is text anywhere else.
CLOSED_LINE = rf'^(?:,(?:{QUOTED}[^,]*+|(?!")[^,]*+))*+\z'


def open_after(line: Column, inside: bool) -> Column:
    """Whether a quoted value is open at the end of ``line``, if the line begins ``inside`` one."""
    text = F.concat(F.lit(',"' if inside else ","), line)
    return F.when(F.contains(line, F.lit('"')), ~text.rlike(CLOSED_LINE)).otherwise(F.lit(inside))


def raw_fields(record: Column) -> Column:
    """The record split into fields, still quoted as in the file."""
    quoted = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    return F.when(F.contains(record, F.lit('"')), quoted).otherwise(F.split(record, ","))


def unquote(field: Column) -> Column:
    """Strip the quotes around a value and undo doubled quotes; text after the closing quote stays."""
    parts = rf'(?s)^({QUOTED})(.*)$'
    run, rest = F.regexp_extract(field, parts, 1), F.regexp_extract(field, parts, 2)
    inner = F.replace(F.substring(run, F.lit(2), F.length(run) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"') & (run != ""), F.concat(inner, rest)).otherwise(field)


def clean_value(field: Column, null_tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """One raw field as a value: unquoted; empty fields and null tokens (exact match) are null.
    Plain expressions, so it compiles into the surrounding generated code."""
    text = unquote(field)
    return F.when((text == "") | text.isin(*null_tokens), F.lit(None)).otherwise(text)


def header_names(record: Column) -> Column:
    """Column names of a header record, after removing a leading byte-order mark."""
    text = F.regexp_replace(record, "^" + BOM, "")
    return F.transform(raw_fields(text), unquote)

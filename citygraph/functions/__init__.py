"""Scalar column functions. Every one is a native Spark expression, so it runs inside
whole-stage code generation and never crosses into Python."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace: every character for which Python's str.isspace() holds (29 of them).
WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())

# A point literal: Point(longitude latitude), any case, optional blanks inside the parentheses.
POINT_PATTERN = r"(?i)^point\(\s*([^\s()]+)\s+([^\s()]+)\s*\)$"

DOUBLE_INF = float("inf")


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def entity_id(iri: Column | str) -> Column:
    """The text after the last '/', or all of it when there is none."""
    return F.substring_index(col_(iri), "/", -1)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (plain trim removes spaces only)."""
    return F.btrim(col_(text), F.lit(WHITESPACE))


def blank_to_null(text: Column | str) -> Column:
    """Null for a null or '' value, else the value."""
    return F.nullif(col_(text), F.lit(""))


def finite_or_null(x: Column) -> Column:
    """The double unless it is NaN or infinite."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(DOUBLE_INF)), x)


def parse_double(text: Column | str) -> Column:
    """Parse text as a finite double; null when it does not parse or is NaN or infinite."""
    return finite_or_null(col_(text).try_cast("double"))


def point_lon(wkt: Column | str) -> Column:
    """Longitude of a point literal (the first number), null when the literal is not valid."""
    return _point_part(wkt, 1, 2)


def point_lat(wkt: Column | str) -> Column:
    """Latitude of a point literal (the second number), null when the literal is not valid."""
    return _point_part(wkt, 2, 1)


def _point_part(wkt: Column | str, idx: int, other: int) -> Column:
    mine = parse_double(F.regexp_extract(col_(wkt), POINT_PATTERN, idx))
    theirs = parse_double(F.regexp_extract(col_(wkt), POINT_PATTERN, other))
    return F.when(theirs.isNotNull(), mine)


def parse_count(text: Column | str) -> Column:
    """A population: stripped text parsed as a finite double, truncated toward zero, within bigint.
    '1.9' gives 1 and '1e3' gives 1000; blank, non-finite or too large values give null."""
    number = parse_double(strip(text))
    return F.when(_in_bigint(number), number).try_cast("bigint")


def _in_bigint(number: Column) -> Column:
    return (number >= F.lit(-2.0 ** 63)) & (number < F.lit(2.0 ** 63))


def count_problem(text: Column | str) -> Column:
    """Why a population text is unusable: 'blank', 'not_finite', 'too_large', 'unparsable', or null."""
    s = strip(text)
    d = s.try_cast("double")
    return (
        F.when(s == "", F.lit("blank"))
        .when(d.isNull(), F.lit("unparsable"))
        .when(F.isnan(d) | (F.abs(d) == F.lit(DOUBLE_INF)), F.lit("not_finite"))
        .when(~_in_bigint(d), F.lit("too_large"))
    )


def prefer_new(new: Column, old: Column, empty) -> Column:
    """The new value unless it is null or equal to ``empty``; then the old one."""
    return F.coalesce(F.nullif(new, F.lit(empty)), old)


def run_stamp(ts: Column | str) -> Column:
    """A timestamp as UTC text to the second, such as 2026-04-08T14:30:00Z."""
    return F.date_format(col_(ts), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def file_name(language: Column | str) -> Column:
    """The document file name of a language."""
    return F.concat(col_(language), F.lit("_cities.json"))


def floor_pct(n: Column | str, total: Column | str) -> Column:
    """Whole percentage rounded down: 2 of 3 is 66."""
    return F.floor(F.lit(100) * col_(n) / col_(total)).cast("bigint")


def encode(value: Column) -> Column:
    """JSON text of a struct with nulls written out and non-ASCII text left unescaped."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def missing_text(c: Column | str) -> Column:
    """True when a text attribute is null or ''."""
    return col_(c).isNull() | (col_(c) == "")


def missing_count(c: Column | str) -> Column:
    """True when a count attribute is null or 0."""
    return col_(c).isNull() | (col_(c) == 0)

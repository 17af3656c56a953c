"""Declared schemas of every table the jobs read or write. Schemas are never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STATEMENTS = _struct(("subject", S), ("predicate", S), ("object", S), ("lang", S), ("loaded_at", TS))

EDITS = _struct(("arrival", L), ("action", S), ("subject", S), ("predicate", S), ("object", S), ("lang", S), ("changed_at", TS))

CITY_FIELDS = [
    ("city_id", S), ("city_name", S), ("language", S), ("latitude", D), ("longitude", D),
    ("country", S), ("country_code", S), ("admin_region", S), ("population", L),
]
CITY = _struct(*CITY_FIELDS)
CITY_COLUMNS = [n for n, _ in CITY_FIELDS]
# Columns a stored record must carry.
REQUIRED_COLUMNS = ["city_id", "city_name", "language", "latitude", "longitude"]
# Columns compared between two versions of one record.
VALUE_COLUMNS = ["city_name", "latitude", "longitude", "country", "country_code", "admin_region",
                 "population"]

SNAPSHOT = _struct(("snapshot_id", L), *CITY_FIELDS)
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT.fields]
RUNS = _struct(("snapshot_id", L), ("language", S), ("record_count", L), ("fetched_at", TS))

LANGUAGES = _struct(("language", S), ("position", T.IntegerType()))

# Saved replies of the four lookups: every value is text, plus the reply order and save time.
REPLY_VALUE_COLUMNS = {
    "core": ["label", "lat", "lon"],
    "country": ["countryLabel"],
    "population": ["pop"],
    "admin": ["adminLabel"],
}


def reply_schema(kind: str) -> T.StructType:
    values = [(c, S) for c in REPLY_VALUE_COLUMNS[kind]]
    return _struct(("ord", L), ("language", S), ("city", S), *values, ("fetched_at", TS))


def reply_csv_schema(kind: str) -> T.StructType:
    """The columns of a saved reply file: the city then its values, all text."""
    return _struct(("city", S), *[(c, S) for c in REPLY_VALUE_COLUMNS[kind]])


DOCUMENTS = _struct(("doc_path", S), ("language", S), ("exported_at", TS), ("body", S))

TABLES = {
    "statement_log": EDITS,
    "kg_statements": STATEMENTS,
    "core_rows": reply_schema("core"),
    "country_rows": reply_schema("country"),
    "population_rows": reply_schema("population"),
    "admin_rows": reply_schema("admin"),
    "city_snapshots": SNAPSHOT,
    "snapshot_runs": RUNS,
    "city_documents": DOCUMENTS,
    "language_codes": LANGUAGES,
}

"""Reading the input tables of a folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygraph import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of ``root`` with its declared schema; extra stored columns are ignored."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def statements(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "kg_statements")


def language_list(languages: DataFrame) -> list[str]:
    """The requested languages in their order."""
    ranked = languages.select("language", "position").where(F.col("language").isNotNull())
    rows = ranked.distinct().collect()
    ordered = sorted(rows, key=lambda r: (r["position"] is None, r["position"], r["language"]))
    seen: list[str] = []
    for r in ordered:
        if r["language"] not in seen:
            seen.append(r["language"])
    return seen


def languages(spark: SparkSession, root: str) -> list[str]:
    return language_list(read_table(spark, root, "language_codes"))


def by_language_ranges(cities: DataFrame) -> DataFrame:
    """City rows arranged for a write partitioned by language: a rebalancing shuffle on language, which
    adaptive execution coalesces (small languages share a task) and splits (a large language spreads
    over several tasks), so each task writes few files and no task holds a whole large language;
    files are sorted in export order."""
    return cities.hint("rebalance", "language").sortWithinPartitions("language", "city_id")

"""Jobs that report on the extracted gazetteer of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citygraph.operators import alphabet, graph, ordering, reports
from citygraph.sources.tables import languages, statements

# Run time used when none is given, so that repeated runs of a job give the same text.
DEFAULT_RUN_TIME = "2026-04-08T14:30:00Z"


def _gazetteer(spark: SparkSession, root: str) -> DataFrame:
    return graph.gazetteer(statements(spark, root), languages(spark, root))


def _cities(spark: SparkSession, root: str) -> DataFrame:
    return graph.extract_cities(statements(spark, root), languages(spark, root))


def coverage_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.coverage(_cities(spark, root))


def language_stats(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TIME) -> DataFrame:
    return reports.language_stats(_cities(spark, root), run_ts)


def manifest_totals(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TIME) -> DataFrame:
    return reports.manifest_totals(reports.language_stats(_cities(spark, root), run_ts))


def nest_documents(spark: SparkSession, root: str) -> DataFrame:
    return reports.nest_documents(_cities(spark, root))


def ordered_cities(spark: SparkSession, root: str) -> DataFrame:
    keys = _cities(spark, root).select("language", "city_id")
    return ordering.positions(spark, keys, "language", "city_id")


def name_fallback_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.name_fallback(_gazetteer(spark, root))


def country_city_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.country_city_counts(_cities(spark, root))


def top_cities_by_population(spark: SparkSession, root: str) -> DataFrame:
    english = [x for x in languages(spark, root) if x == "en"]
    return reports.top_cities_by_population(graph.extract_cities(statements(spark, root), english))


def missing_attributes(spark: SparkSession, root: str) -> DataFrame:
    return reports.missing_attributes(_cities(spark, root))


def alphabetical_index(spark: SparkSession, root: str) -> DataFrame:
    """The cities of every language in that language's own alphabetical order."""
    return alphabet.alphabetical_index(spark, _cities(spark, root), languages(spark, root))

"""Jobs that profile, quarantine and audit the statement table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citygraph.operators import approx, edits, graph, hierarchy, levels, names, neighbours, places, quality
from citygraph.sources.tables import languages, read_table, statements


def statement_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.statement_profile(statements(spark, root))


def duplicate_statements(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_statements(statements(spark, root))


def invalid_points(spark: SparkSession, root: str) -> DataFrame:
    return quality.invalid_points(statements(spark, root))


def invalid_populations(spark: SparkSession, root: str) -> DataFrame:
    return quality.invalid_populations(statements(spark, root))


def label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.label_conflicts(statements(spark, root))


def coordinate_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.coordinate_conflicts(statements(spark, root))


def population_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.population_conflicts(statements(spark, root))


def multi_country_cities(spark: SparkSession, root: str) -> DataFrame:
    return quality.multi_country_cities(statements(spark, root))


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.dangling_references(statements(spark, root), languages(spark, root))


def dropped_cities(spark: SparkSession, root: str) -> DataFrame:
    return quality.dropped_cities(statements(spark, root))


def label_tag_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.label_tag_variants(statements(spark, root), languages(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrivals(read_table(spark, root, "statement_log"))


def statement_periods(spark: SparkSession, root: str) -> DataFrame:
    """When each statement held, so that the graph can be read as of any time."""
    return edits.statement_periods(read_table(spark, root, "statement_log"))


def place_name_index(spark: SparkSession, root: str) -> DataFrame:
    return names.place_name_index(spark, statements(spark, root))


def nearest_larger_city(spark: SparkSession, root: str) -> DataFrame:
    """The nearest more populous city of every city, to rank places for maps and catchment areas."""
    return places.nearest_larger(graph.extract_cities(statements(spark, root), ["en"]))


def approx_subjects_per_predicate(spark: SparkSession, root: str) -> DataFrame:
    return approx.subjects_per_predicate(statements(spark, root))


def approx_distinct_labels(spark: SparkSession, root: str) -> DataFrame:
    return approx.distinct_labels(statements(spark, root))


def approx_population_quantiles(spark: SparkSession, root: str) -> DataFrame:
    english = [x for x in languages(spark, root) if x == "en"]
    return approx.population_quantiles(graph.extract_cities(statements(spark, root), english))


def admin_ancestry(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.ancestry(spark, statements(spark, root))


def region_city_counts(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.region_city_counts(spark, statements(spark, root))


def region_name_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How well each region's cities carry a region name in each language of the gazetteer."""
    st = statements(spark, root)
    return hierarchy.region_name_coverage(spark, st, graph.extract_cities(st, languages(spark, root)))


def country_consistency(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.country_consistency(statements(spark, root))


def region_levels(spark: SparkSession, root: str) -> DataFrame:
    """The located-in graph in levels, so that totals can be rolled up region by region."""
    return levels.region_levels(spark, statements(spark, root))


def misplaced_cities(spark: SparkSession, root: str) -> DataFrame:
    """Cities surrounded by cities of other countries, whose coordinate or country is likely wrong."""
    return neighbours.misplaced_cities(statements(spark, root))

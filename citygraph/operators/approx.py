"""Approximate counts and quantiles: one pass, mergeable sketches, no exact distinct shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygraph import functions as fn
from citygraph.operators import graph

# HyperLogLog++ relative standard deviation: 1% keeps estimates well inside 5%.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def subjects_per_predicate(statements: DataFrame) -> DataFrame:
    """Per predicate: exact rows and an estimate of distinct subjects."""
    return statements.groupBy("predicate").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("subject", DISTINCT_RSD).alias("subjects"),
    )


def distinct_labels(statements: DataFrame) -> DataFrame:
    """Per label tag: exact rows and an estimate of distinct stripped texts."""
    rows = statements.where((F.col("predicate") == graph.LABEL) & F.col("lang").isNotNull())
    return rows.groupBy("lang").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(fn.strip("object"), DISTINCT_RSD).alias("labels"),
    )


def population_quantiles(cities: DataFrame, language: str = "en") -> DataFrame:
    """Per country in one language: exact city count and approximate population quartiles, each a
    value of the group."""
    rows = cities.where((F.col("language") == language) & F.col("country").isNotNull()
                        & F.col("population").isNotNull())
    q = F.percentile_approx("population", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    agg = rows.groupBy("country").agg(F.count(F.lit(1)).alias("cities"), q.alias("q"))
    return agg.select("country", "cities", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p75"))

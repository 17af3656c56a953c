"""The located-in hierarchy: ancestors to a fixpoint, city counts per region, and cities whose country
disagrees with their region's."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygraph import functions as fn
from citygraph.operators import graph
from citygraph.operators.joins import DEFAULT_SALTS, salted_lookup
from citygraph.session import checkpoint_root


def located_in_edges(statements: DataFrame) -> DataFrame:
    """Distinct (child, parent) entity ids of located-in statements, self-links ignored."""
    return statements.where(F.col("predicate") == graph.LOCATED_IN).select(
        fn.entity_id("subject").alias("child"), fn.entity_id("object").alias("parent"),
    ).where(F.col("child") != F.col("parent")).distinct()


def ancestry(spark: SparkSession, statements: DataFrame, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Every (entity_id, ancestor_id) reachable by one or more edges, with the least number of edges.

    Breadth-first: each round extends the newest pairs by one edge and keeps the pairs not seen
    before, until a round adds none. A cycle ends because pairs are finite; an entity on a cycle
    reaches itself at the cycle's length. Many entities share the same ancestors, so the extension
    join is salted on the ancestor key, and each round's result is checkpointed to cut the lineage."""
    checkpoint_root(spark)
    edges = located_in_edges(statements).checkpoint()
    step = edges.select(F.col("child").alias("ancestor_id"), F.col("parent").alias("next_id"))
    known = edges.select(F.col("child").alias("entity_id"), F.col("parent").alias("ancestor_id"),
                         F.lit(1).alias("depth")).checkpoint()
    frontier = known
    depth = 1
    while True:
        grown = salted_lookup(frontier.select("entity_id", "ancestor_id"), step, "ancestor_id",
                              "inner", salts=salts, spread_by=["entity_id"])
        fresh = (grown.select("entity_id", F.col("next_id").alias("ancestor_id")).distinct()
                 .join(known.select("entity_id", "ancestor_id"), ["entity_id", "ancestor_id"], "left_anti")
                 .withColumn("depth", F.lit(depth + 1))).checkpoint()
        if fresh.isEmpty():
            break
        known = known.unionByName(fresh)
        frontier = fresh
        depth += 1
    return known


def region_city_counts(spark: SparkSession, statements: DataFrame, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Per region with a city below it: cities directly in it and cities in it at any depth."""
    anc = ancestry(spark, statements, salts).join(
        graph.city_ids(statements).withColumnRenamed("city_id", "entity_id"), "entity_id", "left_semi")
    return anc.groupBy(F.col("ancestor_id").alias("region_id")).agg(
        F.count_if(F.col("depth") == 1).alias("direct"), F.count(F.lit(1)).alias("total"))


def region_name_coverage(spark: SparkSession, statements: DataFrame, cities: DataFrame,
                         salts: int = DEFAULT_SALTS) -> DataFrame:
    """Per region and language: the gazetteer's cities below the region at any depth, how many of
    them carry a region name, and that share.

    The ancestry pairs of cities join the gazetteer rows on the city id, a key unique per language,
    so no key is hot on either side; the counts are partial aggregates before the shuffle on
    (region, language), so a region holding a third of all cities never reaches one task whole."""
    anc = ancestry(spark, statements, salts).select(F.col("entity_id").alias("city_id"), "ancestor_id")
    rows = cities.select("language", "city_id", F.col("admin_region").isNotNull().alias("named"))
    counts = anc.join(rows, "city_id").groupBy(F.col("ancestor_id").alias("region_id"), "language").agg(
        F.count(F.lit(1)).alias("cities"), F.count_if("named").alias("named_cities"))
    return counts.withColumn("share", F.col("named_cities") / F.col("cities"))


def country_consistency(statements: DataFrame, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Cities with a country and a region with countries, where the two sets share no id."""
    cities = graph.city_ids(statements)
    countries = statements.where(F.col("predicate") == graph.COUNTRY).select(
        fn.entity_id("subject").alias("id"), fn.entity_id("object").alias("country_id")).distinct()
    own = countries.withColumnRenamed("id", "city_id").join(cities, "city_id", "left_semi")
    regions = statements.where(F.col("predicate") == graph.LOCATED_IN).select(
        fn.entity_id("subject").alias("city_id"), fn.entity_id("object").alias("id")).distinct() \
        .join(cities, "city_id", "left_semi")
    region_countries = countries.groupBy("id").agg(F.collect_set("country_id").alias("rc"))
    via = salted_lookup(regions, region_countries, "id", "inner", salts=salts, spread_by=["city_id"])
    r = via.select("city_id", F.explode("rc").alias("country_id")).distinct() \
        .groupBy("city_id").agg(F.sort_array(F.collect_list("country_id")).alias("region_countries"))
    c = own.groupBy("city_id").agg(F.sort_array(F.collect_list("country_id")).alias("city_countries"))
    j = c.join(r, "city_id")
    return j.where(~F.arrays_overlap("city_countries", "region_countries")) \
        .select("city_id", "city_countries", "region_countries")

"""Looking entities up by their names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygraph import functions as fn
from citygraph.operators import graph
from citygraph.operators.joins import bounded_broadcast
from citygraph.operators.ordering import positions


def place_name_index(spark: SparkSession, statements: DataFrame) -> DataFrame:
    """Every city that a name can mean, in any language: ``name, city_id, langs, population, rank``.

    Names are stripped and lower-cased. ``rank`` puts the most populous city of a name first, cities of
    unknown population last, equal ones in order of id."""
    named = statements.where(F.col("predicate") == graph.LABEL) \
        .select(F.lower(fn.strip("object")).alias("name"), fn.entity_id("subject").alias("city_id"), "lang").where("name != ''") \
        .groupBy("name", "city_id").agg(F.array_sort(F.collect_set("lang")).alias("langs"))
    rows = named.join(graph.population_lookup(statements), "city_id").select("name", "city_id", "langs", "population")
    largest_first = F.struct(F.col("population").isNull(), F.bitwise_not("population"), "city_id")
    return positions(spark, rows.withColumn("_order", largest_first), "name", "_order").drop("_order")


def codes_by_name(statements: DataFrame) -> DataFrame:
    """The least and greatest code among the entities that carry a label: ``language, country, low, high``."""
    codes = statements.where(F.col("predicate") == graph.COUNTRY_CODE) \
        .select("subject", fn.strip("object").alias("code")).where("code != ''") \
        .groupBy("subject").agg(F.min("code").alias("low"), F.max("code").alias("high"))
    labels = statements.where(F.col("predicate") == graph.LABEL) \
        .select("subject", F.col("lang").alias("language"), fn.strip("object").alias("country")).where("country != ''")
    return labels.join(codes, "subject").groupBy("language", "country").agg(F.min("low").alias("low"), F.max("high").alias("high"))


def with_country_codes(cities: DataFrame, statements: DataFrame, fallback: str = graph.FALLBACK_LANGUAGE) -> DataFrame:
    """``cities`` with blank country codes filled from the name of the country.

    The name is looked up among labels in the row's language and in ``fallback``, neither before the
    other. Only a code that all entities of that name agree on is taken; else the code is null."""
    codes = codes_by_name(statements)
    own = codes.select("language", F.col("country").alias("_name"), F.col("low").alias("_low"), F.col("high").alias("_high"))
    other = codes.where(F.col("language") == fallback).select(
        F.col("country").alias("_name"), F.col("low").alias("_other_low"), F.col("high").alias("_other_high"))
    low, high = F.least("_low", "_other_low"), F.greatest("_high", "_other_high")
    known = F.when(fn.strip("country_code") != "", F.col("country_code"))
    return cities.withColumn("_name", fn.strip("country")) \
        .join(bounded_broadcast(own), ["language", "_name"], "left").join(bounded_broadcast(other), "_name", "left") \
        .withColumn("country_code", F.coalesce(known, F.when(low == high, low))).select(*cities.columns)

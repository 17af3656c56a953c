"""Stored values of the gazetteer held against the graph as it was when they were stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citygraph import functions as fn
from citygraph.operators import graph
from citygraph.operators.joins import DEFAULT_SALTS, bounded_broadcast, salted_lookup

# Stored field: the kind of value that bears it out, and the link to the entity that has it (None: the city itself).
FIELDS = {
    "city_name": ("label", None),
    "latitude": ("latitude", None),
    "longitude": ("longitude", None),
    "country": ("label", graph.COUNTRY),
    "country_code": ("code", graph.COUNTRY),
    "admin_region": ("label", graph.LOCATED_IN),
    "population": ("population", None),
}
_NUMBERS = ("latitude", "longitude", "population")
_KEY = ["snapshot_id", "language", "city_id", "field"]


def given_values(periods: DataFrame) -> DataFrame:
    """``what(entity_id, kind, value), lang, valid_from, valid_to``: what each statement says, numbers as text, while it held."""
    def one(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("value"))

    is_ = lambda predicate: F.col("predicate") == predicate
    said = F.when(is_(graph.LABEL) & F.col("lang").isNotNull(), F.array(one("label", fn.strip("object")))) \
        .when(is_(graph.COORDINATES), F.array(one("latitude", fn.point_lat("object")), one("longitude", fn.point_lon("object")))) \
        .when(is_(graph.POPULATION), F.array(one("population", fn.parse_count("object")))) \
        .when(is_(graph.COUNTRY_CODE), F.array(one("code", fn.strip("object"))))
    tag = F.when(is_(graph.LABEL), F.col("lang")).alias("lang")
    rows = periods.where(F.col("subject").isNotNull()).select(
        fn.entity_id("subject").alias("id"), tag, F.explode(said).alias("said"), "valid_from", "valid_to").where("said.value IS NOT NULL")
    return rows.select(F.struct(F.col("id").alias("entity_id"), "said.kind", "said.value").alias("what"), "lang", "valid_from", "valid_to")


def stored_values(records: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per record and field with a value, with the time its snapshot was taken."""
    taken = runs.groupBy("snapshot_id", "language").agg(F.max("fetched_at").alias("taken_at"))
    cells = [F.struct(F.lit(name).alias("field"), F.lit(kind).alias("kind"), F.lit(link).cast("string").alias("predicate"),
                      F.when(F.col(name) != (F.lit(0) if name in _NUMBERS else F.lit("")), F.col(name).cast("string")).alias("value"))
             for name, (kind, link) in FIELDS.items()]
    return records.join(bounded_broadcast(taken), ["snapshot_id", "language"]) \
        .select("snapshot_id", "language", "city_id", "taken_at", F.inline(F.array(*cells))).where("value IS NOT NULL")


def audit(records: DataFrame, runs: DataFrame, periods: DataFrame, fallback: str = graph.FALLBACK_LANGUAGE,
          salts: int = DEFAULT_SALTS) -> DataFrame:
    """``snapshot_id, language, city_id, field, status`` of every stored value: 'current' if statements that held when the
    snapshot was taken give it, 'outdated' if only earlier ones do, else 'unfounded'.

    ``periods`` says when each statement held. Values meet only statements that give the very same value, so no join
    runs over time alone. A country's or region's name needs the link and the label at the same time. One country
    has a large share of the cities, so that lookup is salted, over the linked entities' labels and codes only."""
    values, given = stored_values(records, runs), given_values(periods)
    links = periods.where(F.col("predicate").isin(graph.COUNTRY, graph.LOCATED_IN)).select(
        fn.entity_id("subject").alias("city_id"), "predicate", fn.entity_id("object").alias("entity_id"),
        F.col("valid_from").alias("linked_from"), F.col("valid_to").alias("linked_to"))
    what = F.struct("entity_id", "kind", "value").alias("what")
    own = values.where("predicate IS NULL").withColumn("entity_id", F.col("city_id")) \
        .select(*_KEY, "taken_at", F.lit(None).cast("timestamp").alias("linked_from"), F.lit(None).cast("timestamp").alias("linked_to"), what)
    linked = values.join(links, ["city_id", "predicate"]).select(*_KEY, "taken_at", "linked_from", "linked_to", what)
    of_linked = given.where("what.kind IN ('label', 'code')").withColumn("id", F.col("what.entity_id")) \
        .join(links.select(F.col("entity_id").alias("id")).distinct(), "id", "left_semi").drop("id")
    met = own.join(given, "what").unionByName(salted_lookup(linked, of_linked, "what", salts=salts, spread_by=["city_id", "language"]))
    # Of a link and a label, the later start and the earlier end; greatest and least pass over nulls.
    met = met.where(F.col("lang").isNull() | F.col("lang").isin(F.col("language"), F.lit(fallback))) \
        .select(*_KEY, "taken_at", F.greatest("valid_from", "linked_from").alias("start"), F.least("valid_to", "linked_to").alias("end")) \
        .where("start <= taken_at AND (end IS NULL OR start < end)")
    support = met.groupBy(*_KEY).agg(F.max(F.expr("end IS NULL OR taken_at < end")).alias("holds"))
    status = F.when(F.col("holds"), "current").when(~F.col("holds"), "outdated").otherwise("unfounded")
    return values.select(_KEY).join(support, _KEY, "left").select(*_KEY, status.alias("status"))

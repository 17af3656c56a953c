"""Settling what sources disagree about by how often the others bear them out."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citygraph.operators.places import RADIUS_KM
from citygraph.session import checkpoint_root

NEAR_KM = 2.0
# Populations agree if they differ by at most one part in this many of the larger.
POPULATION_PARTS = 100
MOST_ROUNDS = 50
SAME_SUPPORT = 1e-9


def near_points(a: Column, b: Column) -> Column:
    """Whether two ``(latitude, longitude)`` structs are at most ``NEAR_KM`` apart."""
    lat = F.sin(F.radians(b.latitude - a.latitude) / 2) ** 2
    lon = F.sin(F.radians(b.longitude - a.longitude) / 2) ** 2
    h = lat + F.cos(F.radians(a.latitude)) * F.cos(F.radians(b.latitude)) * lon
    return 2 * RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0)))) <= NEAR_KM


def near_populations(a: Column, b: Column) -> Column:
    wide = lambda x: x.cast("decimal(20,0)")
    return POPULATION_PARTS * F.abs(wide(a) - wide(b)) <= F.greatest(F.abs(wide(a)), F.abs(wide(b)))


AGREE = {"point": near_points, "population": near_populations}


def _believed(claims: Column, weights: Column, agree: Callable[[Column, Column], Column]) -> Column:
    """The value of ``claims(language, value)`` with most support, of equally supported ones the greatest."""
    support = lambda c: F.aggregate(F.filter(claims, lambda d: agree(c.value, d.value)), F.lit(0.0), lambda total, d: total + weights[d.language])
    backed = F.transform(claims, lambda c: F.struct(support(c).alias("support"), c.value.alias("value")))
    return F.transform(F.array(backed), lambda all_: F.array_max(F.transform(
        F.filter(all_, lambda c: c.support >= F.array_max(all_).support - SAME_SUPPORT), lambda c: c.value)))[0]


def _judged(kind: str) -> Column:
    """``language, agrees`` for every claim of one kind."""
    return F.transform(f"{kind}_claims", lambda c: F.struct(c.language.alias("language"), AGREE[kind](c.value, F.col(kind)).alias("agrees")))


def reconcile(cities: DataFrame, most_rounds: int = MOST_ROUNDS) -> DataFrame:
    """``city_id, latitude, longitude, population, overruled`` for every city of ``cities(language, city_id, latitude,
    longitude, population)``, which has one row per language and city.

    Each language is a source that claims a point and a population. A claim is backed by the weights of all sources that agree
    with it, and the best backed one is believed; a source's weight is then the share of its claims that agree with
    what is believed. This repeats until no belief changes. ``overruled`` lists the languages with a claim that disagrees.

    A city's claims are one short list, at most one per language, and only the weights, one per language, pass
    through the driver. Points off the globe and null populations are no claims."""
    checkpoint_root(cities.sparkSession)
    on_globe = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    values = {"point": F.when(on_globe, F.struct("latitude", "longitude")), "population": F.col("population")}
    lists = [F.sort_array(F.collect_list(F.when(v.isNotNull(), F.struct("language", v.alias("value"))))).alias(f"{k}_claims") for k, v in values.items()]
    state = cities.groupBy("city_id").agg(*lists).select("*", *(F.get(f"{k}_claims", F.lit(0)).value.alias(k) for k in AGREE)).checkpoint()
    weights = {r["language"]: 1.0 for r in cities.select("language").distinct().collect()}
    for turn in range(most_rounds if weights else 0):
        table = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair))
        new = {k: _believed(F.col(f"{k}_claims"), table, agree) for k, agree in AGREE.items()}
        changed = ~F.struct(*new.values()).eqNullSafe(F.struct(*AGREE))
        state = state.select("city_id", *(f"{k}_claims" for k in AGREE), *(v.alias(k) for k, v in new.items()), changed.alias("changed")).checkpoint()
        if turn and state.where("changed").isEmpty():
            break
        shares = state.select(F.inline(F.concat(*map(_judged, AGREE)))).groupBy("language").agg(F.avg(F.col("agrees").cast("double")).alias("share"))
        weights = dict.fromkeys(weights, 0.0) | {r["language"]: r["share"] for r in shares.collect()}
    wrong = (F.transform(F.filter(_judged(k), lambda c: ~c.agrees), lambda c: c.language) for k in AGREE)
    return state.select("city_id", "point.latitude", "point.longitude", "population", F.array_sort(F.array_union(*wrong)).alias("overruled"))

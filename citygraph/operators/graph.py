"""Gazetteer extraction from a table of knowledge-graph statements.

Statements are ``(subject, predicate, object, lang)`` rows. A city is a direct instance of the city
class. Each attribute is reduced to one value per city (or per city and label language) before any
join, so repeated statements and long value series are folded map-side; the per-language fan-out is
the last step and is a projection, not a shuffle.

Choices among several candidates are deterministic: the greatest name by (label in the requested
language, stripped text); the greatest point by (latitude, longitude); the greatest population; the
greatest country or region by (label in the requested language, label text, entity id).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citygraph import functions as fn
from citygraph.operators.joins import DEFAULT_SALTS, salted_lookup
from citygraph.schemas import CITY_COLUMNS

# Graph vocabulary: the city class and the predicates the extract reads.
CITY_CLASS = "Q515"
INSTANCE_OF = "P31"
COORDINATES = "P625"
LABEL = "label"
COUNTRY = "P17"
POPULATION = "P1082"
LOCATED_IN = "P131"
COUNTRY_CODE = "P297"
FALLBACK_LANGUAGE = "en"


def statement_scan(statements: DataFrame, predicate: str) -> DataFrame:
    """The statements of one predicate (exact match) as a subject-object relation, repeats kept."""
    return statements.where(F.col("predicate") == predicate).select("subject", "object")


def city_entities(statements: DataFrame, cls: str = CITY_CLASS) -> DataFrame:
    """Distinct subjects with an instance-of statement naming exactly ``cls``; subclasses not followed."""
    return (
        statements.where((F.col("predicate") == INSTANCE_OF) & (fn.entity_id("object") == cls))
        .select(F.col("subject").alias("city"))
        .distinct()
        .withColumn("city_id", fn.entity_id("city"))
    )


def city_ids(statements: DataFrame, cls: str = CITY_CLASS) -> DataFrame:
    """One row per city entity id."""
    return (
        statements.where((F.col("predicate") == INSTANCE_OF) & (fn.entity_id("object") == cls))
        .select(fn.entity_id("subject").alias("city_id"))
        .distinct()
    )


def point_coordinates(statements: DataFrame) -> DataFrame:
    """Every point statement parsed into latitude and longitude; invalid ones get nulls and
    ``valid = false``. No range check."""
    pts = statements.where(F.col("predicate") == COORDINATES).select("subject", "object")
    lat, lon = fn.point_lat("object"), fn.point_lon("object")
    return pts.select(
        "subject", "object", lat.alias("latitude"), lon.alias("longitude"),
        lat.isNotNull().alias("valid"),
    )


def city_points(statements: DataFrame) -> DataFrame:
    """The greatest valid (latitude, longitude) pair of every subject, kept as a pair."""
    pts = point_coordinates(statements).where("valid")
    best = (
        pts.groupBy(fn.entity_id("subject").alias("city_id"))
        .agg(F.max(F.struct("latitude", "longitude")).alias("p"))
    )
    return best.select("city_id", F.col("p.latitude").alias("latitude"),
                       F.col("p.longitude").alias("longitude"))


def population_values(statements: DataFrame) -> DataFrame:
    """Usable population values of every subject: ``(city_id, population)``, repeats kept."""
    return (
        statements.where(F.col("predicate") == POPULATION)
        .select(fn.entity_id("subject").alias("city_id"),
                fn.parse_count("object").alias("population"))
        .where(F.col("population").isNotNull())
    )


def city_population(statements: DataFrame) -> DataFrame:
    """The greatest usable population of every subject. '0' is valid; blank, non-finite or
    too-large texts are ignored."""
    return population_values(statements).groupBy("city_id").agg(F.max("population").alias("population"))


def label_tags(languages: Sequence[str], fallback: str = FALLBACK_LANGUAGE) -> list[str]:
    """Label tags any requested language accepts: the languages themselves and the fallback."""
    tags = list(dict.fromkeys(list(languages) + [fallback]))
    return tags


def best_labels(statements: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Greatest stripped label text per ``(id, lang)`` for the accepted tags (exact, case-sensitive).

    The greatest stripped text is '' only when every label in that tag is blank, so the same table
    serves names ('' allowed) and linked labels (non-empty only)."""
    return (
        statements.where((F.col("predicate") == LABEL) & F.col("lang").isin(list(tags)))
        .groupBy(fn.entity_id("subject").alias("id"), "lang")
        .agg(F.max(fn.strip("object")).alias("text"))
    )


def label_maps(best: DataFrame) -> DataFrame:
    """One row per entity: a map from label tag to its greatest stripped text. The map holds at most
    one entry per accepted tag, so each group is bounded by the language list."""
    return best.groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("lang", "text"))).alias("labels"))


LINKS = {COUNTRY: "countries", LOCATED_IN: "regions"}


def link_rows(statements: DataFrame, predicates: Sequence[str] = tuple(LINKS)) -> DataFrame:
    """Distinct ``(city_id, predicate, id)`` links of every subject through the given predicates."""
    return (
        statements.where(F.col("predicate").isin(list(predicates)))
        .select(fn.entity_id("subject").alias("city_id"), "predicate", fn.entity_id("object").alias("id"))
        .distinct()
    )


def code_rows(statements: DataFrame, code_predicate: str) -> DataFrame:
    """The greatest non-blank stripped code of every entity."""
    return (
        statements.where(F.col("predicate") == code_predicate)
        .select(fn.entity_id("subject").alias("id"), fn.strip("object").alias("code"))
        .where(F.col("code") != "")
        .groupBy("id").agg(F.max("code").alias("code"))
    )


def with_linked_labels(cities: DataFrame, links: DataFrame, best: DataFrame, codes: DataFrame | None,
                       predicates: dict[str, str] = LINKS, salts: int = DEFAULT_SALTS) -> DataFrame:
    """``cities`` with a map for each link predicate, from label tag to the greatest ``(text, entity id,
    code)`` among the entities the city links to. ``predicates`` maps each link predicate to the name
    of its map column. Only non-empty labels count.

    Many cities link to the same entities, so the maps are worked out once for each distinct combination
    of links and only then meet the cities. Labels are thus not shuffled once more for every city."""
    linked_ids = links.select("id").distinct()
    dim = label_maps(best.where(F.col("text") != "").join(linked_ids, "id", "left_semi"))
    if codes is not None:
        dim = dim.join(codes.join(linked_ids, "id", "left_semi"), "id", "left")
    else:
        dim = dim.withColumn("code", F.lit(None).cast("string"))
    ids = [F.sort_array(F.collect_set(F.when(F.col("predicate") == p, F.col("id")))).alias(name) for p, name in predicates.items()]
    linked = links.groupBy("city_id").agg(F.struct(*ids).alias("linked"))
    each = F.explode(F.array(*[F.struct(F.lit(p).alias("predicate"), F.col(f"linked.{name}").alias("ids")) for p, name in predicates.items()]))
    members = linked.select("linked").distinct().select("linked", each.alias("of")) \
        .select("linked", "of.predicate", F.explode("of.ids").alias("id"))
    # Moved once by combination, the labels stay there while they are reduced and put into maps.
    joined = salted_lookup(members, dim, "id", "inner", salts=salts, spread_by=["linked", "predicate"]).repartition("linked")
    per_tag = (
        joined.select("linked", "predicate", "id", "code", F.explode("labels").alias("lang", "text"))
        .groupBy("linked", "predicate", "lang")
        .agg(F.max(F.struct("text", "id", "code")).alias("best"))
    )
    maps = [
        F.map_from_entries(F.collect_list(
            F.when(F.col("predicate") == p, F.struct("lang", "best")))).alias(name)
        for p, name in predicates.items()
    ]
    return cities.join(linked, "city_id", "left").join(per_tag.groupBy("linked").agg(*maps), "linked", "left").drop("linked")


def subject_core(statements: DataFrame, cls: str = CITY_CLASS) -> DataFrame:
    """Per subject id: whether it is a city, its greatest valid point and greatest usable population.

    Class, point and population statements are read in one scan and reduced in one aggregation by
    subject id, each fact through a conditional maximum. Every column is a maximum, so tables of this
    shape from separate batches merge by taking the maximum again."""
    rows = statements.where(F.col("predicate").isin(INSTANCE_OF, COORDINATES, POPULATION))
    pred, lat, lon = F.col("predicate"), fn.point_lat("object"), fn.point_lon("object")
    return rows.groupBy(fn.entity_id("subject").alias("city_id")).agg(
        F.max(F.when((pred == INSTANCE_OF) & (fn.entity_id("object") == cls), F.lit(True))).alias("is_city"),
        F.max(F.when((pred == COORDINATES) & lat.isNotNull(),
                     F.struct(lat.alias("latitude"), lon.alias("longitude")))).alias("p"),
        F.max(F.when(pred == POPULATION, fn.parse_count("object"))).alias("population"),
    )


def core_to_cities(core: DataFrame) -> DataFrame:
    """Cities with a valid point from a :func:`subject_core` table."""
    return core.where(F.col("is_city") & F.col("p").isNotNull()).select(
        "city_id", F.col("p.latitude").alias("latitude"), F.col("p.longitude").alias("longitude"),
        "population")


def city_core_facts(statements: DataFrame, cls: str = CITY_CLASS) -> DataFrame:
    """One row per city with a valid point: its greatest point and greatest usable population."""
    return core_to_cities(subject_core(statements, cls))


def _pick(m: Column, language: Column, fallback: str) -> Column:
    """The entry of the requested language, else the fallback's."""
    return F.coalesce(F.try_element_at(m, language), F.try_element_at(m, F.lit(fallback)))


def city_facts(statements: DataFrame, languages: Sequence[str], fallback: str = FALLBACK_LANGUAGE,
               code_predicate: str | None = None, salts: int = DEFAULT_SALTS) -> DataFrame:
    """One row per city with a valid point and an accepted label, holding every language-free fact
    and the per-tag maps the fan-out picks from. All inputs are keyed by ``city_id``."""
    best = best_labels(statements, label_tags(languages, fallback))
    codes = code_rows(statements, code_predicate) if code_predicate else None
    return assemble_facts(subject_core(statements), best, link_rows(statements), codes, salts)


def assemble_facts(core: DataFrame, best: DataFrame, links: DataFrame, codes: DataFrame | None,
                   salts: int = DEFAULT_SALTS) -> DataFrame:
    """City facts from the four per-key fact tables: :func:`subject_core`, :func:`best_labels`,
    :func:`link_rows` and :func:`code_rows` (or None)."""
    cities = core_to_cities(core)
    city_labels = best.join(cities.select(F.col("city_id").alias("id")), "id", "left_semi")
    names = label_maps(city_labels).withColumnRenamed("id", "city_id").withColumnRenamed("labels", "names")
    return with_linked_labels(cities.join(names, "city_id"), links.join(cities.select("city_id"), "city_id", "left_semi"),
                              best, codes, LINKS, salts)


def fan_out(facts: DataFrame, languages: Sequence[str], fallback: str = FALLBACK_LANGUAGE) -> DataFrame:
    """One row per requested language in which the city has a name; adds ``name_native`` (the name
    carries that language's own tag) and ``country_id`` (the entity the country name came from)."""
    langs = F.array(*[F.lit(x) for x in languages])
    has_name = F.filter(
        langs,
        lambda x: F.try_element_at(F.col("names"), x).isNotNull()
        | F.try_element_at(F.col("names"), F.lit(fallback)).isNotNull(),
    )
    rows = facts.withColumn("language", F.explode(has_name))
    lang = F.col("language")
    country = _pick(F.col("countries"), lang, fallback)
    region = _pick(F.col("regions"), lang, fallback)
    return rows.select(
        "city_id",
        _pick(F.col("names"), lang, fallback).alias("city_name"),
        "language",
        "latitude",
        "longitude",
        country["text"].alias("country"),
        country["code"].alias("country_code"),
        region["text"].alias("admin_region"),
        "population",
        F.try_element_at(F.col("names"), lang).isNotNull().alias("name_native"),
        country["id"].alias("country_id"),
    )


def gazetteer(statements: DataFrame, languages: Sequence[str], fallback: str = FALLBACK_LANGUAGE,
              code_predicate: str | None = None, salts: int = DEFAULT_SALTS) -> DataFrame:
    """The extract with its two provenance columns (``name_native``, ``country_id``)."""
    facts = city_facts(statements, languages, fallback, code_predicate, salts)
    return fan_out(facts, languages, fallback)


def extract_cities(statements: DataFrame, languages: Sequence[str], fallback: str = FALLBACK_LANGUAGE,
                   code_predicate: str | None = None, salts: int = DEFAULT_SALTS) -> DataFrame:
    """The city table: one record per requested language and city with a name and a valid point.
    ``country_code`` stays null unless ``code_predicate`` names the code statement of countries."""
    return gazetteer(statements, languages, fallback, code_predicate, salts).select(*CITY_COLUMNS)


def core(statements: DataFrame, languages: Sequence[str], fallback: str = FALLBACK_LANGUAGE) -> DataFrame:
    """The core gazetteer without attributes: id, name, language and point."""
    tags = label_tags(languages, fallback)
    names = label_maps(best_labels(statements, tags)).withColumnRenamed("id", "city_id") \
        .withColumnRenamed("labels", "names")
    facts = city_core_facts(statements).drop("population").join(names, "city_id")
    langs = F.array(*[F.lit(x) for x in languages])
    has_name = F.filter(
        langs,
        lambda x: F.try_element_at(F.col("names"), x).isNotNull()
        | F.try_element_at(F.col("names"), F.lit(fallback)).isNotNull(),
    )
    return facts.withColumn("language", F.explode(has_name)).select(
        "city_id", _pick(F.col("names"), F.col("language"), fallback).alias("city_name"),
        "language", "latitude", "longitude")


def label_candidates(statements: DataFrame, languages: Sequence[str],
                     fallback: str = FALLBACK_LANGUAGE) -> DataFrame:
    """Every distinct accepted stripped label of every city per requested language, with
    ``is_native`` marking labels tagged with that language (for the fallback language, all)."""
    tags = label_tags(languages, fallback)
    labels = (
        statements.where((F.col("predicate") == LABEL) & F.col("lang").isin(tags))
        .select(fn.entity_id("subject").alias("city_id"), "lang", fn.strip("object").alias("label"))
        .distinct()
        .join(city_ids(statements), "city_id", "left_semi")
    )
    langs = F.array(*[F.lit(x) for x in languages])
    own = F.array(F.col("lang"))
    # A fallback-tagged label is a candidate in every language; any other only in its own.
    targets = F.when(F.col("lang") == fallback, langs).otherwise(own)
    rows = labels.withColumn("language", F.explode(targets)) \
        .where(F.array_contains(langs, F.col("language")))
    return rows.select("language", "city_id", "label",
                       (F.col("language") == F.col("lang")).alias("is_native"))


def _linked_names(statements: DataFrame, languages: Sequence[str], predicate: str, fallback: str, salts: int) -> DataFrame:
    """The extract with the names of one link predicate only; other links and populations aren't read."""
    core = subject_core(statements.where(F.col("predicate") != POPULATION))
    best = best_labels(statements, label_tags(languages, fallback))
    return fan_out(assemble_facts(core, best, link_rows(statements, [predicate]), None, salts), languages, fallback)


def country_lookup(statements: DataFrame, languages: Sequence[str], fallback: str = FALLBACK_LANGUAGE,
                   salts: int = DEFAULT_SALTS) -> DataFrame:
    return _linked_names(statements, languages, COUNTRY, fallback, salts).select("language", "city_id", "country")


def admin_lookup(statements: DataFrame, languages: Sequence[str], fallback: str = FALLBACK_LANGUAGE,
                 salts: int = DEFAULT_SALTS) -> DataFrame:
    return _linked_names(statements, languages, LOCATED_IN, fallback, salts).select("language", "city_id", "admin_region")


def country_code_lookup(statements: DataFrame, languages: Sequence[str],
                        code_predicate: str | None = COUNTRY_CODE, fallback: str = FALLBACK_LANGUAGE,
                        salts: int = DEFAULT_SALTS) -> DataFrame:
    return gazetteer(statements, languages, fallback, code_predicate, salts) \
        .select("language", "city_id", "country_code")


def population_lookup(statements: DataFrame) -> DataFrame:
    """One row per city: its greatest usable population, or null."""
    return city_ids(statements).join(city_population(statements), "city_id", "left")


def language_fanout(extract: DataFrame) -> DataFrame:
    """Per language with cities: the number of cities and of names in that language's own tag.
    ``extract`` is the output of :func:`gazetteer`."""
    return extract.groupBy("language").agg(
        F.count(F.lit(1)).alias("cities"),
        F.count_if(F.col("name_native")).alias("native_names"),
    )

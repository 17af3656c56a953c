"""Operators on small hand-built rows, including the awkward cases: blank and padded text, bad numbers,
repeated keys, truncated documents and interrupted writes."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from citygraph import functions as fn
from citygraph import schemas
from citygraph.operators import graph, hierarchy
from citygraph.operators.names import with_country_codes
from citygraph.sources.snapshots import SnapshotStore

E = "http://example.org/entity/"
T0 = dt.datetime(2026, 1, 5)


def statements(spark, rows):
    return spark.createDataFrame([(s, p, o, lang, T0) for s, p, o, lang in rows], schemas.STATEMENTS)


def test_strip_and_entity_id(spark):
    df = spark.createDataFrame([("\t Köln　\n",), ("Q4",), (E + "Q1",), ("a/",)], "t string")
    got = [tuple(r) for r in df.select(fn.strip("t"), fn.entity_id("t")).collect()]
    assert got[0][0] == "Köln"
    assert [g[1] for g in got[1:]] == ["Q4", "Q1", ""]


@pytest.mark.parametrize("text,lat,lon", [
    ("Point(11.5 48.1)", 48.1, 11.5), ("POINT(1e1  -2)", -2.0, 10.0), ("point( 1 2 )", 2.0, 1.0),
    ("Point()", None, None), ("unknown", None, None), ("Point(nan 1)", None, None),
    ("Point(inf 1)", None, None), ("Point(north east)", None, None), ("", None, None),
])
def test_point_parsing(spark, text, lat, lon):
    row = spark.createDataFrame([(text,)], "o string").select(fn.point_lat("o"), fn.point_lon("o")).first()
    assert (row[0], row[1]) == (lat, lon)


@pytest.mark.parametrize("text,value", [
    ("100", 100), ("50.9", 50), ("1e3", 1000), (" 123 ", 123), ("123.0", 123), ("-5", -5), ("0", 0),
    ("", None), ("n/a", None), ("inf", None), ("1e30", None), ("1,234", None),
])
def test_population_parsing(spark, text, value):
    assert spark.createDataFrame([(text,)], "p string").select(fn.parse_count("p")).first()[0] == value


def test_whole_percentage_rounds_down(spark):
    assert spark.range(1).select(fn.floor_pct(F.lit(2), F.lit(3))).first()[0] == 66


def test_extract_picks_native_names_and_falls_back(spark):
    rows = [
        (E + "Q1", "P31", E + "Q515", None), (E + "Q1", "P625", "Point(11.5 48.1)", None),
        (E + "Q1", "P625", "Point(11.6 48.2)", None),
        (E + "Q1", "label", "Munich", "en"), (E + "Q1", "label", " München ", "de"),
        (E + "Q1", "label", "Muenchen", "de-ch"),
        (E + "Q1", "P17", E + "Q183", None), (E + "Q183", "label", "Germany", "en"),
        (E + "Q183", "label", "Deutschland", "de"), (E + "Q183", "P297", "DE", None),
        (E + "Q1", "P1082", "1,234", None), (E + "Q1", "P1082", "1.2e5", None),
        (E + "Q2", "P31", E + "Q515", None), (E + "Q2", "label", "NoPoint", "en"),
        (E + "Q3", "P31", E + "Q532", None), (E + "Q3", "P625", "Point(1 1)", None),
        (E + "Q3", "label", "Village", "en"),
    ]
    st = statements(spark, rows)
    got = {(r["language"], r["city_id"]): r for r in graph.gazetteer(st, ["en", "de", "es"], code_predicate="P297").collect()}
    assert set(got) == {("en", "Q1"), ("de", "Q1"), ("es", "Q1")}
    assert got[("de", "Q1")]["city_name"] == "München" and got[("de", "Q1")]["name_native"]
    assert got[("es", "Q1")]["city_name"] == "Munich" and not got[("es", "Q1")]["name_native"]
    assert got[("de", "Q1")]["country"] == "Deutschland" and got[("es", "Q1")]["country"] == "Germany"
    assert got[("en", "Q1")]["country_code"] == "DE"
    assert (got[("en", "Q1")]["latitude"], got[("en", "Q1")]["longitude"]) == (48.2, 11.6)
    assert got[("en", "Q1")]["population"] == 120000


def test_repeated_statements_change_nothing(spark):
    rows = [(E + "Q1", "P31", E + "Q515", None), (E + "Q1", "P625", "Point(1 2)", None),
            (E + "Q1", "label", "A", "en"), (E + "Q1", "P1082", "7", None)]
    once = sorted(tuple(r) for r in graph.extract_cities(statements(spark, rows), ["en"]).collect())
    twice = sorted(tuple(r) for r in graph.extract_cities(statements(spark, rows * 3), ["en"]).collect())
    assert once == twice


def test_region_name_coverage_counts_each_city_once_per_region(spark):
    # Two regions on a located-in cycle, one region named only in French, repeated statements.
    rows = [
        (E + "Q1", "P31", E + "Q515", None), (E + "Q1", "P625", "Point(1 1)", None),
        (E + "Q1", "label", "One", "en"), (E + "Q1", "P131", E + "R1", None),
        (E + "Q2", "P31", E + "Q515", None), (E + "Q2", "P625", "Point(2 2)", None),
        (E + "Q2", "label", "Two", "en"), (E + "Q2", "P131", E + "R2", None),
        (E + "R1", "P131", E + "R2", None), (E + "R2", "P131", E + "R1", None),
        (E + "R1", "label", "Région", "fr"), (E + "R2", "label", "Region", "en"),
    ]
    st = statements(spark, rows * 2)
    cities = graph.extract_cities(st, ["en", "fr"])
    got = {(r["region_id"], r["language"]): (r["cities"], r["named_cities"], r["share"])
           for r in hierarchy.region_name_coverage(spark, st, cities).collect()}
    assert got == {("R1", "en"): (2, 1, 0.5), ("R2", "en"): (2, 1, 0.5),
                   ("R1", "fr"): (2, 2, 1.0), ("R2", "fr"): (2, 2, 1.0)}


def core_rows(spark):
    # Reply rows made up for the test: repeats, blanks, a bare id and bad coordinates.
    data = [
        (1, "en", E + "Q1", "München", "48.1", "11.5"), (2, "en", E + "Q1", "Munich", "48.2", "11.6"),
        (3, "en", E + "Q1", "Late", "", "11.7"), (4, "en", E + "Q2", "\tKöln ", "50.9", "6.9"),
        (5, "en", "", "Nowhere", "1", "1"), (6, "en", E + "Q3", "", "0", "0"),
        (7, "en", "Q4", "Bare", "1e1", "-2"), (8, "en", E + "Q5", "Bad", "north", "1"),
        (9, "en", E + "Q6", "NaN", "nan", "1"),
    ]
    return spark.createDataFrame([d + (T0,) for d in data], schemas.reply_schema("core"))


def city(spark, rows):
    full = [(cid, name, "en", lat, lon, country, None, None, pop) for cid, name, lat, lon, country, pop in rows]
    return spark.createDataFrame(full, schemas.CITY)


# An invented city.
TARNHOLM = {"city_id": "Q7001", "city_name": "Tarnholm", "language": "en", "latitude": 12.5,
            "longitude": -31.25, "country": "Veldmark", "country_code": "VX", "admin_region": "Øvre Sund",
            "population": 48213}


def docs_frame(spark, bodies):
    return spark.createDataFrame([(f"d/{i}/en_cities.json", "en", T0, b) for i, b in enumerate(bodies)],
                                 schemas.DOCUMENTS)


def test_snapshot_tags_move_per_language(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))

    def rows(langs):
        return spark.createDataFrame(
            [("Q1", "A", lang, 1.0, 2.0, None, None, None, None) for lang in langs], schemas.CITY)

    for run, langs in enumerate([["en", "de"], ["en", "de"], ["en"]], start=1):
        n = store.next_id()
        assert n == run
        store.write(rows(langs), n)
        store.commit(n, T0)
    n = store.next_id()
    store.write(rows(["en"]), n)
    latest = {r["language"]: r["snapshot_id"] for r in store.latest().collect()}
    previous = {r["language"]: r["snapshot_id"] for r in store.previous().collect()}
    assert latest == {"en": 3, "de": 2} and previous == {"en": 2, "de": 1}
    assert store.next_id() == 5


def test_country_codes_by_name(spark):
    """Two countries share a made-up German name; one of them has an English name of its own."""
    st = statements(spark, [("c1", "label", " Nordland ", "de"), ("c2", "label", "Nordland", "de"), ("c1", "label", "Northland", "en"),
                            ("c1", "P297", "NL ", None), ("c2", "P297", "ND", None), ("c3", "label", "Leer", "de"), ("c3", "P297", " ", None)])
    rows = [("Q1", "de", "Nordland", None), ("Q2", "de", "Northland", " "), ("Q3", "fr", "Northland\t", ""), ("Q4", "fr", "Nordland", None),
            ("Q5", "de", "Nordland", "XX"), ("Q6", "de", None, None), ("Q7", "de", "Leer", None), ("Q8", "de", "northland", None)]
    cities = spark.createDataFrame(rows, "city_id string, language string, country string, country_code string")
    got = {r["city_id"]: r["country_code"] for r in with_country_codes(cities, st).collect()}
    assert got == {"Q1": None, "Q2": "NL", "Q3": "NL", "Q4": None, "Q5": "XX", "Q6": None, "Q7": None, "Q8": None}


def test_cities_with_the_same_links_share_one_lookup(spark, monkeypatch):
    from citygraph.operators import graph

    rows = [("Q1", "label", "Norge", "no"), ("Q1", "label", "Norway", "en"), ("Q2", "label", "Sweden", "en")]
    for i in range(10, 60):
        rows += [(f"Q{i}", "P31", "Q515", None), (f"Q{i}", "P625", "Point(1 2)", None), (f"Q{i}", "label", f"C{i}", "en"), (f"Q{i}", "P17", "Q1", None)]
    # One city has two countries, and one has none with a label.
    rows += [("Q10", "P17", "Q2", None), ("Q70", "P31", "Q515", None), ("Q70", "P625", "Point(1 2)", None), ("Q70", "label", "C70", "en"), ("Q70", "P17", "Q9", None)]
    looked_up, lookup = [], graph.salted_lookup
    monkeypatch.setattr(graph, "salted_lookup", lambda facts, *a, **k: looked_up.append(facts.count()) or lookup(facts, *a, **k))
    cities = graph.extract_cities(spark.createDataFrame(rows, "subject string, predicate string, object string, lang string"), ["en", "no"])
    found = {(r["city_id"], r["language"]): r["country"] for r in cities.collect()}
    assert looked_up == [4]
    assert found[("Q10", "en")] == "Sweden" and found[("Q10", "no")] == "Norge" and found[("Q70", "en")] is None
    assert all(found[(f"Q{i}", "en")] == "Norway" and found[(f"Q{i}", "no")] == "Norge" for i in range(11, 60)) and len(found) == 102

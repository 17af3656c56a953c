"""Stored values held against made-up statements with known periods."""

from __future__ import annotations

import datetime as dt

from citygraph import schemas
from citygraph.operators.evidence import audit


def day(n: int) -> dt.datetime:
    return dt.datetime(2026, 2, n)


def test_each_value_is_judged_as_of_its_snapshot(spark):
    periods = spark.createDataFrame([
        ("e/Q1", "label", " Old ", "de", day(1), day(5)), ("e/Q1", "label", "New", "en", day(5), None),
        ("e/Q1", "label", "Later", "de", day(11), None), ("e/Q1", "label", "Autre", "fr", day(1), None),
        ("e/Q1", "P625", "Point(8.5 50)", None, day(1), day(10)), ("e/Q1", "P1082", "1.2e3", None, day(10), None),
        ("e/Q1", "P17", "e/Q7", None, day(1), day(4)), ("e/Q1", "P17", "e/Q8", None, day(4), None),
        # The link to Q7 had ended when it got this name.
        ("e/Q7", "label", "Renamed", "de", day(4), None), ("e/Q7", "label", "Seven", "de", day(1), day(4)),
        ("e/Q8", "label", "Eight", "en", day(2), None), ("e/Q8", "P297", "E8", None, day(2), None),
    ], "subject string, predicate string, object string, lang string, valid_from timestamp, valid_to timestamp")
    runs = spark.createDataFrame([(1, "de", 1, day(10))] * 2 + [(2, "de", 1, day(3)), (3, "de", 1, day(10))], schemas.RUNS)
    records = spark.createDataFrame([
        (1, "Q1", "New", "de", 50.0, 8.5, "Eight", "E8", "Eight", 1200),
        (2, "Q1", "Old", "de", 50.0, 0.0, "Seven", None, "", 1200),
        (3, "Q1", "Later", "de", 50.0, 8.0, "Renamed", "", None, 0),
        (3, "Q2", "Old", "de", None, None, "Seven", None, None, None),
    ], schemas.SNAPSHOT)
    got = [tuple(r) for r in audit(records, runs, periods, salts=2).drop("language").collect()]
    assert len(got) == len(set(got)) and set(got) == {
        (1, "Q1", "city_name", "current"), (1, "Q1", "latitude", "outdated"), (1, "Q1", "longitude", "outdated"),
        (1, "Q1", "country", "current"), (1, "Q1", "country_code", "current"), (1, "Q1", "admin_region", "unfounded"),
        (1, "Q1", "population", "current"),
        (2, "Q1", "city_name", "current"), (2, "Q1", "latitude", "current"), (2, "Q1", "country", "current"), (2, "Q1", "population", "unfounded"),
        (3, "Q1", "city_name", "unfounded"), (3, "Q1", "latitude", "outdated"), (3, "Q1", "longitude", "unfounded"), (3, "Q1", "country", "unfounded"),
        (3, "Q2", "city_name", "unfounded"), (3, "Q2", "country", "unfounded"),
    }

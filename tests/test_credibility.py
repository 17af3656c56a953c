"""Reconciled replies against the same rounds in plain Python."""

from __future__ import annotations

import pytest

from citygraph.operators.credibility import reconcile

SCHEMA = "language string, city_id string, latitude double, longitude double, population bigint"


def result(frame) -> dict[str, tuple]:
    rows = frame.collect()
    assert len(rows) == len({r["city_id"] for r in rows})
    return {r["city_id"]: tuple(r)[1:] for r in rows}


def test_no_cities_have_no_rows(spark):
    assert reconcile(spark.createDataFrame([], SCHEMA)).count() == 0

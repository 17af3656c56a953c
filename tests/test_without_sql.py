"""Jobs whose result SQL cannot state exactly: checked against brute force, exact counts, round trips
and laws over the whole test tables."""

from __future__ import annotations

import collections
import datetime
import json
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from citygraph import functions as fn
from citygraph import schemas
from citygraph.operators import graph as gop
from citygraph.plans import  quality, snapshots
from citygraph.sources.snapshots import SnapshotStore


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("kg_statements", "city_snapshots", "snapshot_runs", "city_documents", "language_codes"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_subjects_within_five_percent(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r["predicate"]: (r["rows"], r["subjects"])
           for r in quality.approx_subjects_per_predicate(spark, root).collect()}
    exact = {p: (n, s) for p, n, s in duck(
        root, "SELECT predicate, count(*), count(DISTINCT subject) FROM kg_statements GROUP BY 1")}
    assert got.keys() == exact.keys()
    for p, (n, s) in exact.items():
        assert got[p][0] == n
        assert abs(got[p][1] - s) <= 0.05 * s


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_labels_within_five_percent(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r["lang"]: (r["rows"], r["labels"]) for r in quality.approx_distinct_labels(spark, root).collect()}
    ws = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
    rows = duck(root, "SELECT lang, object FROM kg_statements WHERE predicate = 'label' AND lang IS NOT NULL")
    texts = collections.defaultdict(list)
    for lang, obj in rows:
        texts[lang].append(obj.strip(ws))
    assert got.keys() == texts.keys()
    for lang, values in texts.items():
        assert got[lang][0] == len(values)
        exact = len(set(values))
        assert abs(got[lang][1] - exact) <= 0.05 * exact


def test_population_quantiles_are_group_values_near_their_rank(spark, sf001):
    got = quality.approx_population_quantiles(spark, sf001).collect()
    cities = gop.extract_cities(
        spark.read.parquet(os.path.join(sf001, "kg_statements.parquet")), ["en"]).where(
        F.col("country").isNotNull() & F.col("population").isNotNull()).collect()
    groups = collections.defaultdict(list)
    for r in cities:
        groups[r["country"]].append(r["population"])
    assert {r["country"] for r in got} == set(groups)
    for r in got:
        values = sorted(groups[r["country"]])
        n = len(values)
        assert r["cities"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r["country"], q, v)
            assert any(abs(k - target) <= slack for k in ranks), (r["country"], q, v, target)


def _brute_ancestry(edges):
    parents = collections.defaultdict(set)
    for c, p in edges:
        if c != p:
            parents[c].add(p)
    out = {}
    for start in list(parents):
        depth, frontier, seen = 0, {start}, {}
        while frontier:
            depth += 1
            nxt = set()
            for e in frontier:
                for p in parents.get(e, ()):
                    if p not in seen:
                        seen[p] = depth
                        nxt.add(p)
            frontier = nxt
        for a, d in seen.items():
            out[(start, a)] = d
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ancestry_matches_breadth_first_walk(spark, request, which):
    root = request.getfixturevalue(which)
    edges = duck(root, "SELECT DISTINCT regexp_extract(subject, '[^/]*$'), regexp_extract(object, '[^/]*$') "
                       "FROM kg_statements WHERE predicate = 'P131'")
    expected = _brute_ancestry(edges)
    got = {(r[0], r[1]): r[2] for r in quality.admin_ancestry(spark, root).collect()}
    assert got == expected
    cities = {r[0] for r in duck(root, "SELECT DISTINCT regexp_extract(subject, '[^/]*$') FROM kg_statements "
                                       "WHERE predicate = 'P31' AND regexp_extract(object, '[^/]*$') = 'Q515'")}
    direct, total = collections.Counter(), collections.Counter()
    for (e, a), d in expected.items():
        if e in cities:
            total[a] += 1
            direct[a] += d == 1
    counts = {r["region_id"]: (r["direct"], r["total"]) for r in quality.region_city_counts(spark, root).collect()}
    assert counts == {a: (direct[a], total[a]) for a in total}


def test_field_changes_list_exactly_the_differing_values(spark, sf001):
    old = {(r["language"], r["city_id"]): r for r in snapshots.read_previous_snapshot(spark, sf001).collect()}
    new = {(r["language"], r["city_id"]): r for r in snapshots.read_latest_snapshot(spark, sf001).collect()}
    fields = ["city_name", "latitude", "longitude", "country", "country_code", "admin_region", "population"]
    expected = set()
    for k in old.keys() & new.keys():
        for f in fields:
            if old[k][f] != new[k][f]:
                expected.add((k[0], k[1], f))
    rows = snapshots.snapshot_field_changes(spark, sf001).collect()
    assert {(r["language"], r["city_id"], r["field"]) for r in rows} == expected
    for r in rows:
        o, n = old[(r["language"], r["city_id"])][r["field"]], new[(r["language"], r["city_id"])][r["field"]]
        for text, value in ((r["old_value"], o), (r["new_value"], n)):
            if value is None:
                assert text is None
            elif isinstance(value, float):
                assert float(text) == value
            else:
                assert text == str(value)


def test_a_written_run_log_is_read_back_not_counted_again(spark, sf0001, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    store.write(spark.createDataFrame([("Q1", "A", "en", 1.0, 2.0, None, None, None, 3)], schemas.CITY), 1)
    log = store.commit(1, datetime.datetime(2026, 1, 1))
    assert [r["record_count"] for r in log.collect()] == [1] and all("/runs/" in name for name in log.inputFiles())


def test_populations_from_two_to_the_63_are_too_large(spark):
    texts = ["9223372036854775808", "-9223372036854775808", "9223372036854774784", "12.9"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(fn.parse_count("t"), fn.count_problem("t")).collect()
    assert [tuple(r) for r in rows] == [(None, "too_large"), (-2 ** 63, None), (9223372036854774784, None), (12, None)]

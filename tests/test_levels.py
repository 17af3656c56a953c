"""Levels and loops of the located-in graph against plain reachability."""

from __future__ import annotations

import random

import pytest

from citygraph.operators.levels import region_levels

SCHEMA = "subject string, predicate string, object string"


def levels_by_reach(edges: set[tuple[str, str]]) -> dict[str, tuple]:
    edges = {(a, b) for a, b in edges if a != b}
    ends = {x for e in edges for x in e}
    reach = {}
    for x in ends:
        seen, stack = {x}, [x]
        while stack:
            here = stack.pop()
            new = {b for a, b in edges if a == here} - seen
            seen |= new
            stack += new
        reach[x] = seen
    group = {x: sorted(y for y in reach[x] if x in reach[y]) for x in ends}
    level = {x: 0 for x in ends}
    for _ in ends:
        for a, b in edges:
            if group[a] != group[b]:
                level[a] = max(level[a], level[b] + 1)
        level = {x: max(level[y] for y in group[x]) for x in ends}
    return {x: (group[x][0], len(group[x]), level[x]) for x in ends}


def made_up_graphs() -> dict[str, set[tuple[str, str]]]:
    rng = random.Random(3)
    return {
        "touching and nested loops": {("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "c"), ("d", "e"), ("e", "f"), ("f", "e"),
                                      ("x", "a"), ("x", "f"), ("f", "top"), ("self", "self"), ("y", "self"), ("b", "b")},
        "no loop": {(f"n{i}", f"n{j}") for i in range(8) for j in range(i)},
        "sparse": {(f"n{rng.randrange(60)}", f"n{rng.randrange(60)}") for _ in range(75)},
        "nothing": set(),
    }


@pytest.mark.parametrize("name", made_up_graphs())
def test_equals_plain_reachability(spark, name):
    edges = made_up_graphs()[name]
    rows = [(f"http://example.org/entity/{a}", "P131", f"http://example.org/entity/{b}") for a, b in sorted(edges)] * 2
    got = region_levels(spark, spark.createDataFrame(rows, SCHEMA), salts=3).collect()
    assert {r["entity_id"]: tuple(r)[1:] for r in got} == levels_by_reach(edges)
    assert len(got) == len({r["entity_id"] for r in got})

"""Clusters of near copies: connected components, and the links within one block of sets."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd

from citygraph.llm import near_copies
from citygraph.llm.components import components


def test_small_tables_of_edges_are_stored_in_few_files(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = components(spark.createDataFrame([(n, n + 1) for n in range(9)] + [(21, 20)], "a bigint, b bigint"))
        # The edges in one part, and the smallest nodes in 8.
        assert found.rdd.getNumPartitions() == 9
        assert {tuple(r) for r in found.collect()} == {(n, 0) for n in range(10)} | {(20, 20), (21, 20)}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_links_of_a_block_take_little_more_memory_than_its_pairs():
    common = np.arange(1, 101, dtype=np.uint64) << np.uint64(8)
    own = lambda n: np.append(common, np.uint64((1000 + n) << 8))
    block = pd.DataFrame({"doc_id": range(1200), "shingles": [near_copies.packed(own(n)) for n in range(1200)]})
    tracemalloc.start()
    links = near_copies._links(80)(block)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert set(links["a"]) == {0} and set(links["b"]) == set(range(1, 1200))
    assert peak < 60e6

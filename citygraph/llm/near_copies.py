"""Near copies by the exact Jaccard similarity of word shingles, found with PartEnum signatures.

Sets of similar size fall into one size band, where two similar sets differ in at most ``k`` elements. The
domain of elements is hashed into groups of partitions, more than ``k`` could all disturb; so in one group
few partitions differ, and enumerating the subsets that leave these out gives a signature both sets share.
Subsets without elements say nothing and give no signature; a set with too many of them repeats the step
with another hashing, so the guarantee stays exact.

Sets that share signatures are clustered, and each cluster is compared exactly, in pairs of blocks of
bounded size that hold sets of similar sizes. Equal sets are represented by one document throughout. No set goes through the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from math import ceil, exp, log, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citygraph.llm.components import components
from citygraph.llm.words import mix, shingle_sets, signed
from citygraph.operators.joins import salted_lookup
from citygraph.session import checkpoint_root, release_shuffles

BLOCK_SETS, LEAST_SETS = 1_024, 64
BLOCK_SHINGLES = 2_000_000
_COLUMNS = 4_096
# Signatures and sets take more room than the texts. They are shuffled in so many parts, and the disks hold one part at a time.
SIGNATURE_PARTS, SET_PARTS = 2, 4
_MEETINGS = "array<struct<cluster:bigint,block_1:int,block_2:int>>"


@lru_cache(maxsize=8)
def bands(percent: int) -> tuple[tuple[int, ...], float]:
    """The smallest set size of each band, and the share of partition groups to add for groups that are
    nearly empty. Bands are as wide as leaves few such groups even in the smallest sets that take part."""
    percent = min(percent, 99)
    same = percent / 100
    for power in (2, 1):
        spare = 0.0
        for _ in range(100):
            empty = exp(-(1 - spare) * same ** (power + 1) * (1 + same) / (1 - same) / 3)
            spare = 1.2 * (3 * empty ** 2 - 2 * empty ** 3) + 0.02
        if spare < 0.3:
            lows = [1]
            while lows[-1] < 2 ** 40:
                lows.append(lows[-1] * 100 ** power // percent ** power + 1)
            return tuple(lows), spare / (1 - spare)
    raise ValueError("signatures need a similarity of about 80 % or more")


def _members(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def signatures(shingles: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of adjoining sets, and the number of the set each belongs to, such that any two sets of
    at least ``percent`` % similarity share one.

    Each group has three partitions, and its subsets leave out one of them."""
    (lows, extra), starts = bands(percent), np.cumsum(sizes) - sizes
    lows = np.array(lows)
    own = np.searchsorted(lows, sizes, "right") - 1
    # A partner can be larger, so a set near the upper end of its band also takes part in the next.
    filled, high = np.flatnonzero(sizes), np.flatnonzero((sizes > 0) & (100 * sizes >= percent * lows[own + 1]))
    owner, band = np.concatenate([filled, high]), np.concatenate([own[filled], own[high] + 1])
    differ = 2 * (lows[band + 1] - 1) * (100 - percent) // (100 + percent)
    groups = differ // 2 + 1
    spare = np.where(differ, groups * extra, 0).astype(np.int64)
    groups += spare
    found, owners, family = [], [], 0
    equal = differ == 0
    if equal.any():
        at = owner[equal]
        ends = np.append(0, np.cumsum(sizes[at]))[:-1]
        found.append(mix(np.add.reduceat(mix(shingles[_members(starts[at], sizes[at])]), ends) + mix(band[equal].astype(np.uint64))))
        owners.append(at)
    left = np.flatnonzero(~equal)
    while len(left):
        family += 1
        at, cells = owner[left], 3 * groups[left]
        first = np.cumsum(cells) - cells
        elements, each = shingles[_members(starts[at], sizes[at])], sizes[at]
        cell = (mix(elements, family) % np.repeat(cells, each).astype(np.uint64)).astype(np.int64) + np.repeat(first, each)
        content, filled = np.zeros(cells.sum(), np.uint64), np.zeros(cells.sum(), bool)
        np.add.at(content, cell, mix(elements, -family))
        filled[cell] = True
        place = np.arange(len(content)) - np.repeat(first, cells) + (np.repeat(band[left], cells) << 40)
        content, filled = mix(content + mix(place.astype(np.uint64), family)).reshape(-1, 3), filled.reshape(-1, 3)
        group_owner = np.repeat(at, groups[left])
        for subset in ((0, 1), (0, 2), (1, 2)):
            some = filled[:, subset].any(1)
            found.append(mix(content[some][:, subset].sum(1)))
            owners.append(group_owner[some])
        silent = np.add.reduceat((filled.sum(1) < 2).astype(np.int64), first // 3)
        left = left[silent > spare[left]]
    return np.concatenate([np.empty(0, np.uint64), *found]), np.concatenate([np.empty(0, np.int64), *owners])


def _describe(size: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, shingles, sizes in shingle_sets(batch.column(1), size):
                sums = [np.append(np.uint64(0), np.cumsum(mix(shingles, seed))) for seed in (1, 2)]
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows.start:rows.stop], pa.array(sizes), *(pa.array(signed(s[ends] - s[ends - sizes])) for s in sums)],
                    ["doc_id", "n_shingles", "digest_1", "digest_2"])
    return describe


def _in_parts(spark: SparkSession, parts: int, rows_of: Callable[[int], DataFrame]) -> DataFrame:
    """The rows of ``rows_of(n)`` for every part ``n``. Each part is stored before the next begins, and its shuffle files are let go."""
    stored = []
    for n in range(parts):
        stored.append(rows_of(n).checkpoint())
        release_shuffles(spark)
    return reduce(DataFrame.union, stored)


def _sign(size: int, percent: int, part: int):
    """Rows ``key, doc_id, pivot`` of the signatures that fall into ``part``: one per signature of a batch, with its smallest
    document, and one per further document of it, already tied to that smallest one and spread by a key of its own."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            each = [(keys, ids[rows.start + owners]) for rows, shingles, sizes in shingle_sets(batch.column(1), size)
                    for keys, owners in [signatures(shingles, sizes, percent)]]
            keys, docs = map(np.concatenate, zip(*each))
            mine = keys % np.uint64(SIGNATURE_PARTS) == part
            keys, docs = keys[mine], docs[mine]
            order = np.lexsort((docs, keys))
            keys, docs = keys[order], docs[order]
            first = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
            pivots = docs[np.flatnonzero(first)][np.cumsum(first) - 1]
            tied = np.unique(np.stack([docs[~first], pivots[~first]]), axis=1)
            tied = tied[:, tied[0] != tied[1]]
            key, doc = np.concatenate([keys[first], mix(tied[0].astype(np.uint64))]), np.concatenate([docs[first], tied[0]])
            pivot = pa.array(np.concatenate([docs[first], tied[1]]), mask=np.arange(len(key)) < first.sum())
            for at in range(0, len(key), 100_000):
                piece = slice(at, at + 100_000)
                yield pa.RecordBatch.from_arrays([pa.array(signed(key[piece])), pa.array(doc[piece]), pivot[piece]], ["key", "doc_id", "pivot"])
    return sign


def packed(shingles: np.ndarray) -> bytes:
    """Hashes without their lowest byte, as random numbers don't compress and sets are most of what is shuffled. Two
    different shingles of two sets of 1,000 are still equal in one of 10**10 pairs of sets only."""
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 1:].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    whole = np.zeros((len(data) // 7, 8), np.uint8)
    whole[:, 1:] = np.frombuffer(data, np.uint8).reshape(-1, 7)
    return np.unique(whole.reshape(-1).view("<u8"))


def _sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, shingles, sizes in shingle_sets(batch.column(2), size):
                found = [packed(s) for s in np.split(shingles, np.cumsum(sizes)[:-1])]
                yield pa.RecordBatch.from_arrays([*(c[rows.start:rows.stop] for c in batch.columns[:2]), pa.array(found, pa.binary())],
                                                 ["doc_id", "meetings", "shingles"])
    return sets


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """The sizes of all pairwise intersections, counted over the elements that several sets hold."""
    shared, at = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    often = np.bincount(at, minlength=len(shared)) > 1
    column = np.cumsum(often) - 1
    keep = often[at]
    column, owner = column[at[keep]], owner[keep]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)))
    for start in range(0, int(often.sum()), _COLUMNS):
        low, high = np.searchsorted(column, (start, start + _COLUMNS))
        part = np.zeros((len(sets), _COLUMNS), np.float32)
        part[owner[low:high], column[low:high] - start] = 1
        common += part @ part.T
    return common.astype(np.int64)


def _links(percent: int):
    def links(block: pd.DataFrame) -> pd.DataFrame:
        """Links that connect what is similar in a pair of blocks: a spanning forest, not all pairs."""
        ids = block["doc_id"].to_numpy(np.int64)
        sets = [unpacked(s) for s in block["shingles"]]
        common, sizes = common_shingles(sets), np.array([len(s) for s in sets])
        root, found = list(range(len(ids))), []

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        # Set by set, as a list of all similar pairs would be far larger than the block.
        for i in range(len(ids)):
            shared = common[i, i + 1:]
            for j in (np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes[i + 1:] - shared)) + i + 1).tolist():
                a, b = find(i), find(j)
                if a != b:
                    root[b] = a
                    found.append((ids[i], ids[j]))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    return links


def _meetings(members: DataFrame, percent: int) -> DataFrame:
    """``doc_id, cluster, block_1, block_2``: the pairs of blocks in which each set of ``members(node, component, size,
    least)`` is compared. Blocks divide a cluster by size, so a set only meets blocks that hold sets of similar size.

    Sets are copied to each pair of blocks they meet in, so blocks are large, but a large cluster has enough of
    them to keep all tasks busy."""
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A cluster's sizes in steps of 5 %: how many sets there are of each, and before it.
    step = F.floor(F.log("size") / log(1.05)).cast("int").alias("step")
    steps = members.groupBy("component", step).agg(F.count("*").alias("sets"), F.sum("size").alias("shingles"))
    whole = Window.partitionBy("component")
    count, spread = F.sum("sets").over(whole), F.least(F.ceil(F.sum("sets").over(whole) / LEAST_SETS), F.lit(ceil(sqrt(tasks))))
    steps = steps.select("component", "step", "sets", count.alias("all"), (F.sum("sets").over(whole.orderBy("step")) - F.col("sets")).alias("before"),
                         F.greatest(F.ceil(count / BLOCK_SETS), spread, F.ceil(F.sum("shingles").over(whole) / BLOCK_SHINGLES)).alias("blocks"))
    # Sets of one step are spread at random over the blocks that it fills.
    chance = F.pmod(F.xxhash64("node"), F.lit(1 << 20)) / (1 << 20)
    block = F.floor((F.col("before") + chance * F.col("sets")) * F.col("blocks") / F.col("all")).cast("int")
    key = F.struct("component", "step").alias("key")
    placed = salted_lookup(members.select("node", "size", "least", "component", step).withColumn("key", key), steps.select(key, "sets", "all", "before", "blocks"), "key") \
        .select("node", "size", "least", "component", block.alias("own")).checkpoint()
    bounds = placed.groupBy("component", F.col("own").alias("other")).agg(F.min("least").alias("low"), F.max("size").alias("high"))
    near = (F.lit(percent) * F.col("low") <= 100 * F.col("size")) & (F.lit(percent) * F.col("least") <= 100 * F.col("high"))
    return salted_lookup(placed, bounds, "component").where(near).select(
        F.col("node").alias("doc_id"), F.col("component").alias("cluster"), F.least("own", "other").alias("block_1"), F.greatest("own", "other").alias("block_2"))


def near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs(doc_id, text)``.

    ``percent`` is about 80 or more. Two documents are linked if the shares of common among all distinct runs of ``shingle_words`` words
    (A-Z lower-cased; a shorter text is one run) reach ``percent`` %. ``component_id`` is the smallest id
    that links lead to, the document's own included. Null and empty texts have no runs and no links. Rows
    that repeat an id count as one document with all their texts, and each gets a row with its own ``n_shingles``. Rows with a null id come back with a null
    component and are linked with nothing; other columns are not read."""
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    info = texts.mapInArrow(_describe(shingle_words), "doc_id bigint, n_shingles bigint, digest_1 bigint, digest_2 bigint").checkpoint()

    # Equal sets are one node, their smallest document.
    equal = info.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("digest_1", "digest_2") \
        .agg(F.min("doc_id").alias("same"), F.count("*").alias("rows")).where("rows > 1").drop("rows")
    digest = F.struct("digest_1", "digest_2").alias("digest")
    same = salted_lookup(info.where("n_shingles > 0").select("doc_id", digest), equal.select(digest, "same"), "digest") \
        .where("doc_id != same").select("doc_id", "same").distinct().checkpoint()

    def ties(part: int) -> DataFrame:
        signed_rows = texts.where("doc_id IS NOT NULL").mapInArrow(_sign(shingle_words, percent, part), "key bigint, doc_id bigint, pivot bigint")
        pivot = F.coalesce("pivot", F.min("doc_id").over(Window.partitionBy("key")))
        return signed_rows.select("doc_id", pivot.alias("pivot")).where("doc_id != pivot").distinct()

    tied = _in_parts(docs.sparkSession, SIGNATURE_PARTS, ties)
    node = lambda name: F.coalesce("same", name).alias(name)
    tied = tied.join(same, "doc_id", "left").select(node("doc_id"), "pivot")
    tied = tied.join(same.withColumnRenamed("doc_id", "pivot"), "pivot", "left").select(F.col("doc_id").alias("a"), node("pivot").alias("b"))
    clusters = components(tied)
    release_shuffles(docs.sparkSession)

    sizes = info.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("node")).agg(F.max("n_shingles").alias("size"), F.min("n_shingles").alias("least"), F.count("*").alias("rows"))
    meetings = _meetings(clusters.join(sizes, "node"), percent).checkpoint()

    def links(part: int) -> DataFrame:
        here = meetings.where(F.pmod(F.xxhash64("cluster", "block_1", "block_2"), F.lit(SET_PARTS)) == part)
        sets = here.groupBy("doc_id").agg(F.collect_list(F.struct("cluster", "block_1", "block_2")).alias("meetings")) \
            .join(texts, "doc_id").select("doc_id", "meetings", "text").mapInArrow(_sets(shingle_words), f"doc_id bigint, meetings {_MEETINGS}, shingles binary")
        pairs = sets.select("doc_id", "shingles", F.explode("meetings").alias("at")).select("doc_id", "shingles", "at.*")
        return pairs.groupBy("cluster", "block_1", "block_2").applyInPandas(_links(percent), "a bigint, b bigint")

    found = _in_parts(docs.sparkSession, SET_PARTS, links)
    # An id with several texts ties together what equals any of them.
    several = sizes.where("rows > 1").select(F.col("node").alias("doc_id"))
    linked = components(found.union(same.join(several, "doc_id", "left_semi"))).withColumnRenamed("node", "doc_id")

    through = same.select("doc_id", F.col("same").alias("node")).join(linked.withColumnRenamed("doc_id", "node"), "node", "left") \
        .select("doc_id", F.coalesce("component", "node").alias("component"))
    known = through.union(linked.select("doc_id", "component")).groupBy("doc_id").agg(F.min("component").alias("component"))
    return info.join(known, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))

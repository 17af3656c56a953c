"""Removing repeated passages, found with difference-cover anchors.

A passage of ``window`` words that also occurs earlier is removed. Anchors are shorter runs of words taken
only where the word number modulo the period is in the cover. Any shift between two positions occurs as a
difference in the cover, so two equal windows always have an anchor at the same distance from their starts.
Hence only windows around an anchor that occurs twice can repeat, and only these are hashed whole.

For each window hash just the first document is needed, which is a minimum and never gathers a group."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citygraph.llm.words import Chunk, hashed_words, mix, signed, windows
from citygraph.session import checkpoint_root

WINDOW = 20
PERIOD, COVER = 13, (0, 1, 3, 9)
IN_COVER = np.isin(np.arange(PERIOD), COVER)


def anchors(chunk: Chunk, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, word number and hash of each anchor of texts that are long enough to hold a window."""
    runs = windows(chunk.hashes, window - PERIOD + 1)
    place, row = chunk.place_of_word()[:len(runs)], chunk.row_of_word()[:len(runs)]
    words = chunk.counts()[row]
    at = np.flatnonzero(IN_COVER[place % PERIOD] & (words >= window) & (place + window - PERIOD < words))
    return row[at] + chunk.rows.start, place[at].astype(np.int32), runs[at]


def _anchor_rows(window: int):
    """Rows ``key, doc_id, at``. Of equal anchors in a batch one keeps its hash as key; the others get keys of
    their own, so that no key is frequent. All of them are known to repeat, which ``-1 - at`` tells."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, at, keys = map(np.concatenate, zip(*(anchors(c, window) for c in hashed_words(batch.column(1)))))
            docs = batch.column(0).to_numpy(zero_copy_only=False)[rows]
            order = np.argsort(keys)
            same = keys[order][1:] == keys[order][:-1]
            repeated, later = np.zeros(len(keys), bool), order[1:][same]
            repeated[later] = repeated[order[:-1][same]] = True
            keys[later] = mix(keys[later] + mix(docs[later].astype(np.uint64) + (at[later].astype(np.uint64) << np.uint64(40))))
            at[repeated] = -1 - at[repeated]
            for i in range(0, len(keys), 100_000):
                part = slice(i, i + 100_000)
                yield pa.RecordBatch.from_arrays([*map(pa.array, (signed(keys[part]), docs[part], at[part]))], ["key", "doc_id", "at"])
    return find


def _candidates(chunk: Chunk, anchored: pa.ListArray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The words of a chunk at which windows around the given anchors start, and the windows' hashes.
    ``anchored`` lists, for each row of the chunk, the word numbers of its repeated anchors."""
    sizes = anchored.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    low, at = np.repeat(chunk.starts[:-1], sizes), anchored.flatten().to_numpy()
    # Rows that repeat an id share its anchors, which may lie behind the end of a shorter text.
    inside = at < np.repeat(chunk.counts(), sizes)
    low, at = low[inside], at[inside]
    opened = np.zeros(len(chunk.hashes) + 1, np.int64)
    np.add.at(opened, low + np.maximum(at - PERIOD + 1, 0), 1)
    np.add.at(opened, low + at + 1, -1)
    runs = windows(chunk.hashes, window)
    room = np.repeat(chunk.starts[1:], chunk.counts()) - np.arange(len(chunk.hashes)) >= window
    found = np.flatnonzero((np.cumsum(opened)[:len(runs)] > 0) & room[:len(runs)])
    return found, runs[found]


def _window_rows(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(2).is_valid())
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for chunk in hashed_words(batch.column(1)):
                found, runs = _candidates(chunk, batch.column(2)[chunk.rows.start:chunk.rows.stop], window)
                docs = ids[chunk.rows.start + chunk.row_of_word()[found]]
                yield pa.RecordBatch.from_arrays([pa.array(signed(runs)), pa.array(docs)], ["run", "doc_id"])
    return find


def _repeats(runs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which windows of one document start earlier somewhere: all but the first of each hash in ``first``."""
    _, earliest = np.unique(runs, return_index=True)
    repeats = np.ones(len(runs), bool)
    repeats[earliest] = ~np.isin(runs[earliest], first)
    return repeats


def _kept(window: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, firsts = batch.column(1), batch.column(3)
            for chunk in hashed_words(texts):
                found, runs = _candidates(chunk, batch.column(2)[chunk.rows.start:chunk.rows.stop], window)
                bounds, rows = np.searchsorted(found, chunk.starts), []
                for i, row in enumerate(chunk.rows):
                    items = (texts[row].as_py() or b"").split()
                    kept = items
                    if bounds[i] < bounds[i + 1]:
                        part = slice(bounds[i], bounds[i + 1])
                        first = firsts[row].values.to_numpy() if firsts[row].is_valid else np.empty(0, np.int64)
                        starts = (found[part] - chunk.starts[i])[_repeats(signed(runs[part]), first)]
                        covered = np.zeros(len(items) + 1, np.int64)
                        np.add.at(covered, starts, 1)
                        np.add.at(covered, starts + window, -1)
                        kept = list(compress(items, (np.cumsum(covered) == 0).tolist()))
                    rows.append((len(items), len(items) - len(kept), b" ".join(kept)))
                n, removed, kept = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[chunk.rows.start:chunk.rows.stop], pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])
    return keep


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` for every row of ``docs(doc_id, text)``, where ``text`` joins the
    words that stay by single spaces.

    A word goes if it is in a run of ``window`` words that also starts earlier: in a document with a smaller
    id, or before in the same document. Runs are judged on the given texts. Null and empty texts have no
    words. Rows that repeat an id count as one document and don't make each other's words go; a null id is neither compared nor changed. Other
    columns are not read."""
    if window < PERIOD:
        raise ValueError(f"windows have at least {PERIOD} words")
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    rows = texts.where("doc_id IS NOT NULL").mapInArrow(_anchor_rows(window), "key bigint, doc_id bigint, at int")
    times = F.count("*").over(Window.partitionBy("key"))
    place = F.when(F.col("at") < 0, -1 - F.col("at")).when(times > 1, F.col("at")).alias("at")
    twice = rows.select("doc_id", place).where("at IS NOT NULL") \
        .groupBy("doc_id").agg(F.collect_list("at").alias("at")).checkpoint()
    anchored = texts.join(twice, "doc_id", "left")
    first = anchored.mapInArrow(_window_rows(window), "run bigint, doc_id bigint").groupBy("run").agg(F.min("doc_id").alias("doc_id")) \
        .groupBy("doc_id").agg(F.collect_list("run").alias("first"))
    return anchored.join(first, "doc_id", "left").select("doc_id", "text", "at", "first").mapInArrow(
        _kept(window), "doc_id bigint, n_words bigint, n_removed bigint, text string")

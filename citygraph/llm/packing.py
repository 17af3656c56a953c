"""Packing tokenised documents into sequences of fixed length with few sequences.

Each document becomes its token ids and a closing id; only documents longer than a sequence are cut.
Pieces are dealt at random, or in consecutive ranges of a given order, into shards of bounded size, each
packed by one task: best fit, longest first, then a local search that empties the least filled sequence by moving pieces out of it, and by
exchanging one of its pieces for one or two smaller pieces of an underfull sequence. Every step makes
the sum of squared fills larger, so the search ends. A shard leaves about one sequence underfull.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygraph.llm.tokens import WordTokenizer
from citygraph.operators.ordering import positions
from citygraph.session import checkpoint_root

SEQUENCE = 2048
SHARD_PIECES = 8192
PIECE_COLUMNS = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def _pieces(tokenizer_path: str, sequence: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer.of(tokenizer_path)
        end = np.uint32(end_id).astype("<u4").tobytes()
        for batch in batches:
            rows, owners = [], []
            for owner, (doc_id, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1))):
                ids = tokenizer.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * sequence)):
                    part = ids[at:at + 4 * sequence]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                    owners.append(owner)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5,
                                                  (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))),
                 *(c.take(pa.array(owners, pa.int64())) for c in batch.columns[2:])],
                ["doc_id", "piece", "start", "length", "ids_crc32", *batch.schema.names[2:]])
    return cut


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Bins of item numbers, filled longest item first, each item into the fullest bin that has room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[item])
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[at].append(item)
        else:
            room, at = size, len(bins)
            bins.append([item])
        room -= need
        if not by_room[room]:
            rooms |= 1 << room
        by_room[room].append(at)
    return bins


def _exchange(x: int, lengths: np.ndarray, bins: list[list[int]], home: np.ndarray, room: np.ndarray,
              donor: int) -> tuple[int, tuple[int, ...]] | None:
    """The exchange that takes most out of the donor for its item ``x``: a bin and the items it gives
    back (none for a plain move, else one or two); None if no exchange makes another bin fuller."""
    need = int(lengths[x])
    free = np.where(room >= need, room, np.iinfo(np.int64).max)
    free[donor] = np.iinfo(np.int64).max
    if free.min() < np.iinfo(np.int64).max:
        return int(free.argmin()), ()
    gain = need - lengths
    gain = np.where((gain > 0) & (gain <= room[home]) & (home != donor), gain, 0)
    best, found = int(gain.max()), None
    if best:
        y = int(gain.argmax())
        found = (int(home[y]), (y,))
    for at in np.flatnonzero(room > best).tolist():
        if at != donor:
            for pair in combinations(bins[at], 2):
                taken = need - int(lengths[pair[0]] + lengths[pair[1]])
                if best < taken <= room[at]:
                    best, found = taken, (at, pair)
    return found


def improve(lengths: np.ndarray, bins: list[list[int]], size: int) -> list[list[int]]:
    """Empty bins, the least filled first, until none can be emptied or no fewer bins can hold the items."""
    least = -(-int(lengths.sum()) // size)
    home = np.empty(len(lengths), np.int64)
    for at, items in enumerate(bins):
        home[items] = at
    room = size - np.bincount(home, lengths, len(bins)).astype(np.int64) if bins else np.empty(0, np.int64)
    left = len(bins)
    while left > least:
        donor = int(np.where(room < size, room, -1).argmax())
        while bins[donor]:
            for x in sorted(bins[donor], key=lambda i: -lengths[i]):
                found = _exchange(x, lengths, bins, home, room, donor)
                fill = size - room
                if found:
                    at, back = found
                    taken = int(lengths[x] - sum(lengths[list(back)])) if back else int(lengths[x])
                    if (fill[at] + taken) ** 2 + (fill[donor] - taken) ** 2 > fill[at] ** 2 + fill[donor] ** 2:
                        break
            else:
                return [b for b in bins if b]
            bins[donor] = [i for i in bins[donor] if i != x] + list(back)
            bins[at] = [i for i in bins[at] if i not in back] + [x]
            home[x], home[list(back)] = at, donor
            room[at] -= taken
            room[donor] += taken
        room[donor] = size
        left -= 1
    return [b for b in bins if b]


def _pack_shard(size: int, ordered: bool):
    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["rank"] if ordered else ["doc_id", "piece", "start"], ignore_index=True)
        lengths = shard["length"].to_numpy(np.int64)
        sequence, offset = np.empty(len(shard), np.int64), np.empty(len(shard), np.int64)
        first = int(shard["shard"].iat[0]) << 32
        sequences = improve(lengths, best_fit(lengths, size), size)
        for number, items in enumerate(sorted(map(sorted, sequences)) if ordered else sequences):
            sequence[items] = first + number
            offset[items] = np.cumsum(lengths[items]) - lengths[items]
        return shard.assign(sequence_id=sequence, offset=offset).drop(columns=["shard", "rank"] if ordered else "shard")
    return pack


def pack(docs: DataFrame, tokenizer_path: str | None = None, sequence: int = SEQUENCE, end_id: int = 0,
         shard_pieces: int = SHARD_PIECES, order: str | None = None) -> DataFrame:
    """The place of every piece of ``docs(doc_id, text)``: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``.

    A null or empty text is one piece that holds only the closing id. Repeated rows are packed once
    each. An empty table gives an empty result; other columns are not read. ``order`` names a bigint column,
    unique to each row, that the sequences follow: those of a lower id hold an earlier range of about
    ``shard_pieces`` pieces, and begin in order within it. Without it documents are mixed at random. ``tokenizer_path`` names a
    vocabulary file, by default ``word_bpe_49k.json`` in the folder of ``TOKENIZER_DIR``; tasks open it,
    so each machine needs it under the same path."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    checkpoint_root(docs.sparkSession)
    read = [F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text")]
    if order:
        read.append(F.col(order).cast("bigint").alias("at"))
    pieces = docs.select(read).mapInArrow(_pieces(path, sequence, end_id), PIECE_COLUMNS + ", at bigint" * bool(order)).checkpoint()
    count = pieces.count()
    shards = -(-count // shard_pieces) or 1
    if order:
        placed = pieces.select("*", F.lit(0).alias("all"), F.struct("at", "piece").alias("place"))
        ranked = positions(docs.sparkSession, placed, "all", "place").drop("all", "place", "at")
        dealt = ranked.withColumn("shard", F.floor((F.col("rank") - 1) * shards / max(count, 1)))
    else:
        dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shards)))
    return dealt.groupBy("shard").applyInPandas(
        _pack_shard(sequence, bool(order)), PIECE_COLUMNS + ", sequence_id bigint, offset bigint")

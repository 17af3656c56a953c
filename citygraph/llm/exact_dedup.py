"""Exact deduplication over an index of live digests, a cuckoo filter whose slots hold the content too.

A text is known by its SHA-256 digest. Each digest has a short fingerprint in one of two buckets of the filter,
and the same bucket stores the whole digest with the document that stands for it and the number of its copies.
A lookup whose fingerprint is in neither bucket is certainly new and reads no stored digest; a hit is verified
against the digest stored in that slot. There is no other way to a digest than through the filter.

Copies are merged twice by the same index code: first inside each scan task, so that a text that
makes up a third of the table leaves a task as one row, then over rows shuffled by digest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygraph.operators.joins import salted_lookup
from citygraph.session import checkpoint_root

SLOTS = 4
MAX_KICKS = 50


class Live:
    """A live digest with its largest owner and the number of its copies."""

    __slots__ = ("digest", "owner", "copies")

    def __init__(self, digest: bytes, owner: int | None, copies: int):
        self.digest, self.owner, self.copies = digest, owner, copies


class LiveDigests:
    """The live digests of one task: ``prints[b][i]`` is the 16-bit fingerprint of ``content[b][i]``, in buckets
    of four slots. When an insertion finds no room, all stored digests move to a larger filter."""

    def __init__(self, buckets: int = 256):
        self.size = self.verified = 0
        self._clear(1 << max(0, buckets - 1).bit_length())

    def __len__(self) -> int:
        return self.size

    def __iter__(self) -> Iterator[Live]:
        return (live for bucket in self.content for live in bucket)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.prints: list[list[int]] = [[] for _ in range(buckets)]
        self.content: list[list[Live]] = [[] for _ in range(buckets)]

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        fingerprint = int.from_bytes(digest[:2], "little") or 1
        first = int.from_bytes(digest[8:16], "little") & self.mask
        return fingerprint, first, self._other(first, fingerprint)

    def _other(self, place: int, fingerprint: int) -> int:
        return place ^ (fingerprint * 0x5BD1E995 & self.mask)

    def _slot(self, digest: bytes) -> tuple[int, int] | None:
        """Bucket and slot of a live digest. Stored digests are compared only where the fingerprint is equal."""
        fingerprint, *places = self._places(digest)
        for place in places:
            if fingerprint in self.prints[place]:
                for slot, (known, live) in enumerate(zip(self.prints[place], self.content[place])):
                    if known == fingerprint:
                        self.verified += 1
                        if live.digest == digest:
                            return place, slot
        return None

    def _put(self, live: Live) -> Live | None:
        """Store a digest that is not live. Without room, the one that is left over comes back."""
        fingerprint, first, place = self._places(live.digest)
        if len(self.prints[first]) < SLOTS:
            place = first
        for kick in range(MAX_KICKS):
            prints, content = self.prints[place], self.content[place]
            if len(prints) < SLOTS:
                prints.append(fingerprint)
                content.append(live)
                return None
            slot = kick % SLOTS
            fingerprint, prints[slot] = prints[slot], fingerprint
            live, content[slot] = content[slot], live
            place = self._other(place, fingerprint)
        return live

    def _grow(self, left: Live) -> None:
        stored, buckets = [*self, left], len(self.prints)
        while True:
            buckets *= 2
            self._clear(buckets)
            if all(self._put(live) is None for live in stored):
                return

    def find(self, digest: bytes) -> tuple[int | None, int] | None:
        """Owner and copies of a live digest, or None."""
        at = self._slot(digest)
        live = at and self.content[at[0]][at[1]]
        return (live.owner, live.copies) if live else None

    def insert(self, digest: bytes, owner: int | None, copies: int = 1) -> None:
        """Add copies of a digest; the largest owner stands for all of them (null is smallest)."""
        at = self._slot(digest)
        if at:
            live = self.content[at[0]][at[1]]
            live.copies += copies
            if live.owner is None or owner is not None and owner > live.owner:
                live.owner = owner
            return
        self.size += 1
        left = self._put(Live(digest, owner, copies))
        if left:
            self._grow(left)

    def delete(self, digest: bytes) -> bool:
        """Forget a live digest. A digest that only shares a fingerprint with a live one stays out."""
        at = self._slot(digest)
        if at is None:
            return False
        place, slot = at
        del self.prints[place][slot], self.content[place][slot]
        self.size -= 1
        return True


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    live, schema = LiveDigests(), None
    for batch in batches:
        schema = batch.schema
        for digest, owner, copies in zip(*(c.to_pylist() for c in batch.columns)):
            live.insert(digest, owner, copies)
    if schema is None:
        return
    stored = iter(live)
    while part := list(islice(stored, 50_000)):
        yield pa.RecordBatch.from_arrays(
            [pa.array([x.digest for x in part], schema.types[0]), pa.array([x.owner for x in part], pa.int64()),
             pa.array([x.copies for x in part], pa.int64())], ["digest", "keep_id", "copies"])


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document of ``docs(doc_id, text)``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical byte for byte; a null text counts as empty. The largest
    ``doc_id`` of equal texts is kept; rows that repeat one ``doc_id`` count as copies and share its
    result. An empty table gives an empty result; other columns of ``docs`` are not read."""
    checkpoint_root(docs.sparkSession)
    digests = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")).checkpoint()
    schema = "digest binary, keep_id bigint, copies bigint"
    groups = (
        digests.select("digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("copies"))
        .mapInArrow(_merge, schema).repartition("digest").mapInArrow(_merge, schema).where("copies > 1")
    )
    joined = salted_lookup(digests, groups, "digest", "left")
    keep = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("copies", F.lit(1)).cast("bigint").alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))

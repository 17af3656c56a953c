"""Mixing sources to target weights by a proportionally fair (Pfair) schedule.

The documents of a source are put into blocks of about equal size, and every slot of the schedule runs one
block. First the slots are dealt out in frames, one after the other: by the exact weights a part of a block
is due to each source in every slot; what is due in full has run by the end of a frame, and of the blocks
begun those that must end first. So at the end of every frame a source is within one block of its share.
Within a frame, block ``i`` of a source with ``q`` of the ``n`` slots may run from slot ``floor(i n / q)`` and
must have run by ``ceil((i + 1) n / q)``. Earliest deadline first over these windows keeps every source
within two blocks of its share at any slot, or three next to where a source runs out, however many slots
and sources there are. Frames are independent of each other in this step and run in parallel.

When a source runs out, the others go on in proportion, so every document has exactly one place. Within a
source documents come in the order of a hash of their id."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_CHARS = 65_536
FRAME_SLOTS = 1_000
# What sums of weights may be off by, in blocks.
ROUNDING = 1e-6


def size_weights(docs: DataFrame, exponent: float = 0.7) -> DataFrame:
    """``source, weight``: each source's characters to the power ``exponent``, which lifts small sources."""
    chars = F.greatest(F.sum(F.length("text")), F.lit(1))
    return docs.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(F.pow(chars, F.lit(exponent)).alias("weight"))


def given_weights(docs: DataFrame, weights: Mapping[str, float], other: float) -> DataFrame:
    """``source, weight`` from a mapping; sources that it does not name get ``other``."""
    named = docs.select(F.coalesce("source", F.lit("")).alias("source")).distinct()
    table = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)) if weights else F.lit(None).cast("map<string,double>")
    return named.select("source", F.coalesce(F.try_element_at(table, F.col("source")), F.lit(other)).cast("double").alias("weight"))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _total(values: Column, kind: str = "bigint") -> Column:
    return F.aggregate(values, F.lit(0).cast(kind), lambda a, x: a + x)


def _due(source: Column, time: Column) -> Column:
    """The blocks due to a source at a time; time runs so that a source is due its weight per unit."""
    return F.when(source.end <= time, source.blocks.cast("double")).otherwise(time * source.weight)


def _frame_times(sources: Column, ends: Column, frame_slots: int) -> Column:
    """The times at which frames end: when a multiple of ``frame_slots`` is due in all, and when a source runs out."""
    all_due = lambda time: _total(F.transform(sources, lambda s: _due(s, time)), "double")

    def parts(end: Column, at: Column) -> Column:
        span = _let(F.when(at > 0, F.get(ends, at - 1)).otherwise(F.lit(0.0)), lambda start: F.struct(
            start.alias("start"), all_due(start).alias("low"), all_due(end).alias("high")))
        return _let(span, lambda x: F.concat(F.transform(
            F.filter(F.sequence(F.floor(x.low / frame_slots), F.ceil(x.high / frame_slots)),
                     lambda k: (k * frame_slots > x.low + ROUNDING) & (k * frame_slots < x.high - ROUNDING)),
            lambda k: x.start + (end - x.start) * (k * frame_slots - x.low) / (x.high - x.low)), F.array(end)))
    return F.flatten(F.transform(ends, parts))


def _frames(sources: Column, times: Column) -> Column:
    """Per frame its times and the blocks that each source has run before and after it."""
    def after(done: Column, time: Column) -> Column:
        due = F.transform(sources, lambda s: _due(s, time))
        must = F.zip_with(done, due, lambda d, x: F.greatest(d, F.floor(x + ROUNDING)))

        def with_begun(must: Column) -> Column:
            # What is due of begun blocks adds up to whole ones; those with the earliest deadlines run.
            begun = F.array_sort(F.filter(F.transform(must, lambda m, s: F.when(
                m < F.ceil(_due(sources[s], time) - ROUNDING), F.struct(((m + 1) / sources[s].weight).alias("deadline"), s.alias("at")))),
                lambda b: b.isNotNull()))
            room = F.floor(_total(F.transform(sources, lambda s: _due(s, time)), "double") + ROUNDING) - _total(must)
            return _let(F.struct(begun.alias("begun"), room.alias("room")), lambda x: _let(
                F.when(x.room > 0, F.get(x.begun, F.least(x.room, F.size(x.begun)).cast("int") - 1)), lambda last: F.transform(
                    must, lambda m, s: m + F.when((m < F.ceil(_due(sources[s], time) - ROUNDING)) & (
                        F.struct(((m + 1) / sources[s].weight).alias("deadline"), s.alias("at")) <= last), 1).otherwise(0))))
        return _let(must, with_begun)

    # Only the list grows; each step reads its last element, as copying the list would take most of the time.
    start = F.array(F.struct(*(F.lit(0.0).alias(x) for x in ("start", "end")), *(
        F.transform(sources, lambda s: F.lit(0).cast("bigint")).alias(x) for x in ("before", "after"))))
    return F.aggregate(times, start, lambda frames, time: F.concat(frames, F.array(_let(F.element_at(frames, -1), lambda last: F.struct(
        last.end.alias("start"), time.alias("end"), last.after.alias("before"), after(last.after, time).alias("after"))))))


def _earliest_deadlines(jobs: Column, slots: Column) -> Column:
    """The schedule of one frame: per slot the number of the job that runs and of its block."""
    def run(done: Column, slot: Column) -> Column:
        ready = F.transform(jobs, lambda j, s: F.when(
            (done[s] < j.blocks) & (F.floor(done[s] * slots / j.blocks) <= slot),
            F.struct(F.ceil((done[s] + 1) * slots / j.blocks).alias("deadline"), s.alias("at"), done[s].alias("block"))))
        return _let(F.array_min(ready), lambda chosen: F.struct(
            chosen.at.alias("at"), chosen.block.alias("block"),
            F.transform(done, lambda d, s: F.when(s == chosen.at, d + 1).otherwise(d)).alias("done")))

    start = F.array(F.struct(F.lit(0).alias("at"), F.lit(0).cast("bigint").alias("block"),
                             F.transform(jobs, lambda j: F.lit(0).cast("bigint")).alias("done")))
    order = F.aggregate(F.sequence(F.lit(0).cast("bigint"), slots - 1), start, lambda order, slot: F.concat(
        order, F.array(_let(F.element_at(order, -1).done, lambda done: run(done, slot)))))
    return F.slice(order, F.lit(2), slots.cast("int"))


def schedule(sources: DataFrame, frame_slots: int = FRAME_SLOTS) -> DataFrame:
    """``source, block, slot`` for all blocks of ``sources(source, weight, blocks)``, in frames of at most about
    ``frame_slots`` slots. Weights that are null, not finite or not positive count as the least of the others."""
    usable = F.when((F.col("weight") > 0) & (F.col("weight") < float("inf")), F.col("weight").cast("double"))
    given = sources.where("blocks > 0").select("source", usable.alias("weight"), F.col("blocks").cast("bigint").alias("blocks"))
    least = given.agg(F.coalesce(F.min("weight"), F.lit(1.0)).alias("least"))
    weight = F.coalesce("weight", "least")
    rows = given.crossJoin(F.broadcast(least)).select("source", weight.alias("weight"), "blocks", (F.col("blocks") / weight).alias("end"))
    table = rows.agg(F.sort_array(F.collect_list(F.struct("source", "weight", "blocks", "end"))).alias("sources"),
                     F.sort_array(F.collect_set("end")).alias("ends")).where(F.size("sources") > 0)
    timed = table.select("sources", _frame_times(F.col("sources"), F.col("ends"), frame_slots).alias("times"))
    frames = timed.select("sources", F.explode(_frames(F.col("sources"), F.col("times"))).alias("frame"))
    before, after = F.col("frame.before"), F.col("frame.after")
    slots = _total(after) - _total(before)

    job = lambda source, s: F.when(after[s] > before[s], F.struct(
        source.source.alias("source"), before[s].alias("first"), (after[s] - before[s]).alias("blocks")))
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    jobs = frames.select("sources", "frame", _total(before).alias("start"), slots.alias("slots")).where("slots > 0").select(
        "start", "slots", F.filter(F.transform("sources", job), lambda j: j.isNotNull()).alias("jobs")).repartition(tasks)
    order = jobs.select("start", "jobs", F.posexplode(_earliest_deadlines(F.col("jobs"), F.col("slots"))).alias("slot", "ran"))
    ran = F.col("jobs")[F.col("ran.at")]
    return order.select(ran.source.alias("source"), (ran.first + F.col("ran.block")).alias("block"), (F.col("start") + F.col("slot")).alias("slot"))


def mix_order(docs: DataFrame, weights: DataFrame, block_chars: int = BLOCK_CHARS, frame_slots: int = FRAME_SLOTS,
              buckets: int | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """The place of every row of ``docs(doc_id, source, text)`` in the mix: ``doc_id, source, block, slot,
    place`` and the columns of ``docs`` that ``keep`` names. Rows sorted by ``slot, place`` are the mixed corpus.

    A document belongs to the block in which it starts. Null sources count as one source named by the
    empty text, null texts as empty; repeated rows keep a place each. ``weights(source, weight)`` must
    name every source of ``docs`` once. Running sums go over ``buckets`` hash ranges of each source (by
    default the session's shuffle partitions), so a large source is never in one task; the order does
    not depend on their number."""
    count = buckets or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.xxhash64("doc_id")
    rows = docs.select("doc_id", *keep, F.coalesce("source", F.lit("")).alias("source"), (F.coalesce(F.length("text"), F.lit(0)) + 1).alias("size"),
                       key.alias("key"), F.floor((key / 2.0 ** 64 + 0.5) * count).alias("bucket"))
    totals = rows.groupBy("source", "bucket").agg(F.sum("size").alias("total"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("source", "bucket", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("source", "bucket").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0))).join(starts, ["source", "bucket"])
    at = F.col("start") + F.col("before")
    blocks = placed.select("doc_id", "source", F.floor(at / block_chars).alias("block"), at.alias("place"), *keep)
    sizes = totals.groupBy("source").agg((F.floor((F.sum("total") - 1) / block_chars) + 1).alias("blocks"))
    slots = schedule(sizes.join(weights, "source", "left"), frame_slots)
    return blocks.join(slots, ["source", "block"]).select("doc_id", "source", "block", "slot", "place", *keep)

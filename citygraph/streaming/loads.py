"""Counts of arriving statements per predicate and hour, kept current from a stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citygraph.streaming.state import StateTable

KEY = ["predicate", "hour", "subject"]
DEFAULT_COMPACT_EVERY = 20


def utc_hour(ts: str) -> Column:
    """The UTC hour a timestamp falls in, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / 3600) * 3600)


class LoadCounts:
    """Row counts and distinct subjects per predicate and hour, in the folder ``out``. Subjects are stored by day,
    so a batch only reads those of the days it has rows for."""

    def __init__(self, spark: SparkSession, out: str, compact_every: int = DEFAULT_COMPACT_EVERY):
        self.compact_every = compact_every
        day = F.floor(F.unix_seconds("hour") / 86400).cast("int")
        self.rows = StateTable(spark, f"{out}/rows", "predicate string, hour timestamp, subject string, rows bigint", day,
                               lambda rows: rows.groupBy(*KEY).agg(F.sum("rows").alias("rows"), F.max("epoch").alias("epoch")))
        self.counts = StateTable(spark, f"{out}/counts", "predicate string, hour timestamp, rows bigint, subjects bigint", day,
                                 lambda rows: rows.groupBy("predicate", "hour").agg(
                                     F.sum("rows").alias("rows"), F.sum("subjects").alias("subjects"), F.max("epoch").alias("epoch")))

    def apply(self, batch: DataFrame, epoch: int) -> None:
        """Fold one batch of statements into the counts; a subject counts in the first batch that has it."""
        self.rows.write(batch.groupBy("predicate", utc_hour("loaded_at").alias("hour"), "subject").agg(F.count("*").alias("rows")), epoch)
        fresh = self.rows.of(epoch)
        known = self.rows.read(epoch - 1, fresh.select("hour").distinct()).select(*KEY, F.lit(1).alias("known"))
        self.counts.write(fresh.join(known, KEY, "left").groupBy("predicate", "hour").agg(
            F.sum("rows").alias("rows"), F.count_if(F.col("known").isNull()).alias("subjects")), epoch)
        if self.compact_every and (epoch + 1) % self.compact_every == 0:
            self.rows.compact(epoch)
            self.counts.compact(epoch)

    def current(self) -> DataFrame:
        return self.counts.read().select("predicate", "hour", "rows", "subjects")

    def run(self, statements: DataFrame, checkpoint: str) -> None:
        """Process every available statement of a stream, then stop."""
        query = statements.writeStream.foreachBatch(self.apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()

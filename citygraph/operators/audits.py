"""Audits of the snapshot store: unfinished writes, run-log counts, key conflicts, record checks and
per-city history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygraph.operators.joins import bounded_broadcast
from citygraph.schemas import SNAPSHOT_COLUMNS
from citygraph.sources.snapshots import committed_pairs, tagged_ids

PAIR = ["snapshot_id", "language"]


def unfinished_snapshots(data: DataFrame, runs: DataFrame) -> DataFrame:
    """Per (snapshot_id, language) with rows but no run-log entry: its row count, repeats counted."""
    counts = data.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(bounded_broadcast(committed_pairs(runs)), PAIR, "left_anti")


def run_count_audit(data: DataFrame, runs: DataFrame) -> DataFrame:
    """Each run-log row against the stored rows and distinct cities of its pair."""
    counts = data.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("stored_rows"), F.countDistinct("city_id").alias("stored_cities"))
    j = runs.select(*PAIR, "record_count").join(counts, PAIR, "left")
    rows = F.coalesce("stored_rows", F.lit(0)).cast("bigint")
    cities = F.coalesce("stored_cities", F.lit(0)).cast("bigint")
    return j.select(*PAIR, "record_count", rows.alias("stored_rows"), cities.alias("stored_cities"),
                    (F.col("record_count") == cities).alias("matches"))


def key_conflicts(data: DataFrame) -> DataFrame:
    """Keys stored more than once in one snapshot: copies and distinct variants over all columns."""
    key = ["snapshot_id", "language", "city_id"]
    variants = data.groupBy(*SNAPSHOT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return variants.groupBy(*key).agg(
        F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("variants"),
    ).where(F.col("copies") > 1)


def record_problems(data: DataFrame) -> DataFrame:
    """Each stored row with the names of its missing required fields (empty when valid)."""
    names = F.array(
        F.when(F.col("city_name").isNull(), F.lit("city_name")),
        F.when(F.col("latitude").isNull(), F.lit("latitude")),
        F.when(F.col("longitude").isNull(), F.lit("longitude")),
    )
    return data.withColumn("missing", F.filter(names, lambda x: x.isNotNull()))


def history(data: DataFrame, runs: DataFrame) -> DataFrame:
    """Per (language, city_id) in committed snapshots: how many hold it, the first and last of them,
    and whether the language's latest committed snapshot holds it."""
    pairs = data.select(*PAIR, "city_id").distinct() \
        .join(bounded_broadcast(committed_pairs(runs)), PAIR, "left_semi")
    latest = tagged_ids(runs).where(F.col("age") == 1).select(
        "language", F.col("snapshot_id").alias("latest_id"))
    h = pairs.groupBy("language", "city_id").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min("snapshot_id").alias("first_snapshot"),
        F.max("snapshot_id").alias("last_snapshot"),
    )
    return h.join(bounded_broadcast(latest), "language", "left").select(
        "language", "city_id", "snapshots", "first_snapshot", "last_snapshot",
        F.coalesce(F.col("last_snapshot") == F.col("latest_id"), F.lit(False)).alias("in_latest"))

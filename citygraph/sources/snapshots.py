"""The versioned snapshot store.

A store is a set of snapshot rows ``(snapshot_id, language, city ...)`` and a run log with one row per
committed ``(snapshot_id, language)``. Rows whose pair is missing from the run log are an unfinished
write and are not part of the store. Writes go to a folder of the store's own: data first, as
``data/snapshot_id=<n>/language=<xx>/``, then one run-log file per snapshot. Nothing is overwritten
or deleted, so a store may also be layered over read-only base tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citygraph import schemas
from citygraph.operators.joins import bounded_broadcast
from citygraph.sources.tables import by_language_ranges, read_table

KEY = ["language", "city_id"]


def one_row_per_key(rows: DataFrame) -> DataFrame:
    """One row per ``(snapshot_id, language, city_id)``: exact repeats count once; of differing rows
    the greatest by (city_name, latitude, longitude, country, country_code, admin_region, population),
    null lowest. Partial aggregation folds repeats before the shuffle."""
    values = F.struct(*[F.col(c) for c in schemas.VALUE_COLUMNS])
    best = rows.groupBy("snapshot_id", "language", "city_id").agg(F.max(values).alias("v"))
    return best.select(
        "snapshot_id", "city_id", F.col("v.city_name").alias("city_name"), "language",
        *[F.col(f"v.{c}").alias(c) for c in schemas.VALUE_COLUMNS[1:]],
    )


def committed_pairs(runs: DataFrame) -> DataFrame:
    return runs.select("snapshot_id", "language").distinct()


def committed_rows(data: DataFrame, runs: DataFrame) -> DataFrame:
    """Snapshot rows whose (snapshot_id, language) is in the run log."""
    return data.join(bounded_broadcast(committed_pairs(runs)), ["snapshot_id", "language"], "left_semi")


def tagged_ids(runs: DataFrame) -> DataFrame:
    """Per language and committed snapshot: its position from the newest (1 is latest, 2 previous)."""
    w = Window.partitionBy("language").orderBy(F.col("snapshot_id").desc())
    return committed_pairs(runs).select("language", "snapshot_id", F.row_number().over(w).alias("age"))


def read_tag(data: DataFrame, runs: DataFrame, age: int) -> DataFrame:
    """One clean row per city of each language's snapshot at ``age`` (1 latest, 2 previous)."""
    ids = tagged_ids(runs).where(F.col("age") == age).select("snapshot_id", "language")
    rows = data.join(bounded_broadcast(ids), ["snapshot_id", "language"], "left_semi")
    return one_row_per_key(rows)


@dataclass
class SnapshotStore:
    """Snapshot rows and run log, read from base tables and from the store's own folder."""

    spark: SparkSession
    root: str | None = None
    base_data: list[DataFrame] = field(default_factory=list)
    base_runs: list[DataFrame] = field(default_factory=list)

    @classmethod
    def over_tables(cls, spark: SparkSession, tables_root: str, root: str | None) -> "SnapshotStore":
        """A store whose history is the ``city_snapshots`` and ``snapshot_runs`` tables of a folder and
        whose new snapshots go to ``root``."""
        return cls(spark, root, [read_table(spark, tables_root, "city_snapshots")],
                   [read_table(spark, tables_root, "snapshot_runs")])

    def _own(self, sub: str, schema, partitioned: bool) -> DataFrame | None:
        if not self.root or not _exists(self.spark, f"{self.root}/{sub}"):
            return None
        reader = self.spark.read.schema(schema)
        if not partitioned:
            reader = reader.option("recursiveFileLookup", "true")
        return reader.parquet(f"{self.root}/{sub}")

    def data(self) -> DataFrame:
        parts = [d.select(*schemas.SNAPSHOT_COLUMNS) for d in self.base_data]
        own = self._own("data", schemas.SNAPSHOT, True)
        if own is not None:
            parts.append(own.select(*schemas.SNAPSHOT_COLUMNS))
        return _union(self.spark, parts, schemas.SNAPSHOT)

    def runs(self) -> DataFrame:
        parts = [r.select("snapshot_id", "language", "record_count", "fetched_at") for r in self.base_runs]
        own = self._own("runs", schemas.RUNS, False)
        if own is not None:
            parts.append(own.select("snapshot_id", "language", "record_count", "fetched_at"))
        return _union(self.spark, parts, schemas.RUNS)

    def latest(self) -> DataFrame:
        return read_tag(self.data(), self.runs(), 1)

    def previous(self) -> DataFrame:
        return read_tag(self.data(), self.runs(), 2)

    def next_id(self) -> int:
        """One more than every snapshot id present, committed or not, so an unfinished folder is never
        reused."""
        top = (self.data().select("snapshot_id").unionByName(self.runs().select("snapshot_id"))
               .agg(F.max("snapshot_id")).first()[0])
        return int(top or 0) + 1

    def write(self, rows: DataFrame, snapshot_id: int) -> str:
        """Write city rows as snapshot ``snapshot_id``; the folder must not exist yet."""
        if not self.root:
            raise ValueError("this store has no folder to write to")
        path = f"{self.root}/data/snapshot_id={snapshot_id}"
        by_language_ranges(rows.select(*schemas.CITY_COLUMNS)) \
            .write.mode("errorifexists").partitionBy("language").parquet(path)
        return path

    def commit(self, snapshot_id: int, fetched_at: dt.datetime) -> DataFrame:
        """Append the run-log rows of a written snapshot: one per language, with its distinct cities.
        This is the last step of a write; until it lands the snapshot is not part of the store."""
        path = f"{self.root}/data/snapshot_id={snapshot_id}"
        written = self.spark.read.schema(schemas.CITY).parquet(path)
        log = written.groupBy("language").agg(F.countDistinct("city_id").alias("record_count")).select(
            F.lit(snapshot_id).cast("bigint").alias("snapshot_id"), "language", "record_count",
            F.lit(fetched_at).cast("timestamp").alias("fetched_at"))
        logged = f"{self.root}/runs/snapshot-{snapshot_id}"
        log.coalesce(1).write.mode("errorifexists").parquet(logged)
        return self.spark.read.schema(log.schema).parquet(logged)

    def snapshot(self, snapshot_id: int) -> DataFrame:
        """The rows of one snapshot written by this store, with their id."""
        path = f"{self.root}/data/snapshot_id={snapshot_id}"
        return self.spark.read.schema(schemas.CITY).parquet(path).select(
            F.lit(snapshot_id).cast("bigint").alias("snapshot_id"), *schemas.CITY_COLUMNS)


def _union(spark: SparkSession, parts: list[DataFrame], schema) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))

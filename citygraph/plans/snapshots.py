"""Jobs over the snapshot store of a folder: reading tags, comparing them and auditing the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citygraph.operators import audits, edits, evidence, graph, merge, reports
from citygraph.sources.snapshots import SnapshotStore, committed_rows, one_row_per_key
from citygraph.sources.tables import languages, read_table, statements


def _store(spark: SparkSession, root: str) -> SnapshotStore:
    return SnapshotStore.over_tables(spark, root, None)


def _pair(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(previous, latest) of the languages that have both."""
    store = _store(spark, root)
    old, new = store.previous(), store.latest()
    return old, merge.in_scope(new, old)


def read_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark, root).latest()


def read_previous_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark, root).previous()


def upsert_merge(spark: SparkSession, root: str) -> DataFrame:
    old, new = _pair(spark, root)
    return merge.upsert(old, new, with_snapshot_id=True)


def merge_stats(spark: SparkSession, root: str) -> DataFrame:
    old, new = _pair(spark, root)
    return merge.merge_stats(old, new)


def key_diff(spark: SparkSession, root: str) -> DataFrame:
    old, new = _pair(spark, root)
    return merge.key_diff(old, new)


def added_cities(spark: SparkSession, root: str) -> DataFrame:
    old, new = _pair(spark, root)
    return merge.only_in(new, old).select("language", "city_id", "city_name")


def retained_cities(spark: SparkSession, root: str) -> DataFrame:
    old, new = _pair(spark, root)
    return merge.only_in(old, new).select("language", "city_id", "city_name")


def updated_cities(spark: SparkSession, root: str) -> DataFrame:
    old, new = _pair(spark, root)
    return merge.updated(old.drop("snapshot_id"), new.drop("snapshot_id"))


def snapshot_field_changes(spark: SparkSession, root: str) -> DataFrame:
    old, new = _pair(spark, root)
    return merge.field_changes(old.drop("snapshot_id"), new.drop("snapshot_id"))


def stale_cities(spark: SparkSession, root: str) -> DataFrame:
    """Cities each language's latest snapshot keeps that the current statements no longer give.

    A merge never deletes, so a city that lost its class, point or label stays in the store; this
    lists them for review, for the languages the extract covers."""
    fresh = graph.extract_cities(statements(spark, root), languages(spark, root))
    latest = merge.in_scope(_store(spark, root).latest(), fresh)
    return merge.only_in(latest, fresh).select("language", "city_id", "city_name", "snapshot_id")


def unfinished_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return audits.unfinished_snapshots(read_table(spark, root, "city_snapshots"),
                                       read_table(spark, root, "snapshot_runs"))


def run_count_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.run_count_audit(read_table(spark, root, "city_snapshots"),
                                  read_table(spark, root, "snapshot_runs"))


def snapshot_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return audits.key_conflicts(read_table(spark, root, "city_snapshots"))


def snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    return audits.history(read_table(spark, root, "city_snapshots"),
                          read_table(spark, root, "snapshot_runs"))


def coverage_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    data = read_table(spark, root, "city_snapshots")
    runs = read_table(spark, root, "snapshot_runs")
    clean = one_row_per_key(committed_rows(data, runs))
    return reports.coverage(clean, ("snapshot_id", "language"))


def audit_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every value of every committed snapshot, marked by whether the graph gave it then, only earlier, or not at all."""
    runs = read_table(spark, root, "snapshot_runs")
    clean = one_row_per_key(committed_rows(read_table(spark, root, "city_snapshots"), runs))
    return evidence.audit(clean, runs, edits.statement_periods(read_table(spark, root, "statement_log")))

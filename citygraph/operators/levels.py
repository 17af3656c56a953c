"""The located-in graph in levels, from the outermost regions down to the cities, with every loop taken as one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygraph.operators.hierarchy import located_in_edges
from citygraph.operators.joins import DEFAULT_SALTS, bounded_broadcast, salted_lookup
from citygraph.session import checkpoint_root


def _on_loops(edges: DataFrame) -> DataFrame:
    """The edges left once those that start where nothing leads to, or end where nothing leads on, are taken away again
    and again: the loops, and what lies between them."""
    left = edges.count()
    while left:
        entered, leaving = edges.select(F.col("parent").alias("child")).distinct(), edges.select(F.col("child").alias("parent")).distinct()
        edges = edges.join(entered, "child", "left_semi").join(leaving, "parent", "left_semi").select("child", "parent").checkpoint()
        before, left = left, edges.count()
        if left == before:
            break
    return edges


def _first_to_reach(edges: DataFrame) -> DataFrame:
    """``id, root``: for every entity on ``edges`` the least id from which it can be reached, its own included."""
    ends = edges.select(F.explode(F.array("child", "parent")).alias("id")).distinct()
    roots = ends.select("id", F.col("id").alias("root"), F.lit(True).alias("moved")).checkpoint()
    while not roots.where("moved").isEmpty():
        told = edges.join(roots.where("moved").select(F.col("id").alias("child"), "root"), "child") \
            .groupBy(F.col("parent").alias("id")).agg(F.min("root").alias("heard"))
        roots = roots.join(told, "id", "left").select(
            "id", F.least("root", "heard").alias("root"), F.coalesce(F.col("heard") < F.col("root"), F.lit(False)).alias("moved")).checkpoint()
    return roots.drop("moved")


def loops(edges: DataFrame) -> DataFrame:
    """``id, group_id`` of every entity that is its own ancestor by ``edges(child, parent)``; entities that are each other's
    ancestors share a group, named by the least id.

    Each pass gives every entity the least id that reaches it. Those that also lead back to that id form a loop with it;
    they are set aside, and the next pass looks at what is left. No pairs of a loop's members are formed."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    found = spark.createDataFrame([], "id string, group_id string")
    edges = _on_loops(edges)
    while not edges.isEmpty():
        roots = _first_to_reach(edges)
        ends = edges.join(roots.select(F.col("id").alias("child"), F.col("root").alias("from")), "child") \
            .join(roots.select(F.col("id").alias("parent"), "root"), "parent")
        inside = ends.where(F.col("from") == F.col("root")).select("child", "parent", "root").checkpoint()
        newest = back = roots.where("id = root")
        while not newest.isEmpty():
            newest = inside.join(newest.select(F.col("id").alias("parent"), "root"), ["parent", "root"]) \
                .select(F.col("child").alias("id"), "root").distinct().join(back, "id", "left_anti").checkpoint()
            back = back.union(newest)
        back = back.checkpoint()
        found = found.union(back.select("id", F.col("root").alias("group_id")))
        gone = back.select(F.col("id").alias("child"))
        edges = _on_loops(edges.join(gone, "child", "left_anti").join(gone.toDF("parent"), "parent", "left_anti")
                          .select("child", "parent").checkpoint())
    return found.checkpoint()


def region_levels(spark: SparkSession, statements: DataFrame, salts: int = DEFAULT_SALTS) -> DataFrame:
    """``entity_id, group_id, group_size, level`` of every entity that lies in another or holds one.

    A loop is one group, any other entity a group of its own. Groups that lie in no other have level 0, the rest one more than the
    highest level among those they lie in, so that totals can be summed level by level from the last to the first.
    Most entities, such as cities, hold no other: they are on no loop and take no part in the rounds, but get their level
    from the regions they lie in by one salted join at the end."""
    checkpoint_root(spark)
    edges = located_in_edges(statements).checkpoint()
    regions = edges.select(F.col("parent").alias("id")).distinct().checkpoint()
    between = edges.join(regions.toDF("child"), "child", "left_semi").select("child", "parent").checkpoint()
    groups = regions.join(loops(between), "id", "left").select("id", F.coalesce("group_id", "id").alias("group_id")).checkpoint()
    steps = between.join(groups.toDF("child", "group_id"), "child").join(groups.toDF("parent", "in_group"), "parent") \
        .where(F.col("group_id") != F.col("in_group")).select("group_id", "in_group").distinct().checkpoint()
    # After n rounds the groups are left from which n steps can be taken.
    able, level = groups.select("group_id").distinct(), 0
    reached = able.withColumn("level", F.lit(level))
    while not able.isEmpty():
        able = steps.join(bounded_broadcast(able.toDF("in_group")), "in_group", "left_semi").select("group_id").distinct().checkpoint()
        level += 1
        reached = reached.union(able.withColumn("level", F.lit(level)))
    levels = reached.groupBy("group_id").agg(F.max("level").alias("level"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    placed = groups.join(sizes.join(levels, "group_id"), "group_id") \
        .select(F.col("id").alias("entity_id"), "group_id", "group_size", "level").checkpoint()
    leaves = edges.join(regions.toDF("child"), "child", "left_anti").select("child", "parent")
    inner = salted_lookup(leaves, placed.select(F.col("entity_id").alias("parent"), "level"), "parent", salts=salts, spread_by=["child"])
    return placed.union(inner.groupBy("child").agg((F.max("level") + 1).alias("level"))
                        .select("child", "child", F.lit(1).cast("bigint"), "level"))

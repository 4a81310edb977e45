"""Traverse the category hierarchy, which may have arbitrary depth, missing parents and cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from tallyward.operators.relational import join_lookup, union_all
from tallyward.scratch import IterationCheckpointer
from tallyward.sources.ledger import Ledger

PATH_SEPARATOR = " > "


def find_ancestors(ledger: Ledger) -> DataFrame:
    """Pair each category with itself and every existing ancestor, with the shortest distance in ``steps``.

    Uses path doubling: each iteration gives a category the ancestors of its farthest known ancestor.
    Going around a cycle only yields longer paths to known ancestors, so the search also terminates on cycles.
    """
    categories = ledger.current().table("category", "category_id", "parent_id")
    known_ids = categories.select(col("category_id").alias("ancestor_id"))
    self_paths = known_ids.select(
        col("ancestor_id").alias("category_id"), "ancestor_id", lit(0).alias("steps")
    )
    parents = join_lookup(
        categories.toDF("category_id", "ancestor_id"),
        known_ids,
        "ancestor_id",
        "left_semi",
    )
    checkpointer = IterationCheckpointer()
    paths = checkpointer.advance(
        _keep_shortest_paths, self_paths, parents.withColumn("steps", lit(1))
    )
    depth = 1
    while not (frontier := paths.filter(col("steps") == depth)).isEmpty():
        next_paths = paths.filter(col("steps") > 0).toDF("via", "ancestor_id", "steps")
        extended = frontier.select("category_id", col("ancestor_id").alias("via")).join(
            next_paths, "via"
        )
        paths = checkpointer.advance(
            _keep_shortest_paths,
            paths,
            extended.withColumn("steps", col("steps") + depth),
        )
        depth *= 2
    return paths


def _keep_shortest_paths(*ways: DataFrame) -> DataFrame:
    return (
        union_all(ways)
        .groupBy("category_id", "ancestor_id")
        .agg(F.min("steps").alias("steps"))
    )


def build_category_tree(ledger: Ledger) -> DataFrame:
    """Return each category's root, depth and path, or flag its ancestor chain as dangling or cyclic."""
    categories = ledger.current().table(
        "category", "category_id", "category_name", "parent_id"
    )
    chains = (
        join_lookup(
            find_ancestors(ledger),
            categories.withColumnRenamed("category_id", "ancestor_id"),
            "ancestor_id",
        )
        .groupBy("category_id")
        # Each list holds a single category's path, so its size is bounded by the tree depth.
        .agg(
            collect_list(
                struct("steps", "ancestor_id", "category_name", "parent_id")
            ).alias("chain")
        )
        .withColumn("chain", sort_array("chain", asc=False))
    )
    top_ancestor = col("chain")[0]
    is_rooted = top_ancestor["parent_id"].isNull()
    has_cycle = array_contains("chain.ancestor_id", top_ancestor["parent_id"])
    return chains.select(
        "category_id",
        when(is_rooted, "ROOTED")
        .when(has_cycle, "CYCLE")
        .otherwise("DANGLING")
        .alias("chain_state"),
        when(is_rooted, top_ancestor["ancestor_id"]).alias("root_id"),
        when(is_rooted, top_ancestor["steps"]).alias("depth"),
        when(is_rooted, array_join("chain.category_name", PATH_SEPARATOR)).alias(
            "name_path"
        ),
    )

"""Connected components for graphs of any size and topology, using only joins and aggregations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapbars.llm.frames import materialize, materialize_and_aggregate
from swapbars.scale.scratch import StagingSlot, scratch_scope


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node of the edges ``a, b``. A component's root is its smallest node.

    Each iteration redirects a node's edge to its smallest neighbour to that neighbour's smallest neighbour (pointer
    jumping), and rewires every other edge to the smallest neighbours of its two endpoints. Path lengths halve, so the
    number of iterations is logarithmic in the component size. A node's edges are never collected into a single task.
    """
    edges = input_edges.select(*_orient_edge(F.col("a"), F.col("b"))).filter(
        "node > parent"
    )
    slot = StagingSlot()
    changed = True
    while changed:
        with scratch_scope():
            min_neighbours = materialize(
                edges.groupBy("node").agg(F.min("parent").alias("lowest"))
            )
            is_non_min_edge = F.col("parent") != F.col("lowest")
            new_src = F.when(is_non_min_edge, F.col("lowest")).otherwise(F.col("node"))
            next_edges = (
                edges.join(min_neighbours, "node")
                .join(min_neighbours.toDF("parent", "onward"), "parent", "left")
                .select(
                    *_orient_edge(new_src, F.coalesce("onward", "parent")),
                    (is_non_min_edge | F.col("onward").isNotNull()).alias("moved"),
                )
                .filter("node > parent")
                .groupBy("node", "parent")
                .agg(F.max("moved").alias("moved"))
            )
            edges, changed = materialize_and_aggregate(next_edges, "max(moved)", slot)
    return edges.select("node", F.col("parent").alias("root"))


def _orient_edge(src: Column, dst: Column) -> tuple[Column, Column]:
    return F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")

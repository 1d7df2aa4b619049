"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from riskqueue.llm.frames import Scratch, join_skewed


def connected_components(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return (`node`, `root`) for every non-root node in the (`node`, `other`) edge list.

    A component's root is its minimum node. Neighbors are only aggregated to their minimum, never
    collected, so nodes of any degree are safe. Long chains converge in a logarithmic number of
    iterations.
    """
    oriented_df = edges_df.filter(col("node") != col("other")).select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    current_df = scratch.table(oriented_df.distinct())
    while not _is_star_forest(current_df):
        current_df = _small_star(_large_star(current_df, scratch), scratch)
    return current_df.withColumnRenamed("other", "root")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every node with a smaller neighbor has degree 1."""
    endpoints_df = edges_df.select("node", lit(True).alias("is_upper")).union(
        edges_df.select("other", lit(False))
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        (bool_or("is_upper") & (count("*") > 1)).alias("inner")
    )
    return nodes_df.filter(col("inner")).count() == 0


def _min_neighbors(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    return scratch.table(edges_df.groupBy("node").agg(F.min("other").alias("lowest")))


def _large_star(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors_df = _min_neighbors(edges_df, scratch).withColumnRenamed(
        "node", "other"
    )
    joined_df = join_skewed(edges_df, min_neighbors_df, "other", "left")
    return scratch.table(
        joined_df.select("node", coalesce("lowest", "other").alias("other"))
    )


def _small_star(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    member = when(col("other") == col("lowest"), col("node")).otherwise(col("other"))
    joined_df = join_skewed(edges_df, _min_neighbors(edges_df, scratch), "node")
    return scratch.table(
        joined_df.select(member, "lowest").toDF("node", "other").distinct()
    )

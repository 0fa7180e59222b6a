"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.staging import join_summary, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node id in its component.

    ``edges`` has two columns of non-null node ids. The edge count never grows, the iteration count
    is roughly logarithmic, and neighbours are only aggregated, never collected into lists.
    """
    endpoint_cols = edges.columns
    forest = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    forest = forest.filter(F.col("node") != F.col("root"))
    while True:
        forest = stage(_small_star(_large_star(forest)), "components")
        if _is_star_forest(forest):
            return forest


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_summary(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    relinked_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_summary(edges, _min_neighbours(edges), ["node"])
    return joined.select(
        relinked_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a parent."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "id")
    )
    role_count = F.count_if(F.col("is_root") == 0) + F.max("is_root")
    return (
        endpoints.groupBy("id")
        .agg(role_count.alias("roles"))
        .filter(F.col("roles") > 1)
        .count()
        == 0
    )

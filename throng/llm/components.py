"""Connected components of an edge list, computed without collecting the edges to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from throng.llm.tables import materialize, drop_size_estimate
from throng.toolkit.joins import SizedTable, join_lookup


def connected_components(edges_df: DataFrame) -> SizedTable:
    """Label each `id` with its `component`, the smallest reachable id. These root ids have no row of their own.

    `edges_df` has columns `low` < `high`. In each iteration, every vertex picks its smallest neighbour as its parent.
    Edges to a parent are redirected to the grandparent, and all other edges to the parents of their endpoints (based
    on Liu and Tarjan, 2019). The edge count never grows, and each iteration roughly halves the length of a path.
    """
    while True:
        edges_df = drop_size_estimate(edges_df)
        parents_df = edges_df.groupBy("high").agg(
            F.min("low").alias("parent"), F.max("low").alias("largest")
        )
        parents = materialize(parents_df)
        joined_df = join_lookup(
            edges_df, parents.select("high", "parent AS above_high"), ["high"]
        )
        joined_df = join_lookup(
            joined_df, parents.select("high AS low", "parent AS above_low"), ["low"]
        )
        redirected_df = joined_df.selectExpr(
            "nvl(above_low, low) AS one",
            "IF(low = above_high, high, above_high) AS other",
            "above_low IS NOT NULL OR low != above_high AS has_moved",
        )
        next_edges = materialize(
            redirected_df.where("one != other")
            .groupBy(
                F.least("one", "other").alias("low"),
                F.greatest("one", "other").alias("high"),
            )
            .agg(F.bool_and("has_moved").alias("is_new")),
            "count_if(is_new) AS new_links",
        )
        if not next_edges.figures["new_links"]:
            return next_edges.select("high AS id", "low AS component")
        edges_df = next_edges.df

"""Group near-duplicates into connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from watchglass.operators.graph import find_components_from_edges, relabel
from watchglass.operators.skew import lookup_join
from watchglass.scratch import materialize


def with_component_ids(df: DataFrame, id_column: str, edges_df: DataFrame) -> DataFrame:
    """Replace ``node`` with ``component_id``, the minimum ``id_column`` value in the row's connected component.

    ``edges_df`` holds ``(a, b)`` node pairs. Rows with the same ``node`` share a component even without an edge.
    """
    relabelled_df = materialize(
        relabel(df, "node", find_components_from_edges(edges_df))
    )
    components_df = relabelled_df.groupBy("node").agg(
        F.min(id_column).alias("component_id"), count("*").alias("members")
    )
    duplicate_groups_df = components_df.where("members > 1").drop("members")
    joined_df = lookup_join(relabelled_df, duplicate_groups_df, ["node"], "left")
    return joined_df.withColumn(
        "component_id", coalesce("component_id", id_column)
    ).drop("node")

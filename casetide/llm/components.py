"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.llm.execution import store
from casetide.operators.joins import null_safe_join


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots get no row.

    ``pairs_df`` has two node columns. The iteration count is logarithmic in the size of the largest
    component. Each iteration is materialized, and adjacency lists are never collected in one place.
    """
    node_cols = pairs_df.columns
    edges_df = pairs_df.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    edges_df = store(edges_df.filter(F.col("node") != F.col("root")).distinct())
    while not _has_converged(edges_df):
        edges_df = store(_small_star(store(_large_star(edges_df))).distinct())
    return edges_df


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "root")
    return null_safe_join(edges_df, min_neighbours_df, ["root"], "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return null_safe_join(
        edges_df, _min_neighbours(edges_df), ["node"], "inner"
    ).select(source_node.alias("node"), F.col("least").alias("root"))


def _has_converged(edges_df: DataFrame) -> bool:
    """Check if every non-root node appears in exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees_df.filter((F.col("points") == 1) & (F.col("edges") > 1)).count() == 0

"""Connected components by star contraction.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of the longest path, the edge count never grows, and no node's
adjacency list is collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, lit, when

from porchlight.operators.joins import join_lookup
from porchlight.scratch import stage_to_parquet


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node to its ``root``, the smallest node in its component.

    Takes ``(node, neighbour)`` edges. The roots themselves have no output row.
    """
    edges = stage_to_parquet(
        input_edges.filter(col("node") != col("neighbour")).select(
            greatest("node", "neighbour").alias("high"),
            least("node", "neighbour").alias("low"),
            lit(True).alias("moved"),
        )
    )
    while not edges.filter("moved").isEmpty():
        edges = stage_to_parquet(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbour, if smaller."""
    return join_lookup(edges, _min_neighbours(edges, "low"), "low", "left").select(
        "high", coalesce("least", "low").alias("low"), isnotnull("least").alias("moved")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    is_rewired = col("low") != col("least")
    return (
        join_lookup(edges, _min_neighbours(edges, "high"), "high")
        .select(
            when(is_rewired, col("low")).otherwise(col("high")).alias("high"),
            col("least").alias("low"),
            (col("moved") | is_rewired).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )

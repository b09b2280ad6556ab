"""Distributed connected components for graphs too large for a single machine.

Implements the alternating large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). Neighbours are only aggregated to their minimum, so there is no
limit on node degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tasks import Materializer
from tillhouse.operators.joins import join_lookup


def connected_components(pairs: DataFrame, materializer: Materializer) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest id in its component.

    ``pairs`` is an undirected edge list with two id columns. It may contain duplicates.
    """
    oriented = pairs.select(
        F.greatest(*pairs.columns).alias("node"), F.least(*pairs.columns)
    )
    edges = materializer(oriented.toDF("node", "root").where("node > root").distinct())
    while not _is_star_forest(edges):
        # Large-star: connect each node's larger neighbours to its minimum neighbour.
        min_neighbours = _min_neighbour(edges).withColumnRenamed("node", "root")
        edges = join_lookup(edges, min_neighbours, "root", "left").select(
            "node", F.coalesce("lowest", "root").alias("root")
        )
        # Small-star: connect each node and its smaller neighbours to its minimum neighbour.
        source = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
            F.col("root")
        )
        edges = join_lookup(edges, _min_neighbour(edges), "node").select(
            source, "lowest"
        )
        edges = materializer(edges.toDF("node", "root").distinct())
    return edges


def _min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = edges.select(F.posexplode(F.array("root", "node")).alias("is_larger", "id"))
    degrees = nodes.groupBy("id").agg(
        F.max("is_larger").alias("leaf"), F.count("*").alias("degree")
    )
    return degrees.where("leaf = 1 AND degree > 1").isEmpty()

"""Distributed connected components (Kiveris et al., "Connected components in MapReduce and beyond")."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usage_ledger.llm.frames import materialize_for_shuffle_join
from usage_ledger.session import materialize, new_run_dir


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, return ``(node, root)`` for every node except the smallest in each component.

    Large-star and small-star steps alternate until the graph is a star forest. The number of iterations
    is polylogarithmic even for a long chain, and a node's adjacency list is never collected.
    """
    edges = _materialize_edges(_canonicalize_edges(input_edges))
    while not _is_star_forest(edges):
        edges = _materialize_edges(_small_star(materialize(_large_star(edges))))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Write the edges to Parquet and read them back, so that Spark plans with their actual size.

    A checkpoint would keep Spark's size estimate, whose digit count doubles with every self-join.
    """
    path = new_run_dir(edges.sparkSession, "components")
    edges.write.parquet(path)
    return edges.sparkSession.read.schema(edges.schema).parquet(path)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize_for_shuffle_join(
        edges.groupBy("a")
        .agg(F.min("b").alias("lowest"))
        .withColumnRenamed("a", "centre")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if the neighbour is smaller."""
    joined = edges.join(_min_neighbours(edges), F.col("b") == F.col("centre"), "left")
    return joined.select("a", F.coalesce("lowest", "b").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges), F.col("a") == F.col("centre"))
    endpoint = F.when(F.col("b") == F.col("lowest"), F.col("a")).otherwise(F.col("b"))
    return joined.select(endpoint.alias("a"), F.col("lowest").alias("b")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(F.posexplode(F.array("b", "a")).alias("is_upper", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("degree")
    )
    return not degrees.filter("is_upper = 1 AND degree > 1").count()

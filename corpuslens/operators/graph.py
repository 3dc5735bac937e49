"""Directed word graphs built from pair counts: edge and vertex tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def word_graph_edges(pair_counts: DataFrame, min_count_exclusive: int = 10,
                     by: list[str] | None = None) -> DataFrame:
    """Edges ``src -> dst`` with their count, for pairs seen more than the bound
    (one graph per ``by`` group when given)."""
    return (pair_counts.where(F.col("n") > min_count_exclusive)
                       .select(*(by or []), F.col("w1").alias("src"), F.col("w2").alias("dst"), "n"))


def word_graph_vertices(edges: DataFrame) -> DataFrame:
    """Every word that starts or ends an edge, once."""
    return edges.select(F.explode(F.array("src", "dst")).alias("word")).distinct()

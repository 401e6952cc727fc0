"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aevault.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``links`` that is not the smallest of its component.

    ``links`` has two long columns; their order and repeats do not matter, and links with a
    null end or equal ends are left out. Each round hangs every node's neighbours onto its
    smallest neighbour, first the larger ones, then the smaller ones, until nothing moves;
    the number of rounds grows with the logarithm of the number of nodes. Links of a node
    with very many neighbours are never gathered in one row or task. Each round is written
    to the checkpoint folder, so a lost executor repeats no earlier round.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    known = a.isNotNull() & b.isNotNull() & (a != b)
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(known).distinct().checkpoint()
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _state(edges: DataFrame) -> tuple[int, int]:
    """Number of links and a checksum of them."""
    row = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], int(row["h"] or 0)

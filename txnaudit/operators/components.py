"""Connected components of a graph given as a table of links.

Two steps alternate: every node hands its larger neighbours to the least node it
knows, then its smaller ones. Each pass shortens the chains by about half, so a
long chain needs few passes. The least node of a neighbourhood is found by a
pre-aggregated minimum and joined back, so a node with very many links isn't
gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnaudit.session import shared_dir


def _pass(links: DataFrame) -> DataFrame:
    """One step of both kinds over links (node, other), each with other < node."""
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    links = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    handed = links.join(least, "node").where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return handed.unionByName(least.select("node", F.col("least").alias("other"))).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): every linked node, and the least node that it can reach.

    Links count both ways; repeated links, links to oneself and links with a null
    change nothing. Nodes without a link to another one are not returned.
    """
    shared_dir(links.sparkSession)
    links = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct().checkpoint()
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        links, seen = _pass(links).checkpoint(), state
    roots = links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return links.select("node", F.col("other").alias("component")).unionByName(roots)

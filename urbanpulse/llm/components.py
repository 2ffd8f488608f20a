"""Connected components of a graph given as a table of links.

Alternating star contraction: every node is linked to the smallest node it can
see, first among its larger neighbours, then among its smaller ones, until each
component is a star around its smallest node. Every step is a map-side combined
minimum and a join, so a node with very many links is never gathered in one
task, and no link leaves the cluster. Each round is written to the shared
folder, which also keeps the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanpulse.llm.scratch import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its component's smallest node, for every linked node.

    ``links`` has two comparable columns of one type; direction, repeats and
    links to oneself don't matter, links with a null end are ignored. The smallest
    nodes themselves are not in the result.
    """
    a, b = links.columns
    state = _rewritten(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
                       .filter(F.col(a).isNotNull() & F.col(b).isNotNull()))
    before = None
    while (now := _fingerprint(state)) != before:
        both_ways = state.union(state.select("component", "node")).toDF("u", "v")
        state = _rewritten(_linked_to_smallest(both_ways, both_ways.filter("v > u")))
        state = _rewritten(_linked_to_smallest(state.toDF("u", "v"), state.toDF("u", "v")))
        before = now
    return state


def _linked_to_smallest(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """Link the ``v`` of moved pairs, and each ``u``, to the smallest node around ``u``."""
    smallest = neighbours.groupBy("u").agg(F.min("v").alias("m")).select(
        "u", F.least("u", "m").alias("m"))
    return moved.join(smallest, "u").select("v", "m").union(smallest).toDF("node", "component")


def _rewritten(links: DataFrame) -> DataFrame:
    return written(links.filter("node != component").distinct(), "components")


def _fingerprint(state: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    hashed = F.xxhash64("node", "component").cast("decimal(38,0)")
    return tuple(state.agg(F.count(F.lit(1)), F.sum(hashed)).first())

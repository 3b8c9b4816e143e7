"""Connected components of a link table, for grouping records that denote one entity.

Uses the alternating large-star / small-star method of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): every round is a
pair of grouped joins over the edge list, and the number of rounds grows with
the logarithm of the component size, not its diameter, so long chains do not
need one round per hop. Lineage is cut after every round with ``checkpoint``
(stored in the shared checkpoint folder), so a lost executor recomputes one
round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def _canonical(edges: DataFrame) -> DataFrame:
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
            .distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    # Every node links its larger neighbours to the smallest node of its neighbourhood.
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    m = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("m"))
    return (both.join(m, "src").where(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.col("m").alias("dst")))


def _small_star(edges: DataFrame) -> DataFrame:
    # Every node links itself and its smaller neighbours to the smallest of them.
    oriented = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    m = oriented.groupBy("src").agg(F.min("dst").alias("m"))
    moved = (oriented.join(m, "src").where(F.col("dst") != F.col("m"))
             .select(F.col("dst").alias("src"), F.col("m").alias("dst")))
    anchor = m.select(F.col("src"), F.col("m").alias("dst"))
    return moved.unionByName(anchor)


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Label every node that has a link with the smallest node of its component.

    ``edges`` has columns ``src`` and ``dst`` of one comparable type (NULLs
    are not allowed). Returns ``node``, ``component``. Nodes without links do
    not appear; callers add them as singletons when they need them.
    """
    checkpoint_root(edges.sparkSession)
    current = _canonical(edges).checkpoint()
    for _ in range(max_rounds):
        nxt = _canonical(_small_star(_canonical(_large_star(current)))).checkpoint()
        changed = (nxt.exceptAll(current).limit(1).count() > 0) or (current.exceptAll(nxt).limit(1).count() > 0)
        current = nxt
        if not changed:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # At convergence every edge is (root, member) with root the component minimum.
    members = current.select(F.col("dst").alias("node"), F.col("src").alias("component"))
    roots = current.select(F.col("src").alias("node"), F.col("src").alias("component")).distinct()
    labels = members.unionByName(roots).groupBy("node").agg(F.min("component").alias("component"))
    return labels

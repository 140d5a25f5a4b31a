"""PageRank over a weighted directed graph held as DataFrames.

The graph is two tables (nodes; edges with weights), and each power
iteration is a join of the edge table with the current scores followed by
an aggregate per target node, so the work is spread over the cluster
whatever the graph's size.  Lineage is cut with a reliable checkpoint
every few iterations, which is also when convergence is measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-13,
    max_iter: int = 400,
    check_every: int = 8,
) -> DataFrame:
    """Scores summing to 1 -> node, score.

    ``nodes`` has a ``node`` column; ``edges`` has ``src``, ``dst`` and
    ``weight`` (repeated edges add up).  A node without out-edges spreads
    its score evenly over all nodes, as the teleport step does.  Because
    both spread evenly, the scores are proportional to the solution of
    y = (1 - d) / N + d * P^T y with the rows of such nodes left empty
    (Langville and Meyer), so an iteration needs no global sum: it is one
    join of the edges with the current values and one aggregate per target.

    The slowest part of such an iteration is the total of each group of nodes
    that only link to one another.  Starting from equal scores gives those
    groups their final totals at once, and whenever convergence is measured,
    all values are scaled so that their sum solves the equation too.
    Iterates until one step changes y by less than ``tol`` in L1 norm, then
    normalises once.  Raises an error when ``max_iter`` steps don't suffice.
    """
    nodes = nodes.select("node").distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("score"))
    weights = edges.groupBy("src", "dst").agg(F.sum("weight").alias("w"))
    out_w = weights.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = weights.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")).checkpoint()
    base = nodes.select("node", F.lit((1.0 - damping) / n).alias("score"))

    def step(y: DataFrame) -> DataFrame:
        """The teleport share of each node plus the damped link shares of ``y``."""
        shares = links.join(y, F.col("src") == F.col("node")).select(F.col("dst").alias("node"), (F.lit(damping) * F.col("p") * F.col("score")).alias("score"))
        return base.unionByName(shares).groupBy("node").agg(F.sum("score").alias("score"))

    y = nodes.select("node", F.lit(1.0 / n).alias("score"))
    for _ in range(-(-max_iter // check_every)):
        for _ in range(check_every - 1):
            y = step(y)
        y = y.checkpoint()
        last = step(y).withColumnRenamed("score", "next")
        both = y.join(last, "node").checkpoint()
        total, following, change = both.agg(F.sum("score"), F.sum("next"), F.sum(F.abs(F.col("next") - F.col("score")))).first()
        if change < tol:
            return both.select("node", (F.col("next") / F.lit(following)).alias("score"))
        # With y scaled by c, the sum of the next value is 1 - d + c * (following - (1 - d)); it should be c * total.
        scale = (1.0 - damping) / (total - following + 1.0 - damping)
        y = both.select("node", (F.lit(1.0 - damping) / n + F.lit(scale) * (F.col("next") - F.lit((1.0 - damping) / n))).alias("score"))
    raise ArithmeticError(f"scores still change after {max_iter} steps")

"""Transfer-network analytics as iterative DataFrame jobs.

Each iteration is a join plus a grouped aggregate over the edge list; the vertex table is
checkpointed to the shared folder in every iteration, so lineage stays short and a lost executor
recomputes only the last step. Spark's driver only reads one number per iteration to decide when
to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_dir

#: A table of vertices is sent to all executors if it is no larger than this.
BROADCAST_BYTES = 64_000_000


def _checkpointed(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex id (byte order) in its undirected component.

    ``vertices(v)``, ``edges(src, dst)``. In each round a vertex takes the smallest label among its own and its
    neighbours', and then that label's own label of the round before, which shortens long chains. Labels only
    fall, so the rounds end by themselves once nothing changes. A hub vertex with a huge degree is handled by partial
    aggregation of the per-vertex minimum. Labels that fit in BROADCAST_BYTES are sent to the edges, so that a round
    shuffles only the minima. Returns (v, component).
    """
    both_ways = F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    und = _checkpointed(edges.where(F.col("src") != F.col("dst")).select(both_ways.alias("edge")).select("edge.*").distinct())
    labels = _checkpointed(vertices.select("v", F.col("v").alias("label")).distinct())
    size = labels.agg(F.sum(2 * F.octet_length(F.col("v").cast("string")) + 32)).first()[0] or 0
    while True:
        parents = labels.select(F.col("v").alias("_parent"), F.col("label").alias("_label"))
        parents = F.broadcast(parents) if size <= BROADCAST_BYTES else parents
        spread = und.join(parents, und["src"] == parents["_parent"]).select(F.col("dst").alias("v"), F.col("_label").alias("label"), F.lit(None).alias("own"))
        lowest = labels.withColumn("own", F.col("label")).unionByName(spread).groupBy("v").agg(F.min("label").alias("label"), F.max("own").alias("own"))
        jumped = lowest.join(parents, lowest["label"] == parents["_parent"], "left")
        new = _checkpointed(jumped.select("v", F.least("label", F.coalesce("_label", "label")).alias("label"), "own"))
        labels = new.select("v", "label")
        if new.where("label <> own").isEmpty():
            return labels.select("v", F.col("label").alias("component"))


def earliest_arrivals(transfers: DataFrame, sources: DataFrame) -> DataFrame:
    """What starts at ``sources(v)`` and moves along ``transfers(src, dst, at)``, each strictly later than the one before: who it reaches.

    Returns (v, at, hops) of every vertex reached that is no source: the earliest arrival, and the fewest transfers in any
    chain that ends there, even if that one arrives later. A source sends at any time.

    Round n finds the earliest arrival by chains of up to n transfers. Only vertices whose arrival has just become earlier
    send in the next round, and only what they could not send before, so every transfer is followed once. The rounds
    end when no arrival changes.
    """
    time = transfers.schema["at"].dataType
    never = F.lit(None).cast(time)
    transfers = _checkpointed(transfers.select("src", "dst", "at").dropna().distinct())
    reached = _checkpointed(sources.select("v").dropna().distinct().select("v", never.alias("at"), never.alias("until"), F.lit(0).alias("hops"), F.lit(True).alias("news")))
    hops = 0
    while True:
        hops += 1
        news = reached.where("news").select(F.col("v").alias("src"), F.col("at").alias("since"), "until")
        size = news.agg(F.sum(F.octet_length("src") + 32)).first()[0]
        if size is None:
            return reached.where("hops > 0").select("v", "at", "hops")
        news = F.broadcast(news) if size <= BROADCAST_BYTES else news
        usable = (F.col("since").isNull() | (F.col("at") > F.col("since"))) & (F.col("until").isNull() | (F.col("at") <= F.col("until")))
        found = transfers.join(news, "src").where(usable).groupBy(F.col("dst").alias("v")).agg(F.min("at").alias("found"))
        earlier = F.col("hops").isNull() | ((F.col("hops") > 0) & F.coalesce(F.col("found") < F.col("at"), F.lit(False)))
        both = reached.select("v", "at", "hops").join(found, "v", "full_outer")
        reached = _checkpointed(both.select("v", F.when(earlier, F.col("found")).otherwise(F.col("at")).alias("at"), F.col("at").alias("until"), F.coalesce("hops", F.lit(hops)).alias("hops"), earlier.alias("news")))


def weighted_pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-11,
    max_iterations: int = 500,
    check_every: int = 10,
) -> DataFrame:
    """Weighted PageRank with uniform teleport and dangling mass spread over all vertices.

    ``vertices(v)``, ``edges(src, dst, w)`` with w > 0 and no self-loops. Iterates
    r(v) = (1-d)/N + d * (sum_u r(u) w(u,v) / out(u) + dangling / N) until the L1 change of
    one step is below ``tolerance`` (checked every ``check_every`` steps), and raises an error if that
    takes more than ``max_iterations``. Returns (v, rank) with ranks summing to 1.
    """
    names = _checkpointed(vertices.select("v").distinct().withColumn("n", F.monotonically_increasing_id()))
    n = names.count()
    if n == 0:
        return names.select("v", F.lit(None).cast("double").alias("rank"))
    # Every step shuffles the edges, so they hold short numbers in place of the vertices' ids.
    edges = _checkpointed(edges.select("src", "dst", "w"))
    out = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    number = lambda end, name: names.select(F.col("v").alias(end), F.col("n").alias(name))
    flows = edges.join(out, "src").join(number("src", "from"), "src").join(number("dst", "to"), "dst")
    flows = _checkpointed(flows.select("from", "to", (F.col("w") / F.col("_out")).alias("p")))
    senders = out.select(F.col("src").alias("v"), F.lit(False).alias("dangling"))
    ranks = _checkpointed(names.join(senders, "v", "left").select("n", F.coalesce("dangling", F.lit(True)).alias("dangling"), F.lit(1.0 / n).alias("rank")))
    for i in range(1, max_iterations + 1):
        dangling = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
        step = _checkpointed(rank_step(flows, ranks, (1.0 - damping) / n + damping * dangling / n, damping))
        if i % check_every == 0:
            delta = step.agg(F.sum("change")).first()[0]
            if delta < tolerance:
                return names.join(step, "n").select("v", "rank")
        ranks = step
    raise RuntimeError(f"the ranks still change by {delta:g} after {max_iterations} steps; allow more steps or a larger tolerance")


def rank_step(flows: DataFrame, ranks: DataFrame, base: float, damping: float) -> DataFrame:
    """The next ranks of all vertices and how much each has changed, from ``flows(from, to, p)`` and ``ranks(n, dangling, rank)``.

    Ranks are shuffled, as broadcasts in many steps would add up on the driver.
    """
    sent = flows.join(ranks.select(F.col("n").alias("from"), "rank").hint("shuffle_hash"), "from")
    received = sent.groupBy(F.col("to").alias("n")).agg(F.sum(F.col("rank") * F.col("p")).alias("_in"))
    rank = F.lit(base) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))
    return ranks.join(received.hint("shuffle_hash"), "n", "left").select("n", "dangling", rank.alias("rank"), F.abs(rank - F.col("rank")).alias("change"))

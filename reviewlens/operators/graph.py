"""Graph analyses over user pairs and review edges, as iterative DataFrame jobs.

Each iteration is a join of the edge list with the current node values and
a grouped aggregate. The node table is checkpointed to the session's
checkpoint folder every few iterations, so the lineage (and the plan) stays
short and a lost executor recomputes at most a few iterations. The loop on
the Spark driver only reads one number per round: how much changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.operators import affinity
from reviewlens.session import checkpoint_root, scratch_path, setting


def undirected(edges: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """Both directions of each edge as ``(src, dst)``, self-loops dropped."""
    one = edges.select(F.col(a).alias("src"), F.col(b).alias("dst"))
    other = edges.select(F.col(b).alias("src"), F.col(a).alias("dst"))
    return one.unionByName(other).where(F.col("src") != F.col("dst")).distinct()


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to a new Parquet folder, with the shuffle files that led to it given up at once."""
    path = scratch_path(df.sparkSession, "graph")
    with setting(df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _kept_partitioned(stored: DataFrame, *keys: str) -> DataFrame:
    """``stored`` rows kept in the executors, partitioned and sorted by ``keys``.

    Joining them on ``keys`` then neither shuffles nor sorts them. An adaptive plan does not report its partitioning, so
    adaptive planning is paused for this one shuffle.
    """
    spark = stored.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        return stored.repartition(n, *keys).sortWithinPartitions(*keys).persist()


# Arcs of one node per salted key: a node with more arcs is spread over
# ceil(degree / ARC_BLOCK) keys, so a hub never puts all its arcs in one task.
ARC_BLOCK = 1 << 16


def _partitioned(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` hash-partitioned and sorted by ``keys`` and checkpointed that way.

    A merge join of the stored edge list with the node table on ``keys`` each round
    then shuffles only the node side, and sends no node table to the Spark driver. An adaptive plan does not report its
    partitioning, so the rows are first stored as they are, then
    repartitioned and stored again with adaptive planning paused for that
    one shuffle of stored rows.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = _checkpoint(df)
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        return stored.repartition(n, *keys).sortWithinPartitions(*keys).checkpoint(eager=True)


def _salted(arcs: DataFrame, key: str, other: str, block_size: int, partitioned: bool = True) -> tuple[DataFrame, DataFrame]:
    """Arcs with a ``salt`` spreading each ``key`` node over ceil(degree / block) keys.

    Returns the arcs, stored partitioned by (``key``, salt) and carrying the
    ``other`` end's salt count as ``other_salts``, and the ``(node, n_salts)``
    table. Node tables carry ``n_salts`` from round to round, so replicating
    a node's value once per salt needs no join.
    """
    salts = _checkpoint(arcs.groupBy(F.col(key).alias("node")).agg(
        F.ceil(F.count(F.lit(1)) / F.lit(block_size)).cast("int").alias("n_salts")))
    salted = (arcs.join(salts.withColumnRenamed("node", key), key)
              .withColumn("salt", F.pmod(F.xxhash64(other), F.col("n_salts")).cast("int"))
              .drop("n_salts")
              .join(salts.select(F.col("node").alias(other), F.col("n_salts").alias("other_salts")), other))
    return _partitioned(salted, key, "salt") if partitioned else _checkpoint(salted), salts


def _replicated(values: DataFrame, key: str) -> DataFrame:
    """Node values keyed (``key``, salt): one copy per salt of the node."""
    rest = [c for c in values.columns if c not in ("node", "n_salts")]
    return values.select(
        F.col("node").alias(key), F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1)).alias("salt"), *rest)


def connected_components(edges: DataFrame, a: str = "src", b: str = "dst",
                         max_rounds: int = 1000, block_size: int = ARC_BLOCK, partitioned: bool = True) -> DataFrame:
    """``(node, component)``: each node's component is its smallest node id.

    ``partitioned=False`` shuffles the edges anew in each round, in as few partitions as they need. That suits graphs
    that settle in a few rounds or are small next to the session's number of shuffle partitions.

    Min-label propagation with pointer jumping: every round a node takes the
    smallest label among itself and its neighbours, then the label of its
    label. Rounds stop when no label changes.
    """
    arcs, salts = _salted(_checkpoint(undirected(edges, a, b)), "dst", "src", block_size, partitioned)
    labels = _checkpoint(
        arcs.groupBy(F.col("src").alias("node"))
        .agg(F.least(F.min("dst"), F.first("src")).alias("label"), F.first("other_salts").alias("n_salts"))
    )
    for _ in range(max_rounds):
        sent = _replicated(labels, "dst")
        offered = (arcs.join(sent.hint("merge") if partitioned else sent, ["dst", "salt"])
                   .groupBy(F.col("src").alias("node")).agg(F.min("label").alias("offer")))
        spread = (labels.join(offered, "node", "left")
                  .select("node", F.least("label", F.coalesce("offer", "label")).alias("label"), "n_salts"))
        parents = spread.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = spread.join(parents, "label", "left").select(
            "node", F.least("label", F.coalesce("grand", "label")).alias("label"), "n_salts")
        jumped = _checkpoint(jumped)
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "node")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return labels.select("node", F.col("label").alias("component"))


def pagerank(edges: DataFrame, a: str = "src", b: str = "dst", damping: float = 0.85,
             rel_tol: float = 5e-7, max_rounds: int = 2000, rounds_per_check: int = 5,
             block_size: int = ARC_BLOCK, weight: str | None = None) -> DataFrame:
    """``(node, pagerank)`` of an undirected graph; values sum to 1.

    ``weight`` names a column of edge weights above 0, with one row per edge; without it,
    all edges weigh 1. With deg(u) as the sum of u's weights, this
    solves p(v) = (1 - d)/N + d * sum over neighbours u of w(u,v) p(u)/deg(u), starting from
    the degree distribution. With x = p/deg, a plain round averages x over neighbours and shrinks its
    largest error by ``d``. As edges count both ways, a round may go further than that average, away from the values of the round
    before (Chebyshev's method), which takes about a third of the rounds. The plain average is known in each
    round. Once it differs from x by at most delta, it is off by no more than ``delta * d / (1 - d)``. Iteration
    stops when that is within ``rel_tol`` of the smallest x, whatever the number of nodes.

    Nodes are numbered, and what a node needs for its next value reaches it along with its neighbours' values, over an arc
    to itself. So a round shuffles numbers only, and no node table is broadcast.
    """
    if weight:
        ends = F.explode(F.array(F.struct(F.col(a).alias("src"), F.col(b).alias("dst")),
                                 F.struct(F.col(b).alias("src"), F.col(a).alias("dst"))))
        arcs = _stored(edges.select(ends.alias("arc"), F.col(weight).alias("w")).select("arc.*", "w"))
    else:
        arcs = _stored(undirected(edges, a, b).withColumn("w", F.lit(1.0)))
    nodes = _stored(arcs.groupBy(F.col("src").alias("node")).agg(
        F.sum("w").alias("deg"), F.ceil(F.count(F.lit(1)) / F.lit(block_size)).cast("int").alias("n_salts"),
    ).withColumn("id", F.monotonically_increasing_id()))
    totals = nodes.agg(F.count(F.lit(1)).alias("n"), F.sum("deg").alias("arcs")).first()
    if not totals["n"]:
        return nodes.select("node", F.lit(0.0).alias("pagerank"))
    source = nodes.select(F.col("node").alias("src"), F.col("id").alias("from"), F.col("n_salts").alias("salts")).hint("merge")
    target = nodes.select(F.col("node").alias("dst"), F.col("id").alias("to"), "deg").hint("merge")
    between = arcs.join(source, "src").join(target, "dst").select(
        "from", F.pmod(F.xxhash64("to"), "salts").cast("int").alias("salt"), "to",
        (F.lit(damping) * F.col("w") / F.col("deg")).alias("share"), F.lit(None).cast("int").alias("n_salts"))
    # A node's arc to itself has ``n_salts`` set and brings its part of the random jumps.
    own = nodes.select(F.col("id").alias("from"), F.lit(0).alias("salt"), F.col("id").alias("to"),
                       (F.lit((1.0 - damping) / totals["n"]) / F.col("deg")).alias("share"), "n_salts")
    links = _kept_partitioned(_stored(between.unionByName(own)), "from", "salt")
    itself = F.col("n_salts").isNotNull()

    def step(state: DataFrame, reach: float) -> DataFrame:
        sent = _replicated(state.select(F.col("id").alias("node"), "n_salts", "x", "before"), "from").hint("merge")
        met = links.join(sent, ["from", "salt"]).groupBy(F.col("to").alias("id")).agg(
            F.sum(F.when(itself, F.col("share")).otherwise(F.col("share") * F.col("x"))).alias("mean"),
            F.max(F.when(itself, F.col("x"))).alias("x"), F.max(F.when(itself, F.col("before"))).alias("before"),
            F.max("n_salts").alias("n_salts"))
        further = F.col("before") + F.lit(reach) * (F.col("mean") - F.col("before"))
        return met.select("id", "n_salts", "mean", further.alias("x"), F.col("x").alias("before"))

    state = nodes.select("id", "n_salts", F.lit(1.0 / totals["arcs"]).alias("x"), F.lit(0.0).alias("before"))
    reach, last = 1.0, 2.0
    try:
        for _ in range(0, max_rounds, rounds_per_check):
            for _ in range(rounds_per_check):
                state = step(state, reach)
                reach = last = 1.0 / (1.0 - damping * damping * last / 4.0)
            state = _stored(state)
            moved = state.agg(F.max(F.abs(F.col("mean") - F.col("before"))).alias("most"), F.min("mean").alias("least")).first()
            if moved["most"] * damping / (1.0 - damping) <= rel_tol * moved["least"]:
                return state.join(nodes.hint("merge"), "id").select("node", (F.col("mean") * F.col("deg")).alias("pagerank"))
    finally:
        links.unpersist()
    raise RuntimeError(f"pagerank did not converge in {max_rounds} rounds")


def core_numbers(edges: DataFrame, a: str = "src", b: str = "dst", block_size: int = ARC_BLOCK) -> DataFrame:
    """``(node, core)``: the largest k for which the node is in a group where everyone has k neighbours within the group.

    Peeling off the nodes of the lowest degree again and again gives these numbers one after another. Here all nodes are peeled at
    once: a node starts with its degree, and in each round keeps the largest k for which k of its neighbours still
    have k or more. The numbers only fall and end at the cores, so the rounds stop when their sum stays the same.
    """
    arcs = _checkpoint(undirected(edges, a, b))
    spread, salts = _salted(arcs, "src", "dst", block_size)
    cores = _checkpoint(arcs.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("core")).join(salts, "node"))
    total, before = cores.agg(F.sum("core")).first()[0], None
    at_least = F.sum("n").over(Window.partitionBy("node").orderBy(F.desc("value")))
    while total != before:
        # A node's neighbours are counted by value before they meet, so a hub is a few rows by then.
        values = (spread.join(_replicated(cores, "src").hint("merge"), ["src", "salt"])
                  .groupBy(F.col("dst").alias("node"), F.col("core").alias("value")).agg(
                      F.count(F.lit(1)).alias("n"), F.first("other_salts").alias("n_salts")))
        cores = _checkpoint(values.withColumn("at_least", at_least).groupBy("node").agg(
            F.max(F.least("value", "at_least")).alias("core"), F.first("n_salts").alias("n_salts")))
        total, before = cores.agg(F.sum("core")).first()[0], total
    return cores.select("node", "core")


def triangles(edges: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """``(node, n_neighbours, n_triangles, closeness)``: how many pairs of a node's neighbours are neighbours themselves.

    ``closeness`` is their share of all such pairs, null for a node with one neighbour. Each edge points to the end with more
    neighbours. A triangle is then found once, from its corner with the fewest, and no node points to more
    than the root of twice the number of edges, however many neighbours it has.
    """
    arcs = _checkpoint(undirected(edges, a, b))
    degree = _checkpoint(arcs.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("n")))
    place = {end: degree.select(F.col("node").alias(end), F.struct("n", "node").alias(f"{end}_place")) for end in ("src", "dst")}
    upward = arcs.join(place["src"], "src").join(place["dst"], "dst").where("src_place < dst_place")
    corners = affinity.co_raters(upward.select(F.col("src").alias("product_id"), F.col("dst").alias("user_id")))
    closed = corners.join(arcs.select(F.col("src").alias("user1"), F.col("dst").alias("user2")), ["user1", "user2"])
    counted = closed.select(F.explode(F.array("product_id", "user1", "user2")).alias("node")).groupBy("node").agg(
        F.count(F.lit(1)).alias("n_triangles"))
    n = F.col("n_neighbours")
    return degree.withColumnRenamed("n", "n_neighbours").join(counted, "node", "left").fillna(0, ["n_triangles"]).select(
        "node", "n_neighbours", "n_triangles", F.when(n > 1, F.col("n_triangles") / (n * (n - 1) / 2)).alias("closeness"))

"""Algorithms over the directed similar-product graph.

Iterative algorithms run as a short driver loop of DataFrame steps: each step is
a join and an aggregate, and the working set is checkpointed to the cluster's
shared folder every few steps so lineage stays short and a lost executor costs
at most those steps.  Only scalars (a change count, a dangling mass) reach the
driver.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodlens.operators.catalog import RESOLVE_SIMILAR_SQL
from prodlens.session import shared_dir

CHECKPOINT_EVERY = 4


def _cut(df: DataFrame, step: int) -> DataFrame:
    """Reliable checkpoint every few steps (never a local one), else a cache."""
    if step % CHECKPOINT_EVERY == 0:
        shared_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    return df.persist()


def reciprocal_similar_pairs(similar_raw: DataFrame) -> DataFrame:
    """Unordered pairs a < b listing each other, found by one aggregate, not a self join."""
    links = (similar_raw.where(F.col("product_asin") != F.col("similar_asin"))
             .select(F.least("product_asin", "similar_asin").alias("asin_a"),
                     F.greatest("product_asin", "similar_asin").alias("asin_b"),
                     (F.col("product_asin") < F.col("similar_asin")).alias("forward")))
    return (links.groupBy("asin_a", "asin_b")
            .agg(F.countDistinct("forward").alias("directions"))
            .where(F.col("directions") == 2)
            .select("asin_a", "asin_b"))


RECIPROCAL_SIMILAR_PAIRS_SQL = """
SELECT DISTINCT a.product_asin AS asin_a, a.similar_asin AS asin_b FROM similar_raw a
JOIN similar_raw b ON b.product_asin = a.similar_asin AND b.similar_asin = a.product_asin
WHERE a.product_asin < a.similar_asin"""


def two_hop_similar(links: DataFrame) -> DataFrame:
    """Products two links away and not linked directly, with the number of distinct middles.

    The two-hop join output is the result itself; AQE splits a middle product
    with many incoming links across tasks.
    """
    edges = links.where(F.col("product_asin") != F.col("similar_asin"))
    first = edges.select(F.col("product_asin").alias("a"), F.col("similar_asin").alias("b"))
    second = edges.select(F.col("product_asin").alias("b"), F.col("similar_asin").alias("c"))
    direct = edges.select(F.col("product_asin").alias("a"), F.col("similar_asin").alias("c"))
    return (first.join(second, "b").where(F.col("a") != F.col("c"))
            .join(direct, ["a", "c"], "left_anti")
            .groupBy("a", "c").agg(F.countDistinct("b").alias("path_count"))
            .select(F.col("a").alias("product_asin"), F.col("c").alias("candidate_asin"), "path_count"))


TWO_HOP_SIMILAR_SQL = f"""
WITH l AS (SELECT * FROM ({RESOLVE_SIMILAR_SQL}) WHERE product_asin <> similar_asin)
SELECT x.product_asin, y.similar_asin AS candidate_asin, count(DISTINCT x.similar_asin) AS path_count
FROM l x JOIN l y ON y.product_asin = x.similar_asin
WHERE y.similar_asin <> x.product_asin
  AND NOT EXISTS (SELECT 1 FROM l z WHERE z.product_asin = x.product_asin AND z.similar_asin = y.similar_asin)
GROUP BY x.product_asin, y.similar_asin"""


def connected_components(edges: DataFrame) -> DataFrame:
    """``vertex, component`` for every vertex that is not itself its component's least.

    ``edges`` has two columns of one orderable type and is read both ways.  Rounds of
    two star contractions replace the edges: first every vertex links its larger
    neighbours to its least one, then every vertex links its smaller neighbours to it.
    Components stay whole, and their number of rounds grows with the logarithm of
    their size.  The loop ends when a round changes nothing: each vertex then has one
    edge, to the least of its component.
    """
    first, second = edges.columns
    ordered = edges.select(F.greatest(first, second).alias("u"), F.least(first, second).alias("v"))
    shared_dir(edges.sparkSession)
    links = ordered.where("u <> v").distinct().checkpoint()
    state = None
    while True:
        found = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if found == state:
            return links.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
        state = found
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        links = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        links = links.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v") \
            .unionByName(least.withColumnRenamed("m", "v")).distinct().checkpoint()


def similar_components(links: DataFrame, products: DataFrame) -> DataFrame:
    """Connected components (links taken both ways), labelled by their least asin."""
    parts = connected_components(links.select("product_asin", "similar_asin"))
    vertices = (products.select("asin").unionByName(links.select(F.col("product_asin").alias("asin")))
                .unionByName(links.select(F.col("similar_asin").alias("asin"))).distinct())
    labels = vertices.join(parts, F.col("asin") == F.col("vertex"), "left") \
        .select("asin", F.coalesce("component", "asin").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("asin", "component", "component_size")


def similar_hop_distance(links: DataFrame, asin: str) -> DataFrame:
    """Least number of forward links from ``asin`` to every reachable product.

    Breadth-first search: each step joins the frontier to the links and keeps
    targets not seen before (an anti join), until the frontier is empty.
    """
    edges = links.select(F.col("product_asin").alias("u"), F.col("similar_asin").alias("v"))
    spark = links.sparkSession
    seen = spark.range(1).select(F.lit(asin).alias("asin"), F.lit(0).alias("hops"))
    frontier = seen.select(F.col("asin").alias("u"))
    for hop in count(1):
        nxt = (frontier.join(edges, "u").select(F.col("v").alias("asin")).distinct()
               .join(seen.select("asin"), "asin", "left_anti"))
        nxt = _cut(nxt, hop)
        if nxt.isEmpty():
            break
        seen = _cut(seen.unionByName(nxt.select("asin", F.lit(hop).alias("hops"))), hop)
        frontier = nxt.select(F.col("asin").alias("u"))
    return seen


SIMILAR_HOP_DISTANCE_SQL = f"""
WITH RECURSIVE l AS ({RESOLVE_SIMILAR_SQL}),
bfs(asin, hops) AS (
  SELECT '0012345679', 0
  UNION
  SELECT l.similar_asin, b.hops + 1 FROM bfs b JOIN l ON l.product_asin = b.asin WHERE b.hops < 60)
SELECT asin, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY asin"""


def similar_pagerank(links: DataFrame, products: DataFrame, damping: float = 0.85,
                     tol: float = 1e-9, max_steps: int = 200) -> DataFrame:
    """PageRank over distinct product vertices; self links dropped, dangling mass spread evenly.

    r(v) = (1 - d) / N + d * (sum over u -> v of r(u) / out(u) + D / N), iterated
    until the total absolute change falls below ``tol``.  Ranks that still change more
    after ``max_steps`` steps are an error.
    """
    # Numbers stand for the products, and links and ranks are dealt by them once, so that a step moves only what links pass on.
    parts = int(products.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    vertices = _cut(products.select("asin").distinct().withColumn("u", F.monotonically_increasing_id()), 0)
    n = vertices.count()
    edges = (links.where(F.col("product_asin") != F.col("similar_asin"))
             .join(vertices.withColumnRenamed("asin", "product_asin"), "product_asin")
             .join(vertices.select(F.col("asin").alias("similar_asin"), F.col("u").alias("v")), "similar_asin").select("u", "v"))
    out = edges.groupBy("u").agg(F.count(F.lit(1)).alias("out"))
    edges = edges.join(out, "u").select("u", "v", (F.lit(1.0) / F.col("out")).alias("w")).repartition(parts, "u").persist()
    ranks = vertices.join(out, "u", "left").select("u", F.lit(1.0 / n).alias("r"), F.col("out").isNull().alias("dangling")) \
        .repartition(parts, "u").persist()
    dangling_mass = ranks.where("dangling").agg(F.sum("r")).first()[0] or 0.0
    for step in range(1, max_steps + 1):
        contrib = edges.join(ranks.select("u", "r"), "u").groupBy("v").agg(F.sum(F.col("r") * F.col("w")).alias("s"))
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = (ranks.join(contrib.withColumnRenamed("v", "u"), "u", "left")
               .select("u", (F.lit(base) + F.lit(damping) * F.coalesce("s", F.lit(0.0))).alias("r"), "dangling",
                       F.col("r").alias("old")))
        new = _cut(new, step)
        # One pass gives the change and the next step's dangling mass.
        delta, dangling_mass = new.agg(F.sum(F.abs(F.col("r") - F.col("old"))),
                                       F.sum(F.when(F.col("dangling"), F.col("r")))).first()
        delta, dangling_mass = delta or 0.0, dangling_mass or 0.0
        ranks.unpersist()
        ranks = new.drop("old")
        if delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by more than {tol} after {max_steps} steps")
    edges.unpersist()
    return ranks.join(vertices, "u").select("asin", F.col("r").alias("rank"))

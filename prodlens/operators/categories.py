"""The category hierarchy: nodes, names, closure pairs and leaf links.

Work that fans out per path (nodes, pairs) runs once per distinct path text,
each text carrying its earliest (asin, path_pos); many products share a path, so
this shrinks the exploded data before any shuffle.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodlens.functions import category as cat
from prodlens.session import stored

# DuckDB text of the node parser, over category_paths.
CATEGORY_NODES_SQL = """
WITH pieces AS (
  SELECT asin, path_pos, list_filter(string_split(path, '|'), lambda x: x <> '') AS ps FROM category_paths),
nodes AS (
  SELECT asin, path_pos, CAST(i - 1 AS INTEGER) AS level, ps[i] AS piece
  FROM pieces, range(1, len(ps) + 1) r(i)),
parsed AS (
  SELECT asin, path_pos, level, piece,
         ends_with(piece, ']') AND contains(piece, '[') AS br,
         string_split(piece, '[')[-1] AS tail FROM nodes)
SELECT asin, path_pos, level,
       CASE WHEN br THEN left(tail, length(tail) - 1) ELSE piece END AS category_id,
       nullif(CASE WHEN br THEN left(piece, length(piece) - length(tail) - 1) ELSE piece END, '') AS title
FROM parsed"""


def category_nodes(category_paths: DataFrame) -> DataFrame:
    """One row per node of every path row: asin, path_pos, level, category_id, title."""
    return (category_paths
            .select("asin", "path_pos", F.posexplode(cat.path_nodes(F.col("path"))).alias("level", "node"))
            .select("asin", "path_pos", F.col("level").cast("int").alias("level"),
                    "node.category_id", "node.title"))


def distinct_paths(category_paths: DataFrame) -> DataFrame:
    """Each distinct path text with the (asin, path_pos) of its first occurrence."""
    return (category_paths.groupBy("path")
            .agg(F.min(F.struct("asin", "path_pos")).alias("first")))


CATEGORY_DIMENSION_SQL = f"""
WITH n AS ({CATEGORY_NODES_SQL})
SELECT first(title ORDER BY asin, path_pos, level) AS title, category_id FROM n GROUP BY category_id"""


def category_dimension(category_paths: DataFrame) -> DataFrame:
    """One row per category id, titled by its first occurrence (asin, path_pos, level)."""
    nodes = (distinct_paths(category_paths)
             .select("first", F.posexplode(cat.path_nodes(F.col("path"))).alias("level", "node")))
    return (nodes.groupBy(F.col("node.category_id").alias("category_id"))
            .agg(F.min_by(F.col("node.title"), F.struct("first", "level")).alias("title"))
            .select("title", "category_id"))


DEFAULT_CATEGORY_ID = "308401"

CATEGORY_LOOKUP_SQL = f"""
WITH d AS ({CATEGORY_DIMENSION_SQL}) SELECT title, category_id FROM d WHERE category_id = '{DEFAULT_CATEGORY_ID}'"""


def category_lookup(names: DataFrame, category_id: str) -> DataFrame:
    """The dimension row of one id; the id is bound as a literal value."""
    return names.where(F.col("category_id") == F.lit(category_id)).select("title", "category_id")


CATEGORY_CLOSURE_SQL = f"""
WITH n AS ({CATEGORY_NODES_SQL}),
pairs AS (
  SELECT a.category_id AS parent_id, d.category_id AS child_id, d.level - a.level AS depth,
         a.asin, a.path_pos, a.level AS a_level
  FROM n a JOIN n d ON a.asin = d.asin AND a.path_pos = d.path_pos AND a.level <= d.level)
SELECT parent_id, child_id, CAST(first(depth ORDER BY asin, path_pos, a_level) AS INTEGER) AS depth
FROM pairs GROUP BY parent_id, child_id"""


def category_closure(category_paths: DataFrame) -> DataFrame:
    """Ancestor-descendant pairs seen on single paths; the first depth seen wins.

    Pairs are never chained across paths.  Each distinct path of n nodes gives
    n(n+1)/2 pairs, generated with array functions in one projection.
    """
    paths = distinct_paths(category_paths).select("first", cat.path_node_ids(F.col("path")).alias("ids"))
    parents = paths.select("first", "ids", F.posexplode("ids").alias("a", "parent_id"))
    pairs = parents.select(
        "first", "a", "parent_id",
        F.posexplode(F.slice("ids", F.col("a") + 1, F.size("ids") - F.col("a"))).alias("depth", "child_id"))
    return (pairs.groupBy("parent_id", "child_id")
            .agg(F.min_by(F.col("depth"), F.struct("first", "a")).cast("int").alias("depth"))
            .select("parent_id", "child_id", "depth"))


def parent_links(category_paths: DataFrame) -> DataFrame:
    """Distinct (parent_id, child_id) of adjacent nodes on any path."""
    paths = category_paths.select(cat.path_node_ids(F.col("path")).alias("ids")).distinct()
    return (paths.select("ids", F.posexplode("ids").alias("a", "parent_id"))
            .where(F.col("a") + 1 < F.size("ids"))
            .select("parent_id", F.get(F.col("ids"), F.col("a") + 1).alias("child_id"))
            .distinct())


LEAF_LINKS_SQL = f"""
WITH n AS ({CATEGORY_NODES_SQL})
SELECT asin, first(category_id ORDER BY level DESC) AS leaf_category FROM n GROUP BY asin, path_pos"""

PRODUCT_LEAF_CATEGORIES_SQL = f"SELECT DISTINCT asin, leaf_category FROM ({LEAF_LINKS_SQL})"


def leaf_links(category_paths: DataFrame) -> DataFrame:
    """One (asin, leaf_category) per path row, before de-duplication."""
    return (category_paths.select("asin", cat.leaf_id(F.col("path")).alias("leaf_category"))
            .where(F.col("leaf_category").isNotNull()))


def product_leaf_categories(category_paths: DataFrame) -> DataFrame:
    """Distinct product-to-leaf links."""
    return leaf_links(category_paths).distinct()


DUPLICATE_CATEGORY_LINKS_SQL = f"""
SELECT asin, leaf_category, count(*) AS occurrences FROM ({LEAF_LINKS_SQL})
GROUP BY asin, leaf_category HAVING count(*) > 1"""


def duplicate_category_links(category_paths: DataFrame) -> DataFrame:
    """Product-leaf links given by more than one path row."""
    return (leaf_links(category_paths).groupBy("asin", "leaf_category")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


CATEGORY_COUNT_SQL = f"""
SELECT asin, count(*) AS total_category FROM ({PRODUCT_LEAF_CATEGORIES_SQL}) GROUP BY asin"""


def category_count(leaf_categories: DataFrame) -> DataFrame:
    """Distinct leaves per product (the links are already distinct)."""
    return leaf_categories.groupBy("asin").agg(F.count(F.lit(1)).alias("total_category"))


CONFLICTING_CATEGORY_NAMES_SQL = f"""
WITH n AS ({CATEGORY_NODES_SQL}), d AS ({CATEGORY_DIMENSION_SQL})
SELECT n.category_id, count(DISTINCT n.title) AS name_count,
       list_sort(list(DISTINCT n.title)) AS names, any_value(d.title) AS first_name
FROM n JOIN d ON d.category_id = n.category_id
WHERE n.title IS NOT NULL GROUP BY n.category_id HAVING count(DISTINCT n.title) > 1"""


def conflicting_category_names(category_paths: DataFrame, names: DataFrame) -> DataFrame:
    """Category ids whose non-NULL titles take more than one value.

    Distinct (id, title) pairs are formed first, so the per-id name list holds
    distinct spellings only, never one entry per occurrence.
    """
    spellings = (distinct_paths(category_paths)
                 .select(F.explode(cat.path_nodes(F.col("path"))).alias("node"))
                 .select("node.category_id", "node.title")
                 .where(F.col("title").isNotNull())
                 .distinct())
    conflicts = (spellings.groupBy("category_id")
                 .agg(F.count(F.lit(1)).alias("name_count"),
                      F.array_sort(F.collect_list("title")).alias("names"))
                 .where(F.col("name_count") > 1))
    return (conflicts.join(names.select("category_id", F.col("title").alias("first_name")), "category_id")
            .select("category_id", "name_count", "names", "first_name"))


def category_full_closure(category_paths: DataFrame) -> DataFrame:
    """Transitive closure of parent links across all paths, with least link counts.

    Level-by-level expansion: pairs found at depth d are joined to the parent
    links once to give depth d + 1, keeping only pairs not seen before (an anti
    join), until no new pair appears.  Every node pairs with itself at depth 0.
    Every level is written to the shared folder, so no plan grows with the depth.
    """
    links = stored(parent_links(category_paths), "parent_links")
    nodes = (category_paths.select(F.explode(cat.path_node_ids(F.col("path"))).alias("parent_id")).distinct()
             .select("parent_id", F.col("parent_id").alias("child_id"), F.lit(0).alias("depth")))
    seen = nodes.unionByName(links.select("parent_id", "child_id", F.lit(1).alias("depth")))
    seen = stored(seen.groupBy("parent_id", "child_id").agg(F.min("depth").alias("depth")), "closure")
    frontier = seen.where(F.col("depth") == 1)
    step = links.select(F.col("parent_id").alias("via"), F.col("child_id").alias("next"))
    for depth in count(2):
        new = (frontier.select("parent_id", F.col("child_id").alias("via")).join(step, "via")
               .select("parent_id", F.col("next").alias("child_id")).distinct()
               .join(seen.select("parent_id", "child_id"), ["parent_id", "child_id"], "left_anti")
               .withColumn("depth", F.lit(depth)))
        new = stored(new, "closure")
        if new.isEmpty():
            break
        seen = seen.unionByName(new)
        frontier = new
    return seen.select("parent_id", "child_id", F.col("depth").cast("int").alias("depth"))


CATEGORY_FULL_CLOSURE_SQL = f"""
WITH RECURSIVE n AS ({CATEGORY_NODES_SQL}),
links AS (SELECT DISTINCT a.category_id AS p, b.category_id AS c FROM n a
          JOIN n b ON a.asin = b.asin AND a.path_pos = b.path_pos AND b.level = a.level + 1),
t(p, c, d) AS (SELECT p, c, 1 FROM links UNION SELECT t.p, l.c, t.d + 1 FROM t JOIN links l ON l.p = t.c WHERE t.d < 40)
SELECT p AS parent_id, c AS child_id, CAST(min(d) AS INTEGER) AS depth FROM (
  SELECT p, c, d FROM t UNION ALL SELECT DISTINCT category_id, category_id, 0 FROM n) GROUP BY p, c"""


CATEGORY_PATH_DEPTH_PROFILE_SQL = f"""
WITH n AS ({CATEGORY_NODES_SQL}),
p AS (SELECT asin, path_pos, max(level) AS depth, first(category_id ORDER BY level) AS root FROM n GROUP BY asin, path_pos),
c AS (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY asin ORDER BY id) = 1)
SELECT product_group, count(*) AS path_count, min(depth) AS min_depth, avg(depth) AS avg_depth, max(depth) AS max_depth,
       count(DISTINCT root) AS root_count
FROM p JOIN c USING (asin) GROUP BY product_group"""


def category_path_depth_profile(category_paths: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per product group: paths, their depth in links, and the distinct roots they start from."""
    ids = cat.path_node_ids(F.col("path"))
    paths = (category_paths.select("asin", (F.size(ids) - 1).alias("depth"), F.get(ids, F.lit(0)).alias("root"))
             .where(F.col("depth") >= 0).join(catalog.select("asin", "product_group"), "asin"))
    # Counted per root first, so the distinct roots need no second pass over the paths.
    roots = paths.groupBy("product_group", "root").agg(
        F.count(F.lit(1)).alias("n"), F.sum("depth").alias("total"), F.min("depth").alias("least"), F.max("depth").alias("most"))
    return roots.groupBy("product_group").agg(
        F.sum("n").alias("path_count"), F.min("least").alias("min_depth"), (F.sum("total") / F.sum("n")).alias("avg_depth"),
        F.max("most").alias("max_depth"), F.count(F.lit(1)).alias("root_count"))

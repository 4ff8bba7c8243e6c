"""Ready-to-serve product pages: one nested document per catalog product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prodlens.functions import category as cat
from prodlens.functions.ordering import asc, desc

STARS = range(1, 6)
LISTS = {"category_trails": "array<array<string>>", "similar": "array<struct<asin:string,title:string,sales_rank:int>>",
         "star_counts": "array<bigint>", "best_reviews": "array<struct<review_id:bigint,rating:int,helpful:int>>"}
SCHEMA = "asin string, title string, product_group string, sales_rank int, " + ", ".join(f"{name} {kind}" for name, kind in LISTS.items())


def product_pages(catalog: DataFrame, reviews: DataFrame, links: DataFrame, category_paths: DataFrame, k: int = 5) -> DataFrame:
    """One row per catalog product with its category trails, similar products, star counts and ``k`` best reviews.

    Reviews are reduced to counts and the best ``k`` before a product's are brought together, so a
    product with very many reviews is one small row like any other.  Lists without entries are empty.
    """
    trails = (category_paths.where(F.size(cat.path_pieces(F.col("path"))) > 0)
              .select("asin", F.struct("path_pos", F.transform(cat.path_nodes(F.col("path")), lambda n: n["title"]).alias("titles")).alias("trail"))
              .groupBy("asin").agg(F.sort_array(F.collect_list("trail")).alias("t"))
              .select("asin", F.col("t.titles").alias("category_trails")))
    known = catalog.select(F.col("asin").alias("similar_asin"), "title", "sales_rank")
    similar = (links.where("product_asin <> similar_asin").join(known, "similar_asin")
               .groupBy(F.col("product_asin").alias("asin"))
               .agg(F.sort_array(F.collect_list(F.struct(F.col("similar_asin").alias("asin"), "title", "sales_rank"))).alias("similar")))
    stars = reviews.groupBy(F.col("product").alias("asin")).agg(F.array(*[F.count_if(F.col("rating") == n) for n in STARS]).alias("star_counts"))
    place = F.row_number().over(Window.partitionBy("product").orderBy(desc("rating"), desc("helpful"), asc("review_id")))
    best = (reviews.select("product", "review_id", "rating", "helpful", place.alias("place")).where(F.col("place") <= k)
            .groupBy(F.col("product").alias("asin"))
            .agg(F.sort_array(F.collect_list(F.struct("place", "review_id", "rating", "helpful"))).alias("b"))
            .select("asin", F.transform("b", lambda r: F.struct(*[r[c].alias(c) for c in ("review_id", "rating", "helpful")])).alias("best_reviews")))

    pages = catalog.select("asin", "title", "product_group", "sales_rank")
    for part in (trails, similar, stars, best):
        pages = pages.join(part, "asin", "left")
    none = {name: F.array().cast(kind) for name, kind in LISTS.items()} | {"star_counts": F.array(*[F.lit(0).cast("bigint") for _ in STARS])}
    return pages.select("asin", "title", "product_group", "sales_rank", *[F.coalesce(name, none[name]).alias(name) for name in LISTS])

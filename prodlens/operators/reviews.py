"""Review-level analytics: repeats, late rows, daily and monthly series, per-group
distributions and per-product summaries.

Running aggregates over a product's reviews are computed on per-day (or per
block) partial aggregates, so no window ever holds all rows of one product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prodlens.operators.catalog import CATALOG_CTE_SQL, RESOLVE_SIMILAR_SQL
from prodlens.operators.categories import CATEGORY_CLOSURE_SQL, PRODUCT_LEAF_CATEGORIES_SQL
from prodlens.session import tasks_for

CONTENT = ["product", "review_date", "customer_id", "rating", "votes", "helpful"]
REVIEW_COLUMNS = ["review_id"] + CONTENT

# Rows of one product per block of review ids in the running-maximum scan.
REVIEW_BLOCK = 1 << 20


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Content repeated under several ids (NULL equal to NULL), with the first id."""
    return (reviews.groupBy(*CONTENT)
            .agg(F.count(F.lit(1)).alias("occurrences"), F.min("review_id").alias("first_review_id"))
            .where(F.col("occurrences") > 1))


DUPLICATE_REVIEWS_SQL = """
SELECT product, review_date, customer_id, rating, votes, helpful,
       count(*) AS occurrences, min(review_id) AS first_review_id
FROM reviews GROUP BY ALL HAVING count(*) > 1"""


def orphan_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews naming no listed product."""
    return reviews.join(products.select(F.col("asin").alias("product")).distinct(), "product", "left_anti") \
        .select(*REVIEW_COLUMNS)


def clean_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews of listed products, each set of repeated content reduced to its least id.

    Grouping on the six content columns treats NULLs as equal; ``min_by`` keeps the
    aggregation map-side combinable.
    """
    kept = (reviews.groupBy(*CONTENT).agg(F.min("review_id").alias("review_id")))
    return (kept.join(products.select(F.col("asin").alias("product")).distinct(), "product", "left_semi")
            .select(*REVIEW_COLUMNS))


CLEAN_REVIEWS_SQL = """
SELECT min(review_id) AS review_id, product, review_date, customer_id, rating, votes, helpful
FROM reviews WHERE product IN (SELECT asin FROM products) GROUP BY ALL"""


def with_latest_before(reviews: DataFrame, block: int = REVIEW_BLOCK) -> DataFrame:
    """Dated rows with ``latest_before``, the latest date listed earlier (by review_id) for the product.

    A segmented running maximum: within blocks of review ids the window is bounded
    by ``block`` rows, and the maxima of earlier blocks come from a per-(product,
    block) summary, so even a product holding a large share of all rows is spread
    over many tasks, whose number follows that of the rows.
    """
    dated = reviews.where(F.col("review_date").isNotNull()).withColumn("blk", F.floor(F.col("review_id") / F.lit(block)))
    within = Window.partitionBy("product", "blk").orderBy("review_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks_for(reviews.sparkSession, reviews.count())
    scanned = dated.repartition(tasks, "product", "blk").withColumn("in_block_max", F.max("review_date").over(within))
    earlier = Window.partitionBy("product").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (dated.groupBy("product", "blk").agg(F.max("review_date").alias("block_max"))
              .withColumn("before_block", F.max("block_max").over(earlier))
              .select("product", "blk", "before_block"))
    return (scanned.join(blocks, ["product", "blk"])
            .select(*reviews.columns, F.greatest("in_block_max", "before_block").alias("latest_before")))


def late_reviews(reviews: DataFrame, block: int = REVIEW_BLOCK) -> DataFrame:
    """Rows dated before the latest date listed earlier (by review_id) for the product."""
    return (with_latest_before(reviews, block).where(F.col("review_date") < F.col("latest_before"))
            .select("review_id", "product", "review_date", "latest_before",
                    F.datediff("latest_before", "review_date").alias("days_late")))


def with_arrival_day(reviews: DataFrame, block: int = REVIEW_BLOCK) -> DataFrame:
    """Dated rows with ``arrival_day``: the latest date listed for the product up to and including the row."""
    return with_latest_before(reviews, block).select(*reviews.columns, F.greatest("latest_before", "review_date").alias("arrival_day"))


LATE_REVIEWS_SQL = """
WITH s AS (
  SELECT review_id, product, review_date,
         max(review_date) OVER (PARTITION BY product ORDER BY review_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM reviews WHERE review_date IS NOT NULL)
SELECT review_id, product, review_date, latest_before,
       CAST(datediff('day', review_date, latest_before) AS INTEGER) AS days_late
FROM s WHERE review_date < latest_before"""


def listed_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    return reviews.join(products.select(F.col("asin").alias("product")).distinct(), "product", "left_semi")


def daily_rating_all_products(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews and mean rating per listed product and day (a NULL day is a group)."""
    daily = reviews.groupBy("product", "review_date").agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("rating").alias("avg_rating"))
    return listed_reviews(daily, products).select("product", "review_date", "review_count", "avg_rating")


DAILY_RATING_ALL_PRODUCTS_SQL = """
SELECT product, review_date, count(*) AS review_count, avg(rating) AS avg_rating FROM reviews
WHERE product IN (SELECT asin FROM products) GROUP BY product, review_date"""


def cumulative_daily_rating(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Running review count and mean rating per listed product up to each review day.

    Days are aggregated first; the running window then sees one row per
    (product, day), bounded by the number of calendar days.
    """
    daily = (reviews.where(F.col("review_date").isNotNull())
             .groupBy("product", "review_date")
             .agg(F.count(F.lit(1)).alias("day_reviews"),
                  F.sum("rating").cast("bigint").alias("s"), F.count("rating").alias("n")))
    daily = listed_reviews(daily, products)
    w = Window.partitionBy("product").orderBy("review_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "product", "review_date", "day_reviews",
        F.sum("day_reviews").over(w).alias("running_reviews"),
        (F.sum("s").over(w) / F.sum("n").over(w)).cast("double").alias("running_avg_rating"))


CUMULATIVE_DAILY_RATING_SQL = """
WITH d AS (
  SELECT product, review_date, count(*) AS day_reviews, sum(rating) AS s, count(rating) AS n FROM reviews
  WHERE product IN (SELECT asin FROM products) AND review_date IS NOT NULL GROUP BY product, review_date)
SELECT product, review_date, day_reviews,
       sum(day_reviews) OVER w AS running_reviews,
       CAST(sum(s) OVER w AS DOUBLE) / nullif(sum(n) OVER w, 0) AS running_avg_rating
FROM d WINDOW w AS (PARTITION BY product ORDER BY review_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


def customer_activity(reviews: DataFrame) -> DataFrame:
    """Per reviewer: rows, distinct products, first and last day, mean rating."""
    return reviews.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.countDistinct("product").alias("distinct_products"),
        F.min("review_date").alias("first_review"),
        F.max("review_date").alias("last_review"),
        F.avg("rating").alias("avg_rating"))


CUSTOMER_ACTIVITY_SQL = """
SELECT customer_id, count(*) AS review_count, count(DISTINCT product) AS distinct_products,
       min(review_date) AS first_review, max(review_date) AS last_review, avg(rating) AS avg_rating
FROM reviews GROUP BY customer_id"""


def _with_group(partials: DataFrame, catalog: DataFrame) -> DataFrame:
    return partials.join(catalog.select(F.col("asin").alias("product"), "product_group"), "product")


def group_monthly_rating(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Review volume and mean rating per product group and calendar month."""
    partial = (reviews.where(F.col("review_date").isNotNull())
               .groupBy("product", F.trunc("review_date", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("c"), F.sum("rating").cast("bigint").alias("s"),
                    F.count("rating").alias("n")))
    return (_with_group(partial, catalog)
            .groupBy("product_group", "month")
            .agg(F.sum("c").alias("review_count"), (F.sum("s") / F.sum("n")).cast("double").alias("avg_rating")))


GROUP_MONTHLY_RATING_SQL = f"""
WITH {CATALOG_CTE_SQL}
SELECT c.product_group, CAST(date_trunc('month', r.review_date) AS DATE) AS month,
       count(*) AS review_count, avg(r.rating) AS avg_rating
FROM reviews r JOIN catalog c ON c.asin = r.product WHERE r.review_date IS NOT NULL GROUP BY ALL"""


def rating_histogram_per_group(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows per (group, rating) and their share of the group's rows."""
    partial = reviews.groupBy("product", "rating").agg(F.count(F.lit(1)).alias("c"))
    counts = (_with_group(partial, catalog).groupBy("product_group", "rating")
              .agg(F.sum("c").alias("review_count")))
    w = Window.partitionBy("product_group")
    return counts.withColumn("share", (F.col("review_count") / F.sum("review_count").over(w)).cast("double"))


RATING_HISTOGRAM_PER_GROUP_SQL = f"""
WITH {CATALOG_CTE_SQL}, c AS (
  SELECT c.product_group, r.rating, count(*) AS review_count
  FROM reviews r JOIN catalog c ON c.asin = r.product GROUP BY ALL)
SELECT product_group, rating, review_count,
       review_count / sum(review_count) OVER (PARTITION BY product_group) AS share FROM c"""


def helpful_ratio_per_product(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Share of votes that found each reviewed catalog product's reviews helpful."""
    both = F.col("votes").isNotNull() & F.col("helpful").isNotNull()
    sums = reviews.groupBy("product").agg(
        F.sum(F.when(both, F.col("votes"))).cast("bigint").alias("sum_votes"),
        F.sum(F.when(both, F.col("helpful"))).cast("bigint").alias("sum_helpful"))
    return (sums.join(catalog.select(F.col("asin").alias("product")), "product", "left_semi")
            .select(F.col("product").alias("asin"), "sum_votes", "sum_helpful",
                    F.when(F.col("sum_votes") != 0, F.col("sum_helpful") / F.col("sum_votes"))
                    .cast("double").alias("helpful_ratio")))


HELPFUL_RATIO_PER_PRODUCT_SQL = f"""
WITH {CATALOG_CTE_SQL}, s AS (
  SELECT product, sum(CASE WHEN helpful IS NOT NULL THEN votes END) AS sum_votes,
         sum(CASE WHEN votes IS NOT NULL THEN helpful END) AS sum_helpful
  FROM reviews WHERE product IN (SELECT asin FROM catalog) GROUP BY product)
SELECT product AS asin, CAST(sum_votes AS BIGINT) AS sum_votes, CAST(sum_helpful AS BIGINT) AS sum_helpful,
       CASE WHEN sum_votes <> 0 THEN sum_helpful / sum_votes END AS helpful_ratio FROM s"""


def review_counts(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("product").agg(F.count(F.lit(1)).alias("loaded_reviews"),
                                          F.avg("rating").alias("avg_rating"))


def review_count_mismatch(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog products whose declared review total differs from the loaded rows."""
    loaded = review_counts(reviews).select(F.col("product").alias("asin"), "loaded_reviews")
    return (catalog.where(F.col("review_number").isNotNull())
            .join(loaded, "asin", "left")
            .select("asin", "review_number", F.coalesce("loaded_reviews", F.lit(0)).alias("loaded_reviews"))
            .where(F.col("review_number") != F.col("loaded_reviews"))
            .withColumn("gap", F.col("review_number").cast("bigint") - F.col("loaded_reviews")))


REVIEW_COUNT_MISMATCH_SQL = f"""
WITH {CATALOG_CTE_SQL}, l AS (SELECT product, count(*) AS n FROM reviews GROUP BY product)
SELECT c.asin, c.review_number, coalesce(l.n, 0) AS loaded_reviews, c.review_number - coalesce(l.n, 0) AS gap
FROM catalog c LEFT JOIN l ON l.product = c.asin
WHERE c.review_number IS NOT NULL AND c.review_number <> coalesce(l.n, 0)"""


def product_review_summary(catalog: DataFrame, reviews: DataFrame, similar_counts: DataFrame,
                           category_counts: DataFrame) -> DataFrame:
    """One row per catalog product with declared and loaded reviews and link counts."""
    loaded = review_counts(reviews).withColumnRenamed("product", "asin")
    return (catalog.select("asin", "title", "product_group", F.col("review_number").alias("declared_total"))
            .join(loaded, "asin", "left")
            .join(similar_counts.withColumnRenamed("product_asin", "asin"), "asin", "left")
            .join(category_counts, "asin", "left")
            .select("asin", "title", "product_group", "declared_total",
                    F.coalesce("loaded_reviews", F.lit(0)).alias("loaded_reviews"), "avg_rating",
                    F.coalesce("total_similar", F.lit(0)).alias("total_similar"),
                    F.coalesce("total_category", F.lit(0)).alias("total_category")))


PRODUCT_REVIEW_SUMMARY_SQL = f"""
WITH {CATALOG_CTE_SQL},
l AS (SELECT product, count(*) AS n, avg(rating) AS a FROM reviews GROUP BY product),
s AS (SELECT product_asin, count(*) AS n FROM ({RESOLVE_SIMILAR_SQL}) GROUP BY product_asin),
k AS (SELECT asin, count(*) AS n FROM ({PRODUCT_LEAF_CATEGORIES_SQL}) GROUP BY asin)
SELECT c.asin, c.title, c.product_group, c.review_number AS declared_total,
       coalesce(l.n, 0) AS loaded_reviews, l.a AS avg_rating,
       coalesce(s.n, 0) AS total_similar, coalesce(k.n, 0) AS total_category
FROM catalog c LEFT JOIN l ON l.product = c.asin LEFT JOIN s ON s.product_asin = c.asin
LEFT JOIN k ON k.asin = c.asin"""


def top_reviews_all_products(reviews: DataFrame, k: int = 5, metric: str = "helpful") -> DataFrame:
    """Best and worst k reviews of every reviewed product, one row per side and position.

    ``row_number`` under a limit is planned as a partial ``WindowGroupLimit``
    before the shuffle, so each task forwards at most k rows per product.
    """
    def side(name: str, rating_order):
        w = Window.partitionBy("product").orderBy(rating_order, F.col(metric).desc_nulls_first(),
                                                  F.col("review_id").asc_nulls_last())
        return (reviews.select("product", "review_id", metric, "rating", F.row_number().over(w).alias("position"))
                .where(F.col("position") <= k)
                .select("product", F.lit(name).alias("side"), F.col("position").cast("int"),
                        "review_id", metric, "rating"))
    return side("best", F.col("rating").desc_nulls_first()).unionByName(
        side("worst", F.col("rating").asc_nulls_last()))


TOP_REVIEWS_ALL_PRODUCTS_SQL = """
WITH b AS (SELECT product, 'best' AS side, row_number() OVER (PARTITION BY product
             ORDER BY rating DESC NULLS FIRST, helpful DESC NULLS FIRST, review_id) AS position,
           review_id, helpful, rating FROM reviews),
w AS (SELECT product, 'worst' AS side, row_number() OVER (PARTITION BY product
             ORDER BY rating ASC NULLS LAST, helpful DESC NULLS FIRST, review_id) AS position,
           review_id, helpful, rating FROM reviews)
SELECT product, side, CAST(position AS INTEGER) AS position, review_id, helpful, rating FROM b WHERE position <= 5
UNION ALL
SELECT product, side, CAST(position AS INTEGER) AS position, review_id, helpful, rating FROM w WHERE position <= 5"""


def similar_group_matrix(similar_products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Resolved links counted by (source group, target group), with shares per source group."""
    groups = catalog.select("asin", "product_group")
    counts = (similar_products
              .join(groups.select(F.col("asin").alias("product_asin"), F.col("product_group").alias("source_group")),
                    "product_asin")
              .join(groups.select(F.col("asin").alias("similar_asin"), F.col("product_group").alias("target_group")),
                    "similar_asin")
              .groupBy("source_group", "target_group").agg(F.count(F.lit(1)).alias("link_count")))
    w = Window.partitionBy("source_group")
    return counts.withColumn("share", (F.col("link_count") / F.sum("link_count").over(w)).cast("double"))


SIMILAR_GROUP_MATRIX_SQL = f"""
WITH {CATALOG_CTE_SQL}, links AS ({RESOLVE_SIMILAR_SQL}), c AS (
  SELECT p.product_group AS source_group, s.product_group AS target_group, count(*) AS link_count
  FROM links l JOIN catalog p ON p.asin = l.product_asin JOIN catalog s ON s.asin = l.similar_asin GROUP BY ALL)
SELECT source_group, target_group, link_count,
       link_count / sum(link_count) OVER (PARTITION BY source_group) AS share FROM c"""


def sales_rank_deciles_per_group(catalog: DataFrame, bucket: int = 1 << 14) -> DataFrame:
    """Exact nearest-rank p10, p50 and p90 of positive sales ranks per group.

    Ranks are counted per (group, rank); cumulative counts come from a two-level
    scan (rank buckets, then ranks within a bucket), so no task sorts a whole group.
    ``pq`` is the least rank whose cumulative count c satisfies c >= q * n, tested
    in integers as 10 c >= 10 q n.
    """
    counts = (catalog.where(F.col("sales_rank") > 0)
              .groupBy("product_group", "sales_rank").agg(F.count(F.lit(1)).alias("c"))
              .withColumn("bkt", F.floor(F.col("sales_rank") / F.lit(bucket))))
    by_bucket = counts.groupBy("product_group", "bkt").agg(F.sum("c").alias("bc"))
    gw = Window.partitionBy("product_group").orderBy("bkt").rowsBetween(Window.unboundedPreceding, -1)
    totals = Window.partitionBy("product_group")
    by_bucket = by_bucket.select("product_group", "bkt",
                                 F.coalesce(F.sum("bc").over(gw), F.lit(0)).alias("before"),
                                 F.sum("bc").over(totals).alias("n"))
    rw = Window.partitionBy("product_group", "bkt").orderBy("sales_rank").rowsBetween(Window.unboundedPreceding, 0)
    # A NULL product_group is a group of its own, so the join is NULL-safe.
    keyed = by_bucket.withColumnRenamed("product_group", "g").withColumnRenamed("bkt", "b")
    cum = (counts.join(keyed, counts["product_group"].eqNullSafe(keyed["g"]) & (counts["bkt"] == keyed["b"]))
           .drop("g", "b")
           .withColumn("cum", F.col("before") + F.sum("c").over(rw)))

    def pick(tenths: int):
        return F.min(F.when(F.col("cum") * 10 >= F.col("n") * tenths, F.col("sales_rank")))
    return (cum.groupBy("product_group")
            .agg(F.first("n").alias("n"), pick(1).alias("p10"), pick(5).alias("p50"), pick(9).alias("p90")))


SALES_RANK_DECILES_PER_GROUP_SQL = f"""
WITH {CATALOG_CTE_SQL}, r AS (
  SELECT product_group, sales_rank,
         count(*) OVER (PARTITION BY product_group ORDER BY sales_rank RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         count(*) OVER (PARTITION BY product_group) AS n
  FROM catalog WHERE sales_rank > 0)
SELECT product_group, any_value(n) AS n,
       min(CASE WHEN cum * 10 >= n * 1 THEN sales_rank END) AS p10,
       min(CASE WHEN cum * 10 >= n * 5 THEN sales_rank END) AS p50,
       min(CASE WHEN cum * 10 >= n * 9 THEN sales_rank END) AS p90
FROM r GROUP BY product_group"""


def votes_quantiles_per_group(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Median and 90th percentile of votes per review, per product group.

    Computed exactly (nearest rank) from per-(group, votes) counts, which a
    per-product partial aggregate feeds; the result is therefore within any
    approximation tolerance.
    """
    partial = (reviews.where(F.col("votes").isNotNull())
               .groupBy("product", "votes").agg(F.count(F.lit(1)).alias("c")))
    counts = (_with_group(partial, catalog).groupBy("product_group", "votes").agg(F.sum("c").alias("c")))
    w = Window.partitionBy("product_group").orderBy("votes").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.select("product_group", "votes", F.sum("c").over(w).alias("cum"),
                        F.sum("c").over(Window.partitionBy("product_group")).alias("n"))
    return (cum.groupBy("product_group")
            .agg(F.min(F.when(F.col("cum") * 2 >= F.col("n"), F.col("votes"))).alias("votes_p50"),
                 F.min(F.when(F.col("cum") * 10 >= F.col("n") * 9, F.col("votes"))).alias("votes_p90")))


def distinct_reviewers_per_group(reviews: DataFrame, catalog: DataFrame, precision: int = 15) -> DataFrame:
    """HyperLogLog estimate of distinct reviewers per product group (relative error about 1 / sqrt(2 ** ``precision``)).

    Each product's reviewers become one sketch before the products meet their groups, and sketches merge.
    """
    partial = reviews.groupBy("product").agg(F.hll_sketch_agg("customer_id", precision).alias("sketch"))
    return (_with_group(partial, catalog).groupBy("product_group")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_reviewers")))


def heavy_reviewers(reviews: DataFrame, share: float = 0.001) -> DataFrame:
    """Customers writing at least ``share`` of all review rows, with their row counts.

    Counts are exact (a map-side combined aggregate); the total row count is a
    scalar subquery, not a join.
    """
    total = reviews.select(F.count(F.lit(1))).scalar()
    counts = reviews.groupBy("customer_id").agg(F.count(F.lit(1)).alias("review_count"))
    return counts.where(F.col("review_count") >= F.lit(share) * total)


def review_sample_per_group(reviews: DataFrame, catalog: DataFrame, fraction: float = 0.01,
                            seed: int = 7) -> DataFrame:
    """An independent Bernoulli sample of review rows of catalog products.

    A row is kept when a hash of (review_id, seed) falls below ``fraction``, so the
    sample depends only on the data and the seed, never on partitioning or retries.
    """
    u = F.xxhash64(F.col("review_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    kept = reviews.where(u < F.lit(fraction))
    return _with_group(kept, catalog).select(*REVIEW_COLUMNS, "product_group")


VOTES_QUANTILES_PER_GROUP_SQL = f"""
WITH {CATALOG_CTE_SQL}, c AS (
  SELECT c.product_group, r.votes, count(*) AS n FROM reviews r JOIN catalog c ON c.asin = r.product
  WHERE r.votes IS NOT NULL GROUP BY ALL),
w AS (
  SELECT product_group, votes,
         sum(n) OVER (PARTITION BY product_group ORDER BY votes ROWS UNBOUNDED PRECEDING) AS cum,
         sum(n) OVER (PARTITION BY product_group) AS tot FROM c)
SELECT product_group, min(CASE WHEN cum * 2 >= tot THEN votes END) AS votes_p50,
       min(CASE WHEN cum * 10 >= tot * 9 THEN votes END) AS votes_p90
FROM w GROUP BY product_group"""

HEAVY_REVIEWERS_SQL = """
SELECT customer_id, count(*) AS review_count FROM reviews GROUP BY customer_id
HAVING count(*) >= 0.001 * (SELECT count(*) FROM reviews)"""


def category_rollup_reviews(leaf_categories: DataFrame, closure: DataFrame, reviews: DataFrame) -> DataFrame:
    """Products, reviews and mean rating filed at or below each category.

    A product lies under C when one of its leaves is C or a descendant of C (the
    closure holds the depth-0 self pairs).  Distinct (product, C) pairs meet
    per-product review sums, so a review counts once per category.
    """
    under = (leaf_categories.join(closure.select(F.col("child_id").alias("leaf_category"),
                                                 F.col("parent_id").alias("category_id")), "leaf_category")
             .select("asin", "category_id").distinct())
    sums = reviews.groupBy(F.col("product").alias("asin")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("rating").cast("bigint").alias("s"), F.count("rating").alias("n"))
    return (under.join(sums, "asin", "left")
            .groupBy("category_id")
            .agg(F.count(F.lit(1)).alias("product_count"),
                 F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("review_count"),
                 (F.sum("s") / F.sum("n")).cast("double").alias("avg_rating")))


CATEGORY_ROLLUP_REVIEWS_SQL = f"""
WITH links AS ({PRODUCT_LEAF_CATEGORIES_SQL}), closure AS ({CATEGORY_CLOSURE_SQL}),
under AS (SELECT DISTINCT l.asin, c.parent_id AS category_id FROM links l JOIN closure c ON c.child_id = l.leaf_category),
r AS (SELECT product, count(*) AS n, sum(rating) AS s, count(rating) AS k FROM reviews GROUP BY product)
SELECT u.category_id, count(*) AS product_count, CAST(coalesce(sum(r.n), 0) AS BIGINT) AS review_count,
       sum(r.s) / sum(r.k) AS avg_rating
FROM under u LEFT JOIN r ON r.product = u.asin GROUP BY u.category_id"""


REVIEWER_COHORT_RETENTION_SQL = """
WITH y AS (SELECT DISTINCT customer_id, year(review_date) AS y FROM reviews WHERE review_date IS NOT NULL),
c AS (SELECT customer_id, min(y) AS cohort_year FROM y GROUP BY customer_id),
s AS (SELECT cohort_year, count(*) AS cohort_size FROM c GROUP BY cohort_year)
SELECT cohort_year, CAST(y - cohort_year AS INTEGER) AS years_since, count(*) AS active_customers, any_value(cohort_size) AS cohort_size,
       count(*) / any_value(cohort_size) AS share
FROM y JOIN c USING (customer_id) JOIN s USING (cohort_year) GROUP BY cohort_year, y"""


def reviewer_cohort_retention(reviews: DataFrame) -> DataFrame:
    """Customers by year of their first review, and how many of them write in each later year."""
    years = (reviews.where(F.col("review_date").isNotNull())
             .groupBy("customer_id").agg(F.collect_set(F.year("review_date")).alias("years")))
    active = (years.select(F.array_min("years").alias("cohort_year"), F.explode("years").alias("year"))
              .groupBy("cohort_year", (F.col("year") - F.col("cohort_year")).alias("years_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    # All of a cohort are active in its first year; the window holds one row per year.
    size = F.max(F.when(F.col("years_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_year"))
    return active.select("cohort_year", "years_since", "active_customers", size.alias("cohort_size"),
                         (F.col("active_customers") / size).alias("share"))


SIMILAR_LINK_SUPPORT_SQL = f"""
WITH l AS (SELECT * FROM ({RESOLVE_SIMILAR_SQL}) WHERE product_asin <> similar_asin),
r AS (SELECT DISTINCT product, customer_id FROM reviews),
n AS (SELECT product, count(*) AS n FROM r GROUP BY product),
b AS (SELECT product_asin, similar_asin, count(*) AS c FROM l JOIN r a ON a.product = product_asin
      JOIN r t ON t.product = similar_asin AND t.customer_id = a.customer_id GROUP BY ALL)
SELECT l.product_asin, l.similar_asin, coalesce(s.n, 0) AS source_reviewers, coalesce(t.n, 0) AS target_reviewers,
       coalesce(b.c, 0) AS common_reviewers, coalesce(b.c, 0) / s.n AS share
FROM l LEFT JOIN n s ON s.product = l.product_asin LEFT JOIN n t ON t.product = l.similar_asin
LEFT JOIN b ON b.product_asin = l.product_asin AND b.similar_asin = l.similar_asin"""


def similar_link_support(links: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per similar-product link, how many customers reviewed the one, the other and both.

    Only the reviewers of a link's less reviewed product are listed and looked up at the
    other, so a popular product that many others link to is never multiplied by its links.
    """
    reviewers = reviews.select("product", "customer_id").distinct()
    sizes = reviewers.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    counted = (links.where(F.col("product_asin") != F.col("similar_asin"))
               .join(sizes.select(F.col("product").alias("product_asin"), F.col("n").alias("source_reviewers")), "product_asin", "left")
               .join(sizes.select(F.col("product").alias("similar_asin"), F.col("n").alias("target_reviewers")), "similar_asin", "left")
               .fillna(0, ["source_reviewers", "target_reviewers"]))
    from_source = F.col("source_reviewers") <= F.col("target_reviewers")
    common = (counted.select("product_asin", "similar_asin",
                             F.when(from_source, F.col("product_asin")).otherwise(F.col("similar_asin")).alias("product"),
                             F.when(from_source, F.col("similar_asin")).otherwise(F.col("product_asin")).alias("other"))
              .join(reviewers, "product")
              .join(reviewers.select(F.col("product").alias("other"), "customer_id"), ["other", "customer_id"], "left_semi")
              .groupBy("product_asin", "similar_asin").agg(F.count(F.lit(1)).alias("common_reviewers")))
    return (counted.join(common, ["product_asin", "similar_asin"], "left").fillna(0, ["common_reviewers"])
            .select("product_asin", "similar_asin", "source_reviewers", "target_reviewers", "common_reviewers",
                    F.try_divide("common_reviewers", "source_reviewers").alias("share")))

"""One entry point per query: each reads the input relations of ``tables_dir``
and returns a lazy DataFrame.  Parameters default to the reports' usual values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prodlens.operators import affinity, fair_ratings, pages
from prodlens.operators import catalog as cat
from prodlens.operators import communities as com
from prodlens.operators import deliveries as deliv
from prodlens.operators import dump as dp
from prodlens.operators import graph as gr
from prodlens.operators import integrity as integ
from prodlens.operators import learning as learn
from prodlens.operators import similarity as sim
from prodlens.operators import totals as tot
from prodlens.operators import categories as catg
from prodlens.operators import reports as rep
from prodlens.operators import reviews as rv
from prodlens import schemas
from prodlens.plans import dashboard as dash
from prodlens.plans import ingest as ingest_plan
from prodlens.plans import merge
from prodlens.plans import named_tables as named
from prodlens.plans import releases
from prodlens.plans import sql_reports as sqlr
from prodlens.plans import sql_views as sqlv
from prodlens.plans import staging
from prodlens.plans.totals import StoredTotals
from prodlens.session import fresh_path
from prodlens.sources import staging_csv
from prodlens.sources.tables import Tables, table_path
from prodlens.streaming import core as st_core
from prodlens.streaming import dump as st_dump
from prodlens.streaming import reviews as st_reviews


def catalog_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.catalog_products(Tables(spark, tables_dir).products)


def resolve_similar(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cat.resolve_similar(t.similar_raw, t.products)


def dangling_similar_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cat.dangling_similar_edges(t.similar_raw, t.products)


def discontinued_similar_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cat.discontinued_similar_targets(t.similar_raw, cat.catalog_products(t.products))


def similar_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-degree over resolved links, registered as the ``similar_count`` view."""
    df = cat.similar_count(resolve_similar(spark, tables_dir))
    df.createOrReplaceTempView("similar_count")
    return spark.table("similar_count")


def similar_in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.similar_in_degree(resolve_similar(spark, tables_dir))


def load_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.load_totals(Tables(spark, tables_dir).products)


def category_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catg.category_nodes(Tables(spark, tables_dir).category_paths)


def category_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catg.category_dimension(Tables(spark, tables_dir).category_paths)


def category_lookup(spark: SparkSession, tables_dir: str,
                    category_id: str = catg.DEFAULT_CATEGORY_ID) -> DataFrame:
    return catg.category_lookup(category_dimension(spark, tables_dir), category_id)


def category_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catg.category_closure(Tables(spark, tables_dir).category_paths)


def product_leaf_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catg.product_leaf_categories(Tables(spark, tables_dir).category_paths)


def duplicate_category_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catg.duplicate_category_links(Tables(spark, tables_dir).category_paths)


def category_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf categories per product, registered as the ``category_count`` view."""
    df = catg.category_count(product_leaf_categories(spark, tables_dir))
    df.createOrReplaceTempView("category_count")
    return spark.table("category_count")


def conflicting_category_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = Tables(spark, tables_dir).category_paths
    return catg.conflicting_category_names(paths, catg.category_dimension(paths))


def top_reviews_best(spark: SparkSession, tables_dir: str, asin: str = rep.DEFAULT_ASIN, k: int = 5) -> DataFrame:
    return rep.top_reviews_best(Tables(spark, tables_dir).reviews, asin, k, "helpful")


def top_reviews_worst(spark: SparkSession, tables_dir: str, asin: str = rep.DEFAULT_ASIN, k: int = 5) -> DataFrame:
    return rep.top_reviews_worst(Tables(spark, tables_dir).reviews, asin, k, "helpful")


def top_reviews_best_votes(spark: SparkSession, tables_dir: str, asin: str = rep.DEFAULT_ASIN,
                           k: int = 5) -> DataFrame:
    return rep.top_reviews_best(Tables(spark, tables_dir).reviews, asin, k, "votes")


def top_reviews_worst_votes(spark: SparkSession, tables_dir: str, asin: str = rep.DEFAULT_ASIN,
                            k: int = 5) -> DataFrame:
    return rep.top_reviews_worst(Tables(spark, tables_dir).reviews, asin, k, "votes")


def better_selling_similar(spark: SparkSession, tables_dir: str, asin: str = rep.DEFAULT_ASIN) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rep.better_selling_similar(cat.resolve_similar(t.similar_raw, t.products),
                                      cat.catalog_products(t.products), asin)


def better_selling_similar_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rep.better_selling_similar_all(cat.resolve_similar(t.similar_raw, t.products),
                                          cat.catalog_products(t.products))


def daily_rating(spark: SparkSession, tables_dir: str, asin: str = rep.DEFAULT_ASIN) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rep.daily_rating(t.reviews, t.products, asin)


def best_sellers_per_group(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return rep.best_sellers_per_group(cat.catalog_products(Tables(spark, tables_dir).products), k)


def most_helpful_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rep.most_helpful_products(t.reviews, cat.catalog_products(t.products), k, "helpful")


def most_helpful_products_votes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rep.most_helpful_products(t.reviews, cat.catalog_products(t.products), k, "votes")


def _most_helpful_categories(spark, tables_dir, k, metric):
    t = Tables(spark, tables_dir)
    paths = t.category_paths
    return rep.most_helpful_categories(t.reviews, cat.catalog_products(t.products),
                                       catg.product_leaf_categories(paths), catg.category_dimension(paths),
                                       k, metric)


def most_helpful_categories(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return _most_helpful_categories(spark, tables_dir, k, "helpful")


def most_helpful_categories_votes(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return _most_helpful_categories(spark, tables_dir, k, "votes")


def top_reviewers_per_group(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rep.top_reviewers_per_group(t.reviews, cat.catalog_products(t.products), k)


def rating_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews and mean rating per product, registered as the ``rating_count`` view."""
    df = rep.rating_count(Tables(spark, tables_dir).reviews)
    df.createOrReplaceTempView("rating_count")
    return spark.table("rating_count")


def clean_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rv.clean_reviews(t.reviews, t.products)


def duplicate_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.duplicate_reviews(Tables(spark, tables_dir).reviews)


def late_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.late_reviews(Tables(spark, tables_dir).reviews)


def daily_rating_all_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rv.daily_rating_all_products(t.reviews, t.products)


def cumulative_daily_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rv.cumulative_daily_rating(t.reviews, t.products)


def customer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.customer_activity(Tables(spark, tables_dir).reviews)


def group_monthly_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rv.group_monthly_rating(t.reviews, cat.catalog_products(t.products))


def rating_histogram_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rv.rating_histogram_per_group(t.reviews, cat.catalog_products(t.products))


def helpful_ratio_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rv.helpful_ratio_per_product(t.reviews, cat.catalog_products(t.products))


def review_count_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rv.review_count_mismatch(t.reviews, cat.catalog_products(t.products))


def product_review_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rv.product_review_summary(
        cat.catalog_products(t.products), t.reviews,
        cat.similar_count(cat.resolve_similar(t.similar_raw, t.products)),
        catg.category_count(catg.product_leaf_categories(t.category_paths)))


def top_reviews_all_products(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return rv.top_reviews_all_products(Tables(spark, tables_dir).reviews, k)


def similar_group_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rv.similar_group_matrix(cat.resolve_similar(t.similar_raw, t.products),
                                   cat.catalog_products(t.products))


def sales_rank_deciles_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.sales_rank_deciles_per_group(cat.catalog_products(Tables(spark, tables_dir).products))


def approx_votes_quantiles_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rv.votes_quantiles_per_group(t.reviews, cat.catalog_products(t.products))


def approx_reviewers_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rv.distinct_reviewers_per_group(t.reviews, cat.catalog_products(t.products))


def approx_heavy_reviewers(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    return rv.heavy_reviewers(Tables(spark, tables_dir).reviews, share)


def review_sample_per_group(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                            seed: int = 7) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rv.review_sample_per_group(t.reviews, cat.catalog_products(t.products), fraction, seed)


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return integ.check_primary_keys(t.products, t.reviews, t.similar_raw, t.category_paths)


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return integ.check_foreign_keys(t.products, t.reviews, t.similar_raw, t.category_paths)


def check_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return integ.check_domains(t.products, t.reviews, t.similar_raw, t.category_paths)


def _parsed(spark: SparkSession, tables_dir: str) -> dp.ParsedDump:
    return dp.ParsedDump(Tables(spark, tables_dir).meta_lines)


def dump_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).dump_records()


def malformed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).malformed_records()


def extract_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).products()


def extract_similar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).similar()


def extract_category_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).category_paths()


def review_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).review_header()


def declared_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).declared_counters()


def extract_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).reviews()


def reciprocal_similar_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.reciprocal_similar_pairs(Tables(spark, tables_dir).similar_raw)


def two_hop_similar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.two_hop_similar(resolve_similar(spark, tables_dir))


def similar_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return gr.similar_components(cat.resolve_similar(t.similar_raw, t.products), t.products)


def similar_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return com.similar_communities(cat.resolve_similar(t.similar_raw, t.products), t.products)


def similar_hop_distance(spark: SparkSession, tables_dir: str, asin: str = rep.DEFAULT_ASIN) -> DataFrame:
    return gr.similar_hop_distance(resolve_similar(spark, tables_dir), asin)


def similar_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return gr.similar_pagerank(cat.resolve_similar(t.similar_raw, t.products), t.products)


def title_near_duplicates(spark: SparkSession, tables_dir: str, threshold: float = 0.9) -> DataFrame:
    return sim.title_near_duplicates(cat.catalog_products(Tables(spark, tables_dir).products), threshold)


def _written(spark: SparkSession, df: DataFrame, name: str, sort_by: str | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and read it back."""
    path = fresh_path(spark, name)
    if sort_by:
        # Range-partitioned and sorted: a lookup by key reads one file's row groups.
        df = df.repartitionByRange(sort_by).sortWithinPartitions(sort_by)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def catalog_products_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension, written as the products table of a validated catalog."""
    return _written(spark, catalog_products(spark, tables_dir), "products", sort_by="asin")


def resolve_similar_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved links, written as the similar_products table."""
    return _written(spark, resolve_similar(spark, tables_dir), "similar_products")


def clean_reviews_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reviews; orphan reviews are written to a quarantine table first."""
    t = Tables(spark, tables_dir)
    rv.orphan_reviews(t.reviews, t.products).write.mode("overwrite").parquet(
        fresh_path(spark, "reviews_quarantine"))
    return _written(spark, rv.clean_reviews(t.reviews, t.products), "clean_reviews")


def top_reviews_all_products_written(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Best and worst reviews of every product, written range-partitioned by product."""
    return _written(spark, top_reviews_all_products(spark, tables_dir, k), "product_pages", sort_by="product")


def malformed_records_quarantined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Faulty dump records, written to a quarantine table."""
    return _written(spark, malformed_records(spark, tables_dir), "dump_quarantine")


def nested_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested product rows, written as one data set and read back."""
    return _written(spark, _parsed(spark, tables_dir).nested(), "nested_products")


def catalog_ingest(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Parse the dump lines into a validated catalog written under the shared folder."""
    return ingest_plan.ingest(spark, Tables(spark, tables_dir).meta_lines, fresh_path(spark, "catalog"), strict)


def product_pages(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """One JSON document per catalog product, written and read back."""
    t, out = Tables(spark, tables_dir), out or fresh_path(spark, "product_pages")
    pages.product_pages(cat.catalog_products(t.products), t.reviews, cat.resolve_similar(t.similar_raw, t.products), t.category_paths) \
        .write.mode("overwrite").json(out)
    return spark.read.schema(pages.SCHEMA).json(out)


def co_reviewed_products(spark: SparkSession, tables_dir: str, min_common: int = 3) -> DataFrame:
    t = Tables(spark, tables_dir)
    return affinity.co_reviewed_products(t.reviews, t.products, cat.resolve_similar(t.similar_raw, t.products), min_common)


def adjusted_product_ratings(spark: SparkSession, tables_dir: str, weight: float = 5.0) -> DataFrame:
    return fair_ratings.adjusted_product_ratings(clean_reviews(spark, tables_dir), weight)


def catalog_release(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish both deliveries as releases of one catalog; returns what each release changed."""
    t, root = Tables(spark, tables_dir), root or fresh_path(spark, "releases")
    releases.publish(spark, t.meta_lines, root, "first")
    releases.publish(spark, t.meta_lines_later, root, "later")
    return releases.release_history(spark, root)


def review_totals(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Totals of the reviews held after both deliveries, kept as a stored table."""
    t = Tables(spark, tables_dir)
    stored = StoredTotals(spark, root or fresh_path(spark, "review_totals"))
    stored.start(t.reviews)
    stored.deliver("first", t.meta_lines)
    stored.deliver("later", t.meta_lines_later)
    return stored.current()


def staging_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    rels = staging.staged_relations(t.products, t.reviews, t.similar_raw, t.category_paths)
    return staging.export(spark, rels, fresh_path(spark, "staging_csv"))


def staging_csv_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    rels = staging.staged_relations(t.products, t.reviews, t.similar_raw, t.category_paths)
    csv_dir = fresh_path(spark, "staging_csv")
    staging_csv.export_tables(rels, csv_dir)
    return staging.import_tables(spark, rels, csv_dir, fresh_path(spark, "staging_load"))


def catalog_merge_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = fresh_path(spark, "merged_catalog")
    merge.merge_delivery(t.products, t.reviews, t.meta_lines, out)
    return spark.read.schema(schemas.PRODUCTS).parquet(f"{out}/products")


def catalog_dashboard(spark: SparkSession, tables_dir: str, asin: str = rep.DEFAULT_ASIN) -> DataFrame:
    """Write the eight reports of one product; the catalog and review totals they share are written once before."""
    t = Tables(spark, tables_dir)
    catalog = _written(spark, cat.catalog_products(t.products), "dashboard_catalog")
    totals = tot.review_totals(t.reviews).select("product", "customer_id", "review_count", "helpful_count", "helpful_sum")
    totals = _written(spark, totals, "dashboard_totals")
    return dash.deliver(dash.dashboard(catalog, t.reviews, t.similar_raw, t.category_paths, totals, asin),
                        fresh_path(spark, "dashboard"))


def catalog_sql_views(spark: SparkSession, tables_dir: str, product_group: str = "Book",
                      max_rank: int = 100_000) -> DataFrame:
    t = Tables(spark, tables_dir)
    sqlv.register_catalog(spark, t.products, t.reviews, t.similar_raw, t.category_paths)
    return sqlv.query(spark, sqlv.GROUP_OVERVIEW_SQL, product_group=product_group, max_rank=max_rank)


def sql_report_functions(spark: SparkSession, tables_dir: str, sellers: int = 10, reviews: int = 5) -> DataFrame:
    """The best reviews of each group's best sellers, as one SQL statement that calls two reports."""
    t = Tables(spark, tables_dir)
    sqlr.register_reports(spark, t.products, t.reviews, t.similar_raw, t.category_paths)
    return sqlv.query(spark, sqlr.BEST_REVIEWS_OF_BEST_SELLERS_SQL, sellers=sellers, reviews=reviews)


def _stream_dirs(spark: SparkSession, name: str, base: str | None) -> tuple[str, str]:
    """Output and checkpoint folders; a stream given the same ``base`` again resumes there."""
    base = base or fresh_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def stream_rating_count(spark: SparkSession, tables_dir: str,
                        base: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Review counts per product kept current from a stream over the reviews files."""
    src = st_core.file_stream(spark, table_path(tables_dir, "reviews"), schemas.REVIEWS, files_per_batch)
    out, ckpt = _stream_dirs(spark, "stream_rating_count", base)
    return st_reviews.stream_rating_count(src, out, ckpt)


def stream_group_reviewers(spark: SparkSession, tables_dir: str, k: int = 10,
                           base: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Top reviewers per group kept current from a review stream and the static catalog."""
    src = st_core.file_stream(spark, table_path(tables_dir, "reviews"), schemas.REVIEWS, files_per_batch)
    out, ckpt = _stream_dirs(spark, "stream_group_reviewers", base)
    return st_reviews.stream_group_reviewers(src, cat.catalog_products(Tables(spark, tables_dir).products),
                                             out, ckpt, k)


def stream_daily_rating_watermark(spark: SparkSession, arrivals: str, lateness_days: int = 30,
                                  base: str | None = None, files_per_batch: int | None = None, tasks: int | None = None) -> DataFrame:
    """Daily mean rating per product of reviews landing in the folder ``arrivals``, closing days after a lateness allowance.

    ``tasks`` is over how many tasks the open days are dealt; a stream keeps the number of its first run.
    """
    src = st_core.file_stream(spark, arrivals, st_reviews.ARRIVALS, files_per_batch)
    out, ckpt = _stream_dirs(spark, "stream_daily_rating", base)
    return st_reviews.stream_daily_rating_watermark(src, out, ckpt, lateness_days, tasks)


def stream_dump_ingest(spark: SparkSession, tables_dir: str,
                       base: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Products parsed from dump-line files as they arrive, each file once."""
    src = st_core.file_stream(spark, table_path(tables_dir, "meta_lines"), schemas.META_LINES, files_per_batch)
    out, ckpt = _stream_dirs(spark, "stream_dump_ingest", base)
    return st_dump.stream_dump_ingest(src, out, ckpt)


def stream_growing_dump(spark: SparkSession, pieces: str, base: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Products and ratings of dump files that arrive in ``pieces``, a folder of Parquet files cut after any line."""
    out, ckpt = _stream_dirs(spark, "stream_growing_dump", base)
    return st_dump.follow_dump(st_core.file_stream(spark, pieces, schemas.META_LINES, files_per_batch), out, ckpt)


def rating_recommender(spark: SparkSession, tables_dir: str, top_n: int = 10) -> DataFrame:
    t = Tables(spark, tables_dir)
    return learn.rating_recommender(t.reviews, cat.catalog_products(t.products), top_n)


def helpful_vote_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return learn.helpful_vote_model(t.reviews, cat.catalog_products(t.products))


def product_group_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return learn.product_group_classifier(cat.catalog_products(t.products), t.category_paths)


def category_rollup_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    paths = t.category_paths
    return rv.category_rollup_reviews(catg.product_leaf_categories(paths), catg.category_closure(paths), t.reviews)


def category_path_depth_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return catg.category_path_depth_profile(t.category_paths, cat.catalog_products(t.products))


def reviewer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.reviewer_cohort_retention(Tables(spark, tables_dir).reviews)


def similar_link_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.similar_link_support(resolve_similar(spark, tables_dir), Tables(spark, tables_dir).reviews)


def delivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return deliv.delivery_changes(dp.ParsedDump(t.meta_lines), dp.ParsedDump(t.meta_lines_later))


def catalog_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each product over the catalog and two deliveries, written as a table."""
    t = Tables(spark, tables_dir)
    first, later = dp.ParsedDump(t.meta_lines), dp.ParsedDump(t.meta_lines_later)
    for name, parsed in (("first", first), ("later", later)):
        parsed.malformed_records().write.parquet(fresh_path(spark, f"{name}_quarantine"))
    return _written(spark, deliv.version_history([
        ("catalog", cat.catalog_products(t.products)),
        ("first", ingest_plan.first_record_per_key(first.products_in_order())),
        ("later", ingest_plan.first_record_per_key(later.products_in_order()))]), "product_versions")


def catalog_schema_create(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Store the catalog's tables at ``location`` and describe them as another session finds them."""
    t = Tables(spark, tables_dir)
    location = location or fresh_path(spark, "named_catalog")
    named.create_catalog(t.products, t.reviews, t.similar_raw, t.category_paths, location)
    return named.describe_catalog(spark, location)


def category_full_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catg.category_full_closure(Tables(spark, tables_dir).category_paths)

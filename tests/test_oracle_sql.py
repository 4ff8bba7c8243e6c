"""Every query with reference SQL gives the same rows as DuckDB on the same tables."""

import os

import pytest

from prodlens import jobs
from prodlens.operators import affinity
from prodlens.operators import catalog as cat
from prodlens.operators import categories as catg
from prodlens.operators import dump as dp
from prodlens.operators import graph as gr
from prodlens.operators import integrity as integ
from prodlens.operators import reports as rep
from prodlens.operators import reviews as rv
from prodlens.operators import similarity as sim
from tests.compare import duckdb_rows, same_rows

CASES = [
    ("catalog_products", cat.CATALOG_PRODUCTS_SQL), ("resolve_similar", cat.RESOLVE_SIMILAR_SQL),
    ("dangling_similar_edges", cat.DANGLING_SIMILAR_EDGES_SQL),
    ("discontinued_similar_targets", cat.DISCONTINUED_SIMILAR_TARGETS_SQL),
    ("similar_count", cat.SIMILAR_COUNT_SQL), ("similar_in_degree", cat.SIMILAR_IN_DEGREE_SQL),
    ("load_totals", cat.LOAD_TOTALS_SQL), ("category_nodes", catg.CATEGORY_NODES_SQL),
    ("category_dimension", catg.CATEGORY_DIMENSION_SQL), ("category_lookup", catg.CATEGORY_LOOKUP_SQL),
    ("category_closure", catg.CATEGORY_CLOSURE_SQL), ("category_full_closure", catg.CATEGORY_FULL_CLOSURE_SQL),
    ("product_leaf_categories", catg.PRODUCT_LEAF_CATEGORIES_SQL),
    ("duplicate_category_links", catg.DUPLICATE_CATEGORY_LINKS_SQL), ("category_count", catg.CATEGORY_COUNT_SQL),
    ("conflicting_category_names", catg.CONFLICTING_CATEGORY_NAMES_SQL),
    ("top_reviews_best", rep.TOP_REVIEWS_BEST_SQL), ("top_reviews_worst", rep.TOP_REVIEWS_WORST_SQL),
    ("top_reviews_best_votes", rep.TOP_REVIEWS_BEST_VOTES_SQL),
    ("top_reviews_worst_votes", rep.TOP_REVIEWS_WORST_VOTES_SQL),
    ("better_selling_similar", rep.BETTER_SELLING_SIMILAR_SQL),
    ("better_selling_similar_all", rep.BETTER_SELLING_SIMILAR_ALL_SQL), ("daily_rating", rep.DAILY_RATING_SQL),
    ("best_sellers_per_group", rep.BEST_SELLERS_PER_GROUP_SQL),
    ("most_helpful_products", rep.MOST_HELPFUL_PRODUCTS_SQL),
    ("most_helpful_products_votes", rep.MOST_HELPFUL_PRODUCTS_VOTES_SQL),
    ("most_helpful_categories", rep.MOST_HELPFUL_CATEGORIES_SQL),
    ("most_helpful_categories_votes", rep.MOST_HELPFUL_CATEGORIES_VOTES_SQL),
    ("top_reviewers_per_group", rep.TOP_REVIEWERS_PER_GROUP_SQL), ("rating_count", rep.RATING_COUNT_SQL),
    ("clean_reviews", rv.CLEAN_REVIEWS_SQL), ("duplicate_reviews", rv.DUPLICATE_REVIEWS_SQL),
    ("late_reviews", rv.LATE_REVIEWS_SQL), ("daily_rating_all_products", rv.DAILY_RATING_ALL_PRODUCTS_SQL),
    ("cumulative_daily_rating", rv.CUMULATIVE_DAILY_RATING_SQL), ("customer_activity", rv.CUSTOMER_ACTIVITY_SQL),
    ("group_monthly_rating", rv.GROUP_MONTHLY_RATING_SQL),
    ("rating_histogram_per_group", rv.RATING_HISTOGRAM_PER_GROUP_SQL),
    ("helpful_ratio_per_product", rv.HELPFUL_RATIO_PER_PRODUCT_SQL),
    ("review_count_mismatch", rv.REVIEW_COUNT_MISMATCH_SQL),
    ("product_review_summary", rv.PRODUCT_REVIEW_SUMMARY_SQL),
    ("top_reviews_all_products", rv.TOP_REVIEWS_ALL_PRODUCTS_SQL),
    ("similar_group_matrix", rv.SIMILAR_GROUP_MATRIX_SQL),
    ("sales_rank_deciles_per_group", rv.SALES_RANK_DECILES_PER_GROUP_SQL),
    ("approx_votes_quantiles_per_group", rv.VOTES_QUANTILES_PER_GROUP_SQL),
    ("approx_heavy_reviewers", rv.HEAVY_REVIEWERS_SQL),
    ("category_rollup_reviews", rv.CATEGORY_ROLLUP_REVIEWS_SQL),
    ("category_path_depth_profile", catg.CATEGORY_PATH_DEPTH_PROFILE_SQL),
    ("co_reviewed_products", affinity.CO_REVIEWED_PRODUCTS_SQL),
    ("reviewer_cohort_retention", rv.REVIEWER_COHORT_RETENTION_SQL),
    ("similar_link_support", rv.SIMILAR_LINK_SUPPORT_SQL),
    ("check_primary_keys", integ.CHECK_PRIMARY_KEYS_SQL), ("check_foreign_keys", integ.CHECK_FOREIGN_KEYS_SQL),
    ("check_domains", integ.CHECK_DOMAINS_SQL),
    ("reciprocal_similar_pairs", gr.RECIPROCAL_SIMILAR_PAIRS_SQL), ("two_hop_similar", gr.TWO_HOP_SIMILAR_SQL),
    ("similar_hop_distance", gr.SIMILAR_HOP_DISTANCE_SQL),
    ("title_near_duplicates", sim.TITLE_NEAR_DUPLICATES_SQL),
    ("dump_records", dp.DUMP_RECORDS_SQL), ("malformed_records", dp.MALFORMED_RECORDS_SQL),
    ("extract_products", dp.EXTRACT_PRODUCTS_SQL), ("extract_similar", dp.EXTRACT_SIMILAR_SQL),
    ("extract_category_paths", dp.EXTRACT_CATEGORY_PATHS_SQL), ("review_header", dp.REVIEW_HEADER_SQL),
    ("declared_counters", dp.DECLARED_COUNTERS_SQL), ("extract_reviews", dp.EXTRACT_REVIEWS_SQL),
]

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, name, sql):
    tables = os.path.join(data_root, scale)
    rows = [tuple(r) for r in getattr(jobs, name)(spark, tables).collect()]
    _, expected = duckdb_rows(tables, sql)
    ok, msg = same_rows(rows, expected)
    assert ok, msg

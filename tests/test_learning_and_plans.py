"""Held-out quality of the learned models, and plan shapes of the reports."""

import datetime
import os
import re
from pathlib import Path

import pytest

import prodlens
from prodlens import jobs
from prodlens.sources.tables import Tables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_plan_without_udfs_or_cartesian_products(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    for name in ["top_reviewers_per_group", "most_helpful_categories", "best_sellers_per_group",
                 "late_reviews", "extract_reviews", "category_closure", "two_hop_similar",
                 "better_selling_similar", "sales_rank_deciles_per_group"]:
        plan = plan_text(getattr(jobs, name)(spark, tables))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_filters_and_columns_reach_the_scan(spark, data_root):
    df = jobs.top_reviews_best(spark, os.path.join(data_root, "sf0.01"))
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(product), EqualTo(product,0012345679)]" in plan
    assert "ReadSchema: struct<review_id:bigint,product:string,rating:int,helpful:int>" in plan


def test_top_k_per_group_limits_before_the_shuffle(spark, data_root):
    plan = plan_text(jobs.best_sellers_per_group(spark, os.path.join(data_root, "sf0.01")))
    assert "WindowGroupLimit" in plan


def test_library_stands_without_its_corpus_part():
    """No module outside the corpus package imports it."""
    package = Path(prodlens.__file__).parent
    sources = [p for p in package.rglob("*.py") if "llm" not in p.relative_to(package).parts]
    assert sources and not [p for p in sources if re.search(r"^\s*(from|import) .*\bllm\b", p.read_text(), re.M)]

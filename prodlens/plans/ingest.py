"""Turn raw dump lines into the validated catalog.

Parse once (the line scan is written and shared by every output), check keys
and references before anything is written, quarantine malformed records, write
the seven tables by overwriting them (so a rerun, also after a stop part way,
leaves the same tables) and register the three views.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlens import schemas
from prodlens.operators import catalog as cat
from prodlens.operators import categories as catg
from prodlens.operators import dump as dp
from prodlens.operators import integrity as integ
from prodlens.operators import reports as rep
from prodlens.sources.dump_text import read_dump_text

TABLE_ORDER = ["products", "reviews", "similar_raw", "categories_names", "categories_products",
               "categories_relations", "similar_products"]


class IntegrityError(RuntimeError):
    """A strict load found key or reference violations; nothing was written."""


@dataclass
class Catalog:
    """The relations of a loaded catalog."""
    products: DataFrame
    reviews: DataFrame
    similar_raw: DataFrame
    categories_names: DataFrame
    categories_products: DataFrame
    categories_relations: DataFrame
    similar_products: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_ORDER}


def first_record_per_key(products_in_order: DataFrame) -> DataFrame:
    """Per asin, the product of its first record in file-name and line order."""
    cols = ["id", "title", "product_group", "sales_rank", "review_number"]
    return (products_in_order.groupBy("asin")
            .agg(F.min_by(F.struct(*cols), F.struct("file", "line_no")).alias("r"))
            .select("r.id", "asin", *[f"r.{c}" for c in cols[1:]]))


def build_catalog(parsed: dp.ParsedDump, lenient: bool = True) -> Catalog:
    """The seven relations of a catalog from a parsed dump (lazy)."""
    products = parsed.products_in_order()
    products = first_record_per_key(products) if lenient else products.select(*cat.PRODUCT_COLUMNS)
    similar_raw = parsed.similar()
    if lenient:
        similar_raw = similar_raw.distinct()
    paths = parsed.category_paths()
    return Catalog(
        products=products,
        reviews=parsed.reviews(),
        similar_raw=similar_raw,
        categories_names=catg.category_dimension(paths),
        categories_products=catg.product_leaf_categories(paths),
        categories_relations=catg.category_closure(paths),
        similar_products=cat.resolve_similar(similar_raw, products),
    )


def violations(parsed: dp.ParsedDump, catalog: Catalog) -> DataFrame:
    """Key, reference and domain violations of the relations a load would write."""
    paths = parsed.category_paths()
    keys = integ.check_primary_keys(catalog.products, catalog.reviews, catalog.similar_raw, paths, rows=parsed.lines.count())
    refs = integ.check_foreign_keys(catalog.products, catalog.reviews, catalog.similar_raw, paths)
    limits = integ.check_domains(catalog.products, catalog.reviews, catalog.similar_raw, paths)
    return (keys.select(F.col("relation").alias("check"), F.col("key_text").alias("value"), "occurrences")
            .unionByName(refs.select(F.col("reference").alias("check"), F.col("missing_value").alias("value"),
                                     "occurrences"))
            .unionByName(limits.select(F.col("column_name").alias("check"), F.lit(None).cast("string").alias("value"),
                                       F.col("violations").alias("occurrences"))))


def register_views(spark: SparkSession, catalog: Catalog) -> None:
    """Register the catalog relations and the three count views by name."""
    for name, df in catalog.tables().items():
        df.createOrReplaceTempView(name)
    cat.similar_count(catalog.similar_products).createOrReplaceTempView("similar_count")
    catg.category_count(catalog.categories_products).createOrReplaceTempView("category_count")
    rep.rating_count(catalog.reviews).createOrReplaceTempView("rating_count")


def read_catalog(spark: SparkSession, out_dir: str) -> Catalog:
    """A catalog written by :func:`ingest`, read back with its declared schemas."""
    return Catalog(**{name: spark.read.schema(schemas.CATALOG_TABLES[name]).parquet(os.path.join(out_dir, name))
                      for name in TABLE_ORDER})


def write_catalog(spark: SparkSession, meta_lines: DataFrame, out_dir: str, strict: bool = False) -> Catalog:
    """Parse, validate, quarantine and write a catalog; returns its tables as written.

    Strict mode writes nothing and raises :class:`IntegrityError` when a key, reference
    or domain check finds a row; lenient mode keeps the first record per product key and
    one row per repeated link, and writes what the checks find to ``_violations``.
    """
    parsed = dp.ParsedDump(meta_lines).stored()
    catalog = build_catalog(parsed, lenient=not strict)
    found = violations(parsed, catalog)
    if not strict:
        found.write.mode("overwrite").parquet(os.path.join(out_dir, "_violations"))
    elif not found.isEmpty():
        raise IntegrityError("key, reference or domain violations found; nothing written")
    parsed.malformed_records().write.mode("overwrite").parquet(os.path.join(out_dir, "_quarantine"))
    for name, df in catalog.tables().items():
        # Review rows clustered by product: lookups by product skip row groups.
        if name == "reviews":
            df = df.sortWithinPartitions("product", "review_id")
        df.write.mode("overwrite").parquet(os.path.join(out_dir, name))
    return read_catalog(spark, out_dir)


def ingest(spark: SparkSession, meta_lines: DataFrame, out_dir: str, strict: bool = False) -> DataFrame:
    """Load a catalog into a folder (see :func:`write_catalog`) and register its views; returns rows written per table.

    The tables are replaced one by one.  For a folder that others read meanwhile, use :mod:`prodlens.plans.releases`.
    """
    written = write_catalog(spark, meta_lines, out_dir, strict)
    register_views(spark, written)
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in written.tables().items()]
    return reduce(DataFrame.unionByName, counts)


def loaded_products(catalog: Catalog) -> DataFrame:
    """Each loaded product with its number of similar links, leaf categories and reviews."""
    counts = [("similar_links", catalog.similar_raw, "product_asin"),
              ("leaf_categories", catalog.categories_products, "asin"), ("review_rows", catalog.reviews, "product")]
    out = catalog.products
    for name, df, key in counts:
        out = out.join(df.groupBy(F.col(key).alias("asin")).agg(F.count(F.lit(1)).alias(name)), "asin", "left")
    return out.select(*cat.PRODUCT_COLUMNS, *[F.coalesce(name, F.lit(0)).alias(name) for name, _, _ in counts])


def ingest_text(spark: SparkSession, paths: str | list[str], out_dir: str) -> DataFrame:
    """Load dump text files, plain or gzip, into the catalog; returns :func:`loaded_products`."""
    ingest(spark, read_dump_text(spark, paths), out_dir)
    return loaded_products(read_catalog(spark, out_dir))

"""Products that the same customers review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prodlens.session import stored

CO_REVIEWED_PRODUCTS_SQL = """
WITH held AS (SELECT DISTINCT product, customer_id FROM reviews WHERE product IN (SELECT asin FROM products)),
sizes AS (SELECT product, count(*) AS n FROM held GROUP BY product),
pairs AS (
  SELECT a.product AS asin_a, b.product AS asin_b, count(*) AS common FROM held a JOIN held b
  ON a.customer_id = b.customer_id AND a.product < b.product GROUP BY ALL HAVING count(*) >= 3),
links AS (SELECT DISTINCT least(product_asin, similar_asin) AS a, greatest(product_asin, similar_asin) AS b
          FROM similar_raw WHERE similar_asin IN (SELECT asin FROM products))
SELECT p.asin_a, p.asin_b, p.common AS common_reviewers, x.n AS reviewers_a, y.n AS reviewers_b,
       p.common / (x.n + y.n - p.common) AS similarity, l.a IS NOT NULL AS listed
FROM pairs p JOIN sizes x ON x.product = p.asin_a JOIN sizes y ON y.product = p.asin_b
LEFT JOIN links l ON l.a = p.asin_a AND l.b = p.asin_b"""


def co_reviewed_products(reviews: DataFrame, products: DataFrame, links: DataFrame, min_common: int = 3) -> DataFrame:
    """Pairs of catalog products with at least ``min_common`` common reviewers, and whether a link lists them.

    Setting every product's busiest ``min_common`` - 1 customers aside leaves each such pair at least one common
    customer, its least busy one.  Only pairs found through the customers that remain are counted, so
    customers who review everywhere do not pair all their products; those set aside are then looked up
    for the pairs found.  Pairs are many more than reviews, so until they are settled they consist of numbers, given to
    products in the order of their keys.
    """
    named = stored(reviews.select("product", "customer_id").distinct()
                   .join(products.select(F.col("asin").alias("product")).distinct(), "product", "left_semi"), "reviewers")
    keys = stored(named.groupBy("product").agg(F.count(F.lit(1)).alias("n")).orderBy("product")
                  .withColumn("item", F.monotonically_increasing_id()), "reviewed_products")
    # Customers of one product pair nothing.
    busy = stored(named.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.count(F.lit(1)).alias("products")).where("products > 1")
                  .withColumn("customer", F.monotonically_increasing_id()), "busy_customers")
    held = stored(named.join(busy, "customer_id").join(keys, "product").select("item", "customer", "products"), "items_by_customer")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("products"), "customer"))
    aside = stored(held.withColumn("place", place).where(F.col("place") < min_common).select("item", "customer"), "customers_aside")
    held = held.select("item", "customer")

    # Each customer sets one of 64 bits of a product. If the bit of a customer set aside is missing in the other product, they did
    # not review it, and most pairs need no look up.
    bit = F.pmod(F.xxhash64("customer"), F.lit(64)).cast("int")
    bits = held.groupBy("item").agg(F.bit_or(F.expr("shiftleft(1L, CAST(pmod(xxhash64(customer), 64) AS INT))")).alias("bits"))
    put = aside.groupBy("item").agg(F.collect_list("customer").alias("gone"), F.collect_list(bit).alias("gone_bits"))
    rest = held.join(bits.join(put, "item", "left"), "item").where(~F.coalesce(F.array_contains("gone", F.col("customer")), F.lit(False)))
    a, b = (rest.select("customer", *[F.col(c).alias(to) for c, to in (("item", x), ("bits", f"bits_{x}"), ("gone_bits", f"gone_{x}"))]) for x in "ab")
    perhaps = sum((F.coalesce(F.getbit(f"bits_{y}", F.get(f"gone_{x}", F.lit(i))).cast("int"), F.lit(0))
                   for x, y in ("ab", "ba") for i in range(min_common - 1)), F.lit(0))
    found = stored(a.join(b, "customer").where("a < b").select("a", "b", perhaps.alias("perhaps")).groupBy("a", "b", "perhaps")
                   .agg(F.count(F.lit(1)).alias("common")).where(F.col("common") + F.col("perhaps") >= min_common).drop("perhaps"), "pairs_found")
    probes = [found.select("a", "b").join(aside.withColumnRenamed("item", one), one)
              .join(held.withColumnRenamed("item", other), [other, "customer"], "left_semi").select("a", "b", "customer")
              for one, other in ("ab", "ba")]
    more = probes[0].unionByName(probes[1]).distinct().groupBy("a", "b").agg(F.count(F.lit(1)).alias("more"))
    common = F.col("common") + F.coalesce("more", F.lit(0))
    pairs = found.join(more, ["a", "b"], "left").select("a", "b", common.alias("common_reviewers")).where(F.col("common_reviewers") >= min_common)

    for side in "ab":
        pairs = pairs.join(keys.select(F.col("item").alias(side), F.col("product").alias(f"asin_{side}"), F.col("n").alias(f"reviewers_{side}")), side)
    listed = links.select(F.least("product_asin", "similar_asin").alias("asin_a"), F.greatest("product_asin", "similar_asin").alias("asin_b"),
                          F.lit(True).alias("listed")).distinct()
    either = F.col("reviewers_a") + F.col("reviewers_b") - F.col("common_reviewers")
    return pairs.join(listed, ["asin_a", "asin_b"], "left").select(
        "asin_a", "asin_b", "common_reviewers", "reviewers_a", "reviewers_b", (F.col("common_reviewers") / either).alias("similarity"),
        F.coalesce("listed", F.lit(False)).alias("listed"))

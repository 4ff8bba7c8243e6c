"""Product ratings that even out lenient and harsh reviewers.

Every customer has a leniency and every product a quality; together with the overall mean they explain
the ratings with the least squared error, and a weight on their squares keeps few ratings from
counting for much.  The leniencies follow from the qualities, which leaves one linear system with a row
per product.  It is solved by conjugate gradients: a step sends the products' values to their
customers and back, and its result is a stored table.  The ratings lie on the executors' disks, once by customer
and once by product; a lost part is made again from a stored table.
The system's diagonal outweighs the rest of each row by at least the weight, so the largest residual divided
by the weight bounds the error of every product; the steps end when that bound is small enough.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodlens.session import stored

COLUMNS = "product string, rating_count bigint, avg_rating double, adjusted_rating double"


def adjusted_product_ratings(reviews: DataFrame, weight: float = 5.0, error: float = 1e-5, most_steps: int = 1000) -> DataFrame:
    """Per product of ``reviews`` with a rating: ``rating_count``, plain mean and adjusted rating, right within ``error``."""
    rated = reviews.where("rating IS NOT NULL")
    mean = rated.agg(F.avg("rating")).first()[0]
    if mean is None:
        return reviews.sparkSession.createDataFrame([], COLUMNS)
    # All ratings that a customer gave a product count as one row.
    pairs = stored(rated.groupBy("customer_id", "product").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating") - mean).alias("above")), "rating_pairs")
    customers = stored(pairs.groupBy("customer_id").agg((F.sum("n") + weight).alias("size"), F.sum("above").alias("above")), "rating_customers")

    # Dealt both ways once, so that a step moves sums and not the pairs.
    parts = int(reviews.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    of_customer, of_product = (pairs.select("customer_id", "product", "n").repartition(parts, key).persist(StorageLevel.DISK_ONLY)
                               for key in ("customer_id", "product"))

    def explained(by_customer: DataFrame) -> DataFrame:
        """Per product, what the leniencies ``b`` of its customers add up to."""
        return of_customer.join(by_customer, "customer_id").groupBy("product").agg(F.sum(F.col("n") * F.col("b")).alias("part"))

    products = pairs.groupBy("product").agg((F.sum("n") + weight).alias("size"), F.sum("above").alias("above"))
    start = products.join(explained(customers.select("customer_id", (F.col("above") / F.col("size")).alias("b"))), "product")
    residual = F.col("above") - F.col("part")
    state = stored(start.select("product", "size", "above", F.lit(0.0).alias("quality"), residual.alias("residual"),
                                 (residual / F.col("size")).alias("direction")), "rating_step")
    squares = F.sum(F.col("residual") * F.col("residual") / F.col("size"))
    left, worst = state.agg(squares, F.max(F.abs("residual"))).first()
    step = 0
    while worst / weight > error:
        step += 1
        if step > most_steps:
            raise RuntimeError(f"product ratings are still off by up to {worst / weight} after {most_steps} steps")
        sums = of_product.join(state.select("product", "direction"), "product") \
            .groupBy("customer_id").agg(F.sum(F.col("n") * F.col("direction")).alias("sum"))
        back = explained(sums.join(customers, "customer_id").select("customer_id", (F.col("sum") / F.col("size")).alias("b")))
        state = stored(state.join(back, "product").withColumn("image", F.col("size") * F.col("direction") - F.col("part")).drop("part"), "rating_step")
        length = left / state.agg(F.sum(F.col("direction") * F.col("image"))).first()[0]
        state = state.select("product", "size", "above", (F.col("quality") + length * F.col("direction")).alias("quality"),
                             (F.col("residual") - length * F.col("image")).alias("residual"), "direction")
        before = left
        left, worst = state.agg(squares, F.max(F.abs("residual"))).first()
        state = state.withColumn("direction", F.col("residual") / F.col("size") + left / before * F.col("direction"))
    of_customer.unpersist()
    of_product.unpersist()
    count = F.col("size") - weight
    return state.select("product", F.round(count).cast("bigint").alias("rating_count"), (mean + F.col("above") / count).alias("avg_rating"),
                        (mean + F.col("quality")).alias("adjusted_rating"))

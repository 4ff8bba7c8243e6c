"""Streaming review aggregates: counts and mean rating per product, top reviewers per
group, and a watermarked daily rating."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prodlens.schemas import REVIEWS
from prodlens.streaming.core import partial_writer, read_partials, run_available

RATING_PARTIALS = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("rating_sum", T.LongType()),
    T.StructField("rating_n", T.LongType()),
])

GROUP_PARTIALS = T.StructType([
    T.StructField("product_group", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("n", T.LongType()),
])


def rating_partials(batch: DataFrame) -> DataFrame:
    return batch.groupBy("product").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("rating").cast("bigint").alias("rating_sum"),
        F.count("rating").alias("rating_n"))


def stream_rating_count(reviews_stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Run the stream over what has arrived; returns current counts and mean rating per product.

    Late rows need no special care: they are counted in whatever batch they
    arrive, and the final merge of partials is order independent.
    """
    spark = reviews_stream.sparkSession
    run_available(reviews_stream, partial_writer(out_dir, rating_partials), checkpoint)
    return current_rating_count(spark, out_dir)


def current_rating_count(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = read_partials(spark, out_dir, RATING_PARTIALS)
    return parts.groupBy("product").agg(
        F.sum("rows").alias("total_reviews"),
        (F.sum("rating_sum") / F.sum("rating_n")).cast("double").alias("avg_rating"))


def stream_group_reviewers(reviews_stream: DataFrame, catalog: DataFrame, out_dir: str, checkpoint: str,
                           k: int = 10) -> DataFrame:
    """Per-batch (group, customer) counts joined to the static catalog; returns the current top k."""
    groups = catalog.select(F.col("asin").alias("product"), "product_group")

    def partials(batch: DataFrame) -> DataFrame:
        per_product = batch.groupBy("product", "customer_id").agg(F.count(F.lit(1)).alias("c"))
        return (per_product.join(groups, "product")
                .groupBy("product_group", "customer_id").agg(F.sum("c").alias("n")))

    spark = reviews_stream.sparkSession
    run_available(reviews_stream, partial_writer(out_dir, partials), checkpoint)
    return current_group_reviewers(spark, out_dir, k)


def current_group_reviewers(spark: SparkSession, out_dir: str, k: int = 10) -> DataFrame:
    parts = read_partials(spark, out_dir, GROUP_PARTIALS)
    counts = parts.groupBy("product_group", "customer_id").agg(F.sum("n").alias("review_count"))
    # The same ranking and tie-break as the batch report, over merged counts.
    w = Window.partitionBy("product_group").orderBy(F.col("review_count").desc_nulls_first(),
                                                    F.col("customer_id").asc_nulls_last())
    return (counts.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k)
            .select("product_group", "customer_id", "review_count"))


ARRIVALS = T.StructType([*REVIEWS.fields, T.StructField("arrival_day", T.DateType())])

DAILY_RATING_WATERMARK_SQL = """
WITH arrivals AS (SELECT *, max(review_date) OVER (PARTITION BY product ORDER BY review_id) AS arrival_day FROM reviews)
SELECT product, review_date, count(*) AS review_count, avg(rating) AS avg_rating FROM arrivals
WHERE review_date >= arrival_day - 30 GROUP BY product, review_date"""


def end_of_arrivals(spark: SparkSession, last_day: date, lateness_days: int = 30) -> DataFrame:
    """The row that ends a stream of arrivals: no review, but a day so late that all others close."""
    day = last_day + timedelta(days=lateness_days + 2)
    return spark.createDataFrame([(*[None] * 2, day, *[None] * 4, day)], ARRIVALS)


def stream_daily_rating_watermark(arrivals: DataFrame, out_dir: str, checkpoint: str, lateness_days: int = 30,
                                  tasks: int | None = None) -> DataFrame:
    """Daily mean rating per product of reviews that arrive in order of their ``arrival_day``.

    A row dated more than ``lateness_days`` before its arrival day is too late and dropped, whatever batch it comes
    in.  A day closes, and is written once, when the watermark passes it, and at the latest with
    :func:`end_of_arrivals`; as rows come in order of arrival, none that counts comes after that.
    Open days are dealt over ``tasks`` tasks, or the session's number; a later run keeps that of the first.
    Returns the days closed so far.
    """
    spark = arrivals.sparkSession
    timed = (arrivals.where(F.col("review_date") >= F.date_sub("arrival_day", lateness_days))
             .withColumn("event_time", F.col("review_date").cast("timestamp"))
             .withWatermark("event_time", f"{lateness_days} days"))
    daily = (timed.groupBy("product", F.window("event_time", "1 day").alias("day"))
             .agg(F.count(F.lit(1)).alias("review_count"), F.avg("rating").alias("avg_rating"))
             .select("product", F.to_date(F.col("day.start")).alias("review_date"), "review_count", "avg_rating"))
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    try:  # a stream takes over the session's settings when it starts
        spark.conf.set("spark.sql.shuffle.partitions", str(tasks or usual))
        query = (daily.writeStream.format("parquet").outputMode("append")
                 .option("path", out_dir).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    query.awaitTermination()
    # Not sooner: in the stream this filter would move below the watermark and hide the end of arrivals from it.
    return spark.read.schema(daily.schema).parquet(out_dir).where(F.col("product").isNotNull())

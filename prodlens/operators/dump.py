"""Parse the product-metadata dump, given as lines ``(file, line_no, line)``.

A record runs from a line starting ``Id:`` (after stripping white space,
carriage returns included) to the line before the next such line or the end of
its file; each file's first two lines are a header and are skipped.

The parser never gathers a record's lines in one place.  A segmented scan over
``(file, block of line numbers)`` gives every line the start of its record, its
ordinal among the file's non-blank lines and among its category lines, and the
latest ``reviews:`` header at or before it.  Blocks bound every window; the
running values of earlier blocks come from a small per-block summary.  Record
fields are then plain aggregates over header lines (combined map-side), review
and category rows are filters over lines, and dense review ids come from a
second prefix sum over blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prodlens.functions import category as cat
from prodlens.functions import text as tx
from prodlens.session import stored

# Lines per block of the segmented scan; bounds the rows of any one window task.
LINE_BLOCK = 1 << 16

HEADER_LINES = 2

REASONS = ["bad_id", "empty_asin", "empty_sales_rank", "bad_similar_count",
           "similar_count_mismatch", "review_count_mismatch", "bad_review_line"]

_RECORD_KEY = ["file", "rec_start"]


def _prefix_window(order: str):
    return Window.partitionBy("file").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def scan_lines(meta_lines: DataFrame, block: int = LINE_BLOCK) -> DataFrame:
    """Line-level view with record membership and running ordinals.

    Columns: file, line_no, indented, t (stripped), nonblank, is_cat, rec_start,
    cat_at_start, nb_ord, cat_ord, hdr (struct line_no, nb, d: the latest reviews
    header of the same record, or NULL).
    """
    t = tx.strip(F.col("line"))
    lines = (meta_lines.where(F.col("line_no") > HEADER_LINES)
             .select("file", "line_no", F.col("line").startswith(F.lit("   ")).alias("indented"), t.alias("t"))
             .withColumn("blk", F.floor(F.col("line_no") / F.lit(block)))
             .withColumn("nonblank", (F.col("t") != F.lit("")).cast("int"))
             .withColumn("is_cat", F.col("t").startswith(F.lit("|")).cast("int"))
             .withColumn("is_id", F.col("t").startswith(F.lit("Id:")))
             .withColumn("is_hdr", F.col("t").startswith(F.lit("reviews:")))
             .withColumn("d", tx.to_int(F.regexp_extract("t", r"downloaded:\s*(\S+)", 1))))

    within = Window.partitionBy("file", "blk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    local = lines.select(
        "*",
        F.sum("nonblank").over(within).alias("nb_local"),
        F.sum("is_cat").over(within).alias("cat_local"))
    local = local.select(
        "*",
        F.max(F.when(F.col("is_id"), F.struct("line_no", (F.col("cat_local") - F.col("is_cat")).alias("cat"))))
        .over(within).alias("id_local"),
        F.max(F.when(F.col("is_hdr"), F.struct("line_no", F.col("nb_local").alias("nb"), "d")))
        .over(within).alias("hdr_local"))

    blocks = local.groupBy("file", "blk").agg(
        F.sum("nonblank").alias("b_nb"), F.sum("is_cat").alias("b_cat"),
        F.max(F.when(F.col("is_id"), F.struct("line_no", (F.col("cat_local") - F.col("is_cat")).alias("cat"))))
        .alias("b_id"),
        F.max(F.when(F.col("is_hdr"), F.struct("line_no", F.col("nb_local").alias("nb"), "d"))).alias("b_hdr"))
    w = _prefix_window("blk")
    blocks = blocks.select(
        "file", "blk", "b_id", "b_hdr",
        F.coalesce(F.sum("b_nb").over(w), F.lit(0)).alias("nb_before"),
        F.coalesce(F.sum("b_cat").over(w), F.lit(0)).alias("cat_before"))
    blocks = blocks.select(
        "file", "blk", "nb_before", "cat_before",
        F.struct(F.col("b_id.line_no").alias("line_no"), (F.col("b_id.cat") + F.col("cat_before")).alias("cat"))
        .alias("g_id"),
        F.when(F.col("b_hdr").isNotNull(),
               F.struct(F.col("b_hdr.line_no").alias("line_no"), (F.col("b_hdr.nb") + F.col("nb_before")).alias("nb"),
                        F.col("b_hdr.d").alias("d"))).alias("g_hdr"))
    blocks = blocks.select(
        "file", "blk", "nb_before", "cat_before",
        F.max(F.when(F.col("g_id.line_no").isNotNull(), F.col("g_id"))).over(w).alias("id_prev"),
        F.max("g_hdr").over(w).alias("hdr_prev"))

    joined = local.join(blocks, ["file", "blk"])
    id_local_global = F.struct(F.col("id_local.line_no").alias("line_no"),
                               (F.col("id_local.cat") + F.col("cat_before")).alias("cat"))
    hdr_local_global = F.struct(F.col("hdr_local.line_no").alias("line_no"),
                                (F.col("hdr_local.nb") + F.col("nb_before")).alias("nb"),
                                F.col("hdr_local.d").alias("d"))
    rec = F.when(F.col("id_local").isNotNull(), id_local_global).otherwise(F.col("id_prev"))
    hdr = F.when(F.col("hdr_local").isNotNull(), hdr_local_global).otherwise(F.col("hdr_prev"))
    out = joined.select(
        "file", "line_no", "indented", "t", "nonblank", "is_cat", "is_id", "is_hdr",
        rec.alias("rec"), hdr.alias("hdr_any"),
        (F.col("nb_local") + F.col("nb_before")).alias("nb_ord"),
        (F.col("cat_local") + F.col("cat_before")).alias("cat_ord"))
    out = out.where(F.col("rec.line_no").isNotNull())
    return out.select(
        "file", "line_no", "indented", "t", "nonblank", "is_cat", "is_id", "is_hdr",
        F.col("rec.line_no").alias("rec_start"), F.col("rec.cat").alias("cat_at_start"),
        "nb_ord", "cat_ord",
        F.when(F.col("hdr_any.line_no") >= F.col("rec.line_no"), F.col("hdr_any")).alias("hdr"))


def _review_position(lines: DataFrame):
    """1-based position of a non-blank line after its record's reviews header."""
    return F.when((F.col("nonblank") == 1) & F.col("hdr").isNotNull() & (F.col("line_no") > F.col("hdr.line_no")),
                  F.col("nb_ord") - F.col("hdr.nb"))


def review_candidate(lines: DataFrame):
    pos = _review_position(lines)
    return pos.isNotNull() & (pos >= 1) & (pos <= F.col("hdr.d"))


def _first(label_cond, value):
    """Value on the record's first line matching ``label_cond``."""
    return F.min(F.when(label_cond, F.struct(F.col("line_no").alias("l"), value.alias("v"))))["v"]


def records(lines: DataFrame) -> DataFrame:
    """One row per record with its raw fields and fault flags; aggregates only."""
    t = F.col("t")

    def starts(label: str):
        return t.startswith(F.lit(label))

    review_tokens = tx.tokens(t)
    bad_line = review_candidate(lines) & (~F.col("indented") | (F.size(review_tokens) < 9))
    return lines.groupBy(*_RECORD_KEY).agg(
        F.count(F.lit(1)).alias("line_count"),
        _first(F.col("is_id"), tx.after_label(t, "Id:")).alias("id_text"),
        _first(starts("ASIN:"), tx.after_label(t, "ASIN:")).alias("asin"),
        F.max((t == F.lit("discontinued product")).cast("int")).alias("disc"),
        _first(starts("title:"), tx.after_label(t, "title:")).alias("title_text"),
        _first(starts("group:"), tx.after_label(t, "group:")).alias("group_text"),
        _first(starts("salesrank:"), tx.after_label(t, "salesrank:")).alias("rank_text"),
        _first(starts("similar:"), tx.tokens(tx.after_label(t, "similar:"))).alias("similar_tokens"),
        _first(starts("categories:"), tx.after_label(t, "categories:")).alias("categories_text"),
        _first(F.col("is_hdr"), t).alias("hdr_text"),
        F.max("nb_ord").alias("last_nb"),
        F.max(F.col("hdr")).alias("hdr"),
        F.max(bad_line.cast("int")).alias("bad_review"))


def record_faults(recs: DataFrame) -> DataFrame:
    """Fault reasons per record as an array (empty for a faultless record)."""
    disc = F.col("disc") == 1
    sim_n = F.get(F.col("similar_tokens"), 0)
    sim_ok = F.coalesce(tx.is_digits(sim_n), F.lit(False))  # a "similar:" line must have a count, so a bare one is bad
    d = F.col("hdr.d")
    checks = [
        ("bad_id", ~F.coalesce(F.col("id_text").rlike(r"^[0-9]+$"), F.lit(False))),
        ("empty_asin", F.coalesce(F.col("asin"), F.lit("")) == F.lit("")),
        ("empty_sales_rank", ~disc & (F.col("rank_text") == F.lit(""))),
        ("bad_similar_count", ~disc & F.col("similar_tokens").isNotNull() & ~sim_ok),
        ("similar_count_mismatch", ~disc & F.col("similar_tokens").isNotNull() & sim_ok
         & (F.size("similar_tokens") - 1 < sim_n.try_cast("bigint"))),
        ("review_count_mismatch", ~disc & d.isNotNull() & (F.col("last_nb") - F.col("hdr.nb") < d)),
        ("bad_review_line", ~disc & (F.col("bad_review") == 1)),
    ]
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks]))
    return recs.withColumn("reasons", reasons)


def dump_records(lines: DataFrame) -> DataFrame:
    """Every record, malformed ones included: file, line_no, line_count, id_text."""
    return (records(lines).select("file", F.col("rec_start").alias("line_no"),
                                  F.col("line_count").cast("int"), "id_text"))


def malformed_records(recs_with_faults: DataFrame) -> DataFrame:
    """One row per faulty record and reason."""
    return recs_with_faults.select("file", F.col("rec_start").alias("line_no"),
                                   F.explode("reasons").alias("reason"))


def valid_records(recs_with_faults: DataFrame) -> DataFrame:
    return recs_with_faults.where(F.size("reasons") == 0)


def _hdr_field(label: str):
    return F.regexp_extract(F.col("hdr_text"), label + r"\s*(\S+)", 1)


def product_rows(valid: DataFrame, *more: str) -> DataFrame:
    """One product row per valid record, with ``more`` of its columns; discontinued records keep only id and asin."""
    live = F.col("disc") == 0
    return valid.select(
        "file", "rec_start",
        tx.to_long(F.col("id_text")).alias("id"),
        "asin",
        F.when(live, F.nullif("title_text", F.lit(""))).alias("title"),
        F.when(live, F.nullif("group_text", F.lit(""))).alias("product_group"),
        F.when(live, tx.to_int(F.col("rank_text"))).alias("sales_rank"),
        F.when(live, tx.to_int(_hdr_field("total:"))).alias("review_number"), *more)


def extract_products(valid: DataFrame) -> DataFrame:
    return product_rows(valid).drop("file", "rec_start")


def similar_edges(valid: DataFrame) -> DataFrame:
    """One directed edge per key among the first N listed, N being the declared count."""
    n = F.get(F.col("similar_tokens"), 0).try_cast("int")
    keys = F.when(n > 0, F.slice(F.col("similar_tokens"), 2, n))
    return (valid.where(F.col("disc") == 0)
            .select(F.col("asin").alias("product_asin"), F.explode(keys).alias("similar_asin")))


def review_header(valid: DataFrame) -> DataFrame:
    """Declared total, downloaded count and mean rating of records with a reviews line."""
    return (valid.where((F.col("disc") == 0) & F.col("hdr_text").isNotNull())
            .select("asin",
                    tx.to_int(_hdr_field("total:")).alias("review_total"),
                    tx.to_int(_hdr_field("downloaded:")).alias("downloaded"),
                    tx.to_double(_hdr_field("avg rating:")).alias("avg_rating")))


def declared_counters(valid: DataFrame) -> DataFrame:
    """The dump's own counters per valid record; all NULL for a discontinued one."""
    live = F.col("disc") == 0
    return valid.select(
        "asin",
        F.when(live, tx.to_int(F.get(F.col("similar_tokens"), 0))).alias("similar_declared"),
        F.when(live, tx.to_int(F.col("categories_text"))).alias("categories_declared"),
        F.when(live, tx.to_int(_hdr_field("total:"))).alias("review_total"),
        F.when(live, tx.to_int(_hdr_field("downloaded:"))).alias("downloaded"),
        F.when(live, tx.to_double(_hdr_field("avg rating:"))).alias("avg_rating"))


def _asins(recs_with_faults: DataFrame) -> DataFrame:
    return valid_records(recs_with_faults).select(*_RECORD_KEY, "asin", "disc")


def category_path_rows(lines: DataFrame, recs_with_faults: DataFrame) -> DataFrame:
    """Category lines of valid records, shaped like ``category_paths``."""
    paths = (lines.where(F.col("is_cat") == 1)
             .select(*_RECORD_KEY, "line_no", (F.col("cat_ord") - F.col("cat_at_start") - 1).cast("int").alias("path_pos"),
                     F.col("t").alias("path")))
    return paths.join(_asins(recs_with_faults), _RECORD_KEY).where(F.col("disc") == 0) \
        .select(*_RECORD_KEY, "line_no", "asin", "path_pos", "path")


def extract_category_paths(lines: DataFrame, recs_with_faults: DataFrame) -> DataFrame:
    return category_path_rows(lines, recs_with_faults).select("asin", "path_pos", "path")


def review_line_rows(lines: DataFrame, recs_with_faults: DataFrame, block: int = LINE_BLOCK) -> DataFrame:
    """Parsed review lines of valid records, with their dense id in dump order.

    A valid record holds exactly ``downloaded`` review lines (fewer is a fault),
    so a line's id is its record's first id plus its position after the
    reviews header; first ids are a prefix sum over records, not over lines.
    """
    toks = tx.tokens(F.col("t"))
    rows = (lines.where(review_candidate(lines))
            .select(*_RECORD_KEY, "line_no", _review_position(lines).alias("pos"),
                    tx.parse_dump_date(F.get(toks, 0)).alias("review_date"),
                    F.get(toks, 2).alias("customer_id"),
                    tx.to_int(F.get(toks, 4)).alias("rating"),
                    tx.to_int(F.get(toks, 6)).alias("votes"),
                    tx.to_int(F.get(toks, 8)).alias("helpful")))
    firsts = record_first_review_ids(recs_with_faults, block)
    return (rows.join(firsts, _RECORD_KEY)
            .withColumn("review_id", F.col("first_id") + F.col("pos") - 1)
            .withColumnRenamed("asin", "product")
            .drop("first_id", "pos"))


def record_first_review_ids(recs_with_faults: DataFrame, block: int = LINE_BLOCK) -> DataFrame:
    """Per valid live record: asin and the id of its first review line.

    Review counts are summed per (file, block of record starts) and per file.  A
    record's id is the total of earlier files, plus that of earlier blocks of its
    file, plus that of earlier records of its block.
    """
    recs = (valid_records(recs_with_faults).where(F.col("disc") == 0)
            .select(*_RECORD_KEY, "asin", F.greatest(F.coalesce(F.col("hdr.d"), F.lit(0)), F.lit(0)).alias("n"))
            .withColumn("_blk", F.floor(F.col("rec_start") / F.lit(block))))
    sizes = recs.groupBy("file", "_blk").agg(F.sum("n").alias("_n"))
    # Only this running total is unpartitioned: it has one row per file.
    earlier_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = (sizes.groupBy("file").agg(F.sum("_n").alias("_n"))
             .select("file", F.coalesce(F.sum("_n").over(earlier_files), F.lit(0)).alias("_file_off")))
    offsets = (sizes.select("file", "_blk", F.coalesce(F.sum("_n").over(_prefix_window("_blk")), F.lit(0)).alias("_off"))
               .join(files, "file").select("file", "_blk", (F.col("_off") + F.col("_file_off")).alias("_off")))
    inside = Window.partitionBy("file", "_blk").orderBy("rec_start").rowsBetween(Window.unboundedPreceding, -1)
    return (recs.join(offsets, ["file", "_blk"])
            .select(*_RECORD_KEY, "asin",
                    (F.col("_off") + F.coalesce(F.sum("n").over(inside), F.lit(0))).alias("first_id")))


def extract_reviews(lines: DataFrame, recs_with_faults: DataFrame) -> DataFrame:
    return (review_line_rows(lines, recs_with_faults)
            .select("review_id", "product", "review_date", "customer_id", "rating", "votes", "helpful"))


def nested_products(lines: DataFrame, recs_with_faults: DataFrame) -> DataFrame:
    """One nested row per valid record: similar keys, parsed paths and reviews.

    A record's lists are gathered per record only (never per product key or
    file), ordered by line number.
    """
    valid = valid_records(recs_with_faults)
    prods = product_rows(valid).join(valid.select(*_RECORD_KEY, "disc", "similar_tokens"), _RECORD_KEY)
    n = F.get(F.col("similar_tokens"), 0).try_cast("int")
    prods = prods.withColumn("similar", F.when((F.col("disc") == 0) & (n > 0), F.slice("similar_tokens", 2, n))
                             .otherwise(F.array().cast("array<string>")))
    paths = (category_path_rows(lines, recs_with_faults)
             .groupBy(*_RECORD_KEY)
             .agg(F.array_sort(F.collect_list(F.struct("path_pos", cat.path_nodes(F.col("path")).alias("nodes"))))
                  .alias("p"))
             .select(*_RECORD_KEY, F.transform("p", lambda x: x["nodes"]).alias("categories")))
    revs = (review_line_rows(lines, recs_with_faults)
            .groupBy(*_RECORD_KEY)
            .agg(F.array_sort(F.collect_list(F.struct("line_no", "review_date", "customer_id", "rating", "votes",
                                                      "helpful"))).alias("r"))
            .select(*_RECORD_KEY, F.transform("r", lambda x: F.struct(
                x["review_date"].alias("review_date"), x["customer_id"].alias("customer_id"),
                x["rating"].alias("rating"), x["votes"].alias("votes"), x["helpful"].alias("helpful")))
                .alias("reviews")))
    empty_paths = F.array().cast("array<array<struct<title:string,category_id:string>>>")
    empty_reviews = F.array().cast(
        "array<struct<review_date:date,customer_id:string,rating:int,votes:int,helpful:int>>")
    return (prods.join(paths, _RECORD_KEY, "left").join(revs, _RECORD_KEY, "left")
            .select("id", "asin", (F.col("disc") == 1).alias("discontinued"), "title", "product_group",
                    "sales_rank", "similar",
                    F.coalesce("categories", empty_paths).alias("categories"),
                    F.coalesce("reviews", empty_reviews).alias("reviews")))


class ParsedDump:
    """The parsed forms of one dump, sharing one line scan."""

    def __init__(self, meta_lines: DataFrame, block: int = LINE_BLOCK):
        self.lines = scan_lines(meta_lines, block)
        self.records = record_faults(records(self.lines))

    def stored(self) -> "ParsedDump":
        """Write the line scan and the records once, for callers that derive several tables from them."""
        self.lines = stored(self.lines, "dump_lines")
        self.records = stored(record_faults(records(self.lines)), "dump_records")
        return self

    @property
    def valid(self) -> DataFrame:
        return valid_records(self.records)

    def dump_records(self) -> DataFrame:
        return self.records.select("file", F.col("rec_start").alias("line_no"),
                                   F.col("line_count").cast("int"), "id_text")

    def malformed_records(self) -> DataFrame:
        return malformed_records(self.records)

    def products(self) -> DataFrame:
        return extract_products(self.valid)

    def products_in_order(self) -> DataFrame:
        """Products with the (file, line_no) of their record, for first-record-wins choices."""
        return product_rows(self.valid).withColumnRenamed("rec_start", "line_no")

    def similar(self) -> DataFrame:
        return similar_edges(self.valid)

    def category_paths(self) -> DataFrame:
        return extract_category_paths(self.lines, self.records)

    def category_paths_in_order(self) -> DataFrame:
        return category_path_rows(self.lines, self.records)

    def review_header(self) -> DataFrame:
        return review_header(self.valid)

    def declared_counters(self) -> DataFrame:
        return declared_counters(self.valid)

    def reviews(self) -> DataFrame:
        return extract_reviews(self.lines, self.records)

    def review_rows_in_order(self) -> DataFrame:
        return review_line_rows(self.lines, self.records)

    def nested(self) -> DataFrame:
        return nested_products(self.lines, self.records)


# DuckDB reference text of the dump parser: plain per-file windows over
# meta_lines, used to test the segmented scan above.
_DUMP_BASE_SQL = r"""
l0 AS (
  SELECT file, line_no, line AS raw,
         regexp_replace(line, '^[\s\x{85}\x{A0}\x0B]+|[\s\x{85}\x{A0}\x0B]+$', '', 'g') AS t
  FROM meta_lines WHERE line_no > 2),
l1 AS (
  SELECT *, max(CASE WHEN starts_with(t, 'Id:') THEN line_no END)
              OVER (PARTITION BY file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS rec,
            sum(CASE WHEN t <> '' THEN 1 ELSE 0 END)
              OVER (PARTITION BY file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS nb_ord,
            list_filter(regexp_split_to_array(t, '\s+'), lambda x: x <> '') AS toks
  FROM l0),
l2 AS (
  SELECT *, max(CASE WHEN starts_with(t, 'reviews:') THEN line_no END)
              OVER (PARTITION BY file, rec ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS hdr_line
  FROM l1 WHERE rec IS NOT NULL),
hdrs AS (
  SELECT file, line_no AS hdr_line, nb_ord AS hdr_nb,
         TRY_CAST(nullif(regexp_extract(t, 'downloaded:\s*(\S+)', 1), '') AS INTEGER) AS d
  FROM l2 WHERE starts_with(t, 'reviews:')),
lines AS (
  SELECT l2.*, h.hdr_nb, h.d,
         CASE WHEN t <> '' AND l2.line_no > l2.hdr_line THEN nb_ord - h.hdr_nb END AS pos
  FROM l2 LEFT JOIN hdrs h ON h.file = l2.file AND h.hdr_line = l2.hdr_line),
recs AS (
  SELECT file, rec, count(*) AS line_count,
    first(trim(substr(t, 4), ' ') ORDER BY line_no) FILTER (WHERE starts_with(t, 'Id:')) AS id_text,
    first(regexp_replace(substr(t, 6), '^\s+', '') ORDER BY line_no) FILTER (WHERE starts_with(t, 'ASIN:')) AS asin,
    bool_or(t = 'discontinued product') AS disc,
    first(regexp_replace(substr(t, 7), '^\s+', '') ORDER BY line_no) FILTER (WHERE starts_with(t, 'title:')) AS title_text,
    first(regexp_replace(substr(t, 7), '^\s+', '') ORDER BY line_no) FILTER (WHERE starts_with(t, 'group:')) AS group_text,
    first(regexp_replace(substr(t, 11), '^\s+', '') ORDER BY line_no) FILTER (WHERE starts_with(t, 'salesrank:')) AS rank_text,
    first(toks[2:] ORDER BY line_no) FILTER (WHERE starts_with(t, 'similar:')) AS sim,
    first(regexp_replace(substr(t, 12), '^\s+', '') ORDER BY line_no) FILTER (WHERE starts_with(t, 'categories:')) AS cat_text,
    first(t ORDER BY line_no) FILTER (WHERE starts_with(t, 'reviews:')) AS hdr_text,
    max(d) FILTER (WHERE hdr_line IS NOT NULL AND line_no = hdr_line) AS d,
    max(nb_ord) - max(hdr_nb) FILTER (WHERE line_no = hdr_line) AS after_hdr,
    bool_or(pos BETWEEN 1 AND d AND (NOT starts_with(raw, '   ') OR len(toks) < 9)) AS bad_review
  FROM lines GROUP BY file, rec),
faults AS (
  SELECT file, rec, reason FROM recs, unnest([
    CASE WHEN NOT coalesce(regexp_full_match(id_text, '[0-9]+'), false) THEN 'bad_id' END,
    CASE WHEN coalesce(asin, '') = '' THEN 'empty_asin' END,
    CASE WHEN NOT disc AND rank_text = '' THEN 'empty_sales_rank' END,
    CASE WHEN NOT disc AND sim IS NOT NULL AND NOT coalesce(regexp_full_match(sim[1], '[0-9]+'), false)
         THEN 'bad_similar_count' END,
    CASE WHEN NOT disc AND len(sim) > 0 AND regexp_full_match(sim[1], '[0-9]+')
              AND len(sim) - 1 < TRY_CAST(sim[1] AS BIGINT) THEN 'similar_count_mismatch' END,
    CASE WHEN NOT disc AND d IS NOT NULL AND after_hdr < d THEN 'review_count_mismatch' END,
    CASE WHEN NOT disc AND bad_review THEN 'bad_review_line' END]) u(reason)
  WHERE reason IS NOT NULL),
valid AS (
  SELECT * FROM recs r WHERE NOT EXISTS (SELECT 1 FROM faults f WHERE f.file = r.file AND f.rec = r.rec))"""

DUMP_RECORDS_SQL = f"WITH {_DUMP_BASE_SQL} SELECT file, rec AS line_no, CAST(line_count AS INTEGER) AS line_count, id_text FROM recs"

MALFORMED_RECORDS_SQL = f"WITH {_DUMP_BASE_SQL} SELECT file, rec AS line_no, reason FROM faults"

_INT = r"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END"


def _int_sql(x: str) -> str:
    return _INT.format(x=x)


EXTRACT_PRODUCTS_SQL = f"""WITH {_DUMP_BASE_SQL}
SELECT CAST(id_text AS BIGINT) AS id, asin,
       CASE WHEN NOT disc THEN nullif(title_text, '') END AS title,
       CASE WHEN NOT disc THEN nullif(group_text, '') END AS product_group,
       CASE WHEN NOT disc THEN {_int_sql('rank_text')} END AS sales_rank,
       CASE WHEN NOT disc THEN {_int_sql("regexp_extract(hdr_text, 'total:\\s*(\\S+)', 1)")} END AS review_number
FROM valid"""

EXTRACT_SIMILAR_SQL = f"""WITH {_DUMP_BASE_SQL}
SELECT asin AS product_asin, k AS similar_asin
FROM valid, unnest(sim[2:1 + TRY_CAST(sim[1] AS INTEGER)]) u(k) WHERE NOT disc"""

EXTRACT_CATEGORY_PATHS_SQL = f"""WITH {_DUMP_BASE_SQL}
SELECT v.asin, CAST(row_number() OVER (PARTITION BY l.file, l.rec ORDER BY l.line_no) - 1 AS INTEGER) AS path_pos,
       l.t AS path
FROM lines l JOIN valid v ON v.file = l.file AND v.rec = l.rec WHERE starts_with(l.t, '|') AND NOT v.disc"""

REVIEW_HEADER_SQL = f"""WITH {_DUMP_BASE_SQL}
SELECT asin, {_int_sql("regexp_extract(hdr_text, 'total:\\s*(\\S+)', 1)")} AS review_total,
       {_int_sql("regexp_extract(hdr_text, 'downloaded:\\s*(\\S+)', 1)")} AS downloaded,
       TRY_CAST(regexp_extract(hdr_text, 'avg rating:\\s*(\\S+)', 1) AS DOUBLE) AS avg_rating
FROM valid WHERE hdr_text IS NOT NULL AND NOT disc"""

DECLARED_COUNTERS_SQL = f"""WITH {_DUMP_BASE_SQL}
SELECT asin,
       CASE WHEN NOT disc THEN {_int_sql('sim[1]')} END AS similar_declared,
       CASE WHEN NOT disc THEN {_int_sql('cat_text')} END AS categories_declared,
       CASE WHEN NOT disc THEN {_int_sql("regexp_extract(hdr_text, 'total:\\s*(\\S+)', 1)")} END AS review_total,
       CASE WHEN NOT disc THEN {_int_sql("regexp_extract(hdr_text, 'downloaded:\\s*(\\S+)', 1)")} END AS downloaded,
       CASE WHEN NOT disc THEN TRY_CAST(regexp_extract(hdr_text, 'avg rating:\\s*(\\S+)', 1) AS DOUBLE) END AS avg_rating
FROM valid"""

EXTRACT_REVIEWS_SQL = f"""WITH {_DUMP_BASE_SQL}
SELECT row_number() OVER (ORDER BY l.file, l.line_no) - 1 AS review_id, v.asin AS product,
       CASE WHEN regexp_full_match(l.toks[1], '[0-9]{{1,4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
            THEN TRY_CAST(strptime(l.toks[1], '%Y-%m-%d') AS DATE) END AS review_date,
       l.toks[3] AS customer_id, {_int_sql('l.toks[5]')} AS rating, {_int_sql('l.toks[7]')} AS votes,
       {_int_sql('l.toks[9]')} AS helpful
FROM lines l JOIN valid v ON v.file = l.file AND v.rec = l.rec
WHERE NOT v.disc AND l.pos BETWEEN 1 AND v.d"""

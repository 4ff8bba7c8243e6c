"""The golden five-product dump, parsed from raw text in every encoding variant."""

import datetime
import gzip
import os

import pytest
from pyspark.sql import functions as F

from prodlens.operators import categories as catg
from prodlens.operators.dump import ParsedDump
from prodlens.sources.dump_text import read_dump_text

# A small invented dump; the misspelt review label is deliberate (labels are not checked).
GOLDEN = """# synthetic catalog dump
Total items: 5

Id:   0
ASIN: 0000000000
  discontinued product

Id:   1
ASIN: 000000001X
  title: Café: a "short", history
  group: Book
  salesrank: 500
  similar: 5  0000000002  B000000003  0000000000  0000000004  9999999999
  categories: 2
   |Books[1]|Subjects[2]|History[3]
   |Books[1]|Subjects[2]|Cooking[4]
  reviews: total: 4  downloaded: 3  avg rating: 3.5
    2001-7-8  customer: A1  rating: 5  votes:  10  helpful:   2
    2001-7-8  cutomer: A2  rating: 2  votes:   4  helpful:   4
    2002-12-25  customer:  A1  rating: 5  votes:   6  helpful:   6

Id:   2
ASIN: 0000000002
  title: Second Book
  group: Book
  salesrank: 100
  similar: 1  000000001X
  categories: 1
   |Books[1]|Subjects[2]|History[3]
  reviews: total: 1  downloaded: 1  avg rating: 4
    2003-1-2  customer: A2  rating: 4  votes:   5  helpful:   5

Id:   3
ASIN: B000000003
  title: Guitar Works
  group: Music
  salesrank: -1
  similar: 0
  categories: 1
   |[10]|Williams, John [guitar][11]
  reviews: total: 1  downloaded: 1  avg rating: 1
    2004-3-4  customer: A3  rating: 1  votes:   9  helpful:   0

Id:   4
ASIN: 0000000004
  title: Quiet Game
  group: Video Games
  salesrank: 900
  similar: 0
  categories: 0
  reviews: total: 0  downloaded: 0  avg rating: 0
"""

P = ["0000000000", "000000001X", "0000000002", "B000000003", "0000000004"]


def write_variant(folder, name, text, crlf, gz):
    data = (text.replace("\n", "\r\n") if crlf else text).encode("latin-1")
    path = os.path.join(folder, name + (".gz" if gz else ""))
    if gz:
        with gzip.open(path, "wb") as fh:
            fh.write(data)
    else:
        with open(path, "wb") as fh:
            fh.write(data)
    return path


@pytest.mark.parametrize("crlf", [False, True])
@pytest.mark.parametrize("gz", [False, True])
def test_golden_tables(spark, scratch, crlf, gz):
    path = write_variant(scratch, "golden.txt", GOLDEN, crlf, gz)
    parsed = ParsedDump(read_dump_text(spark, path))
    products = sorted(tuple(r) for r in parsed.products().collect())
    assert products == sorted([
        (0, P[0], None, None, None, None),
        (1, P[1], 'Café: a "short", history', "Book", 500, 4),
        (2, P[2], "Second Book", "Book", 100, 1),
        (3, P[3], "Guitar Works", "Music", -1, 1),
        (4, P[4], "Quiet Game", "Video Games", 900, 0)])
    reviews = sorted(tuple(r) for r in parsed.reviews().collect())
    d = datetime.date
    assert reviews == [
        (0, P[1], d(2001, 7, 8), "A1", 5, 10, 2), (1, P[1], d(2001, 7, 8), "A2", 2, 4, 4),
        (2, P[1], d(2002, 12, 25), "A1", 5, 6, 6), (3, P[2], d(2003, 1, 2), "A2", 4, 5, 5),
        (4, P[3], d(2004, 3, 4), "A3", 1, 9, 0)]
    similar = sorted(tuple(r) for r in parsed.similar().collect())
    assert similar == sorted([(P[1], "0000000002"), (P[1], "B000000003"), (P[1], "0000000000"),
                              (P[1], "0000000004"), (P[1], "9999999999"), (P[2], P[1])])
    paths = parsed.category_paths()
    names = sorted((tuple(r) for r in catg.category_dimension(paths).collect()), key=lambda r: r[1])
    assert names == sorted([("Books", "1"), ("Subjects", "2"), ("History", "3"), ("Cooking", "4"),
                            (None, "10"), ("Williams, John [guitar]", "11")], key=lambda r: r[1])
    leaves = sorted(tuple(r) for r in catg.product_leaf_categories(paths).collect())
    assert leaves == sorted([(P[1], "3"), (P[1], "4"), (P[2], "3"), (P[3], "11")])
    closure = sorted(tuple(r) for r in catg.category_closure(paths).collect())
    selfs = [(x, x, 0) for x in ["1", "2", "3", "4", "10", "11"]]
    assert closure == sorted(selfs + [("1", "2", 1), ("2", "3", 1), ("2", "4", 1), ("10", "11", 1),
                                      ("1", "3", 2), ("1", "4", 2)])
    assert parsed.malformed_records().count() == 0


def test_line_endings_and_compression_agree(spark, scratch):
    outs = []
    for i, (crlf, gz) in enumerate([(False, False), (True, False), (False, True), (True, True)]):
        folder = os.path.join(scratch, str(i))
        os.makedirs(folder)
        write_variant(folder, "dump-a.txt", GOLDEN, crlf, gz)
        outs.append(sorted(tuple(r) for r in ParsedDump(read_dump_text(spark, folder)).dump_records()
                           .drop("file").collect()))
    assert outs[0] == outs[1] == outs[2] == outs[3]


def test_split_size_does_not_change_lines(spark, scratch):
    path = write_variant(scratch, "golden.txt", GOLDEN * 40, False, False)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        small = sorted(tuple(r) for r in read_dump_text(spark, path).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    whole = sorted(tuple(r) for r in read_dump_text(spark, path).collect())
    assert small == whole
    assert [r[1] for r in whole] == list(range(1, len(whole) + 1))


MALFORMED = [
    ("Id:   1\n", "Id:   x\n", "bad_id"),
    ("ASIN: 000000001X\n", "ASIN:\n", "empty_asin"),
    ("  salesrank: 500\n", "  salesrank:\n", "empty_sales_rank"),
    ("  similar: 5  0000000002", "  similar: x  0000000002", "bad_similar_count"),
    ("  similar: 5  0000000002  B000000003  0000000000  0000000004  9999999999", "  similar:", "bad_similar_count"),
    ("  similar: 5  0000000002  B000000003  0000000000  0000000004  9999999999",
     "  similar: 6  0000000002  B000000003  0000000000  0000000004  9999999999", "similar_count_mismatch"),
    ("downloaded: 3", "downloaded: 5", "review_count_mismatch"),
    ("    2001-7-8  customer: A1", "2001-7-8  customer: A1", "bad_review_line"),
]


@pytest.mark.parametrize("old,new,reason", MALFORMED, ids=[m[2] for m in MALFORMED])
def test_malformed_variants(spark, scratch, old, new, reason):
    assert old in GOLDEN
    path = write_variant(scratch, "bad.txt", GOLDEN.replace(old, new, 1), False, False)
    parsed = ParsedDump(read_dump_text(spark, path))
    found = [(r.line_no, r.reason) for r in parsed.malformed_records().collect()]
    assert (8, reason) in found
    asins = {r.asin for r in parsed.products().collect()}
    # The faulty record is left out; the next product is intact.
    assert P[2] in asins and len(asins) == 4
    assert parsed.products().where(F.col("id") == 1).count() == 0

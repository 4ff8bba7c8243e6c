"""Allow and block rules for URLs by a sort-merge range join.

A rule names a host and the beginning of a path, and fits the host with all its
subdomains.  Hosts are written with their labels reversed, so ``example.org/es/``
becomes the key ``org.example`` + path and the URLs it fits form one interval of keys.
A URL is looked up under its own host and each parent domain that has rules.  Keys and
rules are sorted together; one sweep keeps the stack of rules whose interval is open,
nested rules on top, and the top is the longest that fits.

A domain with many URLs is spread over salted copies of its rules, one for every ``AT_ONCE`` URLs.
Equal URLs are judged once.

The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, and
the path from there to the next ``?``, ``#`` or the end.  Null URLs and those without
``://`` have an empty host and path, and fit no rule.  Of two rules with one key,
``block`` wins.  Without a rule a URL gets the default verdict.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlens.llm.tables import read_corpus

RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
DEFAULT = "allow"
AT_ONCE = 100_000


def with_host_and_path(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``."""
    start = F.instr(F.col(url), "://")
    rest = F.when(start > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return urls.withColumns({
        "host": F.coalesce(host, F.lit("")),
        "path": F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit("")),
    })


def sweep(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by domain, salt, path and kind, rules before URLs of the same key:
    give each URL the innermost rule whose interval it lies in."""
    group, stack = None, []
    for rows in batches:
        found = []
        for domain, salt, path, host, verdict in rows.itertuples(index=False, name=None):
            if (domain, salt) != group:
                group, stack = (domain, salt), []
            while stack and not path.startswith(stack[-1][0]):
                stack.pop()
            if verdict is not None:
                stack.append((path, verdict))
            elif stack:
                found.append((host, path, domain, *stack[-1]))
        yield pd.DataFrame(found, columns=["host", "path", "domain", "rule_path", "verdict"])


def judged(urls: DataFrame, rules: DataFrame, default: str = DEFAULT, at_once: int = AT_ONCE) -> DataFrame:
    """``urls`` (with ``host`` and ``path``) with ``rule`` and ``verdict``.

    ``rules`` has ``host, path, verdict`` and may itself be large.  One sweep takes about ``at_once`` URLs.
    """
    reverse = lambda host: F.concat_ws(".", F.reverse(F.split(host, r"\.")))
    rules = rules.select(reverse("host").alias("domain"), "path", "verdict") \
        .groupBy("domain", "path").agg(F.max("verdict").alias("verdict"))
    labels = F.reverse(F.split("host", r"\."))
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat_ws(".", F.slice(labels, 1, n)))
    keys = urls.select("host", "path").distinct().where("host <> ''").select("host", "path", F.explode(parents).alias("domain")) \
        .join(rules.select("domain").distinct(), "domain", "left_semi")
    salts = keys.groupBy("domain").agg(F.ceil(F.count(F.lit(1)) / at_once).cast("int").alias("salts"))
    lookups = keys.join(salts, "domain").select("domain", F.pmod(F.xxhash64("host", "path"), "salts").cast("int").alias("salt"), "path", "host", F.lit(None).cast("string").alias("verdict"))
    intervals = rules.join(salts, "domain").select("domain", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"), "path", F.lit(None).cast("string").alias("host"), "verdict")
    swept = lookups.unionByName(intervals).repartition("domain", "salt") \
        .sortWithinPartitions("domain", "salt", "path", F.col("verdict").isNull()) \
        .mapInPandas(sweep, "host string, path string, domain string, rule_path string, verdict string")
    rule = F.concat(reverse("domain"), "rule_path")
    best = swept.groupBy("host", "path").agg(
        F.max(F.struct(F.length(rule), F.length("domain"), rule.alias("rule"), "verdict")).alias("best"))
    return urls.join(best, ["host", "path"], "left").withColumns({
        "rule": F.col("best.rule"), "verdict": F.coalesce("best.verdict", F.lit(default))}).drop("best")


def page_verdicts(spark: SparkSession, tables_dir: str, rules: Iterable[tuple[str, str, str]] = RULES) -> DataFrame:
    """The verdict on every page's URL."""
    pages = with_host_and_path(read_corpus(spark, tables_dir, "pages").select("page_id", "url"))
    listed = spark.createDataFrame(list(rules), "host string, path string, verdict string")
    return judged(pages.drop("url"), listed).select("page_id", "host", "path", "rule", "verdict")

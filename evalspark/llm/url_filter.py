"""Allow or block urls by host and path rules, and by a list of canonical urls.

The list is screened by a blocked Bloom filter: every listed url sets a few bits
of a single block. The number of blocks follows the length of the list, up to a
bound that keeps the filter small enough to broadcast, and lets most urls leave
without a shuffle. Only possible hits are joined with the list itself, which
removes false positives; a list too long for the bound makes more of them, and the
result stays the same. Everything is DataFrame expressions; no Python runs on the
executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evalspark.llm.common import corpus_table, written

URLS_PER_BLOCK = 16
MOST_BLOCKS = 1 << 20
WORDS = 4

# (verdict, host, start of the path); a rule is reported as host and path together.
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """Text from the end of the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(host: Column, path: Column) -> Column:
    """One spelling for urls that differ in scheme, query, fragment, ``www.`` or a closing slash; null without a host."""
    short = F.regexp_replace(host, r"^www\.", "")
    return F.when(host != "", F.concat(short, F.regexp_replace(path, "/+$", "")))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """Struct of ``verdict`` and ``rule`` of the longest rule that fits, or null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    longest_first = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r[1:]))
    fits = [
        F.when(
            ((host == site) | host.endswith(f".{site}")) & path.startswith(start),
            F.struct(F.lit(verdict).alias("verdict"), F.lit(site + start).alias("rule")),
        )
        for verdict, site, start in longest_first
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<verdict:string,rule:string>")


def filter_blocks(n_urls: int) -> int:
    """Blocks for a list of so many urls: under 1 % false positives up to 16 million urls."""
    return min(MOST_BLOCKS, n_urls // URLS_PER_BLOCK + 1)


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks))


def _bits(url: Column) -> list[Column]:
    """For each 64-bit word of the block, the word with the url's bit set."""
    h = F.xxhash64(url, F.lit("bits"))
    one = F.lit(1).cast("long")
    return [
        F.call_function("shiftleft", one, F.shiftrightunsigned(h, 6 * k).bitwiseAND(F.lit(63)).cast("int"))
        for k in range(WORDS)
    ]


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """Blocked Bloom filter of the column ``canonical_url``: at most ``blocks`` rows of ``WORDS`` 64-bit words."""
    url = F.col("canonical_url")
    rows = listed.where(url.isNotNull()).select(_block(url, blocks).alias("block"), *[b.alias(f"w{k}") for k, b in enumerate(_bits(url))])
    return rows.groupBy("block").agg(*[F.bit_or(f"w{k}").alias(f"w{k}") for k in range(WORDS)])


def screened(urls: DataFrame, listed: DataFrame, blocks: int) -> DataFrame:
    """``urls`` with a column ``possible``: false only if its ``canonical_url`` is not in the list."""
    url = F.col("canonical_url")
    bits = reduce(lambda a, b: a & b, [F.col(f"w{k}").bitwiseAND(b) == b for k, b in enumerate(_bits(url))])
    return (
        urls.withColumn("block", _block(url, blocks))
        .join(F.broadcast(bloom_filter(listed, blocks)), "block", "left")
        .withColumn("possible", F.coalesce(bits & url.isNotNull(), F.lit(False)))
        .select(*urls.columns, "possible")
    )


def listed_urls(urls: DataFrame, listed: DataFrame) -> DataFrame:
    """``urls`` with a column ``listed``: whether its ``canonical_url`` is in the list.

    ``listed`` has a column ``canonical_url`` and may repeat urls or hold null.
    A null url is never listed. The distinct list is written once, as its length
    sizes the filter.
    """
    known = written(listed.select("canonical_url").where("canonical_url IS NOT NULL").distinct(), "listed-urls")
    passed = screened(urls, known, filter_blocks(known.count()))
    hits = passed.where("possible").join(known.withColumn("found", F.lit(True)), "canonical_url", "left")
    return (
        hits.select(*urls.columns, F.coalesce("found", F.lit(False)).alias("listed"))
        .unionByName(passed.where("not possible").select(*urls.columns, F.lit(False).alias("listed")))
    )


def judge_urls(
    pages: DataFrame,
    listed: DataFrame,
    rules: Sequence[tuple[str, str, str]] = RULES,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Verdict for every row: the longest fitting rule's, else block if the url is listed and allow if not.

    Returns page_id, host, path, rule (null if none fits), verdict and listed.
    A null url, or one without ``://``, has an empty host and path, fits no rule
    and is not listed, so it is allowed.
    """
    url = F.col(url_column).cast("string")
    parts = pages.select(F.col(id_column).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"))
    judged = parts.select(
        "*",
        canonical(F.col("host"), F.col("path")).alias("canonical_url"),
        matching_rule(F.col("host"), F.col("path"), rules).alias("fit"),
    )
    return listed_urls(judged, listed).select(
        "page_id",
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"),
        "listed",
    )


def crawl_traps(pages: DataFrame, url_column: str = "url") -> DataFrame:
    """Canonical urls that were fetched under several spellings.

    Tracking parameters and anchors make one such page look like many, so a
    crawl would count its text more than once.
    """
    url = F.col(url_column).cast("string")
    spellings = pages.select(canonical(host_of(url), path_of(url)).alias("canonical_url"), url.alias("url")).distinct()
    counted = spellings.where(F.col("canonical_url").isNotNull()).groupBy("canonical_url").count()
    return counted.where("count > 1").select("canonical_url")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for every page: by the rules, else blocked if its canonical url is a crawl trap."""
    pages = corpus_table(spark, folder, "pages")
    return judge_urls(pages, crawl_traps(pages))

"""Allow or block URLs by rules and by a list of canonical URLs."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headwise.session import materialize

#: A block holds 8 words of 64 bits; a URL sets one bit in each word.
WORDS = 8
#: URLs for each block at which about one in 2,000 others passes the filter.
URLS_PER_BLOCK = 32
#: Most blocks of a filter, 8 MB; a longer list lets more URLs pass to the join.
MOST_BLOCKS = 1 << 17

#: Host and path: what follows the first "://".
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Host of a URL, A-Z in lower case; empty for null or without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, PARTS, 1), ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL before ``?`` and ``#``; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host and path without scheme, query, fragment, ``.html`` or last slash.

    Null for a URL without a host, which therefore is on no list.
    """
    return F.when(url_host(url) != "", F.concat(url_host(url), F.regexp_replace(url_path(url), r"(\.html|/)$", "")))


def _block(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block")


def _bits(key: str) -> list[Column]:
    """The bit that a key sets in each word of its block."""
    drawn = F.xxhash64(F.lit("bits"), key)
    return [F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(drawn, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
        for i in range(WORDS)]


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; else null.

    A rule is (host, path, verdict).  It fits its host and all subdomains if
    the URL's path starts with the rule's path.
    """
    fits = [F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(start),
                   F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
            for name, start, verdict in sorted(rules, key=lambda rule: (-len(rule[0] + rule[1]), rule))]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page's URL.

    A URL that a rule fits gets the rule's verdict.  Any other is blocked if
    its canonical form is in ``listed``, whose column ``url`` holds canonical
    URLs, and allowed otherwise.  Null URLs have an empty host and path and
    are allowed.  Repeated rows are judged one by one; nulls and repeats in
    the list change nothing.

    The list first becomes a Bloom filter of fixed greatest size, which is
    broadcast.  Only URLs that pass it are joined with the list itself, so
    false positives never reach a verdict.
    """
    listed = materialize(listed.select("url").where("url IS NOT NULL").distinct(), "listed-urls")
    blocks = min(MOST_BLOCKS, 1 + listed.count() // URLS_PER_BLOCK)
    words = [f"w{i}" for i in range(WORDS)]
    bloom = F.broadcast(listed.select(_block("url", blocks), *[bit.alias(w) for bit, w in zip(_bits("url"), words)])
                        .groupBy("block").agg(*[F.bit_or(w).alias(w) for w in words]))

    url = F.col("url")
    judged = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), canonical_url(url).alias("key"))
    judged = judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    passes = F.lit(True)
    for bit, word in zip(_bits("key"), words):
        passes &= F.col(word).bitwiseAND(bit) != 0
    probed = (judged.withColumn("block", F.when(F.col("found").isNull() & F.col("key").isNotNull(), _block("key", blocks)))
              .join(bloom, "block", "left").withColumn("possible", F.coalesce(passes, F.lit(False))).drop("block", *words))
    hits = probed.where("possible").join(listed.select(F.col("url").alias("key"), F.lit("block").alias("list")), "key", "left")
    misses = probed.where("NOT possible").withColumn("list", F.lit(None).cast("string"))
    return hits.unionByName(misses).select("page_id", "host", "path", "found.rule", F.coalesce(
        "found.verdict", "list", F.lit("allow")).alias("verdict"))

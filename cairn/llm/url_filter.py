"""Blocks listed web addresses, by rules and by a list of canonical URLs.

The list is packed into a blocked Bloom filter: each URL sets eight bits inside
one 256-bit block, so a look-up touches one row. The filter is capped in size
and always fits a broadcast. It lets most unlisted pages pass at once; possible
hits are then joined with the list itself, which removes the false positives.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (verdict, host, path): the host with all its subdomains, where the path starts so.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))

_WORDS = [f"w{i}" for i in range(8)]


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling per page: no scheme, ``www.``, default port, fragment, tracking parameters or last slash."""
    host = F.regexp_replace(F.regexp_replace(host_of(url), r":(80|443)$", ""), r"^www\.", "")
    query = F.split(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), "&")
    kept = F.array_sort(F.filter(query, lambda p: (p != "") & ~p.rlike(r"^(utm_[^=]*|ref|gclid|fbclid)(=|$)")))
    tail = F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")
    return F.concat(host, F.regexp_replace(path_of(url), r"/+$", ""), tail)


def _rule(rules: Sequence[tuple[str, str, str]], host: Column, path: Column, of) -> Column:
    """``of`` the longest rule that fits, else null; of equally long ones a block."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r[1] + r[2]), r[0] == "block")):
        fits = ((host == rule[1]) | host.endswith("." + rule[1])) & path.startswith(rule[2])
        chosen = F.when(fits, F.lit(of(rule))).otherwise(chosen)
    return chosen


def _bits(url: Column) -> list[Column]:
    """One bit in each of a block's eight 32-bit words."""
    h = F.xxhash64(url, F.lit("bits"))
    return [F.call_function("shiftleft", F.lit(1), F.shiftrightunsigned(h, 5 * i).bitwiseAND(F.lit(31)).cast("int"))
            for i in range(8)]


def bloom_filter(listed: DataFrame, bits_per_url: int = 16, max_blocks: int = 1 << 18) -> tuple[DataFrame, int]:
    """The filter of ``listed`` (canonical) as rows (block, w0 to w7), and its number of blocks.

    Beyond ``max_blocks`` the filter stops growing and lets more unlisted URLs
    through to the exact join; the result stays the same.
    """
    blocks = max(1, min(max_blocks, listed.count() * bits_per_url // 256 + 1))
    block = F.pmod(F.xxhash64("canonical"), F.lit(blocks)).alias("block")
    rows = listed.select(block, *(b.alias(w) for b, w in zip(_bits(F.col("canonical")), _WORDS)))
    return rows.groupBy("block").agg(*(F.bit_or(w).alias(w) for w in _WORDS)), blocks


def judge(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Per row of ``pages`` (page_id, url): page_id, host, path, rule and verdict.

    A fitting rule decides. Without one, a URL whose canonical form is that of
    one in ``listed`` (url) is blocked and any other allowed; so is a null URL
    or one without a host. Repeated pages are judged each, repeated or null
    entries of the list count once or not at all, and an empty list blocks
    nothing. Other columns are ignored.
    """
    wanted = listed.where(host_of(F.col("url")) != "").select(canonical(F.col("url")).alias("canonical")).distinct()
    found, blocks = bloom_filter(wanted)
    host, path = F.col("host"), F.col("path")
    urls = (pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                         canonical(F.col("url")).alias("canonical"))
            .withColumn("rule", _rule(rules, host, path, lambda r: r[1] + r[2]))
            .withColumn("by_rule", _rule(rules, host, path, lambda r: r[0]))
            .withColumn("block", F.pmod(F.xxhash64("canonical"), F.lit(blocks))))
    hit = F.lit(True)
    for bit, word in zip(_bits(F.col("canonical")), _WORDS):
        hit = hit & (F.col(word).bitwiseAND(bit) == bit)
    probed = urls.join(F.broadcast(found), "block", "left").withColumn(
        "possible", F.col("by_rule").isNull() & (host != "") & F.coalesce(hit, F.lit(False)))
    passed = probed.where(~F.col("possible")).withColumn("verdict", F.coalesce("by_rule", F.lit("allow")))
    checked = (probed.where("possible").join(wanted.withColumn("is_listed", F.lit(True)), "canonical", "left")
               .withColumn("verdict", F.when(F.col("is_listed"), "block").otherwise("allow")))
    columns = ["page_id", "host", "path", "rule", "verdict"]
    return passed.select(*columns).unionByName(checked.select(*columns))

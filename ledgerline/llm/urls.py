"""Allow and block rules for page addresses.

A rule is a host and a path, such as ``example.com/en/``; it covers the host, all
of its subdomains, and every path that starts with its own. The longest fitting
rule decides. An address is looked up by its canonical keys: each ending of its
host with each possible beginning of its path. A blocked Bloom filter of the
listed keys (one 64-bit word a block) passes few keys that are not listed, and
an exact hash join with the rules removes those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.text import lower_ascii
from ledgerline.tables import load

PROBES = 4
MAX_BLOCKS = 1 << 20

CRAWL_RULES = (
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bloom_block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bloom_bits(key: Column) -> Column:
    """A 64-bit word with the key's probe bits set."""
    mixed = F.xxhash64(key, F.lit("bits"))
    bits = F.lit(0).cast("long")
    for i in range(PROBES):
        position = F.shiftrightunsigned(mixed, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), position))
    return bits


def bloom_filter(keys: DataFrame, blocks: int = MAX_BLOCKS) -> DataFrame:
    """The filter's words by block. It has at most ``blocks`` rows however many keys there are."""
    return keys.groupBy(_bloom_block(F.col("key"), blocks).alias("block")).agg(
        F.bit_or(_bloom_bits(F.col("key"))).alias("word"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url",
               unlisted: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to ``pages``.

    ``rules`` has host (lower case), path and verdict. Among rules of one host and
    path the smallest verdict holds; a rule with a null is left out. A null
    address, or one without ``://``, has an empty host and path and fits no rule.
    Where no rule fits, ``rule`` is null and the verdict is ``unlisted``. Rows are
    kept as often as they occur. Columns of ``pages`` with the four names are
    replaced.
    """
    listed = rules.where("host is not null and path is not null and verdict is not null").groupBy(
        F.concat("host", "path").alias("key"), "host", "path").agg(F.min("verdict").alias("verdict"))
    shapes = [(r.labels, r.length) for r in listed.select(
        F.size(F.split("host", r"\.", -1)).alias("labels"),
        F.length("path").alias("length")).distinct().collect()]  # a few hundred at most
    judged = pages.withColumns({"host": url_host(F.col(f"`{url}`")), "path": url_path(F.col(f"`{url}`"))})
    sites = judged.select("host", "path").where("host != ''").distinct()

    labels = F.split("host", r"\.", -1)
    keys = F.array(*[F.when(
        (F.size(labels) >= n) & (F.length("path") >= length),
        F.struct(F.substring_index("host", ".", -n).alias("host"),
                 F.substring("path", 1, length).alias("path"))) for n, length in shapes]) \
        if shapes else F.array(F.struct(F.lit("").alias("host"), F.lit("").alias("path")))
    wanted = sites.select("host", "path", F.explode(F.array_compact(keys)).alias("part")).select(
        "host", "path", F.concat("part.host", "part.path").alias("key"),
        F.col("part.host").alias("key_host"))
    bits = _bloom_bits(F.col("key"))
    possible = wanted.withColumn("block", _bloom_block(F.col("key"), MAX_BLOCKS)).join(
        F.broadcast(bloom_filter(listed)), "block").where(F.col("word").bitwiseAND(bits) == bits)
    fitting = possible.join(
        listed.select("key", F.col("host").alias("key_host"), "verdict"), ["key", "key_host"])
    decided = fitting.groupBy("host", "path").agg(F.max(F.struct(
        F.length("key").alias("size"), F.length("key_host").alias("host_size"),
        F.col("key").alias("rule"), "verdict")).alias("best"))
    return judged.drop("rule", "verdict").join(decided, ["host", "path"], "left").withColumns({
        "rule": F.col("best.rule"), "verdict": F.coalesce("best.verdict", F.lit(unlisted))}).drop("best")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge every crawled page's address by the crawl rules."""
    rules = spark.createDataFrame(list(CRAWL_RULES), "host string, path string, verdict string")
    pages = load(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")

"""Lines that recur across documents, found by log templates.

A line is sorted into a leaf of a tree by its number of tokens and its leading
tokens, with numbers generalised. Within a leaf, ``SPAN`` adjacent tokens that enough
documents hold in the same place are a fixed part of a template; tokens outside of
fixed parts are variable fields. A line recurs if fixed parts make up enough of it.
This takes the same few aggregates for any number of lines and templates.

Texts that are copies of each other, also edited ones, count as one document:
what only they share is no boilerplate. Everything runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.groups import connected_components
from ledgerline.llm.text import lower_ascii
from ledgerline.session import stored
from ledgerline.tables import load

LEADING = SPAN = 3
OF_LINE, SKETCH, KEYS = 8, 256, 32


def _lines(documents: DataFrame) -> DataFrame:
    """Lines with enough tokens to be told apart, without their text.

    ``codes`` has 16 bits of each token's hash, which is enough to compare lines of a leaf.
    """
    line = F.trim(F.when(F.rlike("line", F.lit("[0-9]")), F.regexp_replace("line", r"\b[0-9]+\b", "0")).otherwise(F.col("line")))
    tokens = F.split(line, " ")
    # Counted before the numbers are generalised, which leaves the count as it is.
    enough = F.substring_index(F.trim("line"), " ", LEADING - 1) != F.trim("line")
    return documents.select("row", F.posexplode(F.split("text", "\n", -1)).alias("number", "line")).where(enough).select(
        "row", "number", F.xxhash64(line).alias("exact"),
        F.xxhash64(F.size(tokens), F.substring_index(line, " ", LEADING)).alias("leaf"),
        F.transform(tokens, lambda t: F.shiftright(F.hash(t), 16).cast("smallint")).alias("codes"))


def _holders(rows: DataFrame, key: str, document: str) -> DataFrame:
    """How many different ``document`` values each key has."""
    return rows.select(key, document).distinct().groupBy(key).agg(F.count("*").alias("holders"))


def copy_sets(texts: DataFrame, similarity: float = 0.5) -> DataFrame:
    """The set (``copy_set``) of each ``row`` whose text is an edited copy of another.

    Each line gives the lowest ``OF_LINE`` hashes of its five-word shingles, so an
    edited line still counts for the most part, and one long passage in common does
    not make two texts copies. Under each of its lowest ``KEYS`` hashes a text is compared
    with one that shares the hash, drawn anew for each hash; sets are what such links connect.
    """
    lines = F.transform(F.split(lower_ascii(F.col("text")), "\n"), lambda line: F.split(F.trim(line), r"[\x20\x09-\x0D]+"))
    hashes = F.transform(F.filter("lines", lambda words: words[0] != ""), lambda words: F.slice(F.sort_array(F.slice(
        F.transform(words, lambda w, i: F.hash(w, *(F.get(words, i + k) for k in range(1, 5)))),
        1, F.greatest(F.size(words) - 4, F.lit(1)))), 1, OF_LINE))
    sketches = stored(texts.select("row", lines.alias("lines")).select("row", F.slice(
        F.sort_array(F.array_distinct(F.flatten(hashes))), 1, SKETCH).alias("sketch")), "line-sketches")
    keyed = sketches.select("row", F.explode(F.slice("sketch", 1, KEYS)).alias("key"))
    models = keyed.groupBy("key").agg(F.count("*").alias("n"), F.min_by("row", F.xxhash64("row", "key")).alias("model"))
    pairs = keyed.join(models.where("n > 1").drop("n"), "key").where("row != model").select("row", "model").distinct()
    others = sketches.select(F.col("row").alias("model"), F.col("sketch").alias("other"))
    lowest = F.slice(F.sort_array(F.array_union("sketch", "other")), 1, SKETCH)
    shared = F.size(F.array_intersect(F.array_intersect("sketch", "other"), lowest))
    links = pairs.join(sketches, "row").join(others, "model").where(shared >= similarity * F.size(lowest))
    return connected_components(links, "row", "model").select(F.col("id").alias("row"), F.col("component").alias("copy_set"))


def _fixed_share(starts: Column, size: Column) -> Column:
    """Share of ``size`` tokens that lie within ``SPAN`` tokens from one of the sorted ``starts``."""
    reach = F.transform(starts, lambda at, i: F.least(F.lit(SPAN), F.coalesce(F.get(starts, i + 1) - at, F.lit(SPAN))))
    return F.aggregate(reach, F.lit(0), lambda total, n: total + n) / size


def _recurring(lines: DataFrame, min_documents: int, similarity: float) -> DataFrame:
    """The lines (``exact``) that follow a template of ``min_documents`` or more copy sets."""
    held = stored(lines.groupBy("exact", "copy_set").agg(F.min("leaf").alias("leaf"), F.min("codes").alias("codes")), "held-lines")
    holders = _holders(held, "exact", "copy_set")
    common = holders.where(F.col("holders") >= min_documents).select("exact")

    def parts(rows: DataFrame, *keep: str) -> DataFrame:
        spans = F.transform(F.sequence(F.lit(0), F.size("codes") - SPAN), lambda i: F.struct(
            i.alias("at"), F.xxhash64("leaf", i, F.slice("codes", i + 1, SPAN)).alias("part")))
        return rows.select(*keep, F.explode(spans).alias("span")).select(*keep, "span.*")

    # A line that recurs as it stands makes all of its parts fixed; any other has few holders.
    rare = held.join(holders.where(F.col("holders") < min_documents), "exact")
    of_common = held.join(common, "exact").groupBy("exact").agg(F.min("leaf").alias("leaf"), F.min("codes").alias("codes"))
    fixed = _holders(parts(rare, "copy_set"), "part", "copy_set").where(F.col("holders") >= min_documents).select(
        "part").unionAll(parts(of_common).select("part")).distinct()
    kinds = rare.groupBy("exact").agg(F.min("leaf").alias("leaf"), F.min("codes").alias("codes"))
    like = parts(kinds.withColumn("size", F.size("codes")), "exact", "size").join(fixed, "part").groupBy("exact", "size").agg(
        F.sort_array(F.collect_list("at")).alias("starts"))
    return common.unionAll(like.where(_fixed_share(F.col("starts"), F.col("size")) >= similarity - 1e-9).select("exact"))


def recurring_lines(documents: DataFrame, min_documents: int, similarity: float) -> DataFrame:
    """row and number of the lines whose template occurs in ``min_documents`` or more; copies count once."""
    lines = stored(_lines(documents), "lines")
    crowded = _holders(lines, "leaf", "row").where(F.col("holders") >= min_documents)
    met = stored(lines.join(crowded.select("leaf"), "leaf"), "crowded-leaves")
    sets = copy_sets(documents.join(met.select("row").distinct(), "row", "left_semi").dropDuplicates(["row"]))
    met = stored(met.join(sets, "row", "left").withColumn("copy_set", F.coalesce("copy_set", "row")), "lines-of-sets")
    return met.join(_recurring(met, min_documents, similarity), "exact").select("row", "number")


def drop_recurring_lines(documents: DataFrame, min_documents: int = 3, similarity: float = 0.8) -> DataFrame:
    """``documents`` without the lines that recur across documents; all rows and columns stay.

    Copies of a text, also edited ones, count as one document and lose the same lines
    as others. Lines of fewer than three tokens are never dropped. A null text stays
    null, an empty one empty. If there is a column n_chars, it follows the new text.
    ``dropped_lines`` is added, in place of a column of that name; other names cannot clash.
    """
    keyed = documents.select(F.struct("*").alias("document"), F.xxhash64("text").alias("row"))
    found = recurring_lines(documents.select(F.xxhash64("text").alias("row"), "text"), min_documents, similarity).distinct()
    by_document = found.groupBy("row").agg(F.sort_array(F.collect_list("number")).alias("numbers"))
    # What lies between two dropped lines is copied as a whole, so the cost is linear in the lines.
    text = F.col("document.text")
    split = F.split(text, "\n", -1)
    after = F.concat(F.array(F.lit(-1)), "numbers")
    kept = F.array_join(F.flatten(F.transform(after, lambda last, i: F.slice(
        split, last + 2, F.coalesce(F.get("numbers", i), F.size(split)) - last - 1))), "\n")
    cut = keyed.join(by_document, "row", "left").withColumn(
        "text", F.when(F.col("numbers").isNotNull(), kept).otherwise(text))
    dropped = F.coalesce(F.size("numbers"), F.lit(0))
    new = {"text": F.col("text"), "dropped_lines": dropped}
    if "n_chars" in documents.columns:
        new["n_chars"] = F.when(dropped > 0, F.length("text").cast("long")).otherwise(F.col("document.n_chars"))
    names = [*documents.columns, *({"dropped_lines"} - {*documents.columns})]
    return cut.select(*[(new[c] if c in new else F.col("document").getField(c)).alias(c) for c in names])


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without recurring lines, and how many were dropped."""
    documents = load(spark, root, "documents").select("doc_id", "text")
    return drop_recurring_lines(documents)

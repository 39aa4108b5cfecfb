"""Benchmark decontamination: documents that hold passages of test items.

An item's windows of ten consecutive words must not occur in training text. The
index has each different window once, under the five-word seeds in it; a document
is scanned at every sixth word only, because any ten words hold a whole seed from
one of those. A seed that is found is then verified word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.llm.tables import corpus_table, new_shared_folder, stored, unused_names

WINDOW = 10
# What separates words once A-Z are lower-cased: all ASCII but digits and letters.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The index is broadcast up to this number of seeds (about 300 bytes each); a
# larger one is joined by shuffling.
MOST_BROADCAST_SEEDS = 1_000_000


def words(text: Column) -> Column:
    """Words of a text; NULL has none."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), SEPARATOR), "")


def _seed_size(window: int) -> int:
    return -(-window // 2)


def _seeds(all_words: Column, n: Column, window: int, every: int) -> Column:
    """Seeds at every so many words: hash, place, and the words around that any
    window with this seed can cover, with the place of their first."""
    size = _seed_size(window)
    reach = window - size

    def seed(at: Column) -> Column:
        first = F.greatest(at - reach, F.lit(0))
        return F.struct(F.xxhash64(F.slice(all_words, at + 1, size), F.lit(window)).alias("seed"), at.alias("at"),
                        first.alias("first"), F.slice(all_words, first + 1, at - first + window).alias("near"))

    return F.when(n >= size, F.transform(F.sequence(F.lit(0), n - size, F.lit(every)), seed)).otherwise(F.array())


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document row: doc_id, text_hash, n_words, n_hit, items, spans.

    A document word is hit when it lies in an occurrence of an item's window;
    an item of fewer than ten words is one window of its own length. ``items``
    holds the ids of items that occur, ``spans`` the hit ranges as word
    positions (start, end). Texts without words are never hit; an item without
    an id hits but isn't listed.
    """
    items = (benchmark.select("item_id", words(F.col("text")).alias("w")).distinct()
             .withColumn("m", F.size("w")).filter("m > 0").withColumn("window", F.least(F.lit(WINDOW), "m")))
    lengths = {r["window"]: r["n"] for r in items.groupBy("window").agg(F.sum("m").alias("n")).collect()}
    docs = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("w"))
    docs = docs.withColumn("n_words", F.size("w"))
    # One row without a seed per document keeps those that nothing hits.
    header = F.array(F.struct(F.lit(None).cast("long").alias("seed"), F.lit(0).alias("at"), F.lit(0).alias("first"),
                              F.lit(None).cast("array<string>").alias("near"), F.lit(0).alias("window")))

    def tagged(seeds: Column, window: int) -> Column:
        return F.transform(seeds, lambda s: F.struct(s["seed"].alias("seed"), s["at"].alias("at"), s["first"].alias("first"),
                                                     s["near"].alias("near"), F.lit(window).alias("window")))

    scans = [tagged(_seeds(F.col("w"), F.col("n_words"), k, k - _seed_size(k) + 1), k) for k in sorted(lengths)]
    scanned = docs.select("doc_id", "text_hash", "n_words", F.inline(F.concat(header, *scans) if scans else header))
    index = None
    for k in sorted(lengths):
        size = _seed_size(k)
        windows = F.transform(F.sequence(F.lit(0), F.col("m") - k), lambda i: F.slice("w", i + 1, k))
        seeds = F.transform(F.sequence(F.lit(0), F.lit(k - size)), lambda i: F.xxhash64(F.slice("i_words", i + 1, size), F.lit(k)))
        part = (items.filter(F.col("window") == k).select("item_id", F.explode(windows).alias("i_words"))
                .groupBy("i_words").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
                .select("i_words", "item_ids", F.posexplode(seeds).alias("i_at", "i_seed")))
        index = part if index is None else index.unionByName(part)
    if index is None:
        found = scanned.withColumns({"item_ids": F.array().cast("array<long>"), "start": F.lit(0)})
    else:
        if sum(lengths.values()) * (WINDOW - _seed_size(WINDOW) + 1) <= MOST_BROADCAST_SEEDS:
            index = F.broadcast(index)
        start = F.col("at") - F.col("i_at")
        same = (start >= F.col("first")) & (F.slice("near", F.greatest(start - F.col("first"), F.lit(0)) + 1, F.col("window")) == F.col("i_words"))
        found = (scanned.join(index, F.col("seed") == F.col("i_seed"), "left").filter(F.col("seed").isNull() | same)
                 .withColumn("start", start))
    hit = F.col("seed").isNotNull()
    grouped = found.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"), F.count_if(~hit).alias("copies"),
        F.array_distinct(F.flatten(F.collect_set(F.when(hit, F.col("item_ids"))))).alias("items"),
        F.collect_set(F.when(hit, F.struct("start", "window"))).alias("windows"))
    places = F.flatten(F.transform("windows", lambda w: F.sequence(w["start"], w["start"] + w["window"] - 1)))
    grouped = grouped.withColumn("hits", F.array_sort(F.array_distinct(places)))
    # A span begins at a hit word whose neighbour before isn't hit, and ends alike.
    begins = F.filter("hits", lambda p, i: (i == 0) | (F.get("hits", i - 1) != p - 1))
    ends = F.filter("hits", lambda p, i: (i == F.size("hits") - 1) | (F.get("hits", i + 1) != p + 1))
    spans = F.zip_with(begins, ends, lambda a, b: F.struct(a.alias("start"), (b + 1).alias("end")))
    return (grouped.withColumn("spans", spans)
            .withColumn("n_hit", F.size("hits").cast("long"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select("doc_id", "text_hash", F.col("n_words").cast("long").alias("n_words"), "n_hit", "items", "spans"))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document is benchmark text: doc_id, n_words, n_hit,
    n_items, items_sha256, contaminated, spans."""
    found = contamination(corpus_table(spark, source_dir, "documents"), corpus_table(spark, source_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")


def without_contamination(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns."""
    found = contamination(documents, benchmark).filter("n_hit > 0")
    doc_id, text_hash = unused_names(documents, "hit_id", "hit_hash")
    hit = stored(found.select(F.col("doc_id").alias(doc_id), F.col("text_hash").alias(text_hash)).distinct(),
                 new_shared_folder(spark, "contaminated"))
    return documents.join(hit, F.col("doc_id").eqNullSafe(F.col(doc_id)) & (F.xxhash64("text") == F.col(text_hash)), "left_anti")

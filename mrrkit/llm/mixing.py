"""Mixing sources to target weights by capped water-filling.

Sources share a budget of words by weight. A source that would be repeated more
often than allowed is clamped there, and what it leaves is shared by the others
in proportion to their weights until none is above its cap. Whole repetitions
take every document; the fraction that remains takes the documents that come
first in a seeded order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from mrrkit.llm.tables import corpus_table, new_shared_folder, stored

WEIGHTS = (3.0, 1.0, 2.0)
# A source's documents are ordered in this many parts, so that no task has to
# order a whole source.
PARTS_BITS = 12
MOST_BROADCAST_SOURCES = 100_000


def size():
    """Words of a text, separated by ASCII white space."""
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def place(seed: int):
    """Where a document stands in the seeded order of its source."""
    return F.xxhash64("doc_id", F.xxhash64("text"), F.lit(seed))


def targets(sources: DataFrame, budget: float, epochs: float, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Adds ``target`` to (source, source_size), one row per source.

    Weights repeat over the sources in code point order, NULL last. Sources are
    filled up in the order in which they reach their cap: all before the last
    one that does are clamped, the rest share what is left by weight.
    """
    numbered = Window.orderBy(F.asc_nulls_last("source"))
    every = F.array(*[F.lit(w) for w in weights])
    rows = sources.withColumn("weight", F.element_at(every, (F.pmod(F.row_number().over(numbered) - 1, F.lit(len(weights))) + 1).cast("int")))
    rows = rows.withColumn("cap", F.col("source_size") * epochs)
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    whole = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    rows = (rows.withColumn("total", F.sum("source_size").over(whole) * budget)
            .withColumn("left", F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
            .withColumn("level", F.col("left") / F.sum("weight").over(onward))
            # The first source that stays under its cap sets the level of all after it.
            .withColumn("free", F.first(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.col("level")), ignorenulls=True)
                        .over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("target", F.coalesce(F.col("free") * F.col("weight"), "cap")))
    return rows.select("source", "source_size", "target")


def mix_plan(documents: DataFrame, budget: float = 1.5, epochs: float = 2.0, seed: int = 17,
             weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """One row per source: source_size, target, ``whole`` repetitions, and
    ``last``, the place in the seeded order up to which documents are taken once
    more (NULL: none).

    The documents taken once more come as near to the missing words as whole
    documents can. Rows that repeat in all columns stand at one place and are
    taken together.
    """
    rows = documents.select("source", size().alias("size"), place(seed).alias("place"))
    rows = rows.withColumn("part", F.shiftright("place", 64 - PARTS_BITS))
    spots = rows.groupBy("source", "part", "place").agg(F.sum("size").alias("size"))
    spots = stored(spots, new_shared_folder(documents.sparkSession, "mix"))
    parts = spots.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
    plan = targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), budget, epochs, weights)
    plan = (plan.withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0))
            .withColumn("rest", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))))
    # Only the part in which the missing words run out is looked at by document.
    p = plan.select(F.col("source").alias("p_source"), "rest")
    edge = (parts.join(p, F.col("source").eqNullSafe(F.col("p_source")))
            .filter((F.col("before") < F.col("rest")) & (F.col("before") + F.col("part_size") >= F.col("rest")))
            .select(F.col("source").alias("e_source"), F.col("part").alias("e_part"), "before", "rest"))
    inside = Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    last = (spots.join(edge, F.col("source").eqNullSafe(F.col("e_source")) & (F.col("part") == F.col("e_part")))
            .withColumn("at", F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .filter(F.col("at") + F.col("size") / 2 <= F.col("rest"))
            .groupBy("source").agg(F.max("place").alias("last")))
    # When not even the first document of the part fits, the part before is the last.
    none = edge.select(F.col("e_source").alias("n_source"), (F.shiftleft(F.col("e_part"), 64 - PARTS_BITS) - 1).alias("until"),
                       (F.col("before") > 0).alias("some"))
    return (plan.join(last.withColumnRenamed("source", "l_source"), F.col("source").eqNullSafe(F.col("l_source")), "left")
            .join(none, F.col("source").eqNullSafe(F.col("n_source")), "left")
            .select("source", "source_size", "target", F.col("whole").cast("int").alias("whole"),
                    F.coalesce("last", F.when(F.col("some"), F.col("until"))).alias("last")))


def with_repetitions(documents: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """Adds to every document its source's plan as ``_mix_*`` columns and
    ``_mix_times``, how often the mix takes it."""
    renamed = stored(plan.select(*[F.col(c).alias(f"_mix_{c}") for c in plan.columns]),
                     new_shared_folder(documents.sparkSession, "mix-plan"))
    if renamed.count() <= MOST_BROADCAST_SOURCES:
        renamed = F.broadcast(renamed)
    extra = F.coalesce(place(seed) <= F.col("_mix_last"), F.lit(False)).cast("int")
    return (documents.join(renamed, F.col("source").eqNullSafe(F.col("_mix_source")))
            .withColumn("_mix_times", F.col("_mix_whole") + extra))


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document the mix takes: doc_id, size, source_size,
    target, taken."""
    documents = corpus_table(spark, source_dir, "documents")
    mixed = with_repetitions(documents, mix_plan(documents))
    return (mixed.select("doc_id", size().alias("size"), "_mix_source_size", "_mix_target", "_mix_times")
            .select("doc_id", "size", F.col("_mix_source_size").alias("source_size"), F.col("_mix_target").alias("target"),
                    (F.col("size") * F.col("_mix_times")).alias("taken")))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its columns."""
    mixed = with_repetitions(documents, mix_plan(documents))
    return (mixed.filter("_mix_times > 0").withColumn("_mix_copy", F.explode(F.sequence(F.lit(1), F.col("_mix_times"))))
            .select(*documents.columns))

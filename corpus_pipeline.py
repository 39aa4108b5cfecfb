"""From raw documents to token files, in five stages.

Each stage takes (spark, docs, source_dir) and returns what the next one reads:
toxic documents go, one document of each near-duplicate group stays, documents
with benchmark passages go, sources are mixed to their weights, and what is left
is written as token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mrrkit.llm.decontaminate import without_contamination
from mrrkit.llm.mixing import mixed_documents
from mrrkit.llm.simhash import without_near_duplicates
from mrrkit.llm.tables import corpus_table, new_shared_folder, stored
from mrrkit.llm.token_files import default_tokenizer, tokenized
from mrrkit.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return without_toxic(spark, docs, source_dir)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return without_near_duplicates(spark, docs, shingle=3, most=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return without_contamination(spark, docs, corpus_table(spark, source_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return tokenized(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``; every stage's result is
    written to the shared folder and read again."""
    folder = new_shared_folder(spark, "corpus")
    docs = corpus_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"{folder}/{name}")
    return docs

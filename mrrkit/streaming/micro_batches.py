"""Shared pieces of the streaming jobs: file-stream sources and exactly-once
micro-batch commits into a ``TableStore``."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.sources.schemas import SCHEMAS
from mrrkit.sources.store import TableStore


def stream_table(spark: SparkSession, folder: str, name: str, pattern: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A source table read as a stream of Parquet files with its declared schema.

    ``pattern`` (default ``<name>.parquet``) names what belongs to the table in
    ``folder``: single files, or folders of part files as Spark writes them. New
    files become micro-batches, in any order and at any time."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Braces make the name a pattern: only a pattern may lead to a single file.
    return reader.parquet(f"{folder.rstrip('/')}/{pattern or f'{{{name}.parquet}}'}")


def committed_batch(store: TableStore, table: str) -> int:
    """Highest micro-batch id already merged into ``table`` (-1 when none).

    A micro-batch replayed after a failure (its output committed, its
    checkpoint entry not yet) is recognised and skipped, so rows are never
    merged twice."""
    commit = store.latest_commit(table)
    if commit is None:
        return -1
    return int(json.loads(commit["params"] or "{}").get("batch_id", -1))


def merge_buckets(store: TableStore, table: str, batch: DataFrame, batch_id: int, key: str, merge, buckets: int) -> list[int]:
    """Merge a micro-batch into a table that is stored in hash buckets of ``key``.

    ``merge(previous, batch)`` gives the new content of the buckets that the batch
    touches; ``previous`` is their old content, or None. Only those buckets are read
    and written. A batch that was merged before is left alone. Returns the touched
    buckets. A table keeps the number of buckets it was begun with.

    The batch that begins a table is often all there is so far. It is read once:
    its buckets are those that were written."""
    commit = store.latest_commit(table)
    if commit is not None:
        buckets = json.loads(commit["params"])["buckets"]
    placed = batch.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
    if commit is None:
        store.publish_parts(table, merge(None, placed), "bucket", [], {"batch_id": batch_id, "buckets": buckets})
        return [int(bucket) for bucket in store.latest_commit(table)["parts"]]
    touched = [r[0] for r in placed.select("bucket").distinct().collect()]
    if batch_id > committed_batch(store, table):
        store.publish_parts(table, merge(store.read_parts(table, touched), placed), "bucket", touched,
                            {"batch_id": batch_id, "buckets": buckets})
    return touched

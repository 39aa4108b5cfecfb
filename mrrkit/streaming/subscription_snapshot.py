"""Latest version of every billing subscription, maintained from the
subscription history read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mrrkit.operators.quality import latest_delivery
from mrrkit.plans.publish import store_for
from mrrkit.streaming.micro_batches import merge_buckets, stream_table

SNAPSHOT_TABLE = "current_subscriptions_stream"
SNAPSHOT_COLUMNS = ("subscription_id", "customer_id", "status", "ended_at", "livemode", "valid_from")
# Hash buckets of the stored snapshot; large tables take more.
SUBSCRIPTION_BUCKETS = 16


def merge_latest_versions(snapshot: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of versions into a snapshot by subscription id, keeping
    the version with the greatest ``valid_from``: an older version arriving
    late never replaces a newer one."""
    rows = batch.select(*SNAPSHOT_COLUMNS, "bucket")
    if snapshot is not None:
        rows = snapshot.unionByName(rows)
    return latest_delivery(rows, key="subscription_id", order="valid_from")


def current_subscriptions_stream(spark: SparkSession, source_dir: str, output_root: str | None = None,
                                 max_files_per_trigger: int | None = None,
                                 pattern: str | None = None, history_dir: str | None = None,
                                 buckets: int = SUBSCRIPTION_BUCKETS) -> DataFrame:
    """Run the snapshot stream over everything available and return the
    maintained snapshot.

    The snapshot is stored in hash buckets of the subscription. Each micro-batch
    reads and commits only the buckets it touches, tagged with the batch id.
    Progress lives in a streaming checkpoint next to the store, so a stopped
    run resumes where it left off; a replayed batch is skipped. ``history_dir``
    is the folder the history files land in (default: the source folder)."""
    store = store_for(spark, source_dir, output_root)
    stream = stream_table(spark, history_dir or source_dir, "subscription_history",
                          pattern, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_buckets(store, SNAPSHOT_TABLE, batch, batch_id, "subscription_id", merge_latest_versions, buckets)

    query = (stream.writeStream.foreachBatch(merge)
             .option("checkpointLocation", f"{store.root}/_streams/{SNAPSHOT_TABLE}")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return store.read(SNAPSHOT_TABLE).select(*SNAPSHOT_COLUMNS)

"""Self-serve MRR maintained while invoice lines arrive as a stream.

Lines may arrive in any order: long after their billing period, as
re-delivered copies, or before other lines of the same invoice. Because a
line's MRR depends on its invoice total (over all lines of the invoice), each
micro-batch recomputes every invoice it touches from all lines of that
invoice received so far, and replaces that invoice's rows in the maintained
table. Once every line has arrived the table equals the batch computation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.functions.dates import month_start, utc_date
from mrrkit.operators.self_serve import SELF_SERVE_MRR_COLUMNS, expand_months
from mrrkit.plans import builders
from mrrkit.plans import params as P
from mrrkit.plans.publish import store_for
from mrrkit.sources.store import TableStore
from mrrkit.sources.tables import Sources
from mrrkit.streaming.micro_batches import committed_batch, merge_buckets, stream_table

RESULT_TABLE = "self_serve_mrr_stream"
PART_COLUMN = "line_month"
ARRIVED_TABLE = "self_serve_mrr_stream_lines"
# Received lines are kept in so many hash buckets of their invoice. Large tables
# take more: a batch reads and writes the buckets it touches in full.
INVOICE_BUCKETS = 16


def _with_earlier(earlier: DataFrame | None, batch: DataFrame) -> DataFrame:
    return batch if earlier is None else earlier.unionByName(batch)


def merge_micro_batch(store: TableStore, src: Sources, batch: DataFrame, batch_id: int,
                      grace_days: int = P.GRACE_DAYS, internal_domain: str = P.INTERNAL_DOMAIN,
                      buckets: int = INVOICE_BUCKETS) -> None:
    """Merge one micro-batch of invoice lines into the maintained table.

    Received lines are stored in buckets by invoice, so the earlier lines of the
    batch's invoices are found without reading those of all others.

    The maintained table is partitioned by the month of each row's billing
    line. The touched invoices' lines (all received so far) name the months
    their rows can live in; only those partitions are read, stripped of the
    touched invoices, topped up with the recomputed rows and committed, so a
    batch of recent lines rewrites a few recent months, not the table.

    The first batch has no earlier lines or rows to look for: all that is stored
    after it was received with it."""
    if batch_id <= committed_batch(store, RESULT_TABLE):
        return
    first = not store.exists(ARRIVED_TABLE) and not store.exists(RESULT_TABLE)
    batch = batch.filter(F.col("invoice_id").isNotNull())
    touched = batch.select("invoice_id").distinct()
    in_buckets = merge_buckets(store, ARRIVED_TABLE, batch, batch_id, "invoice_id", _with_earlier, buckets)
    lines = store.read_parts(ARRIVED_TABLE, in_buckets).drop("bucket")
    line_month = month_start(utc_date(F.col("period_start")))
    months = []
    if not first:
        lines = lines.join(touched, "invoice_id", "left_semi")
        months = [str(r[0]) for r in lines.select(line_month).distinct().collect() if r[0] is not None]
    line_mrr = builders.line_mrr_of(src.with_tables(invoice_lines=lines), grace_days, internal_domain)
    fresh = expand_months(line_mrr.withColumn(PART_COLUMN, line_month), keep=("invoice_id", PART_COLUMN))
    previous = store.read_parts(RESULT_TABLE, months)
    if previous is not None:
        fresh = previous.join(touched, "invoice_id", "left_anti").unionByName(fresh)
    store.publish_parts(RESULT_TABLE, fresh, PART_COLUMN, months,
                        {"batch_id": batch_id, "grace_days": grace_days, "internal_domain": internal_domain})


def self_serve_mrr_stream(spark: SparkSession, source_dir: str, output_root: str | None = None,
                          grace_days: int = P.GRACE_DAYS, internal_domain: str = P.INTERNAL_DOMAIN,
                          lines_dir: str | None = None, pattern: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over all available invoice-line files and return the
    maintained self-serve MRR table.

    ``lines_dir`` is the folder the line files land in (default: the source
    folder). Progress is kept in a streaming checkpoint beside the store, and
    each batch's commit carries its id, so a restarted run neither loses nor
    doubles rows."""
    store = store_for(spark, source_dir, output_root)
    src = Sources(spark, source_dir)
    stream = stream_table(spark, lines_dir or source_dir, "invoice_lines", pattern, max_files_per_trigger)
    query = (stream.writeStream
             .foreachBatch(lambda batch, batch_id: merge_micro_batch(store, src, batch, batch_id, grace_days,
                                                                    internal_domain))
             .option("checkpointLocation", f"{store.root}/_streams/{RESULT_TABLE}")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return store.read(RESULT_TABLE).select(*SELF_SERVE_MRR_COLUMNS)

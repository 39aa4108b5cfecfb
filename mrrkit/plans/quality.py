"""Source quality jobs: de-duplication, quarantine, sync lag and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.operators import quality
from mrrkit.plans import params as P
from mrrkit.plans.publish import store_for
from mrrkit.sources.schemas import SOURCE_TABLES
from mrrkit.sources.tables import Sources

CHECKED_LINES = "invoice_lines_checked"


def invoice_lines_dedup(spark: SparkSession, source_dir: str, output_root: str | None = None,
                        publish: bool = True) -> DataFrame:
    """One row per invoice line id, the latest delivery; published as the
    de-duplicated lines table."""
    rows = quality.latest_delivery(Sources(spark, source_dir)["invoice_lines"])
    if publish:
        rows = store_for(spark, source_dir, output_root).publish("invoice_lines_dedup", rows,
                                                                 {"source_dir": source_dir})
    return rows


def duplicate_invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line ids delivered more than once."""
    return quality.duplicate_invoice_lines(Sources(spark, source_dir)["invoice_lines"])


def invoice_sync_lag(spark: SparkSession, source_dir: str, late_days: int = P.LATE_DAYS) -> DataFrame:
    """How late invoice lines arrive, per billing month."""
    return quality.invoice_sync_lag(Sources(spark, source_dir)["invoice_lines"], late_days)


def invoice_lines_quarantine(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Publish all invoice lines with what makes them unusable, if anything, and
    return the unusable ones, copies included.

    The table ``invoice_lines_checked`` keeps usable and unusable lines in folders
    of their own (column ``kept_as``: clean or quarantine), so readers of either
    read no other."""
    src = Sources(spark, source_dir)
    flagged = quality.quarantine_reason(src["invoice_lines"], src["invoices"]).withColumn(
        "kept_as", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    checked = store_for(spark, source_dir, output_root).publish(CHECKED_LINES, flagged, {"source_dir": source_dir},
                                                                partition_by=("kept_as",))
    return checked.filter("kept_as = 'quarantine'").select("line_id", "invoice_id", "synced_at", "reason")


def source_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key, duplicate and dangling-reference violations of every source table."""
    src = Sources(spark, source_dir)
    return quality.source_quality_report({name: src[name] for name in SOURCE_TABLES})

"""Scanning source tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mrrkit.sources.schemas import SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    """Location of a source table: ``<source_dir>/<name>.parquet``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one source table with its declared schema.

    The schema is handed to the Parquet reader, so no file is opened to infer
    it, filters and column pruning still reach the scan, and a column that is
    absent from the files reads as NULL.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


class Sources:
    """Lazily scanned source tables of one location.

    ``Sources(spark, path)["invoices"]`` returns the declared-schema scan of
    ``invoices``. Frames are plain lazy scans; nothing is cached.
    Overrides replace a table by another DataFrame of the same schema, which is
    how incremental and streaming jobs feed a subset or a micro-batch through
    the same operators.
    """

    def __init__(self, spark: SparkSession, source_dir: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self._overrides = dict(overrides or {})
        self._scans: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        # One scan object per table and job: the file listing happens once and
        # identical scan subtrees let Spark reuse their exchanges.
        if name not in self._scans:
            self._scans[name] = read_source(self.spark, self.source_dir, name)
        return self._scans[name]

    def with_tables(self, **frames: DataFrame) -> "Sources":
        merged = dict(self._overrides)
        merged.update(frames)
        return Sources(self.spark, self.source_dir, merged)

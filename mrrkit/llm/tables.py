"""Corpus tables and the shared folder that jobs write their files to."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from mrrkit.session import ensure_checkpoint_dir


def corpus_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def new_shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder URI under the session's checkpoint folder, which the driver
    and all executors share."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or an absolute path, and the path in it."""
    if uri.startswith("file:/"):
        return fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def stored(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet into ``folder`` and read it back, so that costly
    or file-writing tasks run once and survive the loss of executors."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """The names, with underscores where ``df`` has such a column already (in any
    case of letters)."""
    taken = {c.lower() for c in df.columns}
    return [name + "_" * next(n for n in range(len(taken) + 1) if (name + "_" * n).lower() not in taken) for name in names]

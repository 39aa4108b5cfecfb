"""Streaming jobs end equal to their batch counterparts, across restarts;
the refresh publishes every table atomically and reruns identically."""

import os
import random
import shutil

import pyarrow.parquet as pq

from mrrkit.operators.quality import latest_delivery
from mrrkit.plans import builders
from mrrkit.sources.tables import Sources, table_path
from mrrkit.streaming.self_serve_stream import  self_serve_mrr_stream
from mrrkit.streaming.subscription_snapshot import current_subscriptions_stream


def split_table(source_dir, name, folder, parts, seed=7):
    """Write a source table as several files in shuffled row order, so rows
    of one invoice or subscription arrive in different batches."""
    table = pq.read_table(table_path(source_dir, name))
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    chunks = [order[i::parts] for i in range(parts)]
    os.makedirs(folder, exist_ok=True)
    for i, idx in enumerate(chunks):
        pq.write_table(table.take(idx), os.path.join(folder, f"{name}-{i:02d}.parquet"))
    return [os.path.join(folder, f"{name}-{i:02d}.parquet") for i in range(parts)]


def same_bag(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_equals_batch_across_restart(spark, sf001, scratch_dir):
    staging = os.path.join(scratch_dir, "staging")
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    files = split_table(sf001, "invoice_lines", staging, 4)
    store_root = os.path.join(scratch_dir, "store")
    # First run sees half of the files, then stops.
    for f in files[:2]:
        shutil.copyfile(f, os.path.join(landing, os.path.basename(f)))
    self_serve_mrr_stream(spark, sf001, output_root=store_root, lines_dir=landing, pattern="invoice_lines-*.parquet",
                          max_files_per_trigger=1)
    for f in files[2:]:
        shutil.copyfile(f, os.path.join(landing, os.path.basename(f)))
    got = self_serve_mrr_stream(spark, sf001, output_root=store_root, lines_dir=landing, pattern="invoice_lines-*.parquet",
                          max_files_per_trigger=1)
    expected = builders.self_serve_rows_of(Sources(spark, sf001))
    assert same_bag(got, expected)
    # A rerun with nothing new changes nothing.
    again = self_serve_mrr_stream(spark, sf001, output_root=store_root, lines_dir=landing, pattern="invoice_lines-*.parquet")
    assert same_bag(again, expected)


def test_streams_read_only_their_own_table(spark, sf001, scratch_dir):
    # A neighbour whose name begins alike, made up of the same rows.
    source = os.path.join(scratch_dir, "source")
    os.makedirs(source)
    for name in ("subscription_history", "subscription_history_old"):
        pq.write_table(pq.read_table(table_path(sf001, "subscription_history")).slice(0, 5 if name[-1] == "y" else 50), table_path(source, name))
    got = current_subscriptions_stream(spark, source, output_root=os.path.join(scratch_dir, "store"))
    expected = spark.read.parquet(table_path(source, "subscription_history")).select("subscription_id").distinct()
    assert same_bag(got.select("subscription_id"), expected)


def test_snapshot_stream_keeps_latest_version(spark, sf001, scratch_dir):
    landing = os.path.join(scratch_dir, "history")
    split_table(sf001, "subscription_history", landing, 3)
    got = current_subscriptions_stream(spark, sf001, output_root=os.path.join(scratch_dir, "store"),
                                       max_files_per_trigger=1, pattern="subscription_history-*.parquet",
                                       history_dir=landing)
    history = Sources(spark, sf001)["subscription_history"]
    expected = latest_delivery(history.select(*got.columns), key="subscription_id", order="valid_from")
    assert got.count() == history.select("subscription_id").distinct().count()
    assert same_bag(got.select("subscription_id", "valid_from"), expected.select("subscription_id", "valid_from"))

"""Tiny hand-built source tables for worked cases.

All ids, names and emails here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from mrrkit.sources.schemas import SCHEMAS, SOURCE_TABLES
from mrrkit.sources.tables import Sources

D = dt.date


def ts(y, m, d):
    return dt.datetime(y, m, d, 12, 0, 0)


def make(spark, name, rows):
    schema = SCHEMAS[name]
    tuples = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(tuples, schema)


class World:
    """Builds a Sources object from lists of row dicts per table."""

    def __init__(self, spark):
        self.spark = spark
        self.rows = {t: [] for t in SOURCE_TABLES}

    def add(self, table, **row):
        self.rows[table].append(row)
        return self

    def write(self, folder: str) -> str:
        """Store the tables as a source folder that jobs can read."""
        for t, r in self.rows.items():
            make(self.spark, t, r).coalesce(1).write.parquet(f"{folder}/{t}.parquet")
        return folder

    def sources(self) -> Sources:
        frames = {t: make(self.spark, t, r) for t, r in self.rows.items()}
        return Sources(self.spark, "/nonexistent", frames)


def contract_world(spark, contracts, accounts=("acc_1",), links=(), versions=(), records=None):
    """CRM world: each contract dict may set any contracts column; records
    default to an undeleted raw record per contract."""
    w = World(spark)
    for a in accounts:
        w.add("crm_accounts", account_id=a, account_name=f"Name {a}", is_deleted=False, synced_at=ts(2024, 1, 1))
    for c in contracts:
        row = {"account_id": "acc_1", "status": "activated", "contract_number": "n", "synced_at": ts(2024, 1, 1)}
        row.update(c)
        w.add("contracts", **row)
    if records is None:
        for c in contracts:
            w.add("contract_records", contract_id=c["contract_id"], is_deleted=False, synced_at=ts(2024, 1, 1))
    else:
        for r in records:
            w.add("contract_records", synced_at=ts(2024, 1, 1), **r)
    for a, s in links:
        w.add("crm_subscription_links", account_id=a, subscription_id=s, record_id=f"r_{a}_{s}",
              synced_at=ts(2024, 1, 1))
    for v in versions:
        row = {"customer_id": "cus_1", "status": "active", "created": ts(2023, 1, 1), "livemode": True,
               "is_current": True, "valid_from": ts(2023, 1, 1)}
        row.update(v)
        w.add("subscription_history", **row)
    return w

"""Every job that has reference SQL returns the same bag of rows as DuckDB
running that SQL over the same source tables."""

import duckdb
import pytest

from compare import bag_diff
from mrrkit.plans import billing, crm, ledger, quality, revenue
from mrrkit.plans.reference_sql import reference_sql
from mrrkit.sources.schemas import SOURCE_TABLES
from mrrkit.sources.tables import table_path

SQL = reference_sql()


def job(name):
    for module in (billing, crm, ledger, quality, revenue):
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


# The reporting date that the SQL of these jobs names.
AS_OF = {name: {"as_of": "2024-12-31"} for name in ("billing_gaps", "subscription_survival")}
# The sf0.01 tables, and a small copy of them with NULLs, repeated rows and
# repeated keys.
FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def source(request):
    from conftest import data_dir

    folder = str(data_dir() / request.param)
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(folder, t)}')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(name, spark, source):
    folder, duck = source
    df = job(name)(spark, folder, **AS_OF.get(name, {}))
    expected = duck.execute(SQL[name])
    exp_cols = [d[0] for d in expected.description]
    exp_rows = expected.fetchall()
    assert df.columns == exp_cols
    got_rows = df.collect()
    diff = bag_diff(got_rows, exp_rows)
    assert diff is None, diff
    assert len(got_rows) > 0 or name in {"channel_overlap_audit", "contracts_without_billing"}

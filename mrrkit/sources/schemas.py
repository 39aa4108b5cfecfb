"""Declared schemas of the twelve CRM and billing source tables.

Sources are read with these schemas rather than inferred ones, so a column that
is missing from a file reads as NULL and extra columns are ignored. Every
column is nullable: the landing connectors clean nothing.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
D = T.DateType()
B = T.BooleanType()
L = T.LongType()
DBL = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PLAN_STRUCT = _schema(
    ("plan_id", S), ("amount", L), ("interval", S), ("interval_count", L), ("livemode", B)
)
PRODUCT_STRUCT = _schema(("product_id", S), ("name", S), ("livemode", B))

SCHEMAS: dict[str, T.StructType] = {
    # CRM
    "crm_accounts": _schema(
        ("account_id", S), ("account_name", S), ("account_type", S), ("industry", S),
        ("billing_country", S), ("created_date", TS), ("is_deleted", B), ("synced_at", TS),
    ),
    "opportunities": _schema(
        ("opportunity_id", S), ("account_id", S), ("opportunity_name", S), ("stage_name", S),
        ("type", S), ("close_date", D), ("amount", DBL), ("synced_at", TS),
    ),
    "opportunity_lines": _schema(
        ("line_id", S), ("opportunity_id", S), ("product_family", S), ("product_name", S),
        ("quantity", DBL), ("total_price", DBL), ("subscription_term", DBL), ("synced_at", TS),
    ),
    "contracts": _schema(
        ("contract_id", S), ("account_id", S), ("opportunity_id", S), ("subscription_id", S),
        ("status", S), ("contract_effective_date", D), ("start_date", D), ("contract_term", DBL),
        ("contract_number", S), ("synced_at", TS),
    ),
    "contract_records": _schema(
        ("contract_id", S), ("is_deleted", B), ("first_billing_date", D), ("poc_involved", B),
        ("poc_price", DBL), ("poc_start_date", D), ("poc_end_date", D),
        ("billing_frequency", S), ("new_mrr", DBL), ("synced_at", TS),
    ),
    "crm_subscription_links": _schema(
        ("account_id", S), ("subscription_id", S), ("record_id", S), ("status", S), ("synced_at", TS),
    ),
    # Billing
    "billing_customers": _schema(
        ("customer_id", S), ("customer_name", S), ("email", S), ("currency", S),
        ("created", TS), ("livemode", B), ("delinquent", B),
    ),
    "subscription_history": _schema(
        ("subscription_id", S), ("customer_id", S), ("status", S), ("created", TS),
        ("canceled_at", TS), ("ended_at", TS), ("livemode", B), ("is_current", B), ("valid_from", TS),
    ),
    "invoices": _schema(
        ("invoice_id", S), ("subscription_id", S), ("customer_id", S), ("status", S),
        ("currency", S), ("created_at", TS), ("period_start_at", TS), ("period_end_at", TS),
        ("coupon_ids", T.ArrayType(S, True)), ("synced_at", TS),
    ),
    "invoice_lines": _schema(
        ("line_id", S), ("invoice_id", S), ("subscription_id", S), ("type", S), ("amount", L),
        ("currency", S), ("quantity", L), ("price_id", S), ("plan", PLAN_STRUCT),
        ("period_start", TS), ("period_end", TS), ("livemode", B), ("proration", B),
        ("description", S), ("synced_at", TS),
    ),
    "prices": _schema(
        ("price_id", S), ("product", PRODUCT_STRUCT), ("unit_amount", L), ("currency", S),
        ("recurring_interval", S), ("recurring_interval_count", L), ("type", S), ("livemode", B),
        ("created", TS), ("nickname", S),
    ),
    "coupons": _schema(
        ("coupon_id", S), ("name", S), ("percent_off", DBL), ("amount_off", L), ("currency", S),
        ("duration", S), ("duration_in_months", L), ("livemode", B), ("created", TS),
    ),
}

CRM_TABLES = (
    "crm_accounts", "opportunities", "opportunity_lines", "contracts", "contract_records",
    "crm_subscription_links",
)
BILLING_TABLES = (
    "billing_customers", "subscription_history", "invoices", "invoice_lines", "prices", "coupons",
)
SOURCE_TABLES = CRM_TABLES + BILLING_TABLES

# Tables that carry a sync time: rows synced after a watermark mark work for
# incremental maintenance.
SYNCED_TABLES = (
    "crm_accounts", "opportunities", "opportunity_lines", "contracts", "contract_records",
    "crm_subscription_links", "invoices", "invoice_lines",
)

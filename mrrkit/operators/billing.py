"""Billing-side filters, lookups and the self-serve line join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.products import product_type

# Invoice statuses that count toward self-serve revenue. 'uncollecible' is
# misspelt on purpose: it is the literal the revenue definition has always
# used, so correctly spelt 'uncollectible' invoices do not count.
COUNTABLE_INVOICE_STATUSES = ("paid", "open", "uncollecible")
EXPIRED_INCOMPLETE = "incomplete_expired"
DEFAULT_INTERNAL_DOMAIN = "internal.example"


def current_subscriptions(subscription_history: DataFrame) -> DataFrame:
    """Subscription versions in force: current, live, and not expired while
    incomplete. A NULL in any test drops the row; two current versions stay."""
    return subscription_history.filter(
        F.col("is_current") & F.col("livemode") & (F.col("status") != EXPIRED_INCOMPLETE))


def external_customers(customers: DataFrame, internal_domain: str = DEFAULT_INTERNAL_DOMAIN) -> DataFrame:
    """Customers whose email is NULL or not at ``@internal_domain`` (any case).
    Nothing is trimmed, so subdomains and addresses with blanks are kept."""
    suffix = "@" + internal_domain.lower()
    return customers.filter(F.col("email").isNull() | ~F.lower(F.col("email")).endswith(suffix))


def countable_invoices(invoices: DataFrame,
                       statuses: tuple[str, ...] = COUNTABLE_INVOICE_STATUSES) -> DataFrame:
    """Subscription invoices in a counting status (exact match)."""
    return invoices.filter(F.col("subscription_id").isNotNull() & F.col("status").isin(*statuses))


def subscription_lines(invoice_lines: DataFrame) -> DataFrame:
    """Positive, live subscription charges. Credits are dropped, not netted;
    re-delivered copies stay separate rows."""
    return invoice_lines.filter(
        (F.col("type") == "subscription") & (F.col("amount") > 0) & F.col("livemode"))


def live_prices(prices: DataFrame) -> DataFrame:
    return prices.filter(F.col("livemode"))


def product_types(prices: DataFrame) -> DataFrame:
    """Live products of the price catalog with their revenue product type."""
    products = prices.filter(F.col("product").isNotNull() & F.col("product.livemode")).select(
        F.col("product.product_id").alias("product_id"), F.col("product.name").alias("product_name"))
    return products.distinct().withColumn("product_type", product_type(F.col("product_name")))


def resolved_line_pricing(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Attach unit amount, interval and product to each line.

    Each of amount, interval and interval count falls back independently from
    the live price to the line's live legacy plan. The product comes only
    through the live price and must itself be live.
    """
    price = live_prices(prices).select(
        F.col("price_id").alias("lp_price_id"),
        F.col("unit_amount").alias("lp_unit_amount"),
        F.col("recurring_interval").alias("lp_interval"),
        F.col("recurring_interval_count").alias("lp_interval_count"),
        F.when(F.col("product.livemode"), F.col("product.product_id")).alias("product_id"),
        F.when(F.col("product.livemode"), F.col("product.name")).alias("product_name"),
        F.coalesce(F.col("product.livemode"), F.lit(False)).alias("lp_live_product"),
    )
    live_plan = F.col("plan").isNotNull() & F.coalesce(F.col("plan.livemode"), F.lit(False))
    joined = lines.join(price, lines["price_id"] == price["lp_price_id"], "left")
    resolved = {
        "unit_amount": F.coalesce(F.col("lp_unit_amount"), F.when(live_plan, F.col("plan.amount"))),
        "recurring_interval": F.coalesce(F.col("lp_interval"), F.when(live_plan, F.col("plan.interval"))),
        "interval_count": F.coalesce(F.col("lp_interval_count"), F.when(live_plan, F.col("plan.interval_count"))),
        "product_type": F.when(F.coalesce(F.col("lp_live_product"), F.lit(False)),
                               product_type(F.col("product_name"))),
    }
    keep = [c for c in lines.columns if c not in resolved] + ["product_id", "product_name"]
    return joined.select(*keep, *[expr.alias(name) for name, expr in resolved.items()])


def invoice_coupons(invoices: DataFrame, coupons: DataFrame) -> DataFrame:
    """One row per live coupon entry on an invoice, not aggregated: a coupon
    listed twice gives two rows; unknown or non-live entries give none."""
    applied = invoices.select("invoice_id", F.explode("coupon_ids").alias("coupon_id"))
    live = coupons.filter(F.col("livemode")).select("coupon_id", "percent_off", "amount_off")
    return applied.join(live, "coupon_id", "inner").select(
        "invoice_id", "coupon_id", "percent_off", "amount_off")


def shared_discounts(invoices: DataFrame, coupons: DataFrame) -> DataFrame:
    """Ids of countable invoices with a coupon of a fixed amount, which is shared
    over the invoice's lines."""
    applied = invoice_coupons(countable_invoices(invoices), coupons)
    return applied.filter(F.col("percent_off").isNull() & F.col("amount_off").isNotNull()).select("invoice_id").distinct()


def account_map(links: DataFrame) -> DataFrame:
    """Distinct CRM account to billing subscription pairs."""
    return (links.filter(F.col("subscription_id").isNotNull())
            .select("account_id", "subscription_id").distinct())


BILLING_LINE_COLUMNS = (
    "account_id", "customer_id", "subscription_id", "invoice_id", "line_id", "amount",
    "period_start", "period_end", "unit_amount", "recurring_interval", "interval_count",
    "product_name", "product_type", "coupon_id", "percent_off", "amount_off", "invoice_total",
)


def invoice_context(invoices: DataFrame, subscription_history: DataFrame, customers: DataFrame,
                    coupons: DataFrame, links: DataFrame, internal_domain: str = DEFAULT_INTERNAL_DOMAIN,
                    periods: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Countable invoice x current version x external customer x CRM account x
    live coupon, with the subscription's contracted span when ``periods`` is given
    and the invoice columns ``keep`` as ``invoice_<name>``."""
    inv = countable_invoices(invoices)
    versions = current_subscriptions(subscription_history).select(
        F.col("subscription_id").alias("v_subscription_id"), "customer_id")
    external = external_customers(customers, internal_domain).select(
        F.col("customer_id").alias("x_customer_id"))
    accounts = account_map(links).withColumnRenamed("subscription_id", "a_subscription_id")
    cpn = invoice_coupons(inv, coupons).withColumnRenamed("invoice_id", "c_invoice_id")
    span_cols = []
    kept = [f"invoice_{c}" for c in keep]

    context = (inv.select("invoice_id", "subscription_id", *[F.col(c).alias(f"invoice_{c}") for c in keep])
               .join(versions, F.col("subscription_id") == F.col("v_subscription_id"), "inner")
               .join(external, F.col("customer_id") == F.col("x_customer_id"), "inner")
               .join(accounts, F.col("subscription_id") == F.col("a_subscription_id"), "left"))
    if periods is not None:
        spans = periods.select(F.col("subscription_id").alias("p_subscription_id"),
                               "first_contracted_date", "last_contracted_date")
        context = context.join(spans, F.col("subscription_id") == F.col("p_subscription_id"), "left")
        span_cols = ["first_contracted_date", "last_contracted_date"]
    return (context.join(cpn, F.col("invoice_id") == F.col("c_invoice_id"), "left")
            .select("invoice_id", "subscription_id", "customer_id", "account_id", "coupon_id",
                    "percent_off", "amount_off", *span_cols, *kept))


def self_serve_billing_lines(invoice_lines: DataFrame, invoices: DataFrame,
                             subscription_history: DataFrame, customers: DataFrame,
                             prices: DataFrame, coupons: DataFrame, links: DataFrame,
                             internal_domain: str = DEFAULT_INTERNAL_DOMAIN,
                             periods: DataFrame | None = None, every_total: bool = True,
                             keep: tuple[str, ...] = (), keep_invoice: tuple[str, ...] = ()) -> DataFrame:
    """Live recurring lines with invoice, subscription, customer, pricing,
    coupons and CRM account, plus the invoice total over the joined rows.

    The invoice-level context (countable invoice x current version x external
    customer x CRM account x live coupon) is assembled first, at invoice grain;
    the much larger line table then joins it once on ``invoice_id``.

    Every line of an invoice pairs with every context row of that invoice, so
    the invoice total over the joined rows is (context rows of the invoice) x
    (sum of the invoice's line amounts). Both factors are computed before the
    line join: the context count is a window over the few context rows of one
    invoice, and the line sum is a partial (map-side) aggregate of the line
    table. The big join is therefore never re-run or regrouped for the total,
    and one invoice with very many lines is summed in parallel. Fan-out from
    two current versions, two coupons or two accounts multiplies rows and
    inflates the total, as the revenue rules define. The line's currency is
    carried as an extra column for currency conversion.

    With ``periods`` (the contracted periods table, one row per subscription)
    each context row also carries its subscription's ``first_contracted_date``
    and ``last_contracted_date``. The span is attached at invoice grain, so the
    contracted-overlap test later runs as a row filter on the joined lines
    instead of a second shuffle of the line stream by subscription.

    Only amount coupons use the invoice total. Without ``every_total`` it is NULL
    on all other invoices, and their lines aren't summed. ``keep`` and
    ``keep_invoice`` name further line and invoice columns to carry; the latter
    are called ``invoice_<name>``, and ``invoice_rows`` is the number of context
    rows.
    """
    context = invoice_context(invoices, subscription_history, customers, coupons, links, internal_domain, periods,
                              tuple(c for c in keep_invoice if c != "rows"))
    carried = [c for c in ("first_contracted_date", "last_contracted_date") if c in context.columns]
    carried += [f"invoice_{c}" for c in keep_invoice]
    context = context.withColumn("invoice_rows", F.count(F.lit(1)).over(Window.partitionBy("invoice_id")))

    charges = subscription_lines(invoice_lines)
    summed = charges
    if not every_total:
        shared = shared_discounts(invoices, coupons)
        summed = charges.join(shared, "invoice_id", "left_semi")
    line_sums = (summed.groupBy(F.col("invoice_id").alias("s_invoice_id"))
                 .agg(F.sum("amount").alias("_line_sum")))
    context = (context.join(line_sums, F.col("invoice_id") == F.col("s_invoice_id"), "inner" if every_total else "left")
               .withColumn("invoice_total", F.col("invoice_rows") * F.col("_line_sum")))

    lines = resolved_line_pricing(
        charges.select(
            F.col("invoice_id").alias("l_invoice_id"), "line_id", "amount", "currency", "price_id",
            "plan", "period_start", "period_end", *keep),
        prices)
    joined = lines.join(context, F.col("l_invoice_id") == F.col("invoice_id"), "inner")
    return joined.select(*BILLING_LINE_COLUMNS, "currency", *carried, *keep)

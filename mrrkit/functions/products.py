"""Product classification by name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Product-type rules: (LIKE pattern on the lower-cased product name, type).
# The first match wins. In 'v2_%' the underscore is the LIKE wildcard for any
# single character, so 'v2-starter' is a Feed product as well.
PRODUCT_TYPE_RULES: tuple[tuple[str, str], ...] = (
    ("%chat%", "Chat"),
    ("%feed%", "Feed"),
    ("%video%", "Video"),
    ("%moderation%", "Moderation"),
    ("v2_%", "Feed"),
)
DEFAULT_PRODUCT_TYPE = "Other"


def product_type(name: Column | str,
                 rules: tuple[tuple[str, str], ...] = PRODUCT_TYPE_RULES,
                 default: str = DEFAULT_PRODUCT_TYPE) -> Column:
    """Revenue product type of a product name; ``default`` also for NULL."""
    name = F.col(name) if isinstance(name, str) else name
    lowered = F.lower(name)
    expr = None
    for pattern, label in rules:
        cond = F.coalesce(lowered.like(pattern), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)

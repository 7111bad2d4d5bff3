"""Canonical category values of the raw sources and the rule that maps raw spellings to them.

A raw text counts as a listed value when, after trimming spaces and ignoring
case, it equals one; the listed spelling is then its canonical value.
Anything else (unknown values, null) has no canonical value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Allowed values of each category column, per source table, in listed order.
ALLOWED = {
    "customers": {
        "industry": ["Healthcare", "Finance", "Manufacturing", "Retail", "Technology"],
        "company_size": ["Small", "Mid-Market", "Enterprise"],
        "country": ["US", "Canada", "UK", "Germany", "India"],
        "plan_type": ["Free", "Pro", "Business", "Enterprise"],
    },
    "product_events": {
        "event_type": ["login", "dashboard_view", "api_call", "report_export", "model_run"],
    },
    "support_tickets": {
        "priority": ["Low", "Medium", "High", "Critical"],
        "status": ["Open", "Resolved", "Pending", "Escalated"],
        "category": ["Billing", "Product Bug", "Access", "Performance", "Data Quality"],
    },
    "invoices": {
        "payment_status": ["Paid", "Pending", "Failed"],
    },
}


def allowed_values(column: str) -> list[str]:
    for columns in ALLOWED.values():
        if column in columns:
            return columns[column]
    raise KeyError(column)


def canonical(col: Column | str, values: list[str]) -> Column:
    """The listed spelling a raw value stands for, or null when it stands for none."""
    c = F.col(col) if isinstance(col, str) else col
    folded = F.lower(F.trim(c))
    expr = None
    for v in values:
        cond = folded == F.lit(v.lower())
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr


def canonical_column(col: str) -> Column:
    """``canonical`` for a known category column name."""
    return canonical(col, allowed_values(col))

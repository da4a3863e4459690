"""Validation gates checked before a table is written.

A rule is a named boolean Column that a valid row satisfies. A NULL result
counts as a violation, so a rule over a missing value fails rather than
silently passing. All rules of a gate are counted in one aggregate pass, and
only the one-row summary reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = Mapping[str, Column]


class GateFailed(Exception):
    """A table broke at least one rule; it must not be written."""

    def __init__(self, table: str, violations: dict[str, int]):
        self.table = table
        self.violations = violations
        failing = ", ".join(f"{rule}={n}" for rule, n in violations.items() if n)
        super().__init__(f"validation failed for {table}: {failing}")


class EmptyExtract(Exception):
    """An extract that must hold rows came back empty."""


def violation_counts(df: DataFrame, rules: Rules) -> DataFrame:
    """One row per rule: ``rule``, ``violations`` (rows failing it), from one pass."""
    if not rules:
        return df.sparkSession.createDataFrame([], "rule STRING, violations BIGINT")
    names = list(rules)
    counts = df.agg(
        *[
            F.count_if(~F.coalesce(rules[name], F.lit(False))).alias(f"c{i}")
            for i, name in enumerate(names)
        ]
    )
    stacked = ", ".join(f"'{name}', c{i}" for i, name in enumerate(names))
    return counts.selectExpr(f"stack({len(names)}, {stacked}) AS (rule, violations)")


def check(df: DataFrame, rules: Rules, table: str = "table") -> dict[str, int]:
    """Count violations and raise :class:`GateFailed` if any rule fails.

    With no rules the gate passes without touching the data.
    """
    if not rules:
        return {}
    summary = {row["rule"]: int(row["violations"]) for row in violation_counts(df, rules).collect()}
    if any(summary.values()):
        raise GateFailed(table, summary)
    return summary


def require_rows(df: DataFrame, what: str) -> None:
    """Raise :class:`EmptyExtract` when ``df`` has no rows (reads at most one)."""
    if df.isEmpty():
        raise EmptyExtract(f"{what} is empty")


# Order statuses the shop uses.
ORDER_STATUSES = ("placed", "paid", "shipped", "cancelled", "returned")


def order_rules() -> dict[str, Column]:
    """Row rules for order lines before they enter the silver layer."""
    status = F.lower(F.regexp_replace(F.col("status"), r"^[ \t]+|[ \t]+$", ""))
    return {
        "not_null_order_id": F.col("order_id").isNotNull(),
        "not_null_product": F.col("product_id").isNotNull(),
        "positive_quantity": F.col("quantity") > 0,
        "price_not_negative": F.col("unit_price") >= 0,
        "known_status": status.isin(*ORDER_STATUSES),
    }

"""Helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

type Expression = Column | str


def as_column(expression: Expression) -> Column:
    """Convert a SQL expression string to a Column. A Column is returned unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def alias_columns(**expressions: Expression) -> list[Column]:
    """Return columns for `select` or `agg`, each aliased to its keyword argument name."""
    return [
        (
            F.expr(f"{expression} AS `{name}`")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]


def first_matching_label(
    rules: Mapping[str, Expression], default: str | None = None
) -> Column:
    """Build a CASE WHEN that returns the label of the first matching rule. Null conditions are treated as false."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = F.when(as_column(condition), label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(as_column(condition), label)
    return case_expr.otherwise(default)

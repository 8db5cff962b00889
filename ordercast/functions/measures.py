"""Expressions for counts, ratios and forecast evaluation metrics."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, when

# Weights of the user-level metric F11 and the pair-level metric F12 in the final score.
USER_WEIGHT = 0.4
PAIR_WEIGHT = 0.6


def is_action_type(*action_types: int) -> Column:
    """Check whether ``action_type`` is one of the given types."""
    return col("action_type").isin(*action_types)


def count_actions(action_type: int) -> Column:
    """Return an aggregate expression that counts actions of the given type."""
    return expr(f"count_if(action_type = {action_type:d})")


def action_time(*action_types: int) -> Column:
    """Return ``action_time`` for actions of the given types, and null otherwise."""
    return when(is_action_type(*action_types), col("action_time"))


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its name, with null sums set to 0."""
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in columns]


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide two columns, returning 0 if the divisor is 0 or either operand is null."""
    return coalesce(try_divide(dividend, divisor), lit(0.0))


def f_scores() -> dict[str, Column]:
    """Compute ``f11``, ``f12`` and ``final_score`` from true positive, predicted and actual counts.

    With precision P and recall R, F11 = 6PR / (5R + P) over users and F12 = 5PR / (2R + 3P) over
    pairs. Using counts keeps both defined when there are no predictions or no true positives.
    """
    f11 = safe_divide(expr("6 * user_hits"), expr("5 * predicted_users + actual_users"))
    f12 = safe_divide(
        expr("5 * pair_hits"), expr("2 * predicted_pairs + 3 * actual_pairs")
    )
    return {
        "f11": f11,
        "f12": f12,
        "final_score": USER_WEIGHT * f11 + PAIR_WEIGHT * f12,
    }

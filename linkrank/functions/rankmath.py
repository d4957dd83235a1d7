"""Scalar rules of the ranking model, as JVM column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ALPHA = 0.15
DEFAULT_ROUNDS = 10
DEFAULT_TOLERANCE_PCT = 0.5
DEFAULT_MAX_ROUNDS = 10


def check_alpha(alpha: float) -> float:
    """Alpha is the jump probability and must lie in [0, 1]."""
    value = float(alpha)
    if not 0.0 <= value <= 1.0:
        raise ValueError(f"alpha must lie in [0, 1], got {alpha!r}")
    return value


def check_rounds(rounds: int, minimum: int = 0) -> int:
    value = int(rounds)
    if value != rounds or value < minimum:
        raise ValueError(f"rounds must be an integer >= {minimum}, got {rounds!r}")
    return value


def jump_rank(alpha: float, n: int, inflow: Column) -> Column:
    """One round of the random-surfer model: alpha/N + (1 - alpha) * inflow."""
    return F.lit(alpha / n) + F.lit(1.0 - alpha) * inflow


def moved(old: Column, new: Column, tolerance_pct: float) -> Column:
    """True when the rank moved by more than tolerance_pct percent of the old rank.

    An old rank of 0 moves exactly when the new one is not 0; the division is
    never evaluated for it, so the test is safe under ANSI arithmetic.
    """
    ratio = F.lit(100.0) * F.abs(old - new) / old
    return F.when(old == 0, new != 0).otherwise(ratio > F.lit(float(tolerance_pct)))

"""Null-safe predicates, code-to-label mapping and control of expression evaluation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column) -> Column:
    """Return `condition`, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def code_to_label(code: Column, labels: Mapping[object, str]) -> Column:
    """Map a code to its label, or to null if it has no mapping."""
    return F.coalesce(
        *(F.when(code == value, label) for value, label in labels.items())
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so it is not inlined into each downstream filter."""
    return F.explode_outer(F.array(expr))

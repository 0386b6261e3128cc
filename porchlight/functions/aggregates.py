"""Aggregate expressions shared by the reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    percentile_approx,
    struct,
    when,
)


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 instead of null if none match."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def min_struct(*columns: str, where: Column | None = None) -> Column:
    """Return a struct of ``columns`` from the first row when sorted by them, nulls last.

    An aggregate benefits from map-side partial aggregation, whereas a ranking window would
    shuffle all rows of a skewed key to one task.
    """
    fields = []
    for name in columns:
        fields += [isnull(name).alias(f"{name}_missing"), name]
    sort_key = struct(*fields)
    return F.min(sort_key if where is None else when(where, sort_key))


def approx_percentiles(
    value: Column, percents: Sequence[int], suffix: str = ""
) -> list[Column]:
    """Return approximate percentiles named ``p<percent><suffix>`` from one mergeable sketch.

    Each result is an actual input value, with a relative rank error of at most 0.05%.
    """
    estimates = percentile_approx(value, [percent / 100 for percent in percents], 2000)
    return [
        estimates[i].alias(f"p{percent}{suffix}") for i, percent in enumerate(percents)
    ]

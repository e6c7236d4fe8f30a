"""Audience slices, each defined by a dimension such as ``age`` and a value cast to string."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ATTRIBUTES = ("gender", "age", "os")
SLICE_COLUMNS = ("dimension", "dimension_value")


def explode_slices(dimensions: Sequence[str] = ATTRIBUTES) -> Column:
    """Return a generator expression that emits one row per dimension, adding ``SLICE_COLUMNS``.

    Unlike grouping sets, a generator preserves the input partitioning, and a null value cannot be
    confused with a subtotal.
    """
    slices = [
        F.struct(
            F.lit(name).alias("dimension"),
            F.col(name).cast("string").alias("dimension_value"),
        )
        for name in dimensions
    ]
    return F.inline(F.array(*slices))

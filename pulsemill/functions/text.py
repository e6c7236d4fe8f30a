"""Formatting helpers for the morning report digests."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_to_hundredths(value: Column) -> Column:
    """Scale by 100, round half to even and scale back, as NumPy does: 23/40 gives 0.57."""
    return F.rint(value * 100) / 100


def format_key_values(**fields: Column) -> Column:
    """Format fields as ``a=1; b=n/a``, with ISO dates and ``n/a`` for nulls."""
    parts = [
        F.concat(F.lit(f"{key}="), F.coalesce(value.cast("string"), F.lit("n/a")))
        for key, value in fields.items()
    ]
    return F.concat_ws("; ", *parts)

"""Counter and rate definitions shared by all reports."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

FEED_COUNTERS = ("views", "likes")
MESSAGE_COUNTERS = (
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)
COUNTERS = (*FEED_COUNTERS, *MESSAGE_COUNTERS)


def is_view() -> Column:
    """Check whether the action is a view. The match is case- and whitespace-sensitive."""
    return F.col("action") == "view"


def is_like() -> Column:
    """Check whether the action is a like, using an exact match as in :func:`is_view`."""
    return F.col("action") == "like"


def known(*columns: str) -> Column:
    """Check whether all the given columns are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def feed_counts() -> list[Column]:
    """Return the ``views`` and ``likes`` aggregate expressions."""
    return [F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes")]


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 instead of null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(
        F.sum(value if condition is None else F.when(condition, value)), F.lit(0)
    )


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Return the :func:`total` of each column, aliased to the column's name."""
    return [total(name).alias(name) for name in columns]


def ctr() -> Column:
    """Return the click-through rate (likes per view), or null if there are no views."""
    return F.try_divide("likes", "views").alias("ctr")


def feed_rates() -> list[Column]:
    """Return likes and views per active user, and the click-through rate."""
    return [
        F.try_divide("likes", "users").alias("likes_per_user"),
        F.try_divide("views", "users").alias("views_per_user"),
        ctr(),
    ]


def messages_per_user() -> Column:
    """Return messages per sender, or null if there are no senders."""
    return F.try_divide("messages", "sender_users").alias("messages_per_user")

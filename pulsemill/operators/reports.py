"""Morning report content: a daily text digest and the time series for the charts."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemill.functions.text import format_key_values, round_to_hundredths
from pulsemill.periods import date_literal


@dataclass(frozen=True)
class ReportLayout:
    """The chart panels and digest text of a report built from daily metrics."""

    panels: Mapping[str, Sequence[str]]
    text: Callable[[], Column]

    def digest(self, daily_kpis: DataFrame, day: date) -> DataFrame:
        """Return the digest for ``day`` as ``message``, or no rows if that day has no metrics."""
        report_day_kpis = daily_kpis.filter(F.col("day") == date_literal(day))
        return report_day_kpis.select("day", self.text().alias("message"))

    def series(self, daily_kpis: DataFrame) -> DataFrame:
        """Return one row per day and metric, labelled with its chart panel."""
        points = [
            F.struct(
                F.lit(panel).alias("panel"),
                F.lit(metric).alias("metric"),
                F.col(metric).cast("double").alias("value"),
            )
            for panel, metrics in self.panels.items()
            for metric in metrics
        ]
        return daily_kpis.select("day", F.inline(F.array(*points)))


def _format_feed_digest() -> Column:
    return format_key_values(
        date=F.col("day"),
        dau=F.col("dau"),
        ctr=F.col("ctr"),
        likes=F.col("likes"),
        views=F.col("views"),
    )


def _format_app_digest() -> Column:
    return format_key_values(
        date=F.col("day"),
        feed_dau=F.col("users"),
        messenger_dau=F.col("sender_users"),
        ctr=round_to_hundredths(F.col("ctr")),
        likes=F.col("likes"),
        views=F.col("views"),
        messages=F.col("messages"),
    )


# Layout for the output of kpis.compute_feed_kpis.
FEED_REPORT = ReportLayout(
    panels={"dau": ["dau"], "ctr": ["ctr"], "views": ["views"], "likes": ["likes"]},
    text=_format_feed_digest,
)

# Layout for the output of kpis.compute_app_kpis.
APP_REPORT = ReportLayout(
    panels={
        "dau": ["users", "sender_users"],
        "ctr": ["ctr"],
        "events": ["likes", "views", "messages"],
        "per_user": ["likes_per_user", "views_per_user", "messages_per_user"],
    },
    text=_format_app_digest,
)

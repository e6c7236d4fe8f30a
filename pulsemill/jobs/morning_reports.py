"""Jobs that write the morning reports as files for a chat bot and a charting tool to consume.

Each output directory contains ``digest``, with one line of text per run date, and ``series``, with
one Parquet file of chart points per run date, sorted by day. Rerunning a date overwrites both.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemill.operators.kpis import compute_app_kpis, compute_feed_kpis
from pulsemill.operators.reports import APP_REPORT, FEED_REPORT, ReportLayout
from pulsemill.periods import Period, date_literal
from pulsemill.session import cached
from pulsemill.sources.logs import FEED, read_logs
from pulsemill.sources.tables import Table

DIGEST_SCHEMA = {"run_date": "date", "message": "string"}
SERIES_SCHEMA = {
    "run_date": "date",
    "day": "date",
    "panel": "string",
    "metric": "string",
    "value": "double",
}


class ReportOutput(NamedTuple):
    """The digest and series tables in a report's output directory."""

    digest: Table
    series: Table

    def read(self, run_date: date) -> DataFrame:
        """Return the chart points for ``run_date``, with the digest joined on the day it covers."""
        digest_df = self.digest.read([run_date]).select(
            F.date_sub("run_date", 1).alias("day"), "message"
        )
        series_df = self.series.read([run_date]).drop("run_date")
        return series_df.join(F.broadcast(digest_df), "day", "left")


def report_output(spark: SparkSession, folder: str) -> ReportOutput:
    """Return the report tables in ``folder``."""
    return ReportOutput(
        Table(
            spark,
            f"{folder}/digest",
            DIGEST_SCHEMA,
            "run_date",
            small=True,
            file_format="text",
        ),
        Table(spark, f"{folder}/series", SERIES_SCHEMA, "run_date", small=True),
    )


def write_feed_report(
    spark: SparkSession, run_date: date, source: str, target: str
) -> ReportOutput:
    """Write the feed report: yesterday's digest and eight days of DAU, CTR, views and likes."""
    kpis_df = compute_feed_kpis(
        FEED.read(spark, source, Period.report_window(run_date))
    )
    return _write(FEED_REPORT, kpis_df, run_date, target)


def write_app_report(
    spark: SparkSession, run_date: date, source: str, target: str
) -> ReportOutput:
    """Write the app report: yesterday's digest and eight days of feed and messenger metrics."""
    kpis_df = compute_app_kpis(
        *read_logs(spark, source, Period.report_window(run_date))
    )
    return _write(APP_REPORT, kpis_df, run_date, target)


def _write(
    layout: ReportLayout, kpis_df: DataFrame, run_date: date, output_dir: str
) -> ReportOutput:
    """Write the series, then the digest, so a visible digest guarantees the series is ready."""
    output = report_output(kpis_df.sparkSession, output_dir)
    partition_cols = {"run_date": date_literal(run_date)}
    with cached(kpis_df):
        output.series.replace(
            layout.series(kpis_df).withColumns(partition_cols), [run_date]
        )
        digest_df = layout.digest(kpis_df, Period.yesterday(run_date).last)
        output.digest.replace(digest_df.withColumns(partition_cols), [run_date])
    return output

"""Tests for the output files that the morning report jobs write for delivery."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pulsemill.functions.text import format_key_values, round_to_hundredths
from pulsemill.jobs.morning_reports import write_app_report, write_feed_report
from tests.support import jan


def read_digest_text(output, run_date) -> str:
    paths = [
        path
        for folder in output.digest.folders([run_date])
        for path in Path(folder).glob("*.txt")
    ]
    return "".join(path.read_text() for path in paths)


def test_feed_digest_is_written_as_text_per_run_date(spark, worked_example, target):
    write_feed_report(spark, jan(30), worked_example, target)
    output = write_feed_report(spark, jan(31), worked_example, target)
    assert (
        read_digest_text(output, jan(30))
        == "date=2024-01-29; dau=1; ctr=n/a; likes=1; views=0\n"
    )
    assert read_digest_text(output, jan(31)) == (
        "date=2024-01-30; dau=3; ctr=0.6666666666666666; likes=2; views=3\n"
    )


def test_app_report_rounds_ctr_and_sorts_series_by_day(spark, worked_example, target):
    output = write_app_report(spark, jan(31), worked_example, target)
    assert read_digest_text(output, jan(31)) == (
        "date=2024-01-30; feed_dau=3; messenger_dau=4; ctr=0.67; likes=2; views=3; messages=7\n"
    )
    (folder,) = output.series.folders()
    (path,) = Path(folder).glob("*.parquet")
    assert (
        pq.ParquetFile(path).read()["day"].to_pylist() == [jan(23)] * 9 + [jan(30)] * 9
    )


def test_digest_is_skipped_when_one_log_has_no_events_for_yesterday(
    spark, worked_example, target
):
    output = write_app_report(spark, jan(30), worked_example, target)
    assert output.digest.folders() == []
    assert output.read(jan(30)).filter("message IS NULL").count() == 9


def test_retry_overwrites_output(spark, worked_example, empty_source, target):
    for _ in range(2):
        output = write_feed_report(spark, jan(31), worked_example, target)
    assert (output.digest.read().count(), output.series.read().count()) == (1, 12)
    write_feed_report(spark, jan(31), empty_source, target)
    assert output.digest.folders() == output.series.folders() == []


def test_ratio_formatting_matches_python(spark):
    ratios_df = spark.range(1, 2001).select((F.col("id") / 1000).alias("ratio"))
    text_col = format_key_values(
        exact=F.col("ratio"), rounded=round_to_hundredths(F.col("ratio"))
    )
    formatted = dict(ratios_df.select("ratio", text_col).collect())
    assert formatted == {
        x: f"exact={x}; rounded={round(x * 100) / 100}" for x in formatted
    }
    assert [formatted[x][-4:] for x in (1 / 8, 1 / 40, 23 / 40)] == [
        "0.12",
        "0.02",
        "0.57",
    ]

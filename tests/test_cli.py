"""Test the command-line interface."""

import pyarrow.parquet as pq
import pytest

from pulsemill.cli import COMMANDS, main
from pulsemill.sources.logs import FEED
from pulsemill.sources.tables import Table
from tests.support import action, assert_rows_equal, jan, write_rows


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"usage: pulsemill {command}" in capsys.readouterr().out


def test_run_date_is_required(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["daily-activity", "--source", "logs", "--target", "report"])
    assert "--run-date" in capsys.readouterr().err


def test_load_reload_and_read(spark, worked_example, target, capsys):
    path_args = ["--source", worked_example, "--target", target]
    main(["daily-activity", "--run-date", "2024-01-31", *path_args])
    first_load_dir = Table.open(spark, target).folders()[0].rpartition("/")[0]
    main(["replace-days", "--period", "2024-01-29..2024-01-30", *path_args])
    assert Table.open(spark, target).partitions() == {jan(29), jan(30)}
    main(["read", "--target", target])
    assert capsys.readouterr().out.count("2024-01-30") == 7
    main(["folders", "--target", target, "--retired"])
    assert [path for path in capsys.readouterr().out.split() if "load=" in path] == [
        first_load_dir
    ]


def test_query_writes_parquet_output(spark, worked_example, target):
    main(
        [
            "query",
            "--name",
            "feed_kpi_snapshot",
            "--source",
            worked_example,
            "--output",
            target,
        ]
    )
    assert_rows_equal(pq.read_table(target), [(jan(30), 3, 2, 3, 2 / 3)])


def test_query_accepts_only_supported_date_options(spark, worked_example, target):
    command = ["query", "--name", "feed_kpi_snapshot", "--source", worked_example]
    main([*command, "--run-date", "2024-01-24", "--output", target])
    assert_rows_equal(pq.read_table(target), [(jan(23), 1, 0, 1, 0.0)])
    with pytest.raises(SystemExit, match="takes no --period"):
        main([*command, "--period", "2024-01-23"])


def test_sql_binds_named_parameters(spark, worked_example, target):
    sql = "SELECT count(*) AS n FROM IDENTIFIER(:db || '.message_actions') WHERE time < :day"
    options = [
        "--source",
        worked_example,
        "--output",
        target,
        "--parameters",
        "day=2024-01-30",
    ]
    main(["sql", "--text", sql, *options])
    assert_rows_equal(pq.read_table(target), [(2,)])


def test_sql_queries_report_by_table_name(spark, worked_example, tmp_path, target):
    report_path = str(tmp_path / "report")
    main(
        [
            "daily-activity",
            "--run-date",
            "2024-01-31",
            "--source",
            worked_example,
            "--target",
            report_path,
        ]
    )
    sql = "SELECT sum(views) FROM desk.activity_report WHERE dimension = 'os'"
    main(
        [
            "sql",
            "--text",
            sql,
            "--report",
            report_path,
            "--database",
            "desk",
            "--output",
            target,
        ]
    )
    assert_rows_equal(pq.read_table(target), [(3,)])


def test_streaming_command_awaits_termination(spark, tmp_path, target):
    rows = [action(1, "2024-01-10 08:00")]
    write_rows(tmp_path / "feed_actions.parquet" / "1.parquet", rows, FEED.schema)
    main(["stream-feed-sessions", "--source", str(tmp_path), "--target", target])
    assert_rows_equal(
        Table.open(spark, target).read().select("user_id", "events"), [(1, 1)]
    )

"""Tests for parsing and ingesting exports. All input lines, including invalid ones, are synthetic."""

import pytest

from pulsemill.jobs import ingest
from pulsemill.sources.exports import parse_feed_lines, parse_message_lines, read_export
from pulsemill.sources.schemas import EXPORT_LINES
from tests.support import (
    action,
    assert_rows_equal,
    at,
    crash_before_publishing,
    jan,
    lines,
    collect_sorted_rows,
    write_rows,
    write_source,
)

TIME = "2024-01-30 10:00:00"


def make_tsv_line(
    user="1", post="2", time=TIME, kind="view", gender="1", age="25", os="iOS"
) -> str:
    return "\t".join([user, post, time, kind, gender, age, os])


def record(extra_fields: str) -> str:
    return f'{{"time": "{TIME}", {extra_fields}}}'


FEED_LINES = {
    "ok": [
        make_tsv_line(user="007", age="-1"),
        make_tsv_line(user=str(2**63 - 1), post=str(-(2**63))),
        make_tsv_line(user="0" * 40 + "1"),
        make_tsv_line(user=r"\N", kind="", os=""),
        make_tsv_line(time="2024-02-29 23:59:59"),
        make_tsv_line(time="2024-03-10 02:30:00"),
    ],
    "no_time": [make_tsv_line(time=r"\N")],
    "bad_value": [
        "user_id\tpost_id\ttime\taction\tgender\tage\tos",
        make_tsv_line(user=str(2**63)),
        make_tsv_line(age=str(2**31)),
        make_tsv_line(age="x", time=r"\N"),
        *[
            make_tsv_line(age=text)
            for text in ("", " 1", "1 ", "+1", "-", "1.0", "1e3", "1\n", "١")
        ],
        *[
            make_tsv_line(time=text)
            for text in ("", "2024-01-30", "2023-02-29 10:00:00", f"{TIME}.5")
        ],
        *[
            make_tsv_line(time=f"2024-01-30{text}")
            for text in (" 24:00:00", " 23:59:60", "T10:00:00")
        ],
        make_tsv_line(time="2024-1-30 10:00:00"),
    ],
    "malformed": [
        "",
        make_tsv_line() + "\t",
        make_tsv_line()[:20],
        make_tsv_line().replace("\t", ","),
    ],
}

MESSAGE_LINES = {
    "ok": [
        record('"user_id": "007", "reciever_id": -2, "age": null'),
        record('"client": {"time": "local", "age": ["x"]}'),
        record('"receiver_id": "not the key that counts"'),
        f' {{"time": "{TIME}"}} ',
        record(f'"extra": {"9" * 1200}, "os": "é", "age": 7'),
        record(f'"extra": {"[" * 1100}{"]" * 1100}'),
    ],
    "no_time": ["{}", '{"time": null, "user_id": 1}', f'{{"TIME": "{TIME}"}}'],
    "bad_value": [
        *[
            record(f'"age": {value}')
            for value in ("1.0", "1e2", "true", '""', '" 1"', "[1]", "{}")
        ],
        record(f'"user_id": {2**63}'),
        record(f'"user_id": {"9" * 1200}'),
        '{"time": 1706608800}',
    ],
    "malformed": [
        *[
            "",
            "null",
            "5",
            '"text"',
            "[{}]",
            "{} x",
            "{}{}",
            "{},{}",
            "{}]",
            "{},null]",
        ],
        *["{'age': 1}", '{"age": 1', '{"age": 007}', '{"age": NaN}', '{"age": 1,}'],
        *["[" * 100_000, "9" * 1200, record(f'"extra": {"9" * 1200}, "age": NaN')],
    ],
}


def write_export(tmp_path, raw_lines, name="dump", first_id=0) -> str:
    return write_rows(
        tmp_path / f"{name}.parquet", lines(raw_lines, first_id), EXPORT_LINES
    )


def assert_statuses(spark, tmp_path, parse, cases):
    expected = {
        line: status for status, raw_lines in cases.items() for line in raw_lines
    }
    parsed_df = parse(read_export(spark, write_export(tmp_path, expected)))
    assert dict(collect_sorted_rows(parsed_df.select("line", "status"))) == expected
    assert parsed_df.filter(
        "status != 'ok' AND (time IS NOT NULL OR os IS NOT NULL)"
    ).isEmpty()


def test_feed_line_statuses(spark, tmp_path):
    assert_statuses(spark, tmp_path, parse_feed_lines, FEED_LINES)


def test_message_line_statuses(spark, tmp_path):
    assert_statuses(spark, tmp_path, parse_message_lines, MESSAGE_LINES)


def test_feed_strings_are_preserved_verbatim(spark, tmp_path, target):
    export_path = write_export(
        tmp_path, [make_tsv_line("007", r"\N", kind="", os=r' "i\tOS" ')]
    )
    events = ingest.ingest_feed_export(spark, export_path, target).events
    assert_rows_equal(
        events.read(), [(0, 7, None, at(TIME), "", 1, 25, r' "i\tOS" ', jan(30))]
    )


def test_message_strings_are_unescaped_but_not_trimmed(spark, tmp_path, target):
    export_path = write_export(
        tmp_path, [record(r'"reciever_id": "02", "os": " iOS\""')]
    )
    events = ingest.ingest_message_export(spark, export_path, target).events
    assert_rows_equal(
        events.read(), [(0, None, 2, at(TIME), None, None, ' iOS"', jan(30))]
    )


def test_ingests_calendar_boundary_timestamps(spark, tmp_path, target):
    timestamps = ["0001-01-01 00:00:00", "1582-10-10 12:00:00", "9999-12-31 23:59:59"]
    export_path = write_export(
        tmp_path, [make_tsv_line(time=time) for time in timestamps]
    )
    for _ in range(2):
        events = ingest.ingest_feed_export(spark, export_path, target).events
    assert_rows_equal(
        events.read().select("time", "event_date"),
        [(at(t), at(t).date()) for t in timestamps],
    )


def test_reruns_and_overlapping_exports_do_not_duplicate_lines(spark, tmp_path, target):
    first_path = write_export(tmp_path, [make_tsv_line(), make_tsv_line(), "broken"])
    overlapping_path = write_export(
        tmp_path, ["broken", make_tsv_line(user="9")], "next", first_id=2
    )
    with crash_before_publishing(2):
        ingest.ingest_feed_export(spark, first_path, target)
    for export_path in (first_path, overlapping_path):
        output = ingest.ingest_feed_export(spark, export_path, target)
    assert_rows_equal(
        output.events.read().select("line_id", "user_id"), [(0, 1), (1, 1), (3, 9)]
    )
    assert_rows_equal(output.quarantine.read(), [(2, "dump", "broken", "malformed")])


@pytest.mark.parametrize("limit", [0, ingest.MAX_BROADCAST_HASHES])
def test_merge_inserts_each_missing_event_once(
    spark, tmp_path, target, monkeypatch, limit
):
    monkeypatch.setattr(ingest, "MAX_BROADCAST_HASHES", limit)
    source = write_source(
        tmp_path, feed_actions=[action(1, TIME, post=2, age=None)] * 2
    )
    existing_line = make_tsv_line(user="01", age=r"\N")
    new_line = make_tsv_line(age=r"\N", os="ios")
    export_path = write_export(tmp_path, [existing_line, new_line, new_line, "broken"])
    ingest.copy_feed_events(spark, source, target)
    with crash_before_publishing(1):
        ingest.merge_feed_export(spark, export_path, target)
    for _ in range(2):
        merged_df = ingest.merge_feed_export(spark, export_path, target).read()
        assert_rows_equal(merged_df.select("os"), [("iOS",), ("iOS",), ("ios",)])

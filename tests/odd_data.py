"""Small synthetic event logs with a high density of edge cases.

They cover nulls, duplicates, ties, fractional seconds, extreme IDs, timestamps on every window
boundary, clock skew, and hot keys (one user and one post each account for a third of the rows).
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import action, at, lines, message, write_source

HOUR = 3600
USERS = [None, 0, -1, -(2**63), 2**63 - 1, 2**32 + 7, *range(1, 25)]
POSTS = [None, -5, 2**40, *range(1, 14)]
ACTIONS = ["view"] * 8 + ["like"] * 4 + ["View", " like", "lіke", "share", "", None]
GENDERS = [0, 1, 1, None]
AGES = [25, 25, 25, 30, 9, -1, 0, 2**31 - 1, None]
OS_VALUES = ["iOS"] * 4 + ["Android"] * 4 + ["ios", "", "0", "null", "Ａ", None]
LONG_OS_VALUES = ["\U0001f4f1" * 50, "я" * 51, 'a,"b"\n']
DELAYS = [5] * 8 + [0, -0.5, -HOUR, HOUR, HOUR + 0.001, 11 * HOUR, 35 * HOUR, 47 * HOUR]
LONG_DELAYS = [168 * HOUR, 168 * HOUR + 1]
OFFSETS = [
    0,
    0,
    1e-6,
    -1e-6,
    0.5,
    1,
    299,
    300,
    600,
    900,
    1800,
    1800.5,
    HOUR,
    HOUR + 1,
    2 * HOUR,
]

# Reporting period boundaries, and some days in between.
DAYS = [
    "2023-12-17",
    "2023-12-18",
    "2023-12-24",
    "2023-12-25",
    "2024-01-03",
    "2024-01-16",
]
DAYS += [
    "2024-01-17",
    "2024-01-22",
    "2024-01-23",
    "2024-01-24",
    "2024-01-29",
    "2024-01-30",
]
DAYS += ["2024-01-31"]

# The Unix epoch, the far future, and the hours skipped and repeated by DST transitions.
ANOMALOUS_TIMESTAMPS = [
    "1970-01-01 00:00",
    "2030-01-01 05:00",
    "2023-03-12 02:00",
    "2023-11-05 01:00",
]


def _random_time(rng: random.Random) -> datetime | None:
    if rng.random() < 0.03:
        return None
    base = f"{rng.choice(DAYS)} {rng.choice(['00:00', '00:00', '05:00', '18:30'])}"
    timestamp = at(rng.choice(ANOMALOUS_TIMESTAMPS) if rng.random() < 0.08 else base)
    return timestamp + timedelta(seconds=rng.choice(OFFSETS))


def _random_attributes(rng: random.Random, time: datetime | None) -> dict:
    delay = rng.choice(LONG_DELAYS if rng.random() < 0.04 else DELAYS)
    if time and time.year not in (2023, 2024):
        delay = (at("2024-01-20 12:00") - time).total_seconds()
    os_name = rng.choice(LONG_OS_VALUES if rng.random() < 0.03 else OS_VALUES)
    return {
        "gender": rng.choice(GENDERS),
        "age": rng.choice(AGES),
        "os": os_name,
        "delay": delay,
    }


def _skewed_choice(rng: random.Random, values: list):
    return 7 if rng.random() < 1 / 3 else rng.choice(values)


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    late_duplicates = [
        (*row[:-1], row[-1] + timedelta(hours=9)) for row in rng.sample(rows, 60)
    ]
    return rows + late_duplicates + rng.sample(rows, 60) + rows[:1] * 80


def _format_tsv_value(value) -> str:
    return r"\N" if value is None else str(value)


def _generate_feed_lines(rng: random.Random, feed: list[tuple]) -> list[str]:
    existing = [
        "\t".join(map(_format_tsv_value, row[:-1])) for row in rng.sample(feed, 150)
    ]
    modified = [line.replace("view", "like") for line in existing]
    return (
        existing
        + modified
        + modified[:20]
        + [line[: rng.randrange(40)] for line in existing[:20]]
    )


def _generate_message_lines(rng: random.Random, messages: list[tuple]) -> list[str]:
    keys = ["user_id", "reciever_id", "time", "gender", "age", "os"]
    records = [
        dict(zip(keys, row[:-1], strict=True)) for row in rng.sample(messages, 150)
    ]
    json_lines = [json.dumps(record, default=str) for record in records]
    return (
        json_lines
        + json_lines[:10]
        + [line[: rng.randrange(60)] for line in json_lines[:20]]
    )


def _generate_history() -> list[tuple]:
    def make_daily_rows(
        event_date: date, views: int | None, dimensions=("gender", "age", "os")
    ) -> list[tuple]:
        return [(event_date, name, None, views, 1, 1, 1, 1, 1) for name in dimensions]

    return [
        *make_daily_rows(date(2023, 12, 10), 4),
        *make_daily_rows(date(2023, 12, 11), 4) * 2,
        *make_daily_rows(date(2023, 12, 13), 4, ["age"]),
        *make_daily_rows(date(2023, 12, 14), None),
        *make_daily_rows(date(2024, 1, 24), 3_000_000_000),
        *make_daily_rows(date(2024, 1, 26), 4),
        *make_daily_rows(date(2024, 2, 5), 4),
    ]


def _random_action(rng: random.Random) -> tuple:
    user = _skewed_choice(rng, USERS)
    post = _skewed_choice(rng, POSTS)
    time = _random_time(rng)
    return action(
        user, time, rng.choice(ACTIONS), post, **_random_attributes(rng, time)
    )


def _random_message(rng: random.Random) -> tuple:
    sender = _skewed_choice(rng, USERS)
    receiver = _skewed_choice(rng, USERS)
    time = _random_time(rng)
    return message(sender, receiver, time, **_random_attributes(rng, time))


def _generate_assignments(rng: random.Random) -> list[tuple]:
    groups = {
        "a/b": ["control", "control", "new", "new", "New", None],
        "б": ["x", "control "],
    }
    return [
        (user, experiment, rng.choice(names), _random_time(rng))
        for experiment, names in groups.items()
        for user in [*USERS, 1, 2, 3, 999]
    ] + [(7, "hot", "control", _random_time(rng)) for _ in range(40)]


def write_edge_case_source(directory: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    feed = [_random_action(rng) for _ in range(1500)]
    messages = [_random_message(rng) for _ in range(1200)]
    messages += [
        message(3, receiver, "2024-01-24 09:04:59.5") for receiver in range(12)
    ]
    # User 99 has long been inactive, but still receives a message.
    feed.append(action(99, "2023-12-24 05:00"))
    messages += [message(99, 7, "2023-12-25 05:00"), message(7, 99, "2024-01-29 05:00")]
    return write_source(
        directory,
        feed_actions=_with_duplicates(rng, feed),
        message_actions=_with_duplicates(rng, messages),
        feed_export=lines(_generate_feed_lines(rng, feed)),
        message_export=lines(_generate_message_lines(rng, messages)),
        report_history=_generate_history(),
        experiment_groups=_generate_assignments(rng),
    )

import pytest

from pulsemill.session import ROWS_PER_TASK_KEY, build_session
from tests.odd_data import write_edge_case_source
from tests.support import action, message, write_source


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a non-UTC time zone, since results must not depend on it."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def small_shards(spark):
    """Treat keys with more than 12 rows as hot, so small inputs exercise skew handling."""
    spark.conf.set(ROWS_PER_TASK_KEY, "12")
    yield
    spark.conf.unset(ROWS_PER_TASK_KEY)


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory):
    return write_edge_case_source(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def worked_example(tmp_path_factory):
    """Write logs small enough to verify by hand, for a run date of 2024-01-31.

    On the 30th, user 1 uses both products, 2 only the messenger, and 5 only the feed. User 3 sends
    but receives nothing, 4 only receives, and 6 sends from two OSes, once to themselves.
    """
    user3_attrs = {"age": 30, "os": "Android"}
    user2_attrs = {"gender": 0, "os": "Android"}
    feed = [
        action(3, "2024-01-22 23:59:59", **user3_attrs),
        action(3, "2024-01-23 00:00:00", **user3_attrs),
        action(1, "2024-01-29 10:00:00", "like"),
        action(1, "2024-01-30 00:00:00"),
        action(1, "2024-01-30 09:00:00"),
        action(1, "2024-01-30 09:01:00", "like"),
        action(5, "2024-01-30 12:00:00", "like", gender=0, age=40),
        action(3, "2024-01-30 23:59:59", **user3_attrs),
        action(1, "2024-01-31 00:00:00"),
    ]
    messages = [
        message(2, 1, "2024-01-23 10:00", **user2_attrs),
        message(2, 1, "2024-01-25 10:00", **user2_attrs),
        message(1, 2, "2024-01-30 08:00"),
        message(1, 2, "2024-01-30 08:05"),
        message(1, 4, "2024-01-30 08:10"),
        message(2, 1, "2024-01-30 09:00", **user2_attrs),
        message(3, 1, "2024-01-30 10:00", **user3_attrs),
        message(6, 2, "2024-01-30 11:00", age=40),
        message(6, 6, "2024-01-30 11:30", age=40, os="Android"),
    ]
    source_dir = tmp_path_factory.mktemp("example")
    return write_source(source_dir, feed_actions=feed, message_actions=messages)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")

import pytest

from pulsemill.llm.shards import BROADCAST_SETTING
from pulsemill.session import ROWS_PER_TASK_KEY, default_settings
from tests.llm.corpus import EDGE_CASE_ROWS, documents


@pytest.fixture
def odd_docs(spark):
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(params=["broadcast", "routed"])
def either_way(spark, request):
    """Run a test with default settings, and again simulating a corpus too large to broadcast."""
    routed_settings = {BROADCAST_SETTING: "0", ROWS_PER_TASK_KEY: "12"}
    with default_settings(spark, routed_settings if request.param == "routed" else {}):
        yield

"""Tests for checkpoint cleanup in the shared checkpoint directory."""

import pytest
from pyspark.sql import DataFrame

from pulsemill.session import checkpointed, short_lived
from pulsemill.sources import files


def is_stored(df: DataFrame) -> bool:
    return any(files.is_file(df.sparkSession, path) for path in df.inputFiles())


def test_short_lived_deletes_only_checkpoints_created_during_build(spark):
    input_df = checkpointed(spark.range(4))
    with short_lived(
        lambda: checkpointed(input_df.filter("id > 0")).filter("id < 3")
    ) as result_df:
        retained_df = checkpointed(result_df)
        assert is_stored(result_df)
    assert [is_stored(df) for df in (input_df, result_df, retained_df)] == [
        True,
        False,
        True,
    ]
    assert sorted(retained_df.collect()) == [(1,), (2,)]


def test_failed_build_cleans_up_checkpoints(spark):
    checkpoints = []

    def failing_build() -> DataFrame:
        checkpoints.append(checkpointed(spark.range(4)))
        raise ValueError("stopped")

    with pytest.raises(ValueError, match="stopped"), short_lived(failing_build):
        pass
    assert not is_stored(checkpoints[0])

"""Broadcast and shuffle lookups for indexes stored as tables of ``shard`` ids and packed ``arrays``.

An index within the size limit is broadcast, which avoids shuffling the probe rows. For a larger
index, the probes are shuffled to their shards instead. Both strategies give the same results.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemill.llm.arrays import run_start_mask
from pulsemill.llm.tasks import rows_to_batch, map_cogroups, rows_in
from pulsemill.session import checkpointed, get_rows_per_task

BROADCAST_SETTING = "spark.pulsemill.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20
_BYTES_PER_ROW = 256


def fits_broadcast(df: DataFrame, payload_col: str) -> bool:
    """Check whether ``df`` fits the broadcast limit, estimating its size from ``payload_col``."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    return (
        df.agg(F.sum(F.octet_length(payload_col) + _BYTES_PER_ROW)).first()[0] or 0
    ) <= max_bytes


def estimate_shard_count(keys: DataFrame) -> int:
    """Estimate how many shards are needed for each shard's ``keys`` to fit in one task."""
    return keys.count() // get_rows_per_task(keys.sparkSession) + 1


def broadcast_shards(index: DataFrame) -> Broadcast | None:
    """Broadcast the arrays keyed by shard id, or return None if they exceed the broadcast limit."""
    if not fits_broadcast(index, "arrays"):
        return None
    arrays_by_shard = dict(rows_in(index.select("shard", "arrays").toArrow()))
    return index.sparkSession.sparkContext.broadcast(arrays_by_shard)


def group_by_shard(
    hashes: np.ndarray, num_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each shard id with the indices of its signed ``hashes``, matching Spark's ``pmod``."""
    shard_ids = hashes % num_shards
    order = np.argsort(shard_ids, kind="stable")
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(shard_ids[order])), len(order)]
    ):
        yield int(shard_ids[order[start]]), order[start:end]


def probe_shards(
    probes: DataFrame,
    index: DataFrame,
    lookup: Callable[[bytes, pa.Table], pa.RecordBatch],
    schema: pa.Schema,
) -> DataFrame:
    """Cogroup the distinct ``probes`` with ``index`` by ``shard`` and apply ``lookup``.

    To mitigate skew, probes are salted and a hot shard is replicated across as many tasks as its
    probe count requires.
    """

    def probe_group(probe_rows: pa.Table, index_rows: pa.Table) -> pa.RecordBatch:
        if not (probe_rows.num_rows and index_rows.num_rows):
            return rows_to_batch([], schema)
        return lookup(index_rows["arrays"][0].as_py(), probe_rows)

    probes = checkpointed(probes.distinct())
    num_salts = F.ceil(F.count("*") / get_rows_per_task(probes.sparkSession)).alias(
        "parts"
    )
    salt_counts = checkpointed(probes.groupBy("shard").agg(num_salts))
    salt = F.pmod(F.xxhash64(*probes.columns), "parts")
    salted_probes = probes.join(salt_counts, "shard").select(
        *probes.columns, salt.alias("part")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    replicated_index = index.join(salt_counts, "shard").select(
        "shard", "arrays", all_salts
    )
    return map_cogroups(
        salted_probes, replicated_index, ["shard", "part"], probe_group, schema
    )

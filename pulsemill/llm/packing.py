"""Pack documents into training sequences using online, bounded-space best-fit bin packing.

Each partition keeps a fixed number of windows (bins) open. A document goes into the fullest window
it fits in; if there is none, the fullest window is evicted (Csirik and Johnson, 2001). Windows that
are still open at the end are merged across partitions. Only these leftovers are shuffled.

Every row is packed, even if its id is null or duplicated. Empty or null text produces only the
end-of-document token, and text longer than the sequence length fills whole sequences first.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, chain
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemill.llm.tasks import (
    Batches,
    rows_to_batch,
    map_batches,
    map_groups,
    readable_text,
    rows_in,
)
from pulsemill.llm.tokens import ID_BYTES, encoder, pack_ids
from pulsemill.session import checkpointed

_PIECE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("ids", pa.binary()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
)
_PIECES_PER_BATCH = 512

# Size of each partition's sequence id range. Merged leftovers use the upper half of a range.
_SEQUENCES_PER_PARTITION = 1 << 32


@dataclass(frozen=True)
class PackingConfig:
    """Sequence format and per-task memory bounds for packing.

    A window that would be emitted with more than ``max_padding`` unused positions is first filled
    with a prefix of the document that did not fit. Set it to ``length`` to disable this splitting.
    """

    length: int = 4096
    end_id: int = 2
    open_windows: int = 64
    max_padding: int = 16
    partitions_per_merge: int = 8


class Piece(NamedTuple):
    """A contiguous slice of ``ids`` at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes | memoryview

    @property
    def length(self) -> int:
        """The number of tokens in this piece."""
        return len(self.ids) // ID_BYTES

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """Split the piece into its first ``length`` tokens and the remainder."""
        ids = memoryview(self.ids)
        split_at = length * ID_BYTES
        return self._replace(ids=ids[:split_at]), self._replace(
            start=self.start + length, ids=ids[split_at:]
        )


class OpenWindows:
    """Best-fit packer that keeps its open windows sorted by remaining capacity, fullest first."""

    def __init__(self, packing: PackingConfig) -> None:
        self._packing = packing
        self._windows: list[tuple[int, list[Piece]]] = []

    def pack(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack the pieces and yield completed sequences. Partially filled windows stay open."""
        for piece in pieces:
            yield from self._place(piece)

    def close(self) -> Iterator[list[Piece]]:
        """Flush the remaining open windows."""
        while self._windows:
            yield self._windows.pop(0)[1]

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        packing, windows = self._packing, self._windows
        while piece.length > packing.length:
            head, piece = piece.cut(packing.length)
            yield [head]
        if len(windows) == packing.open_windows and piece.length > windows[-1][0]:
            free_space, fullest = windows.pop(0)
            if free_space > packing.max_padding:
                head, piece = piece.cut(free_space)
                fullest.append(head)
            yield fullest
        best_fit = bisect_left(windows, piece.length, key=itemgetter(0))
        free_space, pieces = (
            windows.pop(best_fit) if best_fit < len(windows) else (packing.length, [])
        )
        # Copy the slice so that an open window does not retain a long document's entire buffer.
        pieces.append(piece._replace(ids=bytes(piece.ids)))
        if free_space == piece.length:
            yield pieces
        else:
            insort(windows, (free_space - piece.length, pieces), key=itemgetter(0))


def pack_documents(
    docs: DataFrame, tokenizer_path: str, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    The columns are ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    and ``ids`` (little-endian uint32). Sequence ids are unique but not consecutive.
    ``tokenizer_path`` points to a vocabulary file, which only needs to exist on the driver.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    texts = docs.select(F.col("doc_id").cast("long"), readable_text().alias("text"))
    pieces = checkpointed(
        map_batches(texts, partial(_pack_partition, vocabulary, packing), _PIECE_SCHEMA)
    )
    ids_per_merge = _SEQUENCES_PER_PARTITION * packing.partitions_per_merge
    merge_id = (
        F.col("sequence_id")
        - F.col("sequence_id") % ids_per_merge
        + _SEQUENCES_PER_PARTITION // 2
    )
    leftovers = pieces.filter(F.isnull("offset")).withColumn("sequence_id", merge_id)
    merged = map_groups(
        leftovers, ["sequence_id"], partial(_pack_leftovers, packing), _PIECE_SCHEMA
    )
    length = (F.octet_length("ids") / ID_BYTES).cast("long").alias("length")
    return (
        pieces.filter(F.isnotnull("offset"))
        .unionByName(merged)
        .select("doc_id", "start", length, "doc_tokens", "sequence_id", "offset", "ids")
    )


def _pack_partition(
    vocabulary: Broadcast, packing: PackingConfig, batches: Batches
) -> Batches:
    """Tokenize and pack one partition. Leftover pieces are emitted last, with a null ``offset``."""
    encode = encoder(vocabulary.value)
    end_token = pack_ids([packing.end_id])

    def tokenize_documents() -> Iterator[Piece]:
        for batch in batches:
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encode(batch["text"]), strict=True
            ):
                yield Piece(doc_id, 0, len(ids) // ID_BYTES + 1, ids + end_token)

    first_id = TaskContext.get().partitionId() * _SEQUENCES_PER_PARTITION
    windows = OpenWindows(packing)
    leftovers = (
        (*piece, first_id, None) for piece in chain.from_iterable(windows.close())
    )
    rows = chain(
        _assign_sequence_ids(windows.pack(tokenize_documents()), first_id), leftovers
    )
    for batch_rows in batched(rows, _PIECES_PER_BATCH):
        yield rows_to_batch(batch_rows, _PIECE_SCHEMA)


def _pack_leftovers(packing: PackingConfig, leftovers: pa.Table) -> pa.RecordBatch:
    """Pack leftovers longest first, then repack any still-open windows using a single window."""
    pieces = [Piece(*row) for row in rows_in(leftovers.select(Piece._fields))]
    pieces.sort(key=lambda piece: (-piece.length, str(piece[:3]), piece.ids))
    windows = OpenWindows(packing)
    final_window = OpenWindows(replace(packing, open_windows=1))
    sequences = chain(
        windows.pack(pieces),
        final_window.pack(chain.from_iterable(windows.close())),
        final_window.close(),
    )
    return rows_to_batch(
        _assign_sequence_ids(sequences, leftovers["sequence_id"][0].as_py()),
        _PIECE_SCHEMA,
    )


def _assign_sequence_ids(
    sequences: Iterable[list[Piece]], first_id: int
) -> Iterator[tuple]:
    for sequence_id, pieces in enumerate(sequences, first_id):
        offset = 0
        for piece in pieces:
            yield *piece[:3], bytes(piece.ids), sequence_id, offset
            offset += piece.length


def assemble_sequences(
    pieces: DataFrame, length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``ids``, piece ``offsets`` and unpadded ``tokens`` count.

    Each sequence is padded to ``length`` unless its token count is a power of two.
    """
    token_count = F.col("tokens")
    padded_bytes = (
        F.when(F.bit_count(token_count) == 1, token_count).otherwise(length) * ID_BYTES
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("tokens"),
            F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"),
        )
        .select(
            "sequence_id",
            "tokens",
            F.col("parts.offset").alias("offsets"),
            F.rpad(
                concatenated_ids, padded_bytes.cast("int"), F.lit(pack_ids([pad_id]))
            ).alias("ids"),
        )
    )

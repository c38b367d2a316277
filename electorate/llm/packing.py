"""Pack tokenized documents into training sequences in a single pass with bounded memory.

Each task keeps a fixed number of open windows and assigns each document to the best-fitting one. If
none fits, the fullest window is emitted to make room. Only the windows still open at the end are
shuffled and merged with those of neighbouring tasks.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import chain, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from electorate.llm.batches import (
    Batches,
    map_batches,
    map_records,
    broadcast_with_class,
)
from electorate.llm.tables import assign_global_index
from electorate.llm.text import sanitize_text
from electorate.llm.tokenization import Encoder
from electorate.session import materialize, new_scratch_path

_SEQUENCE_SCHEMA = (
    "task LONG, ordinal LONG, pieces ARRAY<STRUCT<"
    "doc_id: LONG, start: LONG, length: LONG, doc_tokens: LONG, offset: LONG"
    ">>, tokens BINARY, n_tokens LONG"
)
_TASKS_PER_MERGE = 8
_FREE_SPACE_KEY = attrgetter("free")


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    Attributes:
        length: Maximum number of tokens per sequence.
        open_windows: Maximum number of unfinished sequences per task.
        max_padding: A window with more free space than this is filled with the start of a document
            before it is emitted. If set to ``length``, only documents longer than a sequence are
            split.
        end_id: Token id appended to every document.
    """

    length: int = 2048
    open_windows: int = 64
    max_padding: int = 8
    end_id: int = 1

    def __post_init__(self) -> None:
        if self.length < 1 or self.open_windows < 1 or self.max_padding < 0:
            raise ValueError(
                "Length and open windows must be positive, and padding not negative"
            )


DEFAULT_PACKING = PackingConfig()


class Piece(NamedTuple):
    """A contiguous slice of a document's token ``ids``, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, size: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``size`` tokens and the remainder."""
        remainder = self._replace(start=self.start + size, ids=self.ids[size:])
        return self._replace(ids=self.ids[:size]), remainder


@dataclass
class _Window:
    free: int
    pieces: list[Piece] = field(default_factory=list)

    def take(self, piece: Piece) -> Piece:
        """Add as much of ``piece`` as fits and return the remainder."""
        head, remainder = piece.cut(self.free)
        # Copy the slice, since a view would keep a long document's entire array in memory.
        self.pieces.append(head._replace(ids=head.ids.copy()))
        self.free -= len(head.ids)
        return remainder


class OnlinePacker:
    """Best-fit bin packer with a bounded number of open windows, sorted from fullest to emptiest."""

    def __init__(self, packing: PackingConfig) -> None:
        self._packing = packing
        self._windows: list[_Window] = []

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Pack ``piece`` and yield any completed sequences."""
        windows, packing = self._windows, self._packing
        while size := len(piece.ids):
            best_fit = bisect_left(windows, size, key=_FREE_SPACE_KEY)
            if best_fit < len(windows):
                window = windows.pop(best_fit)
            elif size >= packing.length or len(windows) < packing.open_windows:
                window = _Window(packing.length)
            elif (window := windows.pop(0)).free <= packing.max_padding:
                yield window.pieces
                continue
            piece = window.take(piece)
            if window.free:
                insort(windows, window, key=_FREE_SPACE_KEY)
            else:
                yield window.pieces

    def leftovers(self) -> Iterator[list[Piece]]:
        """Yield the pieces of each open window without closing it."""
        yield from (window.pieces for window in self._windows)

    def drain(self) -> Iterator[list[Piece]]:
        """Flush all windows, filling the fullest with pieces from the emptiest."""
        windows = self._windows
        while windows:
            fullest = windows.pop(0)
            while windows and fullest.free > self._packing.max_padding:
                remainder = fullest.take(windows[-1].pieces.pop())
                if len(remainder.ids):
                    windows[-1].pieces.append(remainder)
                elif not windows[-1].pieces:
                    windows.pop()
            yield fullest.pieces


def pack_documents(
    docs: DataFrame, encoder: Encoder, packing: PackingConfig = DEFAULT_PACKING
) -> DataFrame:
    """Pack ``doc_id, text`` into ``sequence_id, pieces, tokens, n_tokens, padded_length``.

    Sequence ids are consecutive from 0. ``tokens`` holds unpadded token ids as ``encoder.dtype``,
    and ``pieces`` records their provenance: ``doc_id, start, length, doc_tokens, offset``.
    A sequence should be padded to full length unless its length is already a power of two.

    Every row is treated as a document, including duplicates and rows without an id. Each token
    appears in exactly one piece, regardless of document length. A null or empty text produces only
    the end token. Other columns are ignored, and empty input produces no sequences. The output is
    deterministic for the same input splits.
    """
    spark = docs.sparkSession
    # Broadcast the encoder so that all tasks on a worker share one instance and its word cache.
    broadcast_encoder = broadcast_with_class(spark, encoder)
    packed = map_batches(
        docs.select(F.col("doc_id").cast("long"), sanitize_text("text").alias("text")),
        lambda batches: _pack_partition(batches, broadcast_encoder.value, packing),
        f"{_SEQUENCE_SCHEMA}, is_open BOOLEAN",
    )
    scratch_path = new_scratch_path(spark)
    packed.write.partitionBy("is_open").parquet(scratch_path, compression="zstd")
    staged = spark.read.schema(packed.schema).parquet(scratch_path)
    open_windows = (
        staged.filter("is_open")
        .withColumn("merge", F.expr(f"-1 - task DIV {_TASKS_PER_MERGE}"))
        .repartition("merge")
        .sortWithinPartitions("merge", "task", "ordinal")
        .select("merge", "pieces", "tokens")
    )
    merged = map_records(
        open_windows,
        partial(_merge_leftovers, encoder.dtype, packing),
        _SEQUENCE_SCHEMA,
    )
    sequences = (
        staged.filter("NOT is_open").drop("is_open").unionByName(materialize(merged))
    )
    padded_length = F.expr(f"IF(bit_count(n_tokens) = 1, n_tokens, {packing.length})")
    return assign_global_index(sequences, "sequence_id").withColumn(
        "padded_length", padded_length
    )


def _pack_partition(
    batches: Batches, encoder: Encoder, packing: PackingConfig
) -> Iterator[tuple]:
    def encode_batch(batch: pa.RecordBatch) -> Iterator[Piece]:
        encoded = encoder.encode(batch["text"])
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
            yield Piece(doc_id, 0, len(ids) + 1, np.concatenate([ids, end_token]))

    end_token = np.array([packing.end_id], encoder.dtype)
    task_id = TaskContext.get().partitionId()
    packer = OnlinePacker(packing)
    completed = chain.from_iterable(
        map(packer.add, chain.from_iterable(map(encode_batch, batches)))
    )
    yield from ((*record, False) for record in _to_records(task_id, completed))
    yield from ((*record, True) for record in _to_records(task_id, packer.leftovers()))


def _merge_leftovers(
    dtype: np.dtype, packing: PackingConfig, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Repack the leftover pieces of each fixed-size group of tasks, longest first."""
    for group_id, windows in groupby(rows, itemgetter(0)):
        pieces = [
            Piece(piece["doc_id"], piece["start"], piece["doc_tokens"], ids)
            for _, piece_metadata, tokens in windows
            for piece, ids in unpack_pieces(piece_metadata, tokens, dtype)
        ]
        pieces.sort(key=lambda piece: -len(piece.ids))
        packer = OnlinePacker(packing)
        completed = chain.from_iterable(map(packer.add, pieces))
        yield from _to_records(group_id, chain(completed, packer.drain()))


def unpack_pieces(
    pieces: list[dict], tokens: bytes, dtype: np.dtype
) -> Iterator[tuple[dict, np.ndarray]]:
    """Pair each of a sequence's ``pieces`` with its token ids."""
    ids = np.frombuffer(tokens, dtype)
    return (
        (piece, ids[piece["offset"] : piece["offset"] + piece["length"]])
        for piece in pieces
    )


def _to_records(task_id: int, sequences: Iterable[list[Piece]]) -> Iterator[tuple]:
    for ordinal, pieces in enumerate(sequences):
        piece_metadata, offset = [], 0
        for piece in pieces:
            piece_metadata.append(
                (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
            )
            offset += len(piece.ids)
        yield task_id, ordinal, piece_metadata, b"".join(
            piece.ids.tobytes() for piece in pieces
        ), offset

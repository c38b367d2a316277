"""Write token sequences to binary shards in training order.

A keyed permutation assigns each sequence a slot (its position in that order) without a lookup table
or a global sort. Records are fixed-size, so the slot determines the file and byte offset: a trainer
reads sequentially and can resume from any step with a single seek.

The output folder contains ``shard-NUMBER.bin``, the Parquet table ``index``, and ``layout.json``,
which is written last. It must be on a file system that PyArrow can access from every executor.
"""

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import batched, groupby

import numpy as np
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from electorate.folders import list_folder, qualify_path
from electorate.llm.batches import map_records
from electorate.llm.bits import mix64
from electorate.llm.tables import assign_global_index
from electorate.operators.skew import get_shuffle_partitions
from electorate.session import materialize

_SLOT_RECORD_SCHEMA = "slot LONG, sequence_id LONG, compressed BINARY"
_INDEX_SCHEMA = "slot LONG, shard LONG, byte_offset LONG, sequence_id LONG, n_tokens LONG, crc32 LONG"
_FEISTEL_ROUNDS = 6
_RECORD_BATCH_SIZE = 1024


@dataclass(frozen=True)
class ShardLayout:
    """The record format, size and ordering of the shard files.

    Attributes:
        length: The number of tokens per record. Shorter sequences are padded.
        dtype: The NumPy dtype of token ids, in both the input and the files.
        pad_id: The token id used for padding.
        shard_sequences: The number of records per shard. The last shard may have fewer.
        key: The seed for the permutation. Use a different key for each epoch.
    """

    length: int = 2048
    dtype: str = "<u2"
    pad_id: int = 0
    shard_sequences: int = 16_384
    key: str = "epoch-0"

    @property
    def stride(self) -> int:
        """The record size in bytes."""
        return self.length * np.dtype(self.dtype).itemsize


DEFAULT_LAYOUT = ShardLayout()


def permute(indices: np.ndarray, count: int, key: str) -> np.ndarray:
    """Map ``indices`` in ``[0, count)`` to slots using the permutation seeded by ``key``.

    A Feistel network permutes a domain rounded up to the next power of four. Out-of-range results
    are permuted again until they are in range (cycle walking), averaging under four iterations.
    """
    if len(indices) and not 0 <= indices.min() <= indices.max() < count:
        raise ValueError(f"Only numbers from 0 to {count - 1} have a slot")
    half_bits = max(1, ((count - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half_bits) - 1)
    round_keys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * _FEISTEL_ROUNDS), "<u8"
    )
    slots = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right ^ round_key) & mask)
        slots[pending] = (left << half_bits) | right
        pending = pending[slots[pending] >= count]
    return slots.astype(np.int64)


def write_shards(
    sequences_df: DataFrame, folder: str, layout: ShardLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Write a materialized table of ``sequence_id, tokens`` to a new ``folder``; return the index.

    The index has one row per record: ``slot, shard, byte_offset, sequence_id, n_tokens`` and the
    ``crc32`` of the padded record. Output depends on the rows and layout, not on partitioning.

    Every row gets its own slot, even with a null or duplicate id. Null or empty tokens produce a
    padding-only record, and oversized sequences are split across multiple records. Other columns
    are ignored, and empty input produces no shards.
    """
    spark = sequences_df.sparkSession
    if list_folder(spark, folder := qualify_path(spark, folder)):
        raise FileExistsError(f"{folder} is not empty")
    numbered_df, num_records = _numbered_records(sequences_df, layout.stride)

    def assign_slots(records: Iterator[tuple]) -> Iterator[tuple]:
        # The shuffle codec finds few repeats in token ids; zstd's entropy coding compresses them well.
        compress = ZstdCompressor().compress
        for batch in batched(records, _RECORD_BATCH_SIZE):
            indices, sequence_ids, tokens = zip(*batch, strict=True)
            slots = permute(np.array(indices), num_records, layout.key).tolist()
            yield from zip(slots, sequence_ids, map(compress, tokens), strict=True)

    num_shards = max(1, -(-num_records // layout.shard_sequences))
    num_partitions = min(num_shards, get_shuffle_partitions(sequences_df))
    # Slots are uniformly distributed, so range partitioning needs no sampling pass.
    partition_id = F.expr(
        f"int(slot DIV {layout.shard_sequences} * {num_partitions} DIV {num_shards})"
    )
    sorted_df = (
        map_records(
            numbered_df.select("number", "sequence_id", "tokens"),
            assign_slots,
            _SLOT_RECORD_SCHEMA,
        )
        .repartitionById(num_partitions, partition_id)
        .sortWithinPartitions("slot")
    )
    map_records(
        sorted_df, partial(_write, folder, layout), _INDEX_SCHEMA
    ).write.parquet(f"{folder}/index")
    fs, path = FileSystem.from_uri(folder)
    with fs.open_output_stream(f"{path}/layout.json") as file:
        file.write(
            json.dumps({"count": num_records, "layout": asdict(layout)}).encode()
        )
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_slots(folder: str, start_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield padded records in training order from ``start_slot``. ``folder`` must be absolute."""
    fs, path = FileSystem.from_uri(folder)
    with fs.open_input_stream(f"{path}/layout.json") as file:
        metadata = json.loads(file.read())
    layout = ShardLayout(**metadata["layout"])
    records_per_shard = layout.shard_sequences
    for shard, slots in groupby(
        range(start_slot, metadata["count"]), lambda slot: slot // records_per_shard
    ):
        with fs.open_input_file(f"{path}/{_shard_name(shard)}") as file:
            file.seek(max(0, start_slot - shard * records_per_shard) * layout.stride)
            for _ in slots:
                yield np.frombuffer(file.read(layout.stride), layout.dtype)


def _numbered_records(sequences_df: DataFrame, stride: int) -> tuple[DataFrame, int]:
    """Return the records, with ``number`` assigned in sequence id order, and the record count.

    Packed sequences each fit in one record and have contiguous ids, so they skip the sort.
    """
    tokens = F.coalesce("tokens", F.lit(b"")).alias("tokens")
    normalized_df = sequences_df.select(F.col("sequence_id").cast("long"), tokens)
    num_sequences = normalized_df.count()
    in_bounds_df = normalized_df.filter(
        f"sequence_id BETWEEN 0 AND {num_sequences - 1} AND length(tokens) <= {stride}"
    )
    if in_bounds_df.select("sequence_id").distinct().count() == num_sequences:
        return normalized_df.withColumn("number", F.col("sequence_id")), num_sequences
    chunk_starts = F.explode(
        F.expr(f"sequence(1, greatest(length(tokens), 1), {stride})")
    )
    ranked_df = materialize(
        normalized_df.withColumn("start", chunk_starts)
        .selectExpr("sequence_id", f"substring(tokens, start, {stride}) AS tokens")
        .orderBy("sequence_id", F.xxhash64("tokens"))
        .withColumn("task", F.spark_partition_id())
        .withColumn("ordinal", F.monotonically_increasing_id() % (1 << 33))
    )
    return assign_global_index(ranked_df, "number"), ranked_df.count()


def _write(
    folder: str, layout: ShardLayout, records: Iterator[tuple]
) -> Iterator[tuple]:
    """Write shard files and yield an index row for each record.

    Each shard is written to a temporary file and renamed once complete. Task retries are idempotent.
    """
    fs, path = FileSystem.from_uri(folder)
    fs.create_dir(path)
    padding = np.full(layout.length, layout.pad_id, layout.dtype)
    decompress = ZstdDecompressor().decompress
    for shard, shard_records in groupby(
        records, lambda record: record[0] // layout.shard_sequences
    ):
        temp_path = f"{path}/.{_shard_name(shard)}.{uuid.uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            for slot, sequence_id, compressed in shard_records:
                tokens = decompress(compressed)
                n_tokens = len(tokens) // padding.itemsize
                record = tokens + padding.tobytes()[len(tokens) :]
                file.write(record)
                offset = slot % layout.shard_sequences * layout.stride
                yield slot, shard, offset, sequence_id, n_tokens, zlib.crc32(record)
        fs.move(temp_path, f"{path}/{_shard_name(shard)}")


def _shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"

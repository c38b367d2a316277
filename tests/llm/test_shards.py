import zlib
from pathlib import Path

import numpy as np
import pytest

from electorate.llm.shards import ShardLayout, permute, read_slots, write_shards
from tests.llm.support import table

SEQUENCES_SCHEMA = "sequence_id LONG, tokens BINARY"
LAYOUT = ShardLayout(length=4, pad_id=999, shard_sequences=7)


def tokens(*ids):
    return np.array(ids, LAYOUT.dtype).tobytes()


def read_records(shard_dir, start=0):
    return [record.tolist() for record in read_slots(shard_dir, start)]


@pytest.mark.parametrize("count", [0, 1, 2, 3, 4, 5, 17, 1_024, 1_025, 100_003])
def test_permute_assigns_each_slot_exactly_once(count):
    assert sorted(permute(np.arange(count), count, "key")) == list(range(count))


def test_permutation_is_well_shuffled_and_depends_on_key():
    indices = np.arange(10_000)
    first, second = (permute(indices, 10_000, key) for key in "ab")
    assert np.abs(np.corrcoef([indices, first, second]) - np.eye(3)).max() < 0.05
    assert permute(indices[77:78], 10_000, "a") == first[77]
    assert 9 * 10**11 <= permute(indices, 10**12, "a").max() < 10**12


def test_shards_follow_permutation_and_reads_resume_from_any_slot(spark, output_dir):
    rows = [(n, tokens(*[n] * (1 + n % 4))) for n in range(100)]
    index = write_shards(
        table(spark, rows[::-1], SEQUENCES_SCHEMA, 5), output_dir, LAYOUT
    ).collect()

    order = np.argsort(permute(np.arange(100), 100, LAYOUT.key)).tolist()
    expected = [([n] * (1 + n % 4) + [999] * 3)[:4] for n in order]
    assert all(
        read_records(output_dir, start) == expected[start:]
        for start in (0, 6, 7, 99, 100)
    )
    assert [row.sequence_id for row in sorted(index)] == order
    shard_bytes = [
        path.read_bytes() for path in sorted(Path(output_dir).glob("shard-*"))
    ]
    assert list(map(len, shard_bytes)) == [7 * 8] * 14 + [2 * 8]
    assert all(
        zlib.crc32(shard_bytes[row.shard][row.byte_offset :][:8]) == row.crc32
        for row in index
    )
    with pytest.raises(FileExistsError):
        write_shards(table(spark, rows, SEQUENCES_SCHEMA), output_dir, LAYOUT)


def test_writes_all_edge_case_rows_regardless_of_partitioning(spark, output_dir):
    rows = [
        (None, tokens(1)),
        *[(5, tokens(2))] * 2,
        (-3, None),
        (9, tokens(*range(6))),
    ]
    write_shards(table(spark, rows, SEQUENCES_SCHEMA, 1), f"{output_dir}/a", LAYOUT)
    write_shards(
        table(spark, rows[::-1], SEQUENCES_SCHEMA, 3), f"{output_dir}/b", LAYOUT
    )
    assert read_records(f"{output_dir}/a") == read_records(f"{output_dir}/b")
    unpadded = [
        [n for n in record if n != 999] for record in read_records(f"{output_dir}/a")
    ]
    assert sorted(unpadded) == [[], [0, 1, 2, 3], [1], [2], [2], [4, 5]]


def test_empty_input(spark, output_dir):
    assert write_shards(
        table(spark, [], SEQUENCES_SCHEMA), output_dir, LAYOUT
    ).isEmpty()
    assert read_records(output_dir) == []

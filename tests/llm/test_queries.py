import zlib

import duckdb
import pytest

from electorate.llm import queries
from electorate.llm.definitions import NEAREST_VECTORS_SQL, QUALITY_VERDICTS_SQL
from electorate.llm.shards import read_slots
from electorate.sources.extract import table_path
from tests.llm.support import make_documents, table
from tests.support.results import collect_sorted
from tests.support.session import sample_data_dir


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.nearest_vectors, NEAREST_VECTORS_SQL),
        (queries.quality_verdicts, QUALITY_VERDICTS_SQL),
    ],
    ids=["nearest_vectors", "quality_verdicts"],
)
def test_query_matches_reference_sql(spark, query, statement):
    data_dir = sample_data_dir("sf0.01")
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        expected = connection.sql(statement).to_arrow_table()
    actual = query(spark, data_dir)
    assert (actual.columns, collect_sorted(actual)) == (
        expected.column_names,
        collect_sorted(expected),
    )


def test_nearest_vectors_uses_floor_quantization_and_excludes_non_finite_vectors(
    spark, output_dir
):
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5, 0.99]),
        (2, [float("inf"), 1.0]),
        (20, [float("nan")]),
    ]
    embeddings = table(spark, rows, "vec_id LONG, embedding ARRAY<FLOAT>")
    embeddings.write.parquet(table_path(output_dir, "embeddings"))
    assert collect_sorted(queries.nearest_vectors(spark, output_dir)) == [
        (0, 1, 1, 64 * 32 - 63)
    ]


def test_digest_columns_for_small_corpus(spark, output_dir):
    # The password is fake test data.
    docs = make_documents(spark, [None, "password=" + "a" * 24])
    docs.write.parquet(table_path(output_dir, "documents"))
    (digest,) = spark.sql("SELECT sha2('assign:0:33,hex:9:33', 256)").first()
    assert collect_sorted(queries.secret_findings(spark, output_dir))[1][:5] == (
        1,
        1,
        0,
        1,
        digest,
    )
    assert collect_sorted(queries.near_duplicates(spark, output_dir))[0] == (
        0,
        "0" * 16,
        0,
    )
    eos_only_piece = (0, 0, 1, zlib.crc32(b"\x01\0\0\0"), 1, 0)
    assert (
        collect_sorted(queries.packed_pieces(spark, output_dir))[0][:6]
        == eos_only_piece
    )


def test_reports_full_assignment_span_when_value_meets_min_length(spark, output_dir):
    # The credentials are fake test data.
    docs = make_documents(
        spark, ["😀 API_Key : 'sixsix' passwd=five5", "token=AKIA" + "MADEUP00" * 2]
    )
    docs.write.parquet(table_path(output_dir, "documents"))
    findings = queries.secret_findings(spark, output_dir)
    assert collect_sorted(findings.drop("base_sha256")) == [
        (0, 1, 0, 0, "assign:2:19"),
        (1, 1, 1, 0, "assign:0:26,access:6:26"),
    ]
    assert findings.filter("base_sha256 != sha2(spans, 256)").isEmpty()


def test_shards_contain_every_packed_piece(spark, output_dir):
    data_dir = sample_data_dir("sf0.001")
    index = queries.training_shards(spark, data_dir, output_dir)
    slot_by_sequence_id = dict(collect_sorted(index.select("sequence_id", "slot")))
    records = list(read_slots(f"{output_dir}/shards"))
    pieces = queries.packed_pieces(spark, data_dir).collect()
    for piece in pieces:
        ids = records[slot_by_sequence_id[piece.sequence_id]][piece.offset :][
            : piece["length"]
        ]
        assert zlib.crc32(ids.astype("<u4")) == piece.ids_crc32
    assert sum(piece["length"] for piece in pieces) > 0.98 * 2048 * len(records)

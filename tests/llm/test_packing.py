import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from electorate.llm import tokenization
from electorate.llm.packing import (
    OnlinePacker,
    PackingConfig,
    Piece,
    pack_documents,
    unpack_pieces,
)
from electorate.llm.tokenization import Encoder
from tests.llm.support import DOCUMENTS_SCHEMA, make_documents, random_prose, table

EDGE_CASE_FRAGMENTS = [
    *"aZ9 \t\n\x0b\x01\x1c\x85\xa0Σİ.😀",
    chr(0x301),
    "'s",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return Encoder(path), Tokenizer.from_file(path)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text, add_special_tokens=False).ids


def packed_lengths(config, lengths):
    packer = OnlinePacker(config)
    pieces = (Piece(n, 0, length, np.zeros(length)) for n, length in enumerate(lengths))
    emitted = [sequence for piece in pieces for sequence in packer.add(piece)]
    return [
        [len(piece.ids) for piece in sequence]
        for sequence in [*emitted, *packer.drain()]
    ]


@settings(max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        max_size=4,
    )
)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    actual = [ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))]
    assert actual == [reference_token_ids(tokenizer, text) for text in texts]


def test_token_ids_match_reference_after_cache_eviction(encoders, monkeypatch):
    monkeypatch.setattr(tokenization, "_REMEMBERED_BYTES", 5_000)
    monkeypatch.setattr(tokenization, "_TEXT_BYTES_AT_ONCE", 2_000)
    encoder, tokenizer = encoders
    texts = [random_prose(seed, 20 * seed) for seed in range(30)]
    actual = [ids.tolist() for ids in encoder.encode(pa.array(texts))]
    assert actual == [reference_token_ids(tokenizer, text) for text in texts]


def test_packer_uses_best_fit_and_emits_fullest_window():
    config = PackingConfig(length=10, open_windows=2, max_padding=10)
    assert packed_lengths(config, [5, 7, 2, 6, 4, 23]) == [
        [7, 2],
        [6, 4],
        [10],
        [10],
        [5, 3],
    ]


def test_packer_splits_piece_to_fill_window_exceeding_max_padding():
    config = PackingConfig(length=10, open_windows=2, max_padding=1)
    assert packed_lengths(config, [6, 7, 8, 9]) == [[7, 3], [6, 4], [5, 5]]


@settings(max_examples=300)
@given(st.lists(st.integers(1, 70)), st.integers(1, 4), st.integers(0, 5))
def test_only_last_sequence_may_exceed_max_padding(lengths, open_windows, max_padding):
    sizes = list(
        map(sum, packed_lengths(PackingConfig(20, open_windows, max_padding), lengths))
    )
    assert sum(sizes) == sum(lengths) and all(0 < size <= 20 for size in sizes)
    assert all(size >= 20 - max_padding for size in sizes[:-1])


def test_every_token_is_packed_exactly_once(spark, encoders):
    encoder, tokenizer = encoders
    rows = [(n, random_prose(n, 3 * n)) for n in range(90)]
    rows += [
        (7, random_prose(7, 21)),
        (None, "no id"),
        (100, None),
        (101, random_prose(0, 60_000)),
    ]
    docs = table(spark, [(*row, None) for row in rows], DOCUMENTS_SCHEMA, parts=4)

    sequences = pack_documents(
        docs, encoder, PackingConfig(length=256, open_windows=4)
    ).collect()

    actual, doc_lengths = Counter(), defaultdict(set)
    for sequence in sequences:
        end_offsets = np.cumsum([piece["length"] for piece in sequence.pieces]).tolist()
        assert [*(piece["offset"] for piece in sequence.pieces), sequence.n_tokens] == [
            0,
            *end_offsets,
        ]
        for piece, ids in unpack_pieces(
            sequence.pieces, sequence.tokens, encoder.dtype
        ):
            actual.update(
                (piece["doc_id"], *indexed_token)
                for indexed_token in enumerate(ids.tolist(), piece["start"])
            )
            doc_lengths[piece["doc_id"]].add(piece["doc_tokens"])
    expected = [
        (doc_id, [*reference_token_ids(tokenizer, text or ""), 1])
        for doc_id, text in rows
    ]
    assert actual == Counter(
        (doc_id, *indexed_token)
        for doc_id, ids in expected
        for indexed_token in enumerate(ids)
    )
    assert doc_lengths == {doc_id: {len(ids)} for doc_id, ids in expected}
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )
    assert sum(not 248 <= sequence.n_tokens <= 256 for sequence in sequences) <= 1


@pytest.mark.parametrize(("count", "padded"), [(0, []), (3, [2048]), (4, [4])])
def test_power_of_two_lengths_are_not_padded(spark, count, padded):
    sequences = pack_documents(make_documents(spark, [""] * count), Encoder()).collect()
    assert [sequence.padded_length for sequence in sequences] == padded

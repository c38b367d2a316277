"""Encode texts as token ids using a pretrained vocabulary."""

import os
from collections.abc import Iterator
from functools import cached_property
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from electorate.llm.batches import slice_by_weight

DEFAULT_VOCABULARY = "word_bpe_49k.json"

_TEXT_BYTES_AT_ONCE = 4 << 20
_WORD_BATCH_SIZE = 256
_REMEMBERED_BYTES = 48 << 20
_WORD_SEPARATOR = "\x01"
_WHITESPACE_TEST_TEXT = (
    f" It's  42\tnaïve,\n\nWORDS {_WORD_SEPARATOR} of the (same) text.\r\n"
)


class Encoder:
    """Encodes text using a ``tokenizers`` file, without adding special tokens or truncating.

    If the tokenizer discards whitespace, a text can be encoded word by word. Each distinct word is
    then encoded once and stored in a size-limited cache, which is several times faster.

    Attributes:
        dtype: The smallest little-endian unsigned dtype that fits every token id.
    """

    def __init__(self, path: str | None = None) -> None:
        """Load the tokenizer at ``path``, defaulting to the word vocabulary in ``TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.dtype = np.dtype(
            "<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        )
        self._forget()

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text. ``texts`` must not contain nulls."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch_slice in slice_by_weight(
            pc.binary_length(texts).to_numpy(), _TEXT_BYTES_AT_ONCE
        ):
            if self._ignores_spacing:
                yield from self._encode_by_word(texts[batch_slice].cast(pa.string()))
            else:
                yield from map(self._ids, texts[batch_slice].to_pylist())

    @cached_property
    def _ignores_spacing(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        per_word_ids = np.concatenate(
            [self._ids(word) for word in _WHITESPACE_TEST_TEXT.split()]
        )
        return (
            np.array_equal(per_word_ids, self._ids(_WHITESPACE_TEST_TEXT))
            and len(self._ids(_WORD_SEPARATOR)) == 1
            and all(token.content.split() == [token.content] for token in added_tokens)
        )

    def _encode_by_word(self, texts: pa.Array) -> list[np.ndarray]:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        token_ids = self._ids_of_words(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        text_offsets = token_ids.offsets.to_numpy()[words.offsets.to_numpy()]
        return np.split(
            token_ids.values.to_numpy().astype(self.dtype, copy=False),
            text_offsets[1:-1],
        )

    def _ids_of_words(self, distinct_words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._word_ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        input_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = distinct_words.take(cache_misses)
        new_ids = map(
            self._encode_words, batched(new_words.to_pylist(), _WORD_BATCH_SIZE)
        )
        self._word_ids = pa.concat_arrays([self._word_ids, *new_ids])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._word_ids.take(cache_indices)

    def _encode_words(self, words: tuple[str, ...]) -> pa.Array:
        """Return a list of token ids per word, using a single tokenizer call.

        Falls back to one call per word if any word produces the separator's token id.
        """
        token_ids = self._ids(
            " ".join(chain.from_iterable((_WORD_SEPARATOR, word) for word in words))
        )
        separator_indices = np.flatnonzero(token_ids == token_ids[0])
        if len(separator_indices) != len(words):
            return pa.array([self._ids(word) for word in words], self._word_ids.type)
        offsets = np.append(separator_indices, len(token_ids)) - np.arange(
            len(words) + 1
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.delete(token_ids, separator_indices)
        )

    def _ids(self, text: str) -> np.ndarray:
        (encoded,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, self.dtype)

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.from_numpy_dtype(self.dtype)))

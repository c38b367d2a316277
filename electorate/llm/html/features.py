"""Per-block features for the labeller: tag path, hashed bag of words and position in the page."""

from collections.abc import Sequence
from itertools import accumulate
from math import log1p
from zlib import crc32

import numpy as np

from electorate.llm.bits import unpack_bits
from electorate.llm.html.blocks import PATH_BITS, Block

_WORD_BUCKETS = 64
_NUM_METRICS = 11

NUM_FEATURES = len(PATH_BITS) + _WORD_BUCKETS + _NUM_METRICS


def block_features(blocks: Sequence[Block]) -> np.ndarray:
    """Return a page's feature matrix, with one row of ``NUM_FEATURES`` values per block."""
    if not blocks:
        return np.zeros((0, NUM_FEATURES), np.float32)
    block_words = [block.text.encode().lower().split() for block in blocks]
    word_counts = np.array([len(words) for words in block_words])
    hashes = np.fromiter(
        (crc32(word) for words in block_words for word in words),
        np.int64,
        word_counts.sum(),
    )
    flat_indices = (
        np.repeat(np.arange(len(blocks)) * _WORD_BUCKETS, word_counts)
        + hashes % _WORD_BUCKETS
    )
    bucket_counts = np.bincount(
        flat_indices, minlength=len(blocks) * _WORD_BUCKETS
    ).reshape(len(blocks), -1)

    page_chars = sum(len(block.text) for block in blocks)
    max_container_chars = max(block.box.parent.chars for block in blocks)
    next_shared_depths = [*(block.shared_depth for block in blocks[1:]), 0]
    metrics = [
        (
            log1p(len(block.text)) / 2 - 2,
            block.link_share,
            block.text[-1] in ".!?",
            block.box.parent.chars / page_chars,
            block.box.parent.chars == max_container_chars,
            block.box.depth - block.shared_depth > 1,
            block.box.depth - block.shared_depth > 2,
            block.box.depth - next_shared_depth > 1,
            block.box.depth - next_shared_depth > 2,
            position < 0,
            position > 0,
        )
        for block, next_shared_depth, position in zip(
            blocks, next_shared_depths, _positions_relative_to_main(blocks), strict=True
        )
    ]
    paths = unpack_bits(np.array([block.path for block in blocks], np.uint64))[
        :, : len(PATH_BITS)
    ]
    # Smooth the term frequencies, since the few words in a short block carry little signal.
    return np.hstack(
        [paths, bucket_counts / (word_counts[:, None] + 8), metrics], dtype=np.float32
    )


def _positions_relative_to_main(blocks: Sequence[Block]) -> list[int]:
    """Return each block's position relative to the container with the most text.

    Positions are negative before the container, zero inside it and positive after it.
    """
    anchor = max(range(len(blocks)), key=lambda index: blocks[index].box.parent.chars)
    depth = blocks[anchor].box.parent.depth
    region_ids = list(accumulate(block.shared_depth < depth for block in blocks))
    return [region_id - region_ids[anchor] for region_id in region_ids]

"""Train the block labeller on a sample of a crawl and apply it to every page.

No manual labelling is needed. Sampled blocks get weak labels where the markup is unambiguous, and
the sampled text is also used to generate synthetic pages with known labels.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched
from random import Random

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from electorate.llm.batches import map_records
from electorate.llm.html.blocks import (
    BOILERPLATE_MASK,
    PATH_BITS,
    Block,
    Box,
    parse_blocks,
)
from electorate.llm.html.features import NUM_FEATURES, block_features
from electorate.llm.html.layouts import generate_synthetic_page
from electorate.llm.html.lstm import SequenceLabeller
from electorate.llm.text import sanitize_text

_PAGE_BATCH_SIZE = 128


def train_labeller(
    pages: DataFrame,
    max_sample_pages: int = 250,
    max_page_bytes: int = 200_000,
    num_synthetic_pages: int = 2_000,
) -> SequenceLabeller:
    """Train a labeller on rows of ``page_id, html``. Training is deterministic.

    Uses a hash-based sample of up to ``max_sample_pages`` pages of at most ``max_page_bytes`` each,
    plus ``num_synthetic_pages`` pages generated from their text. The limits apply only to training.
    """
    hashed = pages.select(
        F.xxhash64("page_id", "html").alias("draw"), sanitize_text("html").alias("html")
    )
    # Downsample first so that each task doesn't send a full-size sample of its own.
    downsampled = hashed.filter(
        F.col("draw") % max(1, pages.count() // (2 * max_sample_pages)) == 0
    )
    candidates = downsampled.filter(F.octet_length("html") <= max_page_bytes).distinct()
    sample = candidates.orderBy("draw").limit(max_sample_pages).collect()
    return fit_labeller([row.html for row in sample], num_synthetic_pages)


def fit_labeller(
    sample: Sequence[str], num_synthetic_pages: int = 2_000
) -> SequenceLabeller:
    """Fit a labeller on the HTML in ``sample`` and on synthetic pages generated from its text."""
    real_pages = [blocks for page in sample if (blocks := parse_blocks(page))]
    texts = [
        block.text
        for blocks in real_pages
        for block in blocks
        if not block.path & BOILERPLATE_MASK
    ]
    rng = Random(0)
    labelled = [(blocks, _assign_weak_labels(blocks)) for blocks in real_pages]
    labelled += [
        generate_synthetic_page(rng, texts) for _ in range(num_synthetic_pages)
    ]
    labeller = SequenceLabeller(NUM_FEATURES)
    labeller.fit(
        [
            (block_features(page), np.float32(labels))
            for page, labels in labelled
            if page
        ]
    )
    return labeller


def extract_main_text(pages: DataFrame, labeller: SequenceLabeller) -> DataFrame:
    """Return ``page_id, url, text, n_blocks, n_kept`` for each row of ``page_id, url, html``.

    ``text`` contains the blocks labelled as main text, separated by blank lines. Each block is
    classified with the whole page as context, regardless of page length. No shuffle is required.

    Null or empty HTML produces empty text. Null IDs and URLs pass through, and duplicate rows are
    preserved. Other columns are ignored. Empty input returns no rows.
    """
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        sanitize_text("html"),
    )
    schema = "page_id LONG, url STRING, text STRING, n_blocks LONG, n_kept LONG"
    return map_records(
        rows.toDF("page_id", "url", "html"),
        partial(_extract_partition, labeller),
        schema,
    )


def _extract_partition(
    labeller: SequenceLabeller, pages: Iterator[tuple]
) -> Iterator[tuple]:
    for batch in batched(pages, _PAGE_BATCH_SIZE):
        parsed = [parse_blocks(html) for *_, html in batch]
        predictions = labeller.label([block_features(blocks) for blocks in parsed])
        for (page_id, url, _), blocks, is_main in zip(
            batch, parsed, predictions, strict=True
        ):
            main_texts = [blocks[index].text for index in np.flatnonzero(is_main)]
            yield page_id, url, "\n\n".join(main_texts), len(blocks), len(main_texts)


def _assign_weak_labels(blocks: Sequence[Block]) -> list[float]:
    """Label prose in a page's only article 1, boilerplate outside it 0, and all else NaN."""
    pairs = [(block, _find_enclosing_article(block)) for block in blocks]
    # Require exactly one article: additional ones may be comments, and with none, an element that
    # looks like boilerplate may wrap the whole page.
    if (
        len(
            {
                id(article)
                for block, article in pairs
                if article and not block.path & BOILERPLATE_MASK
            }
        )
        != 1
    ):
        return [np.nan] * len(blocks)

    def label_block(block: Block, article: Box | None) -> float:
        if article:
            return (
                np.nan
                if block.path & BOILERPLATE_MASK or block.link_share > 0.5
                else 1.0
            )
        return 0.0 if block.path & PATH_BITS["against"] else np.nan

    return [label_block(*pair) for pair in pairs]


def _find_enclosing_article(block: Block) -> Box | None:
    box = block.box
    while box and box.tag != "article":
        box = box.parent
    return box

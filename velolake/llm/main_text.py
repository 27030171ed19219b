"""Extract the main text of web pages with a recurrent block labeller.

Based on Leonhardt et al., "Boilerplate Removal using a Neural Sequence Labeling Model" (2020). A
page is modelled as a sequence of text blocks. Each block is encoded as a feature vector of its tag
path and hashed words, and a bidirectional LSTM labels it using the whole page as context.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, octet_length, xxhash64

from velolake.llm import lstm
from velolake.llm.arrays import (
    lengths_to_bounds,
    range_mask,
    parent_indices,
    concat_ranges,
)
from velolake.llm.frames import sample_by_hash, text_or_empty
from velolake.llm.html_blocks import Block, find_container_ranges, split_into_blocks
from velolake.llm.learning import Adam
from velolake.llm.page_examples import (
    LabelledPage,
    SyntheticPageGenerator,
    label_by_markup,
)
from velolake.llm.words import find_words, rebatch_by_bytes
from velolake.sources.scratch import materialized

PATH_VOCAB_SIZE = 256
WORD_BUCKETS = 64
HIDDEN_SIZE = 32

_SYNTHETIC_PAGE_COUNT = 3000
_TRAINING_STEPS = 800
_BATCH_SIZE = 32
_LEARNING_RATE = 0.02
# Long pages are split into chunks of this many blocks to bound the time per training step.
_TRAINING_BLOCKS = 80
# Path tokens that appear in fewer pages than this are dropped to avoid overfitting.
_MIN_PAGES = 3
_FALLBACK_TEXT = (
    "Some made-up prose stands in for the articles where the sample has none to offer."
)


class BlockLabeller(NamedTuple):
    """A trained model: the feature index of each known path token, and the LSTM weights."""

    path_columns: dict[str, int]
    weights: lstm.Weights

    def main_texts(self, pages: Sequence[list[Block]]) -> list[str]:
        features = _build_block_features(pages, self.path_columns)
        bounds = lengths_to_bounds([*map(len, pages)])
        is_main = iter(lstm.predict(self.weights, features, bounds) > 0.5)
        return [
            " ".join(block.text for block in page if next(is_main)) for page in pages
        ]


def _build_position_features(
    pages: Sequence[list[Block]], prose_word_counts: np.ndarray, is_headline: np.ndarray
):
    """Return each block's container share of page prose, and whether it is in a headline's container."""
    bounds = lengths_to_bounds([*map(len, pages)])
    page_ids = parent_indices(bounds)
    container_ranges = np.array(
        [span for blocks in pages for span in find_container_ranges(blocks)], np.int64
    )
    starts, ends = container_ranges.reshape(-1, 2).T + bounds[page_ids]
    prefix_sums = lengths_to_bounds(prose_word_counts)
    prose_share = (prefix_sums[ends] - prefix_sums[starts]) / (
        1 + np.diff(prefix_sums[bounds])
    )[page_ids]
    return np.column_stack(
        [
            2 * prose_share,
            range_mask(len(page_ids), starts[is_headline], ends[is_headline]),
        ]
    )


def _build_block_features(
    pages: Sequence[list[Block]], path_columns: dict[str, int]
) -> np.ndarray:
    """Build per-block features: multi-hot path, hashed bag of words, structure and position."""
    blocks = [block for page in pages for block in page]
    path_to_id = {}
    path_ids = [path_to_id.setdefault(block.path, len(path_to_id)) for block in blocks]
    path_features = np.zeros((len(path_to_id), len(path_columns)), np.float32)
    for path, path_id in path_to_id.items():
        path_features[
            path_id, [path_columns[token] for token in path if token in path_columns]
        ] = 1

    words = find_words(
        pc.ascii_lower(pa.array([block.text for block in blocks], pa.string()))
    )
    word_counts = np.diff(words.bounds)
    flat_indices = parent_indices(words.bounds) * WORD_BUCKETS + (
        words.hashes() % WORD_BUCKETS
    ).astype(np.int64)
    bag_of_words = np.bincount(
        flat_indices, minlength=len(blocks) * WORD_BUCKETS
    ).reshape(-1, WORD_BUCKETS)

    structure = [
        (1, 2 * block.link_share, block.text[-1] in ".!?", block.climb, block.descent)
        for block in blocks
    ]
    structure = np.minimum(np.reshape(structure, (-1, 5)), 4)
    is_headline = np.array(["h1" in block.path for block in blocks], bool)
    position = _build_position_features(
        pages, word_counts * (structure[:, 1] < 1), is_headline
    )
    parts = [
        path_features[path_ids],
        bag_of_words / word_counts[:, None],
        np.log(word_counts) / 2,
        structure,
        position,
    ]
    return np.column_stack([part.astype(np.float32) for part in parts])


def train_labeller(examples: Sequence[LabelledPage], seed: int = 0) -> BlockLabeller:
    """Train the LSTM on pages whose blocks are labelled as main text or boilerplate."""
    page_counts = Counter(
        token
        for blocks, _ in examples
        for token in sorted(set().union(*(block.path for block in blocks)))
    )
    vocab = [
        token
        for token, count in page_counts.most_common(PATH_VOCAB_SIZE)
        if count >= _MIN_PAGES
    ]
    path_columns = {token: column for column, token in enumerate(vocab)}
    page_batches = batched((blocks for blocks, _ in examples), _BATCH_SIZE)
    features = np.concatenate(
        [_build_block_features(pages, path_columns) for pages in page_batches]
    )
    labels = np.concatenate([labels for _, labels in examples])
    page_bounds = lengths_to_bounds([len(blocks) for blocks, _ in examples])
    starts = np.flatnonzero(
        concat_ranges(0, np.diff(page_bounds)) % _TRAINING_BLOCKS == 0
    )
    lengths = np.diff(starts, append=len(labels))

    rng = np.random.default_rng(seed)
    weights = lstm.init_weights(features.shape[1], HIDDEN_SIZE, rng)
    optimizer = Adam(weights)
    for step in range(_TRAINING_STEPS):
        batch = rng.integers(len(starts), size=_BATCH_SIZE)
        rows = concat_ranges(starts[batch], lengths[batch])
        bounds = lengths_to_bounds(lengths[batch])
        gradients = lstm.compute_gradients(
            weights, features[rows], bounds, labels[rows]
        )
        optimizer.step(gradients, _LEARNING_RATE * (1 - step / _TRAINING_STEPS))
    return BlockLabeller(path_columns, weights)


def fit_labeller(
    pages: DataFrame,
    sample_pages: int = 400,
    sample_page_bytes: int = 200_000,
    seed: int = 0,
) -> BlockLabeller:
    """Train a labeller on unlabelled `html`, generating labels as described in `page_examples`.

    Samples `sample_pages` distinct pages by hash, each at most `sample_page_bytes` in size. Null
    and empty pages are ignored. If the sample contains no prose, placeholder text is used.
    """
    eligible_pages = pages.select(text_or_empty("html")).filter(
        octet_length("html") <= sample_page_bytes
    )
    hashed_pages = eligible_pages.filter("html <> ''").withColumn(
        "lot", xxhash64("html", lit(seed))
    )
    with materialized(hashed_pages.select("lot").distinct()) as distinct_hashes:
        sampled_hashes = [
            row.lot
            for row in sample_by_hash(distinct_hashes, "lot", sample_pages).collect()
        ]
    sample = (
        hashed_pages.filter(col("lot").isin(sampled_hashes))
        .groupBy("lot")
        .agg(F.min("html"))
        .collect()
    )
    parsed = [split_into_blocks(html) for _, html in sorted(sample)]
    labelled = [
        (blocks, labels) for blocks in parsed if any(labels := label_by_markup(blocks))
    ]
    prose = [
        block.text
        for blocks in parsed
        for block in blocks
        if not block.link_share and " " in block.text
    ]
    generator = SyntheticPageGenerator(prose or [_FALLBACK_TEXT], seed)
    return train_labeller(
        labelled + [generator.example() for _ in range(_SYNTHETIC_PAGE_COUNT)], seed
    )


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add a `text` column with the main content blocks of the full `html`, joined by single spaces.

    Character references are decoded and whitespace within each block is collapsed. Pages that are
    null, empty or have no main content produce an empty string, and malformed HTML is parsed on a
    best-effort basis. Rows are processed independently, regardless of ids or duplicates. Other
    columns are preserved, but an existing `text` column is overwritten. No shuffle is required.
    """

    @arrow_udf("string")
    def main_text_udf(html: pa.Array) -> pa.Array:
        texts = []
        for batch in rebatch_by_bytes([pa.record_batch({"html": html})], "html"):
            texts += labeller.main_texts(
                [*map(split_into_blocks, batch["html"].to_pylist())]
            )
        return pa.array(texts, pa.string())

    return pages.withColumn("text", main_text_udf(text_or_empty("html")))

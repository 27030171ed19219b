"""Score documents for toxicity with a classifier chain.

The *terms* of a text are its lowercased words, their prefixes (which approximate stemming), and its
punctuation sequences. Spark counts them over a sample of labelled documents and keeps all that are
predictive of a category. Only the sample's counts of these terms are collected to the driver to fit
the chain, which then scores every document without a shuffle.
"""

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, lit, struct, xxhash64

from velolake.llm.arrays import lengths_to_bounds, parent_indices, concat_ranges
from velolake.llm.classifier_chain import (
    SparseFeatures,
    CategoryClassifier,
    fit_chain,
    predict_chain,
)
from velolake.llm.frames import IntermediateTables, sample_by_hash, text_or_empty
from velolake.llm.near_duplicates import near_duplicate_classes
from velolake.llm.words import (
    build_byte_classes,
    find_words,
    hash_spans,
    rebatch_by_bytes,
)
from velolake.operators.skew import repartition_by_keys
from velolake.sources.scratch import scratch_scope

STEM_BYTES = (4, 5, 6, 7)
# A term is predictive of a category if it reaches this document frequency within the category, and
# this lift relative to all other documents.
MIN_DOC_FREQUENCY = 3
MIN_LIFT = 4
# Long texts are also scored in sliding windows, so that benign text cannot dilute a toxic passage.
WINDOW_WORDS, WINDOW_STRIDE = 200, 100

_WORDS_AND_PUNCTUATION = build_byte_classes(apart=string.punctuation)
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]"


class ToxicityModel(NamedTuple):
    categories: tuple[str, ...]
    vocabulary: np.ndarray
    links: list[CategoryClassifier]


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the term hashes, the word position of each term, and the word bounds of each text."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " "
    )
    words = find_words(normalized, _WORDS_AND_PUNCTUATION)
    terms = [words.hashes()]
    positions = [np.arange(len(words.starts))]
    for prefix_len in STEM_BYTES:
        word_idx = np.flatnonzero(words.ends - words.starts >= prefix_len)
        terms.append(
            ~hash_spans(
                words.data, words.starts[word_idx], np.full(len(word_idx), prefix_len)
            )
        )
        positions.append(word_idx)
    return np.concatenate(terms).view(np.int64), np.concatenate(positions), words.bounds


class _TermMatches:
    """Occurrences of vocabulary terms in a batch of texts, indexed by batch-wide word position."""

    def __init__(self, texts: pa.Array, vocabulary: np.ndarray):
        terms, positions, self.bounds = _extract_terms(texts)
        columns = (
            pc.index_in(terms, pa.array(vocabulary, pa.int64()))
            .fill_null(-1)
            .to_numpy()
        )
        match_idx = np.flatnonzero(columns >= 0)
        match_idx = match_idx[positions[match_idx].argsort(kind="stable")]
        self._places = positions[match_idx]
        self._columns = columns[match_idx]
        self._width = len(vocabulary)

    def features(self, starts: np.ndarray, ends: np.ndarray) -> SparseFeatures:
        """Return term counts per word span, length-normalized to discount chance matches."""
        match_starts, match_ends = np.searchsorted(self._places, [starts, ends])
        rows = parent_indices(lengths_to_bounds(match_ends - match_starts))
        columns = self._columns[concat_ranges(match_starts, match_ends - match_starts)]
        flat_idx, counts = np.unique(rows * self._width + columns, return_counts=True)
        rows, columns = np.divmod(flat_idx, max(self._width, 1))
        values = counts / np.sqrt(1 + (ends - starts)[rows] / 100)
        return SparseFeatures((len(starts), self._width), rows, columns, values)

    def per_text(self) -> SparseFeatures:
        return self.features(self.bounds[:-1], self.bounds[1:])


def _sliding_windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and start word of full windows covering texts over `WINDOW_WORDS`."""
    excess_words = np.diff(bounds) - WINDOW_WORDS
    n_windows = np.where(excess_words > 0, -(-excess_words // WINDOW_STRIDE) + 1, 0)
    text_idx = parent_indices(lengths_to_bounds(n_windows))
    return text_idx, bounds[text_idx] + np.minimum(
        concat_ranges(0, n_windows) * WINDOW_STRIDE, excess_words[text_idx]
    )


def _predict_probabilities(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Return a text-by-category matrix of the maximum probability over a text and its windows."""
    matches = _TermMatches(texts, model.vocabulary)
    max_probs = predict_chain(model.links, matches.per_text())
    text_idx, starts = _sliding_windows(matches.bounds)
    window_features = matches.features(starts, starts + WINDOW_WORDS)
    np.maximum.at(max_probs, text_idx, predict_chain(model.links, window_features))
    return max_probs


def _sample_labelled_docs(
    intermediates: IntermediateTables,
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int,
) -> DataFrame:
    """Sample up to `max_rows` distinct texts, each with an `example` id and a label per category."""
    label_cols = [f"label_{i}" for i in range(len(categories))]
    binary_labels = [
        (labels[category].cast("int") > 0).cast("int") for category in categories
    ]
    max_labels = [F.max(name).alias(name) for name in label_cols]
    labelled = intermediates.store(
        labels.select("doc_id", *binary_labels)
        .toDF("doc_id", *label_cols)
        .dropna(how="all", subset=label_cols)
        .groupBy("doc_id")
        .agg(*max_labels)
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = broadcast(sample_by_hash(labelled, "doc_id", max_rows))
    sampled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    texts = sampled_docs.groupBy("doc_id", *label_cols).agg(F.min("text").alias("text"))
    distinct_texts = (
        texts.filter("text <> ''").groupBy(text_or_empty("text")).agg(*max_labels)
    )
    return distinct_texts.select(xxhash64("text").alias("example"), "text", *label_cols)


def _weights(sample: DataFrame) -> DataFrame:
    """Compute each example's `weight`, so that near-duplicates with the same labels sum to 1."""
    components = near_duplicate_classes(sample.selectExpr("example AS doc_id", "text"))
    group_key = struct("component_id", *sample.columns[2:]).alias("group")
    members = sample.join(components, expr("example = doc_id")).select(
        "example", group_key
    )
    group_sizes = broadcast(members.groupBy("group").count())
    return members.join(group_sizes, "group").selectExpr(
        "example", "1 / count AS weight"
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch and term, sum every column except `text` over the examples with that term."""
    for batch in rebatch_by_bytes(batches, "text"):
        terms, positions, bounds = _extract_terms(batch["text"])
        rows = parent_indices(bounds)[positions]
        postings = (
            pa.table({"term": terms, "row": rows})
            .group_by(["term", "row"], False)
            .aggregate([])
        )
        weights = pa.table(batch.drop_columns("text")).take(postings["row"])
        sums = [(name, "sum") for name in weights.column_names]
        grouped = weights.append_column("term", postings["term"]).group_by(
            "term", False
        )
        yield from grouped.aggregate(sums).to_batches()


def _build_vocabulary(sample: DataFrame) -> np.ndarray:
    """Return the sorted hashes of all terms that are predictive of at least one category."""
    label_cols = sample.drop("example", "text", "weight").columns
    weighted = sample.selectExpr(
        "text", "weight", *(f"{name} * weight AS {name}" for name in label_cols)
    )
    sum_cols = ["weight", *label_cols]
    # Round so that a group's weights add up to 1 regardless of floating-point summation order.
    sums = [F.round(F.sum(name), 6).alias(name) for name in sum_cols]
    total_weight, *positive_weights = weighted.agg(*sums).fillna(0).first()
    schema = ", ".join(["term long", *(f"{name}_sum double" for name in sum_cols)])
    partial_counts = weighted.mapInArrow(_count_terms, schema).toDF("term", *sum_cols)
    is_predictive = lit(False)
    for name, positive_weight in zip(label_cols, positive_weights):
        background_rate = (col("weight") - col(name) + 0.5) / (
            total_weight - positive_weight + 1
        )
        lift = col(name) / (positive_weight + 1) / background_rate
        is_predictive |= (col(name) >= MIN_DOC_FREQUENCY) & (lift >= MIN_LIFT)
    predictive_terms = partial_counts.groupBy("term").agg(*sums).filter(is_predictive)
    return np.sort(predictive_terms.select("term").toArrow()["term"].to_numpy())


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    sample_rows: int = 30_000,
    folds: int = 5,
) -> ToxicityModel:
    """Fit a classifier chain over `categories`, in order. Each is a 1/0/null column of `labels`.

    At most `sample_rows` labelled documents are sampled by a hash of `doc_id`, without truncation.
    A null label is unknown and ignored for its category. Rows with a null id, or a null or empty
    text, are skipped. Identical texts are deduplicated, and conflicting labels resolve to 1.
    Near-duplicates with the same labels are all used, but share the weight of one example. A
    category with no positive examples always gets a probability near 0. Other columns are ignored.
    """
    with scratch_scope(docs.sparkSession), IntermediateTables() as intermediates:
        sample = _sample_labelled_docs(
            intermediates, docs, labels, categories, sample_rows
        )
        sample = intermediates.store(repartition_by_keys(sample, "example"))
        sample = sample.join(
            broadcast(intermediates.store(_weights(sample))), "example"
        )
        vocabulary = _build_vocabulary(sample)

        def extract_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches, "text"):
                _, rows, columns, values = _TermMatches(
                    batch["text"], vocabulary
                ).per_text()
                example_ids = batch["example"].take(rows)
                yield pa.record_batch(
                    {"example": example_ids, "term": columns, "value": values}
                )

        examples = sample.drop("text").toArrow().sort_by("example")
        entries = sample.mapInArrow(
            extract_features, "example long, term long, value double"
        ).toArrow()
    example_ids = examples["example"].to_numpy()
    sorted_entries = entries.sort_by([("example", "ascending"), ("term", "ascending")])
    entry_example_ids, columns, values = (
        column.to_numpy() for column in sorted_entries.columns
    )
    shape = (len(example_ids), len(vocabulary))
    features = SparseFeatures(
        shape, np.searchsorted(example_ids, entry_example_ids), columns, values
    )
    label_table = examples.drop_columns(["example", "weight"])
    label_matrix = np.column_stack(
        [column.cast("double").to_numpy() for column in label_table.columns]
    )
    classifiers = fit_chain(
        features, label_matrix, example_ids % folds, examples["weight"].to_numpy()
    )
    return ToxicityModel(tuple(categories), vocabulary, classifiers)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score `text`, adding a `p_<category>` probability column for each of the model's categories.

    The score is the maximum over the full text and its sliding windows of `WINDOW_WORDS` words, so
    a passage is diluted by at most one window of words, regardless of the text's length.

    Null text is scored as empty text, which has no evidence of toxicity. Each row is scored
    independently, and identical texts get identical scores. Other columns pass through, but
    existing columns with the output names are replaced. No shuffle is required.
    """

    @arrow_udf("array<double>")
    def predict_udf(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_bytes([pa.record_batch({"text": texts})], "text")
        rows = [
            row
            for batch in batches
            for row in _predict_probabilities(batch["text"], model)
        ]
        return pa.array(rows, pa.list_(pa.float64()))

    # Mark the UDF as nondeterministic so that a filter on the scores does not evaluate it twice.
    scores = predict_udf.asNondeterministic()(text_or_empty("text"))
    score_cols = [f"p_{category}" for category in model.categories]
    scored = docs.drop(*score_cols).select(
        struct("*").alias("doc"), scores.alias("scores")
    )
    return scored.select(
        "doc.*", *(col("scores")[i].alias(name) for i, name in enumerate(score_cols))
    )

"""The insults and threats here are nonsense words, made up for the test."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_records
from velolake.llm import classifier_chain, queries
from velolake.llm.classifier_chain import (
    SparseFeatures,
    fit_chain,
    out_of_fold,
    predict_chain,
)
from velolake.llm.toxicity import fit_toxicity, score_toxicity
from velolake.llm.words import find_words

CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"
TOXIC_LEXICONS = [
    ["zorkish", "ZORKING", "zorkest!", "“blatz”"],
    ["quexed", "quexing", "wrymp,"],
]
RARE_WORDS = [f"w{number}" for number in range(3000)]


def generate_labelled_docs(count, seed):
    random = Random(seed)
    for doc_id in range(count):
        words = generate_words(random, random.randint(20, 300))
        marks = []
        for lexicon in TOXIC_LEXICONS:
            marks.append(int(random.random() < 0.15))
            for _ in range(marks[-1] * (2 + len(words) // 60)):
                words.insert(random.randrange(len(words)), random.choice(lexicon))
        yield " ".join(words), (doc_id, *marks, max(marks))


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*generate_labelled_docs(800, seed=1))
    odd_labels = [(None, 1, 1, 1), (900, 1, 1, 1), (0, None, None, None), labels[1]]
    docs = documents(spark, [*texts, texts[2], "nameless"], [*range(800), 2, None])
    labels = spark.createDataFrame([*labels, *odd_labels], LABELS_SCHEMA)
    return fit_toxicity(
        with_conflicting_columns(docs), with_conflicting_columns(labels), CATEGORIES
    )


def make_identity_features(count):
    return SparseFeatures(
        (count, count), np.arange(count), np.arange(count), np.ones(count)
    )


def test_out_of_fold_predictions_never_saw_their_own_label():
    labels = np.arange(100) % 2.0
    features = make_identity_features(100)
    nothing = np.empty((100, 0))
    by_heart = predict_chain(
        fit_chain(features, labels[:, None], np.arange(100) % 5), features
    )
    assert ((by_heart[:, 0] > 0.5) == labels).all()
    assert np.ptp(out_of_fold(features, nothing, labels, np.arange(100) % 5)) < 1e-6


def test_a_later_link_learns_from_the_earlier_probabilities(monkeypatch):
    labels = np.arange(100) % 2.0
    monkeypatch.setattr(classifier_chain, "out_of_fold", lambda *_: labels)
    no_terms = SparseFeatures((100, 0), np.arange(0), np.arange(0), np.ones(0))
    _, later = fit_chain(
        no_terms, np.column_stack([labels, labels]), np.arange(100) % 5
    )
    assert ((later.predict(no_terms, labels[:, None]) > 0.5) == labels).all()


def test_every_category_is_recognised_in_unseen_documents(spark, model):
    texts, labels = zip(*generate_labelled_docs(400, seed=2))
    scored = collect_by_id(score_toxicity(documents(spark, texts), model))
    for at, category in enumerate(CATEGORIES, 1):
        right = [(scored[row[0]][f"p_{category}"] > 0.5) == row[at] for row in labels]
        assert np.mean(right) >= 0.99


def fit_with_extra_examples(spark, extra_texts, extra_marks):
    texts, labels = zip(*generate_labelled_docs(800, seed=1))
    extra = [(doc_id, mark, mark, mark) for doc_id, mark in enumerate(extra_marks, 800)]
    docs = documents(spark, [*texts, *extra_texts])
    return fit_toxicity(
        docs, spark.createDataFrame([*labels, *extra], LABELS_SCHEMA), CATEGORIES
    )


def test_every_telling_term_is_kept(spark):
    texts = [
        " ".join(Random(seed).sample(RARE_WORDS, len(RARE_WORDS))) for seed in range(3)
    ]
    terms = find_words(pa.array(RARE_WORDS)).hashes().view(np.int64)
    assert np.isin(
        terms, fit_with_extra_examples(spark, texts, [1] * 3).vocabulary
    ).all()


def test_a_group_of_near_copies_counts_as_one_example(spark):
    copies = [
        " ".join([*RARE_WORDS, "zorkish quexed", f"copy{it}"]) for it in range(200)
    ]
    model = fit_with_extra_examples(spark, copies, [1] * len(copies))
    test_every_category_is_recognised_in_unseen_documents(spark, model)
    terms = find_words(pa.array(RARE_WORDS)).hashes().view(np.int64)
    assert not np.isin(terms, model.vocabulary).any()


def test_a_toxic_passage_is_found_anywhere_in_a_long_clean_text(spark, model):
    clean = generate_words(Random(4), 20_050)
    places = [0, 198, 10_000, len(clean)]
    texts = [
        " ".join([*clean[:at], "zorkish quexed " * 5, *clean[at:]]) for at in places
    ]
    scored = collect_by_id(
        score_toxicity(documents(spark, [" ".join(clean), *texts]), model)
    )
    for category in CATEGORIES:
        assert {it for it, row in scored.items() if row[f"p_{category}"] > 0.5} == {
            1,
            2,
            3,
            4,
        }


def test_odd_long_and_repeated_rows_are_each_scored(spark, model):
    long = " ".join(generate_words(Random(3), 200_000))
    abusive = long + " zorkish quexed" * 2000
    texts = [*EDGE_CASE_TEXTS, long, abusive, abusive]
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * (len(texts) - 2) + [7, 7])
    )
    scored = collect_records(score_toxicity(docs, model))
    assert len(scored) == len(texts) and {row["scores"] for row in scored} == {"mine"}
    assert all((row["p_toxic"] > 0.5) == (row["text"] == abusive) for row in scored)


@pytest.mark.parametrize(
    "texts, labels", [([], []), (["a b"], []), (["a b"], [(0, 0, None, 0)])]
)
def test_nothing_is_toxic_without_a_toxic_example(spark, texts, labels):
    docs = documents(spark, texts)
    model = fit_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA), CATEGORIES)
    assert score_toxicity(docs, model).filter("p_toxic < 0.05").count() == len(texts)


def test_held_out_sample_documents_are_judged_well(spark, large_dir):
    docs, labels = (
        queries.read_table(spark, large_dir, it) for it in ("documents", "labels")
    )
    scored = score_toxicity(
        docs, queries.train_toxicity_model(docs, labels.filter("doc_id % 4 <> 0"))
    )
    plan = get_physical_plan(scored.filter("p_toxic < 0.5"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    held_out = scored.join(labels.filter("doc_id % 4 = 0"), "doc_id")
    judged = held_out.selectExpr("toxic", "INT(p_toxic >= 0.5) AS rejected")
    rejected = dict(judged.groupBy("toxic").avg("rejected").collect())
    assert rejected[1] >= 0.95 and rejected[0] <= 0.005

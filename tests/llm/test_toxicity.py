"""Test the compression-based toxicity classifier on held-out documents with synthetic insults."""

import random
import re

import pytest
from pyspark.sql.functions import col

from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tidevault.llm.toxicity import fit_toxicity

INSULTS = ["grux", "Wexling", "quagwit", "crôchu", "hyjack"]
LABEL_SCHEMA = "doc_id long, toxic int"


def text_of(doc_id: int) -> str:
    """Generate the text for `doc_id`, inserting a few insults into every fifth document."""
    rng = random.Random(doc_id)
    words = prose(doc_id, rng.randrange(30, 400)).split(" ")
    for _ in range(0 if doc_id % 5 else 2 + len(words) // 60):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, list(map(text_of, range(800))))


@pytest.fixture(scope="module")
def labels(spark):
    edge_cases = [(0, 0), (1, 0), (2, None), (None, 1), (9_999, 1)]
    return make_df(
        spark, LABEL_SCHEMA, [*((n, int(n % 5 == 0)) for n in range(400)), *edge_cases]
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return fit_toxicity(docs, labels)


def test_classifies_held_out_documents(model, docs):
    scores = collect_sorted_rows(
        model.score(docs.filter("doc_id >= 400")).select("doc_id", "score")
    )
    assert sum((score >= 0.3) != (doc_id % 5 == 0) for doc_id, score in scores) <= 2
    assert sum(score for _, score in scores) == pytest.approx(80, rel=0.1)


def test_detects_unseen_inflections_of_insults(spark):
    def make_inflected_text(doc_id: int) -> str:
        suffix = prose(("ending", doc_id), 2).replace(" ", "")
        return re.sub("|".join(INSULTS), rf"\g<0>{suffix}", text_of(doc_id))

    docs = documents(spark, list(map(make_inflected_text, range(800))))
    model = fit_toxicity(
        docs, make_df(spark, LABEL_SCHEMA, [(n, int(n % 5 == 0)) for n in range(400)])
    )
    scores = collect_sorted_rows(
        model.score(docs.filter("doc_id >= 400")).select("doc_id", "score")
    )
    assert sum((score >= 0.3) != (doc_id % 5 == 0) for doc_id, score in scores) <= 2


def test_words_sharing_a_prefix_with_insults_are_not_flagged(spark, model):
    benign_docs = documents(spark, ["the gruel of a quagmire in wexford " * 5])
    assert collect_sorted_rows(model.score(benign_docs).select("n_toxic_windows")) == [
        (0,)
    ]


def test_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = prose("long", 300_000)
    docs = documents(
        spark, [long_text, f"{long_text} {' '.join(map(text_of, range(0, 200, 5)))}"]
    )
    clean, toxic = collect_sorted_rows(
        model.score(docs).select("doc_id", "score", "n_windows")
    )
    assert clean[1] < 0.3 <= toxic[1]
    assert clean[2] == 300_000 // 16


def test_edge_case_rows_have_low_scores(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (1, "")]
    scored = model.score(
        with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))
    )
    assert collect_sorted_rows(scored.select(col("score").between(0, 0.3))) == [
        (True,)
    ] * len(rows)
    assert model.score(make_df(spark, DOCUMENT_SCHEMA, [])).isEmpty()


def test_model_is_independent_of_partitioning_and_duplicates(model, docs, labels):
    assert (
        fit_toxicity(with_conflicting_columns(docs.union(docs).repartition(5)), labels)
        == model
    )


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.5), ([0] * 40, 0.0), ([1, 0], 0.5)]
)
def test_score_approximates_class_prior_with_too_few_labels(spark, docs, marks, score):
    model = fit_toxicity(docs, make_df(spark, LABEL_SCHEMA, list(enumerate(marks))))
    [(actual,)] = collect_sorted_rows(
        model.score(docs.limit(20)).select("score").distinct()
    )
    assert actual == pytest.approx(score, abs=0.02)

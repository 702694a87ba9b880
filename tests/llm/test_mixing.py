"""Test raking against a reference implementation and samples against their target shares."""

import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.building import make_df
from tests.comparing import assert_same_rows, get_query_plan, collect_sorted_rows
from tests.llm.corpus import documents, with_conflicting_columns
from tidevault.llm.mixing import Margin, fit_mixture, classify_topic

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, size long"
SOURCES = {"web": 0.5, "books": 0.3, "code": 0.2}
LANGUAGES = {"en": 0.7, "de": 0.3}
MARGINS = {"source": Margin("source", SOURCES), "lang": Margin("lang", LANGUAGES)}


def expected_tokens(mixture) -> dict:
    return {row[:2]: row[-1] for row in collect_sorted_rows(mixture.report())}


@pytest.mark.parametrize("max_task_cells", [0, 100])
def test_probabilities_match_reference_raking(spark, max_task_cells):
    sizes = np.array([[900, 100], [300, 60], [500, 90]])
    fitted = sizes.astype(float)
    budget = 0.1 * sizes.sum()
    for _ in range(200):
        fitted *= (budget * np.array([*SOURCES.values()]) / fitted.sum(axis=1))[:, None]
        fitted *= budget * np.array([*LANGUAGES.values()]) / fitted.sum(axis=0)
    cells = zip(product(SOURCES, LANGUAGES), sizes.flat, strict=True)
    docs = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(i, *cell, int(size)) for i, (cell, size) in enumerate(cells)],
    )
    mixture = fit_mixture(
        docs, MARGINS, col("size"), 0.1, max_task_cells=max_task_cells
    )
    actual = [
        row[1]
        for row in collect_sorted_rows(
            mixture.decisions(docs).select("doc_id", "probability")
        )
    ]
    assert actual == pytest.approx((fitted / sizes).ravel(), abs=1e-4)


def test_sample_matches_both_margins_regardless_of_partitioning(spark):
    doc_id = col("id")
    docs = spark.range(60_000).select(
        doc_id.alias("doc_id"),
        lit(["web", "web", "web", "books", "code"])[(doc_id % 5).cast("int")].alias(
            "source"
        ),
        when(doc_id % 7 < 4, "en").otherwise("de").alias("lang"),
        (doc_id % 13 + doc_id % 5).alias("size"),
    )
    mixture = fit_mixture(docs, MARGINS, col("size"), 0.25)
    sample = mixture.sample(docs, seed=3)
    for name, margin in MARGINS.items():
        expected = {
            value: share * 0.25 * 480_000 for value, share in margin.shares.items()
        }
        assert dict(
            collect_sorted_rows(sample.groupBy(name).sum("size"))
        ) == pytest.approx(expected, rel=0.05)
    assert_same_rows(mixture.sample(docs.repartition(3), seed=3), sample)
    assert not re.search("hashpartitioning|Python|Arrow", get_query_plan(sample))


def test_unspecified_values_split_remainder_and_targets_are_capped_at_available_tokens(
    spark,
):
    sizes = {"stated": 1_000, "large": 6_400, None: 1_600, "short": 10, "blank": None}
    docs = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(1, source, "en", size) for source, size in sizes.items()],
    )
    margin = Margin(
        "source", {"stated": 0.2, "short": 0.2, "absent": 0.1}, exponent=0.5
    )
    actual = expected_tokens(
        fit_mixture(docs, {"source": margin}, col("size"), 1_000 / 9_010)
    )
    expected = {"stated": 200, "large": 400, None: 200, "short": 10, "blank": 0}
    assert actual == pytest.approx(
        {("source", value): tokens for value, tokens in expected.items()}
    )


def test_full_sample_preserves_edge_case_rows_and_columns(spark):
    rows = [
        (1, "a", "en", 5),
        (1, "a", "en", 5),
        (None, None, None, None),
        (2, None, "a", -1),
    ]
    docs = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))
    margins = {"source": Margin("source"), "lang": Margin("lang")}
    assert_same_rows(fit_mixture(docs, margins, col("size"), 1.0).sample(docs), docs)
    assert fit_mixture(docs.limit(0), margins, col("size"), 1.0).sample(docs).isEmpty()


def test_rejects_shares_summing_above_one():
    with pytest.raises(ValueError, match="more than 1"):
        Margin("source", {"a": 0.6, "b": 0.6})


def test_classify_topic_returns_first_topic_with_keyword_match(spark):
    docs = documents(spark, ["MIT License, see http", "a Function", "plain", None])
    topics = [
        topic
        for _, topic in collect_sorted_rows(
            docs.select("doc_id", classify_topic("text"))
        )
    ]
    assert topics == ["legal", "technical", "general", "general"]

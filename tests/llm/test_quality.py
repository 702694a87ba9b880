"""Test quality rules against counts computed in plain Python. Low-quality texts are synthetic."""

import random
import re
from collections import Counter

from tests.building import make_df
from tests.comparing import assert_same_rows, get_query_plan, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tidevault.llm.quality import Rule, evaluate_quality, filter_by_quality

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_expected_counts(text: str) -> tuple[int, ...]:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "ab", "é", "#", " ", " ", " ", "\n", "\r", "\x0b", " "]
    texts = [*EDGE_CASE_TEXTS, prose(1, 30_000)]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(300)]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual = evaluate_quality(documents(spark, texts)).select(*columns)
    assert_same_rows(
        actual,
        [(i, *compute_expected_counts(text or "")) for i, text in enumerate(texts)],
    )


def test_each_low_quality_text_violates_expected_rule(spark):
    words = prose(2).split()
    lines = [prose(seed, 10).replace("\n", " ") for seed in range(12)]
    text_by_rule = {
        "too_short": prose(3, 49),
        "repeated_phrases": " ".join([prose(4, 30).replace("\n", " ")] * 2),
        "odd_word_length": " ".join(
            word if len(word) < 5 else word * 5 for word in words
        ),
        "symbols": " ".join(word + "#" * (i % 5 == 0) for i, word in enumerate(words)),
        "shouting": " ".join(word if len(word) < 4 else word.upper() for word in words),
        "few_stop_words": " ".join(f"x{word}" for word in words),
        "repeated_lines": "\n".join([" ".join(words), *["again"] * 4]),
        "bullet_list": "\n".join(f" - {line}" for line in lines),
        "cut_off_lines": "\n".join(f"{line}…" for line in lines),
    }
    rows = [
        (i, text, "en") for i, text in enumerate([prose(5, 50), *text_by_rule.values()])
    ]
    results = evaluate_quality(
        make_df(spark, "doc_id long, text string, lang string", rows)
    ).orderBy("doc_id")
    actual = [(row.broken_rules, row.kept) for row in results.collect()]
    assert actual == [([], True), *[([name], False) for name in text_by_rule]]


def test_stop_word_rule_applies_only_to_supported_languages(spark):
    text = " ".join(f"wort{i}" for i in range(60))
    docs = make_df(
        spark, "text string, lang string", [(text, lang) for lang in ("de", "fi", None)]
    )
    assert collect_sorted_rows(filter_by_quality(docs).select("lang")) == [
        (None,),
        ("fi",),
    ]


def test_custom_rules_override_defaults(spark):
    docs = documents(spark, ["a b", "a b c", "a b c d"])
    assert collect_sorted_rows(
        filter_by_quality(docs, [Rule("three", "n_words", 3, 3)])
    ) == [(1, "a b c")]
    assert filter_by_quality(docs, []).count() == 3


def test_filter_preserves_passing_rows_with_conflicting_columns(spark):
    rows = [(1, prose(1)), (1, prose(1)), (None, prose(2)), (2, None)]
    docs = with_conflicting_columns(make_df(spark, "doc_id long, text string", rows))
    assert_same_rows(filter_by_quality(docs), docs.filter("text IS NOT NULL"))
    assert collect_sorted_rows(evaluate_quality(docs).select("kept")) == [
        (False,),
        (True,),
        (True,),
        (True,),
    ]
    assert evaluate_quality(docs.limit(0)).isEmpty()


def test_plan_computes_metrics_once_without_shuffles_or_python_udfs(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    for plan in (
        get_query_plan(evaluate_quality(docs)),
        get_query_plan(filter_by_quality(docs)),
    ):
        assert not re.search("Exchange|Python|Arrow", plan)
        assert plan.count("array_distinct") == 1

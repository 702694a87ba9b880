"""Test block-max WAND against exhaustive scoring, and leak detection on synthetic documents."""

import random
import re

import numpy as np
import pytest

from tests.building import make_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tidevault.llm.bm25 import (
    Bm25Index,
    compute_normalized_weights,
    compute_entry_weights,
)
from tidevault.llm.decontamination import (
    to_completion_items,
    find_leaks,
    remove_contaminated_docs,
)
from tidevault.operators.frames import materialize

ITEMS = [
    (n, prose(("question", n), 12 + 9 * n), prose(("answer", n), 2 + n))
    for n in range(30)
]


@pytest.fixture(scope="module")
def items(spark):
    edge_cases = [
        ITEMS[3],
        (90, None, None),
        (91, "", "the"),
        (None, prose("unnamed", 20), None),
    ]
    return make_df(
        spark, "item_id long, question string, answer string", ITEMS + edge_cases
    )


@pytest.mark.parametrize("threshold", [0.07, 0.21, 0.52])
def test_search_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(0)
    entries = np.repeat(np.arange(1_500), rng.integers(2, 30, 1_500))
    terms = np.unique(
        (rng.random(len(entries)) ** 2 * 900).astype(int), return_inverse=True
    )[1]
    index = Bm25Index(terms, entries)
    query_ids = np.repeat(np.arange(150), 60)
    query_terms = rng.choice(terms, 150 * 60)

    weights = np.zeros((terms.max() + 1, index.end + 1))
    weights[index.terms, index.entries] = index.weights
    query_term_matrix = np.zeros((150, len(weights)))
    query_term_matrix[query_ids, query_terms] = 1
    scores = query_term_matrix @ weights
    expected = {
        tuple(pair): scores[*pair] for pair in np.argwhere(scores >= threshold).tolist()
    }
    actual = {
        tuple(pair): score
        for *pair, score in index.search(query_ids, query_terms, threshold)
    }
    assert weights.sum(axis=0)[:-1] == pytest.approx(1)
    assert len(expected) > 100
    assert actual == pytest.approx(expected)


def test_spark_term_weights_match_in_memory_index(spark):
    rng = np.random.default_rng(0)
    lengths = rng.integers(0, 12, 80)
    entries = np.repeat(np.arange(80), lengths)
    terms = rng.integers(0, 25, lengths.sum())
    rows = [(entry, terms[entries == entry].tolist()) for entry in range(80)]
    weights_df = compute_entry_weights(
        spark.createDataFrame(rows, "entry long, terms array<long>")
    )
    weights = [
        weight
        for row in weights_df.orderBy("entry").collect()
        for weight in row["weights"]
    ]
    assert weights == pytest.approx(compute_normalized_weights(terms, entries).tolist())


def test_detects_every_item_at_any_position(spark, items):
    def make_contaminated_text(item_id, question, answer):
        prefix = prose(item_id, 20_000 if item_id == 29 else item_id * 7)
        return f"{prefix} Q: {question.upper()}\nA: “{answer}” {prose(-item_id, item_id % 3 * 40)}"

    texts = [
        *(make_contaminated_text(*item) for item in ITEMS),
        *EDGE_CASE_TEXTS,
        *map(prose, range(100, 200)),
    ]
    expected = [
        (item_id, item_id, 1.0, 1.0, "question_and_answer") for item_id, *_ in ITEMS
    ]
    for max_index_bytes in (1 << 20, 12_000):
        leaks = find_leaks(
            documents(spark, texts), items, max_index_bytes=max_index_bytes
        )
        assert_same_rows(leaks.drop("score"), expected)


def test_detects_edited_and_partial_quotes_but_ignores_shared_vocabulary(spark, items):
    _, question, answer = ITEMS[28]
    words = f"{question} {answer}".split()
    texts = [
        " ".join("changed" if i % 10 == 9 else word for i, word in enumerate(words)),
        f"{prose(1)} {question}",
        f"{answer} {prose(2)}",
        " ".join(
            word for i in range(0, len(words), 3) for word in words[i : i + 3][::-1]
        ),
        f"{prose(3)} {' '.join(words[:12])}",
    ]
    leaks = find_leaks(documents(spark, texts), items).select("doc_id", "leaked")
    assert collect_sorted_rows(leaks) == [
        (0, "question_and_answer"),
        (1, "question"),
        (2, "answer"),
    ]


def split_words(text):
    return re.findall(r"\w+", text.lower())


def generate_short_items():
    """Yield synthetic items of 15 to 60 words. Every third shares a ten-word template prefix."""
    for length in range(15, 61):
        prefix = split_words(prose("template", 10)) if length % 3 == 0 else []
        words = (prefix + split_words(prose(("short", length), length)))[:length]
        split_index = -(-length * 2 // 3)
        yield length, " ".join(words[:split_index]), " ".join(words[split_index:])


def find_leaks_brute_force(texts, items):
    """Apply the default leak detection rules using substring search instead of an index."""

    def find_ngram_starts(words, ngram_size, text):
        positions = range(len(words) - ngram_size + 1)
        return [
            i for i in positions if f" {' '.join(words[i : i + ngram_size])} " in text
        ]

    for doc_id, text in enumerate(f" {' '.join(split_words(text))} " for text in texts):
        for item_id, question, answer in items:
            parts, matched_counts = {
                "question": question.split(),
                "answer": answer.split(),
            }, {}
            for name, part in parts.items():
                matched_counts[name] = len(
                    {i + n for i in find_ngram_starts(part, 4, text) for n in range(4)}
                )
            overlaps = {
                name: matched_counts[name] / len(part) for name, part in parts.items()
            }
            leaked_parts = [name for name in parts if overlaps[name] >= 0.6]
            part_by_position = [name for name, part in parts.items() for _ in part]
            long_match_parts = [
                part_by_position[i + 6]
                for i in find_ngram_starts(f"{question} {answer}".split(), 13, text)
            ]
            if (
                long_match_parts
                or sum(matched_counts[name] for name in leaked_parts) >= 8
            ):
                names = [
                    name for name in parts if name in leaked_parts + long_match_parts
                ]
                yield doc_id, item_id, *overlaps.values(), "_and_".join(names)


def test_indexed_retrieval_matches_brute_force(spark, items):
    rng = random.Random(0)
    short_items = list(generate_short_items())
    texts = []
    for _, question, answer in short_items:
        words = f"{question} {answer}".split()
        start = rng.randrange(len(words) - 8)
        excerpts = [words[: len(words) // 2], words[start : start + rng.randint(8, 30)]]
        edited = ["changed" if rng.random() < 0.15 else word for word in words]
        ngrams = (" ".join(words[i : i + 4]) for i in range(0, len(words), 5))
        scattered = f" {prose('gap', 150)} ".join(ngrams)
        for quote in (question, answer, scattered, *map(" ".join, [edited, *excerpts])):
            texts.append(
                f"{prose(len(texts), rng.randrange(70))} {quote} {prose('after', 40)}"
            )
    expected = list(find_leaks_brute_force(texts, short_items))
    assert len(expected) > 200
    leaks = find_leaks(
        documents(spark, texts), spark.createDataFrame(short_items, items.schema)
    )
    assert_same_rows(leaks.drop("score"), expected)


def test_detects_13_gram_match_anywhere_in_item(spark):
    words = split_words(prose("passage", 1_000))
    item = to_completion_items(
        make_df(spark, "item_id long, text string", [(1, " ".join(words))])
    )
    # The answer starts at word 667.
    starts = [0, 300, *range(654, 668), 987]
    long_matches = [words[:400], *(words[i : i + 13] for i in starts)]
    short_matches = [words[i : i + 12] for i in starts]
    interrupted_matches = [
        [*words[i : i + 6], "changed", *words[i + 6 : i + 13]] for i in starts
    ]
    quotes = [
        " ".join(quote) for quote in long_matches + short_matches + interrupted_matches
    ]
    docs = documents(
        spark, [f"{prose(1)} quote {quote} unquote {prose(2)}" for quote in quotes]
    )
    leaked_parts = ["question" if i + 6 < 667 else "answer" for i in [0, *starts]]
    assert_same_rows(
        find_leaks(docs, item).select("doc_id", "leaked"), list(enumerate(leaked_parts))
    )
    assert_same_rows(
        remove_contaminated_docs(docs, item),
        docs.filter(docs["doc_id"] >= len(long_matches)),
    )


def test_scores_are_independent_of_index_sharding(spark, items):
    short_items = list(generate_short_items())
    docs = documents(
        spark, [" ".join(question.split()[:14]) for _, question, _ in short_items]
    )
    benchmark = spark.createDataFrame(short_items, items.schema)
    unsharded = set(collect_sorted_rows(find_leaks(docs, benchmark)))
    sharded = set(
        collect_sorted_rows(find_leaks(docs, benchmark, max_index_bytes=3_000))
    )
    assert sum(score < 1 for _, _, score, *_ in unsharded) > 30
    assert (
        sharded == unsharded
    ), f"{len(unsharded - sharded)} of {len(unsharded)} rows differ"


def test_skips_indexes_without_items_or_terms(spark, items):
    question = "a b c d e f g h"
    benchmark = spark.createDataFrame(
        [(1, question, None), (2, None, None), (3, "a", "")], items.schema
    )
    docs = documents(spark, [question, "a b", None])
    leaks = find_leaks(docs, benchmark, max_index_bytes=10)
    assert collect_sorted_rows(leaks) == [(0, 1, 1.0, 1.0, 0.0, "question")]
    assert_same_rows(
        remove_contaminated_docs(docs, benchmark.filter("item_id > 1")), docs
    )


def test_detects_entire_benchmark_in_one_document(spark, items):
    item_rows = [
        (n, f"which of these is {prose(('many', n), 12)}", "yes") for n in range(700)
    ]
    texts = [prose(1), " ".join(question for _, question, _ in item_rows)]
    leaks = find_leaks(
        documents(spark, texts), spark.createDataFrame(item_rows, items.schema)
    )
    assert_same_rows(
        leaks.select("doc_id", "item_id", "score"), [(1, n, 1.0) for n in range(700)]
    )


def test_reports_full_overlap_for_long_items_and_distant_quotes(spark, items):
    long_question = prose("book", 40_000)
    long_answer = prose("ending", 20_000)
    _, question, answer = ITEMS[20]
    texts = [
        f"{long_question} {long_answer}",
        f"{question} {prose(1, 5_000)} {question} {answer}",
        prose(2),
    ]
    long_item = spark.createDataFrame([(99, long_question, long_answer)], items.schema)
    leaks = find_leaks(documents(spark, texts), items.union(long_item))
    overlaps = leaks.select("doc_id", "item_id", "question_overlap", "answer_overlap")
    assert_same_rows(overlaps, [(0, 99, 1.0, 1.0), (1, 20, 1.0, 1.0)])


def test_preserves_clean_rows_with_conflicting_column_names(spark, items):
    leaked_text = prose("unnamed", 20)
    clean_rows = [(1, prose(1)), (1, prose(1)), (None, prose(2)), (3, None)]
    docs = with_conflicting_columns(
        make_df(
            spark, DOCUMENT_SCHEMA, [*clean_rows, (2, leaked_text), (2, leaked_text)]
        )
    )
    assert_same_rows(
        remove_contaminated_docs(docs, items), docs.filter("doc_id IS DISTINCT FROM 2")
    )
    assert find_leaks(docs, items.limit(0)).isEmpty()
    assert find_leaks(docs.limit(0), items).isEmpty()


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 20_000])
def test_filters_each_row_by_its_text_without_shuffle(
    spark, items, max_index_bytes, capsys
):
    clean_rows = [(1, prose(1)), (None, prose(2)), *enumerate(EDGE_CASE_TEXTS)]
    contaminated_rows = [
        (item_id % 2 or None, question) for item_id, question, _ in ITEMS
    ]
    docs = make_df(spark, DOCUMENT_SCHEMA, clean_rows + contaminated_rows)
    filtered_docs = remove_contaminated_docs(
        docs, items, max_index_bytes=max_index_bytes
    )
    assert_same_rows(filtered_docs, clean_rows)
    filtered_docs.explain()
    exchanges = re.findall(r"\w*Exchange", capsys.readouterr().out)
    assert set(exchanges) == (
        set() if max_index_bytes == 1 << 20 else {"BroadcastExchange"}
    )


def test_sharded_index_does_not_copy_corpus(spark, items):
    clean_rows = [(doc_id, prose(doc_id)) for doc_id in range(20)]
    contaminated_rows = [(-1, question) for _, question, _ in ITEMS]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, clean_rows + contaminated_rows)
    )
    docs = materialize(docs.withColumn("leak", docs["doc_id"]))
    filtered_docs = remove_contaminated_docs(docs, items, max_index_bytes=12_000)
    assert_same_rows(filtered_docs, docs.filter("doc_id >= 0"))
    assert set(docs.inputFiles()) < set(filtered_docs.inputFiles())


def test_splits_passage_into_prompt_and_completion(spark):
    passages = make_df(
        spark, "item_id long, text string", [(1, "a b\nc d e f"), (2, "a"), (3, None)]
    )
    assert collect_sorted_rows(to_completion_items(passages)) == [
        (1, "a b c d", "e f"),
        (2, "a", ""),
        (3, "", ""),
    ]

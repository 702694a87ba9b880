"""Find the training documents that leak benchmark items.

Each question and each answer is an entry in a BM25 index whose terms are word n-grams, and every
document is a query. An entry's retrieval threshold is the lowest score a leak of it can have, so
retrieval has no false negatives. Candidate items are then verified word by word against the whole
document. Case, punctuation and whitespace are ignored.

Spark tokenizes the items and computes term weights over the whole benchmark. The index is then
shipped to the tasks, so the corpus is scanned and never shuffled. A benchmark too large for one
index is sharded, which costs one scan per shard and gives the same result.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    ceil,
    col,
    concat,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sha2,
    size,
    transform,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tidevault.llm.arrays import (
    sizes_to_offsets,
    tokenize_words,
    concat_ranges,
    slice_batches,
)
from tidevault.llm.bm25 import Bm25Index, compute_entry_weights
from tidevault.llm.columns import readable, split_on_whitespace
from tidevault.operators.frames import (
    create_empty_df,
    materialize,
    materialize_with_count,
    union_all,
)
from tidevault.operators.joins import broadcast_if_small

MAX_INDEX_BYTES = 8 << 20

# A query iterates over all its terms for each entry it matches. Entries are searched in groups of
# this size, so that a document containing a whole benchmark doesn't take quadratic time.
_GROUP_ENTRIES = 256
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_ROUNDING_TOLERANCE = 1e-9

_NGram = tuple[int, ...]

_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
        "leaked": pa.string(),
    }
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds that define a leak.

    Attributes:
        gram_words: the number of consecutive words that must match to count as overlapping.
        min_overlap: the fraction of a question's or an answer's words that must overlap.
        min_words: the minimum number of overlapping words in a leak. Shorter items could match by
            chance, so they are never reported.
        run_words: the number of consecutive matching words that is a leak on its own, regardless
            of the overlap fraction. The run may span the question and the answer, and is
            attributed to the part that contains its middle word.
    """

    gram_words: int = 4
    min_overlap: float = 0.6
    min_words: int = 8
    run_words: int = 13

    @property
    def term_words(self) -> int:
        """The number of words per index term, small enough that every leak contains a full term."""
        return max(
            1, min(self.gram_words, math.ceil(min(self.min_words, self.run_words) / 2))
        )

    def fewest_terms(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the minimum number of matching terms for a leaked part of each word count."""
        by_overlap = np.ceil(
            self.min_overlap * word_counts / self.term_words - _ROUNDING_TOLERANCE
        )
        # At least half of any run falls within a single part.
        by_run = math.ceil(self.run_words / 2) - self.term_words + 1
        return np.maximum(1, np.minimum(by_overlap, by_run))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return one row per document and leaked item. Clean documents produce no rows.

    ``items`` has ``item_id``, ``question`` and ``answer``. The result has ``doc_id``, ``item_id``,
    ``score``, ``question_overlap``, ``answer_overlap`` and ``leaked``, which is ``question``,
    ``answer`` or ``question_and_answer``. The score is the BM25 score of the best retrieved part,
    normalized by that part's score against itself.

    Null text is treated as empty and matches nothing; null ids are passed through. Items are
    deduplicated, but duplicate documents are each reported. Other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), readable("text").alias("text"))
    schema = from_arrow_schema(_LEAK_SCHEMA)
    shards = _split_index_shards(items, rules, max_index_bytes)
    leak_dfs = [create_empty_df(docs.sparkSession, schema)]
    for finder in _build_leak_finders(shards, rules):
        leaks = texts.mapInArrow(finder.scan, schema)
        leak_dfs.append(materialize(leaks) if len(shards) > 1 else leaks)
    return union_all(leak_dfs)


def remove_contaminated_docs(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return the rows whose ``text`` leaks no benchmark item, with all their columns.

    Each row is checked on its own text, even if its id is null or duplicated. The first index shard
    filters rows as they are read. Each additional shard scans the texts up front and materializes
    only the digests of contaminated ones, so no task holds two indexes and the corpus is never
    copied.
    """
    finders = _build_leak_finders(
        _split_index_shards(items, rules, max_index_bytes), rules
    )
    if (first_finder := next(finders, None)) is None:
        return docs
    text = readable(docs["text"])
    filtered_docs = docs.where(first_finder.is_clean(text))
    digest = unhex(sha2(text, 256))
    leak_dfs = [
        materialize(docs.where(~finder.is_clean(text)).select(digest.alias("leak")))
        for finder in finders
    ]
    if not leak_dfs:
        return filtered_docs
    leaks, count = materialize_with_count(union_all(leak_dfs).distinct())
    return filtered_docs.join(
        broadcast_if_small(leaks, count), digest == leaks["leak"], "left_anti"
    )


def to_completion_items(passages: DataFrame) -> DataFrame:
    """Split each passage's ``text`` into a question (first two thirds) and an answer (the rest)."""
    words = split_on_whitespace("text")
    question_length = ceil(size(words) * 2 / 3).cast("int")
    return passages.select(
        "item_id",
        array_join(F.slice(words, 1, question_length), " ").alias("question"),
        array_join(F.slice(words, question_length + 1, size(words)), " ").alias(
            "answer"
        ),
    )


def _split_index_shards(
    items: DataFrame, rules: LeakRules, max_index_bytes: int
) -> list[DataFrame]:
    """Deduplicate the items and hash-partition them into shards sized by ``max_index_bytes``.

    Each item becomes two consecutive rows, question then answer, with ``item_id``, ``words`` and
    term ``weights`` computed over all items.
    """
    parts = [readable(name).alias(name) for name in ("question", "answer")]
    items = materialize(items.select(col("item_id").cast("long"), *parts).distinct())
    total_bytes = items.agg(
        F.sum(octet_length(concat("question", "answer")) + 8)
    ).first()[0]
    num_shards = math.ceil((total_bytes or 0) / max_index_bytes)
    if not num_shards:
        return []
    shard_id = pmod(xxhash64(*items.columns), lit(num_shards))
    texts = posexplode(array("question", "answer")).alias("part", "text")
    entry_id = (col("item") * 2 + col("part")).alias("entry")
    entries = materialize(
        items.withColumns({"share": shard_id, "item": monotonically_increasing_id()})
        .select("item_id", "share", "item", texts)
        .select("item_id", "share", entry_id, _split_words("text").alias("words"))
    )
    terms = entries.select(
        "entry", _word_ngrams("words", rules.term_words).alias("terms")
    )
    weighted_entries = materialize(
        entries.join(compute_entry_weights(terms), "entry", "left")
    )
    shards = (
        weighted_entries.where(col("share") == i).orderBy("entry")
        for i in range(num_shards)
    )
    return [shard.select("item_id", "words", "weights") for shard in shards]


def _split_words(text_col: str) -> Column:
    """Split a column into words with the same tokenizer used for documents."""

    def tokenize(texts: pa.Array) -> pa.Array:
        words, offsets = tokenize_words(texts)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), words.cast(pa.string())
        )

    return arrow_udf(tokenize, "array<string>")(text_col)


def _word_ngrams(words_col: str, n: int) -> Column:
    start_words = F.slice(words_col, 1, greatest(size(words_col) - n + 1, lit(0)))
    return transform(
        start_words, lambda _, i: array_join(F.slice(words_col, i + 1, n), " ")
    )


def _build_leak_finders(
    shards: list[DataFrame], rules: LeakRules
) -> Iterator["_LeakFinder"]:
    """Lazily build one finder per shard, skipping shards with no terms."""
    finders = (_LeakFinder(shard.toArrow(), rules) for shard in shards)
    return (finder for finder in finders if finder.index is not None)


class _LeakFinder:
    """Detects leaks within a task, using one index shard and its benchmark items."""

    def __init__(self, parts: pa.Table, rules: LeakRules) -> None:
        self._rules = rules
        self._item_ids = parts["item_id"].to_pylist()[::2]
        encoded = parts["words"].combine_chunks().flatten().dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._words = encoded.indices.to_numpy()

        word_counts = pc.list_value_length(parts["words"]).to_numpy()
        self._part_offsets = sizes_to_offsets(word_counts)
        term_counts = np.maximum(word_counts - rules.term_words + 1, 0)
        entries = np.repeat(np.arange(len(term_counts)), term_counts)
        self.index = None
        if not len(entries):
            return
        hashes = _hash_ngrams(
            self._words,
            concat_ranges(self._part_offsets[:-1], term_counts),
            rules.term_words,
        )
        unique_hashes, ngram_ids = np.unique(hashes, return_inverse=True)
        weights = parts["weights"].combine_chunks().flatten().to_numpy()

        # Lower bound on a leak's score: the sum of the entry's k lowest term weights, where k is
        # the minimum number of terms a leak can match.
        is_bottom_k = (
            concat_ranges(0, term_counts) < rules.fewest_terms(word_counts)[entries]
        )
        self._floors = np.bincount(
            entries, weights[np.lexsort((weights, entries))] * is_bottom_k
        )

        self._group_count = len(term_counts) // _GROUP_ENTRIES + 1
        keys = ngram_ids * self._group_count + entries // _GROUP_ENTRIES
        keys, terms = np.unique(keys, return_inverse=True)
        self._term_hashes = unique_hashes[keys // self._group_count]
        self._term_groups = keys % self._group_count
        # Normalize by each entry's lower bound, so all entries share a retrieval threshold of 1.
        self.index = Bm25Index(terms, entries, weights / self._floors[entries])

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            doc_ids = batch["doc_id"].to_pylist()
            leaks = [
                {"doc_id": doc_ids[row]} | leak
                for row, leak in self._leaks(batch["text"])
            ]
            yield pa.RecordBatch.from_pylist(leaks, _LEAK_SCHEMA)

    def is_clean(self, text: Column) -> Column:
        def flag_clean_texts(texts: pa.Array) -> pa.Array:
            clean_flags = []
            for batch in slice_batches([pa.record_batch({"text": texts})], "text"):
                contaminated_rows = {row for row, _ in self._leaks(batch["text"])}
                clean_flags += (
                    row not in contaminated_rows for row in range(len(batch))
                )
            return pa.array(clean_flags, pa.bool_())

        return arrow_udf(flag_clean_texts, "boolean")(text)

    def _leaks(self, texts: pa.Array) -> Iterator[tuple[int, dict]]:
        words, offsets = tokenize_words(texts)
        words = pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()
        for row, scores in self._retrieve(words, offsets).items():
            candidate_ngrams = {
                ngram for item in scores for ngram in self._sought(item)
            }
            matched_ngrams = _held(
                words[offsets[row] : offsets[row + 1]].tolist(), candidate_ngrams
            )
            for item, score in scores.items():
                if leak := self._verify(item, matched_ngrams):
                    yield row, {
                        "item_id": self._item_ids[item],
                        "score": round(score, 6),
                    } | leak

    def _retrieve(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> dict[int, dict[int, float]]:
        """Return the candidate items and their scores, keyed by row."""
        n = self._rules.term_words
        in_vocab = np.flatnonzero(words >= 0)
        last_positions = in_vocab[n - 1 :]
        starts = last_positions[
            last_positions - in_vocab[: len(last_positions)] == n - 1
        ] - (n - 1)
        rows = np.searchsorted(offsets, starts, side="right") - 1
        hashes = _hash_ngrams(words, starts, n)
        term_starts = np.searchsorted(self._term_hashes, hashes)
        is_term = self._term_hashes.take(term_starts, mode="clip") == hashes
        is_term &= starts + n <= offsets[rows + 1]
        pairs = np.unique(rows[is_term] * len(self._term_hashes) + term_starts[is_term])
        rows, term_starts = np.divmod(pairs, len(self._term_hashes))

        # An n-gram is a separate term in each group that contains it; a row runs a query per group.
        term_ends = np.searchsorted(
            self._term_hashes, self._term_hashes[term_starts], side="right"
        )
        terms = concat_ranges(term_starts, term_ends - term_starts)
        queries = (
            np.repeat(rows, term_ends - term_starts) * self._group_count
            + self._term_groups[terms]
        )
        hits = defaultdict(dict)
        for query, entry, score in self.index.search(
            queries, terms, 1 - _ROUNDING_TOLERANCE
        ):
            scores = hits[query // self._group_count]
            item = entry // 2
            scores[item] = max(scores.get(item, 0), score * float(self._floors[entry]))
        return hits

    def _parts(self, item: int) -> dict[str, list[int]]:
        start, answer_start, end = self._part_offsets[2 * item : 2 * item + 3]
        question = self._words[start:answer_start]
        answer = self._words[answer_start:end]
        return {"question": question.tolist(), "answer": answer.tolist()}

    def _sought(self, item: int) -> Iterator[_NGram]:
        """Yield the n-grams needed to verify a candidate item."""
        question, answer = self._parts(item).values()
        for part in (question, answer):
            yield from _iter_ngrams(part, min(self._rules.gram_words, len(part)))
        yield from _iter_ngrams(question + answer, self._rules.run_words)

    def _verify(self, item: int, matched_ngrams: set[_NGram]) -> dict | None:
        rules, parts = self._rules, self._parts(item)
        overlaps, leaked_word_counts = {}, {}
        for name, part in parts.items():
            num_matched = _count_overlapping_words(
                part, matched_ngrams, min(rules.gram_words, len(part))
            )
            overlaps[f"{name}_overlap"] = overlap = num_matched / max(len(part), 1)
            if overlap >= rules.min_overlap:
                leaked_word_counts[name] = num_matched
        question, answer = parts.values()
        parts_with_run = {
            "question" if start + rules.run_words // 2 < len(question) else "answer"
            for start, run in enumerate(
                _iter_ngrams(question + answer, rules.run_words)
            )
            if run in matched_ngrams
        }
        if not parts_with_run and sum(leaked_word_counts.values()) < rules.min_words:
            return None
        leaked_parts = [
            name
            for name in parts
            if name in leaked_word_counts or name in parts_with_run
        ]
        return overlaps | {"leaked": "_and_".join(leaked_parts)}


def _hash_ngrams(words: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram at each start position. Collisions can add candidates but never drop any."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(n):
        hashes = (hashes + words[starts + offset].astype(np.uint64)) * _HASH_FACTOR
        hashes ^= hashes >> 32
    return hashes


def _iter_ngrams(words: list[int], n: int) -> Iterator[_NGram]:
    return zip(*(islice(words, offset, None) for offset in range(n)), strict=False)


def _held(words: list[int], candidate_ngrams: set[_NGram]) -> set[_NGram]:
    """Return the candidate n-grams that occur in ``words``. Candidates may differ in length."""
    sizes = set(map(len, candidate_ngrams))
    return candidate_ngrams.intersection(
        chain.from_iterable(_iter_ngrams(words, n) for n in sizes)
    )


def _count_overlapping_words(
    part: list[int], matched_ngrams: set[_NGram], n: int
) -> int:
    """Count the words of ``part`` covered by an n-gram that also occurs in the document."""
    starts = [
        i for i, ngram in enumerate(_iter_ngrams(part, n)) if ngram in matched_ngrams
    ]
    return len({start + offset for start in starts for offset in range(n)})

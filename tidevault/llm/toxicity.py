"""Score toxicity by compression distance to toxic and non-toxic text.

One zstandard dictionary is trained per class. Every window of a document is compressed with both,
and counts as a hit if the bytes saved by the toxic dictionary reach a calibrated threshold. A
logistic regression maps the hit count and hit density to a probability.

Three steps improve class separation. Words are hashed to a fixed width, because a match on a
four-letter insult saves fewer bytes than it costs to encode. Insults are stemmed before hashing, so
rare and unseen inflections also match. Finally, since toxic documents consist mostly of non-toxic
words, each dictionary is trained only on the most frequent words and the discriminative words of
its class; otherwise both would fill up with different random subsets of the same vocabulary.

The model is fitted on a bounded sample and is a few hundred kilobytes. Scoring is a single scan.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, row_number, xxhash64

from tidevault.llm.arrays import (
    sizes_to_offsets,
    tokenize_words,
    concat_ranges,
    find_run_starts,
    slice_batches,
    spans,
)
from tidevault.llm.columns import readable
from tidevault.operators.frames import materialize

MAX_SAMPLE_DOCS = 10_000
MAX_SAMPLE_BYTES = 24 << 20
WINDOW_WORDS = 16

_WORD_HASH_DTYPE = np.dtype("V16")
_ZSTD_LEVEL = 4
_COMMON_WORDS = 8
_MAX_DISCRIMINATIVE_WORDS = 2_000
_STEM_CHARS = range(3, 9)
# Minimum between-class frequency ratio and log-likelihood ratio for a word to be discriminative.
_MIN_ODDS, _MIN_EVIDENCE = 12.0, 4.0
# Some words pass by chance, so estimate the false discovery rate from shuffled labels and cap it.
_SHUFFLES, _MAX_CHANCE_SHARE = 8, 0.05
_FOLDS = 3
_SHINGLE_WORDS = 5
_THRESHOLDS = (2, 4, 6, 8, 10, 12, 16, 24)
_RIDGE_PENALTY = 0.05


@dataclass(frozen=True)
class Dictionaries:
    """One zstandard dictionary per class, and the stems used in training, highest score first."""

    ordinary: bytes = b""
    toxic: bytes = b""
    stems: tuple[str, ...] = ()

    def savings(self, texts: "_CodedTexts") -> np.ndarray:
        """Return the bytes saved per window by the toxic dictionary relative to the non-toxic one."""
        compressors = _build_compressor(self.ordinary), _build_compressor(self.toxic)
        bytes_saved = [np.zeros(0, np.int64)]
        for windows in texts.stemmed(self.stems).windows():
            nontoxic_sizes, toxic_sizes = (
                np.fromiter(map(len, map(compressor.compress, windows)), np.int64)
                for compressor in compressors
            )
            bytes_saved.append(nontoxic_sizes - toxic_sizes)
        return np.concatenate(bytes_saved)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: dictionaries, hit threshold in bytes saved, and logistic regression weights."""

    dictionaries: Dictionaries
    threshold: int
    weights: tuple[float, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1), ``n_windows`` and ``n_toxic_windows`` for each row.

        The score depends only on the text, which is never truncated. A null or empty text has no
        windows and scores the same as any text without hits. Null ids and duplicate rows are kept.
        """
        texts_df = docs.select(
            col("doc_id").cast("long"), readable("text").alias("text")
        )
        schema = "doc_id long, score double, n_windows long, n_toxic_windows long"
        return texts_df.mapInArrow(self._score_batches, schema)

    def _score_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            texts = _CodedTexts.of(batch["text"])
            hits = texts.count_per_text(
                self.dictionaries.savings(texts) >= self.threshold
            )
            score = _sigmoid(_build_features(hits, texts.window_counts) @ self.weights)
            columns = [batch["doc_id"], score, texts.window_counts, hits]
            yield pa.record_batch(
                columns, ["doc_id", "score", "n_windows", "n_toxic_windows"]
            )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_docs: int = MAX_SAMPLE_DOCS,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> ToxicityModel:
    """Fit a model on up to ``max_docs`` whole labelled documents, totalling at most ``max_bytes``.

    Documents are sampled by a hash of their id. Those larger than ``max_bytes // 8`` are skipped.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels are dropped and ids are
    deduplicated; a document is toxic if any of its labels is. The threshold and regression weights
    are calibrated on out-of-fold compression savings. If the sample has only one class, every text
    scores roughly the sample's toxic rate. If the sample is empty, every text scores 0.5.
    """
    sample = _sample_labelled_docs(docs, labels, max_docs, max_bytes)
    texts = _CodedTexts.of(sample["text"].combine_chunks())
    # Drop near-duplicates: copies of a toxic document would make its rare words look discriminative.
    keep_mask = texts.first_of_kind()
    texts, is_toxic = texts.only(keep_mask), sample["toxic"].to_numpy()[keep_mask] > 0

    fold_ids = np.arange(len(is_toxic)) % _FOLDS
    hits = np.zeros((len(_THRESHOLDS), len(is_toxic)))
    for fold in range(_FOLDS):
        is_holdout = fold_ids == fold
        holdout = texts.only(is_holdout)
        savings = _train_dictionaries(
            texts.only(~is_holdout), is_toxic[~is_holdout]
        ).savings(holdout)
        hits[:, is_holdout] = [
            holdout.count_per_text(savings >= threshold) for threshold in _THRESHOLDS
        ]
    fits = [
        _fit_logistic(_build_features(row, texts.window_counts), is_toxic)
        for row in hits
    ]
    best_index = int(np.argmin([loss for loss, _ in fits]))
    return ToxicityModel(
        _train_dictionaries(texts, is_toxic),
        _THRESHOLDS[best_index],
        fits[best_index][1],
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_bytes: int
) -> pa.Table:
    sort_keys = xxhash64("doc_id"), "doc_id"
    sampled_labels_df = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
        .orderBy(*sort_keys)
        .limit(max_docs)
    )
    text_size = octet_length("text")
    candidates_df = materialize(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max(readable("text")).alias("text"))
        .filter(text_size <= max_bytes // 8)
        .withColumn("size", text_size)
    )
    # Keep the text out of the single-partition window, and collect only rows within the byte budget.
    within_budget_df = candidates_df.select(
        "doc_id",
        F.sum("size").over(Window.orderBy(*sort_keys)).alias("so_far"),
        row_number().over(Window.orderBy(*sort_keys)).alias("rank"),
    ).filter(col("so_far") <= max_bytes)
    return (
        candidates_df.join(broadcast(within_budget_df), "doc_id")
        .toArrow()
        .sort_by("rank")
    )


@dataclass(frozen=True)
class _CodedTexts:
    """Texts encoded as word ids (``words``), with per-text offsets and a vocabulary (``spellings``)."""

    words: np.ndarray
    offsets: np.ndarray
    spellings: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "_CodedTexts":
        batches = slice_batches([pa.record_batch({"text": texts})], "text")
        tokenized = [tokenize_words(batch["text"]) for batch in batches]
        encoded = pa.chunked_array([words for words, _ in tokenized], pa.large_string())
        encoded = encoded.combine_chunks().dictionary_encode()
        lengths = np.concatenate([[], *(np.diff(offsets) for _, offsets in tokenized)])
        return cls(
            encoded.indices.to_numpy(), sizes_to_offsets(lengths), encoded.dictionary
        )

    @cached_property
    def codes(self) -> np.ndarray:
        return _hash_words(self.spellings)

    @property
    def window_counts(self) -> np.ndarray:
        return -(-np.diff(self.offsets) // WINDOW_WORDS)

    def only(self, mask: np.ndarray) -> "_CodedTexts":
        lengths = np.diff(self.offsets)
        word_ids = self.words[np.repeat(mask, lengths)]
        return _CodedTexts(word_ids, sizes_to_offsets(lengths[mask]), self.spellings)

    def beginnings(self, length: int) -> pa.Array:
        return pc.utf8_slice_codeunits(self.spellings, 0, length)

    def respelled(self, vocabulary: pa.Array) -> "_CodedTexts":
        """Replace the vocabulary, merging words that become identical into a single id."""
        encoded = vocabulary.dictionary_encode()
        return _CodedTexts(
            encoded.indices.to_numpy()[self.words], self.offsets, encoded.dictionary
        )

    def stemmed(self, stems: tuple[str, ...]) -> "_CodedTexts":
        """Replace each word with the first stem that is a prefix of it, if any."""
        if not stems:
            return self
        stem_array = pa.array(stems, self.spellings.type)
        ranks = [
            pc.index_in(self.beginnings(length), stem_array)
            for length in set(map(len, stems))
        ]
        return self.respelled(
            pc.coalesce(stem_array.take(pc.min_element_wise(*ranks)), self.spellings)
        )

    def first_of_kind(self) -> np.ndarray:
        """Return a deduplication mask of texts that share no shingle MinHash with an earlier text."""
        word_hashes = self.codes.view(np.uint32).reshape(
            -1, _WORD_HASH_DTYPE.itemsize // 4
        )
        seen, is_first = set(), []
        for start, end in pairwise(self.offsets):
            hashes = word_hashes[self.words[start:end]]
            for _ in range(min(_SHINGLE_WORDS, end - start) - 1):
                hashes = hashes[:-1] * np.uint32(31) + hashes[1:]
            minhashes = set(hashes.min(axis=0).tolist()) if end > start else set()
            is_first.append(seen.isdisjoint(minhashes))
            seen |= minhashes
        return np.array(is_first, bool)

    def without_repeats(self) -> "_CodedTexts":
        """Deduplicate the words within each text."""
        text_keys = np.arange(len(self.offsets)) << 32
        pairs = np.sort(np.repeat(text_keys[:-1], np.diff(self.offsets)) | self.words)
        pairs = pairs[find_run_starts(pairs)]
        return _CodedTexts(
            pairs.astype(np.int32), np.searchsorted(pairs, text_keys), self.spellings
        )

    def word_counts(self) -> np.ndarray:
        return np.bincount(self.words, minlength=len(self.spellings))

    def windows(self) -> Iterator[list[bytes]]:
        """Yield all windows as concatenated word hashes, in batches of a few megabytes."""
        counts = self.window_counts
        starts = (
            np.repeat(self.offsets[:-1], counts)
            + concat_ranges(0, counts) * WINDOW_WORDS
        )
        boundaries = np.append(starts, len(self.words))
        for first, last in spans(np.diff(boundaries), 1 << 18):
            data = self.codes[
                self.words[boundaries[first] : boundaries[last]]
            ].tobytes()
            byte_offsets = (
                boundaries[first : last + 1] - boundaries[first]
            ) * _WORD_HASH_DTYPE.itemsize
            yield [data[start:end] for start, end in pairwise(byte_offsets.tolist())]

    def count_per_text(self, is_hit: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(is_hit)[sizes_to_offsets(self.window_counts)])


def _hash_words(words: pa.Array) -> np.ndarray:
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, word_bytes)), _WORD_HASH_DTYPE
    )


def _train_dictionaries(texts: _CodedTexts, is_toxic: np.ndarray) -> Dictionaries:
    """Train one dictionary per class. Both are empty if either class has no examples."""
    if is_toxic.all() or not is_toxic.any():
        return Dictionaries()
    stems = _find_toxic_stems(texts.without_repeats(), is_toxic)
    texts = texts.stemmed(stems)
    word_sets = texts.without_repeats()
    common_ids = np.argsort(-word_sets.word_counts(), kind="stable")[:_COMMON_WORDS]
    scores, null_scores = _score_words(word_sets, is_toxic)
    return Dictionaries(
        _train_zstd_dictionary(
            texts.only(~is_toxic),
            np.union1d(common_ids, _select_discriminative_words(-scores, -null_scores)),
        ),
        _train_zstd_dictionary(
            texts.only(is_toxic),
            np.union1d(common_ids, _select_discriminative_words(scores, null_scores)),
        ),
        stems,
    )


def _find_toxic_stems(word_sets: _CodedTexts, is_toxic: np.ndarray) -> tuple[str, ...]:
    """Return the word prefixes associated with toxic texts, in descending score order.

    A stem must score higher than every longer stem that extends it. Otherwise it would also match
    non-toxic words that happen to be missing from the sample.
    """
    stem_scores, max_by_prefix = {}, {}
    for length in reversed(_STEM_CHARS):
        prefix_sets = word_sets.respelled(
            word_sets.beginnings(length)
        ).without_repeats()
        scores, null_scores = _score_words(prefix_sets, is_toxic)
        stem_ids = _select_discriminative_words(scores, null_scores)
        for stem, score in zip(
            prefix_sets.spellings.take(stem_ids).to_pylist(),
            scores[stem_ids],
            strict=True,
        ):
            if len(stem) == length and score > max_by_prefix.get(stem, 0):
                stem_scores[stem] = score
                max_by_prefix |= {
                    stem[:n]: max(score, max_by_prefix.get(stem[:n], 0))
                    for n in range(length)
                }
    return tuple(sorted(stem_scores, key=stem_scores.get, reverse=True))


def _score_words(
    word_sets: _CodedTexts, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-word association scores and a null distribution obtained by permuting the labels."""
    doc_freqs = word_sets.word_counts()

    def compute_scores(labels: np.ndarray) -> np.ndarray:
        toxic_counts = word_sets.only(labels).word_counts()
        return _association_scores(
            toxic_counts, doc_freqs - toxic_counts, labels.mean()
        )

    permute = np.random.default_rng(0).permutation
    null_scores = (compute_scores(permute(is_toxic)) for _ in range(_SHUFFLES))
    return compute_scores(is_toxic), np.concatenate(
        [scores[scores != 0] for scores in null_scores]
    )


def _association_scores(
    toxic_counts: np.ndarray, nontoxic_counts: np.ndarray, toxic_prior: float
) -> np.ndarray:
    """Return each word's log-likelihood ratio: positive if toxic, negative if non-toxic, 0 if weak."""
    rates = toxic_counts / toxic_prior, nontoxic_counts / (1 - toxic_prior)
    doc_freqs = np.maximum(toxic_counts + nontoxic_counts, 1)
    llr = sum(
        count * np.log(np.maximum(rate, 1) / doc_freqs)
        for count, rate in zip((toxic_counts, nontoxic_counts), rates, strict=True)
    )
    is_significant = (llr >= _MIN_EVIDENCE) & (
        np.maximum(*rates) >= _MIN_ODDS * np.minimum(*rates)
    )
    return is_significant * np.sign(rates[0] - rates[1]) * llr


def _select_discriminative_words(
    scores: np.ndarray, null_scores: np.ndarray
) -> np.ndarray:
    """Return the ids of as many top-scoring words as the false discovery rate limit allows."""
    word_ids = np.flatnonzero(scores > 0)
    word_ids = word_ids[
        np.argsort(-scores[word_ids], kind="stable")[:_MAX_DISCRIMINATIVE_WORDS]
    ]
    false_discoveries = (
        np.searchsorted(np.sort(-null_scores), -scores[word_ids], "right") / _SHUFFLES
    )
    ranks = np.arange(1, len(word_ids) + 1)
    return word_ids[
        : ranks[false_discoveries <= _MAX_CHANCE_SHARE * ranks].max(initial=0)
    ]


def _train_zstd_dictionary(texts: _CodedTexts, vocabulary: np.ndarray) -> bytes:
    """Train a zstandard dictionary on the words in ``vocabulary``, using log-scaled frequencies."""
    counts = texts.word_counts()[vocabulary]
    word_ids = np.repeat(vocabulary, np.ceil(np.log2(1 + counts)).astype(int))
    if not len(word_ids):
        return b""
    # The NUL separator prevents words that happen to be adjacent here from matching as a phrase.
    entries = [
        word_hash.tobytes() + b"\0"
        for word_hash in _hash_words(texts.spellings.take(word_ids))
    ]
    samples = [b"".join(dict.fromkeys(entries))] * 8 + entries
    dict_size = 4096 + 2 * len(samples[0])
    dictionary = zstandard.train_dictionary(
        dict_size, samples, k=256, d=8, split_point=1.0, level=_ZSTD_LEVEL
    )
    return dictionary.as_bytes()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        _ZSTD_LEVEL, dict_data, write_content_size=False, write_dict_id=False
    )


def _build_features(hits: np.ndarray, window_counts: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(hits)), np.log1p(hits), np.sqrt(hits / (window_counts + 1))]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit a ridge logistic regression with damped Newton steps and return its log loss and weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(60):
        probs = _sigmoid(features @ weights)
        hessian = (
            features.T * (probs * (1 - probs))
        ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
        weights -= 0.5 * np.linalg.solve(
            hessian, features.T @ (probs - labels) + _RIDGE_PENALTY * weights
        )
    loss = np.logaddexp(0, np.where(labels, -1, 1) * (features @ weights)).sum()
    return float(loss), tuple(weights.tolist())

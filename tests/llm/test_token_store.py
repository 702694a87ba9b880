"""Test that token files return exactly the IDs produced by tokenizing the full texts."""

import os
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tidevault.llm import tokenizing
from tidevault.llm.token_store import write_tokens

FRAGMENTS = [*"ab é1.,!?'\n\r\t    \u0085 　語🙂", "'s", "'ll", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def byte_bpe() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_texts(tokenizer_path: Path, texts: list[str | None]) -> list[list[int]]:
    encode = Tokenizer.from_file(str(tokenizer_path)).encode
    return [encode(text or "", add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(byte_bpe, name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_BYTES", 1)
    path = byte_bpe.with_name(name)
    rng = random.Random(0)
    encoder = tokenizing.Encoder(path.read_text(encoding="utf-8"))
    for batch_size in (3_000, 0, 3_000, 1):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(25)))
            for _ in range(batch_size)
        ]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts]).slice(1))
        assert [
            ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == encode_texts(path, texts)


def test_batch_encoded_words_are_split_at_word_boundaries(byte_bpe):
    texts = [
        prose(0, 20_000),
        " ".join(["", "Ġ", "aĠb", "語語", "à", "ß", "Жук", "𝔘"] * 3),
        " one",
    ]
    for batch in (texts, texts[-1:], ["..."]):
        encoder = tokenizing.Encoder(byte_bpe.read_text(encoding="utf-8"))
        ids, offsets = encoder.encode(pa.array(batch))
        actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
        assert actual == encode_texts(byte_bpe, batch)


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_documents_round_trip_in_doc_id_order(spark, tmp_path, byte_bpe, end_id):
    texts = [*EDGE_CASE_TEXTS, prose("long", 50_000), *map(prose, range(300))]
    rows = [(None, "no id"), (-5, "a"), (-5, "a"), (-5, "b"), *enumerate(texts)]
    docs = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows[::-1]))
    store = write_tokens(
        docs, str(tmp_path / "a b"), byte_bpe, end_id, task_text_bytes=150_000
    )

    expected, start = [], 0
    for (doc_id, _), ids in zip(
        rows, encode_texts(byte_bpe, [text for _, text in rows]), strict=True
    ):
        expected.append(
            (start, doc_id, len(ids) + 1, np.array([*ids, end_id], "<u4").tobytes())
        )
        start += len(ids) + 1
    assert (
        collect_sorted_rows(store.read().select("start", "doc_id", "n_tokens", "ids"))
        == expected
    )
    assert store.manifest().count() > 2
    assert store.fetch(200) == [*encode_texts(byte_bpe, [texts[200]])[0], end_id]
    assert store.fetch(-3) is store.fetch(10**6) is None


@pytest.mark.parametrize("doc_id", [None, 7])
def test_skewed_doc_id_is_split_across_tasks_and_stays_sorted(
    spark, tmp_path, byte_bpe, doc_id
):
    texts = [*map(prose, range(600)), *(f"{prose(0)} {suffix}" for suffix in "cab")]
    docs = make_df(spark, DOCUMENT_SCHEMA, [(doc_id, text) for text in texts])
    store = write_tokens(
        docs, str(tmp_path), byte_bpe, 2, sample_docs=50, task_text_bytes=80_000
    )

    expected = [
        np.array([*ids, 2], "<u4").tobytes()
        for ids in encode_texts(byte_bpe, sorted(texts))
    ]
    assert [
        ids for _, ids in collect_sorted_rows(store.read().select("start", "ids"))
    ] == expected
    token_counts = [
        count for (count,) in collect_sorted_rows(store.manifest().select("n_tokens"))
    ]
    assert max(token_counts) < sum(token_counts) / 3


def test_dictionary_improves_short_document_compression_and_is_validated(
    spark, tmp_path, byte_bpe
):
    texts = [
        " ".join(prose((i + offset) % 40, 8) for offset in (0, 7)) for i in range(1_000)
    ]

    def write_and_measure(name, **options):
        store = write_tokens(
            documents(spark, texts), str(tmp_path / name), byte_bpe, 2, **options
        )
        return store, sum(path.stat().st_size for path in (tmp_path / name).glob("*-*"))

    (store, size), (_, baseline_size) = write_and_measure("shared"), write_and_measure(
        "plain", sample_docs=0
    )
    assert size < 0.7 * baseline_size
    [dictionary_path] = (tmp_path / "shared").glob("*.zdict")
    # Truncate the dictionary to simulate corruption.
    dictionary_path.write_bytes(dictionary_path.read_bytes()[:-1])
    with pytest.raises(ValueError, match="dictionary"):
        store.fetch(1)

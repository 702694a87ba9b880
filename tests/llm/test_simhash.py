"""Test SimHash fingerprints, Golay keys and near-duplicate groups against brute-force results."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.building import make_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tidevault.llm.forests import find_components
from tidevault.llm.golay import GolayHasher
from tidevault.llm.simhash import (
    find_near_duplicate_edges,
    keep_one_per_group,
    find_near_duplicate_groups,
)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def is_near_duplicate(left: int, right: int) -> bool:
    return ((left ^ right) % (1 << 64)).bit_count() <= 3


def find_expected_components(nodes, edges) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return {node: min(members) for node, members in components.items()}


def test_nearby_buckets_include_home_bucket_of_words_one_bit_apart():
    hasher = GolayHasher()
    words = np.random.default_rng(0).integers(0, 1 << 23, 20_000)
    assert len(set(hasher.nearby(np.arange(1 << 23, step=97))[:, 0])) == 4096
    for bit in range(23):
        home_buckets = hasher.nearby(words ^ (1 << bit))[:, :1]
        assert (hasher.nearby(words) == home_buckets).any(axis=1).all()


@pytest.mark.parametrize("seed", range(5))
def test_fingerprints_within_three_bits_collide_in_a_home_bucket(seed):
    centre = random.Random(seed).getrandbits(64) if seed else 0
    flips = (bits for count in range(4) for bits in combinations(range(64), count))
    hamming_ball = np.array(
        [to_signed_int64(centre ^ sum(1 << bit for bit in bits)) for bits in flips]
    )
    candidates = set()
    for keys, fingerprints, is_home in GolayHasher().keys(hamming_ball):
        is_centre = fingerprints == hamming_ball[0]
        collides = np.isin(keys, keys[is_centre & is_home]) | (
            is_home & np.isin(keys, keys[is_centre])
        )
        candidates.update(fingerprints[collides].tolist())
    assert len(candidates) == len(hamming_ball) == 43_745


@pytest.mark.parametrize("tile_rows", [8, 1024])
def test_dense_cluster_components_match_all_pairs_comparison(spark, tile_rows):
    rng, fingerprints = random.Random(2), set()
    for size, n_variable_bits in [(400, 14), (60, 40), (60, 64)]:
        centre, bits = rng.getrandbits(64), rng.sample(range(64), n_variable_bits)
        flips = (rng.sample(bits, rng.randrange(7)) for _ in range(size))
        fingerprints |= {
            to_signed_int64(centre ^ sum(1 << bit for bit in positions))
            for positions in flips
        }
    fingerprints_df = make_df(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    edges = collect_sorted_rows(
        find_near_duplicate_edges(fingerprints_df, tile_rows=tile_rows)
    )
    pairs = [pair for pair in combinations(fingerprints, 2) if is_near_duplicate(*pair)]
    assert find_expected_components(fingerprints, edges) == find_expected_components(
        fingerprints, pairs
    )
    assert len(edges) < len(pairs)


@pytest.mark.parametrize("max_task_links", [30, 1_000])
def test_components_are_independent_of_single_task_threshold(spark, max_task_links):
    edges = [(node, node + 1) for node in range(200) if node % 70]
    actual = collect_sorted_rows(
        find_components(make_df(spark, "src long, dst long", edges), max_task_links)
    )
    nodes = [node for node, _ in actual]
    assert nodes == list(range(1, 201))
    assert find_expected_components(nodes, actual) == find_expected_components(
        nodes, edges
    )


def test_groups_match_all_pairs_comparison(spark):
    base = prose("base", 1_500)
    texts = [
        *EDGE_CASE_TEXTS,
        "One  TWO",
        "one two",
        "É",
        "é",
        prose(0, 40_000),
        *map(prose, range(20)),
    ]
    texts += [base, base.upper(), *(f"{base} {prose(i, 3 * i)}" for i in range(30))]
    simhashes = list(map(fingerprint, texts))
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if is_near_duplicate(simhashes[a], simhashes[b])
    ]
    assert any(simhashes[a] != simhashes[b] for a, b in edges)
    expected = [
        (doc_id, simhashes[doc_id], min_id)
        for doc_id, min_id in find_expected_components(ids, edges).items()
    ]
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, texts).repartition(3)), expected
    )


def test_keeps_one_document_per_group_with_duplicate_and_null_ids(spark):
    first, second, third = map(prose, range(3))
    expected = [(1, first), (2, second), (5, None), (None, third)]
    duplicates = [(1, first), (3, first), (4, second), (4, second), (6, "")]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, expected + duplicates)
    )
    assert_same_rows(
        keep_one_per_group(docs),
        with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, expected)),
    )


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="distance"):
        find_near_duplicate_edges(
            make_df(spark, "fingerprint long", []), max_distance=4
        )

"""Fuzzy hash keys for 64-bit fingerprints, based on the binary Golay code.

The (23, 12) Golay code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of
4,096 codewords, its nearest codeword. The words one bit away decode to at most six distinct
codewords, its nearby codewords. So if two segments differ in at most one bit, the nearest codeword
of each is among the nearby codewords of the other.

A fingerprint has three segments. By the pigeonhole principle, three differing bits either leave
one segment equal and another within one bit, or fall one into each segment and leave half of each
equal. Each hash table decodes one segment and matches about 21 other bits exactly; ten tables cover
all cases. Every key thus has at least 32 bits, and no pair within Hamming distance 3 is missed.
"""

from collections.abc import Iterator
from itertools import combinations, permutations, product

import numpy as np

MAX_DISTANCE = 3

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_GENERATOR = 0b110001110101
_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
_MAX_NEARBY = 6
_SEGMENTS = (range(0, 22), range(22, 43), range(43, 64))


class GolayHasher:
    """Generates hash keys from precomputed syndrome decoding tables."""

    def __init__(self) -> None:
        indices = range(1 << _INDEX_BITS)
        self._index_syndromes = np.array(
            [_syndrome(index << _CHECK_BITS) for index in indices]
        )
        flips = {1 << bit: _syndrome(1 << bit) for bit in range(_WORD_BITS)}
        patterns = (
            sum(bits) for weight in range(4) for bits in combinations(flips, weight)
        )
        errors = {_syndrome(pattern): pattern for pattern in patterns}
        # Per syndrome, the XOR masks that map a word's index bits to its nearest codeword and then
        # to the other nearby codewords. Short rows are padded with the nearest codeword's mask.
        self._corrections = np.zeros((len(errors), _MAX_NEARBY), np.int64)
        for syndrome, error in errors.items():
            nearby_errors = {
                errors[syndrome ^ flip_syndrome] ^ flip
                for flip, flip_syndrome in flips.items()
            } - {error}
            row = [error] * (_MAX_NEARBY - len(nearby_errors)) + sorted(nearby_errors)
            self._corrections[syndrome] = np.array(row) >> _CHECK_BITS

    def nearby(self, words: np.ndarray) -> np.ndarray:
        """Return a row of nearby codeword indices for each 23-bit word, nearest first."""
        index_bits = words >> _CHECK_BITS
        syndromes = self._index_syndromes[index_bits] ^ (
            words & ((1 << _CHECK_BITS) - 1)
        )
        return index_bits[:, None] ^ self._corrections[syndromes]

    def keys(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield, per table, keys, their fingerprints, and whether each uses the nearest codeword.

        Two close fingerprints collide on a key that uses the nearest codeword of at least one. To
        avoid colliding on both, a fingerprint probes other codewords only if their index is higher.
        """
        bits = fingerprints.view(np.uint64)
        for table_id, (segment, exact_mask) in enumerate(_tables()):
            nearby = self.nearby(
                ((bits & _bit_mask(segment)) >> segment.start).view(np.int64)
            )
            should_probe = nearby > nearby[:, :1]
            should_probe[:, 0] = True
            rows, columns = np.nonzero(should_probe)
            bucket_bits = (
                nearby[rows, columns] | (table_id << _INDEX_BITS)
            ) << segment.start
            yield (bits[rows] & exact_mask).view(np.int64) | bucket_bits, fingerprints[
                rows
            ], columns == 0


def _tables() -> Iterator[tuple[range, int]]:
    """Yield each table's segment to decode and the mask of the bits that must match exactly."""
    for decoded_segment, exact_segment in permutations(_SEGMENTS, 2):
        yield decoded_segment, _bit_mask(exact_segment)
    decoded_segment, *other_segments = _SEGMENTS
    halves = [
        (bits[: len(bits) // 2], bits[len(bits) // 2 :]) for bits in other_segments
    ]
    for half_a, half_b in product(*halves):
        yield decoded_segment, _bit_mask(half_a) | _bit_mask(half_b)


def _bit_mask(bits: range) -> int:
    return (1 << bits.stop) - (1 << bits.start)


def _syndrome(word: int) -> int:
    """Return the remainder of a word, as a polynomial, after division by the generator."""
    while word.bit_length() > _CHECK_BITS:
        word ^= _GENERATOR << (word.bit_length() - _GENERATOR.bit_length())
    return word

"""Fuzzy hashing of 23-bit words using the perfect binary Golay code.

Every word is within Hamming distance 3 of exactly one of the 4,096 codewords, each indexed by its
12 data bits. A word's *nearby* codewords are found by decoding the word and its one-bit neighbors.
There are six if the word is at distance 3 from its nearest codeword, and one otherwise. Two words
within distance 2 have a common neighbor, so they share at least one nearby codeword.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 23
CHECK_BITS = 11
INDEX_BITS = WORD_BITS - CHECK_BITS

# The code's generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101


def syndrome(word: int) -> int:
    """Return the word modulo the generator polynomial. The result is 0 for a codeword."""
    while word.bit_length() > CHECK_BITS:
        word ^= GENERATOR_POLYNOMIAL << (
            word.bit_length() - GENERATOR_POLYNOMIAL.bit_length()
        )
    return word


@cache
def index_corrections() -> list[list[int]]:
    """Return, per syndrome, the XOR masks that map data bits to each nearby codeword index."""
    bit_masks = [1 << position for position in range(WORD_BITS)]
    error_patterns = (
        sum(flipped) for count in range(4) for flipped in combinations(bit_masks, count)
    )
    error_by_syndrome = {syndrome(pattern): pattern for pattern in error_patterns}
    neighbor_masks = [(mask, syndrome(mask)) for mask in (0, *bit_masks)]
    return [
        sorted(
            {
                (mask ^ error_by_syndrome[word_syndrome ^ delta]) >> CHECK_BITS
                for mask, delta in neighbor_masks
            }
        )
        for word_syndrome in range(1 << CHECK_BITS)
    ]


def nearby_codeword_indices(word: Column) -> Column:
    """Return an array of the nearby codeword indices for a 23-bit word."""
    data_bits = F.shiftright(word, CHECK_BITS).cast("int")
    # The syndrome is linear and check bits are their own syndrome, so only data bits need a lookup.
    data_syndromes = _array_literal(
        [syndrome(index << CHECK_BITS) for index in range(1 << INDEX_BITS)], "int"
    )
    check_bits = word.bitwiseAND((1 << CHECK_BITS) - 1).cast("int")
    masks = _array_literal(index_corrections(), "array<int>")[
        data_syndromes[data_bits].bitwiseXOR(check_bits)
    ]
    return F.transform(masks, lambda mask: data_bits.bitwiseXOR(mask))


def _array_literal(values: list, element_type: str) -> Column:
    return F.from_json(F.lit(str(values)), f"array<{element_type}>")

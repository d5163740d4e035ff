"""Bloom filter that drops unmatched rows before a join shuffles them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# With two bits set per key, this gives a false positive rate of about 10%.
KEYS_PER_SLOT = 12
# Caps the broadcast size. The false positive rate rises once the keys exceed this capacity.
MAX_SLOTS = 2**20


def sieve(probe_df: DataFrame, build_df: DataFrame, join_key: str) -> DataFrame:
    """Keep rows of ``probe_df`` whose integer ``join_key`` may occur in ``build_df``.

    Uses a blocked Bloom filter with 64-bit slots. Every matching row is kept, along with some false
    positives, so the exact join must follow. ``build_df`` should already be materialized.
    """
    num_slots = min(build_df.count() // KEYS_PER_SLOT + 1, MAX_SLOTS)
    hash_expr = f"xxhash64(CAST(`{join_key}` AS bigint))"
    slot = F.expr(f"pmod({hash_expr} >> 12, {num_slots})")
    mask = F.expr(
        f"(1L << int({hash_expr} & 63)) | (1L << int(({hash_expr} >> 6) & 63))"
    )
    bloom_df = build_df.groupBy(slot.alias("sieve_slot")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )
    might_contain = (slot == bloom_df.sieve_slot) & (
        mask.bitwiseAND(bloom_df.sieve_bits) == mask
    )
    return probe_df.join(F.broadcast(bloom_df), might_contain, "semi")

import re
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from smeltery.llm import golay
from smeltery.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_links,
    simhash_groups,
)
from smeltery.operators.graph import connected_components
from tests.llm.texts import (
    assert_conflicting_columns_preserved,
    documents,
    brute_force_connected_components,
    generate_text,
    replace_words,
    with_conflicting_columns,
    words,
)
from tests.samples import frame, collect_sorted_tuples


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def generate_flip_masks(width, num_flips):
    return [
        sum(1 << bit for bit in bits) for bits in combinations(range(width), num_flips)
    ]


def signed(value):
    return value - (value >> 63 << 64)


def make_fingerprints_df(spark, fingerprints):
    return frame(spark, "bits bigint", [(signed(value),) for value in fingerprints])


def test_segments_within_two_bits_share_a_codeword(spark):
    rng = Random(1)
    segments = [rng.getrandbits(23) for _ in range(40)]
    pairs = [
        (segment, segment ^ mask)
        for segment in segments
        for mask in generate_flip_masks(23, 1) + generate_flip_masks(23, 2)
    ]
    key_cols = [
        golay.nearby_codeword_indices(F.col(name)).alias(name) for name in ("a", "b")
    ]
    for row in (
        frame(spark, "a bigint, b bigint", pairs)
        .coalesce(1)
        .select(*key_cols)
        .collect()
    ):
        assert set(row.a) & set(row.b)
        assert len(set(row.a)) in (1, 6) and max(row.a) < 4096


def test_links_all_pairs_at_hamming_distance_three(spark):
    rng = Random(2)
    pairs = [
        (value := rng.getrandbits(64), value ^ mask)
        for mask in generate_flip_masks(64, 3)
    ]
    links_df = find_near_duplicate_links(
        make_fingerprints_df(spark, [value for pair in pairs for value in pair])
    )
    expected = {frozenset(map(signed, pair)) for pair in pairs}
    assert set(map(frozenset, links_df.distinct().collect())) == expected


@pytest.mark.parametrize(
    ("max_distance", "bucket_rows"), [(3, 2048), (3, 40), (1, 2048)]
)
def test_splitting_skewed_keys_preserves_connected_components(
    spark, max_distance, bucket_rows
):
    rng = Random(3)
    base_fingerprint = rng.getrandbits(64)
    bit_flips = [rng.sample(range(64), rng.randint(1, 5)) for _ in range(500)]
    fingerprints = {
        base_fingerprint ^ sum(1 << bit for bit in bits) for bits in bit_flips
    }
    links_df = find_near_duplicate_links(
        make_fingerprints_df(spark, fingerprints), max_distance, bucket_rows
    )
    roots = brute_force_connected_components(
        map(signed, fingerprints),
        lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_distance,
    )
    expected = {node: root for node, root in roots.items() if node != root}
    assert dict(connected_components(links_df).collect()) == expected


def test_simhash_groups_match_brute_force(spark):
    rng = Random(4)
    texts = [
        None,
        "",
        " \n",
        "One",
        "ÄB\u00a0c\x0bD",
        "a b c d",
        "a a a a b",
        generate_text(rng, 30_000),
    ]
    for _ in range(12):
        original = words(rng, 400)
        texts += [
            " ".join(replace_words(original, rng.randrange(400))) for _ in range(6)
        ]
    texts += texts[-3:]
    fingerprints = list(map(plain_fingerprint, texts))
    roots = brute_force_connected_components(
        range(len(texts)),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3,
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root, doc_id == root)
        for doc_id, root in roots.items()
    ]
    docs_df = with_conflicting_columns(documents(spark, enumerate(texts)))
    assert collect_sorted_tuples(simhash_groups(docs_df)) == expected
    assert len(set(roots.values())) < len(set(fingerprints))


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (None, "alone"),
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "A  B"),
        (3, None),
        (4, ""),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (None, "alone"),
        (1, "a b"),
        (3, None),
    ]
    assert_conflicting_columns_preserved(deduped_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert simhash_groups(documents(spark, [])).collect() == []

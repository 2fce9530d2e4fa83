"""Tests for SimHash fingerprints and near-duplicate groups, checked against brute force."""

import random
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm import queries, simhash
from tallyhouse.llm.inputs import DOCUMENTS
from tests.builders import configured, create_df
from tests.comparison import plan_of, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    ascii_lower,
    documents,
    generate_prose,
    split_words,
)


def fingerprint(text):
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - 2, 1)) if words else []
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(bits):
    return bits - (bits >> 63 << 64)


def clusters(fingerprints, max_distance):
    """Map each fingerprint to its connected component under the Hamming distance threshold."""
    components = {}
    for start in fingerprints:
        if start not in components:
            queue, components[start] = [start], {start}
            for current in queue:
                for candidate in fingerprints:
                    if (
                        candidate not in components
                        and (current ^ candidate).bit_count() <= max_distance
                    ):
                        components[candidate] = components[start]
                        components[start].add(candidate)
                        queue.append(candidate)
    return components


def compute_expected_groups(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text, *_ in rows]
    components = clusters({bits for _, bits in fingerprints}, 3)
    for doc_id, bits in fingerprints:
        ids = (
            other_id
            for other_id, other_bits in fingerprints
            if other_bits in components[bits] and other_id is not None
        )
        yield doc_id, bits, min(ids, default=None)


def test_edge_case_groups_match_brute_force(spark):
    near_duplicates = [
        (100 + n, f"{generate_prose(0, 30_000)} tail{n}", None) for n in range(2)
    ]
    actual = collect_sorted_rows(
        simhash.near_duplicate_groups(
            documents(spark, [*EDGE_CASE_DOCS, *near_duplicates])
        )
    )
    expected = [
        (doc_id, signed(bits), group_id)
        for doc_id, bits, group_id in compute_expected_groups(
            [*EDGE_CASE_DOCS, *near_duplicates]
        )
    ]
    assert Counter(actual) == Counter(expected)


def test_sample_groups_match_brute_force(spark, sample_inputs):
    rows = collect_sorted_rows(DOCUMENTS.read(spark, sample_inputs), "doc_id", "text")
    expected = [
        (doc_id, f"{bits:016x}", group_id)
        for doc_id, bits, group_id in compute_expected_groups(rows)
    ]
    assert collect_sorted_rows(queries.simhash_groups(spark, sample_inputs)) == expected


@pytest.mark.parametrize(("distance", "tile_size"), [(3, 1024), (3, 16), (6, 64)])
def test_sharding_and_tiling_preserve_connected_components(spark, distance, tile_size):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    while len(fingerprints) < 500:
        byte_indices = rng.sample(range(8), rng.choice([1, distance, distance + 1]))
        flip_mask = sum(1 << 8 * byte + rng.randrange(8) for byte in byte_indices)
        fingerprints.append(
            rng.choice([fingerprints[0], rng.choice(fingerprints)]) ^ flip_mask
        )
    components = clusters(set(fingerprints), distance)
    fingerprints_df = create_df(
        spark, "fingerprint long", *((signed(bits),) for bits in components)
    )
    actual = dict(
        collect_sorted_rows(
            simhash.cluster_fingerprints(fingerprints_df, distance, tile_size)
        )
    )
    cluster_ids = {
        signed(bits): min(map(signed, members)) for bits, members in components.items()
    }
    assert actual == {
        bits: cluster_id
        for bits, cluster_id in cluster_ids.items()
        if cluster_id != bits
    }


def test_skewed_shard_replication_scales_linearly(spark):
    for size in (5_000, 20_000):
        skewed_df = spark.range(size).selectExpr(
            "xxhash64(id) | 16777215 AS fingerprint"
        )
        tiles_df = simhash.build_index_tiles(skewed_df, max_distance=3, tile_size=256)
        assert tiles_df.selectExpr("sum(size(members))").first()[0] < 8 * size


def test_deduplication_keeps_one_full_row_per_group(spark):
    duplicates = [
        (None, generate_prose(1, 60), "late"),
        (9, generate_prose(2, 60).replace("ba", "BA"), "early"),
    ]
    docs_df = documents(spark, [*EDGE_CASE_DOCS, *duplicates])
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert [doc_id for doc_id, *_ in collect_sorted_rows(deduplicated_df)] == [
        None,
        -3,
        0,
        1,
        2,
        3,
        4,
        5,
        9,
        2**62,
    ]


@pytest.mark.parametrize(("broadcast_limit", "shuffles"), [("10m", 0), ("-1", 2)])
def test_deduplication_shuffles_rows_and_keys_at_most_once(
    spark, broadcast_limit, shuffles
):
    docs_df = documents(
        spark, [(doc_id, generate_prose(doc_id % 3, 60), "a") for doc_id in range(5)]
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        deduplicated_df = simhash.drop_near_duplicates(docs_df)
        assert plan_of(deduplicated_df).count("hashpartitioning") == shuffles
        assert collect_sorted_rows(deduplicated_df, "doc_id") == [(0,), (1,), (2,)]


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []


def test_rejects_distance_too_large_for_byte_index(spark):
    with pytest.raises(ValueError, match="distances"):
        simhash.cluster_fingerprints(
            create_df(spark, "fingerprint long"), max_distance=7
        )

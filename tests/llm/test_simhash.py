"""Tests for SimHash grouping and connected components against a brute-force reference."""

import random
import re

import pytest
import xxhash

from cabtally.llm.components import min_value_by_component
from cabtally.llm.queries import simhash_groups
from cabtally.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicate_groups,
)
from tests.builders import collect_rows
from tests.comparing import assert_same_rows
from tests.faults import lose_executor_data
from tests.llm.texts import (
    reference_components,
    edge_case_rows,
    read_column_mapping,
    table,
)

ALL_BITS = 2**64 - 1


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    texts = read_column_mapping(sample_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    component_ids = reference_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    result = simhash_groups(spark, sample_dir)
    lose_executor_data(spark)
    assert_same_rows(
        collect_rows(result),
        [
            (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
            for doc_id in fingerprints
        ],
    )


@pytest.mark.parametrize("distance, segment_bits", [(4, 2), (3, 8), (0, 4), (6, 2)])
def test_tiling_large_buckets_preserves_connectivity(
    spark, monkeypatch, configured, distance, segment_bits
):
    rng, values = random.Random(distance), set()
    for centre in (0, ALL_BITS, rng.getrandbits(64)):
        for _ in range(150):
            flipped_bits = rng.sample(range(64), rng.randrange(distance + 3))
            values.add((centre ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    monkeypatch.setattr("cabtally.llm.tiles._BLOCK_MEMBERS", 8)
    fingerprints_df = table(spark, "fingerprint long", [(value,) for value in values])
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        edges = set(
            map(
                frozenset,
                collect_rows(
                    find_hamming_edges(fingerprints_df, distance, segment_bits)
                ),
            )
        )
    expected = reference_components(
        values, lambda a, b: ((a ^ b) & ALL_BITS).bit_count() <= distance
    )
    assert (
        reference_components(values, lambda a, b: frozenset((a, b)) in edges)
        == expected
    )
    reordered_edges_df = find_hamming_edges(
        fingerprints_df.orderBy("fingerprint"), distance, segment_bits
    )
    assert set(map(frozenset, collect_rows(reordered_edges_df))) == edges


def test_long_chain_and_large_star_each_form_one_component(spark, like_a_cluster):
    chain = [(node, node + 1) for node in range(60)]
    star = [(-1, -leaf) for leaf in range(1, 500)]
    nodes = spark.range(-499, 63).selectExpr("id AS node", "id AS value")
    edges = table(spark, "a long, b long", chain + star * 2)
    expected = (
        dict.fromkeys(range(-499, 0), -499)
        | dict.fromkeys(range(61), 0)
        | {61: 61, 62: 62}
    )
    assert dict(collect_rows(min_value_by_component(nodes, edges))) == expected


def test_handles_edge_case_rows(odd, nothing):
    actual = collect_rows(near_duplicate_groups(odd))
    expected = [
        (doc_id, reference_simhash(text), doc_id if reference_simhash(text) else 1)
        for doc_id, text in edge_case_rows()
    ]
    assert_same_rows(
        [
            (doc_id, fingerprint & ALL_BITS, component_id)
            for doc_id, fingerprint, component_id in actual
        ],
        expected,
    )
    assert near_duplicate_groups(nothing).count() == 0


def test_drop_near_duplicates_keeps_one_row_per_group_with_all_columns(odd):
    deduplicated_df = drop_near_duplicates(odd)
    expected = {row for row in edge_case_rows() if reference_simhash(row[1])} | {
        (1, None)
    }
    assert deduplicated_df.columns == odd.columns
    assert_same_rows(collect_rows(deduplicated_df, "doc_id", "text"), expected)

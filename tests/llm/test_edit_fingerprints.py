"""Tests for edit fingerprints, using synthetic texts with random edits."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, count, posexplode

from cabtally.llm.edit_fingerprints import (
    bounded_edit_distance,
    compare_versions,
    edit_duplicate_groups,
    edit_fingerprint,
)
from tests.builders import collect_rows
from tests.comparing import assert_same_rows
from tests.llm.texts import (
    reference_components,
    documents,
    edge_case_rows,
    generate_text,
    table,
)


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos, (num_deleted, inserted) = rng.randrange(len(text)), rng.choice(
            [(1, ""), (0, "x"), (1, "y")]
        )
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


@settings(deadline=None, max_examples=500)
@given(st.text("ab😀", max_size=12), st.text("ab😀", max_size=12), st.integers(0, 13))
def test_bounded_edit_distance_matches_levenshtein(a, b, limit):
    distance = levenshtein(a, b)
    assert bounded_edit_distance(a, b, limit) == (
        distance if distance <= limit else None
    )


def test_similarity_decreases_with_edits_and_recall_is_high_for_few_edits(spark):
    rng = random.Random(5)
    texts = [generate_text(seed, 150) for seed in range(60)]
    rows = [
        (
            text,
            f"x{text}",
            apply_random_edits(text, 8, rng),
            apply_random_edits(text, 150, rng),
            generate_text(text, 150),
        )
        for text in texts
    ]
    versions = table(spark, "text string, a string, b string, c string, d string", rows)
    comparisons = versions.select(
        posexplode(compare_versions("text", list("abcd"))["others"])
    )
    stats = (
        comparisons.groupBy("pos")
        .agg(avg("col.likeness"), count("col.distance"))
        .orderBy("pos")
    )
    _, similarities, verified_counts = zip(*collect_rows(stats))

    assert list(similarities) == sorted(similarities, reverse=True)
    assert similarities[0] > 0.8 > 0.2 > similarities[3]
    assert (
        verified_counts[0] == 60
        and verified_counts[1] >= 54
        and verified_counts[2:] == (0, 0)
    )


def test_groups_include_every_verified_candidate_pair(spark):
    rng = random.Random(6)
    texts = [
        apply_random_edits(generate_text(n % 3, 12), rng.randrange(5), rng)
        for n in range(60)
    ]
    docs = documents(spark, texts)
    fingerprints = collect_rows(docs.select(edit_fingerprint("text")))
    bands = [
        np.frombuffer(fingerprint, np.uint8).reshape(-1, 8)
        for (fingerprint,) in fingerprints
    ]

    def is_near_duplicate(a: int, b: int) -> bool:
        matches = bands[a] == bands[b]
        return matches.all(axis=1).any() and matches.mean() >= 0.8

    expected = reference_components(range(len(texts)), is_near_duplicate)
    assert dict(collect_rows(edit_duplicate_groups(docs))) == expected
    assert 3 < len(set(expected.values())) < 40


def test_handles_edge_case_rows(odd, nothing):
    multi_partition, single_partition = (
        collect_rows(df.select(edit_fingerprint("text")))
        for df in (odd, odd.coalesce(1))
    )
    assert multi_partition == single_partition and multi_partition[
        0
    ] == multi_partition[1] == (bytes(128),)
    assert len(set(multi_partition)) == len(
        {text or "" for _, text in edge_case_rows()}
    )
    expected = [(doc_id, doc_id if text else 1) for doc_id, text in edge_case_rows()]
    assert_same_rows(collect_rows(edit_duplicate_groups(odd)), expected)
    assert edit_duplicate_groups(nothing).count() == 0

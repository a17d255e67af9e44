"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re

from pyspark.sql.functions import inline, lit

from cabtally.llm.queries import document_secrets
from cabtally.llm.secret_scan import scan_secrets
from tests.builders import collect_rows
from tests.llm.texts import (
    documents,
    edge_case_rows,
    table,
    with_conflicting_columns,
    write_corpus,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def reference_spans(text: str) -> list[str]:
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_base_spans_match_regex_reference(spark, tmp_path):
    rng = random.Random(3)
    fragments = ["token", "API_Key", "passwd", "=", " : ", '"', "😀", " ", "\n"]
    fragments += ["AKIA", "Z9" * 4, "0f" * 6]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += ["token=token: abcdefg", "ab" * 12, ("c4" * 12 + " é") * 5000, "", None]
    data_dir = write_corpus(tmp_path, documents=enumerate(texts))
    actual = document_secrets(spark, data_dir).orderBy("doc_id").collect()

    assert all(sum(row[f"n_{kind}"] for row in actual) > 10 for kind, *_ in BASE_RULES)
    for text, row in zip(texts, actual, strict=True):
        expected = reference_spans(text or "")
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row.n_assign + row.n_access + row.n_hex == len(expected)
        assert set(expected) <= set(row.spans.split(","))


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = [
        "😀 Token = 'abcdef'",
        "secret=" + "ab" * 12,
        "AKIA" + "0" * 16 + "TOKEN=abcdef",
    ]
    expected = ["assign:2:17", "assign:0:31,hex:7:31", "access:0:25,assign:20:32"]
    secrets_df = document_secrets(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    assert collect_rows(secrets_df.orderBy("doc_id"), "spans", "base_sha256") == [
        (spans, hashlib.sha256(spans.encode()).hexdigest()) for spans in expected
    ]


def test_finding_reports_match_and_value_offsets(spark):
    scanned = scan_secrets(
        documents(spark, ["😀 Token = 'abcdef'"]), "doc_id", "doc_id"
    )
    findings = scanned.select(inline("findings"))
    assert collect_rows(findings, "match_start", "start", "end") == [(2, 11, 17)]


def test_ownership_separates_examples_from_live_credentials(spark, like_a_cluster):
    example_secret = "zq_7Hx2Lw9Rt4Vb6Nm1Kd8Fs3"
    live_secret = "zq_5Jp8Yc3Ge7Ua2Wn9Tr4Mb6"
    forked_secret = "Fk3dT9xQ7w"
    rows = [
        (owner, "docs", f"use {example_secret} or password=Tut0rialPw")
        for owner in "abc"
    ]
    rows += [("d", f"service-{n}", f"use {live_secret}") for n in range(40)]
    rows += [("ef"[n % 2], f"fork-{n}", f"secret: {forked_secret}") for n in range(10)]
    rows += [("g", "one", "api_key = 'changeme1' db://app:S3cr9etPw@host")]
    rows += [
        (
            "g",
            "one",
            "PRIVATE KEY-----\nMadeUp0Key1For2This3Test\nAnd4Nothing5Else\n-----END",
        )
    ]
    rows += [("g", "one", "push with ghp_MadeUpForThisTestOnly.")]
    rows += [("g", "one", "a_long_ordinary_identifier_2")]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    docs = table(
        spark, "doc_id long, org string, repo string, text string", rows_with_ids
    )
    findings = scan_secrets(docs, "org", "repo").select(inline("findings"))
    assert set(collect_rows(findings, "kind", "owners", "repositories", "verdict")) == {
        ("assign", 3, 3, "example"),
        ("opaque", 1, 40, "live"),
        ("assign", 2, 10, "example"),
        ("assign", 1, 1, "placeholder"),
        ("url", 1, 1, "live"),
        ("private_key", 1, 1, "live"),
        ("vendor", 1, 1, "live"),
    }


def test_unterminated_private_key_avoids_catastrophic_backtracking(spark):
    # A regex that backtracked through every split of this whitespace would take hours.
    docs = documents(spark, ["PRIVATE KEY-----" + " " * 1_000_000])
    assert collect_rows(scan_secrets(docs, "doc_id", "doc_id"), "findings") == [([],)]


def test_handles_edge_case_rows(spark, nothing):
    rows = [
        (doc_id, text and f"{text} token=Zx81Qp4m") for doc_id, text in edge_case_rows()
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "owner", lit(None).cast("string")
    )
    scanned = scan_secrets(docs, "owner", "doc_id")
    actual = collect_rows(scanned, "doc_id", "findings.end", "findings.owners")
    expected = [
        (doc_id, [len(text)], [1]) if text else (doc_id, [], [])
        for doc_id, text in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert scan_secrets(nothing, "doc_id", "doc_id").count() == 0

"""Tests for line, paragraph and passage deduplication."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from cabtally.llm import repeats
from cabtally.llm.repeats import PASSAGE_STRIDE, remove_repeats
from tests.builders import collect_rows
from tests.comparing import assert_same_rows
from tests.llm.texts import documents, edge_case_rows, generate_text

FOOTER = "Subscribe to our newsletter for all the latest made-up news."


def texts_after_dedup(docs, **options) -> list[str]:
    return [
        text
        for (text,) in collect_rows(
            remove_repeats(docs, **options).orderBy("doc_id"), "text"
        )
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_line_dedup_matches_sequential_reference(spark, partitions):
    rng = random.Random(4)
    line_pool = [generate_text(i, rng.randint(2, 14)) for i in range(150)] + [
        FOOTER
    ] * 50
    formatters = [str, str.upper, lambda line: f" - {line.replace(' ', ',  ')}!"]
    texts = [
        "".join(
            f"{rng.choice(formatters)(line)}\n" for line in rng.sample(line_pool, 6)
        )
        for _ in range(80)
    ]

    seen, expected = set(), []
    for text in texts:
        expected.append("")
        for line in text.splitlines(keepends=True):
            words = tuple(re.findall(r"\w+", line.lower()))
            expected[-1] += line * (words not in seen)
            seen.add(words)
    assert (
        texts_after_dedup(
            documents(spark, texts).repartition(partitions), passages=False
        )
        == expected
    )


@pytest.mark.parametrize("unit, gap", [("line", "\n"), ("paragraph", "\n\n")])
def test_keeps_only_first_occurrence_of_short_footer(spark, unit, gap):
    footers = [
        generate_text(f"footer {num_words}", num_words) for num_words in range(1, 8)
    ]
    bodies = [f"{generate_text(n, 40, 'south')}{gap}" for n in range(210)]
    texts = [f"{body}{footers[n % 7]}." for n, body in enumerate(bodies)]
    assert (
        texts_after_dedup(documents(spark, texts).repartition(5), unit=unit)
        == texts[:7] + bodies[7:]
    )


def test_single_duplicate_with_short_lines_becomes_empty(spark):
    text = "Opening hours\nMonday to Friday\n9 to 5."
    other = "Opening hours vary\nMonday"
    assert texts_after_dedup(documents(spark, [text, other, text])) == [text, other, ""]


def test_removes_inline_passage_and_reports_original_offsets(spark):
    passage = generate_text("shared", 51, "south")
    texts = [
        f"😀 {generate_text(n, 10 + n)} {passage} {generate_text(-n, 30, 'east')}"
        for n in range(25)
    ]
    first_row, *later_rows = (
        remove_repeats(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert (first_row.text, first_row.removed_spans) == (texts[0], [])
    for text, row in zip(texts[1:], later_rows):
        ((start, end),) = row.removed_spans
        assert (row.text, row.removed_chars) == (text[:start] + text[end:], end - start)
        assert text[start:end].strip() in passage
        assert len(text[start:end].split()) > 51 - 2 * PASSAGE_STRIDE


def test_paragraph_dedup_ignores_wrapping_and_prioritizes_rank_over_id(spark):
    wrapped = FOOTER.replace(" for ", "\nfor ").replace(" our ", "\nour ")
    docs = documents(spark, [f"{wrapped}\n\nOwn words.", f"Other words.\n \n{FOOTER}"])
    deduplicated = texts_after_dedup(docs, unit="paragraph", rank=-col("doc_id"))
    assert deduplicated == ["Own words.", f"Other words.\n \n{FOOTER}"]


def test_handles_edge_case_rows(spark, odd, nothing):
    assert_same_rows(
        collect_rows(remove_repeats(odd), "doc_id", "text"), edge_case_rows()
    )
    footers = documents(spark, [(None, FOOTER), (3, f"{FOOTER}\n" * 20_000)])
    assert texts_after_dedup(footers, passages=False) == ["", f"{FOOTER}\n"]
    assert remove_repeats(nothing).count() == 0


def test_dedup_within_document_keeps_first_occurrence_intact(spark):
    texts = [
        f"{generate_text(num_words, num_words)}\n" * 30 for num_words in range(8, 40)
    ]
    assert texts_after_dedup(documents(spark, texts)) == [
        text[: len(text) // 30] for text in texts
    ]


@pytest.mark.parametrize("remembered", [4, 1 << 18])
def test_line_shared_by_all_documents_yields_one_candidate_per_task(
    monkeypatch, remembered
):
    monkeypatch.setattr(repeats, "_REMEMBERED_DIGESTS", remembered)
    texts = [FOOTER] + [
        f"{FOOTER}\n{generate_text(n, 9)}\n{generate_text(-n, 9)}" for n in range(1, 60)
    ]
    batches = (
        pa.record_batch({"doc_id": [n], "text_hash": [0], "rank": [0], "text": [text]})
        for n, text in enumerate(texts)
    )
    units = pa.Table.from_batches(
        repeats._extract_dedup_units("\n", False, batches)
    ).to_pylist()
    outranked_units = [
        (unit["doc_id"], unit["start"]) for unit in units if unit["outranked"]
    ]
    assert outranked_units == [(n, 0) for n in range(1, 60)]


def test_identical_rows_do_not_outrank_each_other_across_batches(spark, configured):
    docs = documents(spark, [(1, FOOTER)] * 3 + [(2, FOOTER)]).coalesce(1)
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert texts_after_dedup(docs) == [FOOTER] * 3 + [""]

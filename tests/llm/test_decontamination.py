"""Tests for benchmark contamination detection. All questions are synthetic."""

from cabtally.llm.decontamination import decontaminate, flag_contaminated
from cabtally.llm.queries import contaminated_documents
from tests.builders import collect_rows
from tests.comparing import assert_same_rows
from tests.llm.texts import (
    documents,
    edge_case_rows,
    generate_text,
    read_column_mapping,
    table,
)


def make_question(values: str) -> str:
    template = "{} gives {} {} {} of flour. {} keeps {} {} and {} sells {} {}."
    return f"{template} What is left for {{}} and {{}}?".format(*values.split())


BENCHMARK_ITEM = make_question("Alice Bob 12 kg Bob 3 kg Alice 3 kg Alice Bob")


def make_benchmark(spark, *texts):
    return table(spark, "item_id long, text string", enumerate(texts))


def test_flags_consistent_substitutions_but_not_arbitrary_ones(spark):
    cases = {
        BENCHMARK_ITEM: (True, False),
        BENCHMARK_ITEM.upper().replace(" ", "!! "): (True, False),
        BENCHMARK_ITEM.lower(): (True, False),
        make_question("Priya Wei 7.5 lbs Wei two lbs Priya two lbs Priya Wei"): (
            True,
            True,
        ),
        make_question("Priya Wei 7 lbs Omar 1 cups Ines 2 miles Noor Tao"): (
            False,
            None,
        ),
        make_question("one Wei Omar lbs 4 Tao Ines 9 Noor 1 2 cups"): (False, None),
        " ".join(BENCHMARK_ITEM.split()[:10]): (False, None),
    }
    docs = documents(
        spark,
        [f"{generate_text(1, 30)} {text} {generate_text(2, 30)}" for text in cases],
    )
    result = flag_contaminated(docs, make_benchmark(spark, BENCHMARK_ITEM)).orderBy(
        "doc_id"
    )
    assert collect_rows(result, "contaminated", "reparameterised") == list(
        cases.values()
    )


def test_matches_values_replaced_by_longer_or_shorter_phrases(spark):
    template = (
        "{0} gave the baker {1} coins, so {0} has only {2} coins left for bread today."
    )
    short_text = template.format("Alice", 12, 3)
    long_text = template.format("Mary Jane", "twenty-five", "3/4")
    inconsistent_text = long_text.replace("so Mary Jane", "so Ana Lucia").replace(
        "3/4", "twenty-five"
    )
    # A capitalized word directly before a copied item would merge with the item's leading name.
    docs = documents(
        spark,
        [short_text, long_text, f"Question {short_text}", f"Question {long_text}"],
    )
    for item, expected_flags in (
        (short_text, [False, True, False, True]),
        (long_text, [True, False, True, False]),
    ):
        result = flag_contaminated(docs, make_benchmark(spark, item)).orderBy("doc_id")
        assert collect_rows(result, "coverage", "reparameterised") == [
            (1.0, flag) for flag in expected_flags
        ]
    strict_result = flag_contaminated(
        documents(spark, [inconsistent_text]),
        make_benchmark(spark, short_text),
        min_consistency=1.0,
    )
    assert collect_rows(strict_result, "contaminated") == [(False,)]


def test_reports_match_offsets_despite_inserted_word(
    spark, like_a_cluster, nothing_is_small
):
    words = generate_text("item", 40).split()
    edited = " ".join([*words[:20], "inserted", *words[20:]])
    docs = documents(spark, [f"😀 {edited}. The end"])
    result = flag_contaminated(
        docs, make_benchmark(spark, generate_text("other", 30), " ".join(words))
    )
    assert collect_rows(result, "item_id", "coverage", "start", "end") == [
        (1, 1.0, 2, 2 + len(edited))
    ]


def test_short_items_require_full_match_and_numeric_items_exact_match(spark):
    items = make_benchmark(
        spark, "How tall is the old lighthouse?", "Is it so?", "1 2 3 4 5 6 7 8 9"
    )
    cases = {
        "Say, how tall is the old lighthouse now": True,
        "How tall is the old mill? Is it so?": False,
        "9 8 7 6 5 4 3 2 1 0": False,
        "0 1 2 3 4 5 6 7 8 9": True,
    }
    result = flag_contaminated(documents(spark, cases), items).orderBy("doc_id")
    assert [flag for (flag,) in collect_rows(result, "contaminated")] == list(
        cases.values()
    )


def test_handles_edge_case_rows_and_items(spark, odd, nothing):
    suffix = " ".join(edge_case_rows()[-1][1].split()[-20:])
    leaked_texts = [generate_text("other", 40), generate_text("nameless", 40), suffix]
    items = make_benchmark(spark, None, "", *leaked_texts, *leaked_texts)
    clean_docs = decontaminate(odd, items)
    expected = [
        row
        for row in edge_case_rows()
        if not any(text in (row[1] or "") for text in leaked_texts)
    ]

    assert (
        clean_docs.columns == odd.columns and len(expected) == len(edge_case_rows()) - 3
    )
    assert_same_rows(collect_rows(clean_docs, "doc_id", "text"), expected)
    assert collect_rows(flag_contaminated(odd, make_benchmark(spark)), "n_items") == [
        (0,)
    ] * len(edge_case_rows())
    assert flag_contaminated(nothing, items).count() == 0


def test_matches_substring_search_on_sample_corpus(spark, sample_dir):
    items = list(
        map(
            str.casefold,
            read_column_mapping(sample_dir, "benchmark", "item_id", "text").values(),
        )
    )
    texts = read_column_mapping(sample_dir, "documents", "doc_id", "text")
    expected = {
        doc_id: any(map(text.casefold().__contains__, items))
        for doc_id, text in texts.items()
    }
    actual = dict(
        collect_rows(
            contaminated_documents(spark, sample_dir), "doc_id", "contaminated"
        )
    )
    assert actual == expected and any(expected.values())

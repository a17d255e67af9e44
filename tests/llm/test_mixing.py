"""Tests for raking (iterative proportional fitting) to target mixture weights."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, nullif

from cabtally.llm.mixing import (
    MarginalTarget,
    MixtureConfig,
    calibrate_mixture,
    flag_sampled,
    keyword_topic,
    sample_mixture,
    word_count,
)
from cabtally.llm.queries import mixture_draw
from tests.builders import collect_rows
from tests.comparing import assert_same_rows
from tests.llm.texts import documents, edge_case_rows, table


@pytest.fixture(scope="module")
def corpus(spark):
    """A corpus with correlated attributes and over half of its rows in one source."""
    return spark.range(30_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "int(least(id % 5, 2)) AS source",
        "int(id % 7 < 2 + id % 5) AS lang",
        "int(id % 11 < 3 + id % 7) AS topic",
        "id % 13 + 1 AS length",
    )


def shares(df, dimension: str, weight_expr: str) -> list[float]:
    sums = np.array(
        sorted(
            collect_rows(df.groupBy(f"cell.{dimension}").agg(F.sum(expr(weight_expr))))
        )
    )[:, 1]
    return (sums / sums.sum()).tolist()


def test_meets_all_marginals_and_matches_reference_raking_probabilities(corpus):
    weights = {"source": [0.3, 0.3, 0.4], "lang": [0.5, 0.5], "topic": [0.35, 0.65]}
    marginals = {
        name: MarginalTarget(col(name), dict(enumerate(target_shares)))
        for name, target_shares in weights.items()
    }
    flagged_docs = flag_sampled(
        corpus, MixtureConfig(marginals, col("length"), keep=0.2)
    )

    available_tokens = np.zeros((3, 2, 2))
    for *cell, tokens in collect_rows(corpus.groupBy(*weights).sum("length")):
        available_tokens[tuple(cell)] = tokens
    fitted_tokens = available_tokens.copy()
    for axis, target_shares in list(enumerate(weights.values())) * 200:
        axis_view = np.moveaxis(fitted_tokens, axis, -1)
        axis_view *= (
            0.2
            * available_tokens.sum()
            * np.array(target_shares)
            / axis_view.sum(axis=(0, 1))
        )
    for *cell, probability in collect_rows(
        flagged_docs.select("cell.*", "probability").distinct()
    ):
        assert probability == pytest.approx(
            fitted_tokens[tuple(cell)] / available_tokens[tuple(cell)], rel=5e-3
        )
    for name, target_shares in weights.items():
        assert shares(flagged_docs.filter("selected"), name, "tokens") == pytest.approx(
            target_shares, abs=0.02
        )


def test_fully_samples_scarce_source_and_excludes_unlisted_source(corpus):
    marginals = {"source": MarginalTarget(col("source"), {0: 9, 2: 1})}
    cells = calibrate_mixture(corpus, MixtureConfig(marginals, lit(1), keep=0.5))
    assert dict(collect_rows(cells, "cell.source", "probability")) == pytest.approx(
        {0: 1, 1: 0, 2: 0.5}
    )


def test_redistributes_shortfall_from_exhausted_sources(spark):
    docs = spark.range(12).selectExpr(
        "id AS doc_id", "'' AS text", "pow(2, id) AS length"
    )
    uniform_mixture = MixtureConfig(
        {"source": MarginalTarget(col("doc_id"), exponent=0)}, col("length"), keep=0.4
    )
    # Nine sources are exhausted (511 tokens). The other three split the rest of 40% of 4,095.
    expected = [2**i for i in range(9)] + [(1638 - 511) / 3] * 3
    targets = [
        target
        for (target,) in collect_rows(
            calibrate_mixture(docs, uniform_mixture), "target.source"
        )
    ]
    assert sorted(targets) == pytest.approx(expected)


def test_first_marginal_takes_precedence_on_conflict(corpus):
    marginals = {
        "a": MarginalTarget(col("lang"), {0: 1, 1: 3}),
        "b": MarginalTarget(col("lang"), exponent=0),
    }
    cells = calibrate_mixture(corpus, MixtureConfig(marginals, lit(1), keep=0.1))
    assert shares(cells, "a", "tokens * probability") == pytest.approx([0.25, 0.75])


def test_distributed_path_for_many_cells_produces_same_sample(corpus, monkeypatch):
    marginals = {"source": MarginalTarget(nullif("source", lit(1)), exponent=0.5)}
    mixture = MixtureConfig(marginals, col("length"), keep=0.3)
    expected = collect_rows(sample_mixture(corpus, mixture), "doc_id")
    monkeypatch.setattr("cabtally.llm.mixing._CELLS_PER_TASK", 1)
    monkeypatch.setattr("cabtally.llm.mixing.BROADCAST_MAX_ROWS", 0)
    assert sorted(
        collect_rows(sample_mixture(corpus.repartition(3), mixture), "doc_id")
    ) == sorted(expected)


def test_handles_edge_case_rows(odd, nothing):
    marginals = {
        "id": MarginalTarget(col("doc_id"), exponent=0.5),
        "cell": MarginalTarget(col("cell")),
    }
    keep_all_mixture = MixtureConfig(marginals, word_count("text"), keep=1)
    sampled_docs = sample_mixture(odd, keep_all_mixture)
    assert sampled_docs.columns == odd.columns
    assert_same_rows(collect_rows(sampled_docs, "doc_id", "text"), edge_case_rows())
    assert (
        flag_sampled(nothing.withColumn("cell", lit(1)), keep_all_mixture).count() == 0
    )


def test_first_whole_word_match_determines_topic(spark):
    topic = keyword_topic("text", {"law": ["court"], "sport": ["ball", "goal"]})
    docs = documents(spark, ["A GOAL in court", "football courtesy", None])
    assert collect_rows(docs.select(topic)) == [("sport",), ("general",), ("general",)]


def test_matches_keywords_literally(spark):
    topic = keyword_topic("text", {"code": ["C++", "node.js"]})
    docs = documents(spark, ["in c++ too", "Node.js", "vitamin c and nodexjs"])
    assert collect_rows(docs.select(topic)) == [("code",), ("code",), ("general",)]


def test_samples_corpus_without_python_udfs_or_shuffling_text(
    spark, sample_dir, capsys
):
    flagged_docs = mixture_draw(spark, sample_dir)
    flagged_docs.explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange hash"))
    expected_fraction = F.sum(col("tokens") * col("probability")) / F.sum("tokens")
    assert collect_rows(flagged_docs.agg(count("*"), expected_fraction)) == [
        (1000, pytest.approx(0.7, rel=1e-3))
    ]


def test_distributed_raking_matches_single_task_without_window_functions(
    spark, monkeypatch
):
    rows = [
        (n, "", f"host{n % 23}", [None, "a", "a", "b"][n % 4], 1 + n * n)
        for n in range(70)
    ]
    docs = table(
        spark, "doc_id long, text string, source string, lang string, size long", rows
    )
    marginals = {
        name: MarginalTarget(col(name), exponent=0.7) for name in ("source", "lang")
    }
    mixture = MixtureConfig(marginals, col("size"), keep=0.5, max_sweeps=5)

    def compute_fitted_values() -> list[float]:
        cells = calibrate_mixture(docs, mixture).orderBy("cell").collect()
        return [value for cell in cells for value in (cell.probability, *cell.achieved)]

    single_task_values = compute_fitted_values()
    monkeypatch.setattr("cabtally.llm.mixing._CELLS_PER_TASK", 10)
    monkeypatch.delattr("cabtally.llm.mixing.Window")
    assert compute_fitted_values() == pytest.approx(single_task_values, rel=1e-9)

"""A five-stage pipeline that converts raw documents into token shards for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last only filter ``docs``, preserving its columns and values.

Null and empty texts are neither toxic nor contaminated; they are near duplicates of each other, so
only one is kept. Identical rows are also deduplicated. Mixing treats a null source or language as
a separate category. Empty input tables produce an empty result.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from cabtally.llm.corpus import read_corpus_table
from cabtally.llm.decontamination import decontaminate
from cabtally.llm.mixing import sample_mixture
from cabtally.llm.queries import store_tokens, fit_toxicity_scorer, training_mixture
from cabtally.llm.simhash import drop_near_duplicates
from cabtally.llm.toxicity import drop_toxic
from cabtally.session import build_session
from cabtally.workspace import materialize, materialized

TOKENS_DIR_SETTING = "spark.cabtally.tokens.dir"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learn insult terms from labelled documents and drop documents the grammar scores as toxic."""
    return drop_toxic(docs, fit_toxicity_scorer(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target source, language and topic weights."""
    return sample_mixture(docs, training_mixture())


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token shards and return each document's shard location and checksum.

    Shards go to ``spark.cabtally.tokens.dir`` or, if unset, to a new directory in shared storage.
    """
    return store_tokens(spark, docs, spark.conf.get(TOKENS_DIR_SETTING, None))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet in shared storage.

    An intermediate table is dropped as soon as the next one is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with ExitStack() as stack:
        for name, stage in filter_stages:
            with stack.pop_all():
                docs = stack.enter_context(
                    materialized(stage(spark, docs, sf_dir), name)
                )
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token shards."
    )
    parser.add_argument(
        "data", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("tokens", help="a new folder for the shards")
    args = parser.parse_args()
    spark = build_session("corpus pipeline", {TOKENS_DIR_SETTING: args.tokens})
    run(spark, args.data).selectExpr(
        "count(*) AS documents", "sum(n_tokens) AS tokens"
    ).show()


if __name__ == "__main__":
    main()

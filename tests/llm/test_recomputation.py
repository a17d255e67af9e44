"""Results must be deterministic under executor data loss and repartitioning."""

import pytest
from pyspark.sql.functions import xxhash64

from cabtally.llm.repeats import remove_repeats
from cabtally.llm.simhash import near_duplicate_groups
from tests.faults import lose_executor_data
from tests.llm.texts import documents, generate_text


@pytest.fixture
def copies(spark):
    """Return groups of duplicate documents that all share the same footer line."""
    return documents(
        spark,
        [
            f"{generate_text(n % 9, 80)}\n{generate_text('footer', 12)}"
            for n in range(60)
        ],
    )


@pytest.mark.parametrize("operator", [remove_repeats, near_duplicate_groups])
def test_recomputed_stages_return_same_rows(spark, copies, like_a_cluster, operator):
    result = operator(copies.repartition(5, "doc_id"))
    before = sorted(result.collect())
    lose_executor_data(spark)
    assert len(before) == 60 and sorted(result.collect()) == before


def test_remove_repeats_is_independent_of_row_order_and_batch_size(copies, configured):
    expected = sorted(remove_repeats(copies.coalesce(1)).collect())
    shuffled_df = copies.repartition(3, "doc_id").sortWithinPartitions(
        xxhash64("doc_id")
    )
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert sorted(remove_repeats(shuffled_df).collect()) == expected

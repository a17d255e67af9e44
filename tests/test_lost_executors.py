"""Tests that jobs can complete after data held only on executors is lost."""

import pytest
from cabtally.plans.catalog import named_queries
from tests.comparing import assert_same_rows
from tests.faults import lose_executor_data


# These queries salt by partition, sample range boundaries, iterate, or use one input twice.
@pytest.mark.parametrize(
    "name",
    [
        "rejected_trips",
        "resubmitted_trip_groups",
        "run_lineage",
        "stratified_trip_sample",
    ],
)
def test_recomputed_stages_return_same_rows(spark, awkward_dir, like_a_cluster, name):
    result = named_queries()[name](spark, awkward_dir)
    expected = result.collect()
    lose_executor_data(spark)
    assert expected
    assert_same_rows(result.collect(), expected)

import pytest

from tests.llm.texts import documents, edge_case_rows, with_conflicting_columns


@pytest.fixture
def odd(spark):
    """A DataFrame of ``edge_case_rows``, plus extra columns with conflicting names."""
    return with_conflicting_columns(documents(spark, edge_case_rows()))


@pytest.fixture
def nothing(spark):
    """An empty documents DataFrame."""
    return documents(spark, [])

"""Sort keys for selecting one row per group with ``min(struct(...))``.

This aggregate uses map-side partial aggregation, so skewed keys add no extra cost. Structs compare
field by field, ascending with nulls first; these helpers provide the other sort orders.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, unix_micros


def nulls_last_sort_keys(*col_names: str) -> list[Column]:
    """Return struct fields that sort by the given columns in order, with nulls last."""
    return [
        field
        for name in col_names
        for field in (isnull(name).alias(f"no_{name}"), col(name))
    ]


def latest_first_sort_keys(col_name: str) -> list[Column]:
    """Return struct fields that sort by a timestamp column in descending order."""
    return [(-unix_micros(col_name)).alias(f"minus_{col_name}"), col(col_name)]

"""Lexicographic minimum over several integer fields, using hash aggregation.

``min(struct(...))`` forces a sort aggregate both before and after the shuffle, whereas a numeric
``min`` can use a hash aggregate. The fields are therefore packed into one mixed-radix number: a
long if all are within their ``usual`` ranges, otherwise a decimal, which is slower but still exact.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr, least


class PackedField(NamedTuple):
    """A non-null integer SQL expression with its typical and full value ranges.

    Combined across all fields, ``usual`` ranges must fit in 62 bits and ``possible`` ranges in 126.
    """

    sql: str
    usual: range
    possible: range


def min_packed_fields(fields: Mapping[str, PackedField], among: str = "true") -> Column:
    """Aggregate the lexicographic minimum of ``fields`` into a struct.

    Only rows matching the SQL predicate ``among`` are considered. Returns null if none match.
    """
    fits_long = " AND ".join(
        _in_range_sql(field.sql, field.usual) for field in fields.values()
    )
    long_fields = {name: (field.sql, field.usual) for name, field in fields.items()}
    decimal_fields = {
        name: (field.sql, field.possible) for name, field in fields.items()
    }
    return least(
        _least(long_fields, f"({among}) AND {fits_long}", "bigint"),
        _least(decimal_fields, f"({among}) AND NOT ({fits_long})", "decimal(38, 0)"),
    )


def _in_range_sql(sql: str, values: range) -> str:
    in_bounds = f"{sql} >= {values.start} AND {sql} < {values.stop}"
    step_aligned = f"({sql} - {values.start}L) % {values.step} = 0"
    return in_bounds if values.step == 1 else f"{in_bounds} AND {step_aligned}"


def _least(
    fields: Mapping[str, tuple[str, range]], predicate: str, dtype: str
) -> Column:
    radices = [len(values) for _, values in fields.values()]
    weights = [math.prod(radices[i + 1 :]) for i in range(len(radices))]
    packed = " + ".join(
        f"CAST(({sql} - {values.start}L) div {values.step} AS {dtype}) * {weight}"
        for (sql, values), weight in zip(fields.values(), weights)
    )
    min_sql = f"min(CASE WHEN {predicate} THEN {packed} END)"
    unpacked = ", ".join(
        f"{min_sql} % {weight * len(values)} div {weight} * {values.step} + {values.start} AS {name}"
        for (name, (_, values)), weight in zip(fields.items(), weights)
    )
    return expr(f"CASE WHEN {min_sql} IS NOT NULL THEN struct({unpacked}) END")

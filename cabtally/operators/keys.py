"""Key-based deduplication and join helpers that handle data skew."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    getbit,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from cabtally.workspace import materialize

BROADCAST_MAX_ROWS = 200_000
BROADCAST_MAX_BYTES = 32 << 20

_HOT_KEYS = 256
_HOT_KEY_SAMPLE = 0.002
_SALTS_PER_PARTITION = 4
_REPEAT_CHUNK = 1 << 16
_SALT_BITS = 64


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row per key according to ``order_by``. Null is treated as a regular key.

    Spark also applies the limit before the shuffle, so each task sends at most one row per key.
    """
    ranked = df.withColumn("_place", _row_number_per_key(keys, order_by))
    return ranked.filter(col("_place") == 1).drop("_place")


def window_partition_id(keys: Sequence[str], num_partitions: int) -> Column:
    """Return the shuffle partition id that ``keep_first_per_key`` assigns to a key."""
    return pmod(F.hash(*_window_partition_keys(keys)), num_partitions)


def aggregate_partition_id(keys: Sequence[str], num_partitions: int) -> Column:
    """Return the shuffle partition id that an aggregation by ``keys`` assigns to a key."""
    return pmod(F.hash(*keys), num_partitions)


def drop_first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    among: Column | None = None,
) -> DataFrame:
    """Return all rows except those ``keep_first_per_key`` keeps from the rows matching ``among``.

    Every row must be shuffled, so hot keys are salted and ranked in two stages: first within each
    salt bucket, then across the top rows of the buckets.
    """
    num_salts = _salt_count_per_key(df, keys)
    is_ineligible = lit(False) if among is None else ~among.eqNullSafe(True)
    is_rejected_in_bucket = col("_lost_heat")
    return (
        df.withColumn("_heat", when(num_salts > 1, _salt(df, num_salts)))
        .withColumn(
            "_lost_heat",
            is_ineligible
            | (_row_number_per_key([*keys, "_heat"], [is_ineligible, *order_by]) > 1),
        )
        .filter(is_rejected_in_bucket | isnotnull("_heat"))
        .withColumn("_heat", when(is_rejected_in_bucket, col("_heat")))
        .withColumn("_in_final", _row_number_per_key([*keys, "_heat"], order_by))
        .filter(is_rejected_in_bucket | (col("_in_final") > 1))
        .select(*df.columns)
    )


def filter_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Drop rows whose key is definitely unique, as a prefilter for more expensive operations.

    Keys are counted by hash. The semi join back to ``df`` is salted by the ``spread_by`` column,
    and a bitmask records which salts each key uses, so rare keys are not replicated.
    """
    # Unlike modulo, a bitwise AND is non-nullable. For a nullable join key, Spark would add a null
    # filter to one of the two uses of ``df``, which would prevent shuffle reuse.
    salt = F.hash(spread_by).bitwiseAND(_SALT_BITS - 1)
    salted = df.withColumns({"_hash": xxhash64(*keys), "_salt": salt})
    duplicate_hashes = (
        salted.groupBy("_hash")
        .agg(
            F.count("*").alias("_rows"),
            expr("bit_or(shiftleft(1L, _salt))").alias("_salts"),
        )
        .filter(col("_rows") > 1)
        .withColumn("_salt", explode(sequence(lit(0), lit(_SALT_BITS - 1))))
        .filter(getbit("_salts", col("_salt")) == 1)
    )
    return salted.join(duplicate_hashes, ["_hash", "_salt"], "left_semi").drop(
        "_hash", "_salt"
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times (must be positive), in chunks spread across tasks."""
    count = col(count_col)
    chunk_offsets = sequence(lit(0), count - 1, lit(_REPEAT_CHUNK))
    chunks = df.withColumn("_done", explode(chunk_offsets))
    copy_indices = sequence(lit(1), least(count - col("_done"), lit(_REPEAT_CHUNK)))
    repartitioned = chunks.repartition(*chunks.columns)
    return repartitioned.withColumn("_copy", explode(copy_indices)).drop(
        count_col, "_done", "_copy"
    )


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    by_hash: bool = False,
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    With ``by_hash``, a sort-merge join sorts on a hash of the keys first, which is faster for
    strings with a common prefix. The join keys must then have the same types on both sides.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    if by_hash:
        conditions.insert(0, F.hash(*keys) == F.hash(*right_keys.values()))
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_salted(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run an inner, left or semi ``join_null_safe``, salting keys that are hot in ``left``.

    Rows with a hot key are spread over several tasks, and the matching ``right`` row is replicated
    for each salt value.
    """
    num_salts = _salt_count_per_key(left, keys)
    salted_left = left.withColumn("_salt", _salt(left, num_salts))
    replicated_right = right.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return join_null_safe(salted_left, replicated_right, [*keys, "_salt"], how).drop(
        "_salt"
    )


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it exceeds the broadcast limits."""
    head = df.limit(BROADCAST_MAX_ROWS + 1).toArrow()
    is_small = (
        head.num_rows <= BROADCAST_MAX_ROWS and head.nbytes <= BROADCAST_MAX_BYTES
    )
    return head if is_small else None


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Broadcast the smaller side of a join if it is within the limits, otherwise materialize it.

    Deciding up front avoids a shuffle of the large side that adaptive query execution would start
    before it knows the size. Above the limits, both sides are shuffled and Spark splits skewed
    join partitions.
    """
    table = collect_if_small(df)
    if table is None:
        return materialize(df, "lookup")
    return broadcast(df.sparkSession.createDataFrame(table, df.schema))


def _row_number_per_key(keys: Sequence[str], order_by: Sequence[Column]) -> Column:
    return row_number().over(
        Window.partitionBy(*_window_partition_keys(keys)).orderBy(*order_by)
    )


def _window_partition_keys(keys: Sequence[str]) -> list[Column | str]:
    # Spark sorts on an 8-byte prefix of the first key. Ids with a common prefix defeat that
    # optimization; a leading hash restores it.
    return [F.hash(*keys), *keys]


def _salt_count_per_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of salt buckets per key: 1 by default, more for sampled hot keys.

    Sampling affects only how work is distributed, never the result. Across all hot keys, there are
    a few buckets per shuffle partition.
    """
    key_hash = xxhash64(*keys)
    sample = df.select(key_hash.alias("hash")).sample(_HOT_KEY_SAMPLE, seed=1)
    duplicate_hashes = sample.groupBy("hash").count().filter(col("count") > 1)
    hot_key_counts = dict(duplicate_hashes.orderBy(desc("count")).take(_HOT_KEYS))
    if not hot_key_counts:
        return lit(1)
    total_salts = _SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    total_hot_rows = sum(hot_key_counts.values())
    salt_counts = [
        math.ceil(total_salts * count / total_hot_rows)
        for count in hot_key_counts.values()
    ]
    salt_counts_by_hash = map_from_arrays(lit(list(hot_key_counts)), lit(salt_counts))
    return when(
        key_hash.isin(list(hot_key_counts)), salt_counts_by_hash[key_hash]
    ).otherwise(1)


def _salt(df: DataFrame, num_salts: Column) -> Column:
    """Return a salt in ``[0, num_salts)`` that is stable across task retries.

    The hash includes the partition id to spread exact duplicates from different partitions.
    """
    row_hash = F.hash(spark_partition_id(), *df.columns)
    return when(num_salts > 1, pmod(row_hash, num_salts)).otherwise(0)

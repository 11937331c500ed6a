"""Skew-safe joins of posts to lookup tables.

Authors, domains and titles grow with the data, so their lookups cannot be assumed to be small enough to
broadcast, and in a plain shuffle join a hot key such as ``[deleted]`` would send all its posts to one task.
"""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecast.frames import (
    fits_broadcast,
    fits_broadcast_in_memory,
    fits_broadcast_with_sources,
    unique_column_name,
)
from scorecast.functions.lookups import InlineMap
from scorecast.operators.sketches import frequent_values

# Hot key threshold and target salt bucket size, as fractions of an average shuffle partition.
# Buckets hash to arbitrary partitions, so it takes many small ones to balance the load.
HOT_KEY_SIZE_RATIO = 1 / 4
SALT_BUCKET_SIZE_RATIO = 1 / 16
# Limits how many keys are collected and inlined. Less frequent keys are left to adaptive query execution.
MAX_HOT_KEYS = 10_000


class HotKeys:
    """Lazily detects the hot values of several join keys, sketching them all in one pass on first use."""

    def __init__(self, df: DataFrame, keys: Sequence[str | tuple[str, ...]]):
        self.rows = df
        self._names = {
            (key,) if isinstance(key, str) else key: f"key_{index}"
            for index, key in enumerate(keys)
        }

    def pieces(self, *key: str) -> dict[int, int]:
        """Map the hash of each hot value of a join key to its number of salt buckets. No keys are shuffled."""
        return {
            key_hash: num_buckets
            for name, key_hash, num_buckets in self._sketch
            if name == self._names[key]
        }

    @cached_property
    def _sketch(self) -> list[tuple[str, int, int]]:
        partitions = int(
            self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        min_share = max(HOT_KEY_SIZE_RATIO / partitions, 1 / MAX_HOT_KEYS)
        hashes = self.rows.select(
            *[F.xxhash64(*key).alias(name) for key, name in self._names.items()]
        )
        return [
            (
                row.column_name,
                row.value,
                math.ceil(
                    row.estimate / row.row_count * partitions / SALT_BUCKET_SIZE_RATIO
                ),
            )
            for row in frequent_values(
                hashes, hashes.columns, min_share, max_error=min_share / 2
            ).collect()
        ]


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    keys_from: DataFrame | HotKeys | None = None,
    packed: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup``, which must be unique on the join keys.

    A lookup within the session's broadcast threshold is broadcast. A larger one is prefiltered to the keys in
    use if ``df`` is small. If both sides are large, hot keys are salted: their rows are spread over several
    tasks, each of which gets a copy of the matching lookup row.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. ``match_nulls`` enables null-safe equality.
    ``keys_from`` is a DataFrame with the same keys as ``df`` that is cheaper to scan for hot keys, or the
    :class:`HotKeys` of such a DataFrame, which several joins can share.
    ``packed`` marks the lookup as a compressed text table, whose file size is a poor estimate of its in-memory
    size. Its size is then measured, and neither side is broadcast based on an estimate.
    """
    key_source = df if keys_from is None else keys_from
    hot_keys = (
        key_source
        if isinstance(key_source, HotKeys)
        else HotKeys(key_source, [tuple(keys)])
    )
    probe_keys = hot_keys.rows.select(*keys)
    too_large = packed and not fits_broadcast_in_memory(lookup)
    if packed:
        salt_buckets = hot_keys.pieces(*keys) if too_large else {}
    elif fits_broadcast(lookup):
        salt_buckets = {}
    elif fits_broadcast_with_sources(probe_keys):
        salt_buckets = {}
        lookup = prefilter_by_keys(lookup, probe_keys)
    else:
        salt_buckets = hot_keys.pieces(*keys)
    salt_col = unique_column_name("_salt", df, lookup)
    if salt_buckets:
        df, lookup = _salt_join_sides(df, lookup, keys, salt_buckets, salt_col)
        keys = [*keys, salt_col]
    if packed:
        lookup = lookup.hint("merge" if too_large else "broadcast")
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    equal = F.equal_null if match_nulls else lambda left, right: left == right
    condition = [equal(F.col(key), F.col(alias)) for key, alias in key_aliases.items()]
    return df.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values(), salt_col
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return a superset of the rows of ``df`` that match ``keys_df``, which holds a subset of its columns.

    An outer join of a small DataFrame, such as a micro-batch, to a large table would shuffle the whole table.
    When only the keys are small enough to broadcast, a semi join filters the table without a shuffle.
    """
    if fits_broadcast(df) or not fits_broadcast_with_sources(keys_df):
        return df
    probe_df = keys_df.toDF(*[f"_wanted_{name}" for name in keys_df.columns])
    return df.join(
        probe_df,
        [F.equal_null(*pair) for pair in zip(keys_df.columns, probe_df.columns)],
        "left_semi",
    )


def _salt_join_sides(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_buckets: dict[int, int],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    # Use an inline expression, since even the smallest broadcast join retains a megabyte of application memory.
    bucket_map = InlineMap(
        {str(key_hash): count for key_hash, count in salt_buckets.items()}, "int"
    )
    num_buckets = F.coalesce(bucket_map.get(F.xxhash64(*keys).cast("string")), F.lit(1))
    # Salting by input partition also spreads exact duplicates. Unlike a random salt it does not
    # depend on row order, so a retried task sends every row to the same shuffle partition.
    salted_df = df.withColumn(salt_col, F.spark_partition_id() % num_buckets)
    return salted_df, lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )

"""Many-to-one joins and deduplication that handle skewed keys."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    size,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from riskloom.runtime import create_local_dataframe, materialize, parallelism

BROADCAST_LIMIT_BYTES = 64 << 20

_KEY_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_named(dfs_by_name: Mapping[str | int, DataFrame], name_col: str) -> DataFrame:
    """Union the DataFrames, adding each one's name as the first column."""
    return union_all(
        df.select(lit(name).alias(name_col), "*") for name, df in dfs_by_name.items()
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row according to `order_by`.

    Spark also applies the `row_number` limit before the shuffle, so each input partition emits
    one row per key regardless of the number of duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("place_in_key", row_number)
        .filter("place_in_key = 1")
        .drop("place_in_key")
    )


def find_hot_keys(df: DataFrame, key: str) -> dict[int, int]:
    """Map the hash of each hot key to the number of tasks to spread it across.

    A key is hot if it exceeds one task's share of the rows, so the task count bounds the result size.
    """
    n_tasks = parallelism(df.sparkSession)
    sample_df = df.select(xxhash64(key).alias("key_hash")).sample(
        _KEY_SAMPLE_FRACTION, seed=0
    )
    frequent_keys = (
        sample_df.rollup("key_hash").count().filter(col("count") >= _MIN_SAMPLED_ROWS)
    )
    counts = dict(frequent_keys.orderBy(desc("count")).limit(n_tasks + 1).collect())
    total = counts.pop(None, 0)
    return {
        key_hash: 2 * n * n_tasks // total
        for key_hash, n in counts.items()
        if n * n_tasks > total
    }


def salted_join(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Left join to a `lookup` of any size that has at most one row per key.

    Hot keys are salted across several tasks, and their lookup row is replicated for each salt.
    Adaptive query execution does not handle this skew when the lookup is an aggregation's direct output.
    """
    hot_keys = find_hot_keys(df, join_key)
    if not hot_keys:
        return df.join(lookup, join_key, "left")
    salt_counts = broadcast(
        create_local_dataframe(
            df.sparkSession, hot_keys.items(), "key_hash bigint, splits int"
        )
    )

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.join(
            salt_counts, xxhash64(join_key) == col("key_hash"), "left"
        )
        return joined_df.withColumn("salt", salt).drop("key_hash", "splits")

    n_salts = coalesce("splits", lit(1))
    # Salting by input partition ID also spreads exact duplicates and is stable across task retries.
    salted_df = add_salt(df, spark_partition_id() % n_salts)
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_lookup, [join_key, "salt"], "left").drop("salt")


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of `df` from the lengths of its values."""
    row_bytes = lit(8 + 8 * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += coalesce(octet_length(field.name), lit(0))
        elif isinstance(field.dataType, StructType):
            string_bytes = coalesce(
                octet_length(col(field.name).cast("string")), lit(0)
            )
            row_bytes += 8 * len(field.dataType) + string_bytes
        elif isinstance(field.dataType, ArrayType | MapType):
            collection_bytes = 8 * size(field.name) + octet_length(
                col(field.name).cast("string")
            )
            row_bytes += coalesce(collection_bytes, lit(0))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def broadcast_if_small(
    df: DataFrame, broadcast_limit: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Materialize `df` and hint a broadcast join if it fits the limit, otherwise a sort-merge join."""
    df = materialize(df)
    return df.hint(
        "broadcast" if estimate_size_bytes(df) <= broadcast_limit else "merge"
    )


def semi_join(
    df: DataFrame, keys_df: DataFrame, broadcast_limit: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Return rows with a match in `keys_df`, shuffling only if it exceeds the broadcast limit."""
    return df.join(
        broadcast_if_small(keys_df, broadcast_limit), keys_df.columns, "left_semi"
    )


def anti_join(
    df: DataFrame, keys_df: DataFrame, broadcast_limit: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Return rows with no match in `keys_df`, shuffling only if it exceeds the broadcast limit."""
    return df.join(
        broadcast_if_small(keys_df, broadcast_limit), keys_df.columns, "left_anti"
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Null-safe left join to a `lookup` that has one row per key and is usually small.

    The lookup is materialized first, and broadcast only if its estimated size fits the limit.
    """
    composite_key = struct(*join_keys)
    lookup = materialize(lookup)
    keyed_df = df.withColumn("lookup_key", composite_key)
    keyed_lookup = lookup.withColumn("lookup_key", composite_key).drop(*join_keys)
    if estimate_size_bytes(lookup) <= broadcast_limit:
        joined_df = keyed_df.join(broadcast(keyed_lookup), "lookup_key", "left")
    else:
        joined_df = salted_join(keyed_df, keyed_lookup, "lookup_key")
    return joined_df.drop("lookup_key")

"""Joins that choose their strategy from measured table sizes rather than planner estimates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.literals import identifier
from cohortlens.operators.shares import grand_total
from cohortlens.session import checkpoint

BROADCAST_LIMIT_SETTING = "spark.cohortlens.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 48
_FIELD_BYTES = 8
# Salted slices are hashed to tasks, so each must be much smaller than a task's share to balance the load.
_SLICES_PER_TASK = 16
_BUCKETS_PER_SLICE = 16
_BITS_PER_KEY = 64
# Number of bits in a bitmap built by Spark's bitmap_construct_agg.
_BLOCK_BITS = 32768


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed ``facts`` to a flat ``lookup`` table of any size.

    The lookup is scanned first to measure its size, so pass a stored or checkpointed table. A small
    lookup is broadcast, which avoids shuffling the facts. Otherwise the hot keys are salted.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A lookup join cannot keep unmatched lookup rows, as {how!r} asks."
        )
    if can_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(keys), how)
    return _salted_join(facts, lookup, keys, how)


def sort_merge_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Force a sort-merge join of two large tables that have only a few rows per key.

    There is no key skew, so a sort-merge join is safe. Without the hint, Spark might broadcast one
    side based on its compressed size.
    """
    return left.join(right.hint("merge"), list(keys), how)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether a stored table's measured size is within the session's broadcast limit."""
    return estimate_size_in_memory(df) <= _get_broadcast_limit(df)


def split_by_bitmap(
    facts: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``facts``, without shuffling them, into rows that may match a stored ``lookup`` and rows that cannot.

    Broadcasts a bitmap of key hashes (a single-hash Bloom filter) sized to fit the session's broadcast
    limit. This supports lookups on the order of 100 times larger than a broadcast join does.
    """
    num_blocks = max(
        min(lookup.count() * _BITS_PER_KEY, 8 * _get_broadcast_limit(lookup))
        // _BLOCK_BITS,
        1,
    )

    def get_bit_position(df: DataFrame) -> tuple[Column, Column]:
        key_hash = F.xxhash64(df[key].cast("string"))
        return F.pmod(F.shiftright(key_hash, 16), num_blocks), F.pmod(
            key_hash, _BLOCK_BITS
        )

    bit_positions = (
        lookup.select(*get_bit_position(lookup))
        .toDF("block", "bit")
        .repartition("block")
    )
    bitmap = checkpoint(
        bit_positions.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits"))
    )
    block, bit = get_bit_position(facts)
    byte = F.conv(
        F.hex(F.substring(bitmap["bits"], F.shiftright(bit, 3) + 1, 1)), 16, 10
    ).cast("int")
    is_bit_set = (block == bitmap["block"]) & (F.getbit(byte, bit % 8) == 1)
    return tuple(
        facts.join(F.broadcast(bitmap), is_bit_set, how)
        for how in ("left_semi", "left_anti")
    )


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def estimate_size_in_memory(df: DataFrame) -> int:
    """Scan ``df`` to estimate its size in bytes as a hash table. Supports scalar and numeric array columns."""
    size_exprs = [
        f"coalesce(octet_length({identifier(name)}), 0)"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ] + [
        f"{_FIELD_BYTES}L * coalesce(array_size({identifier(name)}), 0)"
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    ]
    row_bytes = " + ".join(
        [f"{_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)}L", *size_exprs]
    )
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]


def _salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Salt each hot key to split its facts into slices that fit a task, and replicate its lookup rows per salt.

    Keys are counted by hash bucket to avoid a large shuffle. Fewer than ``num_slices`` buckets can
    hold more than one slice of the facts, which bounds the size of the broadcast hot bucket list.
    """
    spark = facts.sparkSession
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    num_slices = _SLICES_PER_TASK * num_tasks
    # Cast keys to string before hashing so that equal int and bigint values share a bucket.
    bucket = F.pmod(
        F.xxhash64(*(F.col(key).cast("string") for key in keys)),
        _BUCKETS_PER_SLICE * num_slices,
    )
    bucket_sizes = checkpoint(facts.groupBy(bucket.alias("_bucket")).count())
    required_salts = F.ceil(
        F.col("count") / grand_total(bucket_sizes, "count") * num_slices
    )
    hot_buckets = F.broadcast(
        bucket_sizes.select("_bucket", required_salts.alias("_salts")).filter(
            "_salts > 1"
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.withColumn("_bucket", bucket)
            .join(hot_buckets, "_bucket", "left")
            .select(*df.columns, salt.alias("_salt"))
        )

    # The salt is deterministic across task retries; including the partition id spreads out exact duplicate rows.
    salted_facts = add_salt(
        facts, F.pmod(F.xxhash64(F.spark_partition_id(), *facts.columns), num_salts)
    )
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return sort_merge_join(salted_facts, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def label_match_status(left: str, right: str, labels: Sequence[str]) -> Column:
    """Label an outer-joined row by which of two columns are non-null: both, left only or right only."""
    both, left_only, right_only = labels
    return (
        F.when(F.col(left).isNull(), right_only)
        .when(F.col(right).isNull(), left_only)
        .otherwise(both)
    )

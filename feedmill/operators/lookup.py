"""A many-to-one join that salts hot keys to handle data skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from feedmill.session import get_setting_bytes, get_shuffle_partitions

# Fraction of rows sampled to estimate key frequencies. It affects only partitioning, never the result.
_SAMPLE_FRACTION = 0.01
# A key sampled fewer times than this has at most about a thousand rows, regardless of its relative frequency.
_MIN_SAMPLE_COUNT = 10
# Any key beyond this limit accounts for under 0.1% of the rows, and is not salted.
_MAX_HOT_KEYS = 1_000
# Salt buckets are hash-partitioned, so some land in the same partition.
_SALT_BUCKETS_PER_PARTITION = 4


def salted_lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` table with few rows per key, using a left, inner, semi or anti join.

    Fact rows with a hot key are salted by the hash of ``spread_by``, which should vary within the key, and only hot
    keys' lookup rows are replicated. Adaptive query execution alone does not help: it cannot split a partition when the
    lookup table is an aggregate on the join key. A table estimated to be small enough is broadcast without salting.
    """
    estimated_bytes = int(
        lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    if estimated_bytes < get_setting_bytes(
        facts.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    ):
        return facts.join(broadcast(lookup), list(keys), how)
    num_salts = _salts_per_key(facts, xxhash64(*keys))
    salted_facts = facts.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
    salted_lookup = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted_facts.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def _salts_per_key(facts: DataFrame, key_hash: Column) -> Column:
    """Return the salt bucket count for a row's key, so each bucket is a fraction of an average shuffle partition."""
    buckets = get_shuffle_partitions(facts.sparkSession) * _SALT_BUCKETS_PER_PARTITION
    frequencies = (
        facts.select(key_hash.alias("key"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .rollup("key")
        .count()
    )
    counts = dict(frequencies.orderBy(desc("count")).take(_MAX_HOT_KEYS + 1))
    total = counts.pop(None, 0)
    num_salts = {
        key: math.ceil(count * buckets / total)
        for key, count in counts.items()
        if count >= _MIN_SAMPLE_COUNT
    }
    map_args = ", ".join(
        f"{key}L, {count}" for key, count in num_salts.items() if count > 1
    )
    return (
        coalesce(try_element_at(expr(f"map({map_args})"), key_hash), lit(1))
        if map_args
        else lit(1)
    )

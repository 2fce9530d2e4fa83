"""Key prefilters that avoid shuffling a large stored table when joining it to a batch.

Spark cannot broadcast the batch if it is the preserved side of an outer join or larger than a few
megabytes, so it shuffles every stored row. Its built-in runtime filters do not apply either: they
need a selective predicate on the batch and cover only one column each.

This module builds two filters from the batch's keys and applies them when scanning the stored
table. Min/max ranges enable Parquet file skipping, and a blocked Bloom filter (Putze, Sanders and
Singler, 2007) drops nearly all remaining non-matching rows. Neither has false negatives, so the
subsequent join stays exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null
from tallyhouse.operators.skew import skew_join

# Each key sets one bit in each 64-bit word of one block. The false positive rate is about 1 in 1000
# at 32 keys per block, and 1 in 8 at 96. The maximum filter size is 32 MB.
MAX_BLOCKS = 1 << 19
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 32
_MAX_KEYS_PER_BLOCK = 96

_COUNT_ERROR = 0.2
# Types that round-trip through a string cast without loss.
_RANGE_FILTER_TYPES = (
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "string",
    "date",
    "timestamp_ntz",
)
_BIT_MASK_EXPRS = [
    f"shiftleft(1L, int(shiftright(_bits, {6 * word}) & 63))"
    for word in range(_WORDS_PER_BLOCK)
]


def split(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    most_blocks: int = MAX_BLOCKS,
) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into candidate key matches and definite non-matches without shuffling them.

    The batch is read eagerly to size the filter and again to build it, so persist it first if it
    is expensive to compute. If it has too many keys for ``most_blocks``, the Bloom filter uses the
    longest prefix of the key columns that fits, or is skipped. Keys containing a null never match.
    """
    key_types = dict(stored.select(*keys).union(batch.select(*keys)).dtypes)
    key_cols = [F.col(name).cast(key_types[name]) for name in keys]
    range_cols = [name for name in keys if key_types[name] in _RANGE_FILTER_TYPES]
    batch = batch.select(*key_cols).filter(all_not_null(keys))
    prefix_hashes = [
        F.xxhash64(*key_cols[:length]) for length in range(len(key_cols), 0, -1)
    ]
    distinct_counts, *ranges = batch.agg(
        F.array(
            *(
                F.approx_count_distinct(prefix_hash, _COUNT_ERROR)
                for prefix_hash in prefix_hashes
            )
        ),
        *(
            F.array(F.min(name), F.max(name)).cast("array<string>")
            for name in range_cols
        ),
    ).first()
    if not any(distinct_counts):
        return stored.limit(0), stored
    in_range = all_not_null(keys)
    for name, bounds in zip(range_cols, ranges, strict=True):
        in_range &= F.col(name).between(
            *(F.lit(bound).cast(key_types[name]) for bound in bounds)
        )
    for key_hash, num_keys in zip(prefix_hashes, distinct_counts, strict=True):
        if num_keys <= most_blocks * _MAX_KEYS_PER_BLOCK:
            num_blocks = min(math.ceil(num_keys / _KEYS_PER_BLOCK), most_blocks)
            return _split_by_bloom_filter(stored, batch, in_range, key_hash, num_blocks)
    return stored.filter(in_range), stored.filter(~in_range)


def _split_by_bloom_filter(
    stored: DataFrame,
    batch: DataFrame,
    in_range: Column,
    key_hash: Column,
    num_blocks: int,
) -> tuple[DataFrame, DataFrame]:
    """Split stored rows using a Bloom filter built from the batch's keys.

    The filter has at most one row per block, so it is safe to broadcast. It is applied with semi
    and anti joins because Spark would push a later semi or anti join below any other join type.
    """
    hash_cols = {
        "_block": F.pmod(key_hash, F.lit(num_blocks)),
        "_bits": F.xxhash64(key_hash),
    }
    word_aggs = (
        F.expr(f"bit_or({mask}) AS _word_{word}")
        for word, mask in enumerate(_BIT_MASK_EXPRS)
    )
    bloom_filter = (
        batch.withColumns(hash_cols)
        .groupBy(F.col("_block").alias("_number"))
        .agg(*word_aggs)
    )
    bit_checks = (
        f"(_word_{word} & {mask}) != 0" for word, mask in enumerate(_BIT_MASK_EXPRS)
    )
    might_match = in_range & F.expr(" AND ".join(["_block = _number", *bit_checks]))
    return tuple(
        df.withColumns(hash_cols)
        .join(F.broadcast(bloom_filter), might_match, join_type)
        .drop(*hash_cols)
        for df, join_type in (
            (stored.filter(in_range), "left_semi"),
            (stored, "left_anti"),
        )
    )


def prefilter_by_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all stored rows matching a batch key, plus some false positives. See :func:`split`."""
    return split(stored, batch, keys)[0]


def semi_join_on_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return exactly the stored rows whose key appears in the batch."""
    batch_keys = batch.select(*keys).distinct()
    return skew_join(
        prefilter_by_keys(stored, batch, keys), batch_keys, keys, "left_semi"
    )


def anti_join_on_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return exactly the stored rows that match no batch key.

    The stored table is scanned twice, but only candidate matches are shuffled.
    """
    candidates, unmatched = split(stored, batch, keys)
    return unmatched.union(
        skew_join(candidates, batch.select(*keys).distinct(), keys, "left_anti")
    )

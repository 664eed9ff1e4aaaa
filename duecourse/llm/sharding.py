"""Uniform random shuffling into shards of exact sizes, using only DataFrame functions.

Rows are hashed into source blocks. A communication matrix, sampled from the multivariate hypergeometric distribution,
specifies how many rows each block sends to each shard. Each block is permuted and split according to its row of the
matrix, and each shard is permuted again after the exchange. The result is a uniform permutation of all rows (Gustedt,
"Efficient sampling of random permutations", 2008), and no task ever sorts a whole shard.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    from_json,
    get,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

MIN_BLOCKS = 1024
# The matrix and the slot offset table are broadcast, so each is capped at this many cells regardless of input size.
MAX_MATRIX_CELLS = 1 << 22


def sample_without_replacement(
    population_counts: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample of ``sample_size`` items and return the count per category.

    Binomial draws add or remove items until the sample has the requested size. All items are treated equally, so the
    distribution is exact. Unlike NumPy's own sampler, this is not limited to a population of one billion.
    """
    sample_counts = np.zeros_like(population_counts)
    while shortfall := sample_size - sample_counts.sum():
        pool = population_counts - sample_counts if shortfall > 0 else sample_counts
        sample_counts += np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sample_counts


def sample_communication_matrix(
    block_sizes: Sequence[int], num_shards: int, seed: int
) -> np.ndarray:
    """Sample the number of rows each block sends to each shard. Any remainder goes to the first shards, one each."""
    total_rows = sum(block_sizes)
    rng = np.random.default_rng(seed)
    remaining_capacity = total_rows // num_shards + (
        np.arange(num_shards) < total_rows % num_shards
    )
    matrix = np.zeros((len(block_sizes), num_shards), np.int64)
    for block, size in enumerate(block_sizes):
        matrix[block] = sample_without_replacement(remaining_capacity, size, rng)
        remaining_capacity = remaining_capacity - matrix[block]
    return matrix


def _compute_shard_boundaries(
    blocked_df: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    """Return each block's shard boundaries: the cumulative sums of its row of the communication matrix."""
    sizes = dict(sorted(blocked_df.groupBy("block").count().collect()))
    cuts = sample_communication_matrix(list(sizes.values()), num_shards, seed).cumsum(
        axis=1
    )
    cuts_json = json.dumps(
        [
            {"block": block, "cuts": row}
            for block, row in zip(sizes, cuts.tolist(), strict=True)
        ]
    )
    parsed = from_json(
        lit(cuts_json), "array<struct<block: bigint, cuts: array<bigint>>>"
    )
    return blocked_df.sparkSession.range(1, numPartitions=1).select(inline(parsed))


def _count_boundaries_below(cuts: Column, position: Column, num_shards: int) -> Column:
    """Count the values in the ascending array ``cuts`` that are less than ``position``, using binary search."""
    steps = lit([1 << power for power in reversed(range(num_shards.bit_length()))])

    def advance(acc: Column, step: Column) -> Column:
        return when(get(cuts, acc + step - 1) < position, acc + step).otherwise(acc)

    return aggregate(steps, lit(0), advance)


def _slots(sharded_df: DataFrame, num_buckets: int, seed: int) -> DataFrame:
    """Assign slots in each shard by a new random key, ranking ``num_buckets`` buckets and concatenating them."""
    keyed_df = sharded_df.withColumn("draw", xxhash64(lit(seed), "block", "place"))
    keyed_df = keyed_df.select(
        "row", "shard", "draw", pmod("draw", lit(num_buckets)).alias("piece")
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("piece")
    ) - col("count")
    offsets_df = (
        keyed_df.groupBy("shard", "piece")
        .count()
        .select("shard", "piece", bucket_offset.alias("offset"))
    )
    ranked_df = keyed_df.withColumn(
        "rank", row_number().over(Window.partitionBy("shard", "piece").orderBy("draw"))
    )
    slot = col("offset") + col("rank") - 1
    return ranked_df.join(broadcast(offsets_df), ["shard", "piece"]).select(
        "row", "shard", slot.alias("slot")
    )


def shuffle_into_shards(
    rows: DataFrame,
    num_shards: int,
    key: Sequence[str] = ("*",),
    seed: int = 0,
    rows_per_block: int = 100_000,
) -> DataFrame:
    """Add ``shard`` (zero-based; sizes differ by at most one row) and ``slot`` (consecutive from 0 in each shard).

    Source blocks come from hashing ``key`` rather than from the input partitioning, so the same keys and seed give
    the same assignment on any cluster and across task retries. The key defaults to the whole row, which also
    distributes rows with null or duplicate ids; passing a unique id lets the counting passes prune the other
    columns. Every row gets a unique position, but rows with equal keys may swap positions. Existing ``shard`` and
    ``slot`` columns are replaced.
    """
    if not 1 <= num_shards <= MAX_MATRIX_CELLS:
        raise ValueError(f"shards must lie between 1 and {MAX_MATRIX_CELLS}")
    num_blocks = min(
        max(MIN_BLOCKS, rows.count() // rows_per_block), MAX_MATRIX_CELLS // num_shards
    )
    draw = xxhash64(lit(seed), *key)
    cols = [
        col(f"`{name.replace('`', '``')}`")
        for name in rows.columns
        if name.lower() not in ("shard", "slot")
    ]
    blocked_df = rows.select(
        struct(*cols).alias("row"),
        draw.alias("draw"),
        pmod(draw, num_blocks).alias("block"),
    )
    permuted_df = blocked_df.withColumn(
        "place", row_number().over(Window.partitionBy("block").orderBy("draw"))
    )
    sharded_df = permuted_df.join(
        broadcast(_compute_shard_boundaries(blocked_df, num_shards, seed)), "block"
    )
    sharded_df = sharded_df.withColumn(
        "shard", _count_boundaries_below(col("cuts"), col("place"), num_shards)
    )
    return _slots(sharded_df, max(1, num_blocks // num_shards), seed).select(
        "row.*", "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the result of ``shuffle_into_shards`` as Parquet, partitioned by shard with files in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)

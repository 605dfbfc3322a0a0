"""Deterministic hash-based sampling.

Each row gets a seeded hash of its unique key, and the rows with the lowest hashes are selected. Unlike ``rand`` or
``sample``, the result is independent of row order, partitioning and task retries.
"""

import math
import random
from collections import defaultdict
from collections.abc import Hashable, Mapping
from fractions import Fraction
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callyield.operators.frames import collect_at_most
from callyield.operators.joins import lookup_join
from callyield.operators.ranking import with_row_number
from callyield.scratch import materialize

SEED = 42
MAX_HOLDOUT_STRATA = 256
MAX_BROADCAST_STRATA = 100_000
_SLOTS_PER_TASK = 2_000_000

# Each pass of the cutoff search resolves this many more bits of the 64-bit hash.
_BITS_PER_PASS = 12
_SAMPLING_HASH_RANGE = (-(2**63), 2**63 - 1)


def sampling_hash(key: str, seed: int) -> Column:
    """Return a seeded hash of the key that orders rows pseudo-randomly. Distinct 64-bit keys never collide."""
    return F.xxhash64(F.lit(seed), key)


def bernoulli_mask(key: str, probability: Column | float, seed: int = SEED) -> Column:
    """Return a predicate that selects each row independently with the given probability."""
    return F.shiftrightunsigned(sampling_hash(key, seed), 11) / 2.0**53 < probability


def apportion(sizes: Mapping[Hashable, int], fraction: Fraction) -> dict[Hashable, int]:
    """Allocate ``fraction`` of all rows, rounded up, across strata using the largest remainder method."""
    total = sum(sizes.values())
    sample_size = math.ceil(total * fraction)
    quotas = {stratum: sample_size * size // total for stratum, size in sizes.items()}
    by_remainder = sorted(
        sizes,
        key=lambda stratum: (-(sample_size * sizes[stratum] % total), str(stratum)),
    )
    for stratum in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


def stratified_holdout(
    df: DataFrame, key: str, stratum: str, fraction: Fraction, seed: int = SEED
) -> Column:
    """Return a predicate that selects exactly ``fraction`` of the rows, rounded up, in proportion to the strata.

    Input rows are never sorted or shuffled. Each pass counts hashes per bucket and narrows the search to the bucket
    in which a stratum reaches its quota, until the cutoff is found. A trillion rows take four scans of two columns.
    """
    hashes = df.select(stratum, sampling_hash(key, seed).alias("_ticket"))
    shift = 64 - _BITS_PER_PASS
    counts = _bucket_counts(hashes, stratum, shift)
    remaining_quotas = apportion(
        {value: sum(buckets.values()) for value, buckets in counts.items()}, fraction
    )
    selected_ranges = {}
    while counts:
        boundary_ranges = {}
        for value, buckets in counts.items():
            for bucket, count in sorted(buckets.items()):
                min_hash = bucket << shift
                max_hash = ((bucket + 1) << shift) - 1
                if count > remaining_quotas[value]:
                    if remaining_quotas[value]:
                        boundary_ranges[value] = (min_hash, max_hash)
                    break
                remaining_quotas[value] -= count
                selected_ranges[value] = (_SAMPLING_HASH_RANGE[0], max_hash)
        shift = max(shift - _BITS_PER_PASS, 0)
        boundary_hashes = hashes.where(
            _within(F.col("_ticket"), stratum, boundary_ranges)
        )
        counts = (
            _bucket_counts(boundary_hashes, stratum, shift) if boundary_ranges else {}
        )
    return _within(sampling_hash(key, seed), stratum, selected_ranges)


def draw_repeated_samples(
    df: DataFrame, key: str, stratum: str, draws: int, size: int, seed: int = SEED
) -> DataFrame:
    """Sample up to ``size`` rows per stratum without replacement for each ``draw``, numbered from 1.

    Draws are independent and may overlap. Row positions are sampled first, which determines the overlap, and are then
    assigned to the stratum's rows with the lowest hashes. This filters the input once rather than once per draw.
    """

    @F.arrow_udf("array<array<bigint>>")
    def sample_positions(counts: pa.Array) -> pa.Array:
        def sample_stratum(count: int) -> list[list[int]]:
            rng, position_map = random.Random(seed), {}
            samples = (rng.sample(range(count), min(size, count)) for _ in range(draws))
            return [
                [
                    position_map.setdefault(index, len(position_map) + 1)
                    for index in sample
                ]
                for sample in samples
            ]

        return pa.concat_arrays(
            [pa.array([sample_stratum(count)]) for count in counts.to_pylist()]
        )

    sizes = materialize(df.groupBy(stratum).count())
    # Oversample by twelve standard deviations: the probability of too few candidates is below 1e-30.
    is_candidate = bernoulli_mask(
        key, (math.sqrt(draws * size) + 12) ** 2 / F.col("count"), seed
    )
    candidates = (
        lookup_join(df, sizes, stratum, key, MAX_BROADCAST_STRATA)
        .where(is_candidate)
        .drop("count")
    )
    positions = (
        sizes.repartition(
            math.ceil(sizes.count() * draws * size / _SLOTS_PER_TASK) or 1
        )
        .select(stratum, F.posexplode_outer(sample_positions("count")))
        .select(
            stratum,
            (F.col("pos") + 1).alias("draw"),
            F.explode("col").alias("position"),
        )
    )
    numbered = with_row_number(candidates, [sampling_hash(key, seed), key], [stratum])
    return numbered.join(positions, [stratum, "position"]).select("draw", *df.columns)


def zero_hit_probability(
    subset_size: Column, sample_size: Column, total: int, epsilon: float = 1e-12
) -> Column:
    """Return the probability that a sample drawn without replacement from ``total`` rows misses a subset entirely.

    Probabilities below ``epsilon`` are returned as 0. The hypergeometric product is symmetric in the two sizes, so it
    iterates over the smaller. When both are large, an upper bound short-circuits the product.
    """
    smaller = F.least(subset_size, sample_size)
    larger = F.greatest(subset_size, sample_size)
    product = F.aggregate(
        F.sequence(F.lit(0), smaller - 1),
        F.lit(1.0),
        lambda acc, i: acc * (total - larger - i) / (total - i),
    )
    is_negligible = (smaller + larger > total) | (
        F.pow(1 - larger / total, smaller) < epsilon
    )
    return (
        F.when(smaller == 0, 1.0)
        .when(is_negligible, 0.0)
        .when(product >= epsilon, product)
        .otherwise(0.0)
    )


def _bucket_counts(
    hashes: DataFrame, stratum: str, shift: int
) -> dict[Hashable, dict[int, int]]:
    buckets = hashes.groupBy(stratum, F.shiftright("_ticket", shift)).count()
    counts = defaultdict(dict)
    for value, bucket, count in collect_at_most(
        buckets, MAX_HOLDOUT_STRATA << _BITS_PER_PASS, "strata buckets"
    ):
        counts[value][bucket] = count
    return counts


def _within(
    row_hash: Column, stratum: str, ranges: Mapping[Hashable, tuple[int, int]]
) -> Column:
    """Return a predicate that checks whether the hash is in the range given for the row's stratum."""
    conditions = (
        F.col(stratum).eqNullSafe(value) & row_hash.between(*bounds)
        for value, bounds in ranges.items()
    )
    return reduce(or_, conditions, F.lit(False))

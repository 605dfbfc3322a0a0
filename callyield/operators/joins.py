"""Join helpers that guard against oversized broadcasts and skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALT_BUCKETS = 4096


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows; otherwise leave it for a shuffle join.

    ``df`` should be materialized and have fixed-width rows.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def salt(*spread_by: str) -> Column:
    """Hash the ``spread_by`` columns into a salt bucket. They should vary among the rows of a hot key."""
    return F.pmod(F.xxhash64(*spread_by), F.lit(NUM_SALT_BUCKETS))


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one row per key, salting the join key to spread hot keys across tasks.

    Rows of ``lookup_df`` are replicated only for the salts that occur with their key, so rare keys cost nothing extra.
    ``df`` is read twice and should be materialized.
    """
    salted = df.withColumn("_salt", salt(spread_by))
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup_df, key)
    return salted.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    max_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` has at most ``max_rows`` rows, and a salted join otherwise.

    ``lookup_df`` should be narrow and materialized, with one row per key.
    """
    if lookup_df.count() <= max_rows:
        return df.join(F.broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, key, spread_by, how)

"""Salted join of rows to their group aggregates, for skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 1000
# Caps both the number of salted groups (largest first) and the salts per group. Any group or salt
# bucket left oversized by these caps holds less than 1 / SALT_RANGE of the rows.
SALT_RANGE = 4096


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    key: str,
    spread_by: Column | str,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` with ``groups``, which has one row per ``key`` unless ``sizes`` is given.

    Rows with a hot key are salted by a hash of ``spread_by`` to distribute them across tasks. Group
    sizes come from the ``members`` column of ``sizes`` (default: ``groups``), which should be
    materialized.
    """
    large_groups = (groups if sizes is None else sizes).filter(
        F.col("members") > ROWS_PER_SALT
    )
    sorted_groups = large_groups.orderBy(F.desc("members"), key)
    salts_per_key = F.least(F.ceil(F.col("members") / ROWS_PER_SALT), F.lit(SALT_RANGE))
    hot_keys = F.broadcast(
        sorted_groups.limit(SALT_RANGE).select(key, salts_per_key.alias("salts"))
    )
    num_salts = F.coalesce("salts", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return side.join(hot_keys, key, "left").withColumn("salt", salt).drop("salts")

    salted_rows = add_salt(df, F.pmod(F.xxhash64(spread_by), num_salts))
    replicated_groups = add_salt(groups, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_rows.join(replicated_groups, [key, "salt"]).drop("salt")

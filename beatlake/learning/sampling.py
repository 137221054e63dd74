"""Reproducible stratified sampling with a fixed sample size per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlake.functions.values import fingerprint
from beatlake.operators.ranking import top_n_per_group
from beatlake.storage.scratch import materialize

# Before ranking, each group is prefiltered to about twice the sample size plus this many rows.
# The probability that too few rows remain to fill the sample is below 1e-40.
OVERSAMPLING_MARGIN = 100


def with_sampling_key(df: DataFrame, seed: int) -> DataFrame:
    """Add ``lot``, a pseudorandom sampling key from 0 to 1 hashed from the seed and row values.

    Unlike ``rand``, it is deterministic regardless of row order, partitioning or task retries.
    """
    row_hash = F.xxhash64(F.lit(seed), *fingerprint(df.columns).values())
    return df.withColumn("lot", row_hash / 2.0**64 + 0.5)


def sample_per_group(df: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Return up to ``size`` rows per group with the lowest ``lot``. Input rows must be distinct.

    ``weight`` is the number of input rows that each sampled row represents. A threshold on ``lot``
    derived from the group size keeps the sort as small for a billion rows as for thousands (Meng,
    "Scalable simple random sampling and stratified sampling", ICML 2013).
    """
    sort_cols = ["lot", *df.drop("lot", *keys).columns]
    keyed_df = materialize(df, "lots").withColumn("group", F.struct(*keys))
    candidates = (
        keyed_df.join(
            materialize(keyed_df.groupBy("group").count(), "group-sizes"), "group"
        )
        .filter(F.col("lot") * F.col("count") <= 2 * size + OVERSAMPLING_MARGIN)
        .select(
            *df.columns, F.greatest(F.col("count") / size, F.lit(1.0)).alias("weight")
        )
    )
    return top_n_per_group(candidates, keys, sort_cols, size).drop("lot", "place")

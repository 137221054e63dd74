"""Frequent itemset mining on the method codes of each incident."""

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlake.functions.text import words
from beatlake.operators.frames import create_empty_df
from beatlake.storage.scratch import materialize

FREQUENT_SETS_SCHEMA = "codes string, set_size int, records bigint, support double"


def find_frequent_code_sets(
    incidents: DataFrame,
    codes_col: str,
    support_denominator: int = 1000,
    min_records: int = 3,
) -> DataFrame:
    """Find code sets in ``codes_col`` with a support of at least ``1 / support_denominator``.

    Incidents without codes are excluded. Parallel FP-growth finds itemsets of any size in a fixed
    number of passes, without enumerating each incident's subsets.
    """
    baskets = incidents.select(F.array_distinct(words(codes_col)).alias("items"))
    baskets = materialize(baskets.filter(F.size("items") > 0), "method-codes")
    total = baskets.count()
    min_count = max(min_records, ceil(total / support_denominator))
    if min_count > total:
        return create_empty_df(incidents.sparkSession, FREQUENT_SETS_SCHEMA)

    # FPGrowth rounds minSupport * total up, so subtracting 0.5 yields exactly min_count.
    num_partitions = int(
        incidents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / total, numPartitions=num_partitions
    )
    return fp_growth.fit(baskets).freqItemsets.select(
        F.array_join(F.array_sort("items"), " ").alias("codes"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("records"),
        (F.col("freq") / total).alias("support"),
    )

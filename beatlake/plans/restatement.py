"""Restate monthly case counts after revisions, which may change a case's month or type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlake.functions.dates import month_start
from beatlake.operators.cleaning import dated
from beatlake.plans.cases import CurrentCases
from beatlake.plans.lake import Lake
from beatlake.sources.cities import ARVENPORT
from beatlake.storage.keyed import KeyedTable
from beatlake.storage.scratch import materialize

GROUP_KEYS = ["trunc_to_mon", "type"]
COUNTS_SCHEMA = "trunc_to_mon timestamp_ntz, type string, cases bigint, arrests bigint"
METRIC_COLUMNS = (
    "cases_before cases_after cases_in cases_out arrests_before arrests_after".split()
)


class MonthlyCounts:
    """Incrementally maintained counts of current cases and arrests, grouped by month and type.

    Each version of the counts matches the same version of the cases table and is computed from only
    the cases changed in that version. An interrupted restatement is completed by the next one.
    """

    def __init__(self, lake: Lake):
        self.cases = CurrentCases(lake)
        root = lake.folder / f"marts/case_counts/{ARVENPORT.slug}"
        self.table = KeyedTable(lake.spark, root, COUNTS_SCHEMA, GROUP_KEYS)

    def load(self, reports_df: DataFrame) -> None:
        """Load the initial cases and counts from the published reports, unless already loaded."""
        self.cases.load(reports_df)
        self._catch_up()

    def restate(self, updates_df: DataFrame) -> None:
        """Merge the updates and move each changed case from its old group to its new one."""
        self.cases.merge(updates_df)
        self._catch_up()

    def changes_since(self, version: int = 0) -> DataFrame:
        """Return each group's counts at ``version`` and now, and how many cases moved in and out."""
        net_changes_df = (
            self._moves(version)
            .groupBy("case_number", *GROUP_KEYS)
            .agg(F.sum("cases").alias("net"))
        )
        metrics_df = net_changes_df.selectExpr(
            *GROUP_KEYS, "int(net > 0) AS cases_in", "int(net < 0) AS cases_out"
        )
        for suffix, as_of in (("before", version), ("after", None)):
            counts_df = self.table.read(as_of=as_of).toDF(
                *GROUP_KEYS, f"cases_{suffix}", f"arrests_{suffix}"
            )
            metrics_df = metrics_df.unionByName(counts_df, allowMissingColumns=True)
        return (
            metrics_df.fillna(0)
            .groupBy(*GROUP_KEYS)
            .agg(*(F.sum(name).alias(name) for name in METRIC_COLUMNS))
        )

    def _catch_up(self) -> None:
        for version in range(
            self.table.latest_version(), self.cases.table.latest_version()
        ):
            if version < 0:
                signed_counts_df = _to_signed_counts(self.cases.table.read(as_of=0), 1)
            else:
                deltas_df = self._moves(version, version + 1).drop("case_number")
                deltas_df = materialize(_sum_counts(deltas_df), "moves")
                signed_counts_df = deltas_df.unionByName(
                    self.table.read(matching=deltas_df)
                )
            counts_df = _sum_counts(signed_counts_df).withColumn(
                "deleted", F.col("cases") == 0
            )
            self.table.upsert(counts_df, version + 1)

    def _moves(self, from_version: int, to_version: int | None = None) -> DataFrame:
        """Return deltas for cases changed between versions: -1 in the old group, +1 in the new."""
        cases_table = self.cases.table
        changed_keys_df = cases_table.changed_keys(from_version, to_version)
        retractions_df = _to_signed_counts(
            cases_table.read(changed_keys_df, as_of=from_version), -1
        )
        return retractions_df.unionByName(
            _to_signed_counts(cases_table.read(changed_keys_df, as_of=to_version), 1)
        )


def _to_signed_counts(cases_df: DataFrame, sign: int) -> DataFrame:
    return dated(cases_df, ARVENPORT).select(
        "case_number",
        month_start("timestamp").alias("trunc_to_mon"),
        F.lower("primary_type").alias("type"),
        F.lit(sign).alias("cases"),
        F.when(F.col("arrest"), sign).otherwise(0).alias("arrests"),
    )


def _sum_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(*GROUP_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("cases", "arrests"))
    )

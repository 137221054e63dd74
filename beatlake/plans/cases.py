"""Current versions and change history of cases that are revised after publication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlake.operators.sequences import (
    SKEW_THRESHOLD,
    crowded_keys,
    with_sequence_columns,
)
from beatlake.plans.lake import Lake
from beatlake.sources.cities import ARVENPORT
from beatlake.storage.keyed import KeyedTable
from beatlake.storage.scratch import materialize

# The latest version of a case is the one that sorts highest on these columns. Nulls sort lowest.
PRECEDENCE_COLUMNS = (
    "updated_on",
    "from_update",
    "date_text",
    "primary_type",
    "beat",
    "arrest",
)

# A change in any of these columns starts a new version in a case's history.
TRACKED_COLUMNS = ("primary_type", "beat", "arrest")


class CurrentCases:
    """A persisted table with the latest version of each case, taken from a single input row.

    Versions are totally ordered, so merges are idempotent and independent of the order and
    batching of updates. ``outcome`` records whether a case is unchanged since the initial load
    (``kept``), was ``updated``, or was ``inserted`` by an update.
    """

    def __init__(self, lake: Lake):
        self._spark = lake.spark
        self._root = lake.folder / f"cases/{ARVENPORT.slug}"
        schema = f"{ARVENPORT.schema}, from_update boolean, outcome string"
        self.table = KeyedTable(
            lake.spark,
            f"{self._root}/current",
            schema,
            ["case_number"],
            for_lookups=True,
        )

    def load(self, reports: DataFrame) -> None:
        """Run the initial load from the published reports, unless the table is already loaded."""
        if self.table.latest_version() < 0:
            latest_df = _get_latest_versions(reports, from_update=False).select(
                "case_number", "version.*"
            )
            self._store(latest_df.withColumn("outcome", F.lit("kept")), reports)

    def merge(self, updates: DataFrame) -> None:
        """Upsert the updates that supersede a stored version or add a new case."""
        stored_df = self.table.read(matching=updates)
        current_versions = stored_df.select(
            "case_number",
            _version_struct().alias("stored"),
            F.col("outcome").alias("so_far"),
        )
        is_new = F.col("so_far").isNull()
        outcome = F.when(
            is_new | (F.col("so_far") == "inserted"), "inserted"
        ).otherwise("updated")
        changes = (
            _get_latest_versions(updates, from_update=True)
            .join(current_versions, "case_number", "left")
            .filter(is_new | (F.col("version") > F.col("stored")))
            .select("case_number", "version.*", outcome.alias("outcome"))
        )
        self._store(changes, updates)

    def set_aside(self) -> DataFrame:
        """Return the distinct rows that were quarantined because they have no case number."""
        reader = self._spark.read.option("recursiveFileLookup", "true").schema(
            ARVENPORT.schema
        )
        return reader.parquet(f"{self._root}/without_case_number").distinct()

    def _store(self, changes: DataFrame, input_df: DataFrame) -> None:
        version = self.table.latest_version() + 1
        input_df.filter(F.col("case_number").isNull()).write.parquet(
            f"{self._root}/without_case_number/{version:012}", mode="overwrite"
        )
        self.table.upsert(changes, version)


def _version_struct() -> Column:
    """Return the row as a sortable struct: the precedence columns, then the rest as tiebreakers."""
    tiebreakers = [
        name
        for name in ARVENPORT.column_names
        if name not in ("case_number", *PRECEDENCE_COLUMNS)
    ]
    return F.struct(*PRECEDENCE_COLUMNS, *tiebreakers)


def _get_latest_versions(df: DataFrame, from_update: bool) -> DataFrame:
    versions = df.dropna(subset=["case_number"]).withColumn(
        "from_update", F.lit(from_update)
    )
    return versions.groupBy("case_number").agg(
        F.max(_version_struct()).alias("version")
    )


def build_version_history(
    df: DataFrame, skew_threshold: int = SKEW_THRESHOLD
) -> DataFrame:
    """Build an SCD Type 2 history: one row per case version, with its validity period.

    Among rows with the same ``updated_on``, the state that sorts highest is used. Updates that
    change no tracked column do not create a new version.
    """
    keys, order_by = ["case_number"], ["updated_on"]
    cases = df.dropna(subset=keys)
    skewed_keys = crowded_keys(cases, keys, skew_threshold)
    updates = cases.groupBy(*keys, *order_by).agg(
        F.max(F.struct(*TRACKED_COLUMNS)).alias("state")
    )
    changes = (
        with_sequence_columns(updates, keys, order_by, skewed_keys)
        .filter(~F.col("state").eqNullSafe(F.col("previous.state")))
        .select(updates.columns)
    )
    if skewed_keys is not None:
        changes = materialize(changes, "case-changes")
    return with_sequence_columns(changes, keys, order_by, skewed_keys).select(
        "case_number",
        F.col("running").cast("int").alias("version_no"),
        "state.*",
        F.col("updated_on").alias("valid_from"),
        F.col("following.updated_on").alias("valid_to"),
        F.col("following").isNull().alias("is_current"),
    )

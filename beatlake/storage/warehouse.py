"""The database in Spark's catalog that holds the yearly tables, staging views and marts."""

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from beatlake.functions.text import sql_name, to_sql_literal
from beatlake.session import run_concurrently
from beatlake.storage.files import Folder, MetadataLog, escape_glob
from beatlake.storage.scratch import new_scratch_path


class Description(NamedTuple):
    """Catalog comments for a table or view and any of its columns."""

    summary: str
    columns: Mapping[str, str]

    def comment(self, column: str) -> str:
        """Return the column's DDL ``COMMENT`` clause, or an empty string if it has no comment."""
        return (
            f" COMMENT {to_sql_literal(self.columns[column])}"
            if column in self.columns
            else ""
        )


class Warehouse:
    """A catalog database with its tables under ``location``, created if it does not exist.

    Every write replaces any existing object of the same name, so all loads are idempotent.
    """

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.folder = Folder(spark, location)
        self._session_views: dict[str, str] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {sql_name(database)} "
            f"LOCATION {to_sql_literal(self.folder.root)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse whose files are deleted when the application ends."""
        return cls(
            spark,
            f"scratch_{uuid.uuid4().hex[:12]}",
            new_scratch_path(spark, "warehouse"),
        )

    def stored_tables(self) -> set[str]:
        """Return the tables with a ``_SUCCESS`` marker, whether or not they are in the catalog."""
        return {marker.partition("/")[0] for marker in self.folder.glob("*/_SUCCESS")}

    def attach_stored_tables(self) -> list[str]:
        """Register the stored tables that are missing from the catalog, and return their names.

        Without a persistent metastore, each application starts with an empty catalog.
        """

        def register_table(name: str) -> str:
            if definition := self._definition(name).read():
                self._declare(name, **definition)
                return name
            location = to_sql_literal(self.folder / name)
            self.spark.sql(
                f"CREATE TABLE {self.qualified(name)} USING parquet LOCATION {location}"
            )
            if self.folder.glob(f"{escape_glob(name)}/*=*"):
                self.spark.catalog.recoverPartitions(self.qualified(name))
            return name

        return run_concurrently(
            self.spark, register_table, sorted(self.stored_tables() - self.names())
        )

    def qualified(self, name: str) -> str:
        """Return the SQL identifier for one of the warehouse's tables or views."""
        return (
            self._session_views.get(name)
            or f"{sql_name(self.database)}.{sql_name(name)}"
        )

    def names(self) -> set[str]:
        """Return the names of the tables and permanent views in the database."""
        tables = self.spark.sql(f"SHOW TABLES IN {sql_name(self.database)}").collect()
        return {row.tableName for row in tables if not row.isTemporary}

    def read(self, name: str) -> DataFrame:
        """Read a table or view."""
        return self.spark.table(self.qualified(name))

    def replace_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Create or overwrite a Parquet table from ``df``."""
        writer = df.write.options(
            path=self.folder / name, partitionOverwriteMode="static"
        )
        writer.saveAsTable(
            self.qualified(name), "parquet", "overwrite", list(partition_by) or None
        )

    def update_sections(
        self,
        name: str,
        versions: Mapping[str, str | None],
        build_sections: Callable[[Collection[str]], DataFrame],
        description: Description,
    ) -> None:
        """Incrementally refresh a table partitioned by ``section``, and set its catalog comments.

        ``versions`` maps every section name (word characters only) to the version of its input.
        ``build_sections`` is called with the sections whose version is new or None, and must return
        their rows with a ``section`` column. Other partitions are left untouched, unless the
        column definitions have changed.
        """
        version_log = MetadataLog(self.folder, f"{name}/_sections")
        stored_versions = version_log.read()
        up_to_date = {
            x
            for x, version in versions.items()
            if version and stored_versions.get(x) == version
        }
        df = build_sections(versions.keys() - up_to_date)
        columns = _build_columns_ddl(df.drop("section").schema, description)
        if up_to_date and self._definition(name).read().get("columns") != columns:
            up_to_date, df = set(), build_sections(versions)
        if up_to_date:
            stale_sections = (stored_versions.keys() | versions.keys()) - up_to_date
            version_log.update(dict.fromkeys(stale_sections, ""))
            for section in stale_sections - versions.keys():
                self.folder.retire(f"{name}/section={section}")
        writer = df.write.option(
            "partitionOverwriteMode", "dynamic" if up_to_date else "static"
        )
        writer.parquet(self.folder / name, mode="overwrite", partitionBy="section")
        definition = {"columns": columns, "summary": description.summary}
        self._definition(name).update(definition)
        version_log.update({**dict.fromkeys(stored_versions), **versions})
        self._declare(name, **definition)

    def replace_external_table(self, name: str, location: str, schema: str) -> None:
        """Register a table over all Parquet files under a path. Dropping it keeps the files."""
        self.drop_table(name)
        self.spark.sql(
            f"CREATE TABLE {self.qualified(name)} ({schema}) USING parquet "
            f"OPTIONS (recursiveFileLookup 'true') LOCATION {to_sql_literal(location)}"
        )

    def drop_table(self, name: str) -> None:
        """Drop a table from the catalog if it exists, without deleting its files."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def retire_table(self, name: str) -> None:
        """Drop a table from the catalog and archive its files."""
        self.drop_table(name)
        self.folder.retire(name)

    def replace_view(self, name: str, query: str, description: Description) -> None:
        """Create or replace a permanent view. ``description`` must cover all of its columns."""
        self._session_views.pop(name, None)
        columns = ", ".join(
            sql_name(x) + description.comment(x) for x in description.columns
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} ({columns}) "
            f"COMMENT {to_sql_literal(description.summary)} AS {query}"
        )

    def replace_session_view(self, name: str, df: DataFrame) -> None:
        """Register a DataFrame as a session-scoped temporary view."""
        self._session_views[name] = sql_name(f"{self.database}_{name}")
        df.createOrReplaceTempView(self._session_views[name])

    def _definition(self, name: str) -> MetadataLog:
        return MetadataLog(self.folder, f"{name}/_definition")

    def _declare(self, name: str, columns: str, summary: str) -> None:
        self.replace_external_table(name, self.folder / name, columns)
        self.spark.sql(
            f"COMMENT ON TABLE {self.qualified(name)} IS {to_sql_literal(summary)}"
        )


def _build_columns_ddl(schema: StructType, description: Description) -> str:
    return ", ".join(
        f"{sql_name(field.name)} {field.dataType.simpleString()}{description.comment(field.name)}"
        for field in schema
    )

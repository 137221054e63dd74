"""Build the per-city staging views and the mart tables, then run their data quality checks."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlake.functions.text import to_sql_literal
from beatlake.operators import marts
from beatlake.operators.checks import CHECK_RESULTS_SCHEMA, Check, run_checks
from beatlake.operators.cleaning import CLEAN_COLUMNS, get_clean_schema
from beatlake.operators.frames import create_literal_df, create_empty_df, union_all
from beatlake.plans.year_tables import get_loaded_years, year_table_name
from beatlake.session import run_concurrently
from beatlake.sources.cities import ARVENPORT, BEL_TARROW, CITIES, CORVANTH
from beatlake.sources.spec import Source
from beatlake.storage.warehouse import Description, Warehouse

CITY_MART = "mart_city_incidents"
MONTHLY_MART = "mart_cities_per_month"
MARTS = (CITY_MART, MONTHLY_MART)

# The city covered by the single-city mart and its dashboard.
DASHBOARD_CITY = ARVENPORT

TEST_RUN_ROWS = 100


def staging_view(source: Source) -> str:
    """Return the name of a city's staging view."""
    return f"stg_{source.slug}"


# Arvenport's case numbers are known to contain nulls and duplicates, so they are not checked.
DECLARED_CHECKS = (
    Check(staging_view(CORVANTH), "id", "unique"),
    Check(staging_view(BEL_TARROW), "id", "unique"),
    Check(staging_view(BEL_TARROW), "id", "not_null"),
    Check(MONTHLY_MART, "trunc_to_mon", "not_null"),
)

COLUMN_DESCRIPTIONS = {
    "id": "The publisher's number of the report. It may be missing, or shared by several.",
    "time_stamp": "When the incident happened, in the city's wall time.",
    "city": "The city that published the reports.",
    "street": "The street, without house number, direction and lane marks.",
    "type": "The kind of offence in the city's own terms, in lower case.",
    "description": "The offence in detail, in lower case.",
    "status": "How the case stands, in the city's own terms.",
    "area": "The beat or district that took the report.",
    "victim_age": "The victim's age in years; 9999 if it was not recorded.",
    "yr": "The year in which the incident happened.",
    "mon": "The month in which the incident happened, from 1 to 12.",
    "trunc_to_mon": "The first midnight of the month.",
    "arrest_status": "'arrested' or 'no arrest'; null if the report doesn't say.",
    "records": "The number of incidents.",
    "youngest_victim": "The least recorded victim age.",
    "avg_victim_age": "The mean of the recorded victim ages.",
    "oldest_victim": "The greatest recorded victim age.",
}
STAGING_DESCRIPTION = (
    "The incidents of {city} in its listed years, typed like those of all cities."
)
MART_DESCRIPTIONS = {
    CITY_MART: f"Each incident of {DASHBOARD_CITY.city} with date parts and an arrest label.",
    MONTHLY_MART: "The number of incidents and the victims' ages for each city and month.",
}


def build_models(
    warehouse: Warehouse,
    sources: Sequence[Source] = CITIES,
    read_cleaned: Callable[[Source], DataFrame] | None = None,
    select: Collection[str] = MARTS,
    test_run: bool = True,
    checks: Sequence[Check] = DECLARED_CHECKS,
) -> DataFrame:
    """Rebuild the staging views and the selected marts, and return their check results.

    Full marts built from the year tables are incremental: only reloaded years are recomputed.

    Args:
        read_cleaned: Returns a city's cleaned rows, to use as input instead of the year tables.
            If set, the staging views are session-scoped.
        test_run: Write only the latest 100 rows of each mart. Disable for production.
    """
    if unknown_marts := set(select) - set(MARTS):
        raise ValueError(f"unknown marts {sorted(unknown_marts)}; there are {MARTS}")
    if DASHBOARD_CITY.slug not in {source.slug for source in sources}:
        select = [name for name in select if name != CITY_MART]

    for source in sources:
        if read_cleaned is None:
            _stage_year_tables(warehouse, source)
        else:
            staged_df = marts.staged(read_cleaned(source), source)
            warehouse.replace_session_view(staging_view(source), staged_df)

    def write_mart(name: str) -> None:
        mart_sources = [
            x for x in sources if name != CITY_MART or x.slug == DASHBOARD_CITY.slug
        ]
        if read_cleaned is None and not test_run:
            _update_mart(warehouse, name, mart_sources)
        else:
            _replace_mart(warehouse, name, mart_sources, test_run)

    run_concurrently(warehouse.spark, write_mart, select)

    built_models = {*map(staging_view, sources), *select}
    checks_to_run = [check for check in checks if check.model in built_models]
    return (
        run_checks(checks_to_run, warehouse.read)
        if checks_to_run
        else create_empty_df(warehouse.spark, CHECK_RESULTS_SCHEMA)
    )


def read_staging(warehouse: Warehouse, sources: Sequence[Source]) -> DataFrame:
    """Return the union of the cities' staging views."""
    return union_all(warehouse.read(staging_view(source)) for source in sources)


def build_data_dictionary(
    warehouse: Warehouse, sources: Sequence[Source] = CITIES
) -> DataFrame:
    """Return one row per stored model column, with its type and descriptions from the catalog."""
    spark = warehouse.spark
    existing_names = warehouse.names()
    model_names = [
        name for name in (*map(staging_view, sources), *MARTS) if name in existing_names
    ]
    entries = []
    for name in model_names:
        model = spark.catalog.getTable(warehouse.qualified(name))
        model_info = (
            name,
            "view" if model.tableType == "VIEW" else "table",
            model.description,
        )
        entries += [
            (
                *model_info,
                position,
                x.name,
                x.dataType.simpleString(),
                x.metadata.get("comment"),
            )
            for position, x in enumerate(warehouse.read(name).schema, 1)
        ]
    columns_df = create_literal_df(
        spark,
        entries,
        "model string, kind string, model_description string, "
        "position int, column_name string, data_type string, column_description string",
    )
    count_dfs = [
        warehouse.read(name).agg(
            F.lit(name).alias("model"), F.count("*").alias("model_rows")
        )
        for name in model_names
    ]
    row_counts_df = union_all(
        [create_empty_df(spark, "model string, model_rows bigint"), *count_dfs]
    )
    output_columns = ["model", "kind", "model_rows", *columns_df.columns[2:]]
    return columns_df.join(row_counts_df, "model").select(output_columns)


def _stage_year_tables(warehouse: Warehouse, source: Source) -> None:
    """Create a city's staging view over its configured years, skipping years with no table."""
    existing_names = warehouse.names()
    year_queries = [
        f"SELECT {', '.join(CLEAN_COLUMNS)} FROM {warehouse.qualified(year_table_name(source, year))}"
        for year in source.years
        if year_table_name(source, year) in existing_names
    ]
    schema_literal = to_sql_literal(f"array<struct<{get_clean_schema(source)}>>")
    union_sql = (
        " UNION ALL ".join(year_queries)
        or f"SELECT inline(from_json('[]', {schema_literal}))"
    )
    select_list = ", ".join(marts.STAGING_COLUMNS)
    column_names = [column.split()[-1] for column in marts.STAGING_COLUMNS]
    description = Description(
        STAGING_DESCRIPTION.format(city=source.city),
        {x: COLUMN_DESCRIPTIONS[x] for x in column_names},
    )
    warehouse.replace_view(
        staging_view(source), f"SELECT {select_list} FROM ({union_sql})", description
    )


def _build_mart_rows(name: str, staged_df: DataFrame) -> DataFrame:
    return (marts.city_incidents if name == CITY_MART else marts.cities_per_month)(
        staged_df
    )


def _replace_mart(
    warehouse: Warehouse, name: str, sources: Sequence[Source], test_run: bool
) -> None:
    mart_df = _build_mart_rows(name, read_staging(warehouse, sources))
    if test_run:
        time_column = "time_stamp" if name == CITY_MART else "trunc_to_mon"
        mart_df = mart_df.orderBy(F.desc(time_column), *mart_df.columns).limit(
            TEST_RUN_ROWS
        )
    mart_df = mart_df.withColumn("section", F.lit("all"))
    description = Description(MART_DESCRIPTIONS[name], COLUMN_DESCRIPTIONS)
    warehouse.update_sections(name, {"all": None}, lambda _: mart_df, description)


def _update_mart(warehouse: Warehouse, name: str, sources: Sequence[Source]) -> None:
    """Incrementally update a mart, which has one section per year table in the configured years."""
    versions = {
        year_table_name(source, year): input_digest
        for source in sources
        for year, input_digest in get_loaded_years(warehouse, source).items()
        if year in source.years
    }

    def build_sections(tables: Collection[str]) -> DataFrame:
        return union_all(
            _build_mart_sections(warehouse, name, source, tables) for source in sources
        )

    description = Description(MART_DESCRIPTIONS[name], COLUMN_DESCRIPTIONS)
    warehouse.update_sections(name, versions, build_sections, description)


def _build_mart_sections(
    warehouse: Warehouse, name: str, source: Source, tables: Collection[str]
) -> DataFrame:
    source_tables = [year_table_name(source, year) for year in source.years]
    year_dfs = [
        warehouse.read(table).select(*CLEAN_COLUMNS)
        for table in source_tables
        if table in tables
    ]
    cleaned_df = union_all(
        year_dfs or [create_empty_df(warehouse.spark, get_clean_schema(source))]
    )
    section = F.format_string("%s_%d_part", F.lit(source.slug), F.year("trunc_to_mon"))
    return _build_mart_rows(name, marts.staged(cleaned_df, source)).withColumn(
        "section", section
    )

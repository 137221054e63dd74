"""Schemas, file layouts and common field mappings for the three cities covered by the marts."""

from beatlake.functions.dates import DateFormat
from beatlake.functions.streets import (
    street_from_block,
    street_from_house_address,
    street_from_lane_address,
)
from beatlake.sources.spec import Field, Layout, Source, without

TWELVE_HOUR_DATE = DateFormat("M/d/yyyy h:m:s a")

ARVENPORT_FIELDS = (
    Field("ID", "record_id", "bigint"),
    Field("Case Number", "case_number"),
    Field("Date", "date_text"),
    Field("Block", "block"),
    Field("IUCR", "iucr"),
    Field("Primary Type", "primary_type"),
    Field("Description", "description"),
    Field("Location Description", "location_description"),
    Field("Arrest", "arrest", "boolean"),
    Field("Domestic", "domestic", "boolean"),
    Field("Beat", "beat"),
    Field("District", "district"),
    Field("Ward", "ward", "int"),
    Field("Community Area", "community_area", "int"),
    Field("FBI Code", "fbi_code"),
    Field("X Coordinate", "x_coordinate", "float"),
    Field("Y Coordinate", "y_coordinate", "float"),
    Field("Year", "report_year", "int"),
    Field("Updated On", "updated_on", "timestamp_ntz"),
    Field("Latitude", "latitude", "float"),
    Field("Longitude", "longitude", "float"),
    Field("Location", "location_text"),
)
ARVENPORT_2011_FIELDS = without(
    ARVENPORT_FIELDS, "district", "community_area", "updated_on"
)
ARVENPORT_EARLY_FIELDS = without(ARVENPORT_2011_FIELDS, "record_id")

ARVENPORT = Source(
    city="Arvenport",
    table="reports_a",
    fields=ARVENPORT_FIELDS,
    layouts=(
        Layout(
            "a18", ARVENPORT_EARLY_FIELDS, [str(year) for year in range(2003, 2011)]
        ),
        Layout("a19", ARVENPORT_2011_FIELDS, ["2011"]),
        Layout("a22", ARVENPORT_FIELDS),
    ),
    date_column="date_text",
    date_format=TWELVE_HOUR_DATE,
    common={
        "id": "case_number",
        "address": "block",
        "type": "primary_type",
        "description": "description",
        "status": "arrest",
        "area": "beat",
        "location": "location_description",
        "latitude": "latitude",
        "longitude": "longitude",
        "domestic": "domestic",
        "arrest": "arrest",
        "declared_year": "report_year",
    },
    street_parser=street_from_block,
    years=range(2001, 2022),
)

BEL_TARROW_FIELDS = (
    Field("DR_NO", "dr_no", "bigint"),
    Field("Date Rptd", "date_rptd"),
    Field("DATE OCC", "date_occ"),
    Field("TIME OCC", "time_occ", "int"),
    Field("AREA ", "area_code", "int"),
    Field("AREA NAME", "area_name"),
    Field("Rpt Dist No", "rpt_dist_no", "int"),
    Field("Class 1-2", "class_1_2", "int"),
    Field("Crm Cd", "crm_cd", "int"),
    Field("Crm Cd Desc", "crm_cd_desc"),
    Field("Mocodes", "mocodes"),
    Field("Vict Age", "vict_age", "int"),
    Field("Vict Sex", "vict_sex"),
    Field("Vict Descent", "vict_descent"),
    Field("Premis Cd", "premis_cd", "int"),
    Field("Premis Desc", "premis_desc"),
    Field("Weapon Used Cd", "weapon_used_cd", "int"),
    Field("Weapon Desc", "weapon_desc"),
    Field("Status", "status_code"),
    Field("Status Desc", "status_desc"),
    Field("Crm Cd 1", "crm_cd_1", "int"),
    Field("Crm Cd 2", "crm_cd_2", "int"),
    Field("Crm Cd 3", "crm_cd_3", "int"),
    Field("Crm Cd 4", "crm_cd_4", "int"),
    Field("LOCATION", "address"),
    Field("Cross Street", "cross_street"),
    Field("LAT", "lat", "float"),
    Field("LON", "lon", "float"),
)

BEL_TARROW = Source(
    city="Bel Tarrow",
    table="reports_b",
    fields=BEL_TARROW_FIELDS,
    layouts=(Layout("b28", BEL_TARROW_FIELDS),),
    date_column="date_occ",
    date_format=TWELVE_HOUR_DATE,
    common={
        "id": "dr_no",
        "address": "address",
        # The city publishes no offence groups, so the description serves as the type.
        "type": "crm_cd_desc",
        "description": "crm_cd_desc",
        "status": "status_desc",
        "area": "rpt_dist_no",
        "victim_age": "vict_age",
        "location": "premis_desc",
        "latitude": "lat",
        "longitude": "lon",
        "weapon": "weapon_desc",
        "victim_sex": "vict_sex",
        "victim_descent": "vict_descent",
        "clock": "time_occ",
    },
    street_parser=street_from_house_address,
    years=range(2010, 2022),
)

CORVANTH_FIELDS = (
    Field("GO Primary Key", "go_primary_key", "bigint"),
    Field("Council District", "council_district", "int"),
    Field("GO Highest Offense Desc", "go_highest_offense_desc"),
    Field("Highest NIBRS/UCR Offense Description", "nibrs_ucr_description"),
    Field("GO Report Date", "go_report_date"),
    Field("GO Location", "go_location"),
    Field("Clearance Status", "clearance_status"),
    Field("Clearance Date", "clearance_date"),
    Field("GO District", "go_district"),
    Field("GO Location Zip", "go_location_zip", "int"),
    Field("GO Census Tract", "go_census_tract", "float"),
    Field("GO X Coordinate", "go_x_coordinate", "int"),
    Field("GO Y Coordinate", "go_y_coordinate", "int"),
)

CORVANTH = Source(
    city="Corvanth",
    table="reports_c",
    fields=CORVANTH_FIELDS,
    layouts=(Layout("c13", CORVANTH_FIELDS),),
    date_column="go_report_date",
    date_format=DateFormat("d-MMM-yy"),
    common={
        "id": "go_primary_key",
        "address": "go_location",
        "type": "nibrs_ucr_description",
        "description": "go_highest_offense_desc",
        "status": "clearance_status",
        "area": "go_district",
    },
    street_parser=street_from_lane_address,
    years=range(2015, 2019),
)

CITIES = (ARVENPORT, BEL_TARROW, CORVANTH)

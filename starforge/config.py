"""Rule tables, table schemas and integrity rules of the service-request warehouse.

These are plain data so that a deployment can change them without touching the
operators.  Values that define the warehouse's meaning (borough spellings,
category keywords, length limits) are listed here once, in natural order.
"""

from __future__ import annotations

# Text that counts as "missing" once surrounding white space is removed.
# Matching is case-sensitive: 'n/a' and 'null' are real values.
NULL_TOKENS = ("", "NULL", "N/A")

# Raw borough spelling (after trimming and upper-casing) -> canonical name.
BOROUGH_NAMES = {
    "MANHATTAN": "Manhattan",
    "BROOKLYN": "Brooklyn",
    "QUEENS": "Queens",
    "BRONX": "Bronx",
    "STATEN ISLAND": "Staten Island",
    "STATEN_ISLAND": "Staten Island",
    "UNSPECIFIED": "Unknown",
}

# Canonical borough name -> two-letter code; every other name gets DEFAULT_BOROUGH_CODE.
BOROUGH_CODES = {
    "Manhattan": "MN",
    "Brooklyn": "BK",
    "Queens": "QN",
    "Bronx": "BX",
    "Staten Island": "SI",
    "Unknown": "UN",
}
DEFAULT_BOROUGH_CODE = "UN"

# A missing borough is treated as this raw value before canonicalization.
MISSING_BOROUGH = "Unspecified"

# Complaint categories: the first rule whose keyword occurs in the lower-cased
# complaint type wins; a type matching no rule is DEFAULT_CATEGORY.
CATEGORY_RULES = (
    ("Noise", ("noise",)),
    ("Parking", ("parking", "blocked driveway")),
    ("Sanitation", ("sanitation", "dirty", "rodent")),
    ("Infrastructure", ("water", "plumbing", "heating")),
    ("Transportation", ("street", "sidewalk", "traffic")),
    ("Vehicle", ("vehicle", "taxi")),
)
DEFAULT_CATEGORY = "Other"

# Fill value for a missing descriptor or status, and for a missing ZIP code.
UNKNOWN = "Unknown"

# Reasons a staging row is set aside, in the order they are tested.
REJECT_REASONS = ("missing_required", "duplicate_key", "bad_created_date", "out_of_range", "too_long")

# Columns a staging row must carry to be usable.
REQUIRED_COLUMNS = ("unique_key", "created_date", "complaint_type")

# Length limits (characters) applied to cleaned staging rows.
CLEAN_LENGTH_LIMITS = {"unique_key": 20, "status": 20, "complaint_type": 100, "location_type": 100}

# Coordinate ranges, inclusive.
LATITUDE_RANGE = (-90.0, 90.0)
LONGITUDE_RANGE = (-180.0, 180.0)

# The 22 columns of the raw staging extract, in delivery order.
STAGING_COLUMNS = (
    "src_order", "unique_key", "created_date", "closed_date", "agency", "agency_name",
    "complaint_type", "descriptor", "descriptor_2", "location_type", "incident_zip",
    "incident_address", "city", "borough", "council_district", "community_board",
    "latitude", "longitude", "status", "resolution_description",
    "resolution_action_updated_date", "open_data_channel_type",
)

# Star schema DDL (Spark types).
FACT_SCHEMA = (
    "request_id BIGINT, unique_key STRING, created_date TIMESTAMP_NTZ, closed_date TIMESTAMP_NTZ, "
    "complaint_type_id INT, borough_id INT, descriptor STRING, location_type STRING, "
    "incident_zip STRING, latitude DECIMAL(10,8), longitude DECIMAL(11,8), status STRING"
)
DIM_COMPLAINT_TYPE_SCHEMA = "complaint_type_id INT, complaint_type STRING, category STRING"
DIM_BOROUGH_SCHEMA = "borough_id INT, borough_name STRING, borough_code STRING"
DIM_DATE_SCHEMA = (
    "date_id INT, full_date DATE, year INT, month INT, day_of_week STRING, is_weekend BOOLEAN"
)

FACT_COLUMNS = tuple(f.split()[0] for f in FACT_SCHEMA.split(", "))

# Warehouse integrity rules, per table.
NOT_NULL_RULES = {
    "dim_complaint_type": ("complaint_type_id", "complaint_type", "category"),
    "dim_borough": ("borough_id", "borough_name", "borough_code"),
    "dim_date": ("date_id", "full_date", "year", "month", "day_of_week", "is_weekend"),
    "service_requests": ("request_id", "unique_key", "created_date", "status"),
}
UNIQUE_RULES = {
    "dim_complaint_type": ("complaint_type_id",),
    "dim_borough": ("borough_id",),
    "dim_date": ("date_id", "full_date"),
    "service_requests": ("request_id", "unique_key"),
}
# fact column -> (dimension table, dimension key)
FOREIGN_KEY_RULES = {
    "complaint_type_id": ("dim_complaint_type", "complaint_type_id"),
    "borough_id": ("dim_borough", "borough_id"),
}
LENGTH_RULES = {
    "service_requests": {"unique_key": 20, "location_type": 100, "incident_zip": 10, "status": 20},
    "dim_complaint_type": {"complaint_type": 100, "category": 50},
    "dim_borough": {"borough_name": 50, "borough_code": 2},
    "dim_date": {"day_of_week": 10},
}
RANGE_RULES = {
    "service_requests": {"latitude": LATITUDE_RANGE, "longitude": LONGITUDE_RANGE},
}

STAR_TABLES = ("dim_complaint_type", "dim_borough", "dim_date", "service_requests")

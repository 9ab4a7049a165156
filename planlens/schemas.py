"""Explicit schemas for the input tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

TEXT = StringType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
TIMESTAMP = TimestampType()
VARIANT = VariantType()


def struct_of(**fields: DataType) -> StructType:
    """Build a struct type with nullable fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def array_of_structs(**fields: DataType) -> ArrayType:
    """Build an array type whose elements are structs with nullable fields."""
    return ArrayType(struct_of(**fields))


PLAN_COLUMNS = {
    "plan_id": TEXT,
    "plan_name": TEXT,
    "premium": DOUBLE,
    "metal_level": TEXT,
    "plan_type": TEXT,
    "design_type": TEXT,
    "issuer": struct_of(id=TEXT, name=TEXT),
    "hsa_eligible": BOOLEAN,
    "quality_rating": INT,
    "notes": TEXT,
}

BENEFIT_COLUMNS = {
    "plan_id": TEXT,
    "plan_name": TEXT,
    "premium": DOUBLE,
    "benefit_type": TEXT,
    "benefit_name": TEXT,
    "covered": BOOLEAN,
    "network_tier": TEXT,
    "copay": DOUBLE,
    "coinsurance_rate": DOUBLE,
    "display_string": TEXT,
}

DEDUCTIBLE_COLUMNS = {
    "plan_id": TEXT,
    "network_tier": TEXT,
    "deductible_type": TEXT,
    "deductible_amount": DOUBLE,
    "family_cost": TEXT,
    "display_string": TEXT,
}

TABLE_SCHEMAS = {
    "searches": struct_of(
        search_id=LONG,
        fips=TEXT,
        state=TEXT,
        zipcode=TEXT,
        year=INT,
        requested_at=TIMESTAMP,
    ),
    "raw_pages": struct_of(
        search_id=LONG,
        page_no=INT,
        page_offset=LONG,
        http_status=INT,
        body=TEXT,
        fetched_at=TIMESTAMP,
    ),
    "stored_plans": struct_of(search_id=LONG, plan_pos=INT, **PLAN_COLUMNS),
    "stored_benefits": struct_of(search_id=LONG, **BENEFIT_COLUMNS),
    "stored_deductibles": struct_of(search_id=LONG, **DEDUCTIBLE_COLUMNS),
    "csv_files": struct_of(search_id=LONG, file_name=TEXT, csv_text=TEXT),
}

# Composite keys shared across tables. A place-year is a location in one plan year; a listing is a
# plan as returned by one search.
PAGE_KEY = ("search_id", "page_no")
LISTING_KEY = ("search_id", "plan_id")
PLAN_YEAR_KEY = ("year", "plan_id")
PLACE_KEY = ("fips", "state", "zipcode")
PLACE_YEAR_KEY = (*PLACE_KEY, "year")

# Output columns used to describe a stored plan in query results.
LISTING_COLUMNS = (
    "search_id",
    "plan_pos",
    "plan_id",
    "plan_name",
    "premium",
    "metal_level",
    "plan_type",
    "design_type",
)

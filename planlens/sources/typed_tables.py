"""Build the typed plans, benefits and deductibles tables from a single parse of the pages.

Both the warehouse load and the streaming ingest write these tables.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from planlens.schemas import (
    VARIANT,
    BENEFIT_COLUMNS,
    DEDUCTIBLE_COLUMNS,
    INT,
    LONG,
    PAGE_KEY,
    PLAN_COLUMNS,
    TEXT,
    struct_of,
)
from planlens.sources.flatten import (
    BENEFITS_SCHEMA,
    DEDUCTIBLES_SCHEMA,
    TEXT_KEYS,
    benefit_rows,
    decode_for_tables,
    deductible_rows,
)
from planlens.sources.pages import plan_cells

# Maps plan column names to their JSON keys where the two differ.
JSON_KEYS = {"plan_id": "id", "plan_name": "name", "plan_type": "type"}

PLAN_FIELDS = struct_of(
    **{JSON_KEYS.get(name, name): dtype for name, dtype in PLAN_COLUMNS.items()}
    | {"id": VARIANT},
    benefits=BENEFITS_SCHEMA,
    deductibles=DEDUCTIBLES_SCHEMA,
)

TYPED_TABLE_SCHEMAS = {
    "plans": struct_of(
        search_id=LONG,
        page_no=INT,
        plan_pos=INT,
        **PLAN_COLUMNS,
        other_keys=MapType(TEXT, TEXT),
    ),
    "benefits": struct_of(search_id=LONG, page_no=INT, **BENEFIT_COLUMNS),
    "deductibles": struct_of(search_id=LONG, page_no=INT, **DEDUCTIBLE_COLUMNS),
}


def decode_plan_fields(raw_pages: DataFrame) -> DataFrame:
    """Decode pages with the ``PLAN_FIELDS`` schema, preserving the JSON type of each plan ``id``."""
    return decode_for_tables(raw_pages, PLAN_FIELDS, TEXT_KEYS - {"id"})


def plans_with_other_keys() -> Column:
    """Return the plans of a page decoded with ``PLAN_FIELDS``, adding ``other_keys`` to each."""

    def add_other_keys(plan: Column, cells: Column) -> Column:
        other_keys = F.map_filter(cells, lambda key, _: ~key.isin(*PLAN_FIELDS.names))
        return plan.withField("other_keys", other_keys)

    return F.zip_with("plans", plan_cells(), add_other_keys)


def select_typed_plans(plans: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` and the typed ``PLAN_COLUMNS`` from rows with ``PLAN_FIELDS``."""
    typed_cols = (
        F.col(JSON_KEYS.get(name, name)).cast(dtype).alias(name)
        for name, dtype in PLAN_COLUMNS.items()
    )
    return plans.select(*passthrough_cols, *typed_cols)


def build_typed_tables(
    plans: DataFrame, *passthrough_cols: str
) -> dict[str, DataFrame]:
    """Build the ``TYPED_TABLE_SCHEMAS`` tables from one row per plan, plus ``passthrough_cols``."""
    return {
        "plans": select_typed_plans(
            plans, *PAGE_KEY, *passthrough_cols, "plan_pos", "other_keys"
        ),
        "benefits": benefit_rows(plans, *PAGE_KEY, *passthrough_cols),
        "deductibles": deductible_rows(plans, *PAGE_KEY, *passthrough_cols),
    }

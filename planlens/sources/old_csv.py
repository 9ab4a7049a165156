"""Import CSV files from legacy single-place runs, stored one file per row in ``csv_files``.

The legacy loader omitted the last page from its benefit and deductible files and duplicated the
earlier pages. Its plan files are complete, with the benefits nested in a single cell.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from planlens import codes
from planlens.functions import csv_text
from planlens.functions.columns import evaluate_once
from planlens.functions.python_literals import parse_list_literal
from planlens.schemas import BENEFIT_COLUMNS, DEDUCTIBLE_COLUMNS, INT, DOUBLE, TEXT
from planlens.session import run_concurrently
from planlens.sinks.files import write_parquet
from planlens.sources.flatten import (
    BENEFITS_SCHEMA,
    TEXT_DEDUCTIBLES_SCHEMA,
    benefit_rows,
)
from planlens.sources.typed_tables import PLAN_FIELDS
from planlens.storage import cached

PLAN_COLUMNS = {"id": TEXT, "name": TEXT, "premium": DOUBLE, "benefits": TEXT}
QUARANTINE_COLUMNS = ("search_id", "file_name", "record_no", "problem", "record")


def read_records(
    csv_files: DataFrame, name: str, columns: dict[str, DataType]
) -> DataFrame:
    """Parse the ``<name>.csv`` files into rows with ``QUARANTINE_COLUMNS`` and typed ``columns``.

    Columns are resolved against each file's header, and missing columns are null. ``problem`` is
    null unless the record's field count differs from the header's.
    """
    files = csv_files.filter(F.col("file_name") == f"{name}.csv").withColumn(
        "header", evaluate_once(csv_text.parse_header(F.col("csv_text")))
    )
    column_positions = (
        F.array_position("header", column).cast("int").alias(column)
        for column in columns
    )
    records = (
        files.withColumns(
            {"place": F.struct(*column_positions), "n_fields": F.size("header")}
        )
        .select(
            "*",
            F.posexplode(csv_text.split_records(F.col("csv_text"))).alias(
                "record_no", "record"
            ),
        )
        .filter(F.col("record_no") > 0)
        .withColumn("fields", evaluate_once(csv_text.split_fields(F.col("record"))))
        .withColumn(
            "problem",
            F.when(F.size("fields") != F.col("n_fields"), "wrong_field_count"),
        )
    )
    cells = records.withColumns(
        {
            column: csv_text.unquote(F.get("fields", F.col("place")[column] - 1))
            for column in columns
        }
    )
    return cells.select(
        *QUARANTINE_COLUMNS,
        *(
            csv_text.parse_cell(F.col(column), dtype).alias(column)
            for column, dtype in columns.items()
        ),
    )


def _clear_valid_record_text(records: DataFrame) -> DataFrame:
    return records.withColumn(
        "record", F.when(F.col("problem").isNotNull(), F.col("record"))
    )


def _filter_valid_records(records: DataFrame) -> DataFrame:
    return records.filter(F.col("problem").isNull())


def _filter_malformed_records(records: DataFrame) -> DataFrame:
    return records.filter(F.col("problem").isNotNull()).select(*QUARANTINE_COLUMNS)


def import_old_csv_files(
    csv_files: DataFrame, out_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write the typed, deduplicated ``benefits`` and ``deductibles`` tables.

    Malformed records are written to ``quarantine/benefits`` and ``quarantine/deductibles``.
    """

    def import_table(name: str, columns: dict[str, DataType], table: str) -> DataFrame:
        with cached(
            _clear_valid_record_text(read_records(csv_files, name, columns))
        ) as records:
            write_parquet(
                _filter_malformed_records(records), f"{out_dir}/quarantine/{table}"
            )
            rows = (
                _filter_valid_records(records).select("search_id", *columns).distinct()
            )
            return write_parquet(rows, f"{out_dir}/{table}")

    benefits, deductibles = run_concurrently(
        csv_files.sparkSession,
        partial(import_table, codes.BENEFITS_CSV, BENEFIT_COLUMNS, "benefits"),
        partial(import_table, codes.DEDUCTIBLES_CSV, DEDUCTIBLE_COLUMNS, "deductibles"),
    )
    return benefits, deductibles


def recover_benefits_from_plans_csv(csv_files: DataFrame, out_dir: str) -> DataFrame:
    """Write ``recovered_benefits``, including last pages, from the plan files' nested cells.

    Records that cannot be parsed are written to ``quarantine/plans``.
    """
    parse_error = F.when(F.col("benefits").isNull(), "unreadable_benefits")
    plans = (
        read_records(csv_files, codes.PLANS_CSV, PLAN_COLUMNS)
        .withColumn("benefits", parse_list_literal(F.col("benefits"), BENEFITS_SCHEMA))
        .withColumn("problem", F.coalesce("problem", parse_error))
    )
    with cached(_clear_valid_record_text(plans)) as records:
        write_parquet(_filter_malformed_records(records), f"{out_dir}/quarantine/plans")
        rows = benefit_rows(_filter_valid_records(records), "search_id")
        return write_parquet(rows, f"{out_dir}/recovered_benefits")


def read_plan_records(csv_files: DataFrame) -> DataFrame:
    """Parse the plan files into rows with ``QUARANTINE_COLUMNS`` and all ``PLAN_FIELDS``.

    The raw ``record`` text is kept only for rows with a ``problem``.
    """
    array_schemas = {
        "benefits": BENEFITS_SCHEMA,
        "deductibles": TEXT_DEDUCTIBLES_SCHEMA,
    }
    # Integers were written as floats (4.0) in columns that had missing values.
    type_overrides = dict.fromkeys(("id", "issuer", *array_schemas), TEXT) | {
        "quality_rating": DOUBLE
    }
    columns = {field.name: field.dataType for field in PLAN_FIELDS} | type_overrides
    issuers = parse_list_literal(
        F.concat(F.lit("["), "issuer", F.lit("]")),
        ArrayType(PLAN_FIELDS["issuer"].dataType),
    )
    parsed_cols = {
        name: parse_list_literal(F.col(name), schema, True)
        for name, schema in array_schemas.items()
    }
    parsed_cols |= {
        "issuer": F.get(issuers, 0),
        "quality_rating": F.col("quality_rating").try_cast(INT),
    }
    parse_errors = (
        F.when(F.isnull(name), f"unreadable_{name}") for name in array_schemas
    )
    plans = read_records(csv_files, codes.PLANS_CSV, columns).withColumns(parsed_cols)
    return _clear_valid_record_text(
        plans.withColumn("problem", F.coalesce("problem", *parse_errors))
    )

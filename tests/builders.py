"""Test data builders. All plans, locations and responses are synthetic."""

import csv
import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from planlens import codes
from planlens.schemas import TABLE_SCHEMAS

BASE_TIME = datetime(2025, 5, 1, tzinfo=timezone.utc)


def timestamp_at(minutes: float = 0, days: int = 0) -> datetime:
    return BASE_TIME + timedelta(days=days, minutes=minutes)


def sharing(
    copay: object = 20, rate: object = 0, tier: str = codes.IN_NETWORK, **keys
) -> dict:
    fields = {"network_tier": tier, "copay_amount": copay, "coinsurance_rate": rate}
    return fields | {"display_string": f"${copay}"} | keys


def make_benefit(
    benefit_type: str = codes.MENTAL_OUTPATIENT, covered: object = True, **keys
) -> dict:
    return {
        "type": benefit_type,
        "name": "Care",
        "covered": covered,
        "cost_sharings": [sharing()],
    } | keys


def make_deductible(amount: object = 1500, **keys) -> dict:
    fields = {"network_tier": codes.IN_NETWORK, "type": "Medical", "amount": amount}
    return fields | {"family_cost": "Individual"} | keys


def make_plan(plan_id: object, premium: object = 100.0, **keys) -> dict:
    nested_fields = {"benefits": [make_benefit()], "deductibles": [make_deductible()]}
    return (
        {"id": plan_id, "name": f"Plan {plan_id}", "premium": premium}
        | nested_fields
        | keys
    )


def body(plans: list, total: object = None) -> str:
    return json.dumps({"plans": plans, "total": len(plans) if total is None else total})


def make_page(
    search_id: int, page_no: int, payload: str | None, offset: int = 0, **columns
) -> dict:
    key = {"search_id": search_id, "page_no": page_no, "page_offset": offset}
    return (
        key
        | {"http_status": 200, "body": payload, "fetched_at": timestamp_at(page_no)}
        | columns
    )


def search(search_id: int, **columns) -> dict:
    defaults = {"fips": "00001", "state": "AA", "zipcode": "00010", "year": 2025}
    return (
        {"search_id": search_id, "requested_at": timestamp_at(days=search_id)}
        | defaults
        | columns
    )


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema; omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write the given tables to a data directory; all other tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    arrow_table = (frame.select(*columns) if columns else frame).toArrow()
    rows = zip(*(column.to_pylist() for column in arrow_table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_csv(csv_dir: str) -> tuple[list[str], list[list[str]]]:
    """Read the header and sorted records of a CSV output directory without Spark."""
    headers, records = set(), []
    for path in Path(csv_dir).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            header, *file_records = csv.reader(csv_file)
        headers.add(tuple(header))
        records += file_records
    (header,) = headers
    return list(header), sorted(records)


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

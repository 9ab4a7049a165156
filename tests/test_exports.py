"""Tests for the wide plans table and the CSV exports."""

import json

import pytest

from planlens.jobs import analyse, flatten, load
from planlens.sinks import files
from planlens.sinks.files import write_csv
from planlens.sources.wide_plans import drop_columns, plans_table
from planlens.storage import measured
from tests.builders import (
    body,
    make_page,
    make_plan,
    read_csv,
    rows_of,
    settings,
    table,
    write_tables,
)

CSV_EDGE_CASE_STRINGS = [
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "\r",
    "back\\slash\\",
    '\\"',
    " pad ",
    "#",
    "安",
]


def make_raw_pages_df(spark, *plans_per_page):
    rows = [
        make_page(1, page_no, body(plans))
        for page_no, plans in enumerate(plans_per_page)
    ]
    return table(spark, "raw_pages", reversed(rows))


def to_csv_cell(value: object) -> str:
    if isinstance(value, bool):
        return str(value).lower()
    return "" if value is None else str(value)


def test_special_characters_round_trip_through_csv(spark, out_dir):
    write_csv(
        spark.createDataFrame(
            [(text, 1) for text in CSV_EDGE_CASE_STRINGS], "text string, n int"
        ),
        out_dir,
    )
    assert read_csv(out_dir) == (
        ["text", "n"],
        sorted([text, "1"] for text in CSV_EDGE_CASE_STRINGS),
    )


def test_compression_can_be_disabled_for_large_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "MAX_PLAIN_SOURCE_BYTES", 0)
    df = measured(spark.range(1))
    write_csv(df, f"{tmp_path}/argument", compression="none")
    with settings(spark, {files.CSV_COMPRESSION_CONF: "none"}):
        write_csv(df, f"{tmp_path}/setting")
    assert (
        read_csv(f"{tmp_path}/argument")
        == read_csv(f"{tmp_path}/setting")
        == (["id"], [["0"]])
    )


def test_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep")
    for path in (tmp_path, notes_path):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(path))
    assert notes_path.read_text() == "keep"


def test_nested_columns_are_written_as_json(spark, out_dir):
    df = spark.sql(
        "SELECT array(1, 2) AS `a.b`, named_struct('id', 'x') AS issuer, 3 AS `c.d`"
    )
    write_csv(df, out_dir)
    assert read_csv(out_dir) == (
        ["a.b", "issuer", "c.d"],
        [["[1,2]", '{"id":"x"}', "3"]],
    )


@pytest.mark.parametrize(
    ("job", "folder"),
    [
        (flatten.export_benefits, "benefit_info"),
        (flatten.export_deductibles, "deductibles_df"),
        (analyse.mental_health_report, "mental_health_report"),
    ],
)
def test_export_writes_returned_rows_and_overwrites_previous_output(
    spark, job, folder, odd_dir, empty_dir, out_dir
):
    result_df = job(spark, odd_dir, out_dir)
    expected_records = sorted(
        [to_csv_cell(value) for value in row] for row in rows_of(result_df)
    )
    assert read_csv(f"{out_dir}/{folder}") == (result_df.columns, expected_records)

    job(spark, empty_dir, out_dir)
    assert read_csv(f"{out_dir}/{folder}") == (result_df.columns, [])


def test_stored_deductibles_match_export(spark, odd_dir, out_dir):
    load.store_plan_tables(spark, odd_dir, out_dir)
    stored_df = spark.read.parquet(f"{out_dir}/stored/stored_deductibles.parquet")
    assert rows_of(stored_df) == rows_of(flatten.export_deductibles(spark, odd_dir))


def test_plans_export_includes_all_keys_in_first_seen_order(spark, tmp_path, out_dir):
    first_plan = {"name": "Elm", "id": "A", "premium": "12", "rating.source": None}
    second_plan = make_plan("B", issuer={"name": "Oak", "id": "1"}, **{"odd`key": True})
    pages = [
        make_page(1, 2, body([second_plan])),
        make_page(1, 1, body([first_plan, 5])),
    ]
    flatten.export_plans(spark, write_tables(tmp_path, {"raw_pages": pages}), out_dir)

    header, records = read_csv(f"{out_dir}/plans_df")
    assert header == ["search_id", "page_no", "plan_pos", *(first_plan | second_plan)]
    elm_row, non_object_row, oak_row = (dict(zip(header, record)) for record in records)
    assert (elm_row["name"], elm_row["premium"], elm_row["benefits"]) == ("Elm", "", "")
    assert not any(non_object_row[key] for key in header[3:])
    assert (oak_row["issuer"], oak_row["odd`key"]) == (
        '{"name":"Oak","id":"1"}',
        "true",
    )
    assert json.loads(oak_row["benefits"]) == second_plan["benefits"]


def test_explicit_columns_skip_schema_discovery(spark):
    plans_df = plans_table(
        make_raw_pages_df(spark, [make_plan("A", Name="clash")]), ["premium", "unknown"]
    )
    assert rows_of(plans_df) == [(1, 0, 0, 100.0, None)]


@pytest.mark.parametrize("key", ["Name", "search_id", "PLAN_POS"])
def test_rejects_column_name_collisions(spark, key):
    with pytest.raises(ValueError, match=key):
        plans_table(make_raw_pages_df(spark, [make_plan("A")], [{key: 1}]))


def test_dropped_keys_do_not_cause_name_collisions(spark):
    pages_df = make_raw_pages_df(spark, [{"name": "a", "Name": "b", "search_id": 1}])
    assert plans_table(pages_df, drop=["Name", "search_id", "unknown"]).columns[3:] == [
        "name"
    ]


def test_exports_any_number_of_keys(spark, tmp_path, out_dir):
    wide_plan = {f"key {i}": i for i in range(10_001)}
    data_dir = write_tables(
        tmp_path, {"raw_pages": [make_page(1, 1, body([wide_plan]))]}
    )
    assert rows_of(flatten.export_plans(spark, data_dir, out_dir), "n_filled") == [
        (len(wide_plan),)
    ]
    header, (cells,) = read_csv(f"{out_dir}/plans_df")
    assert dict(zip(header[3:], map(int, cells[3:]))) == wide_plan


def test_drop_columns_requires_exact_name_match(spark):
    df = spark.sql(
        "SELECT 1 AS Name, 2 AS `a.b`, named_struct('b', 3) AS a, 4 AS `c.d`"
    )
    assert drop_columns(df).columns == df.columns
    assert drop_columns(df, ["name", "a.b", "unknown"]).columns == ["Name", "a", "c.d"]

"""Compare the archive with a pure-Python parse of its sources. Malformed records are synthetic."""

import ast
import re

from planlens.jobs.load import backfill_plan_archive
from planlens.schemas import DOUBLE, TABLE_SCHEMAS
from planlens.sinks import archive
from planlens.sinks.stored import write_stored_tables
from planlens.sources import pages
from planlens.sources.tables import STORED_TABLES
from tests.builders import body, make_page, make_plan, read_rows, rows_of, write_tables
from tests.test_old_csv import (
    to_csv_text,
    get_typed_field,
    read_well_formed_records,
    parse_cell,
)
from tests.test_pages import read_valid_pages

NESTED_COLUMNS = ("benefits", "deductibles")


def parse_nested_plans(data_dir: str):
    for (search_id, _), response in read_valid_pages(data_dir).items():
        yield from (("pages", search_id, document) for document in response["plans"])
    for search_id, cells in read_well_formed_records(data_dir, "plans_df"):
        try:
            nested_fields = {
                key: ast.literal_eval(cells.get(key) or "[]") for key in NESTED_COLUMNS
            }
        except (SyntaxError, ValueError):
            continue
        yield "csv", search_id, cells | nested_fields | {
            "premium": parse_cell(cells.get("premium"), DOUBLE)
        }


def read_plan_occurrences(data_dir: str):
    for origin, search_id, document in parse_nested_plans(data_dir):
        benefits = get_typed_field(document, "benefits", list) or []
        n_benefits = sum(
            len(get_typed_field(item, "cost_sharings", list) or []) for item in benefits
        )
        n_deductibles = len(get_typed_field(document, "deductibles", list) or [])
        plan_id = get_typed_field(document, "id", str)
        premium = get_typed_field(document, "premium", int, float)
        yield search_id, plan_id, origin, premium, n_benefits, n_deductibles

    distinct_rows = {name: {} for name in STORED_TABLES[1:]}
    for name, rows_by_listing in distinct_rows.items():
        for row in read_rows(data_dir, name):
            dedup_key = tuple((row | {"plan_name": None, "premium": None}).values())
            rows_by_listing.setdefault((row["search_id"], row["plan_id"]), set()).add(
                dedup_key
            )
    for row in sorted(
        read_rows(data_dir, "stored_plans"), key=lambda row: row["plan_pos"]
    ):
        listing_key = row["search_id"], row["plan_id"]
        counts = (
            len(rows_by_listing.get(listing_key, ()))
            for rows_by_listing in distinct_rows.values()
        )
        yield *listing_key, "stored", row["premium"], *counts


def test_each_search_uses_highest_priority_origin(spark, data_dir):
    origins, expected = {}, {}
    for row in read_plan_occurrences(data_dir):
        search_id, plan_id, origin, *_ = row
        if plan_id and origins.setdefault(search_id, origin) == origin:
            expected.setdefault((search_id, plan_id), row)
    assert rows_of(backfill_plan_archive(spark, data_dir)) == sorted(expected.values())


def test_preserves_stored_schemas_and_quarantines_invalid_records(
    spark, tmp_path, out_dir
):
    csv_text = to_csv_text(
        ["id", "issuer", "quality_rating", "benefits"],
        ["C", "{'id': '7', 'name': 'Oak'}", "4.0", "5"],
        ["D", "", "", "[cut"],
        ["too short"],
    )
    tables = {
        "raw_pages": [
            make_page(1, 1, body([make_plan("A"), make_plan("A", 5)])),
            make_page(2, 1, body([make_plan(7)])),
        ]
        + [make_page(3, 1, "<html>")] * 2,
        "csv_files": [
            {"search_id": 2, "file_name": "plans_df.csv", "csv_text": csv_text}
        ],
        "stored_plans": [
            {"search_id": i, "plan_pos": 0, "plan_id": "S"} for i in (1, 2, 3)
        ],
        "stored_benefits": [
            {"search_id": 3, "plan_id": plan_id, "premium": 1.0} for plan_id in "SSX"
        ],
    }
    assert rows_of(
        backfill_plan_archive(spark, write_tables(tmp_path, tables), out_dir)
    ) == [
        (1, "A", "pages", 100.0, 1, 1),
        (2, "C", "csv", None, 0, 0),
        (3, "S", "stored", None, 1, 0),
    ]
    archive_dfs = [
        spark.read.parquet(f"{out_dir}/archive/{name}.parquet")
        for name in STORED_TABLES
    ]
    assert [df.drop("origin").schema for df in archive_dfs] == [
        TABLE_SCHEMAS[n] for n in STORED_TABLES
    ]
    csv_plans_df = archive_dfs[0].filter("origin = 'csv'")
    assert rows_of(csv_plans_df, "issuer.name", "quality_rating") == [("Oak", 4)]
    assert rows_of(
        spark.read.parquet(f"{out_dir}/archive/quarantine").drop("content")
    ) == [
        (2, "csv", "unreadable_benefits"),
        (2, "csv", "wrong_field_count"),
        (2, "pages", "no_plan_id"),
        (3, "pages", "malformed"),
        (3, "stored", "benefit_of_no_plan"),
    ]


def test_shuffles_only_duplicated_or_inconsistent_listings(
    spark, tmp_path, as_on_a_cluster, monkeypatch, capsys
):
    def make_stored_row(plan_id: str, copay: int, plan_name: str = "Oak") -> dict:
        return {
            "search_id": 1,
            "plan_id": plan_id,
            "plan_name": plan_name,
            "copay": copay,
        }

    def capture_and_write(tables, *args):
        output_dfs.extend(tables)
        return write_stored_tables(tables, *args)

    output_dfs = []
    monkeypatch.setattr(archive, "write_stored_tables", capture_and_write)
    benefits = [make_stored_row("A", 1), make_stored_row("B", 1)] + [
        make_stored_row("C", copay) for copay in range(200)
    ]
    tables = {
        "raw_pages": [
            make_page(2, 1, body([make_plan(f"P{n % 200}") for n in range(201)]))
        ],
        "stored_plans": [
            make_stored_row(plan_id, 0) | {"plan_pos": n}
            for n, plan_id in enumerate("ABC")
        ],
        "stored_benefits": [
            make_stored_row("A", 1),
            make_stored_row("B", 1, "Elm"),
            *benefits[2:],
            make_stored_row("A", 1),
        ],
    }
    backfill_plan_archive(spark, write_tables(tmp_path, tables))
    written_rows = output_dfs[1].collect()
    stored_rows = [
        (r.plan_id, r.plan_name, r.copay) for r in written_rows if r.origin == "stored"
    ]
    assert sorted(stored_rows) == [
        (row["plan_id"], "Oak", row["copay"]) for row in benefits
    ]
    assert len(written_rows) == len(benefits) + 200

    output_dfs[1].explain("formatted")
    plan_tree, node_details = capsys.readouterr().out.split("\n\n", 1)
    shuffle_stages = re.findall(
        r"ShuffleQueryStage \((\d+)\), Statistics\(.*rowCount=([\d.E+]+)", plan_tree
    )
    payload_stage_ids = re.findall(
        r"\((\d+)\) ShuffleQueryStage\nOutput.*(?:copay|benefits|first)#", node_details
    )
    assert (
        0
        < sum(
            float(n_rows)
            for stage_id, n_rows in shuffle_stages
            if stage_id in payload_stage_ids
        )
        < 10
    )


def test_pages_are_parsed_in_one_pass(spark, tmp_path, monkeypatch):
    parse_calls = []
    original_parsed_body = pages._parsed_body
    monkeypatch.setattr(
        pages,
        "_parsed_body",
        lambda schema: parse_calls.append(1) or original_parsed_body(schema),
    )
    responses = [
        make_page(1, 1, body([make_plan("A")])),
        make_page(1, 2, "cut"),
        make_page(1, 3, body([make_plan("B")]), 25),
    ]
    backfill_plan_archive(
        spark, write_tables(tmp_path, {"raw_pages": responses}), f"{tmp_path}/out"
    )
    plans_df = spark.read.parquet(f"{tmp_path}/out/archive/stored_plans.parquet")
    assert (
        rows_of(plans_df, "plan_id", "plan_pos") == [("A", 0), ("B", 1)]
        and len(parse_calls) == 1
    )

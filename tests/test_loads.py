"""Tests that loads into persistent tables are idempotent, incremental, order-independent and atomic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from planlens.sinks.batches import BatchTable
from planlens.sinks.current import CurrentBenefits, CurrentPlans
from planlens.sinks.warehouse import Warehouse
from planlens.sources.tables import read_tables
from planlens.sql_definitions import sql_definitions
from tests.builders import (
    timestamp_at,
    body,
    make_page,
    make_plan,
    rows_of,
    search,
    settings,
    table,
)
from tests.comparing import assert_tables_equal, query_arrow_table


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def stop_while_writing(monkeypatch):
    """Return a function that makes the next write to a table crash, leaving uncommitted files."""
    original_write = BatchTable.write

    def inject_crash(path_suffix: str) -> None:
        def write_then_crash(self, rows, batch):
            original_write(self, rows, batch)
            if self.path.endswith(path_suffix):
                Path(self.folder(batch), "_SUCCESS").unlink()
                monkeypatch.setattr(BatchTable, "write", original_write)
                raise SimulatedCrash

        monkeypatch.setattr(BatchTable, "write", write_then_crash)

    return inject_crash


def test_warehouse_loads_search_only_when_complete(spark, out_dir, stop_while_writing):
    searches_df = table(
        spark, "searches", [search(1), search(2, state=""), search(3, state=None)]
    )
    early_pages = [
        make_page(
            1,
            1,
            body([make_plan("A", telehealth=True), make_plan(7), make_plan("B", "12")]),
        ),
        make_page(2, 1, body([make_plan("C")], 2)),
        make_page(9, 1, body([make_plan("unknown search")])),
    ]
    late_pages = [
        make_page(2, 2, body([make_plan("D")], 2), offset=1),
        make_page(3, 1, body([make_plan("E")])),
    ]
    warehouse = Warehouse(spark, out_dir)

    warehouse.load(searches_df, table(spark, "raw_pages", early_pages))
    assert rows_of(warehouse.read("plans"), "plan_id", "other_keys") == [
        ("A", [("telehealth", "true")])
    ]
    rejected_rows = rows_of(warehouse.read("rejected_plans"), "reason", "plan_json")
    assert [(reason, plan_json[:9]) for reason, plan_json in rejected_rows] == [
        ("id_not_a_string", '{"id":7,"'),
        ("premium_not_a_number", '{"id":"B"'),
    ]

    all_pages_df = table(spark, "raw_pages", early_pages + late_pages + late_pages)
    stop_while_writing("deductibles")
    with pytest.raises(SimulatedCrash):
        warehouse.load(searches_df, all_pages_df)
    assert rows_of(warehouse.read("benefits"), "plan_id") == [("A",)]

    for _ in range(2):
        warehouse.load(searches_df, all_pages_df)
    for name in ("plans", "benefits", "deductibles"):
        assert rows_of(warehouse.read(name), "plan_id") == [
            ("A",),
            ("C",),
            ("D",),
            ("E",),
        ]
    assert rows_of(warehouse.read("plans", 2025, ""), "plan_id") == [("C",), ("D",)]
    assert rows_of(warehouse.read("plans", 2025, "AA"), "plan_id") == [("A",)]
    assert warehouse.read("plans", 2024).isEmpty()


def test_plan_upserts_are_order_independent(spark, odd_dir, out_dir):
    searches_df, plans_df, pages_df = read_tables(
        spark, odd_dir, "searches", "stored_plans", "raw_pages"
    )
    current_plans = CurrentPlans(spark, out_dir)
    current_plans.merge_pages(searches_df, pages_df.filter("page_no > 3"))
    current_plans.merge_stored(searches_df, plans_df.filter("plan_pos > 2"))
    current_plans.merge_pages(searches_df, pages_df.filter("page_no <= 4"))
    current_plans.merge_stored(searches_df, plans_df)
    expected = query_arrow_table(odd_dir, sql_definitions()["upsert_current_plans"])
    assert_tables_equal(current_plans.read().toArrow(), expected)


def test_merge_is_atomic_and_rewrites_only_affected_year_partitions(
    spark, out_dir, stop_while_writing
):
    searches_df = table(spark, "searches", [search(1, year=2024), search(2), search(3)])
    stored_rows = [
        {"search_id": i, "plan_pos": 0, "plan_id": "A", "premium": 10.0} for i in (1, 2)
    ]
    pages_df = table(
        spark,
        "raw_pages",
        [make_page(3, 1, body([make_plan("A", None), make_plan("B", 30)]))],
    )
    current_plans = CurrentPlans(spark, out_dir)
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        current_plans.merge_stored(
            searches_df, table(spark, "stored_plans", stored_rows)
        )
    rows_before_crash = rows_of(current_plans.read())
    assert len(rows_before_crash) == 2

    stop_while_writing("out")
    with pytest.raises(SimulatedCrash):
        current_plans.merge_pages(searches_df, pages_df)
    assert rows_of(current_plans.read()) == rows_before_crash

    current_plans.merge_pages(searches_df, pages_df)
    assert rows_of(
        current_plans.read(), "year", "plan_id", "premium", "first_seen", "last_seen"
    ) == [
        (2024, "A", 10.0, timestamp_at(days=1), timestamp_at(days=1)),
        (2025, "A", None, timestamp_at(days=2), timestamp_at(days=3)),
        (2025, "B", 30.0, timestamp_at(days=3), timestamp_at(days=3)),
    ]
    assert [folder.name for folder in Path(out_dir, "batch=2").glob("year=*")] == [
        "year=2025"
    ]


def test_newer_complete_search_replaces_only_its_place_and_year(
    spark, out_dir, stop_while_writing
):
    zipcodes = {1: "a", 2: "b", 3: "c", 4: "a", 5: "b", 6: "c", 0: "c"}
    searches_df = table(
        spark, "searches", [search(i, zipcode=z) for i, z in zipcodes.items()]
    )
    stored_rows = [
        {"search_id": i, "plan_id": plan_id}
        for i in (1, 2, 3)
        for plan_id in ("A", "gone")
    ]
    stored_df = table(spark, "stored_benefits", stored_rows)
    page_rows = [
        make_page(4, 1, body([make_plan("A")])),
        make_page(5, 1, body([make_plan("incomplete")], 2)),
        make_page(6, 1, body([make_plan("without rows", benefits=[])])),
        make_page(0, 1, body([make_plan("older")])),
    ]
    pages_df = table(spark, "raw_pages", page_rows)
    current_benefits = CurrentBenefits(spark, out_dir)
    current_benefits.replace(searches_df, pages_df.limit(0), stored_df)

    stop_while_writing("out")
    with pytest.raises(SimulatedCrash):
        current_benefits.replace(searches_df, pages_df)
    assert current_benefits.read().count() == 6

    for reloaded_df in (None, stored_df):
        current_benefits.replace(searches_df, pages_df, reloaded_df)
        assert rows_of(
            current_benefits.read(), "zipcode", "plan_id", "origin", "copay"
        ) == [
            ("a", "A", "pages", 20.0),
            ("b", "A", "stored", None),
            ("b", "gone", "stored", None),
            ("c", "A", "stored", None),
            ("c", "gone", "stored", None),
        ]


def test_late_arriving_page_of_current_search_is_loaded(spark, out_dir):
    searches_df = table(spark, "searches", [search(1)])
    page_rows = [
        make_page(1, 2, body([make_plan("B")], "no total"), offset=1),
        make_page(1, 1, body([make_plan("A")], 2)),
    ]
    current_benefits = CurrentBenefits(spark, out_dir)
    for landed_rows in (page_rows[:1], page_rows):
        current_benefits.replace(searches_df, table(spark, "raw_pages", landed_rows))
    assert rows_of(current_benefits.read(), "plan_id") == [("A",), ("B",)]


def test_repeated_load_does_not_read_response_bodies(spark, out_dir):
    searches_df = table(spark, "searches", [search(1), search(2)])
    page_rows = [
        make_page(1, 1, body([make_plan("A")])),
        make_page(2, 1, body([make_plan("waits")], 2)),
    ]
    pages_df = table(spark, "raw_pages", page_rows)
    warehouse = Warehouse(spark, out_dir)
    warehouse.load(searches_df, pages_df)
    fail_on_read = F.raise_error(F.concat(F.lit("A body was read: "), "body")).cast(
        "string"
    )
    warehouse.load(
        searches_df, pages_df.repartition(2).withColumn("body", fail_on_read)
    )
    assert warehouse.ledger.finished() == [1]


def test_updating_one_place_rewrites_only_its_bucket(spark, tmp_path):
    searches_df = table(
        spark, "searches", [search(i, zipcode=str(i % 20)) for i in range(21)]
    )
    stored_rows = [{"search_id": i, "plan_pos": 0, "plan_id": "A"} for i in range(20)]
    pages_df = table(spark, "raw_pages", [make_page(20, 1, body([make_plan("A")]))])
    current_plans = CurrentPlans(spark, f"{tmp_path}/plans")
    current_plans.merge_stored(searches_df, table(spark, "stored_plans", stored_rows))
    current_plans.merge_pages(searches_df, pages_df)
    current_benefits = CurrentBenefits(spark, f"{tmp_path}/benefits")
    current_benefits.replace(
        searches_df, pages_df, table(spark, "stored_benefits", stored_rows)
    )
    for sink in (current_plans, current_benefits):
        initial_buckets, updated_buckets = (
            list(Path(sink.table.folder(n)).glob("*/bucket=*")) for n in (1, 2)
        )
        assert len(initial_buckets) > 5 and len(updated_buckets) == 1
        assert rows_of(sink.read(), "search_id") == [(i,) for i in range(1, 21)]

"""Tests that streaming results match batch results regardless of page order, batching or restarts."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from planlens.jobs import follow
from planlens.schemas import INT, TEXT, struct_of
from planlens.sinks.batches import write_together
from planlens.sql_definitions import sql_definitions
from planlens.streaming import ingest
from planlens.streaming.base import LiveTable, read_page_stream
from planlens.streaming.ingest import PageIngest
from planlens.streaming.monitors import SearchCompletion
from tests.builders import (
    make_arrow_table,
    timestamp_at,
    body,
    make_page,
    make_plan,
    read_rows,
    rows_of,
)
from tests.comparing import assert_tables_equal, query_arrow_table

STREAMING_JOBS = [
    follow.stream_page_ingest,
    follow.stream_error_rates,
    follow.stream_search_completion,
    follow.stream_county_coverage,
    follow.stream_coverage_loss_alerts,
]


@pytest.fixture
def land(tmp_path):
    """Return a function that adds one Parquet file of pages to ``raw_pages`` under ``tmp_path``."""
    source_dir = tmp_path / "raw_pages.parquet"
    source_dir.mkdir()

    def add_file(rows: list[dict]) -> None:
        file_name = f"{len(list(source_dir.iterdir()))}.parquet"
        pq.write_table(make_arrow_table("raw_pages", rows), tmp_path / file_name)
        (tmp_path / file_name).rename(source_dir / file_name)

    return add_file


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_late_pages_duplicates_and_restarts_do_not_change_results(
    spark, job, odd_dir, tmp_path, land, out_dir
):
    for table_name in ("searches", "stored_benefits"):
        (tmp_path / f"{table_name}.parquet").symlink_to(
            f"{odd_dir}/{table_name}.parquet"
        )
    pages = read_rows(odd_dir, "raw_pages")
    Random(1).shuffle(pages)

    land(pages[:70])
    job(spark, str(tmp_path), out_dir)
    land(pages[50:140])
    job(spark, str(tmp_path), out_dir)
    # Simulate a crash after the second batch is written but before it is committed to the checkpoint.
    for commit_file in Path(out_dir).glob("progress/*/commits/*1*"):
        commit_file.unlink()
    land(pages[140:] + pages[:20])
    result_df = job(spark, str(tmp_path), out_dir)

    assert_tables_equal(
        result_df.toArrow(), query_arrow_table(odd_dir, sql_definitions()[job.__name__])
    )


def test_running_query_updates_search_status_as_missing_pages_arrive(
    spark, tmp_path, land, out_dir
):
    def make_search_page(page_no: int, offset: int, n_plans: int) -> dict:
        return make_page(1, page_no, body([{}] * n_plans, 256), offset)

    steps = [
        (make_search_page(3, 64, 70), (0, "waiting")),
        (make_search_page(1, 0, 63), (63, "waiting")),
        (make_page(1, 4, None, 134, http_status=None), (63, "failed")),
        (make_search_page(2, 60, 4), (134, "failed")),
        (make_search_page(5, 134, 122), (256, "whole")),
    ]
    job = SearchCompletion(spark, out_dir)
    query = job.start(
        read_page_stream(spark, f"{tmp_path}/raw_pages.parquet"), "100 milliseconds"
    )
    try:
        for page, expected in steps:
            land([page])
            query.processAllAvailable()
            assert rows_of(job.result(), "next_offset", "status") == [expected]
    finally:
        query.stop()


def test_upsert_table_compacts_recent_batches_without_rewriting_old_ones(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(LiveTable, "FAN_IN", 2)
    schema = struct_of(key=TEXT, value=INT)
    upsert_table = LiveTable(spark, out_dir, schema, ["key"])
    updates = [(0, [("a", 1), ("b", 1)]), (1, [("z", 9)]), (1, [("a", None)]), (2, [])]
    for batch_id, rows in [*updates, (3, [("c", 3)]), (4, [("b", 0)]), (5, [("d", 5)])]:
        upsert_table.update(spark.createDataFrame(rows, schema), batch_id)
    assert rows_of(upsert_table.read()) == [("a", None), ("b", 0), ("c", 3), ("d", 5)]
    assert {Path(path).parts[-3] for path in upsert_table.read().inputFiles()} == {
        "batch=3",
        "batch=5",
    }
    assert rows_of(upsert_table.batches.read([5]), "key") == [("b",), ("d",)]


def test_upsert_table_lookup_reads_only_matching_buckets(spark, out_dir, monkeypatch):
    monkeypatch.setattr(LiveTable, "FAN_IN", 2)
    schema = struct_of(key=INT, part=INT)
    upsert_table = LiveTable(spark, out_dir, schema, ["key", "part"])
    for batch_id, keys in enumerate([[None, *range(20)], [19], [0, 19, None], []]):
        upsert_table.update(
            spark.createDataFrame([(key, batch_id) for key in keys], schema), batch_id
        )
    result_df = upsert_table.read_groups_of(2, ["key"])
    assert set(rows_of(result_df)) == {
        (0, 0),
        (0, 2),
        (19, 0),
        (19, 1),
        (19, 2),
        (None, 0),
        (None, 2),
    }
    assert (
        len({Path(path).parent for path in result_df.inputFiles() if "batch=1" in path})
        <= 3
    )


def test_micro_batch_key_lookup_reads_only_matching_day_partitions(
    spark, tmp_path, land, out_dir
):
    land(
        [
            make_page(day, 1, body([]), fetched_at=timestamp_at(days=day))
            for day in range(3)
        ]
    )
    follow.stream_page_ingest(spark, str(tmp_path), out_dir)
    days_df = spark.createDataFrame(
        [(int(timestamp_at(days=1).timestamp()) // 86400,)], "day long"
    )
    ingested_keys_df = PageIngest(spark, out_dir).taken_before(days_df, batch=1)
    assert (
        rows_of(ingested_keys_df, "search_id") == [(1,)]
        and len(ingested_keys_df.inputFiles()) == 1
    )


def test_micro_batch_is_not_cached_in_memory(
    spark, tmp_path, land, out_dir, monkeypatch, capsys
):
    def explain_and_write(tables, table_dfs, batch_id):
        for df in table_dfs.values():
            df.explain()
        write_together(tables, table_dfs, batch_id)

    monkeypatch.setattr(ingest, "write_together", explain_and_write)
    land(
        [
            make_page(1, 1, body([make_plan("A"), None, make_plan(7)])),
            make_page(1, 2, body([])),
            make_page(2, 1, None),
        ]
    )
    counts_df = follow.stream_page_ingest(spark, str(tmp_path), out_dir)
    explain_output = capsys.readouterr().out
    assert (
        "FileScan parquet" in explain_output
        and "InMemoryRelation" not in explain_output
    )
    assert rows_of(counts_df) == [(1, 1, 3, 2, 2, 0), (2, 1, 0, 0, 0, 1)]
    assert rows_of(PageIngest(spark, out_dir).read("plans"), "plan_id") == [
        (None,),
        ("7",),
        ("A",),
    ]
    keys_df = spark.read.parquet(f"{out_dir}/ingested_pages")
    assert rows_of(keys_df, "search_id", "page_no") == [(1, 1), (1, 2), (2, 1)]


@pytest.mark.parametrize(("given", "used"), [("4096", "512"), ("64", "64")])
def test_stream_caps_parquet_reader_batch_size_in_any_session(
    spark, odd_dir, out_dir, given, used
):
    conf_key = "spark.sql.parquet.columnarReaderBatchSize"
    observed_sizes = []
    session = spark.newSession()
    session.conf.set(conf_key, given)
    job = PageIngest(session, out_dir)
    job.write_batch = lambda batch_df, _: observed_sizes.append(
        batch_df.sparkSession.conf.get(conf_key)
    )
    job.start(
        read_page_stream(session, f"{odd_dir}/raw_pages.parquet")
    ).awaitTermination()
    assert observed_sizes == [used]

import gzip
import json
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from planlens.jobs import analyse, check, collect, flatten, follow, load
from planlens.schemas import PLACE_KEY
from planlens.sinks import files
from planlens.sources.extraction import (
    crawl,
    crawl_and_clean,
    crawl_status,
    extract,
    extract_place,
)
from planlens.sources.paging import (
    FIRST_REQUEST_DEFAULTS,
    ClientTransport,
    fetch_pages,
    paginate_search,
)
from planlens.sources.replay import ReplayTransport
from planlens.sources.search_requests import build_search_requests
from planlens.sources.tables import read_tables
from tests.builders import (
    body,
    make_page,
    make_plan,
    read_csv,
    rows_of,
    search,
    table,
    write_tables,
)
from tests.fake_service import make_fake_service, list_plans, make_response
from tests.odd_tables import RESPONSE_CASES


def run_pagination(*responses) -> list[tuple]:
    """Paginate one search against scripted responses."""
    response_iter, offsets = iter(responses), []

    def send(request):
        offsets.append(json.loads(request)["offset"])
        response = next(response_iter)
        if isinstance(response, Exception):
            raise response
        return response

    rows = list(
        paginate_search(
            {"search_id": 1, "request": "{}"} | FIRST_REQUEST_DEFAULTS, send
        )
    )
    assert offsets == [row["page_offset"] for row in rows]
    return [(row["page_offset"], row["n_plans"], row["stop_reason"]) for row in rows]


def logging_transport(log_path: Path, concurrency: int = 2) -> ClientTransport:
    """Return a transport that lists plans from the fake service and logs each request to a file."""
    service = make_fake_service(list_plans)

    @contextmanager
    def connect():
        def log_and_send(request):
            with log_path.open("a") as log_file:
                log_file.write(request + "\n")
            return send(request)

        with service.connect() as send:
            yield log_and_send

    return ClientTransport(connect, concurrency)


def test_pagination_advances_offset_by_plan_count_and_rereads_total():
    responses = [(200, body([{}] * n, total)) for n, total in [(2, 3), (1, 5), (3, 5)]]
    assert run_pagination(*responses) == [(0, 2, None), (2, 1, None), (3, 3, "done")]


def test_empty_page_stops_pagination_before_total():
    assert run_pagination((200, body([{}], 5)), (200, body([], 5))) == [
        (0, 1, None),
        (1, 0, "empty"),
    ]


def test_network_errors_are_recorded_and_unexpected_errors_propagate():
    assert run_pagination(ConnectionError()) == [(0, 0, "error")]
    with pytest.raises(ZeroDivisionError):
        run_pagination(ZeroDivisionError())


@pytest.mark.parametrize(
    ("status", "text", "error_kind", "n_plans", "total"), RESPONSE_CASES
)
def test_fetching_and_decoding_classify_responses_consistently(
    status, text, error_kind, n_plans, total
):
    _, actual_n_plans, stop_reason = run_pagination((status, text), (None, None))[0]
    assert actual_n_plans == n_plans
    assert (stop_reason == "error") == (error_kind is not None)
    assert (stop_reason == "done") == (total is not None and n_plans >= total)


def test_concurrency_limits_fetch_partition_count(spark, tmp_path):
    requests_df = build_search_requests(
        table(spark, "searches", map(search, range(40)))
    )
    responses_df = fetch_pages(
        requests_df, logging_transport(tmp_path / "log", concurrency=3)
    )
    assert responses_df.rdd.getNumPartitions() == 3


def test_extracts_multiple_places_with_one_request_per_page(spark, tmp_path, out_dir):
    places = [
        ("00001", "AA", "00060"),
        ("00001", "AA", "00003"),
        ("00002", "XX", "00005"),
    ]
    searches_df = spark.createDataFrame(
        places + places, "fips string, state string, zipcode string"
    )
    result = extract(searches_df, logging_transport(tmp_path / "log"), out_dir)

    assert rows_of(result.summary.drop("search_id")) == [
        (1, 0, 0, 0, False),
        (1, 3, 3, 3, True),
        (3, 60, 60, 60, True),
    ]
    outputs = {
        "benefit_info": result.benefits,
        "deductibles_df": result.deductibles,
        "plans_df": result.plans,
    }
    for name, output_df in outputs.items():
        header, records = read_csv(f"{out_dir}/{name}")
        assert (header, len(records), output_df.count()) == (output_df.columns, 63, 63)
    ((status, error_kind, error_body),) = rows_of(
        spark.read.parquet(f"{out_dir}/errors"), "http_status", "error_kind", "body"
    )
    assert (status, error_kind) == (404, "http") and error_body.endswith(
        "apikey=[redacted]"
    )
    assert spark.read.parquet(f"{out_dir}/violations").isEmpty()

    sent_requests = [
        json.loads(line) for line in (tmp_path / "log").read_text().splitlines()
    ]
    assert sorted((r["place"]["zipcode"], r["offset"]) for r in sent_requests) == [
        ("00003", 0),
        ("00005", 0),
        ("00060", 0),
        ("00060", 25),
        ("00060", 50),
    ]
    assert {(request["year"], request["limit"]) for request in sent_requests} == {
        (2025, 25)
    }


def test_extract_place_refetches_and_overwrites_outputs(spark, out_dir):
    options = {
        "transport": make_fake_service(list_plans).transport(),
        "out_dir": out_dir,
    }
    first = extract_place(spark, "00001", "AA", "00030", **options)
    second = extract_place(spark, "00001", "AA", "00002", 2026, **options)
    assert first.benefits.first().search_id != second.benefits.first().search_id
    assert [record[1] for record in read_csv(f"{out_dir}/benefit_info")[1]] == [
        "2026-0",
        "2026-1",
    ]


def test_incremental_extraction_feeds_streaming_and_analysis_jobs(
    spark, tmp_path, out_dir
):
    def make_places_df(*zipcodes: str):
        return table(
            spark, "searches", [search(0, zipcode=z) for z in zipcodes]
        ).select(*PLACE_KEY)

    transport = logging_transport(tmp_path / "log")
    landing_dir = extract(make_places_df("00030"), transport, out_dir).landing_dir
    extract(make_places_df("00030", "00002"), transport, out_dir, f"{landing_dir}/")
    assert len((tmp_path / "log").read_text().splitlines()) == 3

    status_df = follow.stream_search_completion(spark, landing_dir)
    assert rows_of(status_df, "next_offset", "status") == [(2, "whole"), (30, "whole")]
    load.store_plan_tables(spark, landing_dir, out_dir)
    gaps_df = analyse.county_coverage_gaps(spark, f"{out_dir}/stored")
    assert rows_of(gaps_df, "fips", "year", "n_plans", "n_types") == [
        ("00001", 2025, 30, 1)
    ]
    reconciled_df = check.reconcile_stored_tables(spark, f"{out_dir}/stored")
    assert rows_of(reconciled_df.drop("search_id")) == [
        (2, 0, 0, 0, 0, 0),
        (30, 0, 0, 0, 0, 0),
    ]


def test_summary_counts_match_written_rows(spark, odd_dir, out_dir):
    summary_df = collect.extract_plan_tables(spark, odd_dir, out_dir)
    count_columns = {
        "plans_df": "n_plans",
        "benefit_info": "n_benefit_rows",
        "deductibles_df": "n_deductible_rows",
    }
    for name, column in count_columns.items():
        written_ids = [int(record[0]) for record in read_csv(f"{out_dir}/{name}")[1]]
        summary_ids = [
            key for key, n in rows_of(summary_df, "search_id", column) for _ in range(n)
        ]
        assert sorted(written_ids) == summary_ids


def test_large_tables_are_compressed_without_data_loss(
    spark, odd_dir, tmp_path, monkeypatch
):
    collect.extract_plan_tables(spark, odd_dir, f"{tmp_path}/small")
    monkeypatch.setattr(files, "MAX_PLAIN_SOURCE_BYTES", 1000)
    collect.extract_plan_tables(spark, odd_dir, f"{tmp_path}/large")
    for name in ("plans_df", "benefit_info", "deductibles_df"):
        plain_parts, gzip_parts = (
            list(tmp_path.glob(f"{run}/{name}/part-*")) for run in ("small", "large")
        )
        assert 2 * sum(p.stat().st_size for p in gzip_parts) < sum(
            p.stat().st_size for p in plain_parts
        )
        for part in gzip_parts:
            part.with_suffix("").write_bytes(gzip.decompress(part.read_bytes()))
        assert read_csv(f"{tmp_path}/large/{name}") == read_csv(
            f"{tmp_path}/small/{name}"
        )


def test_extraction_output_matches_export_of_landed_pages(spark, odd_dir, out_dir):
    searches_df, raw_pages_df = read_tables(spark, odd_dir, "searches", "raw_pages")
    result = extract(searches_df, ReplayTransport(raw_pages_df), out_dir)
    assert rows_of(result.benefits) == rows_of(
        flatten.export_benefits(spark, result.landing_dir)
    )
    assert rows_of(result.deductibles) == rows_of(
        flatten.export_deductibles(spark, result.landing_dir)
    )
    violations = rows_of(check.check_required_fields(spark, result.landing_dir))
    assert violations and violations == rows_of(
        spark.read.parquet(f"{out_dir}/violations")
    )


def test_fetch_pages_restarts_request_numbering_on_each_call(spark, tmp_path, out_dir):
    tables = {
        "searches": [search(1)],
        "raw_pages": [make_page(1, 1, "busy", http_status=503)],
    }
    data_dir = write_tables(tmp_path, tables)
    for _ in range(2):
        request_log_df = collect.fetch_pages(spark, data_dir, out_dir)
        assert rows_of(request_log_df) == [(1, 1, 0, 503, 4, 0, "error")]


def test_replay_distributes_only_reachable_responses(spark):
    pages_df = table(spark, "raw_pages", [make_page(1, 1, body([], 5))])
    pages_df = pages_df.withColumn(
        "page_no", F.explode(F.sequence(F.lit(1), F.lit(100_000)))
    )
    start_columns = {
        name: F.lit(value)
        for name, value in (FIRST_REQUEST_DEFAULTS | {"attempt": 7}).items()
    }
    requests_df = build_search_requests(
        table(spark, "searches", [search(1)])
    ).withColumns(start_columns)
    distributed_df = (
        ReplayTransport(pages_df).distribute(requests_df).filter(F.isnull("request"))
    )
    assert rows_of(distributed_df, "attempt") == [(1,), (7,)]


def test_responses_and_progress_are_readable_during_crawl(spark, tmp_path, out_dir):
    landing_dir = tmp_path / "landing"

    def respond_with_batch_count(request, timeout):
        n_landed = len(list(landing_dir.glob("raw_pages.parquet/batch=*/_SUCCESS")))
        plans = [{"n_landed": n_landed, "search_id": "would clash"}] * 25
        return (
            make_response(200, body(plans, 60))
            if n_landed < 2
            else make_response(404, "gone")
        )

    report_df = crawl_and_clean(
        table(spark, "searches", [search(1)]),
        make_fake_service(respond_with_batch_count).transport(),
        out_dir,
        drop=["search_id", "unknown"],
        max_delay=0,
        landing_dir=str(landing_dir),
    )
    assert rows_of(report_df) == [
        (1, 1, "Page 1: got 25 (25/60)", 25, 25),
        (1, 2, "Page 2: got 25 (50/60)", 25, 25),
        (1, 3, None, None, None),
    ]
    header, records = read_csv(f"{out_dir}/plans_df")
    assert (
        header[3:] == ["n_landed"]
        and [row[3] for row in records] == ["0"] * 25 + ["1"] * 25
    )


def test_paused_crawl_resumes_without_duplicate_requests(spark, tmp_path, out_dir):
    searches_df = table(
        spark, "searches", [search(1, zipcode="00060"), search(2, zipcode="00004")]
    )
    transport = logging_transport(tmp_path / "log")
    paused_status_df = crawl_status(crawl(searches_df, transport, out_dir, max_pages=2))
    assert rows_of(paused_status_df) == [
        (1, 1, 2, 50, "paused"),
        (2, 1, 1, 4, "complete"),
    ]

    for _ in range(2):
        status_df = crawl_status(crawl(searches_df, transport, out_dir))
    assert rows_of(status_df) == [(1, 2, 3, 60, "complete"), (2, 1, 1, 4, "complete")]
    sent_requests = (tmp_path / "log").read_text().splitlines()
    assert len(sent_requests) == len(set(sent_requests)) == 4


def test_batched_crawl_writes_each_search_once(spark, out_dir):
    searches_df = table(spark, "searches", map(search, range(30)))
    landed_df = crawl(
        searches_df, make_fake_service(list_plans).transport(), out_dir, batch_size=10
    )
    assert rows_of(landed_df, "search_id") == [(search_id,) for search_id in range(30)]
    assert set(rows_of(landed_df, "batch")) == {(1,), (2,), (3,)}


def test_task_retry_writes_each_response_once(spark, tmp_path, out_dir):
    crash_marker = tmp_path / "crashed"

    def crash_once(request, timeout):
        if json.loads(request.body)["offset"] == 2000 and not crash_marker.exists():
            crash_marker.touch()
            raise MemoryError
        return list_plans(request, timeout)

    searches_df = table(spark, "searches", [search(1, zipcode="02500")])
    landed_df = crawl(searches_df, make_fake_service(crash_once).transport(), out_dir)
    assert crash_marker.exists()
    assert rows_of(landed_df, "page_offset") == [
        (offset,) for offset in range(0, 2500, 25)
    ]


def test_crawl_reruns_uncommitted_batch(spark, out_dir):
    searches_df = table(spark, "searches", [search(1)])
    recorded_pages = [
        make_page(1, 1, body([make_plan("A")], 2)),
        make_page(1, 2, "busy", offset=1, http_status=503),
        make_page(1, 3, body([make_plan("B")], 2), offset=1),
    ]
    transport = ReplayTransport(table(spark, "raw_pages", recorded_pages))
    crawl(searches_df, transport, out_dir)
    crawl(searches_df, transport, out_dir)
    Path(out_dir, "raw_pages.parquet", "batch=2", "_SUCCESS").unlink()
    landed_df = crawl(searches_df, transport, out_dir)
    assert rows_of(landed_df, "page_no", "batch", "body") == [
        (1, 1, recorded_pages[0]["body"]),
        (2, 1, "busy"),
        (3, 2, recorded_pages[2]["body"]),
    ]


def test_live_extraction_from_worklist_skips_invalid_places(spark, tmp_path, out_dir):
    searches = [
        search(5, zipcode="00002"),
        search(6, zipcode="2"),
        search(7, zipcode="00003"),
    ]
    pages = [
        make_page(5, 1, None, http_status=None),
        make_page(6, 1, ""),
        make_page(7, 1, body([])),
    ]
    data_dir = write_tables(tmp_path, {"searches": searches, "raw_pages": pages})
    check.refetch_worklist(spark, data_dir, out_dir)

    service = make_fake_service(list_plans)
    summary_df = collect.extract_from_live_service(
        spark, f"{out_dir}/worklist", service, out_dir
    )
    assert rows_of(summary_df, "search_id", "status", "n_plans", "complete") == [
        (8, "accepted", 2, True),
        (9, "invalid", 0, False),
    ]

"""Tests for decoding and flattening raw API responses. The malformed bodies are synthetic."""

import json
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from planlens import codes
from planlens.jobs import flatten as jobs
from planlens.quality.fields import check_required_fields, response_schema_drift
from planlens.sources.flatten import (
    BENEFIT_FIELDS,
    flatten_benefits,
    flatten_deductibles,
)
from planlens.sources.pages import VARIANT_MAP, NO_FIELDS, decode_pages
from planlens.sources.wide_plans import discover_plan_columns, plans_table
from tests.builders import (
    make_benefit,
    body,
    make_deductible,
    make_page,
    make_plan,
    read_rows,
    rows_of,
    sharing,
    table,
)
from tests.odd_tables import RESPONSE_CASES


def make_single_page_df(spark, *plans):
    return table(spark, "raw_pages", [make_page(1, 1, body(list(plans)))])


def read_valid_pages(data_dir: str) -> dict[tuple[int, int], dict]:
    """Return the deduplicated valid pages in page order, decoded without Spark."""
    decoded = {}
    for row in read_rows(data_dir, "raw_pages"):
        try:
            payload = json.loads(row["body"] or "")
        except ValueError:
            continue
        if (
            (row["http_status"] or 500) < 400
            and isinstance(payload, dict)
            and "error" not in payload
        ):
            plans = payload["plans"] if isinstance(payload.get("plans"), list) else []
            decoded[row["search_id"], row["page_no"]] = payload | {"plans": plans}
    return dict(sorted(decoded.items()))


def test_responses_are_classified_by_status_then_syntax_then_error_key(any_session):
    rows = [
        make_page(1, i, text, http_status=status)
        for i, (status, text, *_) in enumerate(RESPONSE_CASES)
    ]
    decoded_df = decode_pages(table(any_session, "raw_pages", rows))
    actual = rows_of(
        decoded_df, "page_no", "http_status", "body", "error_kind", "n_plans", "total"
    )
    assert [row[1:] for row in actual] == RESPONSE_CASES


def test_fuzzed_body_classification_matches_json_module(spark):
    rng = Random(3)
    valid_body = body([make_plan("A"), make_plan("B", benefits=[])], 9)
    fragments = [
        *'{}[],:"\\ 1e-.',
        "null",
        '"error":0,',
        '],"x":[',
        "},{",
        "]}",
        '{"a":1,"a":2}',
    ]
    bodies, expected = [], []
    for page_no in range(4000):
        text = valid_body
        for _ in range(rng.randint(1, 3)):
            pos = rng.choice([0, 1, len(text), *rng.choices(range(len(text)), k=5)])
            inserted = rng.choice(["", *fragments])
            n_removed = rng.choice([0, 1, 9])
            text = text[:pos] + inserted + text[pos + n_removed :]
        bodies.append(text)
        try:
            payload = json.loads(text)
        except ValueError:
            payload = None
        error_kind = (
            "malformed"
            if type(payload) is not dict
            else "api" if "error" in payload else None
        )
        plans = (
            []
            if error_kind or type(payload.get("plans")) is not list
            else payload["plans"]
        )
        expected.append((page_no, error_kind, len(plans)))
    raw_pages = table(
        spark, "raw_pages", [make_page(1, *entry) for entry in enumerate(bodies)]
    )
    for fields in (NO_FIELDS, BENEFIT_FIELDS, VARIANT_MAP):
        actual = rows_of(
            decode_pages(raw_pages, fields), "page_no", "error_kind", "n_plans"
        )
        assert [(row, bodies[row[0]]) for row in set(actual) - set(expected)] == []


def test_duplicate_json_key_counts_once_and_keeps_last_value(any_session):
    text = '{"plans":[{"name":null,"issuer":{"id":1,"id":2},"name":"last"}]}'
    raw_pages = table(any_session, "raw_pages", [make_page(1, 1, text)])
    columns = rows_of(discover_plan_columns(raw_pages))
    assert columns == [("issuer", 2, 1, 0, 1), ("name", 1, 1, 0, 0)]
    drift = rows_of(response_schema_drift(raw_pages), "key_name", "json_type", "share")
    assert drift == [("issuer", "object", 1.0), ("name", "string", 1.0)]
    assert rows_of(plans_table(raw_pages), "name") == [("last",)]


def test_non_string_values_in_string_columns_keep_raw_json_text(any_session):
    json_literals = ["9000.50", "12000000.0", "1e2", "-0", "1E999", "true"]
    json_literals.append('{"z":1.50,"a":["2.0",3e0]}')
    template_plan = make_plan(
        "?",
        benefits=[
            7,
            make_benefit(
                name="?", cost_sharings=[sharing(1.5, "n/a", display_string="1.50")]
            ),
        ],
        deductibles=[
            make_deductible(2.5, family_cost="?", display_string="?"),
            make_deductible(3),
        ],
    )
    pages = [
        make_page(n, 1, body([template_plan]).replace('"?"', text))
        for n, text in enumerate(json_literals)
    ]
    raw_pages = table(any_session, "raw_pages", pages)
    columns = ("search_id", "plan_id", "benefit_name", "copay", "display_string")
    assert rows_of(flatten_benefits(raw_pages), *columns) == [
        (n, text, text, 1.5, "1.50") for n, text in enumerate(json_literals)
    ]
    columns = ("search_id", "deductible_amount", "family_cost", "display_string")
    assert rows_of(flatten_deductibles(raw_pages), *columns) == [
        row
        for n, text in enumerate(json_literals)
        for row in ((n, 2.5, text, text), (n, 3, "Individual", ""))
    ]


def test_each_distinct_response_is_routed_to_exactly_one_output(
    spark, odd_dir, out_dir
):
    error_keys = rows_of(
        jobs.split_error_pages(spark, odd_dir, out_dir), "search_id", "page_no"
    )
    valid_keys = rows_of(
        spark.read.parquet(f"{out_dir}/good_pages"), "search_id", "page_no"
    )
    input_keys = {
        (row["search_id"], row["page_no"]) for row in read_rows(odd_dir, "raw_pages")
    }
    assert valid_keys == list(read_valid_pages(odd_dir))
    assert sorted(valid_keys + error_keys) == sorted(input_keys)


def test_parsed_pages_contain_plans_and_total(spark, data_dir):
    parsed = rows_of(
        jobs.parse_pages(spark, data_dir), "search_id", "page_no", "total", "plans"
    )
    expected = [
        (
            *key,
            payload["total"] if type(payload.get("total")) is int else 0,
            payload["plans"],
        )
        for key, payload in read_valid_pages(data_dir).items()
    ]
    assert [(*row[:3], list(map(json.loads, row[3]))) for row in parsed] == expected


def test_collect_plans_preserves_content_and_arrival_order(spark, data_dir):
    expected, arrival_index = [], {}
    for (search_id, page_no), payload in read_valid_pages(data_dir).items():
        for position, document in enumerate(payload["plans"]):
            arrival_index[search_id] = arrival_index.get(search_id, -1) + 1
            plan_id = document.get("id") if isinstance(document, dict) else None
            if not isinstance(plan_id, str | None):
                plan_id = json.dumps(plan_id, separators=(",", ":"))
            expected.append(
                (
                    search_id,
                    page_no,
                    position,
                    arrival_index[search_id],
                    plan_id,
                    document,
                )
            )
    collected = rows_of(jobs.collect_plans(spark, data_dir))
    assert [(*row[:5], json.loads(row[5])) for row in collected] == expected


def test_type_mismatches_do_not_affect_sibling_fields_or_elements(spark):
    cost_sharings = [sharing("20", 0.5), 7, sharing(5, None, tier=2)]
    mistyped_plan = make_plan(
        "A",
        "99.5",
        benefits=["x", make_benefit(covered="yes", cost_sharings=cost_sharings)],
    )
    benefits_df = flatten_benefits(
        make_single_page_df(
            spark, None, mistyped_plan, make_plan("B", benefits={"type": "X"})
        )
    )
    columns = (
        "plan_id",
        "premium",
        "covered",
        "network_tier",
        "copay",
        "coinsurance_rate",
    )
    assert rows_of(benefits_df, *columns) == [
        ("A", None, None, None, None, None),
        ("A", None, None, "2", 5.0, None),
        ("A", None, None, codes.IN_NETWORK, None, 0.5),
    ]


def test_deductible_display_string_defaults_to_empty_and_preserves_null(spark):
    deductibles = [
        make_deductible(1),
        make_deductible(2, display_string=None, family_cost=True),
        make_deductible(3, display_string=" $3 ", family_cost=9000),
    ]
    deductibles_df = flatten_deductibles(
        make_single_page_df(spark, make_plan("A", deductibles=deductibles))
    )
    assert rows_of(
        deductibles_df, "deductible_amount", "family_cost", "display_string"
    ) == [
        (1.0, "Individual", ""),
        (2.0, "true", None),
        (3.0, "9000", " $3 "),
    ]


def test_fields_are_required_only_when_used_in_an_output_row(spark):
    unnamed_plan = {"id": "A", "benefits": [{"cost_sharings": []}]}
    only_deductibles = {
        "deductibles": [make_deductible(None), make_deductible("1,500")]
    }
    no_copay = {key: value for key, value in sharing().items() if key != "copay_amount"}
    invalid_plan = make_plan(
        "C",
        "n/a",
        benefits=[make_benefit(covered=1, cost_sharings=[sharing(), no_copay])],
    )
    violations_df = check_required_fields(
        make_single_page_df(spark, unnamed_plan, only_deductibles, invalid_plan)
    )
    assert rows_of(violations_df, "plan_pos", "plan_id", "path", "problem") == [
        (1, None, "deductibles[1].amount", "wrong_type"),
        (1, None, "id", "missing"),
        (2, "C", "benefits[0].cost_sharings[1].copay_amount", "missing"),
        (2, "C", "benefits[0].covered", "wrong_type"),
        (2, "C", "premium", "wrong_type"),
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    copays=st.lists(
        st.lists(st.lists(st.integers(0, 3), max_size=3), max_size=3), max_size=8
    ),
    page_size=st.integers(1, 4),
    n_partitions=st.integers(1, 5),
)
def test_benefit_rows_are_invariant_to_pagination_and_duplicate_pages(
    spark, copays, page_size, n_partitions
):
    plans = [
        make_plan(
            str(i % 3),
            benefits=[
                make_benefit(cost_sharings=list(map(sharing, b))) for b in plan_copays
            ],
        )
        for i, plan_copays in enumerate(copays)
    ]
    offsets = range(0, len(plans), page_size)
    pages = [
        make_page(1, offset, body(plans[offset : offset + page_size]), offset)
        for offset in offsets
    ]
    raw_pages = table(spark, "raw_pages", pages + pages[:2]).repartition(n_partitions)
    expected = [
        (str(i % 3), c)
        for i, plan_copays in enumerate(copays)
        for b in plan_copays
        for c in b
    ]
    assert rows_of(flatten_benefits(raw_pages), "plan_id", "copay") == sorted(expected)

"""Tests that compare job output with hand-calculated results for a small sample market."""

import pytest

from planlens import codes
from planlens.jobs import analyse, check, load
from tests.builders import timestamp_at, body, make_page, rows_of, search, write_tables

THERAPY = codes.MENTAL_OUTPATIENT
INSIDE = codes.IN_NETWORK
OUTSIDE = codes.OUT_OF_NETWORK
PREMIUMS = {
    (1, "A"): 280.0,
    (2, "A"): 300.0,
    (2, "B"): 250.0,
    (2, "C"): 400.0,
    (2, "D"): 100.0,
}
BENEFIT_TERM_COLUMNS = (
    "benefit_type",
    "covered",
    "network_tier",
    "copay",
    "coinsurance_rate",
)
BENEFIT_TERM_ROWS = [
    (1, "A", THERAPY, True, INSIDE, 35.0, None),
    (2, "A", THERAPY, True, INSIDE, 10.0, 0.2),
    (2, "A", THERAPY, True, OUTSIDE, None, 0.5),
    (2, "A", codes.PRIMARY_CARE, True, INSIDE, 25.0, 0.0),
    *(
        (2, "B", benefit_type, True, INSIDE, 20.0, None)
        for benefit_type in codes.MENTAL_HEALTH_TYPES
    ),
    *[(2, "C", THERAPY, True, INSIDE, 20.0, 0.0)] * 2,
    (2, "C", codes.MENTAL_INPATIENT, False, OUTSIDE, 1.0, 1.0),
]


@pytest.fixture(scope="module")
def market(tmp_path_factory) -> str:
    def make_plan_row(*key) -> dict:
        return {"search_id": key[0], "plan_id": key[1], "premium": PREMIUMS[key]}

    benefits = [
        make_plan_row(*row[:2]) | dict(zip(BENEFIT_TERM_COLUMNS, row[2:]))
        for row in BENEFIT_TERM_ROWS
    ]
    benefits[0]["display_string"] = "$1,035.50 a visit"
    benefits[1]["display_string"] = "$10 and 20% After Deductible"
    deductible = {
        "network_tier": INSIDE,
        "deductible_type": "Medical",
        "family_cost": "Individual",
    }
    tables = {
        "searches": [search(1), search(2, year=None)],
        "stored_plans": [
            make_plan_row(*key) | {"plan_pos": n, "design_type": "DESIGN1"}
            for n, key in enumerate(PREMIUMS)
        ],
        "stored_benefits": benefits,
        "stored_deductibles": [
            make_plan_row(2, "A") | deductible | {"deductible_amount": 1500.0}
        ],
        "raw_pages": [
            *[make_page(7, 1, body([{"id": "A"}, {"id": 5}], 4))] * 2,
            make_page(7, 2, "busy", 2, http_status=503),
            make_page(7, 3, body([{"id": "C"}, {}], 4), 2),
            make_page(8, 1, body([], 0)),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("market"), tables)


EXAMPLES = {
    check.page_progress: (
        "true",
        [(7, 1, 0, 2, 2, 4), (7, 3, 2, 2, 4, 4), (8, 1, 0, 0, 0, 0)],
    ),
    check.collection_summary: (
        "true",
        [(7, 4, 4, True, False), (8, 0, 0, False, True)],
    ),
    check.response_schema_drift: (
        "true",
        [
            ("plan", "id", "number", 1, 0.25, timestamp_at(1), timestamp_at(1)),
            ("plan", "id", "string", 2, 0.5, timestamp_at(1), timestamp_at(3)),
        ],
    ),
    check.parse_cost_text: (
        "true",
        [
            ("$1,035.50 a visit", 35, None, 1035.5, None, False, True, 1),
            ("$10 and 20% After Deductible", 10, 0.2, 10, 0.2, True, False, 1),
        ],
    ),
    check.cost_sharing_conflicts: (
        "true",
        [(2025, "A", THERAPY, INSIDE, 2, 2, False, timestamp_at(days=2))],
    ),
    analyse.mental_health_summary: (
        "search_id = 2",
        [
            (2, "A", 300, 1, 10, 10, 0.2, 0.5),
            (2, "B", 250, 4, 20, 20, None, None),
            (2, "C", 400, 1, 20, 20, 0, 0),
            (2, "D", 100, 0, None, None, None, None),
        ],
    ),
    analyse.coverage_rollup: ("level = 7", [(2025, 7, None, None, None, 3, 1, 1 / 3)]),
    # Plan A's therapy visit costs a $10 copay plus 20% coinsurance on $150.
    analyse.mental_health_parity: (
        "verdict != 'missing'",
        [(2025, "A", THERAPY, 40, 25, "worse")],
    ),
    # This job uses plan A's minimum visit cost for the year, which comes from search 1.
    analyse.network_tier_gap: ("n_both > 0", [("AA", 2025, THERAPY, 3, 1, 35, 75)]),
    # For plan A, 10 of the 20 visits are paid in full to meet the deductible.
    analyse.therapy_year_cost: (
        "search_id = 2",
        [(2, "A", 1900, 5500, 3), (2, "B", 400, 3400, 1), (2, "C", 400, 5200, 2)],
    ),
    analyse.standard_design_deviations: (
        "true",
        [(2025, "A", THERAPY, True, 10, 0.2, "DESIGN1", True, 20, 0, 2, 3)],
    ),
    load.premium_history: (
        "plan_id = 'A'",
        [
            (
                "00001",
                "AA",
                "00010",
                2025,
                "A",
                1,
                280,
                timestamp_at(days=1),
                timestamp_at(days=2),
                1,
            ),
            ("00001", "AA", "00010", 2025, "A", 2, 300, timestamp_at(days=2), None, 1),
        ],
    ),
}


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_matches_hand_calculated_result(spark, market, job):
    predicate, expected = EXAMPLES[job]
    assert rows_of(job(spark, market).filter(predicate)) == expected


def test_competitors_count_as_better_when_cheaper_or_plan_cost_is_null(spark, market):
    comparison_df = analyse.compare_plan_with_rivals(spark, market, "A")
    assert rows_of(comparison_df.drop("fips", "year")) == [
        (
            (benefit_type, 40, 2, 20, 2, 1)
            if benefit_type == THERAPY
            else (benefit_type, None, 1, 20, 1, 1)
        )
        for benefit_type in codes.MENTAL_HEALTH_TYPES
    ]

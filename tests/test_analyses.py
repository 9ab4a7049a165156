"""Tests for analyses with no SQL definition and for parameters the SQL definitions hard-code."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from planlens import codes
from planlens.jobs import analyse
from planlens.plans import costs, designs, scores
from tests.brute_force import best_similarities, greedy_set_cover_picks, jaccard
from tests.builders import read_rows, rows_of, search, table
from tests.comparing import query_rows

# (cost text, visit limit, day limit, period, review required, approval required, referral required)
VISIT_LIMIT_CASES = [
    ("$30 copay; up to 20 visits a year", 20, None, "year", False, False, False),
    ("20% COINS.; MÁXIMO 12 VISITAS", 12, None, None, False, False, False),
    ("$1,000, first 5 days only", None, 5, None, False, False, False),
    ("$40 (limit: 30 per plan year)", 30, None, "year", False, False, False),
    (
        "$5; no more than twelve sessions without review",
        12,
        None,
        None,
        True,
        False,
        False,
    ),
    (
        "Limited to twenty-six visits and 45 days per year",
        26,
        45,
        "year",
        False,
        False,
        False,
    ),
    ("hasta treinta y cinco días por año", None, 35, "year", False, False, False),
    ("$20\napproval needed first", None, None, None, False, True, False),
    (
        "No referral needed; prior authorization required",
        None,
        None,
        None,
        False,
        True,
        False,
    ),
    ("Not covered without a referral", None, None, None, False, False, True),
    ("words " * 2000 + "referral required", None, None, None, False, False, True),
]
TEXTS_WITHOUT_VISIT_LIMITS = [
    "$40 copay after deductible",
    "$250 per day, up to $1,500 per year",
    'see "Limits" in the booklet. sessions per year may count toward a review',
    "Referral not required",
    "No prior approval or referral needed",
    "Sin autorización",
    "",
    None,
]


def benefit_row(
    plan_id: str, benefit_type: str = codes.MENTAL_OUTPATIENT, **columns
) -> dict:
    key_fields = {"search_id": 1, "plan_id": plan_id, "benefit_type": benefit_type}
    return key_fields | {"covered": True, "network_tier": codes.IN_NETWORK} | columns


def test_pagination_returns_each_plan_row_once(spark, odd_dir):
    pages = [
        rows_of(analyse.page_by_premium(spark, odd_dir, 4, offset))
        for offset in (0, 4, 8, 12)
    ]
    assert pages[2] and not pages[3]
    all_rows = rows_of(analyse.page_by_premium(spark, odd_dir, limit=5000))
    assert sorted(row for page in pages for row in page) == all_rows
    stored_keys = {
        (row["search_id"], row["plan_pos"])
        for row in read_rows(odd_dir, "stored_plans")
    }
    assert len(all_rows) == len(stored_keys)


def test_unknown_location_or_plan_returns_no_rows(spark, odd_dir):
    assert analyse.filter_by_search(spark, odd_dir, fips="417").isEmpty()
    assert analyse.lookup_plan(spark, odd_dir, "99990zz0010001").isEmpty()


def test_extracts_benefit_limits_from_cost_text(spark):
    texts = [text for text, *_ in VISIT_LIMIT_CASES] + TEXTS_WITHOUT_VISIT_LIMITS
    rows = [benefit_row(f"{i:02}", display_string=text) for i, text in enumerate(texts)]
    rows.append(
        benefit_row(
            "inpatient", codes.MENTAL_INPATIENT, display_string="limit: 8 per stay"
        )
    )
    rows.append(
        benefit_row("medical", codes.PRIMARY_CARE, display_string="up to 3 visits")
    )
    actual = rows_of(
        costs.extract_benefit_limits(table(spark, "stored_benefits", rows + rows))
    )
    inpatient_case = ("limit: 8 per stay", None, 8, "stay", False, False, False)
    assert [row[3:] for row in actual] == [
        (*expected, 2) for expected in [*VISIT_LIMIT_CASES, inpatient_case]
    ]


def test_each_worse_attribute_lowers_plan_score(spark):
    def make_benefits(
        plan_id,
        types=codes.MENTAL_HEALTH_TYPES,
        in_network_rate=0.1,
        out_of_network_rate=0.4,
    ):
        return [
            benefit_row(plan_id, benefit_type, network_tier=tier, coinsurance_rate=rate)
            for benefit_type in types
            for tier, rate in [
                (codes.IN_NETWORK, in_network_rate),
                (codes.OUT_OF_NETWORK, out_of_network_rate),
            ]
        ]

    benefits = [
        *make_benefits("best"),
        *make_benefits("best", in_network_rate=-1.0, out_of_network_rate=40.0),
        *make_benefits("fewer types", types=codes.MENTAL_HEALTH_TYPES[:2]),
        *make_benefits("higher charges", in_network_rate=0.5),
        *make_benefits("closed network", out_of_network_rate=1.0),
        *make_benefits("higher deductible"),
        *make_benefits("higher premium"),
    ]
    plan_ids = sorted({row["plan_id"] for row in benefits} | {"no benefit rows"})
    listings = [
        {"search_id": 1, "plan_pos": i, "plan_id": plan_id}
        for i, plan_id in enumerate(plan_ids)
    ]
    plans = [
        row | {"premium": 600.0 if "premium" in row["plan_id"] else 300.0}
        for row in listings
    ]
    deductible_fields = {
        "network_tier": codes.IN_NETWORK,
        "deductible_type": "Medical",
        "family_cost": "Individual",
    }
    deductibles = [
        row
        | deductible_fields
        | {"deductible_amount": 8000.0 if "deductible" in row["plan_id"] else 500.0}
        for row in listings
    ]
    scores_df = scores.mental_health_plan_score(
        table(spark, "stored_plans", plans),
        table(spark, "stored_benefits", benefits),
        table(spark, "stored_deductibles", deductibles),
    )
    by_plan = {row.plan_id: row for row in scores_df.collect()}
    best = by_plan.pop("best")
    unrated = by_plan.pop("no benefit rows")
    assert (best.coverage_score, best.charge_score, best.network_score) == (1, 0.9, 0.6)
    assert (best.deductible_score, best.grade) == (0.95, "A")
    assert (unrated.score, unrated.grade) == (None, "unrated")
    assert len(by_plan) == 5 and all(row.score < best.score for row in by_plan.values())


def test_assigns_one_grade_per_plan(spark, data_dir):
    actual = rows_of(
        analyse.mental_health_plan_score(spark, data_dir), "plan_id", "score", "grade"
    )
    expected = query_rows(
        data_dir,
        """SELECT plan_id, plan_id IN (SELECT plan_id FROM charged_benefits)
           FROM (SELECT plan_id FROM stored_plans UNION SELECT plan_id FROM stored_benefits
                 UNION SELECT plan_id FROM listing_deductibles WHERE deductible IS NOT NULL)
           WHERE plan_id IS NOT NULL""",
    )
    assert [(plan_id, grade != "unrated") for plan_id, _, grade in actual] == sorted(
        expected
    )
    assert all(0 <= score <= 100 for _, score, grade in actual if grade != "unrated")


def test_covering_search_places_matches_greedy_set_cover(spark, data_dir):
    offers = query_rows(
        data_dir,
        """SELECT state, year, fips, zipcode, plan_id FROM listings JOIN slots USING (search_id)
           WHERE state || fips || zipcode IS NOT NULL""",
    )
    expected = greedy_set_cover_picks((row[:2], row[2:4], row[4]) for row in offers)
    assert rows_of(analyse.covering_search_places(spark, data_dir)) == expected


def test_nearest_benefit_design_matches_brute_force(spark, data_dir):
    designs_by_year = defaultdict(lambda: defaultdict(set))
    columns = (
        "year, plan_id, benefit_type, network_tier, covered, copay, coinsurance_rate"
    )
    for year, plan_id, *term in query_rows(
        data_dir, f"SELECT {columns} FROM latest_benefits"
    ):
        designs_by_year[year][plan_id].add(tuple(term))
    expected = [
        (year, plan_id, similarity)
        for year, designs_by_plan in designs_by_year.items()
        for plan_id, similarity in best_similarities(designs_by_plan, 0.7).items()
    ]
    actual = rows_of(analyse.nearest_benefit_design(spark, data_dir))
    assert [
        (year, plan_id, similarity) for year, plan_id, _, similarity in actual
    ] == sorted(expected)
    for year, plan_id, neighbour_id, similarity in actual:
        assert plan_id != neighbour_id
        assert similarity == jaccard(
            designs_by_year[year][plan_id], designs_by_year[year][neighbour_id]
        )


def test_designs_distinguish_null_from_zero_and_ignore_order_and_duplicates(spark):
    def make_design(plan_id: str, *extra_terms: tuple) -> list[dict]:
        terms = [(float(copay), 0.0) for copay in range(10, 17)] + list(extra_terms)
        return [
            benefit_row(plan_id, copay=copay, coinsurance_rate=rate)
            for copay, rate in terms
        ]

    rows = [
        *make_design("a", (None, 0.0)),
        *reversed(make_design("b", (None, -0.0), (None, 0.0))),
        *make_design("c", (0.0, None)),
        *make_design("d", (0.0, None), (1.0, 1.0)),
        *make_design("e", *((float(copay), None) for copay in range(1, 4))),
    ]
    tables = table(spark, "searches", [search(1)]), table(
        spark, "stored_benefits", rows
    )
    assert rows_of(designs.identical_benefit_designs(*tables).drop("year")) == [
        ("a", 8, "a", 2),
        ("b", 8, "a", 2),
        ("c", 8, "c", 1),
        ("d", 9, "d", 1),
        ("e", 10, "e", 1),
    ]
    assert rows_of(designs.nearest_benefit_design(*tables).drop("year")) == [
        ("a", "b", 1),
        ("b", "a", 1),
        ("c", "d", 8 / 9),
        ("d", "c", 8 / 9),
    ]


def test_approx_distinct_offers_are_within_tolerance(spark, data_dir):
    exact = query_rows(
        data_dir,
        """SELECT year, benefit_type, state,
                  count(DISTINCT plan_id), count(DISTINCT (fips, state, zipcode, plan_id))
           FROM charged_benefits JOIN slots USING (search_id)
           WHERE covered AND benefit_type || fips || state || zipcode IS NOT NULL
           GROUP BY year, benefit_type, ROLLUP (state)""",
    )
    estimates = {
        row[:3]: row[3:]
        for row in rows_of(analyse.approx_distinct_offers(spark, data_dir))
    }
    assert estimates.keys() == {row[:3] for row in exact}
    for row in exact:
        assert estimates[row[:3]] == pytest.approx(row[3:], rel=0.05, abs=2)


def test_approx_copay_percentiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    exact = query_rows(
        data_dir,
        """SELECT benefit_type, network_tier, list(copay ORDER BY copay)
           FROM stored_benefits WHERE covered AND copay > 0 GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2:]
        for row in rows_of(analyse.approx_copay_percentiles(spark, data_dir))
    }
    assert actual.keys() == {row[:2] for row in exact}
    for *group_key, copays in exact:
        n_rows, min_copay, *estimates, max_copay = actual[tuple(group_key)]
        assert (n_rows, min_copay, max_copay) == (len(copays), copays[0], copays[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in copays
            assert bisect_left(copays, estimate) <= (quantile + 0.01) * n_rows + 1
            assert bisect_right(copays, estimate) >= (quantile - 0.01) * n_rows - 1

"""Synthetic edge-case tables with deliberately corrupted API responses.

The data satisfies only the guarantees of the real tables. Values are drawn from small sets so
that ties, duplicates and nulls occur in every combination.
"""

import csv
import io
import json
from random import Random

from planlens import codes
from planlens.schemas import BENEFIT_COLUMNS, DEDUCTIBLE_COLUMNS
from tests.builders import timestamp_at, make_page

PLACES = [
    ("00417", "AV", "00233"),
    ("00417", "AV", "00234"),
    ("00418", "AV", "00233"),
    ("00419", "AV", "00235"),
    ("00520", "BE", "00600"),
    ("00521", "BE", "00601"),
    ("417", "av", "00233\n"),
    ("00520", "", ""),
    (None, "BE", "00600"),
    ("00417", None, None),
]
PLAN_IDS = [
    "99990ZZ0010001",
    "A0",
    "A1",
    "A2",
    "B5",
    "B6",
    "a1",
    "",
    "Ａ1",
    "🌿7",
    None,
]
COST_TEXTS = [
    "$40 copay",
    "$1,250.50 and 20% AFTER DEDUCTIBLE",
    "12.5% after deductible; up to 20 visits a year",
    "1,00% or $ 5, then $7.",
    ' say "when", a\\b\n',
    "Básico 安心\r\nrider",
    "",
    None,
]
BENEFIT_TYPES = [*codes.MENTAL_HEALTH_TYPES, codes.PRIMARY_CARE, codes.HOSPITAL_STAY]
INVALID_BENEFIT_TYPES = [
    codes.MENTAL_OUTPATIENT.lower(),
    codes.MENTAL_INPATIENT + " ",
    "",
    None,
]
TIERS = [codes.IN_NETWORK] * 5 + [codes.OUT_OF_NETWORK] * 3 + ["in-network", None]
PREMIUMS = [200.0, 200.0, 250.5, 250.5, 300.0, 410.25, 3600.0, 0.0, -1.0, None]
COPAYS = [0.0, -0.0, 20.0, 20.0, 47.5, -1.0, None]
RATES = [0.0, 0.0, 0.2, 0.5, 1.0, 30.0, None]
MISTYPED_VALUES = [
    None,
    "n/a",
    "12",
    "",
    7,
    2.5,
    True,
    [],
    [1],
    {},
    {"a": None},
    '{"id":"A1"}',
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "{}",
    '[{"plans":[]}]',
    "<html>Back soon</html>",
    '{"plans":[{"id":"A1"}',
    '{"plans":[],"total":0} and more',
    "{'plans':[]}",
    '{"error":null}',
    '{"plans":[{"id":"A1"}],"total":1,"error":"partial"}',
    '{"plans":{"id":"A1"},"Error":1,"note":"error"}',
    '{"plans":null,"total":2}',
]

# (HTTP status, body, expected error kind, expected plan count, expected total)
RESPONSE_CASES = [
    (200, '{"plans":[{},{}],"total":7}', None, 2, 7),
    (399, " {}\n", None, 0, 0),
    (200, '{"plans":[1,null,"x",[]],"total":"4"}', None, 4, 0),
    (200, '{"plans":[1],"total":4.0}', None, 1, 0),
    (200, '{"plans":{"id":"A"},"total":true}', None, 0, 0),
    (200, '{"total":1,"total":2}', None, 0, 2),
    (200, '{"plans":[1,{"id":"A","id":"B"}]}', None, 2, 0),
    (200, '{"error":{"code":1,"code":2}}', "api", 0, None),
    (200, '{"plans":[{"error":1}],"Error":1,"note":"error"}', None, 1, 0),
    (200, '{"misfit":1,"closed":false,"values":[]}', None, 0, 0),
    (400, '{"plans":[{}],"total":1}', "http", 0, None),
    (None, None, "http", 0, None),
    (200, None, "malformed", 0, None),
    (200, "", "malformed", 0, None),
    (200, "null", "malformed", 0, None),
    (200, "[{}]", "malformed", 0, None),
    (200, '{"plans":[{}],"total":1', "malformed", 0, None),
    (200, "{} {}", "malformed", 0, None),
    (200, "{},{}", "malformed", 0, None),
    (200, "{}]}", "malformed", 0, None),
    (200, '{"plans":[{}]}],"x":[1', "malformed", 0, None),
    (200, '{"plans":[{}]}],"closed":true} junk', "malformed", 0, None),
    (200, '{},{"seal":""}]} junk', "malformed", 0, None),
    (200, '{}],"values":[{},{}', "malformed", 0, None),
    (200, '{"error":{"a":1,"a":2},"plans":[{}]}', "api", 0, None),
    (200, "{'total':1}", "malformed", 0, None),
    (200, '{"total":NaN}', "malformed", 0, None),
    (200, '{"error":null}', "api", 0, None),
    (200, '{"plans":[{}],"\\u0065rror":"partial"}', "api", 0, None),
    (200, '{"plans":5,"error":null}', "api", 0, None),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    stored = [_random_stored_rows(rng, search_id) for search_id in range(-2, 60)]
    plans, benefits, deductibles = (
        [row for tables in stored if rng.random() > 0.05 for row in tables[i]]
        for i in range(3)
    )
    pages = [
        row for search_id in range(50, 104) for row in _random_responses(rng, search_id)
    ]
    return {
        "searches": [_random_search(rng, search_id) for search_id in range(100)],
        "raw_pages": _with_duplicates(rng, pages),
        "stored_plans": _with_duplicates(rng, plans),
        "stored_benefits": _with_duplicates(rng, benefits),
        "stored_deductibles": _with_duplicates(rng, deductibles),
        "csv_files": [
            row for i in range(8) for row in _random_csv_files(rng, i, *stored[i][1:])
        ],
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    return rng.sample(rows, len(rows))


def _random_search(rng: Random, search_id: int) -> dict:
    place = rng.choice(PLACES[:1] * 5 + PLACES)
    return dict(
        zip(("fips", "state", "zipcode"), place),
        search_id=search_id,
        year=rng.choice([2023, 2024, 2024, 2025, 2025, None, 25]),
        requested_at=timestamp_at(rng.choice([-1, 0, 600]), days=rng.randrange(4)),
    )


def _random_stored_rows(
    rng: Random, search_id: int
) -> tuple[list[dict], list[dict], list[dict]]:
    choice = rng.choice
    plans, benefits, deductibles = [], [], []
    for position in range(rng.randrange(12)):
        listing_key = {
            "search_id": search_id,
            "plan_id": choice([*PLAN_IDS, f"L{rng.randrange(15)}"]),
        }
        plan_fields = listing_key | {
            "plan_name": choice(COST_TEXTS),
            "premium": choice(PREMIUMS),
        }
        issuer = {
            "id": choice(["1", "2", "3", None]),
            "name": choice(["Elm", "ELM", None]),
        }
        attributes = {
            "metal_level": choice(["Bronze", "Gold", None]),
            "plan_type": choice(["HMO", "PPO", None]),
            "design_type": choice(["DESIGN1", "DESIGN5", "DESIGN6", "design3", None]),
            "issuer": choice([issuer] * 5 + [None]),
        }
        plans.append(plan_fields | attributes | {"plan_pos": position})
        for benefit_type in rng.sample(
            [*BENEFIT_TYPES, choice(INVALID_BENEFIT_TYPES)], choice([0, 3, 7, 7, 7])
        ):
            benefit_fields = {
                "benefit_type": benefit_type,
                "covered": choice([True] * 12 + [False, None]),
            }
            for _ in range(choice([1, 2, 3])):
                cost_fields = {
                    "copay": choice(COPAYS),
                    "coinsurance_rate": choice(RATES),
                }
                tier_fields = {
                    "network_tier": choice(TIERS),
                    "display_string": choice(COST_TEXTS),
                }
                benefits.append(
                    plan_fields | benefit_fields | cost_fields | tier_fields
                )
        for _ in range(rng.randrange(4)):
            cost_fields = {
                "network_tier": choice(TIERS),
                "deductible_type": choice(["Medical", "Combined", "Drug", None]),
                "deductible_amount": choice([0.0, 600.0, 1500.0, 4500.0, -1.0, None]),
                "family_cost": choice(["Individual", "Individual", "Family", None]),
            }
            deductibles.append(listing_key | cost_fields)
    return plans, benefits, deductibles


def _randomly_corrupt(rng: Random, **fields) -> object:
    """Return `fields`, occasionally dropping a key or mistyping a value or the entire object."""
    if rng.random() < 0.03:
        return rng.choice(MISTYPED_VALUES)
    return {
        key: rng.choice(MISTYPED_VALUES) if rng.random() < 0.04 else value
        for key, value in fields.items()
        if rng.random() > 0.04
    }


def _random_plan_document(rng: Random) -> object:
    choice = rng.choice

    def make_cost_sharing() -> object:
        cost_fields = {
            "copay_amount": choice(COPAYS),
            "coinsurance_rate": choice(RATES),
        }
        return _randomly_corrupt(
            rng,
            network_tier=choice(TIERS),
            **cost_fields,
            display_string=choice(COST_TEXTS),
        )

    def make_benefit(benefit_type: str | None) -> object:
        sharings = [make_cost_sharing() for _ in range(rng.randrange(3))]
        covered = choice([True] * 8 + [False])
        return _randomly_corrupt(
            rng,
            type=benefit_type,
            name=choice(COST_TEXTS),
            covered=covered,
            cost_sharings=sharings,
        )

    def make_deductible() -> object:
        cost_fields = {
            "type": "Medical",
            "amount": 1500,
            "family_cost": choice(["Family", True, 9000]),
        }
        return _randomly_corrupt(
            rng,
            network_tier=choice(TIERS),
            **cost_fields,
            display_string=choice(COST_TEXTS),
        )

    extra_field = {
        choice(
            ["rating.source", "error", "metal_level", "type", "hsa_eligible"]
        ): choice(MISTYPED_VALUES)
    }
    return _randomly_corrupt(
        rng,
        id=choice(PLAN_IDS),
        name=choice(COST_TEXTS),
        premium=choice(PREMIUMS),
        **extra_field,
        benefits=[
            make_benefit(benefit_type)
            for benefit_type in [*BENEFIT_TYPES, choice(INVALID_BENEFIT_TYPES)][
                : choice([0, 7, 7])
            ]
        ],
        deductibles=[make_deductible() for _ in range(rng.randrange(3))],
    )


def _random_responses(rng: Random, search_id: int) -> list[dict]:
    rows, offset, total = [], 0, rng.randrange(1, 8)
    for page_no in sorted(rng.sample(range(1, 9), rng.randrange(7))):
        status = 200
        plans = [_random_plan_document(rng) for _ in range(rng.randrange(4))]
        reported_total = rng.choice(
            [total] * 12 + [total + 1, str(total), float(total), None]
        )
        body = json.dumps(
            {"plans": plans, "total": reported_total}, indent=rng.choice([None, 1])
        )
        if rng.random() < 0.3:
            status = rng.choice([200] * 6 + [302, 400, 503, None])
            plans = []
            body = rng.choice(MALFORMED_BODIES)
        fetched_at = timestamp_at(rng.choice([0, 59, 60, 61, 200]))
        rows.append(
            make_page(
                search_id,
                page_no,
                body,
                offset,
                http_status=status,
                fetched_at=fetched_at,
            )
        )
        offset += rng.choice([len(plans)] * 8 + [0, 1])
    return rows


def _random_csv_files(
    rng: Random, search_id: int, benefits: list, deductibles: list
) -> list[dict]:
    def to_csv_text(rows: list[dict], columns: list[str]) -> str:
        buffer = io.StringIO()
        header = rng.sample(columns, len(columns) - rng.choice([0, 0, 1]))
        line_ending = rng.choice(["\n", "\r\n"])
        writer = csv.DictWriter(
            buffer, header, extrasaction="ignore", lineterminator=line_ending
        )
        writer.writeheader()
        writer.writerows(rows + rows[:3])
        return buffer.getvalue() + rng.choice(["", line_ending, "cut,off"])

    plans = [
        p for p in (_random_plan_document(rng) for _ in range(6)) if isinstance(p, dict)
    ]
    files = {
        codes.BENEFITS_CSV: (
            to_csv_text(benefits, list(BENEFIT_COLUMNS)) if benefits else "\n"
        ),
        codes.DEDUCTIBLES_CSV: to_csv_text(deductibles, list(DEDUCTIBLE_COLUMNS)),
        codes.PLANS_CSV: to_csv_text(
            plans, ["id", "name", "premium", "benefits", "deductibles"]
        ),
    }
    return [
        {"search_id": search_id, "file_name": f"{name}.csv", "csv_text": text}
        for name, text in files.items()
    ]

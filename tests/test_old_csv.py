"""Tests for the legacy CSV import. The corrupt records and the malicious cell are synthetic."""

import ast
import csv
import io
import json
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from planlens.functions.python_literals import STRING_LITERAL_PATTERN, _token_to_json
from planlens.jobs import load
from planlens.schemas import BENEFIT_COLUMNS, DEDUCTIBLE_COLUMNS, BOOLEAN, DOUBLE, TEXT
from planlens.sources.old_csv import read_records, recover_benefits_from_plans_csv
from tests.builders import make_benefit, read_rows, rows_of, sharing, table


def make_csv_files_df(spark, name: str, *csv_texts: str):
    rows = [
        {"search_id": i, "file_name": f"{name}.csv", "csv_text": t}
        for i, t in enumerate(csv_texts)
    ]
    return table(spark, "csv_files", rows)


def to_csv_text(*records) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    return buffer.getvalue()


def read_well_formed_records(data_dir: str, name: str):
    """Yield (search_id, record) for records matching the header's field count, using csv.reader."""
    for file in read_rows(data_dir, "csv_files"):
        if file["file_name"] == f"{name}.csv":
            records = [
                r for r in csv.reader(io.StringIO(file["csv_text"], newline="")) if r
            ]
            for record in records[1:]:
                if len(record) == len(records[0]):
                    yield file["search_id"], dict(zip(records[0], record))


def parse_cell(cell: str | None, data_type) -> object:
    if data_type == DOUBLE:
        return float(cell) if re.fullmatch(r"-?\d+(\.\d+)?", cell or "") else None
    return (
        {"True": True, "False": False}.get(cell)
        if data_type == BOOLEAN
        else cell or None
    )


def get_typed_field(item: object, key: str, *types: type) -> object:
    value = item.get(key) if isinstance(item, dict) else None
    return value if type(value) in types else None


def test_import_matches_python_reference(spark, data_dir, out_dir):
    imported_tables = {
        "benefit_info": (
            load.import_old_csv_files(spark, data_dir, out_dir),
            BENEFIT_COLUMNS,
        ),
        "deductibles_df": (
            spark.read.parquet(f"{out_dir}/deductibles"),
            DEDUCTIBLE_COLUMNS,
        ),
    }
    for name, (actual_df, columns) in imported_tables.items():
        expected = {
            (
                search_id,
                *(
                    parse_cell(cells.get(column), data_type)
                    for column, data_type in columns.items()
                ),
            )
            for search_id, cells in read_well_formed_records(data_dir, name)
        }
        assert expected and Counter(rows_of(actual_df)) == Counter(expected)


def test_benefit_recovery_matches_python_reference(spark, data_dir):
    expected = []
    for search_id, cells in read_well_formed_records(data_dir, "plans_df"):
        try:
            benefits = ast.literal_eval(cells.get("benefits") or "[]")
        except ValueError:
            continue
        plan_fields = (
            cells.get("id") or None,
            cells.get("name") or None,
            parse_cell(cells.get("premium"), DOUBLE),
        )
        for benefit in benefits if isinstance(benefits, list) else []:
            benefit_fields = (
                get_typed_field(benefit, "type", str),
                get_typed_field(benefit, "name", str),
                get_typed_field(benefit, "covered", bool),
            )
            for cost_sharing in get_typed_field(benefit, "cost_sharings", list) or []:
                amounts = (
                    get_typed_field(cost_sharing, key, int, float)
                    for key in ("copay_amount", "coinsurance_rate")
                )
                tier = get_typed_field(cost_sharing, "network_tier", str)
                display_string = get_typed_field(cost_sharing, "display_string", str)
                expected.append(
                    (
                        search_id,
                        *plan_fields,
                        *benefit_fields,
                        tier,
                        *amounts,
                        display_string,
                    )
                )
    actual_df = load.recover_benefits_from_plans_csv(spark, data_dir)
    assert expected and Counter(rows_of(actual_df)) == Counter(expected)


def test_fields_are_parsed_and_cast_strictly(spark):
    lines = [
        "",
        '"flag",text,number',
        'TRUE," a,""b""\r\n\r\nc ",1e-05',
        "",
        'yes,5" pipe\\,NaN',
        'false,"", 1',
        ",,-.5",
        "too,short",
        'True,x,1,"one too many, never closed',
    ]
    truncated_csv = 'number,text\n7,"cut ""off'
    columns = {"text": TEXT, "number": DOUBLE, "flag": BOOLEAN, "absent": TEXT}
    records_df = read_records(
        make_csv_files_df(spark, "f", "\r\n".join(lines), truncated_csv, "\n", ""),
        "f",
        columns,
    )
    assert rows_of(records_df.filter("problem IS NULL"), "record_no", *columns) == [
        (1, ' a,"b"\r\n\r\nc ', 0.00001, True, None),
        (1, 'cut "off', 7, None, None),
        (2, '5" pipe\\', None, None, None),
        (3, None, None, False, None),
        (4, None, -0.5, None, None),
    ]
    malformed_rows = rows_of(
        records_df.filter("problem = 'wrong_field_count'"), "record_no", "record"
    )
    assert malformed_rows == [(5, lines[-2]), (6, lines[-1])]


def test_parses_very_long_field(spark):
    cell = 'a"b,\n' * 200_000
    records_df = read_records(
        make_csv_files_df(spark, "f", to_csv_text(["text"], [cell])),
        "f",
        {"text": TEXT},
    )
    assert rows_of(records_df, "text") == [(cell,)]


def test_cells_are_parsed_with_python_literal_semantics(spark, out_dir):
    names = [
        "it's",
        "both ' and \"",
        "True, None: False]",
        "\x07\xa0\t\n\\",
        "é🌿\U000e0001",
        "",
    ]
    cells = [
        repr([make_benefit(name=name, cost_sharings=[sharing(1e-07, True)])])
        for name in names
    ]
    csv_text = to_csv_text(
        ["id", "benefits"], *enumerate(cells), [9, ascii([make_benefit(name="é🌿")])]
    )
    actual_df = recover_benefits_from_plans_csv(
        make_csv_files_df(spark, "plans_df", csv_text), out_dir
    )
    assert rows_of(
        actual_df, "plan_id", "benefit_name", "copay", "coinsurance_rate"
    ) == [
        *((str(i), name, 1e-07, None) for i, name in enumerate(names)),
        ("9", "é🌿", 20, 0),
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.recursive(
        st.none() | st.booleans() | st.integers() | st.text("'\"\\, \nTrueNonlé🌿"),
        lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    )
)
def test_python_literal_to_json_conversion_preserves_value(value):
    assert (
        json.loads(
            "".join(map(_token_to_json, STRING_LITERAL_PATTERN.split(repr(value))))
        )
        == value
    )


def test_unparseable_cells_are_quarantined_and_never_executed(spark, tmp_path, out_dir):
    execution_marker = tmp_path / "executed"
    csv_text = to_csv_text(
        ["benefits", "id"],
        [f"[open({str(execution_marker)!r}, 'w')]", "A"],
        ["[{'type': 'cut", "B"],
        ["{'no': 'list'}", "C"],
        ["[{'covered': true}]", "D"],
        ["", "E"],
        ["[]"],
        [repr([make_benefit()]), "F"],
    )
    recovered_df = recover_benefits_from_plans_csv(
        make_csv_files_df(spark, "plans_df", csv_text), out_dir
    )
    assert rows_of(recovered_df, "plan_id") == [("F",)]
    assert rows_of(
        spark.read.parquet(f"{out_dir}/quarantine/plans"), "record_no", "problem"
    ) == [
        *((record_no, "unreadable_benefits") for record_no in (1, 2, 3, 4)),
        (6, "wrong_field_count"),
    ]
    assert not execution_marker.exists()

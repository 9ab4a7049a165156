import pytest

from planlens import cli
from planlens.jobs import collect
from tests.builders import read_csv
from tests.fake_service import API_KEY, ENDPOINT

LOCATION_ARGS = [
    "--fips",
    "00001",
    "--state",
    "AA",
    "--zipcode",
    "00002",
    "--out-dir",
    "unused",
]


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_passes_options_to_job_and_writes_csv(odd_dir, out_dir):
    cli.main(
        [
            "page_by_premium",
            "--data-dir",
            odd_dir,
            "--limit=1",
            "--offset=2",
            "--csv",
            out_dir,
        ]
    )
    header, records = read_csv(out_dir)
    assert {record[header.index("premium_rank")] for record in records} == {"3"}


def test_prints_result_by_default(odd_dir, capsys):
    cli.main(
        [
            "clean_plans",
            "--data-dir",
            odd_dir,
            "--columns",
            "premium",
            "notes",
            "--show",
            "1",
        ]
    )
    stdout = capsys.readouterr().out
    assert "issuer" in stdout and "premium" not in stdout


def test_reads_api_key_from_environment(monkeypatch, capsys):
    def raise_with_call_args(spark, *args, transport, out_dir):
        raise RuntimeError(
            args, transport.concurrency, transport.connect.__self__.api_key
        )

    monkeypatch.setattr(collect.extraction, "extract_place", raise_with_call_args)
    command = [
        "extract_place",
        *LOCATION_ARGS,
        "--endpoint",
        ENDPOINT,
        "--concurrency",
        "2",
    ]

    monkeypatch.delenv(cli.API_KEY_VARIABLE, raising=False)
    with pytest.raises(SystemExit):
        cli.main(command)
    assert cli.API_KEY_VARIABLE in capsys.readouterr().err

    monkeypatch.setenv(cli.API_KEY_VARIABLE, API_KEY)
    with pytest.raises(RuntimeError) as exc_info:
        cli.main(command)
    assert exc_info.value.args == (("00001", "AA", "00002", 2025), 2, API_KEY)

"""Tests for the command-line interface."""

from datetime import date

import pytest

from hazeline import cli
from hazeline.operators.holidays import Period
from tests.compare import values
from tests.rows import weather


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.get_jobs())


def test_job_parameters_are_parsed_from_cli_options():
    arguments = "run_all_stages --data in --output out --year 2023 --holiday 2023-01-20..2023-01-26 --no-resume"
    options = cli.build_parser().parse_args(arguments.split())
    assert (options.year, options.zone, options.resume) == (2023, "+07:00", False)
    assert options.holiday == Period(date(2023, 1, 20), date(2023, 1, 26))


def test_job_writes_result_to_its_output_directory(
    spark, tables, output_dir, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    data_dir = tables(weather_hourly=[weather("2024-05-01 10:00", temp=25)])
    cli.main(
        [
            "reprocess_with_new_limits",
            "--data",
            data_dir,
            "--output",
            output_dir,
            "--limits",
            '{"temp": [0, 20]}',
        ]
    )
    assert values(
        spark.read.parquet(f"{output_dir}/reprocess_with_new_limits/result"),
        "temp_blanked",
    ) == [1]

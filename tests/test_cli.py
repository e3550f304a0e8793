"""Test the command-line interface."""

from datetime import date

from caretier import cli
from caretier.models.learners import Boosted
from caretier.models.registry import PENDING, Registry
from caretier.study import DateWindow, Study


def parse_job_arguments(command_line):
    return cli.build_job_kwargs(cli.build_parser().parse_args(command_line.split()))


def test_options_are_parsed_into_config_objects():
    assert parse_job_arguments(
        "train-boosted in --out-dir out --learning-rate 0.2 --seed 7"
    ) == {
        "data_dir": "in",
        "out_dir": "out",
        "learner": Boosted(learning_rate=0.2, seed=7),
        "run_name": "boosted",
    }
    job_kwargs = parse_job_arguments(
        "risk-labels in --outcome 2009-07-01..2010-06-30 --no-eras-require-visit"
    )
    outcome = DateWindow(date(2009, 7, 1), date(2010, 6, 30))
    assert job_kwargs["study"] == Study(outcome=outcome, eras_require_visit=False)
    assert parse_job_arguments("review-version out 3") == {
        "out_dir": "out",
        "version": 3,
        "reject": False,
    }


def test_raw_validation_lists_failed_checks_and_exits_non_zero(
    spark, small_data, tmp_path, capsys
):
    assert (
        cli.main(["raw-validation-gate", small_data, "--out-dir", str(tmp_path)]) == 1
    )
    assert "FAILED expected_row_count person (observed 100)" in capsys.readouterr().err
    assert spark.read.json(f"{tmp_path}/validation_report").count() == 24


def test_missing_input_exits_non_zero(spark, tmp_path, capsys):
    assert cli.main(["visit-type-mix", str(tmp_path)]) == 1
    assert "visit_occurrence" in capsys.readouterr().err


def test_champion_selection_registers_only_an_accepted_run(
    spark, data_root, tmp_path, capsys
):
    command = [
        "champion-selection",
        str(data_root / "sf0.1"),
        "--out-dir",
        str(tmp_path),
    ]
    registry = Registry.under(spark, str(tmp_path))
    assert cli.main([*command, "--recall-floor", "1.1"]) == 1
    assert registry.versions() == []

    assert cli.main(command) == 0
    (version,) = registry.versions()
    assert version.approval_status == PENDING
    assert version.metrics["test_macro_f1"] > version.metrics["baseline_macro_f1"]
    assert version.run_name in capsys.readouterr().out


def test_scoring_without_a_promoted_model_exits_non_zero(
    spark, built_table, tmp_path, capsys
):
    assert cli.main(["score-in-production", built_table, str(tmp_path), "today"]) == 1
    assert "was promoted" in capsys.readouterr().err

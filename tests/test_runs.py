"""Tests for pipeline run reports and the command-line interface."""

import datetime
import inspect
import shutil

import pytest

from claimcast import cli
from claimcast.plans import reports
from claimcast.plans.catalog import JOBS
from claimcast.reporting import documents
from tests.support import write_tables


def test_report_shows_partial_results_for_corrupt_files(spark, tmp_path, capsys):
    # The truncated JSON and the invalid bytes are synthetic test data.
    (tmp_path / "model_metrics.json").write_text('{"claim_prediction": {"auc": 0.')
    (tmp_path / "predictions_claim_risk.csv").write_text(
        "risk_score,vehicle_id\n0.9,7\nn/a,8\n"
    )
    (tmp_path / "cost_forecast.csv").write_bytes(b'\xff\xfe\x00"\n\x01,\x02')
    (tmp_path / "feature_importance.csv").write_text("")
    assert cli.main(["report", "--input", str(tmp_path)]) == 1
    captured = capsys.readouterr()
    assert "lacks these inputs: importance" in captured.err
    lines = [" ".join(line.split()) for line in captured.out.splitlines()]
    assert {"ROC AUC N/A", "7 90.00% N/A", "8 N/A N/A", "high 1 100.00%"} <= set(lines)
    assert lines.count("Nothing to show.") == 4


def test_duplicate_json_keys_use_last_value(spark, tmp_path):
    # The malformed JSON is synthetic test data.
    document = """{"claim_prediction": {"f1": 0.1}, "claim_prediction": {"auc": 1, "auc": 0.6},
        "cost_forecasting": {"by_variant": {"a": 1, "a": {"backtest": {"mae": 2, "rmse": NaN}}}}}"""
    data_dir = write_tables(
        tmp_path, model_runs=[{"run_id": 1, "metrics_json": document}]
    )
    metrics = reports.stored_metrics_report(spark, data_dir).first()
    assert (metrics.readable, metrics.auc, metrics.f1) == (True, 0.6, None)
    variants = reports.stored_variant_metrics(spark, data_dir).collect()
    assert variants == [(1, "a", None, None, None, 2.0, None)]


def test_json_with_unsupported_literals_or_trailing_content_is_unreadable(
    spark, tmp_path
):
    # The malformed JSON documents are synthetic test data.
    texts = [
        '{"a": Infinity}',
        '{"a": 1, "a": -Infinity}',
        '{"a": -NaN}',
        "{}]",
        "{}, {}",
        "{} {}",
    ]
    runs = [{"run_id": n, "metrics_json": text} for n, text in enumerate(texts)]
    metrics_df = reports.stored_metrics_report(
        spark, write_tables(tmp_path, model_runs=runs)
    )
    assert [row.readable for row in metrics_df.collect()] == [False] * len(texts)


def test_well_formed_json_skips_python_fallback(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(documents, "without_repeated_keys", lambda text: 1 / 0)
    document = r"""{"cost_forecasting": {"by_variant": {"\" NaN\\": {"backtest":
        {"rmse":NaN, "mae": 2, "mape": 1e999}}}}}"""
    data_dir = write_tables(
        tmp_path, model_runs=[{"run_id": 1, "metrics_json": document}]
    )
    variants = reports.stored_variant_metrics(spark, data_dir).collect()
    assert variants == [(1, '" NaN\\', None, None, None, 2.0, None)]


def test_cli_prints_result_and_writes_only_to_new_directory(
    spark, small_dir, tmp_path, capsys
):
    command = ["column_completeness", "--input", small_dir, "--result"]
    assert cli.main([*command, f"{tmp_path}/result"]) == 0
    assert "claim_id" in capsys.readouterr().out
    assert cli.main([*command, str(tmp_path)]) == 1
    assert spark.read.parquet(f"{tmp_path}/result").count() == 40


@pytest.mark.parametrize(
    "command", ["run", "report", "claims_upsert", "stream_monthly_cost"]
)
def test_cli_exits_with_error_message_when_input_is_missing(
    spark, tmp_path, capsys, command
):
    assert (
        cli.main([command, "--input", str(tmp_path), "--output", f"{tmp_path}/out"])
        == 1
    )
    assert capsys.readouterr().err.startswith("claimcast: found no ")


def test_every_job_has_cli_subcommand():
    parser = cli.build_parser()
    for name, job in JOBS.items():
        assert list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
        output = (
            ["--output", "out"]
            if "output_dir" in inspect.signature(job).parameters
            else []
        )
        assert parser.parse_args([name, "--input", "in", *output]).job is job
    args = parser.parse_args(
        ["run", "--input", "i", "--output", "o", "--run-date", "2030-01-02"]
    )
    assert args.run_date == datetime.date(2030, 1, 2)

"""The command-line runner writes a job's result where it is told."""

from __future__ import annotations

from quarry.__main__ import main, resolve
from quarry.plans import reports


def test_resolve_names_a_job():
    assert resolve("plans.reports.ticket_reopen_rate_by_issue") is reports.ticket_reopen_rate_by_issue


def test_cli_writes_result(spark, sf001, tmp_path):
    out = str(tmp_path / "reopen")
    main(["plans.reports.ticket_reopen_rate_by_issue", sf001, "--out", out, "--format", "csv"])
    written = spark.read.option("header", True).csv(out)
    assert written.columns == ["issue_type", "tickets", "closed", "reopened", "reopen_rate"]
    assert written.count() == reports.ticket_reopen_rate_by_issue(spark, sf001).count()

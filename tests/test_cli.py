"""The command-line runner resolves jobs by module and name and runs them in the active session."""

from __future__ import annotations

import pytest

from tablesmith import cli


def test_resolve_rejects_bad_names():
    with pytest.raises(SystemExit):
        cli.resolve("no_module_part")
    with pytest.raises(SystemExit):
        cli.resolve("sales._is")
    with pytest.raises(SystemExit):
        cli.resolve("sales.not_a_job")
    assert cli.resolve("sales.returns_rate_by_category").__name__ == "returns_rate_by_category"


def test_main_runs_a_job(spark, sf001, capsys):
    assert cli.main(["sales.returns_rate_by_category", sf001, "--show", "0"]) == 0
    assert capsys.readouterr().out.strip().isdigit()

"""The command-line runner finds jobs by name."""

from __future__ import annotations

import pytest

from roadlens.__main__ import find_job
from roadlens.jobs import reports


def test_finds_jobs_by_name():
    assert find_job("deaths_by_density") is reports.deaths_by_density


def test_rejects_unknown_and_private_names():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    with pytest.raises(SystemExit):
        find_job("_root")

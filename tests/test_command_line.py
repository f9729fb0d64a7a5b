"""Tests for the CLI that runs jobs by name."""

from __future__ import annotations

import pytest

from pigeonhole import __main__ as command_line
from pigeonhole.catalog import JOBS


def test_rejects_unknown_option(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["ngram_counts", "anywhere", "--option", "shortest=2"])
    assert "its options are ['longest']" in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    assert JOBS.keys() <= set(capsys.readouterr().out.split())

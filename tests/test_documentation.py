"""Test that the documentation and the CLI list every query in the catalog."""

import re
from pathlib import Path

from sector_signals import cli
from sector_signals.plans.catalog import QUERIES


def test_docs_list_every_query():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    assert sorted(re.findall(r"^\| `(\w+)`", text, re.MULTILINE)) == sorted(QUERIES)


def test_cli_describes_every_query_in_one_line(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)

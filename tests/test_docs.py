"""Check that the documentation stays in sync with the code."""

import re
import shlex
from pathlib import Path

import pytest

from versegate.cli.parser import build_parser
from versegate.queries.catalogue import QUERIES

ROOT = Path(__file__).parents[1]


def test_docs_list_every_query_with_its_summary():
    page = (ROOT / "docs" / "queries.md").read_text(encoding="utf-8")
    documented = dict(re.findall(r"^\| `(\w+)` \| (.*) \|$", page, re.MULTILINE))
    assert documented == {
        name: query.__doc__.splitlines()[0] for name, query in QUERIES.items()
    }


@pytest.mark.parametrize("page", ["README.md", "docs/jobs.md"])
def test_example_commands_are_valid(page):
    text = (ROOT / page).read_text(encoding="utf-8").replace("\\\n", "")
    examples = "".join(re.findall(r"```sh(.*?)```", text, re.DOTALL))
    commands = re.findall(r"^versegate (.*)$", examples, re.MULTILINE)
    assert commands
    for command in commands:
        build_parser().parse_args(shlex.split(command))

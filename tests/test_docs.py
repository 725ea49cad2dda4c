"""Tests that the documentation stays in sync with the code."""

import re
from pathlib import Path

from flightlens.queries import named_queries


def test_every_named_query_is_documented():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert set(re.findall(r"^\| `(\w+)` \|", text, re.MULTILINE)) == set(
        named_queries()
    )

"""Check that the documentation stays in sync with the code."""

import re
from pathlib import Path

from quotemill.registry import get_all_queries

DOCS_DIR = Path(__file__).parents[1] / "docs"


def test_docs_list_every_registered_query_with_its_docstring():
    rows = re.findall(
        r"^\| `(\w+)` \| (.*?) \|", (DOCS_DIR / "queries.md").read_text(), re.MULTILINE
    )
    assert dict(rows) == {
        name: query.__doc__ for name, query in get_all_queries().items()
    }

"""Tests for the named query catalog."""

import inspect
from pathlib import Path

from fleetgen.plans.catalog import TOPICS, get_all_queries, get_topic_queries

ROOT = Path(__file__).resolve().parents[1]


def test_query_documentation_is_up_to_date():
    lines = (ROOT / "QUERIES.md").read_text(encoding="utf-8").splitlines()
    assert [line for line in lines if line.startswith("| `")] == [
        f"| `{name}` | {inspect.getdoc(query).splitlines()[0]} |"
        for name, query in get_all_queries().items()
    ]


def test_every_sql_file_belongs_to_a_query():
    for topic in TOPICS:
        sql_names = {
            file.stem for file in (ROOT / "fleetgen" / "plans" / topic).glob("*.sql")
        }
        assert sql_names <= get_topic_queries(topic).keys()

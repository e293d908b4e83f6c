"""Reference SQL for each job's expected output, stored in each package's ``sql/`` directory.

The statements run on DuckDB against views named after the tables, and favour clarity over
scalability. The tests compare each job's output with that of its statement. A ``$name``
placeholder inlines another statement as a subquery.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    """Load the named SQL statement, recursively expanding its ``$name`` placeholders."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    subqueries = {
        identifier: f"(\n{load_statement(identifier)})"
        for identifier in template.get_identifiers()
    }
    return template.substitute(subqueries)

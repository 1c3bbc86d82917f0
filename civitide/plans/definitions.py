"""The plans' results stated a second time, in plain SQL for DuckDB, for the tests to compare with.

The statements are written to be obviously right, not fast. Each is a file named for what it
computes, and reads the raw tables by name. A line such as ``-- uses: a, b`` names other
files whose results it also reads.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        file.stem: file.read_text("utf-8")
        for file in Path(__file__).parent.glob("*/*.sql")
    }


def has_definition(name: str) -> bool:
    """Whether there is a statement for the result of that name."""
    return name in _load_statements()


def get_definition(name: str) -> str:
    """One self-contained statement for the result of that name."""
    return expand_dependencies(_load_statements()[name])


def expand_dependencies(statement: str) -> str:
    """``statement`` with all that it uses, directly or not, as common table expressions."""
    used = ",\n".join(
        f"{name} AS (\n{_load_statements()[name]})"
        for name in _find_dependencies(statement)
    )
    return f"WITH {used}\nSELECT * FROM (\n{statement})" if used else statement


def _find_dependencies(statement: str) -> list[str]:
    names = []
    for line in re.findall(r"^-- uses: (.*)", statement, re.MULTILINE):
        for name in line.split(", "):
            names += [*_find_dependencies(_load_statements()[name]), name]
    return list(dict.fromkeys(names))

"""Reference implementations of the exact jobs, as plain DuckDB SQL over the source tables.

The statements are in the `sql` directory next to each job's code. They are written for clarity and share
no logic with the Spark jobs, so that the two can be checked against each other. A statement can
select from another by name, and call a macro from `functions/sql` as `@name{a; b}`.
`@afresh{name}` inlines a whole statement, so that it reads any source tables redefined in that scope.
"""

import re
from functools import cache
from pathlib import Path

_MACRO_PATTERN = re.compile(r"@(\w+)\{([^{}]*)\}")
_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN|UNPIVOT)\s+(\w+)")


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {
        file.stem: re.sub(r"(?m)^--.*\n", "", file.read_text("utf-8")).strip()
        for file in files
    }


def list_statement_names() -> list[str]:
    return sorted(_load_sql_files())


def _expand_macro(use: re.Match) -> str:
    if use[1] == "afresh":
        return render_statement(use[2])
    arguments = use[2].split(";")
    return re.sub(
        r"\$(\d)",
        lambda placeholder: arguments[int(placeholder[1]) - 1].strip(),
        _load_sql_files()[use[1]],
    )


def _resolve_dependencies(name: str) -> list[str]:
    direct_dependencies = [
        relation
        for relation in _RELATION_PATTERN.findall(_load_sql_files()[name])
        if relation in _load_sql_files()
    ]
    return list(
        dict.fromkeys(
            dependency
            for relation in direct_dependencies
            for dependency in (*_resolve_dependencies(relation), relation)
        )
    )


def render_statement(name: str) -> str:
    """Render the named statement as a single query that depends only on the source tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]}\n)"
        for cte_name in (*_resolve_dependencies(name), name)
    )
    query = f"WITH {ctes}\nSELECT * FROM {name}"
    while _MACRO_PATTERN.search(query):
        query = _MACRO_PATTERN.sub(_expand_macro, query)
    return query

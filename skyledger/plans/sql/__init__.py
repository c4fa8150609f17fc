"""Reference implementations of the plans in plain DuckDB SQL, not optimised for scale.

The statements read views named after the input tables. A ``-- uses: a, b`` directive includes
``a.sql`` and ``b.sql`` as CTEs named ``a`` and ``b``.
"""

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` with its dependencies expanded."""
    return expand_dependencies(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_dependencies(sql: str) -> str:
    """Prepend the statements listed in the ``-- uses:`` directive of ``sql`` as CTEs."""
    directive = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    if not directive:
        return sql.strip()
    ctes = [
        f"{name} AS MATERIALIZED (\n{load_statement(name)}\n)"
        for name in directive[1].split(", ")
    ]
    body = sql.replace(directive[0], "").strip()
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body}\n)"


def has_statement(name: str) -> bool:
    """Return whether ``<name>.sql`` exists.

    Estimates, models and connected components have no reference SQL.
    """
    return files(__name__).joinpath(f"{name}.sql").is_file()

"""Reference SQL implementations of the queries, in DuckDB's dialect.

Each package keeps its statements in its ``sql`` folder. They favor clarity over scalability, and
the tests compare the Spark jobs' output against them. A statement reads the input tables by name
and may also reference the shared CTEs defined in this folder.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

# In dependency order: each CTE references only those listed before it.
_DEFINITIONS = (
    "complete_feed",
    "first_transactions",
    "usable_products",
    "usable_deliveries",
    "facts",
    "wide_facts",
    "product_pairs",
    "csv_fields",
    "checked_lines",
    "staged_customers",
    "staged_products",
    "staged_transactions",
)


def has_statement(package: str, name: str) -> bool:
    return _statement_path(package, name).is_file()


def load_statement(package: str, name: str) -> str:
    """Load ``<package>/sql/<name>.sql`` and prepend the CTEs it depends on."""
    body = _statement_path(package, name).read_text(encoding="utf-8")
    ctes: list[str] = []
    for cte_name in reversed(_DEFINITIONS):
        if re.search(rf"\b(FROM|JOIN) {cte_name}\b", "\n".join([body, *ctes])):
            cte_sql = (files(__name__) / f"{cte_name}.sql").read_text(encoding="utf-8")
            ctes.insert(0, f"{cte_name} AS MATERIALIZED (\n{cte_sql})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{body})" if ctes else body


def _statement_path(package: str, name: str) -> Traversable:
    return files("tillhouse") / package / "sql" / f"{name}.sql"

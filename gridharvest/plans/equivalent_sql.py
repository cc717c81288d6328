"""DuckDB SQL reference implementations of the reports, run over the landed tables to cross-check results in tests.

The queries in `sql/` are deliberately simple and share no code with the Spark plans. Within a query,
`${name}` expands to the contents of `name.sql`.
"""

from importlib.resources import files
from string import Template


def equivalent_sql(name: str) -> str:
    """Load the query in `sql/<name>.sql`, recursively inlining the queries it references."""
    template = Template(
        files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    )
    return template.substitute(
        {
            dependency: equivalent_sql(dependency)
            for dependency in template.get_identifiers()
        }
    )

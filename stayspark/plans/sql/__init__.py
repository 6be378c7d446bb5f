"""DuckDB SQL reference implementations of the jobs with exact results, for independent checks."""

from importlib.resources import files
from string import Template


def load_duckdb_sql(name: str) -> str:
    """Load ``<name>.sql``, recursively inlining ``other.sql`` as a subquery for each ``$other``."""
    template = Template(
        files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return template.substitute(
        {
            dependency: f"({load_duckdb_sql(dependency)})"
            for dependency in template.get_identifiers()
        }
    )

"""Reference DuckDB SQL defining each job's expected output. The tests compare each job against its statement.

Each statement is named after its job and stored in the adjacent ``sql`` folder. ``$name`` includes another statement;
files prefixed with an underscore are include-only fragments.
"""

from importlib.resources import files
from string import Template


def load_statements() -> dict[str, str]:
    """Return each job's SQL statement with all includes expanded."""
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in ("callyield.plans", "callyield.streaming")
        for file in (files(package) / "sql").iterdir()
    }

    def expand_includes(name: str) -> str:
        template = Template(sql_by_name[name])
        return template.substitute(
            {
                included: expand_includes(included)
                for included in template.get_identifiers()
            }
        )

    return {
        name: expand_includes(name)
        for name in sorted(sql_by_name)
        if not name.startswith("_")
    }

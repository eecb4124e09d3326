"""Reference SQL (DuckDB dialect) stating what each query returns.

Each file is one query over the staging tables registered as views under
their own names. The tests compare the Spark operators with these statements;
the library itself doesn't execute them.
"""

from __future__ import annotations

from importlib import resources

def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def reference_sql(name: str) -> str:
    """The statement for query `name`, without its leading comment lines."""
    lines = _text(name).splitlines()
    while lines and lines[0].lstrip().startswith("--"):
        lines.pop(0)
    return "\n".join(lines)

"""Reference SQL shipped beside the jobs.

``<name>.sql`` in this folder states, in DuckDB's dialect over the tables
registered as views under their names, the rows job ``name`` returns. The
tests run both and compare them.
"""

from importlib import resources


def sql_text(name: str) -> str:
    return resources.files("gridcast.plans").joinpath(f"{name}.sql").read_text()

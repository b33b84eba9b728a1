"""DuckDB SQL stating what some jobs return, kept beside the jobs as .sql files.

Each ``<job>.sql`` file in this folder reads the raw tables by name and
returns the job's rows at its default parameters; tests compare both.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_texts() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file next to the jobs."""
    out = {}
    for f in resources.files("cumulus.plans").iterdir():
        if f.name.endswith(".sql"):
            out[f.name[: -len(".sql")]] = f.read_text()
    return dict(sorted(out.items()))


def reference_sql(name: str) -> str:
    return resources.files("cumulus.plans").joinpath(f"{name}.sql").read_text()

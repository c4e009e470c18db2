"""DuckDB SQL that states what several jobs return, over the raw input tables
registered as views under their names.  Tests compare the jobs with it.

The .sql files in ``sql/`` beside this module share ``_common.sql`` and use ``$instant`` (a UTC timestamp literal)
and ``$seed``; ``load`` fills in the jobs' defaults.
"""

from __future__ import annotations

from importlib import resources
from string import Template

from citypicks import preset
from citypicks.plans.jobs import DEFAULT_INSTANT


def load(name: str, instant: str = DEFAULT_INSTANT, seed: int = preset.DEFAULT_SEED) -> str:
    folder = resources.files("citypicks.plans").joinpath("sql")
    common = folder.joinpath("_common.sql").read_text(encoding="utf-8")
    common = "\n".join(line for line in common.splitlines() if not line.startswith("--"))
    text = folder.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    ts = instant.replace("T", " ").replace("Z", "")
    params = {"instant": f"TIMESTAMPTZ '{ts}+00'", "seed": str(seed)}
    return Template(Template(text).safe_substitute(common=common)).safe_substitute(params)


def common_definitions(instant: str = DEFAULT_INSTANT, seed: int = preset.DEFAULT_SEED) -> str:
    """The shared CTE definitions (without WITH), parameters filled in, for statements kept elsewhere."""
    folder = resources.files("citypicks.plans").joinpath("sql")
    common = folder.joinpath("_common.sql").read_text(encoding="utf-8")
    common = "\n".join(line for line in common.splitlines() if not line.startswith("--"))
    ts = instant.replace("T", " ").replace("Z", "")
    return Template(common).safe_substitute({"instant": f"TIMESTAMPTZ '{ts}+00'", "seed": str(seed)})


def names() -> list[str]:
    folder = resources.files("citypicks.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))


def load_all() -> dict[str, str]:
    return {n: load(n) for n in names()}

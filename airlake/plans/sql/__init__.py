"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file is a complete query over the pipeline's tables registered as
views under their names.  A line `-- with: staged` is replaced by the
shared definition of the staged readings, so each statement stays whole
when loaded.
"""

from __future__ import annotations

from importlib import resources

_INCLUDE = "-- with: "


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def expand(text: str) -> str:
    """SQL text with every `-- with: NAME` line replaced by the shared
    definition NAME (for example the staged readings)."""
    lines = []
    for line in text.splitlines():
        if line.startswith(_INCLUDE):
            lines.append(expand(_text("_" + line[len(_INCLUDE):].strip()).rstrip()))
        else:
            lines.append(line)
    return "\n".join(lines)


def load(name: str) -> str:
    """The complete SQL text of `name`.sql with its shared definitions expanded."""
    return expand(_text(name))


def names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )

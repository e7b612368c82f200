"""Reference SQL kept beside the operators, used to test them.

Each ``<name>.sql`` file in the package states what one query returns, as
plain SQL over the input tables (registered as views under their table names,
e.g. in DuckDB). A file may embed another with ``{{other_name}}``, which is
replaced by that file's text, so shared steps such as the catalog projection
are written once.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_INCLUDE = re.compile(r"\{\{\s*([a-z0-9_]+)\s*\}\}")


@lru_cache(maxsize=None)
def _index() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def names() -> list[str]:
    return sorted(_index())


def load(name: str) -> str:
    """The SQL text for ``name`` with every ``{{include}}`` expanded."""
    return _expand(name, ())


def _expand(name: str, stack: tuple[str, ...]) -> str:
    if name in stack:
        raise ValueError(f"circular include: {' -> '.join(stack + (name,))}")
    path = _index().get(name)
    if path is None:
        raise KeyError(f"no reference SQL named {name!r}")
    text = path.read_text()
    text = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _INCLUDE.sub(lambda m: _expand(m.group(1), stack + (name,)), text).strip().rstrip(";")

"""End-to-end jobs. Each takes a session and the folder holding the input tables and returns one
DataFrame; jobs that write put their output in a new folder under the session's checkpoint folder.

Many jobs have a reference statement in SQL beside their module (``<job>.sql``); it states over the
same tables, registered under their names, what the job returns, and the tests compare the two. A
statement that builds on another names it on a first line ``-- needs: <name>, ...`` and uses it as a
table; :func:`reference_sql` places the named statements in front as common table expressions.
"""

from __future__ import annotations

from importlib import resources

_NEEDS = "-- needs:"


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _needs(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if not first.startswith(_NEEDS):
        return []
    return [n.strip() for n in first[len(_NEEDS):].split(",") if n.strip()]


def _ordered(name: str, seen: list[str]) -> list[str]:
    for dep in _needs(_text(name)):
        if dep not in seen:
            _ordered(dep, seen)
            seen.append(dep)
    return seen


def reference_sql(name: str) -> str:
    """The reference SQL of a job, with the statements it needs placed in front."""
    deps = _ordered(name, [])
    body = _text(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_text(d)}\n)" for d in deps)
    lines = body.splitlines()
    first = next(i for i, line in enumerate(lines) if line.strip() and not line.strip().startswith("--"))
    head = lines[first].lstrip()
    if head[:5].upper() == "WITH ":
        rest = "\n".join(lines[:first] + [head[5:]] + lines[first + 1:])
        return f"WITH {ctes},\n{rest}"
    return f"WITH {ctes}\n{body}"

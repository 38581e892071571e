"""Reference SQL for reports whose result SQL can state exactly.

Each ``<name>.sql`` file computes the same result as the report ``name`` over
the raw tables registered as views under their table names (DuckDB dialect).
A file may start with ``-- uses: a, b`` to build on other reports; ``load``
inlines those as common table expressions, so the returned text is
self-contained.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def _raw(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        line = line.strip()
        if line.startswith("-- uses:"):
            return [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
    return []


def load(name: str) -> str:
    """Self-contained SQL for ``name`` with its dependencies inlined in order."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(_raw(n)):
            visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    deps = order[:-1]
    body = _strip_comments(_raw(name))
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_strip_comments(_raw(d))}\n)" for d in deps)
    if body[:4].upper() == "WITH" and body[4:5].isspace():
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def _strip_comments(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.strip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")

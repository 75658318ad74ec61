"""Expected-result SQL (DuckDB dialect) stating what each job returns.

Each ``sql/<job>.sql`` file is one SELECT over the raw tables, written for the
fixed run clock 2026-04-26 00:00:00 of the sample data.  A first line
``-- requires: a, b`` names other files whose SELECT becomes a CTE of that
name; requirements are included depth-first, each once.  The tests run these
files in DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _body(name: str) -> tuple[list[str], str]:
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    lines = text.splitlines()
    needs: list[str] = []
    if lines and lines[0].startswith("-- requires:"):
        needs = [n.strip() for n in lines[0].split(":", 1)[1].split(",") if n.strip()]
        lines = lines[1:]
    return needs, "\n".join(lines).strip().rstrip(";")


def expected_sql(name: str) -> str:
    """The self-contained SQL of ``name`` with its required CTEs."""
    order: list[str] = []

    def visit(n: str) -> None:
        needs, _ = _body(n)
        for d in needs:
            if d not in order:
                visit(d)
        if n not in order:
            order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_body(n)[1]}\n)" for n in order[:-1]]
    body = _body(name)[1]
    if not ctes:
        return body
    if body.lstrip().upper().startswith("WITH"):
        body = f"SELECT * FROM (\n{body}\n) AS result"
    return "WITH " + ",\n".join(ctes) + "\n" + body


def oracle_queries() -> dict[str, str]:
    """SQL of every job that has an expected-result file."""
    return {p.stem: expected_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}

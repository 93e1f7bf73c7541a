"""Reference SQL (DuckDB dialect) stating what each query returns, used as a test oracle.

``silver.sql`` and ``candles.sql`` define shared relations. A file whose first line is
``-- uses: candles`` (or ``silver``) is prefixed with the common table expressions it
needs; every other file reads the landed tables directly.
"""

from __future__ import annotations

from importlib import resources

_SHARED = {"silver": ["silver"], "candles": ["silver", "candles"]}


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text().strip()


def compose(body: str) -> str:
    """Prefix ``body`` with the shared relations named in its ``-- uses:`` line."""
    lines = body.strip().splitlines()
    uses = ""
    if lines and lines[0].startswith("-- uses:"):
        uses = lines[0].removeprefix("-- uses:").strip()
        lines = lines[1:]
    text = "\n".join(lines).strip()
    ctes = [f"{name} AS (\n{_read(name)}\n)" for name in _SHARED.get(uses, [])]
    if not ctes:
        return text
    if text[:5].upper() == "WITH ":
        return "WITH " + ",\n".join(ctes) + ",\n" + text[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + text


def oracle_queries() -> dict[str, str]:
    """Query name -> complete SQL over the landed tables (registered as views)."""
    out = {}
    for path in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        name = path.name
        if not name.endswith(".sql") or name[:-4] in _SHARED:
            continue
        out[name[:-4]] = compose(path.read_text())
    return out

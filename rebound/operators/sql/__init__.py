"""Reference SQL for the reports, in DuckDB's dialect.

Each ``<report>.sql`` file states what the report of the same name returns,
as one query over the source tables ``order_items``, ``customer_orders``,
``products`` and ``users``. The tests run them in DuckDB and compare with
the Spark jobs. Reports over the fact table refer to a ``fact`` relation,
defined once in ``fact.sql``; ``reference_sql`` puts it in front as a CTE.

The SQL rounds with integer arithmetic (rates, means) and exact decimals
(money), so it agrees with the Spark jobs to the cent.
"""

from __future__ import annotations

from importlib import resources

_HERE = resources.files(__name__)


def _text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text().strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in _HERE.iterdir() if p.name.endswith(".sql") and p.name != "fact.sql")


def reference_sql(name: str) -> str:
    """The complete DuckDB query for report ``name``."""
    body = _text(name)
    if "fact" in _uses(body):
        return f"WITH fact AS (\n{_text('fact')}\n)\n{body}"
    return body


def _uses(body: str) -> set[str]:
    import re

    return set(re.findall(r"\b(?:FROM|JOIN)\s+([a-z_]+)", body, flags=re.IGNORECASE))

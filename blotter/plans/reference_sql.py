"""Reference SQL (DuckDB dialect) stating what the analyses return, for testing them.

Each `sql/<analysis>.sql` file is one analysis written in plain SQL over the raw
tables, registered as views under their table names. The typed-ingest
conversion and the other shared relations live in their own files and are
prepended as common table expressions, so every query reads:

    incidents        typed rows of both extracts (`typed_incidents.sql`)
    incident_parts   incidents with their part of day
    stations         police stations, parsed (`usable_stations.sql`)
    geocodes_parsed  geocodes with double coordinates (`parsed_geocodes.sql`)
    income_parsed    ZIP incomes, parsed (`parsed_income.sql`)
    descent_labels   descent codes and labels (`descent_labels.sql`)
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

SHARED = ("typed_incidents", "usable_stations", "parsed_geocodes", "parsed_income", "descent_labels")

PART_OF_DAY_SQL = """SELECT *, CASE WHEN time_occ >= 500 AND time_occ < 1200 THEN 'morning'
            WHEN time_occ >= 1200 AND time_occ < 1700 THEN 'afternoon'
            WHEN time_occ >= 1700 AND time_occ < 2100 THEN 'evening'
            ELSE 'night' END AS part_of_day
FROM incidents"""

BOTH_EXTRACTS = "(SELECT * FROM reports_archive UNION ALL BY NAME SELECT * FROM reports_current) AS raw"


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def shared_relations() -> str:
    """The common table expressions every reference query may use."""
    typed = _text("typed_incidents")
    rels = {
        "incidents": typed,
        "current_incidents": typed.replace(BOTH_EXTRACTS, "reports_current AS raw"),
        "incident_parts": PART_OF_DAY_SQL,
        "stations": _text("usable_stations"),
        "geocodes_parsed": _text("parsed_geocodes"),
        "income_parsed": _text("parsed_income"),
        "descent_labels": _text("descent_labels"),
    }
    return "WITH " + ",\n".join(f"{name} AS (\n{body}\n)" for name, body in rels.items())


def wrap(query: str) -> str:
    """A complete statement: the shared relations followed by `query`."""
    return f"{shared_relations()}\nSELECT * FROM (\n{query}\n) AS result"


def available() -> list[str]:
    """Names of the analyses that have a reference query."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in SHARED)


def load(name: str) -> str:
    """The complete reference statement for one analysis."""
    return wrap(_text(name))

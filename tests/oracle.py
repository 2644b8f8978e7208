"""Compare a Spark query result with its DuckDB oracle SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "cohortlens" / "plans" / "sql"
TABLES = [
    "person", "observation_period", "condition_occurrence", "drug_exposure", "concept",
    "concept_ancestor", "concept_set_item", "cohort_definition", "cohort",
]


def oracle_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def duckdb_rows(data_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute((SQL_DIR / f"{name}.sql").read_text())
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "as_integer_ratio"):  # Decimal
        return round(float(v), 6)
    return v


def compare(spark_cols: list[str], spark_rows: list, duck_cols: list[str], duck_rows: list) -> list[str]:
    """Differences between two results, compared as multisets over the Spark column order."""
    problems = []
    missing = [c for c in spark_cols if c not in duck_cols]
    if missing:
        return [f"columns missing in oracle: {missing}"]
    idx = [duck_cols.index(c) for c in spark_cols]
    a = Counter(tuple(_norm(v) for v in r) for r in spark_rows)
    b = Counter(tuple(_norm(r[i]) for i in idx) for r in duck_rows)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        problems.append(
            f"rows differ: spark {sum(a.values())} oracle {sum(b.values())}; "
            f"only spark {only_a}; only oracle {only_b}"
        )
    return problems

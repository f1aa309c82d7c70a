"""Check SQL kept beside the reports, and a DuckDB runner that executes it.

Each ``strata/plans/sql/<name>.sql`` states, in plain SQL over the raw
tables, what report ``<name>`` returns.  It is an independent formulation
used in tests, not a code path of the library.
"""

from __future__ import annotations

from importlib import resources


def sql_names() -> list[str]:
    folder = resources.files("strata.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def sql_text(name: str) -> str:
    return (resources.files("strata.plans") / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def run_duckdb(sql: str, folder: str, tables: list[str]):
    """Run ``sql`` in DuckDB with each table in ``tables`` as a view over ``folder/<t>.parquet``."""
    import duckdb

    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for t in tables:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        rows = cur.fetchall()
        import pandas as pd

        return pd.DataFrame.from_records(rows, columns=cols, coerce_float=False)
    finally:
        con.close()

"""Reference SQL (DuckDB) for the ingestion row accounting."""

from wardflow.sources.ingest import ID_COLUMNS, INGEST_TABLES, PARENTS, TIME_COLUMNS
from wardflow.sources.schemas import SCHEMAS


def _bad(name: str) -> str:
    cols = [f.name for f in SCHEMAS[name].fields]
    conds = [f"{c} IS NULL" for c in ID_COLUMNS if c in cols and not (name == "labevents" and c == "hadm_id")]
    if name in TIME_COLUMNS:
        conds.append(f"{TIME_COLUMNS[name]} IS NULL")
    if name == "icustays":
        conds.append("coalesce(outtime < intime, false)")
    for key, parent in PARENTS.items():
        if key in cols and parent != name:
            conds.append(f"({key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL))")
    return " OR ".join(conds) if conds else "false"


def _one(name: str) -> str:
    return f"""SELECT '{name}' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE {_bad(name)}) AS rows_bad,
       count(*) FILTER (WHERE NOT ({_bad(name)})) -
         (SELECT count(*) FROM (SELECT DISTINCT * FROM {name} WHERE NOT ({_bad(name)}))) AS rows_copies,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {name} WHERE NOT ({_bad(name)}))) AS rows_written
FROM {name}"""


INGEST_CLINICAL_TABLES_SQL = "\nUNION ALL\n".join(_one(n) for n in INGEST_TABLES)

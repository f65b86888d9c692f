"""DuckDB SQL stating what queries return, over the input tables as views.

Collected from the SQL modules beside each report module; the keys are the
report names.
"""

from streakscore.plans import examinee_sql, paper_sql, tablet_sql, upload_sql

ORACLE_SQL: dict[str, str] = {
    **paper_sql.ORACLES, **tablet_sql.ORACLES, **upload_sql.ORACLES, **examinee_sql.ORACLES,
}

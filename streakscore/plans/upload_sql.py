"""DuckDB SQL stating what the sheet-upload reports return (input tables as views)."""

# One row per (file, line) with its cells and kind; each file's header checked
# against the catalogue's items for the scale named by the path.
_LINES = r"""
lines AS (
  SELECT upload_id, line_no, regexp_replace(any_value(line), '\r$', '') AS line, count(*) AS copies,
         upper(split_part(upload_id, '/', 1)) AS scale
  FROM sheet_uploads GROUP BY upload_id, line_no),
expected AS (
  SELECT scale, 'idnum,age_in_months,' || string_agg(lower(item), ',' ORDER BY pos) AS header,
         count(*) AS n_items
  FROM item_catalog GROUP BY scale),
heads AS (
  SELECT l.upload_id, lower(regexp_replace(l.line, '^\x{FEFF}', '')) AS head
  FROM lines l WHERE l.line_no = 1),
classified AS (
  SELECT l.*, e.n_items, coalesce(h.head = e.header, false) AS header_ok,
         string_split(l.line, ',') AS cells, len(string_split(l.line, ',')) AS n_cells,
         CASE WHEN l.line_no = 1 THEN 'header'
              WHEN trim(l.line) = '' OR starts_with(l.line, '#') THEN 'skipped'
              WHEN e.n_items IS NULL OR len(string_split(l.line, ',')) <> e.n_items + 2
                OR NOT regexp_full_match(regexp_replace(string_split(l.line, ',')[1], '^"(.*)"$', '\1'),
                                         '[+-]?[0-9]+') THEN 'bad'
              ELSE 'good' END AS kind
  FROM lines l LEFT JOIN heads h USING (upload_id) LEFT JOIN expected e USING (scale))
"""

SHEET_UPLOAD_AUDIT_SQL = "WITH" + _LINES + """
SELECT upload_id, max(copies) AS copies, count(*) AS n_lines,
       count(*) FILTER (WHERE kind = 'skipped') AS n_skipped,
       coalesce(bool_or(header_ok) FILTER (WHERE line_no = 1), false) AS header_ok,
       count(*) FILTER (WHERE kind = 'bad') AS n_bad, count(*) FILTER (WHERE kind = 'good') AS n_good
FROM classified GROUP BY upload_id
"""

PARSE_SHEET_UPLOADS_SQL = "WITH" + _LINES + r""",
good AS (SELECT * FROM classified WHERE header_ok AND kind = 'good'),
cells AS (
  SELECT g.upload_id, g.line_no, g.scale,
         TRY_CAST(regexp_replace(g.cells[1], '^"(.*)"$', '\1') AS BIGINT) AS case_id,
         TRY_CAST(trim(g.cells[2]) AS DOUBLE) AS age_months,
         unnest(range(1, g.n_items + 1)) AS pos, g.cells
  FROM good g)
SELECT c.upload_id, c.line_no::INT AS line_no, c.case_id, c.scale,
       CASE WHEN isfinite(c.age_months) THEN c.age_months END AS age_months, k.item, c.pos::INT AS pos,
       CASE WHEN TRY_CAST(trim(c.cells[c.pos + 2]) AS DOUBLE) IN (0, 1)
            THEN TRY_CAST(trim(c.cells[c.pos + 2]) AS DOUBLE)::INT END AS response
FROM cells c JOIN item_catalog k ON k.scale = c.scale AND k.pos = c.pos
"""

READ_RESPONSES_CSV_SQL = "WITH" + _LINES + r""",
data AS (SELECT * FROM classified WHERE kind IN ('good', 'bad')),
typed AS (
  SELECT upload_id, line_no, n_cells,
         regexp_replace(cells[1], '^"(.*)"$', '\1') AS id_cell,
         TRY_CAST(trim(cells[2]) AS DOUBLE) AS age,
         list_transform(cells[3:], lambda c: TRY_CAST(trim(c) AS DOUBLE)) AS nums
  FROM data)
SELECT upload_id, line_no::INT AS line_no,
       CASE WHEN regexp_full_match(id_cell, '[+-]?[0-9]+') THEN TRY_CAST(id_cell AS BIGINT) END AS IDnum,
       CASE WHEN isfinite(age) THEN age END AS age_in_months,
       list_transform(nums, lambda x: CASE WHEN isfinite(x) AND x = floor(x) THEN x::INT END) AS scores,
       n_cells::INT AS n_cells
FROM typed
"""

ORACLES = {
    "sheet_upload_audit": SHEET_UPLOAD_AUDIT_SQL,
    "parse_sheet_uploads": PARSE_SHEET_UPLOADS_SQL,
    "read_responses_csv": READ_RESPONSES_CSV_SQL,
}

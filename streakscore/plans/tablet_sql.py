"""DuckDB SQL stating what the tablet-feed reports return (input tables as views)."""

# Catalogued events with cleaned codes; copies of an event collapsed to the
# earliest arrival; the current answer per (case, scale, item) is the latest
# recorded_at, ties by the larger response_id.
_CURRENT = """
clean AS (
  SELECT r.*, upper(trim(r.scale)) AS s, upper(trim(r.item)) AS i FROM item_responses r),
known AS (
  SELECT c.*, k.pos, k.n_items FROM clean c JOIN item_catalog k ON k.scale = c.s AND k.item = c.i),
first_copy AS (
  SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY received_at) AS copy_no,
         min(received_at) OVER (PARTITION BY response_id) AS first_received_at
  FROM known),
events AS (SELECT * FROM first_copy WHERE copy_no = 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY case_id, s, i ORDER BY recorded_at DESC, response_id DESC) AS rn,
         count(*) OVER (PARTITION BY case_id, s, i) AS n_events
  FROM events),
cur AS (
  SELECT case_id, s AS scale, i AS item, pos, n_items, response, response_id, recorded_at,
         first_received_at, n_events, site_code, device_id
  FROM ranked WHERE rn = 1)
"""

INGEST_TABLET_RESPONSES_SQL = "WITH" + _CURRENT + """
SELECT case_id, scale, item, pos::INT AS pos, response, response_id, recorded_at, first_received_at,
       n_events, site_code, device_id FROM cur
"""

FIRST_IN_CASE_SQL = "WITH" + _CURRENT + """
SELECT case_id, scale, min(pos) FILTER (WHERE response IS NOT NULL)::INT AS first_pos,
       arg_min(item, pos) FILTER (WHERE response IS NOT NULL) AS first_item
FROM cur GROUP BY case_id, scale
"""

LAST_IN_CASE_SQL = "WITH" + _CURRENT + """
SELECT case_id, scale, max(pos) FILTER (WHERE response IS NOT NULL)::INT AS last_pos,
       arg_max(item, pos) FILTER (WHERE response IS NOT NULL) AS last_item
FROM cur GROUP BY case_id, scale
"""

PIVOT_RESPONSES_SQL = "WITH" + _CURRENT + """,
phy AS (SELECT case_id, item, response FROM cur WHERE scale = 'PHY')
PIVOT phy ON item IN (SELECT item FROM item_catalog WHERE scale = 'PHY' ORDER BY pos)
USING max(response) GROUP BY case_id
"""

COUNT_BY_SQL = """
SELECT site_code, upper(trim(scale)) AS scale, count(*) AS n_rows, count(DISTINCT response_id) AS n_events,
       count(DISTINCT case_id) AS n_cases, count(*) FILTER (WHERE response IS NULL) AS n_null
FROM item_responses GROUP BY ALL
"""

ITEM_POSITION_SQL = """
WITH copies AS (
  SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY received_at) AS copy_no
  FROM item_responses)
SELECT response_id, case_id, upper(trim(scale)) AS scale,
       row_number() OVER (PARTITION BY case_id, upper(trim(scale)) ORDER BY recorded_at, response_id)::INT AS seq
FROM copies WHERE copy_no = 1
"""

TABLET_FEED_QUALITY_SQL = """
WITH flagged AS (
  SELECT r.*, k.item IS NULL AS unknown
  FROM item_responses r
  LEFT JOIN item_catalog k ON k.scale = upper(trim(r.scale)) AND k.item = upper(trim(r.item)))
SELECT site_code, (received_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_rows,
       count(*) - count(DISTINCT response_id) AS n_resent,
       count(*) FILTER (WHERE received_at - recorded_at > INTERVAL 1 DAY) AS n_late,
       count(*) FILTER (WHERE recorded_at < TIMESTAMPTZ '2021-01-01 00:00:00+00') AS n_clock,
       count(*) FILTER (WHERE unknown) AS n_unknown,
       count(*) FILTER (WHERE response IS NULL) AS n_null
FROM flagged GROUP BY ALL
"""

TABLET_SCALE_SCORES_SQL = "WITH" + _CURRENT + """,
grid AS (
  SELECT case_id, scale, n_items, unnest(range(1, n_items + 1)) AS pos
  FROM (SELECT case_id, scale, any_value(n_items) AS n_items FROM cur GROUP BY ALL)),
long AS (
  SELECT g.case_id, g.scale, g.n_items, g.pos, c.response
  FROM grid g LEFT JOIN cur c USING (case_id, scale, pos)),
answered AS (
  SELECT case_id, scale, pos, response,
         row_number() OVER (PARTITION BY case_id, scale ORDER BY pos)
           - row_number() OVER (PARTITION BY case_id, scale, response ORDER BY pos) AS island
  FROM long WHERE response IS NOT NULL),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY case_id, scale, response, island ORDER BY pos) AS run_pos
  FROM answered),
points AS (
  SELECT case_id, scale,
         max(pos) FILTER (WHERE response = 1 AND run_pos >= 5) AS basal_pos,
         min(pos) FILTER (WHERE response = 0 AND run_pos = 5) AS ceiling_pos
  FROM runs GROUP BY ALL),
rescored AS (
  SELECT l.*, p.basal_pos, p.ceiling_pos,
         CASE WHEN l.pos > p.ceiling_pos THEN 0 WHEN l.pos < p.basal_pos THEN 1 ELSE l.response END AS rescored
  FROM long l LEFT JOIN points p USING (case_id, scale))
SELECT case_id, scale, any_value(n_items)::INT AS n_items, any_value(basal_pos)::INT AS basal_pos,
       any_value(ceiling_pos)::INT AS ceiling_pos,
       CASE WHEN count(response) = count(*) THEN sum(response) END::BIGINT AS raw_total,
       CASE WHEN count(rescored) = count(*) THEN sum(rescored) END::BIGINT AS rescored_total
FROM rescored GROUP BY case_id, scale
"""

ORACLES = {
    "tablet_response_stream": INGEST_TABLET_RESPONSES_SQL,
}

"""DuckDB SQL stating what the paper-sheet reports return.

Each constant is a complete query over the input tables registered as views
under their names.  They are written independently of the Spark plans (runs
by difference of row numbers, correlation from raw sums) so that tests can
compare the two.
"""

# The PHY basis: identical sheets once, an id still on several rows dropped,
# cells other than 0 or 1 missing, one row per case and catalogued position.
_LONG = """
basis_rows AS (SELECT DISTINCT * FROM phy_scored_items),
basis AS (
  SELECT * FROM basis_rows
  WHERE IDnum IN (SELECT IDnum FROM basis_rows GROUP BY IDnum HAVING count(*) = 1)),
cells AS (
  SELECT * FROM basis
  UNPIVOT INCLUDE NULLS (cell FOR item IN (COLUMNS(* EXCLUDE (IDnum, age_in_months))))),
long AS (
  SELECT c.IDnum AS case_id, c.age_in_months AS age_months, c.item, k.pos,
         CASE WHEN c.cell IN (0, 1) THEN c.cell END AS response
  FROM cells c JOIN item_catalog k ON k.scale = 'PHY' AND k.item = c.item),
cases AS (SELECT DISTINCT case_id, age_months FROM long)
"""

# Runs of equal answers among the answered cells (missing cells skipped).
_RUNS = """
answered AS (
  SELECT case_id, pos, response,
         row_number() OVER (PARTITION BY case_id ORDER BY pos)
           - row_number() OVER (PARTITION BY case_id, response ORDER BY pos) AS island
  FROM long WHERE response IS NOT NULL),
runs AS (
  SELECT case_id, pos, response,
         row_number() OVER (PARTITION BY case_id, response, island ORDER BY pos) AS run_pos,
         count(*) OVER (PARTITION BY case_id, response, island) AS run_len,
         max(pos) OVER (PARTITION BY case_id, response, island) AS run_end
  FROM answered),
points AS (
  SELECT c.case_id,
         max(CASE WHEN r.response = 1 AND r.run_pos >= 5 THEN r.pos END) AS basal_pos,
         min(CASE WHEN r.response = 0 AND r.run_pos = 5 THEN r.pos END) AS ceiling_pos,
         max(CASE WHEN r.response = 1 AND r.run_pos >= 4 THEN r.pos END) AS start_end
  FROM cases c LEFT JOIN runs r USING (case_id) GROUP BY c.case_id),
rescored AS (
  SELECT l.*, p.basal_pos, p.ceiling_pos,
         CASE WHEN l.pos > p.ceiling_pos THEN 0 WHEN l.pos < p.basal_pos THEN 1
              ELSE l.response END AS rescored
  FROM long l JOIN points p USING (case_id))
"""

# Rises: a 1 right after a 0, position 0 counting as a 1.  A pair that
# cannot be decided makes it and every later position unknown.
_RISES = """
pairs AS (
  SELECT case_id, pos, response,
         (response = 1) AND (lag(response, 1, 1) OVER (PARTITION BY case_id ORDER BY pos) = 0) AS rise
  FROM long),
rises AS (
  SELECT case_id, pos, response,
         coalesce(sum(CASE WHEN rise THEN 1 ELSE 0 END)
                  OVER (PARTITION BY case_id ORDER BY pos ROWS UNBOUNDED PRECEDING), 0) AS rises,
         bool_or(rise IS NULL) OVER (PARTITION BY case_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS unknown
  FROM pairs),
recovery AS (
  SELECT case_id,
         nullif(count(*) FILTER (WHERE response = 1 AND rises = 1 AND NOT unknown), 0) AS recovery_len
  FROM rises GROUP BY case_id)
"""

# The two highest hits of every case with a hit.
_HITS = """
ranked_hits AS (
  SELECT case_id, pos, item,
         row_number() OVER (PARTITION BY case_id ORDER BY pos DESC) AS rank
  FROM long WHERE response = 1),
two_hits AS (
  SELECT h1.case_id, h1.item AS last_hit_item, h1.pos AS last_hit_pos,
         coalesce(h2.item, h1.item) AS prev_hit_item, coalesce(h2.pos, h1.pos) AS prev_hit_pos,
         h1.pos - h2.pos - 1 AS gap_len
  FROM ranked_hits h1 LEFT JOIN ranked_hits h2 ON h2.case_id = h1.case_id AND h2.rank = 2
  WHERE h1.rank = 1)
"""


def _stratum(age: str) -> str:
    return (f"CASE WHEN {age} <= 23 THEN '0-0 to 1-11' "
            f"WHEN {age} >= 24 AND {age} <= 47 THEN '2-0 to 3-11' "
            f"WHEN {age} >= 48 AND {age} <= 71 THEN '4-0 to 5-11' "
            f"WHEN {age} >= 72 AND {age} <= 258 THEN '6-0+' END")


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip("\n") for p in parts) + "\n"


def _freq(value: str, source: str, by: str = "") -> str:
    """Count, percent and cumulative percent of non-NULL ``value`` in ``source``."""
    part = f"PARTITION BY {by}" if by else ""
    keys = f"{by}, " if by else ""
    return f"""
SELECT {keys}{value}, n,
       round_even(100.0 * n / sum(n) OVER ({part}), 4)::DOUBLE AS pct,
       round_even(100.0 * sum(n) OVER ({part} ORDER BY {value} ROWS UNBOUNDED PRECEDING)
                  / sum(n) OVER ({part}), 4)::DOUBLE AS cum_pct
FROM (SELECT {keys}{value}, count(*) AS n FROM {source} WHERE {value} IS NOT NULL
      GROUP BY ALL)
"""


def _agreement(raw: str, rescored: str) -> str:
    """Per band: r from raw sums and the mean difference, NULL on a missing total."""
    return f"""
SELECT stratum,
  CASE WHEN count(*) = count({raw} + {rescored}) AND count(*) >= 2
        AND (count(*) * sum({raw} * {raw}) - sum({raw}) * sum({raw})) > 0
        AND (count(*) * sum({rescored} * {rescored}) - sum({rescored}) * sum({rescored})) > 0
       THEN round_even((count(*) * sum({raw} * {rescored}) - sum({raw}) * sum({rescored}))
            / sqrt((count(*) * sum({raw} * {raw}) - sum({raw}) * sum({raw}))::DOUBLE
                   * (count(*) * sum({rescored} * {rescored}) - sum({rescored}) * sum({rescored}))::DOUBLE), 3)
  END::DOUBLE AS r,
  CASE WHEN count(*) = count({raw} + {rescored})
       THEN round_even(avg(({raw} - {rescored})::DOUBLE), 3) + 0.0 END::DOUBLE AS mean_diff
FROM totals GROUP BY stratum
"""


def _totals(raw_first: int, rescored_first: int) -> str:
    return f"""
totals AS (
  SELECT case_id, any_value(age_months) AS age_months, {_stratum('any_value(age_months)')} AS stratum,
         CASE WHEN count(*) FILTER (WHERE pos >= {raw_first} AND response IS NULL) = 0
              THEN sum(response) FILTER (WHERE pos >= {raw_first}) END::BIGINT AS raw_total,
         CASE WHEN count(*) FILTER (WHERE pos >= {rescored_first} AND rescored IS NULL) = 0
              THEN sum(rescored) FILTER (WHERE pos >= {rescored_first}) END::BIGINT AS rescored_total
  FROM rescored GROUP BY case_id)
"""


FIRST_MISS_SQL = _with(_LONG) + """
SELECT case_id, arg_min(item, pos) FILTER (WHERE response = 0) AS first_miss_item,
       min(pos) FILTER (WHERE response = 0)::INT AS first_miss_pos
FROM long GROUP BY case_id
"""

RECOVERY_STREAK_SQL = _with(_LONG, _RISES) + """
SELECT case_id, recovery_len::INT AS recovery_len FROM recovery
"""

RECOVERY_STREAK_FREQ_SQL = _with(_LONG, _RISES, "rec AS (SELECT recovery_len::INT AS recovery_len FROM recovery)") \
    + _freq("recovery_len", "rec")

START_ITEMS_SQL = _with(_LONG, _RUNS) + f"""
SELECT c.case_id, {_stratum('c.age_months')} AS stratum, c.age_months,
       CASE WHEN p.start_end - 4 > 0 THEN 'i' || lpad((p.start_end - 4)::VARCHAR, 2, '0') END AS start_item,
       CASE WHEN p.start_end - 4 > 0 THEN p.start_end - 4 END::INT AS start_pos
FROM cases c JOIN points p USING (case_id)
"""

def _starts_query() -> str:
    return _with(_LONG, _RUNS, "starts AS (" + START_ITEMS_SQL[START_ITEMS_SQL.rindex("\nSELECT"):] + ")")


START_ITEM_FREQ_SQL = _starts_query() + """
SELECT stratum, start_pos, 'i' || lpad(start_pos::VARCHAR, 2, '0') AS start_item, n, pct, cum_pct
FROM (""" + _freq("start_pos", "starts", "stratum") + ")"

START_ITEM_HISTOGRAM_SQL = _starts_query() + """
SELECT stratum, start_item, count(*) AS n FROM starts
WHERE start_pos IS NOT NULL AND start_pos <> 33 GROUP BY ALL
"""

LAST_TWO_HITS_SQL = _with(_LONG, _HITS) + """
SELECT case_id, last_hit_item, last_hit_pos::INT AS last_hit_pos,
       prev_hit_item, prev_hit_pos::INT AS prev_hit_pos FROM two_hits
"""

CEILING_GAP_SQL = _with(_LONG, _HITS) + """
SELECT case_id, last_hit_item, last_hit_pos::INT AS last_hit_pos, prev_hit_item,
       prev_hit_pos::INT AS prev_hit_pos, gap_len::INT AS gap_len FROM two_hits
"""

CEILING_GAP_FREQ_SQL = _with(_LONG, _HITS, "gaps AS (SELECT gap_len::INT AS gap_len FROM two_hits)") \
    + _freq("gap_len", "gaps")

ITEM_PASS_RATES_SQL = _with(_LONG) + """
SELECT item, pos::INT AS pos, count(response) AS n,
       CASE WHEN count(response) > 0
            THEN round_even(100.0 * count(*) FILTER (WHERE response = 1) / count(response), 4) END::DOUBLE
         AS pct_correct
FROM long GROUP BY item, pos
"""

ROW_TOTAL_SQL = """
WITH numbered AS (SELECT row_number() OVER () AS rid, * FROM phy_scored_items),
cells AS (
  SELECT * FROM numbered
  UNPIVOT INCLUDE NULLS (cell FOR item IN (COLUMNS(* EXCLUDE (rid, IDnum, age_in_months)))))
SELECT any_value(IDnum) AS IDnum, CASE WHEN count(cell) = count(*) THEN sum(cell) END::BIGINT AS row_total
FROM cells GROUP BY rid
"""

BASAL_POINT_SQL = _with(_LONG, _RUNS) + "SELECT case_id, basal_pos::INT AS basal_pos FROM points\n"

CEILING_POINT_SQL = _with(_LONG, _RUNS) + "SELECT case_id, ceiling_pos::INT AS ceiling_pos FROM points\n"

RESCORE_RESPONSES_SQL = _with(_LONG, _RUNS) + """
SELECT case_id, pos::INT AS pos, response, basal_pos::INT AS basal_pos,
       ceiling_pos::INT AS ceiling_pos, rescored::INT AS rescored FROM rescored
"""

RAW_SCORES_SQL = _with(_LONG) + f"""
SELECT case_id, any_value(age_months) AS age_months, {_stratum('any_value(age_months)')} AS stratum,
       CASE WHEN count(response) = count(*) THEN sum(response) END::BIGINT AS raw_total
FROM long GROUP BY case_id
"""

RAW_SCORES_LEGACY_SQL = _with(_LONG) + f"""
SELECT case_id, any_value(age_months) AS age_months, {_stratum('any_value(age_months)')} AS stratum,
       CASE WHEN count(response) FILTER (WHERE pos >= 3) = count(*) FILTER (WHERE pos >= 3)
            THEN sum(response) FILTER (WHERE pos >= 3) END::BIGINT AS raw_total
FROM long GROUP BY case_id
"""

SCORE_COMPARISON_SQL = _with(_LONG, _RUNS, _totals(1, 1)) + """
SELECT case_id, age_months, stratum, raw_total, rescored_total FROM totals
"""

SCORE_COMPARISON_LEGACY_SQL = _with(_LONG, _RUNS, _totals(3, 2)) + """
SELECT case_id, age_months, stratum, raw_total, rescored_total FROM totals
"""

SCORE_AGREEMENT_SQL = _with(_LONG, _RUNS, _totals(1, 1)) + _agreement("raw_total", "rescored_total")

SCORE_AGREEMENT_LEGACY_SQL = _with(_LONG, _RUNS, _totals(3, 2)) + _agreement("raw_total", "rescored_total")

PREVIOUS_RESPONSE_SQL = _with(_LONG) + """
SELECT case_id, pos::INT AS pos, response,
       CASE WHEN pos = 1 THEN 1 ELSE lag(response) OVER (PARTITION BY case_id ORDER BY pos) END::INT
         AS prev_response
FROM long
"""

FOLLOWING_RESPONSE_SQL = _with(_LONG) + """
SELECT a.case_id, a.pos::INT AS pos, a.response, b.response AS next_1, c.response AS next_4
FROM long a LEFT JOIN long b ON b.case_id = a.case_id AND b.pos = a.pos + 1
            LEFT JOIN long c ON c.case_id = a.case_id AND c.pos = a.pos + 4
"""

RISE_COUNT_SQL = _with(_LONG, _RISES) + """
SELECT case_id, pos::INT AS pos, rises::INT AS rises, unknown FROM rises
"""

RUN_LENGTH_SQL = _with(_LONG, _RUNS) + """
SELECT l.case_id, l.pos::INT AS pos, l.response, r.run_pos::INT AS run_pos
FROM long l LEFT JOIN runs r USING (case_id, pos)
"""

RUN_BOUNDARIES_SQL = _with(_LONG, _RUNS) + """
SELECT l.case_id, l.pos::INT AS pos,
       coalesce(r.response = 1 AND r.run_len >= 5 AND r.pos = r.run_end, false) AS hit_run_end,
       coalesce(r.response = 0 AND r.run_pos = 5, false) AS miss_run_stop
FROM long l LEFT JOIN runs r USING (case_id, pos)
"""

FILL_DOWN_SQL = _with(_LONG) + """
SELECT a.case_id, a.pos::INT AS pos, a.response,
       coalesce(a.response, (SELECT arg_max(b.response, b.pos) FROM long b
                             WHERE b.case_id = a.case_id AND b.pos < a.pos AND b.response IS NOT NULL))
         AS filled
FROM long a
"""

FILL_UP_SQL = _with(_LONG) + """
SELECT a.case_id, a.pos::INT AS pos, a.response,
       coalesce(a.response, (SELECT arg_min(b.response, b.pos) FROM long b
                             WHERE b.case_id = a.case_id AND b.pos > a.pos AND b.response IS NOT NULL))
         AS filled
FROM long a
"""

CASE_EXTREMES_SQL = _with(_LONG) + """
SELECT case_id, pos::INT AS pos, response,
       max(CASE WHEN response = 1 THEN pos END) OVER (PARTITION BY case_id)::INT AS max_hit_pos,
       min(CASE WHEN response = 0 THEN pos END) OVER (PARTITION BY case_id)::INT AS min_miss_pos
FROM long
"""

PERCENT_OF_TOTAL_SQL = _with(_LONG) + f"""
SELECT stratum, n, round_even(100.0 * n / sum(n) OVER (), 4)::DOUBLE AS pct
FROM (SELECT {_stratum('age_months')} AS stratum, count(*) AS n FROM cases GROUP BY ALL)
"""

CUMULATIVE_PERCENT_SQL = _with(_LONG, """
raw AS (
  SELECT case_id, any_value(age_months) AS age_months,
         CASE WHEN count(response) = count(*) THEN sum(response) END::BIGINT AS raw_total
  FROM long GROUP BY case_id)""") + f"""
SELECT stratum, raw_total, n,
       round_even(100.0 * sum(n) OVER (PARTITION BY stratum ORDER BY raw_total)
                  / sum(n) OVER (PARTITION BY stratum), 4)::DOUBLE AS cum_pct
FROM (SELECT {_stratum('age_months')} AS stratum, raw_total, count(*) AS n
      FROM raw WHERE raw_total IS NOT NULL GROUP BY ALL)
"""

SORT_CASES_SQL = _with(_LONG) + f"""
SELECT {_stratum('any_value(age_months)')} AS stratum, any_value(age_months) AS age_months, case_id,
       CASE WHEN count(response) = count(*) THEN sum(response) END::BIGINT AS raw_total
FROM long GROUP BY case_id
ORDER BY stratum NULLS LAST, age_months NULLS LAST, case_id
"""

LAST_K_IN_CASE_SQL = _with(_LONG, _HITS) + """
SELECT case_id, pos::INT AS pos, item, rank::INT AS rank FROM ranked_hits WHERE rank <= 2
"""

UNPIVOT_RESPONSES_SQL = _with(_LONG) + """
SELECT case_id, age_months, 'i' || lpad(pos::VARCHAR, 2, '0') AS item, pos::INT AS pos, response FROM long
"""

UNPIVOT_ITEM_RANGE_SQL = _with(_LONG) + """
SELECT case_id, age_months, item, pos::INT AS pos, response FROM long
"""

DROP_MISSING_SQL = _with(_LONG) + """
SELECT case_id, age_months, 'i' || lpad(pos::VARCHAR, 2, '0') AS item, pos::INT AS pos, response
FROM long WHERE response IS NOT NULL
"""

FILTER_RESPONSES_SQL = _with(_LONG) + """
SELECT case_id, pos::INT AS pos, item FROM long WHERE response = 1
"""

FILTER_ON_WINDOW_SQL = _with(_LONG) + """
SELECT a.case_id, a.pos::INT AS pos, a.item
FROM long a JOIN long b ON b.case_id = a.case_id AND b.pos = a.pos - 1
WHERE a.response = 1 AND b.response = 0
"""

CHOOSE_RULE_LENGTHS_SQL = _with(_LONG, _RISES, _HITS, """
cover AS (
  SELECT v, sum(n) OVER (ORDER BY v) AS running, sum(n) OVER () AS total, measure
  FROM (SELECT 'x' AS measure, recovery_len AS v, count(*) AS n FROM recovery
        WHERE recovery_len IS NOT NULL GROUP BY ALL)
  UNION ALL
  SELECT v, sum(n) OVER (ORDER BY v), sum(n) OVER (), measure
  FROM (SELECT 'y' AS measure, gap_len AS v, count(*) AS n FROM two_hits
        WHERE gap_len IS NOT NULL GROUP BY ALL))""") + """
SELECT x::INT AS x, y::INT AS y, (x + 1)::INT AS start_rule, (y + 1)::INT AS stop_rule
FROM (SELECT min(v) FILTER (WHERE measure = 'x' AND running * 100 >= total * 90) AS x,
             min(v) FILTER (WHERE measure = 'y' AND running * 100 >= total * 90) AS y FROM cover)
"""

_BAND_STARTS = """
band_starts AS (
  SELECT stratum, min(start_pos) FILTER (WHERE running * 100 >= total * 10) AS s
  FROM (SELECT stratum, start_pos,
               sum(n) OVER (PARTITION BY stratum ORDER BY start_pos) AS running,
               sum(n) OVER (PARTITION BY stratum) AS total
        FROM (SELECT stratum, start_pos, count(*) AS n FROM starts
              WHERE start_pos IS NOT NULL GROUP BY ALL))
  GROUP BY stratum)
"""


def _band_query(*parts: str) -> str:
    return _with(_LONG, _RUNS, "starts AS (" + START_ITEMS_SQL[START_ITEMS_SQL.rindex("\nSELECT"):] + ")",
                 _BAND_STARTS, *parts)


STRATUM_START_ITEMS_SQL = _band_query() + """
SELECT stratum, s::INT AS start_pos, 'i' || lpad(s::VARCHAR, 2, '0') AS start_item FROM band_starts
"""

REVERSAL_COVERAGE_SQL = _band_query("""
per_case AS (
  SELECT st.case_id, st.stratum, b.s,
         bool_or(l.response = 0 AND l.pos < b.s) AS need,
         bool_or(l.response = 0 AND l.pos BETWEEN b.s AND b.s + 4) AS caught
  FROM starts st JOIN long l USING (case_id)
  LEFT JOIN band_starts b ON b.stratum IS NOT DISTINCT FROM st.stratum
  GROUP BY st.case_id, st.stratum, b.s)""") + """
SELECT stratum,
       CASE WHEN max(s) IS NOT NULL THEN count(*) FILTER (WHERE need) END AS n_need,
       CASE WHEN max(s) IS NOT NULL THEN count(*) FILTER (WHERE need AND caught) END AS n_caught,
       CASE WHEN max(s) IS NOT NULL AND count(*) FILTER (WHERE need) > 0
            THEN round_even(100.0 * count(*) FILTER (WHERE need AND caught)
                            / count(*) FILTER (WHERE need), 4) END::DOUBLE AS pct
FROM per_case GROUP BY stratum
"""

ADMINISTERED_SPAN_SQL = _band_query("""
case_s AS (
  SELECT st.case_id, b.s FROM starts st
  LEFT JOIN band_starts b ON b.stratum IS NOT DISTINCT FROM st.stratum),
marks AS (
  SELECT l.case_id, l.pos, cs.s,
         (SELECT count(*) FROM long m WHERE m.case_id = l.case_id AND m.pos BETWEEN l.pos AND l.pos + 4
            AND m.response = 1) = 5 AS five_hits,
         (SELECT count(*) FROM long m WHERE m.case_id = l.case_id AND m.pos BETWEEN l.pos - 4 AND l.pos
            AND m.response = 0) = 5 AS five_misses
  FROM long l JOIN case_s cs USING (case_id))""") + """
SELECT case_id,
       CASE WHEN max(s) IS NOT NULL THEN coalesce(max(pos) FILTER (WHERE five_hits AND pos <= s), 1) END::INT AS lo,
       CASE WHEN max(s) IS NOT NULL THEN coalesce(min(pos) FILTER (WHERE five_misses AND pos >= s), 37) END::INT AS hi,
       CASE WHEN max(s) IS NOT NULL
            THEN 37 - (coalesce(min(pos) FILTER (WHERE five_misses AND pos >= s), 37)
                       - coalesce(max(pos) FILTER (WHERE five_hits AND pos <= s), 1) + 1) END::INT AS n_skipped
FROM marks GROUP BY case_id
"""

BASAL_PROFILE_SQL = _with(_LONG, _RISES) + """
SELECT l.case_id, arg_min(l.item, l.pos) FILTER (WHERE l.response = 0) AS first_miss_item,
       min(l.pos) FILTER (WHERE l.response = 0)::INT AS first_miss_pos,
       any_value(r.recovery_len)::INT AS recovery_len, any_value(l.age_months) AS age_months,
""" + ",\n".join(f"       max(l.response) FILTER (WHERE l.pos = {p}) AS i{p:02d}" for p in range(1, 38)) + """
FROM long l JOIN recovery r USING (case_id) GROUP BY l.case_id
"""

RESCORED_SCORES_SQL = _with(_LONG, _RUNS) + """
SELECT case_id,
""" + ",\n".join(f"       max(rescored) FILTER (WHERE pos = {p})::INT AS i{p:02d}" for p in range(1, 38)) + """,
       CASE WHEN count(rescored) = count(*) THEN sum(rescored) END::BIGINT AS rescored_total
FROM rescored GROUP BY case_id
"""

RESCORED_SCORES_LEGACY_SQL = _with(_LONG, _RUNS) + """
SELECT case_id,
""" + ",\n".join(f"       max(rescored) FILTER (WHERE pos = {p})::INT AS i{p:02d}" for p in range(1, 38)) + """,
       CASE WHEN count(rescored) FILTER (WHERE pos >= 2) = count(*) FILTER (WHERE pos >= 2)
            THEN sum(rescored) FILTER (WHERE pos >= 2) END::BIGINT AS rescored_total
FROM rescored GROUP BY case_id
"""

DUPLICATE_SHEET_REPORT_SQL = """
WITH copies AS (
  SELECT IDnum, count(*) AS n_rows FROM phy_scored_items GROUP BY IDnum HAVING count(*) > 1),
distinct_rows AS (SELECT DISTINCT * FROM phy_scored_items WHERE IDnum IN (SELECT IDnum FROM copies)),
cells AS (
  SELECT * FROM distinct_rows
  UNPIVOT INCLUDE NULLS (cell FOR item IN (COLUMNS(* EXCLUDE (IDnum, age_in_months))))),
per_item AS (
  SELECT IDnum, item, count(DISTINCT coalesce(cell::VARCHAR, 'null')) > 1 AS differs
  FROM cells GROUP BY IDnum, item)
SELECT c.IDnum, c.n_rows, d.n_distinct, d.n_distinct > 1 AS conflict, p.n_diff_items::INT AS n_diff_items
FROM copies c
JOIN (SELECT IDnum, count(*) AS n_distinct FROM distinct_rows GROUP BY IDnum) d USING (IDnum)
JOIN (SELECT IDnum, count(*) FILTER (WHERE differs) AS n_diff_items FROM per_item GROUP BY IDnum) p
  USING (IDnum)
"""

ATTACH_CASE_SUMMARY_SQL = _with(_LONG, """
raw AS (
  SELECT case_id, CASE WHEN count(response) = count(*) THEN sum(response) END::BIGINT AS raw_total
  FROM long GROUP BY case_id)""") + """
SELECT e.case_id, e.mode, e.age_months, r.raw_total, r.case_id IS NOT NULL AS has_sheet
FROM examinees e LEFT JOIN raw r USING (case_id)
"""

EXPAND_CASE_RESPONSES_SQL = _with(_LONG) + """
SELECT e.case_id, l.pos::INT AS pos, l.response
FROM examinees e LEFT JOIN long l USING (case_id) WHERE e.mode = 'paper'
"""

MERGE_CASE_TABLES_SQL = """
WITH d AS (SELECT DISTINCT * FROM phy_scored_items),
sheets AS (
  SELECT IDnum AS case_id, count(*) AS n_sheets,
         CASE WHEN count(DISTINCT coalesce(age_in_months::VARCHAR, 'null')) = 1
              THEN any_value(age_in_months) END AS sheet_age
  FROM d GROUP BY IDnum),
ids AS (SELECT case_id FROM examinees UNION SELECT case_id FROM sheets)
SELECT i.case_id, e.case_id IS NOT NULL AS in_register, coalesce(s.n_sheets, 0) AS n_sheets,
       e.age_months AS register_age, s.sheet_age
FROM ids i LEFT JOIN examinees e USING (case_id) LEFT JOIN sheets s USING (case_id)
"""

GROUP_CORRELATION_SQL = _with(_LONG, """
raw AS (
  SELECT case_id, any_value(age_months) AS a,
         CASE WHEN count(response) = count(*) THEN sum(response) END::DOUBLE AS b
  FROM long GROUP BY case_id),
joined AS (SELECT e.site_code, r.a, r.b FROM raw r JOIN examinees e USING (case_id))""") + """
SELECT site_code, count(*) AS n,
  CASE WHEN count(*) = count(a + b) AND count(*) >= 2
        AND (count(*) * sum(a * a) - sum(a) * sum(a)) > 1e-9 * greatest(1, sum(a * a))
        AND (count(*) * sum(b * b) - sum(b) * sum(b)) > 0
       THEN (count(*) * sum(a * b) - sum(a) * sum(b))
            / sqrt((count(*) * sum(a * a) - sum(a) * sum(a)) * (count(*) * sum(b * b) - sum(b) * sum(b)))
  END::DOUBLE AS r
FROM joined GROUP BY site_code
"""

GROUP_MEAN_DIFFERENCE_SQL = _with(_LONG) + """
SELECT e.site_code, count(*) AS n,
       CASE WHEN count(*) = count(c.age_months - e.age_months)
            THEN avg(c.age_months - e.age_months) END::DOUBLE AS mean_diff
FROM cases c JOIN examinees e USING (case_id) GROUP BY e.site_code
"""

PROJECT_COLUMNS_SQL = """
WITH numbered AS (SELECT row_number() OVER () AS rid, * FROM (SELECT DISTINCT * FROM phy_scored_items)),
cells AS (
  SELECT * FROM numbered
  UNPIVOT INCLUDE NULLS (cell FOR item IN (COLUMNS(* EXCLUDE (rid, IDnum, age_in_months)))))
SELECT any_value(IDnum) AS case_id, any_value(age_in_months) AS age_months,
       count(cell)::INT AS n_scored, count(*)::INT AS n_items
FROM cells GROUP BY rid
"""

LOAD_PAPER_SHEETS_SQL = """
WITH basis_rows AS (SELECT DISTINCT * FROM phy_scored_items),
basis AS (
  SELECT * FROM basis_rows
  WHERE IDnum IN (SELECT IDnum FROM basis_rows GROUP BY IDnum HAVING count(*) = 1)),
cells AS (
  SELECT * FROM basis
  UNPIVOT INCLUDE NULLS (cell FOR item IN (COLUMNS(* EXCLUDE (IDnum, age_in_months)))))
SELECT c.IDnum AS case_id, c.age_in_months AS age_months, c.item, k.pos::INT AS pos,
       c.cell::INT AS raw_cell, CASE WHEN c.cell IN (0, 1) THEN c.cell END::INT AS response
FROM cells c JOIN item_catalog k ON k.scale = 'PHY' AND k.item = c.item
"""

ORACLES = {
    "first_miss": FIRST_MISS_SQL,
    "recovery_streak": RECOVERY_STREAK_SQL,
    "basal_profile": BASAL_PROFILE_SQL,
    "recovery_streak_freq": RECOVERY_STREAK_FREQ_SQL,
    "start_items": START_ITEMS_SQL,
    "start_item_freq": START_ITEM_FREQ_SQL,
    "start_item_histogram": START_ITEM_HISTOGRAM_SQL,
    "last_two_hits": LAST_TWO_HITS_SQL,
    "ceiling_gap": CEILING_GAP_SQL,
    "ceiling_gap_freq": CEILING_GAP_FREQ_SQL,
    "item_pass_rates": ITEM_PASS_RATES_SQL,
    "choose_rule_lengths": CHOOSE_RULE_LENGTHS_SQL,
    "stratum_start_items": STRATUM_START_ITEMS_SQL,
    "reversal_coverage": REVERSAL_COVERAGE_SQL,
    "administered_span": ADMINISTERED_SPAN_SQL,
    "load_paper_sheets": LOAD_PAPER_SHEETS_SQL,
    "row_total": ROW_TOTAL_SQL,
    "project_columns": PROJECT_COLUMNS_SQL,
    "duplicate_sheet_report": DUPLICATE_SHEET_REPORT_SQL,
    "attach_case_summary": ATTACH_CASE_SUMMARY_SQL,
    "expand_case_responses": EXPAND_CASE_RESPONSES_SQL,
    "merge_case_tables": MERGE_CASE_TABLES_SQL,
    "group_correlation": GROUP_CORRELATION_SQL,
    "group_mean_difference": GROUP_MEAN_DIFFERENCE_SQL,
    "sort_cases": SORT_CASES_SQL,
    "last_k_in_case": LAST_K_IN_CASE_SQL,
    "unpivot_responses": UNPIVOT_RESPONSES_SQL,
    "unpivot_item_range": UNPIVOT_ITEM_RANGE_SQL,
    "filter_responses": FILTER_RESPONSES_SQL,
    "filter_on_window": FILTER_ON_WINDOW_SQL,
    "drop_missing": DROP_MISSING_SQL,
    "raw_scores": RAW_SCORES_SQL,
    "raw_scores_legacy": RAW_SCORES_LEGACY_SQL,
    "basal_point": BASAL_POINT_SQL,
    "ceiling_point": CEILING_POINT_SQL,
    "rescore_responses": RESCORE_RESPONSES_SQL,
    "rescored_scores": RESCORED_SCORES_SQL,
    "rescored_scores_legacy": RESCORED_SCORES_LEGACY_SQL,
    "score_comparison": SCORE_COMPARISON_SQL,
    "score_comparison_legacy": SCORE_COMPARISON_LEGACY_SQL,
    "score_agreement": SCORE_AGREEMENT_SQL,
    "score_agreement_legacy": SCORE_AGREEMENT_LEGACY_SQL,
    "previous_response": PREVIOUS_RESPONSE_SQL,
    "following_response": FOLLOWING_RESPONSE_SQL,
    "rise_count": RISE_COUNT_SQL,
    "run_length": RUN_LENGTH_SQL,
    "run_boundaries": RUN_BOUNDARIES_SQL,
    "fill_down": FILL_DOWN_SQL,
    "fill_up": FILL_UP_SQL,
    "percent_of_total": PERCENT_OF_TOTAL_SQL,
    "cumulative_percent": CUMULATIVE_PERCENT_SQL,
    "case_extremes": CASE_EXTREMES_SQL,
}

"""DuckDB SQL for the queries on the clean qualifying and race tables."""

from rankcast.queries.values_sql import parse_number, parse_lap_seconds

_SAME_RACE = (
    "q.season IS NOT DISTINCT FROM r.season AND q.event IS NOT DISTINCT FROM r.event"
)
_SAME_KEY = f"{_SAME_RACE} AND q.entrant IS NOT DISTINCT FROM r.entrant"
_ALL_RESULTS = """(SELECT 'race' AS kind, * FROM race_results
            UNION ALL BY NAME SELECT 'quali' AS kind, * FROM quali_results)"""

PANEL = f"""
SELECT q.src_order AS quali_order, r.src_order AS race_order, q.season, q.event, q.entrant, q.team,
       q.car_no AS quali_car_no, r.car_no AS race_car_no, q.pos AS quali_pos, q.grid AS start_pos,
       q1, q2, q3, r.pos AS finish_pos, r.grid AS race_grid, laps, time_or_status, points
FROM quali_results q JOIN race_results r ON {_SAME_KEY}
"""

UNMATCHED_RESULTS = f"""
SELECT kind, src_order, season, event, entrant,
       CASE WHEN EXISTS (FROM {_ALL_RESULTS} r WHERE q.kind <> r.kind AND {_SAME_RACE})
            THEN 'entrant_missing' ELSE 'table_missing' END AS reason
FROM {_ALL_RESULTS} q WHERE NOT EXISTS (FROM {_ALL_RESULTS} r WHERE q.kind <> r.kind AND {_SAME_KEY})
"""

DUPLICATE_KEYS = f"""
SELECT season, event, entrant,
       count(*) FILTER (kind = 'quali') AS n_quali, count(*) FILTER (kind = 'race') AS n_race,
       n_quali * n_race AS n_joined,
       count(DISTINCT (kind, pos, car_no, team, laps, time_or_status, points, q1, q2, q3, grid))
           > count(DISTINCT kind) AS conflicting
FROM {_ALL_RESULTS} GROUP BY season, event, entrant HAVING n_quali > 1 OR n_race > 1
"""

NUMBERS = f"""
SELECT kind, src_order,
       {parse_number("pos")} AS pos, {parse_number("grid")} AS grid, {parse_number("points")} AS points
FROM {_ALL_RESULTS}
"""

LAP_SECONDS = f"""
SELECT src_order, {parse_lap_seconds("q1")} AS q1_s, {parse_lap_seconds("q2")} AS q2_s, {parse_lap_seconds("q3")} AS q3_s
FROM quali_results
"""

UNPARSED_VALUES = f"""
SELECT kind, field, raw_text, count(*) AS n_rows, min(src_order) AS first_src_order
FROM (UNPIVOT {_ALL_RESULTS} ON pos, grid, points, q1, q2, q3 INTO NAME field VALUE raw_text)
WHERE CASE WHEN field LIKE 'q_' THEN {parse_lap_seconds("raw_text")} ELSE {parse_number("raw_text")} END IS NULL
GROUP BY ALL
"""

QUALI_FEATURES = f"""
SELECT src_order, pos AS quali_pos, grid AS start_pos, grid - pos AS grid_penalty,
       coalesce(t.q1_s, 999) AS q1_s, coalesce(t.q2_s, 999) AS q2_s, coalesce(t.q3_s, 999) AS q3_s,
       coalesce(t.q1_s - t.q2_s, 0) AS gap_12, coalesce(t.q2_s - t.q3_s, 0) AS gap_23
FROM ({NUMBERS}) JOIN ({LAP_SECONDS}) t USING (src_order) WHERE kind = 'quali'
"""

NUMBERED_RACES = f"""
SELECT season, event, row_number() OVER (ORDER BY season, event) - 1 AS event_seq,
       count(*) AS n_rows
FROM ({PANEL}) WHERE season IS NOT NULL AND event IS NOT NULL GROUP BY season, event
"""

NUMERIC_PANEL = f"""
SELECT quali_order, race_order, season, event, entrant, team, event_seq, f.* EXCLUDE (src_order),
       {parse_number("p.finish_pos")} AS finish_pos, {parse_number("p.points")} AS points
FROM ({PANEL}) p LEFT JOIN ({NUMBERED_RACES}) USING (season, event)
JOIN ({QUALI_FEATURES}) f ON f.src_order = quali_order
"""

TIMELINE = f"""
SELECT quali_order, race_order, season, event, entrant, event_seq,
       row_number() OVER (ORDER BY event_seq, entrant, quali_order, race_order) - 1 AS row_idx
FROM ({NUMERIC_PANEL})
"""

RACE_AUDIT = f"""
WITH results AS (
    SELECT season, event, {parse_number("pos")} AS place, {parse_number("points")} AS score
    FROM (SELECT DISTINCT * EXCLUDE (src_order) FROM race_results)
    WHERE season IS NOT NULL AND event IS NOT NULL
), placed AS (
    FROM results WHERE place >= 1 AND place = floor(place)
), places AS (
    SELECT season, event, count(*) AS n_placed, count(*) FILTER (place = 1) AS n_winners,
           count(DISTINCT place) FILTER (holders > 1) AS n_shared,
           count(DISTINCT place) FILTER (place > 1 AND NOT follows) AS n_gaps,
           count(*) FILTER (richer) AS n_points_conflicts
    FROM placed p, LATERAL (
        SELECT count_if(o.place = p.place) AS holders, bool_or(p.place - o.place = 1) AS follows,
               bool_or(o.place < p.place AND o.score < p.score) AS richer
        FROM placed o WHERE o.season = p.season AND o.event = p.event)
    GROUP BY ALL
), grids AS (
    SELECT season, event, count(*) AS n_grid_conflicts
    FROM (
        SELECT season, event FROM quali_results q JOIN race_results r USING (season, event, entrant)
        GROUP BY season, event, entrant
        HAVING NOT bool_or({parse_number("q.grid")} = {parse_number("r.grid")}))
    GROUP BY ALL
), counts AS (
    SELECT season, event, coalesce(COLUMNS('^n_'), 0)
    FROM (SELECT DISTINCT season, event FROM results)
    LEFT JOIN places USING (season, event) LEFT JOIN grids USING (season, event)
)
SELECT *, n_winners != 1 OR n_shared + n_gaps + n_points_conflicts + n_grid_conflicts > 0 AS suspect
FROM counts
"""

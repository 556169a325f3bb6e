"""DuckDB SQL for the form queries. DuckDB sorts nulls last by default."""

from rankcast.queries.panel_sql import NUMERIC_PANEL

_KEY_COLUMNS = "quali_order, race_order, season, event, entrant"
_FORM_EXPRESSIONS = """
CASE WHEN entrant IS NOT NULL THEN avg(finish_pos) OVER recent END AS form_finish,
CASE WHEN entrant IS NOT NULL THEN avg(points) OVER recent END AS form_points,
CASE WHEN entrant IS NOT NULL THEN avg(quali_pos) OVER recent END AS form_quali
"""
_FORM_WINDOW_FRAME = "ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING"

RACE_DATES = """
SELECT season, event, max(race_date) AS race_date
FROM event_schedule WHERE race_date IS NOT NULL GROUP BY ALL
"""

ENTRANT_FORM = f"""
SELECT {_KEY_COLUMNS},
       CASE WHEN entrant IS NOT NULL THEN lag(finish_pos) OVER recent END AS prev_finish,
       CASE WHEN entrant IS NOT NULL THEN lag(points) OVER recent END AS prev_points,
       CASE WHEN entrant IS NOT NULL THEN lag(quali_pos) OVER recent END AS prev_quali, {_FORM_EXPRESSIONS}
FROM ({NUMERIC_PANEL})
WINDOW recent AS (PARTITION BY entrant ORDER BY event_seq, quali_order, race_order {_FORM_WINDOW_FRAME})
"""

CROSS_ENTRANT_FORM = f"""
SELECT {_KEY_COLUMNS}, avg(prev_finish) OVER run AS form_finish, avg(prev_points) OVER run AS form_points,
       avg(prev_quali) OVER run AS form_quali
FROM ({ENTRANT_FORM})
JOIN (SELECT quali_order, race_order, event_seq FROM ({NUMERIC_PANEL}))
    USING (quali_order, race_order)
WINDOW run AS (ORDER BY entrant, event_seq, quali_order, race_order ROWS 2 PRECEDING)
"""

DATED_FORM = f"""
SELECT {_KEY_COLUMNS}, race_date, {_FORM_EXPRESSIONS}
FROM ({NUMERIC_PANEL}) JOIN ({RACE_DATES}) USING (season, event)
WINDOW recent AS (
    PARTITION BY entrant ORDER BY race_date, season, event, quali_order, race_order {_FORM_WINDOW_FRAME})
"""

TEAM_FORM = f"""
SELECT *, avg(mean_finish) OVER recent AS form_finish, avg(total_points) OVER recent AS form_points
FROM (SELECT team, season, event,
             count(*) AS n_cars, avg(finish_pos) AS mean_finish, sum(points) AS total_points
      FROM ({NUMERIC_PANEL}) WHERE event_seq IS NOT NULL AND team IS NOT NULL GROUP BY ALL)
WINDOW recent AS (PARTITION BY team ORDER BY season, event {_FORM_WINDOW_FRAME})
"""

_IMPUTED = """
SELECT quali_order, race_order,
       coalesce(f.form_finish, median(f.form_finish) OVER ()) AS form_finish,
       coalesce(f.form_points, median(f.form_points) OVER ()) AS form_points,
       coalesce(f.form_quali, median(f.form_quali) OVER ()) AS form_quali,
       (f.form_finish IS NULL AND count(f.form_finish) OVER () > 0)::INT
       + (f.form_points IS NULL AND count(f.form_points) OVER () > 0)::INT
       + (f.form_quali IS NULL AND count(f.form_quali) OVER () > 0)::INT AS n_imputed
"""

IMPUTED_FORM = f"{_IMPUTED} FROM ({ENTRANT_FORM}) f"

IMPUTED_CROSS_ENTRANT_FORM = f"{_IMPUTED} FROM ({CROSS_ENTRANT_FORM}) f"

FORM_HISTORY = f"""
SELECT {_KEY_COLUMNS}, form_finish, form_points, form_quali
FROM ({ENTRANT_FORM}) WHERE season IS NOT NULL AND event IS NOT NULL
"""

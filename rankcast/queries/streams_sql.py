"""DuckDB SQL for the final output of streaming queries that have no batch equivalent."""

from rankcast.queries.evaluation_sql import ERRORS_BY_SEASON, HITS_BY_SEASON
from rankcast.queries.values_sql import parse_number

CURRENT_FORM = f"""
SELECT entrant, count(*) AS n_rows,
       max(season) FILTER (age = 1) AS last_season, max(event) FILTER (age = 1) AS last_event,
       avg({parse_number("pos")}) FILTER (age <= 3) AS form_finish,
       avg({parse_number("points")}) FILTER (age <= 3) AS form_points
FROM (SELECT *, row_number() OVER (
                    PARTITION BY entrant ORDER BY season DESC, event DESC, src_order DESC) AS age
      FROM race_results WHERE season IS NOT NULL AND event IS NOT NULL AND entrant IS NOT NULL)
GROUP BY entrant
"""

FORECASTER_SCORES = f"""
SELECT e.forecaster, e.season, n_rows, n_events, mae, rmse, r2, winner_rate, podium_rate, top10_rate
FROM ({ERRORS_BY_SEASON}) e
JOIN ({HITS_BY_SEASON}) h ON e.forecaster = h.forecaster AND e.season IS NOT DISTINCT FROM h.season
"""

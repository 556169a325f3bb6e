"""DuckDB SQL for the forecast evaluation queries."""

SCORED = (
    "SELECT * FROM past_forecasts WHERE isfinite(finish_pos) AND isfinite(predicted)"
)

R2 = """CASE WHEN count(*) < 2 THEN NULL
             WHEN count(DISTINCT finish_pos) = 1 THEN bool_and(finish_pos = predicted)::DOUBLE
             ELSE 1 - avg((finish_pos - predicted) ** 2) / var_pop(finish_pos) END"""
ERRORS = f"""avg(abs(finish_pos - predicted)) AS mae,
             sqrt(avg((finish_pos - predicted) ** 2)) AS rmse, {R2} AS r2"""

_ROUNDED = """CASE WHEN abs(predicted - trunc(predicted)) = 0.5 THEN 2 * round(predicted / 2)
                   ELSE round(predicted) END + 0"""


def top_k_overlap(k: int) -> str:
    """Return SQL that counts the entrants in both a race's actual and predicted top ``k``."""
    actual, predicted = (
        f"list([entrant]) FILTER ({side}_rank <= {k})"
        for side in ("actual", "predicted")
    )
    return f"len(list_intersect({actual}, {predicted}))::INT"


ERRORS_BY_SEASON = f"""
SELECT forecaster, season, count(*) AS n_rows, {ERRORS} FROM ({SCORED}) GROUP BY ALL
"""

RANKS = f"""
SELECT forecast_id, forecaster, season, event, entrant,
       (row_number() OVER (race ORDER BY finish_pos, entrant, forecast_id))::INT AS actual_rank,
       (row_number() OVER (race ORDER BY predicted, entrant, forecast_id))::INT AS predicted_rank,
       {_ROUNDED} AS predicted_round
FROM ({SCORED}) WINDOW race AS (PARTITION BY forecaster, season, event)
"""

TOP_FIVE = f"""
SELECT side, forecast_id, place, forecaster, season, event, entrant, finish_pos, predicted
FROM (SELECT 'actual' AS side, forecast_id, actual_rank AS place FROM ({RANKS})
      UNION ALL SELECT 'predicted', forecast_id, predicted_rank FROM ({RANKS}))
JOIN past_forecasts USING (forecast_id) WHERE place <= 5
"""

HITS_BY_RACE = f"""
SELECT forecaster, season, event, count(*) AS n_rows,
       max(entrant) FILTER (actual_rank = 1) AS actual_winner,
       max(entrant) FILTER (predicted_rank = 1) AS predicted_winner,
       actual_winner IS NOT DISTINCT FROM predicted_winner AS winner_hit,
       {top_k_overlap(3)} AS podium_hits, {top_k_overlap(10)} AS top10_hits
FROM ({RANKS}) GROUP BY forecaster, season, event
"""

HITS_BY_SEASON = f"""
SELECT *, winner_hits / n_events AS winner_rate, podium_hits / (3 * n_events) AS podium_rate,
       top10_hits / (10 * n_events) AS top10_rate
FROM (SELECT forecaster, season, count(*) AS n_events, count(*) FILTER (winner_hit) AS winner_hits,
             sum(podium_hits)::BIGINT AS podium_hits, sum(top10_hits)::BIGINT AS top10_hits
      FROM ({HITS_BY_RACE}) GROUP BY ALL)
"""

CALIBRATION = f"""
SELECT forecaster, predicted_round, count(*) AS n_rows, avg(finish_pos) AS mean_finish,
       avg(abs(finish_pos - predicted)) AS mae,
       count(*) FILTER (finish_pos = predicted_round) AS n_exact
FROM (SELECT *, {_ROUNDED} AS predicted_round FROM ({SCORED})) GROUP BY ALL
"""

HEAD_TO_HEAD = f"""
WITH filings AS (
    SELECT *, abs(finish_pos - predicted) AS miss FROM ({SCORED})
    QUALIFY forecast_id = max(forecast_id) OVER (PARTITION BY forecaster, season, event, entrant)
)
SELECT a.forecaster AS forecaster_a, b.forecaster AS forecaster_b, count(*) AS n_shared,
       avg(a.miss) AS mae_a, avg(b.miss) AS mae_b,
       count(*) FILTER (a.miss < b.miss - 1e-9) AS wins_a,
       count(*) FILTER (b.miss < a.miss - 1e-9) AS wins_b
FROM filings a JOIN filings b USING (season, event, entrant)
WHERE a.forecaster < b.forecaster GROUP BY ALL
"""

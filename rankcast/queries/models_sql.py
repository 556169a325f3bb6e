"""DuckDB SQL for the baseline queries."""

from rankcast.queries.evaluation_sql import ERRORS, R2, top_k_overlap
from rankcast.queries.features_sql import FEATURES, ROW_FOLDS

BASELINE_SCORES = f"""
WITH scored AS (
    SELECT * FROM (
        SELECT *, unnest(['form', 'grid']) AS baseline,
               unnest([form_finish, start_pos]) AS predicted
        FROM ({FEATURES}))
    WHERE event_seq IS NOT NULL AND predicted IS NOT NULL
), hits AS (
    SELECT baseline, season,
           {top_k_overlap(1)} AS winner, {top_k_overlap(3)} AS podium, {top_k_overlap(10)} AS top10
    FROM (SELECT *, row_number() OVER (race ORDER BY finish_pos, entrant) AS actual_rank,
                 row_number() OVER (race ORDER BY round(predicted, 6), entrant) AS predicted_rank
          FROM scored WINDOW race AS (PARTITION BY baseline, season, event))
    GROUP BY baseline, season, event
)
SELECT * FROM (
    SELECT baseline, season, count(*) AS n_rows, count(DISTINCT event) AS n_events, {ERRORS}
    FROM scored GROUP BY ALL
) JOIN (
    SELECT baseline, season,
           avg(winner) AS winner_rate, avg(podium) / 3 AS podium_rate, avg(top10) / 10 AS top10_rate
    FROM hits GROUP BY ALL
) USING (baseline, season)
"""

BLEND_SCORES = f"""
WITH blends AS (
    SELECT *, (candidate - 1) / 4 AS weight,
           weight * start_pos + (1 - weight) * form_finish AS predicted
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS candidate
          FROM ({FEATURES}) JOIN ({ROW_FOLDS}) USING (quali_order, race_order) WHERE role = 'valid')
), scores AS (
    SELECT *, avg(r2) OVER (PARTITION BY candidate) AS mean_r2
    FROM (SELECT candidate, fold, weight, count(*) AS n_valid, {R2} AS r2 FROM blends GROUP BY ALL)
)
SELECT *, candidate = first_value(candidate) OVER (ORDER BY mean_r2 DESC, candidate) AS is_best
FROM scores
"""

"""DuckDB SQL for the feature, split and fold queries."""

from rankcast.queries.form_sql import (
    ENTRANT_FORM,
    IMPUTED_CROSS_ENTRANT_FORM,
    IMPUTED_FORM,
    RACE_DATES,
)
from rankcast.queries.panel_sql import NUMERIC_PANEL, PANEL

_NUMERIC_COLUMNS = """quali_pos, start_pos, q1_s, q2_s, q3_s, grid_penalty, gap_12, gap_23,
              form_finish, form_points, form_quali"""
_FOLDS = "(SELECT range::INT AS fold FROM range(5))"
_FOLD_START = "n - (5 - fold) * (n // 6)"

_LABELLED = f"""
SELECT quali_order, race_order, season, event, entrant, team, event_seq, {_NUMERIC_COLUMNS}, finish_pos
FROM ({NUMERIC_PANEL}) JOIN imputed USING (quali_order, race_order)
WHERE finish_pos IS NOT NULL AND start_pos IS NOT NULL
"""

FEATURES = f"WITH imputed AS ({IMPUTED_FORM}) {_LABELLED}"

CROSS_ENTRANT_FEATURES = f"WITH imputed AS ({IMPUTED_CROSS_ENTRANT_FORM}) {_LABELLED}"

TEAM_INDICATORS = rf"""
SELECT quali_order, race_order, team,
       CASE WHEN team IS NOT NULL THEN dense_rank() OVER (ORDER BY team) - 1 END::INT AS team_index,
       'team_' || regexp_replace(team, '[\[\]<]', '_', 'g') AS feature_name,
       (count(DISTINCT team) OVER ())::INT AS n_teams
FROM ({PANEL})
"""

MODEL_INPUTS = f"""
WITH encoded AS (FROM ({FEATURES}) JOIN ({TEAM_INDICATORS}) USING (quali_order, race_order))
SELECT quali_order, race_order, unnest(range(11))::INT AS feature_index,
       coalesce(unnest([{_NUMERIC_COLUMNS}]), 999) AS feature_value,
       11 + n_teams AS n_features, finish_pos AS label
FROM encoded
UNION ALL
SELECT quali_order, race_order, 11 + team_index, 1, 11 + n_teams, finish_pos
FROM encoded WHERE team_index IS NOT NULL
"""

HOLDOUT_SAFE_FEATURES = f"""
WITH form AS ({ENTRANT_FORM}),
past AS (FROM form WHERE season < 2024 AND event IS NOT NULL),
teams AS (
    SELECT team, (row_number() OVER (ORDER BY team) - 1)::INT AS team_index
    FROM ({PANEL}) WHERE season < 2024 AND event IS NOT NULL AND team IS NOT NULL GROUP BY team
)
SELECT quali_order, race_order, f.season, f.event, f.entrant,
       CASE WHEN f.season < 2024 THEN 'train' ELSE 'test' END AS split,
       coalesce(form.form_finish, (SELECT median(form_finish) FROM past)) AS form_finish,
       coalesce(form.form_points, (SELECT median(form_points) FROM past)) AS form_points,
       coalesce(form.form_quali, (SELECT median(form_quali) FROM past)) AS form_quali, team_index
FROM ({FEATURES}) f JOIN form USING (quali_order, race_order) LEFT JOIN teams USING (team)
WHERE f.season <= 2024 AND f.event IS NOT NULL
"""

SPLIT_SIZES = f"""
SELECT split, count(quali_order) AS n_rows, count(DISTINCT race) AS n_events,
       count(DISTINCT entrant) AS n_entrants
FROM (SELECT unnest(['train', 'test', 'unused', 'unlabelled']) AS split)
LEFT JOIN (
    SELECT *, (season, event) AS race,
           CASE WHEN finish_pos IS NULL OR start_pos IS NULL THEN 'unlabelled'
                WHEN season < 2024 THEN 'train' WHEN season = 2024 THEN 'test' ELSE 'unused'
           END AS split
    FROM ({NUMERIC_PANEL})
) USING (split)
GROUP BY split
"""

ROW_FOLDS = f"""
SELECT fold, quali_order, race_order, row_idx,
       CASE WHEN row_idx < {_FOLD_START} THEN 'train' ELSE 'valid' END AS role
FROM (SELECT *, count(*) OVER () AS n,
             row_number() OVER (ORDER BY event_seq, entrant, quali_order, race_order) - 1 AS row_idx
      FROM ({FEATURES}))
JOIN {_FOLDS} ON row_idx < {_FOLD_START} + n // 6
"""

RACE_FOLDS = f"""
SELECT fold, season, event, race_date,
       CASE WHEN place < {_FOLD_START} THEN 'train' ELSE 'valid' END AS role, n_rows
FROM (SELECT season, event, race_date, count(*) AS n_rows, count(*) OVER () AS n,
             row_number() OVER (ORDER BY race_date, season, event) - 1 AS place
      FROM ({FEATURES}) JOIN ({RACE_DATES}) USING (season, event) GROUP BY season, event, race_date)
JOIN {_FOLDS} ON place < {_FOLD_START} + n // 6
"""

SEASON_DRIFT = f"""
WITH known AS (FROM ({FEATURES}) WHERE season IS NOT NULL),
inputs AS (
    UNPIVOT (SELECT season AS origin, round(coalesce(COLUMNS(* EXCLUDE season), 999), 6)
             FROM (SELECT season, {_NUMERIC_COLUMNS} FROM known))
    ON COLUMNS(* EXCLUDE origin) INTO NAME feature VALUE number
    UNION ALL BY NAME SELECT season AS origin, 'team' AS feature, team FROM known
), sides AS (
    SELECT *, count_if(origin = season) OVER whole AS n_rows,
           count_if(origin < season) OVER whole AS n_before
    FROM inputs JOIN (SELECT DISTINCT season FROM known) ON origin <= season
    WINDOW whole AS (PARTITION BY season, feature)
), shares AS (
    SELECT season, feature, n_rows, n_before, number,
           coalesce(number = 999, team IS NULL) AS missing,
           count_if(origin = season) / n_rows AS here, count_if(origin < season) / n_before AS past
    FROM sides WHERE n_before > 0 GROUP BY season, feature, n_rows, n_before, number, team
)
SELECT season, feature, n_rows::BIGINT AS n_rows, n_before::BIGINT AS n_before,
       if(feature = 'team', sum(abs(here - past)) / 2, max(abs(ahead))) AS distance,
       sum(if(missing, here, 0)) AS missing_share, sum(if(missing, past, 0)) AS missing_before
FROM (SELECT *, sum(here - past) OVER (PARTITION BY season, feature ORDER BY number) AS ahead
      FROM shares)
GROUP BY season, feature, n_rows, n_before
"""

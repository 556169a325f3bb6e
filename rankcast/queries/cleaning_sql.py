"""DuckDB SQL equivalents of the cleaning queries."""

from rankcast.queries.values_sql import parse_number, null_if_missing
from rankcast.schemas import ALL_FIELDS

_QUOTED = r"""\s*(''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*")\s*"""
_TUPLE = rf"^\({_QUOTED},{_QUOTED}(?:,{_QUOTED})*,?\s*\)$"
_FIRST, _SECOND = (
    rf"regexp_replace(regexp_extract(header, '{_TUPLE}', {level})[2:-2], '\\(.)', '\1', 'g')"
    for level in (1, 2)
)
_FIELD_AGGREGATES = ", ".join(
    f"arg_min(cell, place) FILTER (field = '{f}') AS {f}" for f in ALL_FIELDS
)


def _fill_source(field: str) -> str:
    donor_expr = (
        f"CASE WHEN {field} IS NOT NULL THEN {{'text': {field}, 'row': src_order}} END"
    )
    window_prefix = "PARTITION BY kind, season, entrant ORDER BY src_order ROWS BETWEEN"
    return f"""CASE WHEN season IS NOT NULL AND entrant IS NOT NULL THEN coalesce(
        last_value({donor_expr} IGNORE NULLS) OVER ({window_prefix} UNBOUNDED PRECEDING AND 1 PRECEDING),
        first_value({donor_expr} IGNORE NULLS) OVER ({window_prefix} 1 FOLLOWING AND UNBOUNDED FOLLOWING)
    ) END AS {field}_donor"""


_CLEANING_CTES = f"""
WITH raw AS (
    SELECT 'race' AS kind, * FROM raw_race UNION ALL SELECT 'quali', * FROM raw_quali
), listed AS (
    SELECT kind, src_order, place, headers[place] AS header, {null_if_missing("cells[place]")} AS cell
    FROM (SELECT *, generate_subscripts(headers, 1) AS place FROM raw)
), flat AS (
    SELECT header, CASE WHEN regexp_matches(header, '{_TUPLE}')
        THEN coalesce(nullif({_SECOND}, ''), {_FIRST}) ELSE header END AS flat_name
    FROM (SELECT DISTINCT header FROM listed)
), mapped AS (
    SELECT listed.*, flat_name, field
    FROM listed JOIN flat USING (header)
    LEFT JOIN header_aliases a ON a.kind = listed.kind AND a.spelling = flat_name
), judged AS (
    SELECT kind, src_order, {null_if_missing("season")} AS season, {null_if_missing("event")} AS event,
           {", ".join(ALL_FIELDS)},
           CASE WHEN entrant IS NULL AND pos IS NULL THEN 'blank'
                WHEN entrant LIKE '%Piloto%' OR entrant LIKE '%Driver%' THEN 'header_echo'
           END AS reason
    FROM raw LEFT JOIN (
        SELECT kind, src_order, {_FIELD_AGGREGATES} FROM mapped WHERE cell IS NOT NULL GROUP BY ALL
    ) USING (kind, src_order)
), kept AS (
    SELECT *, {_fill_source("car_no")}, {_fill_source("team")}, {parse_number("season")} AS year,
           CASE WHEN kind = 'quali' AND season IS NOT NULL AND event IS NOT NULL
                THEN (row_number() OVER (PARTITION BY kind, season, event ORDER BY src_order))::TEXT
           END AS place
    FROM judged WHERE reason IS NULL
)
"""

_REPAIRED_COLUMNS = """
src_order, CASE WHEN year = floor(year) THEN try_cast(year AS INT) END AS season, event,
coalesce(pos, place) AS pos, coalesce(car_no, car_no_donor.text) AS car_no, entrant,
coalesce(team, team_donor.text) AS team
"""

CLEAN_RACE = f"""{_CLEANING_CTES}
SELECT {_REPAIRED_COLUMNS}, laps, time_or_status, points, grid FROM kept WHERE kind = 'race'
"""

CLEAN_QUALI = f"{_CLEANING_CTES} SELECT {_REPAIRED_COLUMNS}, q1, q2, q3, grid FROM kept WHERE kind = 'quali'"

RESOLVED_HEADERS = f"""{_CLEANING_CTES}
SELECT kind, header, flat_name, field,
       count(DISTINCT src_order) AS n_rows, min(src_order) AS first_src_order
FROM mapped GROUP BY ALL
"""

SYNONYM_CONFLICTS = f"""{_CLEANING_CTES}
SELECT kind, src_order, field, count(DISTINCT cell)::INT AS n_values,
       arg_min(header, place) AS kept_header, arg_min(cell, place) AS kept_value,
       arg_min(header, place) FILTER (cell <> leftmost) AS lost_header,
       arg_min(cell, place) FILTER (cell <> leftmost) AS lost_value
FROM (SELECT *, arg_min(cell, place) OVER (PARTITION BY kind, src_order, field) AS leftmost
      FROM mapped WHERE cell IS NOT NULL AND field IS NOT NULL)
GROUP BY ALL HAVING n_values > 1
"""

REJECTED_ROWS = f"""{_CLEANING_CTES}
SELECT kind, src_order, reason, pos, entrant FROM judged WHERE reason IS NOT NULL
"""

REPAIRS = f"""{_CLEANING_CTES}
SELECT kind, src_order, field, donor.text AS new_value,
       CASE WHEN donor.row < src_order THEN 'forward' ELSE 'backward' END AS rule,
       donor.row AS donor_src_order
FROM (SELECT kind, src_order, 'car_no' field, car_no_donor donor FROM kept WHERE car_no IS NULL
      UNION ALL SELECT kind, src_order, 'team', team_donor FROM kept WHERE team IS NULL)
WHERE donor IS NOT NULL
UNION ALL
SELECT kind, src_order, 'pos', place, 'place', NULL
FROM kept WHERE pos IS NULL AND place IS NOT NULL
"""

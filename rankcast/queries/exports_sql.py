"""DuckDB SQL for the CSV round-trip query."""

from rankcast.queries.values_sql import null_if_missing
from rankcast.schemas import ALL_FIELDS

_TEXT_COLUMNS = ", ".join(
    f"{null_if_missing(name)} AS {name}" for name in ("event", *ALL_FIELDS)
)

ROUND_TRIP_RESULTS = f"""
SELECT kind, src_order, season, {_TEXT_COLUMNS}
FROM (SELECT 'race' AS kind, * FROM race_results
      UNION ALL BY NAME SELECT 'quali' AS kind, * FROM quali_results)
"""

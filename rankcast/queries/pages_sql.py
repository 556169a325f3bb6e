"""DuckDB SQL for the calendar and page queries."""

CALENDAR_ENTRIES = """
SELECT calendar_pos, season_pos, season, event,
       row_number() OVER (ORDER BY calendar_pos, season_pos) AS entry_no,
       'https://wiki.example/wiki/' || replace(event, ' ', '_') || '_de_' || season AS url,
       replace(event, '_', ' ') AS label
FROM (SELECT calendar_pos, event, unnest(seasons) AS season,
             generate_subscripts(seasons, 1)::INT AS season_pos
      FROM event_calendar)
WHERE season IS NOT NULL
"""

CURRENT_PAGES = f"""
SELECT calendar_pos, season_pos, season, event, url, page_id, length(html) AS html_chars
FROM ({CALENDAR_ENTRIES}) JOIN event_pages USING (url)
WHERE status = 200
QUALIFY row_number() OVER (
    PARTITION BY calendar_pos, season_pos ORDER BY fetched_at DESC, page_id DESC) = 1
"""

"""Column names and the declared schemas of the input tables."""

RACE = "race"
QUALI = "quali"
KINDS = (RACE, QUALI)

RACE_KEY = ("season", "event")
RESULT_KEY = (*RACE_KEY, "entrant")
PAIR_KEY = ("quali_order", "race_order")
ENTRY_KEY = ("calendar_pos", "season_pos")
ENTRY_COLUMNS = (*ENTRY_KEY, *RACE_KEY)
CELL_COLUMNS = ("row_no", "col_no", "header_path", "cell_text")

# String columns of the clean table for each kind, and their union.
FIELDS = {
    RACE: (
        "pos",
        "car_no",
        "entrant",
        "team",
        "laps",
        "time_or_status",
        "points",
        "grid",
    ),
    QUALI: ("pos", "car_no", "entrant", "team", "q1", "q2", "q3", "grid"),
}
ALL_FIELDS = (*FIELDS[RACE][:-1], "q1", "q2", "q3", "grid")


def clean_schema(kind: str, order_ddl: str = "src_order bigint") -> str:
    """Return the DDL schema of a clean table. ``order_ddl`` declares its source-order columns."""
    fields_ddl = ", ".join(f"{field} string" for field in FIELDS[kind])
    return f"{order_ddl}, season int, event string, {fields_ddl}"


RAW_ROWS_SCHEMA = "src_order bigint, season string, event string, headers array<string>, cells array<string>"

TABLE_SCHEMAS = {
    "event_calendar": "calendar_pos bigint, event string, seasons array<int>",
    "event_pages": "page_id bigint, url string, status int, fetched_at timestamp_ntz, html string",
    "header_aliases": "spelling string, kind string, field string",
    "raw_race": RAW_ROWS_SCHEMA,
    "raw_quali": RAW_ROWS_SCHEMA,
    "raw_exports": "file_id bigint, kind string, csv_text string",
    "race_results": clean_schema(RACE),
    "quali_results": clean_schema(QUALI),
    "event_schedule": "event string, season int, race_date date",
    "past_forecasts": (
        "forecast_id bigint, forecaster string, season int, event string, entrant string, "
        "finish_pos double, predicted double"
    ),
}

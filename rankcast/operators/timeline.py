"""Sort orders and sequence numbers for races and panel rows.

Result tables have no dates, so the timeline is sorted by season and then by event *name*. When a
schedule is available, ``with_race_date`` and ``DATE_ORDER`` give chronological order instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast.operators.ordered import NumberedRows, number_rows
from rankcast.schemas import PAIR_KEY, RACE_KEY
from rankcast.sources.workspace import materialize

HAS_RACE_KEY = "season IS NOT NULL AND event IS NOT NULL"
# Rows with a null season or event tie on both sort keys and sort last.
RACE_ORDER = ("if(event IS NULL, NULL, season)", "if(season IS NULL, NULL, event)")
ROW_ORDER = (*RACE_ORDER, "entrant", *PAIR_KEY)
DATE_ORDER = ("race_date", *RACE_KEY)


def number_races(panel: DataFrame) -> DataFrame:
    """Return the distinct races with their ``n_rows`` and a zero-based ``event_seq``."""
    races = (
        panel.filter(HAS_RACE_KEY).groupBy(*RACE_KEY).agg(F.expr("count(*) AS n_rows"))
    )
    return number_rows(races, RACE_KEY, "event_seq").rows.select(
        *RACE_KEY, "event_seq", "n_rows"
    )


def with_event_seq(df: DataFrame, panel: DataFrame) -> DataFrame:
    """Add ``event_seq``, the sequence number of each row's race within ``panel``."""
    return df.join(number_races(panel).drop("n_rows"), list(RACE_KEY), "left")


def index_timeline(df: DataFrame) -> NumberedRows:
    """Add a zero-based ``row_idx`` to panel rows, independent of input order and partitioning."""
    return number_rows(df, ROW_ORDER, "row_idx")


def with_race_date(df: DataFrame, schedule: DataFrame) -> DataFrame:
    """Add each race's latest scheduled ``race_date``, dropping rows whose race has no date."""
    dated_races = schedule.filter("race_date IS NOT NULL")
    latest_dates = dated_races.groupBy(*RACE_KEY).agg(
        F.expr("max(race_date) AS race_date")
    )
    return df.join(materialize(latest_dates), list(RACE_KEY))

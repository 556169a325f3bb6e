"""Season holdout splits and expanding-window folds that prevent leakage of future data."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankcast.errors import NotEnoughDataError
from rankcast.operators.features import IS_LABELLED
from rankcast.operators.ordered import NumberedRows, number_rows
from rankcast.operators.timeline import DATE_ORDER, index_timeline, with_race_date
from rankcast.racing import HOLDOUT_SEASON
from rankcast.schemas import RACE_KEY
from rankcast.sources.tables import create_local_df

N_FOLDS = 5
SPLITS = ("train", "test", "unused", "unlabelled")


def split_holdout(
    df: DataFrame, season: int = HOLDOUT_SEASON
) -> tuple[DataFrame, DataFrame]:
    """Split into train (before ``season``) and test (``season``); drop later and null seasons."""
    return df.filter(f"season < {season}"), df.filter(f"season = {season}")


def split_name(holdout: int = HOLDOUT_SEASON) -> Column:
    """Return an expression that assigns each numeric panel row to one of ``SPLITS``."""
    return F.expr(
        f"""CASE WHEN NOT ({IS_LABELLED}) THEN 'unlabelled' WHEN season < {holdout} THEN 'train'
                 WHEN season = {holdout} THEN 'test' ELSE 'unused' END"""
    )


def split_sizes(panel: DataFrame, holdout: int = HOLDOUT_SEASON) -> DataFrame:
    """Count the rows, races and entrants in each split, with zeros for empty splits."""
    sizes = panel.groupBy(split_name(holdout).alias("split")).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count(DISTINCT struct(season, event)) AS n_events"),
        F.expr("count(DISTINCT entrant) AS n_entrants"),
    )
    splits = create_local_df(panel.sparkSession, zip(SPLITS), "split string")
    return splits.join(sizes, "split", "left").fillna(0)


@dataclass(frozen=True)
class Folds:
    """Expanding-window folds: each validates on one block of rows and trains on all earlier ones.

    ``rows`` holds each row once. ``valid_fold`` is the fold that validates on the row, or -1 in
    the initial training window; all later folds train on it. ``stretches`` holds the size of the
    initial training window, followed by the size of each fold's validation set.
    """

    rows: DataFrame
    stretches: tuple[int, ...]

    @property
    def n_folds(self) -> int:
        return len(self.stretches[1:])

    def n_train(self, fold: int) -> int:
        return sum(self.stretches[: fold + 1])

    def train(self, fold: int) -> DataFrame:
        return self.rows.filter(f"valid_fold < {fold}")

    def valid(self, fold: int) -> DataFrame:
        return self.rows.filter(f"valid_fold = {fold}")

    def members(self) -> DataFrame:
        """Return each row once per ``fold`` that uses it, with its ``role`` (train or valid)."""
        fold_expr = (
            f"explode(sequence(greatest(valid_fold, 0), {self.n_folds - 1})) AS fold"
        )
        role = F.expr("if(fold = valid_fold, 'valid', 'train')")
        return (
            self.rows.selectExpr("*", fold_expr)
            .withColumn("role", role)
            .drop("valid_fold")
        )


def holdout_fold(labelled: DataFrame, season: int = HOLDOUT_SEASON) -> Folds:
    """Build a single fold that validates on ``season``."""
    df = labelled.filter(f"season <= {season}")
    df = df.withColumn("valid_fold", F.expr(f"if(season < {season}, -1, 0)"))
    sizes = df.selectExpr(
        "count_if(valid_fold < 0)", "count_if(valid_fold = 0)"
    ).first()
    return Folds(df, tuple(sizes))


def season_folds(labelled: DataFrame) -> Folds:
    """Build one fold per season after the first. Rows with a null season are dropped."""
    season_counts = labelled.filter("season IS NOT NULL").groupBy("season").count()
    sizes = dict(sorted(season_counts.collect()))
    fold_lookup = create_local_df(
        labelled.sparkSession, enumerate(sizes, -1), "valid_fold int, season int"
    )
    return Folds(labelled.join(fold_lookup, "season"), tuple(sizes.values()))


def row_folds(labelled: DataFrame, n_folds: int = N_FOLDS) -> Folds:
    """Build folds of rows in timeline order, reindexed as ``row_idx``. A race may span folds."""
    return _split_into_folds(
        index_timeline(labelled), "row_idx", n_folds, "labelled rows"
    )


def race_folds(
    labelled: DataFrame, schedule: DataFrame, n_folds: int = N_FOLDS
) -> Folds:
    """Build folds of whole races in date order, each with its ``n_rows``. Drop undated races."""
    races = with_race_date(
        labelled.groupBy(*RACE_KEY).agg(F.expr("count(*) AS n_rows")), schedule
    )
    return _split_into_folds(
        number_rows(races, DATE_ORDER, "race_idx"), "race_idx", n_folds, "dated races"
    )


def _split_into_folds(
    indexed: NumberedRows, index_col: str, n_folds: int, description: str
) -> Folds:
    if indexed.size <= n_folds:
        raise NotEnoughDataError(
            f"{n_folds} folds need at least {n_folds + 1} {description}, but there are {indexed.size}"
        )
    n_valid = indexed.size // (n_folds + 1)
    n_initial = indexed.size - n_folds * n_valid
    valid_fold = f"if({index_col} < {n_initial}, -1, int(({index_col} - {n_initial}) div {n_valid}))"
    df = indexed.rows.withColumn("valid_fold", F.expr(valid_fold))
    return Folds(df, (n_initial, *[n_valid] * n_folds))

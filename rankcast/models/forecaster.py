"""A gradient-boosted tree model fitted on all training rows, scored and persisted with MLlib."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from itertools import chain, product
from typing import NamedTuple

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast.errors import MissingInputError, NotEnoughDataError
from rankcast.models.boosting import Booster, TrainingSubset, validate_hyperparameters
from rankcast.models.curves import error_curve
from rankcast.models.settings import DEFAULT_HYPERPARAMETERS, SEED, Setting
from rankcast.models.trees import save_trees
from rankcast.operators.features import LABEL, NUMERIC_FEATURES, FeatureLayout, Features
from rankcast.operators.medians import impute
from rankcast.schemas import PAIR_KEY
from rankcast.session import Result, run_concurrently
from rankcast.sources.ledger import CommitLog
from rankcast.sources.tables import create_local_df
from rankcast.sources.workspace import scratch_path

_FEATURES_COL = "_inputs"


class TrainingSpec(NamedTuple):
    """Training data selection: the team and ``numeric`` features of the rows before ``fold``."""

    fold: int = 0
    numeric: tuple[str, ...] = NUMERIC_FEATURES


@dataclass(frozen=True)
class Forecaster:
    """A fitted GBT model with the medians and team vocabulary needed to encode its features."""

    trees: GBTRegressionModel
    layout: FeatureLayout
    medians: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        features: Features,
        train_df: DataFrame,
        params: Setting = DEFAULT_HYPERPARAMETERS,
        seed: int = SEED,
        numeric: Sequence[str] = NUMERIC_FEATURES,
    ) -> Forecaster:
        """Fit a finishing-position model on ``train_df``, a subset of the labelled ``features``."""
        df = train_df.withColumn("valid_fold", F.lit(-1))
        spec = TrainingSpec(0, tuple(numeric))
        return cls.fit_each(features, df, [spec], [params], seed)[0]

    @classmethod
    def fit_each(
        cls,
        features: Features,
        df: DataFrame,
        specs: Sequence[TrainingSpec],
        settings: Sequence[Setting],
        seed: int = SEED,
        callback: Callable[[Forecaster, TrainingSpec], Result] = lambda model, _: model,
    ) -> list[Result]:
        """Fit a model per setting and spec, and return the ``callback`` results in that order.

        ``df`` must have a ``valid_fold`` column. Each model matches what ``fit`` would produce, but
        the rows are sorted once and all specs share each pass. Settings that differ only in
        ``n_trees`` reuse the first trees of the largest ensemble.
        """
        spark = df.sparkSession
        param_groups = defaultdict(list)
        examples_df, subsets = _build_examples(features, df, specs, seed)
        for params in settings:
            validate_hyperparameters(params)
            param_groups[params._replace(n_trees=0)].append(params)

        def fit_group(group: list[Setting]) -> list[tuple]:
            trees_by_spec = dict(
                zip(specs, booster.boost(max(group), seed), strict=True)
            )

            def finalize_trial(trial: tuple[Setting, TrainingSpec]) -> tuple:
                params, spec = trial
                layout = replace(features.layout, numeric=spec.numeric)
                trees = trees_by_spec[spec][: params.n_trees]
                path = scratch_path(spark, "trees")
                save_trees(spark, trees, layout.width, _gbt_params(params, seed), path)
                model = cls(GBTRegressionModel.load(path), layout, features.medians)
                return trial, callback(model, spec)

            return run_concurrently(
                spark, finalize_trial, product(group, specs), len(specs)
            )

        with closing(Booster(examples_df, subsets, features.layout.n_teams)) as booster:
            fitted = run_concurrently(
                spark, fit_group, param_groups.values(), booster.fits_at_once
            )
        results = dict(chain.from_iterable(fitted))
        return [results[trial] for trial in product(settings, specs)]

    def predict(self, df: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Add the unclipped predicted position, imputing missing form with the fitted medians."""
        return self.predict_encoded(self._with_vector(df), output_col)

    def predict_encoded(
        self, df: DataFrame, output_col: str = "predicted"
    ) -> DataFrame:
        """Score rows encoded by ``encode_features`` with this model's layout and medians."""
        scored_df = self.trees.transform(df)
        return scored_df.withColumnRenamed(
            self.trees.getPredictionCol(), output_col
        ).drop(_FEATURES_COL)

    def rmse_by_size(self, df: DataFrame) -> list[float]:
        """Return the RMSE on ``df`` after each boosting iteration, computed in a single pass."""
        indexed_df = self.layout.with_team_index(impute(df, self.medians))
        examples_df = indexed_df.select(*_label_and_inputs(self.layout))
        return error_curve(self.trees, examples_df, len(self.layout.numeric))

    def importances(self) -> DataFrame:
        """Return each feature's share of the total split gain, or 0 if no split uses it."""
        importances = self.trees.featureImportances.toArray().tolist()
        nonzero = [(index, value) for index, value in enumerate(importances) if value]
        names_df = self.layout.names()
        nonzero_df = create_local_df(
            names_df.sparkSession, nonzero, "feature_index int, importance double"
        )
        return names_df.join(nonzero_df, "feature_index", "left").fillna(
            0.0, ["importance"]
        )

    def save(self, model_dir: str) -> None:
        """Save this model as a new version in ``model_dir``, retaining earlier versions."""
        spark = self.layout.teams.sparkSession
        rows = [
            (i, name, self.medians.get(name))
            for i, name in enumerate(self.layout.numeric)
        ]
        numeric_df = create_local_df(
            spark, rows, "feature_index int, name string, median double"
        )
        commit_log = CommitLog(spark, model_dir)
        with commit_log.attempt(len(commit_log.names) + 1) as version:
            self.trees.save(f"{model_dir}/{version}/trees")
            self.layout.teams.write.parquet(f"{model_dir}/{version}/teams")
            numeric_df.write.parquet(f"{model_dir}/{version}/numeric")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Forecaster:
        """Load the latest committed model version from ``model_dir``."""
        commit_log = CommitLog(spark, model_dir)
        if commit_log.last is None:
            raise MissingInputError(f"Missing input: no model is saved in {model_dir}")
        path = f"{model_dir}/{commit_log.names[commit_log.last]}"
        numeric_rows = sorted(spark.read.parquet(f"{path}/numeric").collect())
        teams_df = spark.read.parquet(f"{path}/teams")
        layout = FeatureLayout(
            teams_df, teams_df.count(), tuple(row.name for row in numeric_rows)
        )
        medians = {
            row.name: row.median for row in numeric_rows if row.median is not None
        }
        return cls(GBTRegressionModel.load(f"{path}/trees"), layout, medians)

    def _with_vector(self, df: DataFrame) -> DataFrame:
        return encode_features(df, self.layout, self.medians)


def encode_features(
    df: DataFrame, layout: FeatureLayout, medians: Mapping[str, float]
) -> DataFrame:
    """Add the feature vector. Encoding costs more than scoring, so models can share the result."""
    indexed_df = layout.with_team_index(impute(df, medians).drop("n_imputed"))
    return layout.with_vector(indexed_df, _FEATURES_COL).drop("team_index")


def _build_examples(
    features: Features, df: DataFrame, specs: Sequence[TrainingSpec], seed: int
) -> tuple[DataFrame, list[TrainingSubset]]:
    train_df = df.filter(f"valid_fold < {max(spec.fold for spec in specs)}")
    fold_sizes = train_df.groupBy("valid_fold").count().collect()
    names = tuple(dict.fromkeys(name for spec in specs for name in spec.numeric))
    subsets = [
        TrainingSubset(
            fold,
            sum(n for valid_fold, n in fold_sizes if valid_fold < fold),
            [*map(names.index, numeric)],
        )
        for fold, numeric in specs
    ]
    if not all(subset.n_rows for subset in subsets):
        raise NotEnoughDataError("Cannot fit a model: there are no training rows")
    layout = replace(features.layout, numeric=names)
    examples_df = layout.with_team_index(train_df).select(
        "valid_fold",
        *_label_and_inputs(layout),
        F.xxhash64(*PAIR_KEY, F.lit(seed)).alias("draw"),
    )
    return examples_df, subsets


def _label_and_inputs(layout: FeatureLayout) -> list[Column]:
    return [
        F.col(LABEL).cast("double").alias("label"),
        layout.numbers().alias("numbers"),
        F.expr("coalesce(team_index, -1) AS team"),
    ]


def _gbt_params(params: Setting, seed: int) -> dict:
    # MLlib fits trees to twice the residual, so its step size is half the learning rate.
    return {
        "featuresCol": _FEATURES_COL,
        "labelCol": LABEL,
        "lossType": "squared",
        "maxIter": params.n_trees,
        "stepSize": params.learning_rate / 2,
        "maxDepth": params.max_depth,
        "subsamplingRate": float(params.row_fraction),
        "featureSubsetStrategy": str(float(params.feature_fraction)),
        "seed": seed,
    }

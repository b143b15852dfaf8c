"""Linear models over the stay table.

Models are fitted with Spark ML and stored as tables of named coefficients that a clinician can read. Numeric
feature coefficients are applied as a column expression, and category level coefficients through a join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, expr, log, positive

from wardlens.columns import INDICATOR_MASK_COL
from wardlens.functions.literals import typed_literal, create_literal_df
from wardlens.operators.skew import dimension_join
from wardlens.rules import INDICATORS
from wardlens.sources.tables import overwrite_table, read_stored_table
from wardlens.sources.workspace import checkpoint

_CATEGORICAL_COLUMNS = ("gender", "hospitaladmitsource")
ADMISSION_FEATURES = (INDICATOR_MASK_COL, "age_years", *_CATEGORICAL_COLUMNS)
# Target encoding smoothing: shrink each level's mean towards the global mean with this many pseudo-observations.
_PRIOR_STAYS = 5

_DECADES_OVER_60_SQL = "coalesce(if(age_years > 100, 100, age_years) / 10 - 6, 0)"
_FEATURE_EXPRESSIONS = {
    "intercept": "1",
    "age_years": "coalesce(age_years, 0)",
    "age_unknown": "age_years IS NULL",
    "decades_over_60": _DECADES_OVER_60_SQL,
    "decades_over_60_squared": f"pow({_DECADES_OVER_60_SQL}, 2)",
    **{name: INDICATORS.bit_sql(name) for name in INDICATORS.names},
    **{name: f"coalesce({name}_coefficient, 0)" for name in _CATEGORICAL_COLUMNS},
}
_AGE_FEATURES = ("age_unknown", "decades_over_60", "decades_over_60_squared")


def _feature_column(name: str) -> Column:
    return expr(_FEATURE_EXPRESSIONS[name]).cast("double")


def with_features(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Assemble the named features into the ``features`` vector column for Spark ML."""
    return df.withColumn(
        "features", array_to_vector(array(*map(_feature_column, feature_names)))
    )


def log_odds(probability: Column) -> Column:
    return log(probability / (1 - probability))


def logistic(value: Column) -> Column:
    return 1 / (1 + exp(-value))


def _fit_target_encoding(
    examples: DataFrame, link: Callable[[Column], Column]
) -> DataFrame:
    """Encode each category level as its smoothed mean label minus the global mean, on the ``link`` scale."""
    global_mean = examples.agg(expr("sum(weight * label) / sum(weight)")).scalar()
    smoothed_mean = (col("total") + _PRIOR_STAYS * global_mean) / (
        col("weight") + _PRIOR_STAYS
    )
    return (
        examples.unpivot(
            ["weight", "label"], list(_CATEGORICAL_COLUMNS), "name", "level"
        )
        .dropna()
        .groupBy("name", "level")
        .agg(expr("sum(weight * label) AS total"), F.sum("weight").alias("weight"))
        .select(
            "name",
            "level",
            (link(smoothed_mean) - link(global_mean)).alias("coefficient"),
        )
    )


def _with_level_coefficients(df: DataFrame, levels: DataFrame) -> DataFrame:
    for name in _CATEGORICAL_COLUMNS:
        level_coefficients = levels.filter(col("name") == name).selectExpr(
            f"level AS {name}", f"coefficient AS {name}_coefficient"
        )
        df = dimension_join(df, level_coefficients, name, "left")
    return df


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. ``levels`` holds the ``name``, ``level`` and ``coefficient`` of each category level."""

    coefficients: dict[str, float]
    levels: DataFrame | None = None

    @classmethod
    def fit(
        cls, estimator: Estimator, examples: DataFrame, feature_names: Sequence[str]
    ) -> LinearModel:
        """Fit a Spark ML linear or logistic regression to examples with ``label`` and ``weight`` columns."""
        model = estimator.setWeightCol("weight").fit(
            with_features(examples, feature_names)
        )
        return cls(
            {
                "intercept": model.intercept,
                **dict(zip(feature_names, model.coefficients.toArray().tolist())),
            }
        )

    @classmethod
    def fit_admission_facts(
        cls,
        estimator: Estimator,
        examples: DataFrame,
        link: Callable[[Column], Column] = positive,
    ) -> LinearModel:
        """Fit on the indicators, linear and quadratic age terms, and all levels of gender and admission source.

        Each categorical column is target-encoded as one feature using smoothed mean labels, so no level is
        dropped or collected to the driver. Null and unseen levels fall back to the global mean.
        """
        encodings = checkpoint(_fit_target_encoding(examples, link))
        feature_names = [*INDICATORS.names, *_AGE_FEATURES, *_CATEGORICAL_COLUMNS]
        coefficients = cls.fit(
            estimator, _with_level_coefficients(examples, encodings), feature_names
        ).coefficients
        category_coefficients = typed_literal(
            {name: coefficients.pop(name) for name in _CATEGORICAL_COLUMNS},
            "map<string, double>",
        )
        return cls(
            coefficients,
            encodings.withColumn(
                "coefficient", col("coefficient") * category_coefficients[col("name")]
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> LinearModel:
        df = read_stored_table(spark, model_dir)
        return cls(
            dict(df.filter("level IS NULL").drop("level").collect()),
            df.filter("level IS NOT NULL"),
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        coefficient_rows = [
            {"name": name, "coefficient": value}
            for name, value in self.coefficients.items()
        ]
        df = create_literal_df(
            spark, coefficient_rows, "name string, level string, coefficient double"
        )
        overwrite_table(
            df if self.levels is None else df.unionByName(self.levels), model_dir
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column with the dot product of the coefficients and each row's features."""
        non_indicator_terms = [
            _feature_column(name) * value
            for name, value in self.coefficients.items()
            if name not in INDICATORS.names
        ]
        linear_predictor = sum(
            non_indicator_terms, expr(INDICATORS.total_sql(self.coefficients))
        )
        if self.levels is None:
            return df.withColumn("prediction", linear_predictor)
        prediction = sum(
            map(_feature_column, _CATEGORICAL_COLUMNS), linear_predictor
        ).alias("prediction")
        return _with_level_coefficients(df, self.levels).select(*df.columns, prediction)

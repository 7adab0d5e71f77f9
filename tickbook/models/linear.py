"""Linear and logistic models: fitted by MLlib, saved as one JSON row, and scored as a plain SQL expression."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession

from tickbook.session import cached
from tickbook.sinks.tables import read_parameters, write_parameters


@dataclass(frozen=True)
class LinearModel:
    """A linear model with weights keyed by feature name. A ``logistic`` model predicts a probability."""

    weights: dict[str, float]
    intercept: float
    logistic: bool

    def prediction(self, features: dict[str, str] | None = None) -> str:
        """Build the prediction SQL from the given feature expressions, defaulting to columns of the same names."""
        terms = (
            f"{weight!r}D * ({features[name] if features else name})"
            for name, weight in self.weights.items()
        )
        score = " + ".join([f"{self.intercept!r}D", *terms])
        return f"(1 / (1 + exp(-({score}))))" if self.logistic else f"({score})"

    def save(self, spark: SparkSession, output_dir: str, name: str) -> None:
        """Save the model as ``name``, overwriting any previous version."""
        write_parameters(spark, output_dir, name, vars(self))

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str, name: str) -> "LinearModel":
        """Load the model saved as ``name``."""
        return cls(**read_parameters(spark, output_dir, name))


def fit(
    examples: DataFrame,
    features: Sequence[str],
    logistic: bool,
    penalty: float,
    prior: float = 0.5,
) -> LinearModel:
    """Fit a ridge regression of ``label`` on the feature columns, using ``weight`` as the sample weight.

    One synthetic example with all-zero features and the label ``prior`` is added, so the fit stays well defined
    when the training set is empty or all labels are identical.
    """
    columns = [*features, "label", "weight"]
    prior_df = examples.sparkSession.range(0, 1, 1, 1).selectExpr(
        *["0D"] * len(features), f"{prior}D", "1D"
    )
    train_df = examples.selectExpr(
        *(f"double({name}) AS {name}" for name in columns)
    ).union(prior_df)
    family = "binomial" if logistic else "gaussian"
    with cached(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            train_df
        )
    ) as vectors:
        model = GeneralizedLinearRegression(
            family=family, weightCol="weight", regParam=penalty
        ).fit(vectors)
    return LinearModel(
        dict(zip(features, model.coefficients.toArray().tolist())),
        model.intercept,
        logistic,
    )

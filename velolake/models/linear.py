"""Ridge regression on SQL features, applied as a plain column expression."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_max, col, expr, lit

from velolake.models.examples import build_weighted_examples

# Just enough regularization to keep nearly collinear features from getting large opposing weights.
_RIDGE_PENALTY = 1e-3
# Counts up to this multiple of the mean are typical, and their errors are weighted about equally.
_ORDINARY_MEANS = 5
# The scaled residual at which an example's influence peaks, and the number of reweighting passes.
_FREAK_ERROR, _PASSES = 2, 2


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per SQL feature expression. Null features are treated as 0."""

    weights: Mapping[str, float]
    intercept: float = 0.0

    def _features(self) -> list[str]:
        return [f"coalesce(double({feature}), 0)" for feature in self.weights]

    def _vector(self) -> Column:
        return array(*map(expr, self._features()))

    def _solved(self, examples: DataFrame, scale: Column) -> "LinearModel":
        """Fit with the Cauchy loss, which grows only logarithmically for large residuals."""
        regression = LinearRegression(
            solver="normal", regParam=_RIDGE_PENALTY, weightCol="pull"
        )
        examples, model = (
            examples.withColumn("features", array_to_vector(col("x"))),
            self,
        )
        for _ in range(_PASSES):
            terms = (
                col("x")[i] * float(coef)
                for i, coef in enumerate(model.weights.values())
            )
            residual = (col("label") - sum(terms) - model.intercept) / scale
            robust_weight = (
                col("weight") / scale**2 / (1 + (residual / _FREAK_ERROR) ** 2)
            )
            fit = regression.fit(examples.withColumn("pull", robust_weight))
            model = LinearModel(
                dict(zip(self.weights, fit.coefficients.toArray())), fit.intercept
            )
        return model

    def fitted(self, df: DataFrame, label: str, usual_error: float) -> "LinearModel":
        """Return a model with the same features fitted to `df`, or this model if `df` is empty.

        Rows with identical features are aggregated into one weighted example with their mean label.
        """
        mean_label = expr(f"avg({label}) AS label")
        examples = build_weighted_examples(
            df.withColumn("x", self._vector()), ["x"], mean_label
        )
        return self if examples is None else self._solved(examples, lit(usual_error))

    def fitted_to_counts(self, df: DataFrame, label: str) -> "LinearModel":
        """Like `fitted`, but for count labels and features that may contain outliers.

        Each residual is scaled by its row's largest feature, so outliers in the features have no
        extra leverage.
        """
        labelled_df = df.withColumns({"x": self._vector(), "label": expr(label)})
        examples = build_weighted_examples(labelled_df, ["x", "label"])
        if examples is None:
            return self
        mean_label = examples.selectExpr("sum(weight * label) / sum(weight)").first()[0]
        return self._solved(examples, 1 + _ORDINARY_MEANS * mean_label + array_max("x"))

    def prediction(self) -> Column:
        terms = zip(self.weights.values(), self._features())
        weighted_terms = [f"{float(weight)}D * {feature}" for weight, feature in terms]
        return expr(" + ".join([f"{float(self.intercept)}D", *weighted_terms]))

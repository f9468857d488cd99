"""Linear models as plain coefficients, stored as a table and evaluated as SQL."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from stridelake.functions.sql import literal


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight for each feature column. A model with no weights predicts a constant."""

    intercept: float
    weights: dict[str, float] = field(default_factory=dict)

    @classmethod
    def from_frame(cls, coefficients: DataFrame) -> "LinearModel":
        """Load a model from a DataFrame produced by `to_frame`."""
        weights = dict(coefficients.select("term", "weight").collect())
        return cls(weights.pop("intercept"), weights)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per `term` and its `weight`."""
        coefficients = {"intercept": self.intercept, **self.weights}
        values_sql = ", ".join(
            f"({literal(term)}, {literal(weight)})"
            for term, weight in coefficients.items()
        )
        return spark.sql(
            f"SELECT * FROM VALUES {values_sql} AS terms(term, weight)"
        ).coalesce(1)

    @property
    def sql(self) -> str:
        """The SQL expression that evaluates the model for a row."""
        products = (
            f"{literal(weight)} * {feature}" for feature, weight in self.weights.items()
        )
        return f"({' + '.join([literal(self.intercept), *products])})"

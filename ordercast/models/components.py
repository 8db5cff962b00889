"""Principal component analysis (PCA) of correlated features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import PCA
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from ordercast.models.fitting import build_assembler


@dataclass(frozen=True)
class PrincipalComponent:
    """A unit eigenvector of the inputs' sample covariance matrix, with its eigenvalue."""

    loadings: dict[str, float]
    eigenvalue: float
    variance_share: float
    value_of_mean: float

    def value(self) -> Column:
        """Return the projection of each mean-centred row onto this component."""
        terms = " + ".join(
            f"{loading!r}D * {name}" for name, loading in self.loadings.items()
        )
        return expr(terms) - self.value_of_mean


def principal_components(
    df: DataFrame, feature_cols: Sequence[str], k: int
) -> list[PrincipalComponent]:
    """Return the top ``k`` components of the unscaled features, by descending explained variance.

    Returns an empty list if the input is empty or has zero variance.
    """
    if df.isEmpty():
        return []
    vectors = build_assembler(feature_cols).transform(df).select("features")
    summary = Summarizer.metrics("mean", "variance").summary(col("features"))
    mean, variance = vectors.agg(summary).first()[0]
    total_variance = float(variance.toArray().sum())
    if total_variance == 0:
        return []
    model = PCA(k=k, inputCol="features").fit(vectors)
    return [
        PrincipalComponent(
            loadings=dict(zip(feature_cols, axis.tolist())),
            eigenvalue=share * total_variance,
            variance_share=share,
            value_of_mean=float(mean.dot(axis)),
        )
        for axis, share in zip(
            model.pc.toArray().T, model.explainedVariance.toArray().tolist()
        )
    ]

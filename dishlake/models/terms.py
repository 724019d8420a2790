"""Ridge regression on hashed terms, such as word tokens or categorical features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, size

from dishlake.sources.scratch import ScratchFolder

# Size of the hashed feature space. No term is dropped, but colliding terms share a coefficient.
NUM_HASH_FEATURES = 2**18


@dataclass(frozen=True)
class TermRegression:
    """Linear model over hashed terms. Predicts ``fallback`` if no model could be trained."""

    model: PipelineModel | None
    fallback: float

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        scratch: ScratchFolder,
        prior_rows: float,
        num_features: int = NUM_HASH_FEATURES,
    ) -> TermRegression:
        """Fit on rows of distinct ``terms`` with their mean ``label`` and sample ``weight``.

        Regularisation shrinks each coefficient towards 0, as if ``prior_rows`` additional rows
        had shown no effect.
        """
        weighted_label = col("weight") * col("label")
        examples, stats = scratch.keep_measured(
            examples,
            "examples",
            rows=F.sum("weight"),
            total=F.sum(weighted_label),
            spread=F.max("label") - F.min("label"),
            terms=F.sum(size("terms")),
        )
        fallback = stats["total"] / stats["rows"] if stats["rows"] else 0.0
        if not stats["terms"] or not stats["spread"]:
            return cls(None, fallback)
        vectorizer = HashingTF(
            numFeatures=num_features, inputCol="terms", outputCol="features"
        )
        regression = LinearRegression(
            solver="l-bfgs",
            tol=1e-5,
            weightCol="weight",
            regParam=prior_rows / stats["rows"],
            standardization=False,
        )
        regression_model = regression.fit(vectorizer.transform(examples))
        return cls(PipelineModel([vectorizer, regression_model]), fallback)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` from each row's ``terms``. Unseen features have coefficient 0."""
        if self.model is None:
            return df.withColumn("prediction", lit(self.fallback))
        return self.model.transform(df).drop("features")


def clip(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(float(lower))), lit(float(upper)))

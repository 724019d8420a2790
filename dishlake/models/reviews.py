"""Predict ratings from review comments, to detect reviews whose text and rating disagree."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    lit,
    lower,
    regexp_extract_all,
)

from dishlake.models.terms import TermRegression, clip
from dishlake.sources.scratch import ScratchFolder

# Each Han ideograph or symbol (such as an emoji) is a separate token.
_TOKEN_PATTERN = r"\p{IsHan}|\p{So}|[\p{L}\p{M}\p{N}'&&[^\p{IsHan}]]+"


@dataclass(frozen=True)
class ReviewModel:
    """A fitted bag-of-words model that predicts 0 to 5 stars from the full ``review_comment``."""

    regression: TermRegression

    @classmethod
    def fit(cls, ratings: DataFrame, scratch: ScratchFolder) -> ReviewModel:
        """Fit on one weighted example per distinct comment, so duplicates are tokenized once."""
        comments = ratings.groupBy("review_comment").agg(
            avg("rating_value").cast("double").alias("label"),
            count("*").alias("weight"),
        )
        examples = _tokenize_reviews(comments).drop("review_comment")
        return cls(TermRegression.fit(examples, scratch, prior_rows=3))

    def predict(self, ratings: DataFrame) -> DataFrame:
        """Add a ``predicted_rating`` column."""
        predicted_rating = clip(col("prediction"), 0, 5).alias("predicted_rating")
        return self.regression.predict(_tokenize_reviews(ratings)).select(
            *ratings.columns, predicted_rating
        )


def _tokenize_reviews(ratings: DataFrame) -> DataFrame:
    text = lower(coalesce("review_comment", lit("")))
    return ratings.withColumn(
        "terms", array_distinct(regexp_extract_all(text, lit(_TOKEN_PATTERN), 0))
    )

"""Scoring and labelling texts with a linear model.

A score is the raw margin: the sum of weight times IDF over a text's term occurrences. Models are saved without IDF,
so the caller chooses its source: the text's own batch, the whole table, or a pre-fitted ``FrozenIdf``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from moodwire import runtime
from moodwire.functions.sentiment import (
    DEFAULT_BAND,
    NeutralBand,
    is_polar,
    score_magnitude,
)
from moodwire.operators import idf
from moodwire.operators.bucket_sums import collect_bucket_vector, sum_over_buckets
from moodwire.operators.features import Featurizer
from moodwire.operators.idf import BatchSizes, FrozenIdf
from moodwire.operators.occurrences import (
    Occurrences,
    materialize_hashed_rows,
    is_fixed_width,
)
from moodwire.operators.ordering import top_k_per_group
from moodwire.operators.row_scores import score_whole_rows

WEIGHTS_SCHEMA = "bucket int, weight double"


@dataclass(frozen=True)
class LinearModel:
    """Weights over hashed features, without an intercept.

    ``weights`` has at most one row per ``bucket``, which makes it safe to broadcast. Missing buckets have zero weight.
    """

    name: str
    weights: DataFrame
    featurizer: Featurizer

    @cached_property
    def shared_weights(self) -> Broadcast:
        """The dense weight vector, broadcast to the executors once and reused across batches."""
        return self.weights.sparkSession.sparkContext.broadcast(
            collect_bucket_vector(self.weights, "weight")
        )


def margin(weight_col: str, idf_col: str = "idf") -> Column:
    """Return the aggregate that sums a text's occurrences into its score. A text without known terms scores zero."""
    return coalesce(F.sum(col(weight_col) * col(idf_col)), lit(0.0))


def compute_margins(
    occurrences: Occurrences, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Return one row per text with one score column per entry in ``models``."""
    for column, model in models.items():
        occurrences = occurrences.look_up(
            model.weights.withColumnRenamed("weight", column)
        )
    return occurrences.per_text(*[margin(column).alias(column) for column in models])


def _get_shared_featurizer(models: Mapping[str, LinearModel]) -> Featurizer:
    featurizers = {model.featurizer for model in models.values()}
    if len(featurizers) != 1:
        raise ValueError("models that are scored together must share their features")
    return featurizers.pop()


def score_batches(
    posts: DataFrame,
    models: Mapping[str, LinearModel],
    keep: Sequence[str] = (),
    sizes: BatchSizes | None = None,
) -> DataFrame:
    """Return ``batch_no``, the ``keep`` columns and the scores of each post, with IDF refitted on every batch.

    If all ``keep`` columns are fixed-width, scoring uses the long format, which needs no Python workers. Otherwise
    posts are scored without being exploded.
    """
    featurizer = _get_shared_featurizer(models)
    if all(is_fixed_width(field) for field in posts.schema if field.name in keep):
        return idf.map_batches(
            posts,
            featurizer,
            keep,
            lambda occurrences: compute_margins(occurrences, models),
            sizes,
        )
    weights = {column: model.shared_weights for column, model in models.items()}
    return score_whole_rows(posts, featurizer, weights, keep, sizes)


def score_examples(
    examples: DataFrame, models: Mapping[str, LinearModel], keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``subset``, ``label``, the ``keep`` columns and the scores of each example, with IDF fitted per subset."""
    hashed = materialize_hashed_rows(
        examples, _get_shared_featurizer(models), ["subset", "label", *keep]
    )
    return compute_margins(idf.attach_subset_idf(hashed), models)


def attach_scores(df: DataFrame, scores: DataFrame, join_key: str) -> DataFrame:
    """Join scores back to the wide rows they were computed from, one-to-one on a unique key."""
    return df.join(scores.drop(*(set(df.columns) - {join_key})), join_key)


@dataclass(frozen=True)
class Classifier:
    """A model and a neutral band. Its methods read ``content`` and return ``keep``, ``score`` and ``sentiment``."""

    model: LinearModel
    band: NeutralBand = DEFAULT_BAND

    def __post_init__(self):
        if self.model is None or self.band is None:
            raise ValueError("a model and a neutral band are required")

    def _labelled(self, scored: DataFrame) -> DataFrame:
        return scored.withColumn("sentiment", self.band.label(col("score")))

    def classify(self, occurrences: Occurrences) -> DataFrame:
        """Classify texts whose IDF is already attached."""
        return self._labelled(compute_margins(occurrences, {"score": self.model}))

    def classify_batches(
        self,
        posts: DataFrame,
        keep: Sequence[str] = (),
        sizes: BatchSizes | None = None,
    ) -> DataFrame:
        """Classify with IDF per ``batch_no``, as the streaming job does. A post in a single-row batch scores zero."""
        return self._labelled(score_batches(posts, {"score": self.model}, keep, sizes))

    def classify_table(self, texts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Classify with IDF fitted on all the given rows."""
        hashed = materialize_hashed_rows(texts, self.model.featurizer, keep)
        return self.classify_hashed(hashed, FrozenIdf.fit(hashed))

    def classify_frozen(
        self, texts: DataFrame, frozen_idf: FrozenIdf, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Classify with pre-fitted IDF, so that each text is scored independently."""
        return self.classify_hashed(
            self.model.featurizer.hashed(runtime.spread(texts), keep), frozen_idf
        )

    def classify_hashed(self, hashed: DataFrame, frozen_idf: FrozenIdf) -> DataFrame:
        """Classify rows that already have ``buckets`` using pre-fitted IDF, without shuffling them."""
        score = sum_over_buckets(
            hashed.sparkSession,
            collect_bucket_vector(self.model.weights, "weight") * frozen_idf.vector(),
        )
        return self._labelled(
            hashed.withColumn("score", score).drop("buckets", "row_no")
        )

    def explain_batches(
        self, posts: DataFrame, key: str, n_terms: int = 3
    ) -> DataFrame:
        """Return the terms that contributed most to each polar post's score in ``classify_batches``."""

        def get_top_terms(occurrences: Occurrences) -> DataFrame:
            post_key = occurrences.key
            term_score = col("weight") * col("idf")
            weighted = occurrences.look_up(self.model.weights).rows.filter(
                term_score != 0
            )
            scored = weighted.withColumn(
                "score", F.sum(term_score).over(Window.partitionBy(*post_key))
            )
            term_groups = (
                self._labelled(scored)
                .filter(is_polar())
                .groupBy(*post_key, "sentiment", "term")
            )
            contributions = term_groups.agg(
                (count("*") * F.max(term_score)).alias("contribution")
            )
            ranked = top_k_per_group(
                contributions,
                post_key,
                [score_magnitude("contribution").desc(), "term"],
                n_terms,
            )
            return ranked.select(
                key, "batch_no", "sentiment", "place", "term", "contribution"
            )

        return idf.map_batches(
            posts, self.model.featurizer, [key, "terms"], get_top_terms
        )

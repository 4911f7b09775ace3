"""Score documents for toxicity based on the clauses matched by a weighted grammar (see ``abuse_grammar``)."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    length,
    lit,
    log1p,
    struct,
    xxhash64,
)

from moodwire import runtime
from moodwire.llm import blocks
from moodwire.llm.abuse_grammar import MATCH_RESULT_SCHEMA, Lexicon
from moodwire.llm.insult_learning import learn_lexicon

THRESHOLD = 0.7
MAX_TRAINING_DOCS = 30_000

# Without labels, one targeted insult makes a short text toxic, but one untargeted insult does not.
_DEFAULT_COEFFICIENTS = (-3.0, 2.5, 0.7)
_DENSITY_CHARS, _SHORT_TEXT_CHARS = 1000, 500
_RIDGE_PENALTY = 0.3
_FITTING_STEPS = 300
_EXAMPLES_PER_TASK = 2_500


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and a logistic regression on the raw and length-normalized weight of a text's matched clauses."""

    lexicon: Lexicon = field(default_factory=Lexicon)
    coefficients: tuple[float, ...] = _DEFAULT_COEFFICIENTS

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS
    ) -> ToxicityModel:
        """Fit the model on at most ``max_docs`` labelled documents, sampled by a hash of their ids.

        ``labels`` has ``doc_id`` and ``toxic`` columns. Labels other than 0 and 1 are ignored, and conflicts resolve
        to 1. Texts are deduplicated per label. Returns the default model if there are no valid labels.
        """
        valid_labels = labels.filter(
            col("doc_id").isNotNull() & col("toxic").isin(0, 1)
        )
        deduped_labels = valid_labels.groupBy("doc_id").agg(
            (F.max("toxic") == 1).alias("toxic")
        )
        sampled_labels = runtime.broadcast_if_small(
            deduped_labels.orderBy(xxhash64("doc_id")).limit(max_docs), max_docs
        )
        labelled = (
            docs.select("doc_id", "text")
            .join(sampled_labels, "doc_id")
            .groupBy("doc_id", "toxic")
        )
        examples = labelled.agg(
            blocks.sanitize_text(F.max("text")).alias("text")
        ).select("text", "toxic")
        n_tasks = runtime.compute_task_count(
            docs.sparkSession, max_docs, _EXAMPLES_PER_TASK
        )
        examples = runtime.materialize(examples.distinct().coalesce(n_tasks))
        lexicon = learn_lexicon(examples)
        match_result = blocks.map_texts("text", lexicon.read, MATCH_RESULT_SCHEMA)
        training_data = examples.select(
            col("toxic").cast("double"), *_features(match_result, "text")
        ).toArrow()
        is_toxic, *features = (column.to_numpy() for column in training_data.columns)
        return cls(lexicon, _fit_logistic(np.column_stack(features), is_toxic))

    def assess(self, text: Column | str) -> Column:
        """Return a struct of ``score`` (0 to 1), ``n_clauses`` matched and ``worst_clause``, based only on the text."""
        match_result = blocks.map_texts(text, self.lexicon.read, MATCH_RESULT_SCHEMA)
        logit = sum(
            feature * weight
            for feature, weight in zip(_features(match_result, text), self.coefficients)
        )
        details = (
            match_result[name].alias(name) for name in ("n_clauses", "worst_clause")
        )
        return struct((1 / (1 + exp(-logit))).alias("score"), *details)


def _features(match_result: Column, text: Column | str) -> list[Column]:
    n_chars = coalesce(length(text), lit(0)).cast("double") + _SHORT_TEXT_CHARS
    return [
        lit(1.0),
        log1p(match_result["evidence"]),
        log1p(match_result["evidence"] * _DENSITY_CHARS / n_chars),
    ]


def _fit_logistic(features: np.ndarray, is_toxic: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression, L2-regularized towards the defaults. Each step maximizes a quadratic lower bound."""
    prior = coefficients = np.array(_DEFAULT_COEFFICIENTS)
    penalty = _RIDGE_PENALTY * np.eye(len(prior))
    rhs = features.T @ (is_toxic - 0.5) + _RIDGE_PENALTY * prior
    for _ in range(_FITTING_STEPS):
        margins = np.maximum(np.abs(features @ coefficients), 1e-9)
        curvature = np.tanh(margins / 2) / (2 * margins)
        coefficients = np.linalg.solve(
            (features.T * curvature) @ features + penalty, rhs
        )
    return tuple(coefficients.round(6).tolist())


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each ``text``, returning ``doc_id``, the ``assess`` fields and ``predicted`` (1 if score >= threshold).

    Null or empty text scores the same as text with no matched clauses. Duplicate rows and rows with a null id are
    scored normally. If several clauses tie for worst, the first is reported.
    """
    texts = runtime.spread(docs.select("doc_id", "text"))
    scored = texts.select("doc_id", model.assess("text").alias("assessed")).select(
        "doc_id", "assessed.*"
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose ``text`` scores below the threshold."""
    return docs.filter(model.assess("text")["score"] < threshold)

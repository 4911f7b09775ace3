"""Batch inference with saved models, and model diagnostics on live traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from moodwire.functions.sentiment import DEFAULT_BAND, is_polar
from moodwire.operators import diagnostics, scoring
from moodwire.operators.idf import FrozenIdf
from moodwire.operators.scoring import Classifier
from moodwire.operators.selection import TRAIN
from moodwire.plans.inputs import CANDIDATE, LIVE, Inputs
from moodwire.sources import models
from moodwire.sources.tables import read_table


def model_load_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each saved model for use by the live job and report the reason for any failure."""
    inputs = Inputs(spark, data_dir)
    return models.audit_models(
        inputs.table("saved_models"), inputs.table("model_weights")
    )


def model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the live model to a directory, reload it and score the examples with the reloaded model."""
    inputs = Inputs(spark, data_dir)
    reloaded = models.load_model(
        spark, models.save_model(inputs.validated_model(), inputs.scratch("models"))
    )
    return scoring.score_examples(
        inputs.examples(), {"score": reloaded}, ["row_id"]
    ).select("row_id", "score")


def svm_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live model's raw margin for each example."""
    return (
        Inputs(spark, data_dir)
        .scored_examples("row_id")
        .select("row_id", "subset", "label", "score")
    )


def attach_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the examples, including text, topic and author, to their scores."""
    inputs = Inputs(spark, data_dir)
    scored = scoring.attach_scores(
        inputs.examples(), inputs.scored_examples("row_id"), "row_id"
    )
    return scored.select("row_id", "label", "topic", "author", "content", "score")


def sentiment_from_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each stored score using the current neutral band, treating null scores as zero."""
    label = DEFAULT_BAND.label(coalesce("score", lit(0.0)))
    return read_table(spark, data_dir, "stored_posts").select(
        "post_key", label.alias("sentiment")
    )


def classify_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the full archive in one run, producing the same scores and labels as the live job."""
    return (
        Inputs(spark, data_dir)
        .classified_posts("post_id")
        .select("post_id", "batch_no", "score", "sentiment")
    )


def filter_non_neutral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-neutral posts, which are eligible for storage."""
    return classify_posts(spark, data_dir).filter(is_polar())


def classify_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label long documents in any language, fitting IDF on the entire table."""
    inputs = Inputs(spark, data_dir)
    documents = inputs.table("documents").withColumnRenamed("text", "content")
    return Classifier(inputs.validated_model(), DEFAULT_BAND).classify_table(
        documents, ["doc_id"]
    )


def classify_frozen_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the training IDF with the model and use it to classify posts, so scores depend only on each post's text."""
    inputs = Inputs(spark, data_dir)
    model = inputs.model()
    path = models.save_model(model, inputs.scratch("models"))
    models.save_idf(inputs.training_idf(), path)
    return Classifier(model).classify_frozen(
        inputs.original_posts(), models.load_idf(spark, path), ["post_id"]
    )


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three terms by absolute score contribution for each non-neutral post."""
    inputs = Inputs(spark, data_dir)
    return Classifier(inputs.model()).explain_batches(
        inputs.original_posts(), "post_id"
    )


def idf_scope_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label disagreement between per-batch IDF and frozen IDF, grouped by batch size."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.compute_idf_disagreement(
        inputs.original_posts(), Classifier(inputs.model()), inputs.training_idf()
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how labels on live traffic would change if the candidate replaced the live model."""
    inputs = Inputs(spark, data_dir)
    live = inputs.model(LIVE)
    candidate = inputs.model(CANDIDATE)
    transitions = diagnostics.summarize_label_transitions(
        diagnostics.relabel_batches(
            inputs.original_posts(), live, candidate, DEFAULT_BAND
        )
    )
    return transitions.withColumnsRenamed(
        {"old_sentiment": "live_sentiment", "new_sentiment": "candidate_sentiment"}
    )


def model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly out-of-vocabulary rate: the share of terms in live traffic with no model weight."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.model_coverage(inputs.original_posts(), inputs.model())


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily score drift from the training distribution to indicate when retraining is needed."""
    inputs = Inputs(spark, data_dir)
    classifier = Classifier(inputs.model())
    train_examples = inputs.hashed_examples(TRAIN)
    frozen_idf = FrozenIdf.fit(train_examples)
    live_scores = classifier.classify_frozen(
        inputs.original_posts(), frozen_idf, ["batch_no"]
    )
    return diagnostics.score_drift(
        live_scores, baseline=classifier.classify_hashed(train_examples, frozen_idf)
    )

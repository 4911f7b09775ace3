"""Hyperparameter tuning for the SVM: iteration count, regularization penalty and featurizer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, pmod, try_divide

from moodwire import runtime
from moodwire.operators import svm
from moodwire.operators.example_blocks import ExampleBlocks
from moodwire.operators.features import Featurizer
from moodwire.operators.selection import TEST, TRAIN
from moodwire.operators.svm import SvmSettings


def compute_training_curve(
    hashed: DataFrame, settings: SvmSettings = SvmSettings()
) -> DataFrame:
    """Compute training loss and correct train and test predictions after each step, without early stopping.

    The pass that evaluates a step's weights also computes the next gradient, so this costs no more than training.
    """
    points = []
    with ExampleBlocks(hashed, group="subset") as blocks:
        train = blocks.scope(TRAIN)
        test = blocks.scope(TEST)
        weights = blocks.start_weights
        (train_stats,) = blocks.measure([train.probe(weights)])
        for step in range(1, settings.iterations + 1) if train.n_examples else ():
            weights = svm.apply_gradient_step(
                weights, train_stats, step, settings.penalty
            )
            train_stats, test_stats = blocks.measure(
                [train.probe(weights), test.probe(weights)]
            )
            loss, norm = train_stats.hinge_loss / train.n_examples, svm.length(weights)
            objective = loss + settings.penalty / 2 * norm**2
            points.append(
                (
                    step,
                    loss,
                    norm,
                    objective,
                    train_stats.n_correct,
                    test_stats.n_correct,
                )
            )
    schema = (
        "step int, hinge_loss double, weight_norm double, objective double, n_train_correct bigint, "
        "n_test_correct bigint"
    )
    return runtime.create_small_dataframe(hashed.sparkSession, points, schema)


def cross_validate(
    hashed: DataFrame,
    key_col: str,
    penalties: Sequence[float],
    n_folds: int = 3,
    settings: SvmSettings = SvmSettings(),
) -> DataFrame:
    """Run k-fold cross-validation and count correct predictions per penalty and validation fold.

    ``is_best`` flags the penalty with the most correct predictions; ties go to the larger penalty.

    Folds are assigned by ``key_col`` modulo ``n_folds``. The training folds share an IDF, while the validation fold
    fits its own, as a live batch would. All models are trained in shared passes over the data.
    """
    folds = range(n_folds)
    trials = [(penalty, fold) for penalty in penalties for fold in folds]
    with ExampleBlocks(
        hashed.withColumn("fold", pmod(key_col, lit(n_folds))), group="fold"
    ) as blocks:
        validation_scopes = [blocks.scope(fold) for fold in folds]
        train_scopes = [
            blocks.scope(*(other for other in folds if other != fold)) for fold in folds
        ]
        fitted = svm.fit_runs(
            blocks,
            [(train_scopes[fold], replace(settings, penalty=p)) for p, fold in trials],
        )
        eval_requests = [
            validation_scopes[fold].probe(weights)
            for (_, fold), weights in zip(trials, fitted)
        ]
        results = dict(zip(trials, blocks.measure(eval_requests)))
    best = max(
        penalties,
        key=lambda penalty: (
            sum(results[penalty, fold].n_correct for fold in folds),
            penalty,
        ),
    )
    rows = [
        (str(p), fold, stats.n_examples, stats.n_correct, p == best)
        for (p, fold), stats in results.items()
    ]
    schema = (
        "penalty string, fold int, n_examples bigint, n_correct bigint, is_best boolean"
    )
    return runtime.create_small_dataframe(hashed.sparkSession, rows, schema)


def compare_featurizers(
    examples: DataFrame,
    variants: Mapping[str, Featurizer],
    settings: SvmSettings = SvmSettings(),
) -> DataFrame:
    """Train one model per featurizer in shared passes over the training subset, and report test accuracy."""
    spark, examples = examples.sparkSession, runtime.spread(examples)
    variant_dfs = [
        featurizer.hashed(
            examples.withColumn("part", concat(lit(f"{name}/"), "subset")),
            ["part", "label"],
        )
        for name, featurizer in variants.items()
    ]
    with ExampleBlocks(
        runtime.materialize(reduce(DataFrame.union, variant_dfs)), group="part"
    ) as blocks:
        fitted = svm.fit_runs(
            blocks, [(blocks.scope(f"{name}/{TRAIN}"), settings) for name in variants]
        )
        eval_requests = [
            blocks.scope(f"{name}/{TEST}").probe(weights)
            for name, weights in zip(variants, fitted)
        ]
        rows = [
            (
                name,
                blocks.n_buckets(f"{name}/{TRAIN}"),
                stats.n_examples,
                stats.n_correct,
            )
            for name, stats in zip(variants, blocks.measure(eval_requests))
        ]
    results = runtime.create_small_dataframe(
        spark, rows, "variant string, n_buckets bigint, n_test bigint, n_correct bigint"
    )
    return results.withColumn(
        "accuracy_pct", try_divide(100.0 * col("n_correct"), "n_test")
    )

from __future__ import annotations

import math
from dataclasses import replace

import pytest
from pyspark.mllib.classification import SVMModel
from pyspark.mllib.linalg import Vectors

from moodwire.jobs import trainer
from moodwire.operators.features import NUM_BUCKETS, Featurizer
from moodwire.operators.negation_model import NegationFeaturizer, NegationModel
from moodwire.sources import models
from moodwire.sources.tables import SCHEMAS
from tests import examples
from tests.comparison import assert_same_rows

VALID_METADATA = ("m", "linear_svm", "1.0", NUM_BUCKETS, 2)


@pytest.mark.parametrize(
    ("metadata", "weights", "status"),
    [
        ([], [], "no_metadata"),
        ([], [(1, 1.0)], "no_metadata"),
        ([("m", "linear_svm", "2.0", NUM_BUCKETS, 2)], [(1, 1.0)], "unknown_format"),
        ([("m", "linear_svm", "1.0", NUM_BUCKETS, 3)], [(1, 1.0)], "wrong_shape"),
        ([VALID_METADATA], [], "no_weights"),
        ([VALID_METADATA], [(1, math.nan)], "bad_weights"),
        ([VALID_METADATA], [(NUM_BUCKETS, 1.0)], "bad_weights"),
    ],
)
def test_invalid_model_is_rejected_with_reason(frame, metadata, weights, status):
    weights = frame([("m", *row) for row in weights], SCHEMAS["model_weights"])
    catalog = models.ModelCatalog(
        frame(metadata, SCHEMAS["saved_models"]), weights, Featurizer(())
    )
    with pytest.raises(models.UnusableModelError, match=status):
        catalog.load("m")


def test_model_round_trip_preserves_weights_and_stop_words(spark, classifier, tmp_path):
    model = classifier.model
    loaded = models.load_model(spark, models.save_model(model, str(tmp_path)))
    assert (loaded.name, loaded.featurizer) == (model.name, model.featurizer)
    assert sorted(loaded.weights.collect()) == sorted(model.weights.collect())


def test_mllib_import_requires_zero_intercept(spark, classifier, tmp_path):
    def save_and_import(intercept):
        path = str(tmp_path / str(intercept))
        SVMModel(
            Vectors.sparse(NUM_BUCKETS, examples.WEIGHTS).toArray(), intercept
        ).save(spark.sparkContext, path)
        return models.import_mllib_model(
            spark, path, "imported", classifier.model.featurizer
        )

    assert dict(save_and_import(0.0).weights.collect()) == examples.WEIGHTS
    with pytest.raises(models.UnusableModelError, match="unknown_format"):
        save_and_import(0.5)


def test_partially_saved_model_is_rejected(spark, classifier, tmp_path):
    classifier.model.weights.write.parquet(str(tmp_path / "weights"))
    with pytest.raises(models.UnusableModelError, match="no_metadata"):
        models.load_model(spark, str(tmp_path))


@pytest.mark.parametrize(
    "featurizer",
    [Featurizer((), add_pairs=True), Featurizer((), 4096), NegationFeaturizer()],
)
def test_save_model_rejects_nonstandard_featurizer(classifier, tmp_path, featurizer):
    with pytest.raises(ValueError):
        models.save_model(
            replace(classifier.model, featurizer=featurizer), str(tmp_path)
        )


def test_warm_start_preserves_base_model_and_never_overwrites(
    spark, frame, classifier, tmp_path
):
    base_model = models.load_model(
        spark, models.save_model(classifier.model, str(tmp_path))
    )
    labelled_df = frame([(1, "nice pier"), (0, "grim")], "label int, content string")
    new_model = trainer.continue_training(
        base_model, labelled_df, trainer.TrainerSettings(2, str(tmp_path), "next")
    )
    assert new_model.weights.count() == base_model.weights.count() + 1
    with pytest.raises(FileExistsError):
        trainer.continue_training(
            base_model,
            labelled_df,
            trainer.TrainerSettings(2, str(tmp_path), base_model.name),
        )
    assert_same_rows(base_model.weights, classifier.model.weights)


def test_training_without_terms_warns_and_returns_report(frame, tmp_path, caplog):
    labelled_df = frame(
        [("train", 1, None), ("test", 0, "grim")],
        "subset string, label int, content string",
    )
    report_df = trainer.train_and_evaluate(
        labelled_df, Featurizer(()), trainer.TrainerSettings(5, str(tmp_path), "m")
    )
    assert "scores everything zero" in caplog.text
    assert_same_rows(
        report_df.select("subset", "accuracy_pct"), [("train", 0.0), ("test", 100.0)]
    )


@pytest.mark.parametrize(
    "settings", [(None, "out", "m"), (100, "", "m"), (100, "out", None)]
)
def test_missing_trainer_setting_raises(settings):
    with pytest.raises(ValueError, match="missing"):
        trainer.TrainerSettings(*settings)


def test_negation_scope_spans_three_tokens_and_ends_at_punctuation(frame):
    df = frame(
        [("It isn’t so very nice here :(",), ("No, nice 😀 @ann",)], "content string"
    )
    actual = [row.terms for row in NegationFeaturizer().with_terms(df).collect()]
    assert actual == [
        ["it", "here", ":(", "not so", "not very", "not nice"],
        ["no", "nice", "😀"],
    ]


def test_negation_model_round_trip_preserves_predictions(spark, frame, tmp_path):
    labelled_rows = [(1, "nice"), (0, "not nice"), (0, "grim"), (1, "never grim")]
    model = NegationModel.fit(frame(labelled_rows * 5, "label int, content string"))
    models.save_negation_model(model, str(tmp_path))

    df = frame([*labelled_rows, (0, None)], "label int, content string")
    predictions = model.predict(df, ["label", "content"]).collect()
    assert all(row.predicted == row.label for row in predictions if row.content)
    assert_same_rows(
        models.load_negation_model(spark, str(tmp_path)).predict(
            df, ["label", "content"]
        ),
        predictions,
    )

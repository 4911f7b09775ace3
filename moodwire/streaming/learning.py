"""Online learning jobs that update document frequencies from the feed and model weights from labelled posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from moodwire import runtime
from moodwire.functions import clock
from moodwire.operators import counts, idf, svm
from moodwire.operators.example_blocks import MAX_GROUPS, ExampleBlocks
from moodwire.operators.features import Featurizer
from moodwire.operators.occurrences import materialize_hashed_rows
from moodwire.operators.scoring import WEIGHTS_SCHEMA, LinearModel
from moodwire.operators.selection import build_labelled_examples
from moodwire.sources.store import ChangeSet
from moodwire.streaming.job import PostJob, SlotJob, CompletedSlots
from moodwire.streaming.logs import SCORES_SCHEMA


class RunningIdfScorer(PostJob):
    """Scores each batch with the cumulative IDF up to and including it, which stabilizes scores for small batches.

    State is stored in the ``frequencies`` table, with at most one row per bucket. Scores are appended to ``scores``.
    """

    tables = {
        **PostJob.tables,
        "frequencies": "bucket int, df bigint",
        "scores": SCORES_SCHEMA,
    }

    def apply_slots(self, slots: CompletedSlots, change_set: ChangeSet) -> None:
        hashed_df = materialize_hashed_rows(
            slots.rows, self.classifier.model.featurizer, ["post_id", "batch_no"]
        )
        stored_freqs = self.store.read("frequencies")
        new_freqs = runtime.materialize(
            idf.compute_document_frequencies(hashed_df, "batch_no")
        )

        # Stored frequencies have a null batch_no, so they sort first.
        window = Window.partitionBy("bucket").orderBy("batch_no")
        running_freqs = stored_freqs.unionByName(
            new_freqs, allowMissingColumns=True
        ).withColumn("df", F.sum("df").over(window))
        running_idf = idf.idf_from_frequencies(
            running_freqs.filter(col("batch_no").isNotNull()), "batch_no"
        )
        batch_counts = new_freqs.filter(
            col("bucket") == idf.EVERY_ROW
        ).withColumnRenamed("df", "count")

        change_set.append(
            "scores",
            self.classifier.classify(
                idf.attach_batch_idf(hashed_df, running_idf, batch_counts)
            ),
        )
        change_set.replace(
            "frequencies", counts.add_counts(stored_freqs, new_freqs, key=["bucket"])
        )


class OnlineSvm(SlotJob):
    """Runs one training step per UTC day of labelled posts, after evaluating the current weights on that day.

    ``weights``, the step number and the ``days`` log are committed atomically, so a restart never repeats a step.
    """

    slot_column = "epoch_day"
    slot_seconds = clock.DAY_SECONDS
    far_ahead_slots = 1
    tables = {
        "pending": "epoch_day bigint, label int, content string",
        "weights": WEIGHTS_SCHEMA,
        "days": "epoch_day bigint, step int, n_examples bigint, n_correct bigint, weight_norm double",
    }

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        featurizer: Featurizer,
        penalty: float = svm.DEFAULT_PENALTY,
    ):
        super().__init__(spark, root)
        self.featurizer = featurizer
        self.penalty = penalty

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return build_labelled_examples(stream_df).withColumn(
            "epoch_day", clock.period_number("posted_at", self.slot_seconds)
        )

    def apply_slots(self, slots: CompletedSlots, change_set: ChangeSet) -> None:
        hashed_df = materialize_hashed_rows(
            slots.rows, self.featurizer, ["epoch_day", "label"]
        )
        weights_df = self.store.read("weights")
        step = self.store.notes.get("step", 0)
        history = []
        days = sorted(
            row.epoch_day for row in hashed_df.select("epoch_day").distinct().collect()
        )
        for offset in range(0, len(days), MAX_GROUPS):
            chunk_df = hashed_df.filter(
                col("epoch_day").isin(days[offset : offset + MAX_GROUPS])
            )
            with ExampleBlocks(chunk_df, group="epoch_day", start=weights_df) as blocks:
                weight_vector = blocks.start_weights
                for day in blocks.groups:
                    step += 1
                    (stats,) = blocks.measure([blocks.scope(day).probe(weight_vector)])
                    weight_vector = svm.apply_gradient_step(
                        weight_vector, stats, step, self.penalty
                    )
                    history.append(
                        (
                            day,
                            step,
                            stats.n_examples,
                            stats.n_correct,
                            svm.length(weight_vector),
                        )
                    )
                weights_df = blocks.weights_frame(weight_vector)
        change_set.replace("weights", weights_df)
        change_set.append(
            "days",
            runtime.create_small_dataframe(self.spark, history, self.tables["days"]),
        )
        change_set.notes["step"] = step

    def model(self, name: str) -> LinearModel:
        """Return a model with the weights learned so far."""
        return LinearModel(name, self.store.read("weights"), self.featurizer)

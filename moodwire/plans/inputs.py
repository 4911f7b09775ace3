"""Access to a data directory's source tables and the derived datasets shared by most plans."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from moodwire import runtime
from moodwire.operators import counts
from moodwire.operators.features import Featurizer
from moodwire.operators.idf import FrozenIdf
from moodwire.operators.occurrences import materialize_hashed_rows
from moodwire.operators.scoring import Classifier, LinearModel, score_examples
from moodwire.operators.selection import (
    TRAIN,
    in_subset,
    build_labelled_examples,
    original_posts,
)
from moodwire.sources import models, streams, tables
from moodwire.sources.results import ResultStore

LIVE = "live"
CANDIDATE = "candidate"


class Inputs:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, name)

    def scratch(self, label: str) -> str:
        return runtime.create_scratch_dir(self.spark, label)

    def new_store(self) -> ResultStore:
        return ResultStore(self.spark, self.scratch("store"))

    @cached_property
    def featurizer(self) -> Featurizer:
        return Featurizer(tables.stop_word_list(self.table("stop_words")))

    def model(self, name: str = LIVE) -> LinearModel:
        """Load a trusted model for analysis, skipping validation."""
        return models.select_model(self.table("model_weights"), name, self.featurizer)

    def validated_model(self, name: str = LIVE) -> LinearModel:
        """Load a model for production use, validating it against its metadata."""
        return models.ModelCatalog(
            self.table("saved_models"), self.table("model_weights"), self.featurizer
        ).load(name)

    def original_posts(self) -> DataFrame:
        return original_posts(self.table("posts"))

    def classified_posts(self, *keep_cols: str) -> DataFrame:
        """Classify the original posts the same way as the live job."""
        return Classifier(self.model()).classify_batches(
            self.original_posts(), keep_cols
        )

    def replayed_posts(
        self, *extra_cols: str, cuts: Sequence[int] | None = None
    ) -> Iterator[streams.Delivery]:
        """Replay posts as a stream in arrival order, with the columns every job requires plus ``extra_cols``."""
        posts = self.table("posts").select(
            "post_id", "received_at", "lang", "is_retweet", "text", *extra_cols
        )
        return streams.replay(posts, "received_at", cuts)

    def corpus_terms(self) -> DataFrame:
        return self.featurizer.with_terms(runtime.spread(self.table("corpus")))

    def examples(self, subset: str | None = None) -> DataFrame:
        examples = build_labelled_examples(self.table("corpus"))
        return examples.filter(in_subset(subset)) if subset else examples

    def hashed_examples(self, subset: str | None = None) -> DataFrame:
        return materialize_hashed_rows(
            self.examples(subset), self.featurizer, ["row_id", "subset", "label"]
        )

    def scored_examples(self, *keep_cols: str, subset: str | None = None) -> DataFrame:
        """Return the examples with a ``score`` column from the live model."""
        return score_examples(self.examples(subset), {"score": self.model()}, keep_cols)

    def training_idf(self) -> FrozenIdf:
        return FrozenIdf.fit(
            self.featurizer.hashed(runtime.spread(self.examples(TRAIN)), [])
        )

    def merged_timeline(self) -> DataFrame:
        """Merge the deduplicated pending count updates into the stored timeline, without persisting the result."""
        return counts.add_counts(
            self.table("stored_hours"),
            counts.deduplicate_updates(self.table("count_updates")),
        )

"""Plans for hashed TF-IDF features and vocabulary reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array_join, col, lit, sqrt

from moodwire import runtime
from moodwire.operators import idf, vocabulary
from moodwire.operators.idf import FrozenIdf
from moodwire.operators.occurrences import Occurrences, materialize_hashed_rows
from moodwire.operators.selection import TRAIN
from moodwire.plans.inputs import Inputs


def hashed_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each corpus document's term frequencies in the saved models' hashed feature space."""
    inputs = Inputs(spark, data_dir)
    return inputs.featurizer.term_frequencies(
        runtime.spread(inputs.table("corpus")), "row_id"
    )


def idf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit inverse document frequencies separately on the training and test subsets."""
    inputs = Inputs(spark, data_dir)
    fitted = idf.fit_idf(
        inputs.featurizer.hashed(runtime.spread(inputs.examples()), ["subset"]),
        "subset",
    )
    return fitted.select(
        "subset", "bucket", col("n_rows").alias("n_examples"), "df", "idf"
    )


def tfidf_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF features for each example using its subset's IDF."""
    features = idf.attach_subset_idf(Inputs(spark, data_dir).hashed_examples()).tfidf()
    return features.select("row_id", "bucket", "tf", "tfidf")


def featurize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF features with a single IDF fitted on the whole corpus, regardless of label or subset."""
    inputs = Inputs(spark, data_dir)
    hashed = materialize_hashed_rows(
        inputs.table("corpus"), inputs.featurizer, ["row_id"]
    )
    return FrozenIdf.fit(hashed).attach(Occurrences.of(hashed)).tfidf()


def featurize_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF features for live posts, refitting IDF on each 15-second batch."""
    inputs = Inputs(spark, data_dir)
    features = idf.map_batches(
        inputs.original_posts(), inputs.featurizer, ["post_id"], Occurrences.tfidf
    )
    return features.select("post_id", "batch_no", "bucket", "tf", "tfidf")


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each example's label and sparse vector to Parquet, then read back and summarize the vectors."""
    inputs = Inputs(spark, data_dir)
    vectors = idf.attach_subset_idf(inputs.hashed_examples()).vectors()
    path = f"{inputs.scratch('examples')}/vectors"
    vectors.write.parquet(path)
    stored = spark.read.schema(vectors.schema).parquet(path)
    return stored.select(
        "row_id",
        "subset",
        "label",
        array_join(col("buckets").cast("array<string>"), " ").alias("buckets"),
        aggregate("values", lit(0.0), lambda acc, x: acc + x).alias("x_sum"),
        sqrt(aggregate("values", lit(0.0), lambda acc, x: acc + x * x)).alias("x_norm"),
    )


def hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buckets that more than one distinct corpus term hashes to."""
    return vocabulary.hash_collisions(Inputs(spark, data_dir).corpus_terms())


def term_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's positive-to-negative log odds ratio on the training subset."""
    inputs = Inputs(spark, data_dir)
    return vocabulary.term_polarity(
        inputs.featurizer.with_terms(runtime.spread(inputs.examples(TRAIN)))
    )


def model_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus terms for the live model's top 50 weights of each sign by magnitude."""
    inputs = Inputs(spark, data_dir)
    return vocabulary.get_top_weighted_terms(
        inputs.model().weights, inputs.corpus_terms()
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's distinct term count per hour, per day and overall, for sizing the hash space."""
    inputs = Inputs(spark, data_dir)
    return vocabulary.estimate_vocabulary_size(
        inputs.featurizer.with_terms(runtime.spread(inputs.original_posts()))
    )

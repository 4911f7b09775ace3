from __future__ import annotations

from pyspark.ml.feature import IDF
from pyspark.ml.linalg import Vectors

from moodwire.operators import idf
from moodwire.operators.features import Featurizer, hash_term
from moodwire.operators.occurrences import materialize_hashed_rows
from moodwire.sources import tables
from tests import brute_force
from tests.comparison import assert_same_rows


def test_hash_buckets_are_compatible_with_saved_models(frame):
    expected = {
        "a": 227410,
        "so": 188424,
        "god": 57304,
        "love": 186480,
        "été": 217940,
        "sentiment": 94086,
    }
    actual = frame([(term,) for term in expected], "term string").select(
        "term", hash_term("term")
    )
    assert (
        dict(actual.collect())
        == expected
        == {term: brute_force.bucket(term) for term in expected}
    )


def test_stop_words_are_matched_exactly_after_cleaning(frame):
    featurizer = Featurizer(("all", "to", "don't", "\\", "é"))
    df = frame([("ALL too don't don’t \\ É x x",)], "content string")
    assert featurizer.with_terms(df).first().terms == ["al", "don’t", "x", "x"]


def test_retained_terms_align_with_hash_buckets(frame):
    row = (
        Featurizer(())
        .hashed(frame([("love a god love",)], "content string"), ["terms"])
        .first()
    )
    assert row.terms == ["god", "love", "love", "a"]
    assert row.buckets == [brute_force.bucket(term) for term in row.terms]


def test_long_stop_word_list_is_not_truncated(spark, frame):
    featurizer = Featurizer(
        tables.stop_word_list(spark.range(12_346).selectExpr("string(id)"))
    )
    assert featurizer.with_terms(
        frame([("0 12345 12346",)], "content string")
    ).first().terms == ["12346"]


def test_tfidf_matches_mllib(spark, frame):
    words = ["love", "cats", "dogs"]
    texts = ["love love cats", "love dogs", ""]
    term_counts = [
        (n, Vectors.dense([text.split().count(word) for word in words]))
        for n, text in enumerate(texts)
    ]
    term_counts = spark.createDataFrame(term_counts, ["n", "tf"])
    expected = [
        (row.n, brute_force.bucket(word), float(value))
        for row in IDF(inputCol="tf", outputCol="x")
        .fit(term_counts)
        .transform(term_counts)
        .collect()
        for word, value in zip(words, row.x)
        if value
    ]
    df = frame(
        [(n, "train", text) for n, text in enumerate(texts)],
        "n int, subset string, content string",
    )
    features = idf.attach_subset_idf(
        materialize_hashed_rows(df, Featurizer(()), ["n", "subset"])
    ).tfidf()
    assert_same_rows(features.select("n", "bucket", "tfidf"), expected)

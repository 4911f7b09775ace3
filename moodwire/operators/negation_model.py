"""A stronger classifier than the standard SVM: calibrated naive Bayes on negation-aware features.

The standard features discard much of the sentiment signal. Stop word removal drops ``not``, and cleaning
removes emoji and reduces ``:)`` and ``:(`` to the same token. These features preserve all three.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_union,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
)

from moodwire import runtime
from moodwire.functions import text
from moodwire.operators.features import Featurizer
from moodwire.operators.naive_bayes import NaiveBayes
from moodwire.operators.occurrences import Occurrences, materialize_hashed_rows
from moodwire.operators.thresholds import Calibration

_WORD = r"[\p{L}\p{N}']++"
_EMOTICON = r"[:;=]['-]?[()/dp|](?!\p{L})|</?3"
# Matches a negator and captures its scope as group 1: up to three words, stopping at punctuation.
_NEGATION = rf"(?<![\p{{L}}'])(?:not|no|never|\p{{L}}+n't) ((?:{_WORD} ?){{1,3}})"


def _extract_tokens(cleaned: Column) -> Column:
    return regexp_extract_all(cleaned, lit(f"{_EMOTICON}|{_WORD}|[{text.EMOJI}]"), 0)


@dataclass(frozen=True)
class NegationFeaturizer(Featurizer):
    """Extracts a text's distinct words, emoticons and emoji. A word and its negated form are separate terms."""

    stop_words: tuple[str, ...] = ()

    def with_terms(self, df: DataFrame) -> DataFrame:
        filtered = text.drop_tokens(
            text.lower_trim("content"), text.MENTION_PREFIX, text.LINK_PREFIX
        )
        df = df.withColumn(
            "_cleaned", text.collapse_repeats(replace(filtered, lit("’"), lit("'")))
        )
        non_negated = _extract_tokens(regexp_replace("_cleaned", _NEGATION, " "))
        negated = _extract_tokens(
            array_join(regexp_extract_all("_cleaned", lit(_NEGATION), 1), " ")
        )
        terms = array_union(
            non_negated, transform(negated, lambda word: concat(lit("not "), word))
        )
        return df.withColumn("terms", terms).drop("_cleaned")


@dataclass(frozen=True)
class NegationModel:
    bayes: NaiveBayes
    calibration: Calibration

    @classmethod
    def fit(cls, examples: DataFrame) -> NegationModel:
        """Fit the model on ``content`` and ``label``.

        Naive Bayes is overconfident, especially on its training data. Its log odds are therefore calibrated on
        leave-one-out predictions, which need no random split.
        """
        hashed = materialize_hashed_rows(examples, NegationFeaturizer(), ["label"])
        bayes = NaiveBayes.fit(hashed)
        held_out = bayes.leave_one_out(Occurrences.of(hashed)).withColumnRenamed(
            "log_odds", "score"
        )
        return cls(bayes, Calibration.fit(runtime.materialize(held_out)))

    def predict(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the ``keep`` columns, ``p_positive`` and ``predicted``, predicting from each row's ``content`` only."""
        scored = self.bayes.predict(
            NegationFeaturizer().hashed(runtime.spread(df), keep)
        )
        p_positive = self.calibration.probability()
        predicted = (p_positive > 0.5).cast("int").alias("predicted")
        return scored.withColumnRenamed("log_odds", "score").select(
            *keep, p_positive.alias("p_positive"), predicted
        )

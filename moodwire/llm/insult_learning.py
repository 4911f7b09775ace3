"""Learn an insult lexicon for any language from documents labelled toxic or clean.

Candidates are words and stems that strongly increase the odds of a document being toxic. Many are noise or merely
co-occur with an insult, such as the rare words of a duplicated toxic page. A candidate must therefore either cover
a few otherwise uncovered documents, or be frequent without consistently co-occurring with any single insult.

Candidates stay in Spark, each with its posting list (``holders``): the indices of the toxic documents containing it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    flatten,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from moodwire import runtime
from moodwire.llm import arrays, blocks
from moodwire.llm.abuse_grammar import SEED_INSULTS, Lexicon
from moodwire.llm.words import tokenize_alphanumeric

# Number of candidates fetched to the driver at a time. Affects the number of passes, but not the result.
PAGE_SIZE = 500

_STEM_LENGTHS = range(3, 10)
_STEM_WILDCARD = "*"
# Minimum toxicity odds ratio for a candidate. Its support is its toxic document count minus the count expected
# at half this ratio.
_MIN_ODDS_RATIO = 8
_MIN_UNEXPLAINED_SUPPORT, _MIN_SUPPORT = 3, 6
_MAX_COOCCURRENCE = 0.8


def learn_lexicon(examples: DataFrame, page_size: int = PAGE_SIZE) -> Lexicon:
    """Return the seed insults plus those learned from ``text`` and boolean ``toxic``, each weighted by its precision.

    Greedy selection considers every candidate, with no cap on their number.
    """
    toxic_docs = runtime.materialize(
        examples.filter("toxic").select(
            "text", monotonically_increasing_id().alias("id")
        )
    )
    ids = np.sort(toxic_docs.select("id").toArrow()["id"].to_numpy())
    min_odds = (
        _MIN_ODDS_RATIO * (len(ids) + 1) / (examples.filter(~col("toxic")).count() + 1)
    )
    candidates = _join_postings(
        _find_candidates(examples, min_odds), _build_inverted_index(toxic_docs, ids)
    )
    candidates = runtime.materialize(
        candidates.withColumn("expected", col("n_clean") * min_odds / 2)
    )

    selected, is_uncovered = candidates.filter("is_seed").collect(), np.ones(
        len(ids), dtype=bool
    )
    for seed in selected:
        is_uncovered[seed.holders] = False
    selected += _greedy_set_cover(candidates, is_uncovered, page_size)
    selected += _select_independent_candidates(
        candidates, [set(candidate.holders) for candidate in selected]
    )

    words, stems = dict(Lexicon().words), {}
    for candidate in selected:
        weights = stems if candidate.entry.endswith(_STEM_WILDCARD) else words
        n_positive = len(candidate.holders) + 1
        n_negative = candidate.n_clean + (0 if candidate.is_seed else 1)
        weights[candidate.entry.removesuffix(_STEM_WILDCARD)] = n_positive / (
            n_positive + n_negative
        )
    return Lexicon(words, stems)


def _build_postings(
    texts: pa.Array,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the entries and distinct (document index, entry index) pairs for whole words and for each stem length."""
    words = tokenize_alphanumeric(texts)
    doc_indices, codes = _distinct_pairs(words.owners, words.codes)
    yield words.vocabulary, doc_indices, codes
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    for length in _STEM_LENGTHS:
        has_suffix = lengths[codes] > length
        doc_indices = doc_indices[has_suffix]
        codes = codes[has_suffix]
        stems = pc.dictionary_encode(
            pc.utf8_slice_codeunits(words.vocabulary, 0, length)
        )
        entries = pc.binary_join_element_wise(stems.dictionary, _STEM_WILDCARD, "")
        yield entries, *_distinct_pairs(doc_indices, stems.indices.to_numpy()[codes])


def _distinct_pairs(
    doc_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(doc_indices << 32 | codes)
    pairs = pairs[arrays.run_boundaries(pairs)[:-1]]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _find_candidates(examples: DataFrame, min_odds: float) -> DataFrame:
    def count_block(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        is_toxic = block["toxic"].to_numpy(zero_copy_only=False)
        for entries, doc_indices, codes in _build_postings(block["text"]):
            n_all, n_toxic = (
                np.bincount(subset, minlength=len(entries))
                for subset in (codes, codes[is_toxic[doc_indices]])
            )
            yield pa.record_batch(
                {"entry": entries, "n_toxic": n_toxic, "n_clean": n_all - n_toxic}
            ).filter(n_all > 0)

    counts = blocks.map_blocks(
        examples, count_block, "entry string, n_toxic bigint, n_clean bigint"
    )
    counts = counts.groupBy("entry").agg(
        F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean")
    )
    n_toxic = col("n_toxic")
    is_seed = col("entry").isin(*SEED_INSULTS)
    is_predictive = (n_toxic >= _MIN_UNEXPLAINED_SUPPORT) & (
        n_toxic >= min_odds * (col("n_clean") + 1)
    )
    return counts.filter(is_seed | is_predictive).select(
        "entry", is_seed.alias("is_seed"), "n_clean"
    )


def _build_inverted_index(toxic_docs: DataFrame, ids: np.ndarray) -> DataFrame:
    """Build a posting list (``holders``) per block of toxic documents and ``entry``, indexing the sorted ``ids``."""

    def index_block(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        global_indices = np.searchsorted(ids, block["id"].to_numpy()).astype(np.int32)
        for entries, doc_indices, codes in _build_postings(block["text"]):
            sizes = np.bincount(codes, minlength=len(entries))
            postings = pa.ListArray.from_arrays(
                arrays.sizes_to_offsets(sizes),
                global_indices[doc_indices[np.argsort(codes)]],
            )
            yield pa.record_batch({"entry": entries, "holders": postings}).filter(
                sizes > 0
            )

    return blocks.map_blocks(
        toxic_docs, index_block, "entry string, holders array<int>"
    )


def _join_postings(candidates: DataFrame, inverted_index: DataFrame) -> DataFrame:
    """Attach posting lists, keeping all seeds and the best non-seed per distinct list, as the rest add no coverage."""
    postings = sort_array(flatten(collect_list("holders"))).alias("holders")
    with_postings = (
        candidates.join(inverted_index, "entry", "left")
        .groupBy(*candidates.columns)
        .agg(postings)
    )
    best = F.min(struct("n_clean", -F.length("entry"), "entry", "is_seed")).alias(
        "best"
    )
    deduplicated = with_postings.groupBy(
        "holders", when(col("is_seed"), col("entry"))
    ).agg(best)
    return deduplicated.select("best.entry", "best.is_seed", "best.n_clean", "holders")


def _tie_break_order() -> list[Column]:
    """Return tie-break sort keys. For equal coverage, prefer the longest stem, which risks the fewest false positives."""
    return [size("holders").desc(), F.length("entry").desc(), col("entry")]


def _count_support(postings: pa.ListArray, doc_mask: np.ndarray) -> np.ndarray:
    offsets = arrays.sizes_to_offsets(pc.list_value_length(postings).to_numpy())
    return np.diff(
        arrays.sizes_to_offsets(doc_mask[postings.flatten().to_numpy()])[offsets]
    )


def _fetch_top_candidates(
    candidates: DataFrame, is_uncovered: np.ndarray, page_size: int
) -> pa.Table:
    """Fetch the candidates with the highest support among uncovered documents, sorted in tie-break order."""

    @arrow_udf("bigint")
    def count_uncovered(postings: pa.Array) -> pa.Array:
        return pa.array(_count_support(postings, is_uncovered))

    scored = candidates.withColumn(
        "support", count_uncovered("holders") - col("expected")
    )
    eligible = scored.filter(col("support") >= _MIN_UNEXPLAINED_SUPPORT)
    return (
        eligible.orderBy(desc("support"), *_tie_break_order())
        .limit(page_size)
        .orderBy(*_tie_break_order())
        .toArrow()
    )


def _greedy_set_cover(
    candidates: DataFrame, is_uncovered: np.ndarray, page_size: int
) -> Iterator[Row]:
    """Repeatedly yield the candidate with the highest support among uncovered documents, updating ``is_uncovered``.

    Support never increases, so a page's best candidate is the global best as long as it ranks no lower than the page's
    initial minimum. After that, all candidates are re-ranked. Stops when no candidate has enough support.
    """
    while page := _fetch_top_candidates(candidates, is_uncovered, page_size):
        postings = page["holders"].combine_chunks()
        expected = page["expected"].to_numpy()
        priorities = range(len(page), 0, -1)
        page_min = min(zip(page["support"].to_numpy(), priorities))
        cutoff = page_min if len(page) == page_size else (_MIN_UNEXPLAINED_SUPPORT, 0)
        while (
            best := max(
                zip(_count_support(postings, is_uncovered) - expected, priorities)
            )
        ) >= cutoff:
            candidate = Row(**page.slice(priorities.index(best[1]), 1).to_pylist()[0])
            is_uncovered[candidate.holders] = False
            yield candidate


def _select_independent_candidates(
    candidates: DataFrame, selected_postings: list[set[int]]
) -> Iterator[Row]:
    """Yield frequent candidates by descending support, skipping any that mostly co-occur with one already selected."""
    support = size("holders") - col("expected")
    frequent = candidates.filter(support >= _MIN_SUPPORT).orderBy(
        support.desc(), *_tie_break_order()
    )
    for candidate in frequent.toLocalIterator():
        postings = set(candidate.holders)
        if all(
            len(postings & other) < _MAX_COOCCURRENCE * len(postings)
            for other in selected_postings
        ):
            selected_postings.append(postings)
            yield candidate

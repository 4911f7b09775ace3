"""The abusive sentences in this file are synthetic test data."""

from __future__ import annotations

import math
import zlib

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from moodwire.llm import queries
from moodwire.llm.abuse_grammar import CASCADE, GRAMMAR, Lexicon, Role
from moodwire.llm.insult_learning import learn_lexicon
from moodwire.llm.tables import SCHEMAS
from moodwire.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from tests.comparison import assert_same_rows
from tests.llm import prose

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    ("text", "evidence"),
    [
        ("That was a stupid idea.", 1),
        ("You're an IDIOT!", 3),
        ("you are a complete idiot", 4.5),
        ("you stupid clown", 4.5),
        ("You aren't stupid.", 0.15),
        ("You are not stupid, you are an idiot.", 3.15),
        ('She said, "you are an idiot".', 0.45),
        ('She said "hello" and you are an idiot.', 3),
        ('She said "Stop. You are an idiot."', 0.45),
        ("She SHOUTED: “Stop! I will hurt you!” You are an idiot.", 3.9),
        ('She said "stop. You are an idiot.', 3),
        ('"Stop. You are an idiot."', 3),
        ("I'll hurt you.", 6),
        ("I will never hurt you.", 0.3),
        ("I will kill the process for you.", 0),
        ("Thank you. Trash goes in the bin.", 1),
        ("The idiom is stupidity-proof.", 0),
    ],
)
def test_evidence_is_weighted_by_clause_structure(text, evidence):
    assert Lexicon().read(pa.array([text]))[0]["evidence"].as_py() == pytest.approx(
        evidence
    )


@given(st.lists(st.sampled_from(Role)))
def test_composed_grammar_matches_sequential_transducers(roles):
    symbols, weights = roles, [1.0] * len(roles)
    for transducer in CASCADE:
        arcs = list(transducer.path(symbols))
        symbols, weights = [arc.output for arc in arcs], [
            weight * arc.weight for weight, arc in zip(weights, arcs)
        ]
    assert [(arc.output, arc.weight) for arc in GRAMMAR.path(roles)] == list(
        zip(symbols, weights)
    )


def make_synthetic_corpus():
    """Build a corpus where every fifth document contains two unique variants of an invented insult."""
    return [
        (
            n,
            f"{prose.text(n, 25)} {f'grolx{n}a. Grolx{n}b' if n % 5 == 0 else 'grolsch'}",
        )
        for n in range(150)
    ]


def test_unknown_insult_is_learned_as_stem(documents, frame):
    labels = frame(
        [
            *((n, int(n % 5 == 0)) for n in range(100)),
            (0, 0),
            (None, 1),
            (101, None),
            (102, 7),
        ],
        LABELS_SCHEMA,
    )
    docs = documents(make_synthetic_corpus() * 2)
    model = ToxicityModel.fit(docs, labels)
    assert list(model.lexicon.stems) == ["grolx"]
    assert_same_rows(drop_toxic(docs, model), docs.filter("doc_id % 5 != 0"))


@pytest.mark.parametrize("ending", ["", " {}"], ids=["exact copies", "near copies"])
def test_rare_words_in_long_toxic_duplicates_do_not_affect_lexicon(
    documents, frame, ending
):
    long_text = " ".join(f"w{n}" for n in range(25_000)) + ". You are an idiot."
    rows = [
        *make_synthetic_corpus(),
        *((n, long_text + ending.format(n)) for n in range(1000, 1200, 5)),
    ]
    model = ToxicityModel.fit(
        documents(rows), frame([(n, int(n % 5 == 0)) for n, _ in rows], LABELS_SCHEMA)
    )
    assert (
        list(model.lexicon.stems) == ["grolx"]
        and model.lexicon.words == Lexicon().words
    )


def test_duplicate_texts_do_not_change_model(documents, frame):
    def fit_model(n_copies):
        rows = [
            *make_synthetic_corpus(),
            *((1000 + 5 * n, "a lone zumpf") for n in range(n_copies)),
        ]
        return ToxicityModel.fit(
            documents(rows),
            frame([(n, int(n % 5 == 0)) for n, _ in rows], LABELS_SCHEMA),
        )

    assert fit_model(20) == fit_model(1)


@pytest.mark.parametrize("page_size", [1, 2, 100])
def test_learned_lexicon_is_independent_of_page_size(frame, page_size):
    # "b" only occurs with "a", "d" wins the tie with "e", and "f" adds no coverage but no single insult subsumes it.
    docs_by_word = dict(
        a=range(10),
        b=range(9),
        c=range(10, 18),
        d=range(18, 21),
        e=range(19, 22),
        f=range(7, 13),
    )
    toxic = [
        (" ".join(word for word, docs in docs_by_word.items() if n in docs), True)
        for n in range(22)
    ]
    examples = frame(
        [*toxic, ("idiot", False), *[("fine", False)] * 200],
        "text string, toxic boolean",
    )
    expected_weights = {
        "idiot": 1 / 2,
        "a": 11 / 12,
        "c": 9 / 10,
        "d": 4 / 5,
        "f": 7 / 8,
    }
    assert learn_lexicon(examples, page_size) == Lexicon(
        {**Lexicon().words, **expected_weights}
    )


def test_held_out_labels_do_not_leak_into_training(spark, documents, frame, tmp_path):
    def fit_model(held_out_label):
        labels = [
            (
                n,
                1,
                held_out_label if zlib.crc32(b"%d" % n) % 3 == 1 else int(n % 5 == 0),
            )
            for n in range(150)
        ]
        frame(labels, SCHEMAS["labels"]).write.parquet(
            f"{tmp_path}/{held_out_label}/labels.parquet"
        )
        return queries.fit_toxicity(
            spark, documents(make_synthetic_corpus()), f"{tmp_path}/{held_out_label}"
        )

    assert fit_model(0) == fit_model(1)


def test_handles_edge_case_rows_and_empty_tables(documents, frame):
    model = ToxicityModel.fit(documents([]), frame([], LABELS_SCHEMA))
    assert (
        model == ToxicityModel()
        and score_toxicity(documents([]), model).collect() == []
    )
    rows = [
        *prose.make_edge_case_documents(),
        (1, "Well, you are an idiot. You are a moron."),
    ]
    scored = score_toxicity(documents(rows), model)
    expected_non_toxic = [
        (doc_id, 1 / (1 + math.exp(3)), 0, None, 0) for doc_id, _ in rows[:-1]
    ]
    assert_same_rows(scored.filter("predicted = 0"), expected_non_toxic)
    assert_same_rows(
        scored.filter("predicted = 1").drop("score"), [(1, 2, "you are an idiot", 1)]
    )


def test_precision_and_recall_on_held_out_sample(spark, large_data_dir):
    labels = dict(prose.read_table_rows(large_data_dir, "labels", "doc_id", "toxic"))
    scored = queries.document_toxicity(spark, large_data_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored
    )
    outcomes = [
        (row.predicted, labels[row.doc_id])
        for row in scored
        if row.held_out and row.doc_id in labels
    ]
    tp, fp, fn = (outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1)))
    assert tp / (tp + fp) >= 0.97 and tp / (tp + fn) >= 0.9

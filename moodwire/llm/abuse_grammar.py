"""Weighted grammar for detecting abusive clauses, composed of five small finite-state transducers.

Each token is mapped to a role. The insult and threat transducers rewrite their matches to ``ATTACK``. The target,
negation and reported-speech transducers then reweight each attack based on the preceding context in its clause::

    that was a stupid idea            1      you are not stupid                0.15
    you are a complete idiot          4.5    she said "you are an idiot"       0.45
    I will hurt you                   6      I will never hurt you             0.3
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from enum import IntEnum
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodwire.llm.transducers import Arc, Transducer
from moodwire.llm.words import tokenize_alphanumeric

Role = IntEnum(
    "Role",
    "OTHER FILLER INTENSIFIER INSULT VIOLENCE INTENT PERSON NEGATOR REPORTER QUOTE BREAK ATTACK THREAT",
    start=0,
)

# English words by role. Contractions are split at the apostrophe, which leaves "t", "ll", "re" and "s".
_ROLE_WORDS = {
    Role.FILLER: "a all am an are be been being bunch is just like look of re s sound the to was were",
    Role.INTENSIFIER: "absolute bloody complete completely damn fucking really so such total totally utter very",
    Role.VIOLENCE: "attack beat choke destroy hang hurt kill lynch murder punch rape shoot slap stab strangle torture",
    Role.INTENT: "going gonna ll must shall should wanna want will",
    Role.PERSON: "he her him she them they u ur you your yourself yourselves",
    Role.NEGATOR: "cannot hardly neither never no nobody nor not t",
    Role.REPORTER: "according accused alleged called claimed claims quoted reported said says shouted told wrote",
    Role.BREAK: "although because but however whereas yet",
}
_QUOTES, _BREAKS = '"“”„«»', ",;"
_ROLES = {
    **{word: role for role, words in _ROLE_WORDS.items() for word in words.split()},
    **dict.fromkeys(_QUOTES, Role.QUOTE),
    **dict.fromkeys(_BREAKS, Role.BREAK),
}
# Default English insults, available before any training on labeled data.
SEED_INSULTS = tuple(
    "asshole assholes bastard bastards bitch clown clowns coward cretin disgusting dumb dumbass fool fools idiot "
    "idiotic idiots imbecile jerk loser losers moron moronic morons pathetic scum scumbag stupid trash ugly vermin "
    "worthless".split()
)

_INTENSIFIED, _PILED_ON, _AIMED = 1.5, 0.5, 3.0
_ANNOUNCED_THREAT, _PLAIN_THREAT = 6.0, 1.0
_NEGATED, _REPORTED = 0.05, 0.15
# Scope of each context type, measured in tokens with no role (Role.OTHER).
_INTENT_REACH = 4
_TARGET_REACH = 2
_NEGATION_REACH = 2
_REPORT_REACH = 4
_SENTENCE_END = r"[.!?\n]+"
_REPORTERS = "|".join(_ROLE_WORDS[Role.REPORTER].split())
_REPORTED_QUOTATION = (
    rf"(?i)\b(?:{_REPORTERS})[ ,:]*[{_QUOTES}][^{_QUOTES}\n]*[{_QUOTES}]"
)


def _decay_scope(reach: int, role: int) -> int:
    return 0 if role == Role.BREAK else max(0, reach - (role == Role.OTHER))


def _insult_rule(state: tuple[bool, bool], role: int) -> Arc:
    """Rewrite an insult to ``ATTACK``, upweighted after an intensifier and downweighted after another insult."""
    is_intensified, has_insult = state
    if role == Role.INSULT:
        return Arc(
            (False, True),
            Role.ATTACK,
            _INTENSIFIED**is_intensified * _PILED_ON**has_insult,
        )
    is_intensified = role == Role.INTENSIFIER or (
        is_intensified and role == Role.FILLER
    )
    return Arc((is_intensified, has_insult and role != Role.BREAK), role)


def _threat_rule(state: tuple[int, bool], role: int) -> Arc:
    """Emit ``THREAT`` when the object of a violent verb is a person, upweighted if intent was stated."""
    intent_reach, after_violent_verb = state
    if after_violent_verb and role == Role.PERSON:
        return Arc(
            (0, False),
            Role.THREAT,
            _ANNOUNCED_THREAT if intent_reach else _PLAIN_THREAT,
        )
    return Arc(
        (
            _INTENT_REACH if role == Role.INTENT else _decay_scope(intent_reach, role),
            role == Role.VIOLENCE,
        ),
        role,
    )


def _target_rule(reach: int, role: int) -> Arc:
    """Upweight insults that target a person. Threats already have a target, so they become attacks at equal weight."""
    if role in (Role.PERSON, Role.THREAT):
        return Arc(_TARGET_REACH, Role.ATTACK if role == Role.THREAT else role)
    return Arc(
        _decay_scope(reach, role),
        role,
        _AIMED if reach and role == Role.ATTACK else 1.0,
    )


def _negation_rule(reach: int, role: int) -> Arc:
    """Heavily downweight an attack within a negator's scope. A double negation cancels out."""
    if role == Role.NEGATOR:
        return Arc(0 if reach else _NEGATION_REACH, role)
    if role == Role.ATTACK:
        return Arc(0, role, _NEGATED if reach else 1.0)
    return Arc(_decay_scope(reach, role), role)


def _reported_speech_rule(state: tuple[int, bool], role: int) -> Arc:
    """Downweight attacks in reported speech: after a reporting verb, or in the quotation that follows one."""
    reach, is_quoted = state
    if role == Role.QUOTE:
        return Arc((0, bool(reach) and not is_quoted), role)
    weight = _REPORTED if role == Role.ATTACK and (reach or is_quoted) else 1.0
    # Allow a comma between the reporting verb and the reported speech.
    opens_scope = role == Role.REPORTER or (
        role == Role.BREAK and reach == _REPORT_REACH
    )
    reach = (
        _REPORT_REACH
        if opens_scope
        else _decay_scope(reach, Role.OTHER if role == Role.ATTACK else role)
    )
    return Arc((reach, is_quoted), role, weight)


CASCADE = tuple(
    Transducer.explore(len(Role), start, rule)
    for start, rule in (
        ((False, False), _insult_rule),
        ((0, False), _threat_rule),
        (0, _target_rule),
        (0, _negation_rule),
        ((0, False), _reported_speech_rule),
    )
)
GRAMMAR = reduce(Transducer.compose, CASCADE)

MATCH_RESULT_SCHEMA = "struct<evidence: double, n_clauses: int, worst_clause: string>"


def _merge_quoted_sentences(texts: pa.Array) -> pa.Array:
    """Join the sentences of a reported quotation with semicolons so they all stay in the reporting verb's scope."""

    def join_sentences(quotation: re.Match) -> str:
        return re.sub(_SENTENCE_END, ";", quotation[0])

    has_quote = pc.match_substring_regex(texts, _REPORTED_QUOTATION)
    merged = [
        re.sub(_REPORTED_QUOTATION, join_sentences, text)
        for text in texts.filter(has_quote).to_pylist()
    ]
    return (
        pc.replace_with_mask(texts, has_quote, pa.array(merged, texts.type))
        if merged
        else texts
    )


@dataclass(frozen=True)
class Lexicon:
    """Insult weights, looked up by exact match in ``words`` or by prefix match in ``stems``."""

    words: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_INSULTS, 1.0)
    )
    stems: Mapping[str, float] = field(default_factory=dict)

    def read(self, texts: pa.Array) -> pa.StructArray:
        """Return the total weight and count of each text's matched clauses, and its highest-weighted clause."""
        evidence = np.zeros(len(texts))
        max_weights = np.zeros(len(texts))
        n_clauses = np.zeros(len(texts), dtype=np.int32)
        worst_clauses = [None] * len(texts)
        for text_idx, weight, words in self._matched_clauses(texts):
            evidence[text_idx] += weight
            n_clauses[text_idx] += 1
            if weight > max_weights[text_idx]:
                max_weights[text_idx], worst_clauses[text_idx] = weight, " ".join(words)
        columns = [
            pa.array(evidence),
            pa.array(n_clauses),
            pa.array(worst_clauses, pa.string()),
        ]
        return pa.StructArray.from_arrays(
            columns, ["evidence", "n_clauses", "worst_clause"]
        )

    def _matched_clauses(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, float, list[str]]]:
        text_indices, sentences = self._sentences_that_can_match(texts)
        words = tokenize_alphanumeric(sentences, marks=_QUOTES + _BREAKS)
        vocabulary = words.vocabulary.to_pylist()
        stem_lengths = sorted(set(map(len, self.stems)), reverse=True)
        weights = [self._weight(word, stem_lengths) for word in vocabulary]
        roles = [
            _ROLES.get(word, Role.INSULT if weight else Role.OTHER)
            for word, weight in zip(vocabulary, weights)
        ]
        for text_idx, (start, end) in zip(text_indices, pairwise(words.offsets)):
            codes, clause_start, weight = words.codes[start:end].tolist(), 0, 0.0
            for pos, arc in enumerate(
                GRAMMAR.path([*(roles[code] for code in codes), Role.BREAK])
            ):
                if arc.output == Role.ATTACK:
                    weight += arc.weight * (weights[codes[pos]] or 1.0)
                elif arc.output == Role.BREAK:
                    if weight:
                        yield text_idx, weight, [
                            vocabulary[code] for code in codes[clause_start:pos]
                        ]
                    clause_start, weight = pos + 1, 0.0

    def _weight(self, word: str, stem_lengths: list[int]) -> float:
        if word in self.words:
            return self.words[word]
        for length in stem_lengths:
            if length < len(word) and word[:length] in self.stems:
                return self.stems[word[:length]]
        return 0.0

    def _sentences_that_can_match(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Prefilter to sentences containing an insult or violent verb. Return their text indices and the sentences."""
        word_regex = "|".join(
            map(re.escape, [*self.words, *_ROLE_WORDS[Role.VIOLENCE].split()])
        )
        pattern = "(?:^|[^a-z])(?:{})".format(
            "|".join([f"(?:{word_regex})(?:$|[^a-z])", *map(re.escape, self.stems)])
        )

        def find_matching_indices(strings: pa.Array) -> np.ndarray:
            return pc.indices_nonzero(
                pc.match_substring_regex(strings, pattern, ignore_case=True)
            ).to_numpy()

        text_indices = find_matching_indices(texts)
        sentences = pc.split_pattern_regex(
            _merge_quoted_sentences(texts.take(text_indices)), _SENTENCE_END
        )
        matched = find_matching_indices(sentences.flatten())
        return text_indices[
            sentences.value_parent_indices().to_numpy()[matched]
        ], sentences.flatten().take(matched)

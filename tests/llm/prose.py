"""Synthetic text generators for the tests."""

from __future__ import annotations

import random

import pyarrow.parquet as pq

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wä ñe".split()


def words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def text(seed: int, n_words: int) -> str:
    return " ".join(words(seed, n_words))


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents with null, empty, blank and very long texts, null and negative ids, and a duplicate row."""
    duplicate = (9005, text(9005, 30))
    edge_cases = [
        (9000, None),
        (9001, ""),
        (9002, " \n\t"),
        (9003, text(9003, 60_000)),
        (None, text(9004, 30)),
    ]
    return [
        *edge_cases,
        duplicate,
        duplicate,
        (-(2**62), "İstanbul ΟΔΟΣ 😀 漢字\x00 e\u0301\u00a0x"),
    ]


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )

"""The CSV lines in this file, including malformed ones, are synthetic test data."""

from __future__ import annotations

import csv
import gzip
import itertools

from moodwire.sources import corpus_csv
from moodwire.sources.tables import SCHEMAS
from tests.comparison import assert_same_rows


def test_resolves_columns_by_name_in_plain_and_gzipped_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'sentiment,id,content\r\n4,1,"fine, ""thanks"""\r\n2,2,so so\r\n\r\n'
    )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress('content,sentiment\n été ,0\n"cut off,4\n'.encode())
    )
    (tmp_path / "c.csv").write_text("id,content\n1,no label\n")
    files = {
        "train": [str(tmp_path / "a.csv"), str(tmp_path / "c.csv")],
        "test": str(tmp_path / "b.csv.gz"),
    }

    accepted, rejected = corpus_csv.ingest_lines(
        corpus_csv.read_lines(spark, files), str(tmp_path / "out")
    )

    assert_same_rows(
        accepted.drop("line_id"), [("train", 1, 'fine, "thanks"'), ("test", 0, " été ")]
    )
    assert_same_rows(
        [
            (row.file_name.rpartition("/")[2], row.line_no, row.status, row.raw_line)
            for row in rejected.collect()
        ],
        [
            ("a.csv", 3, "other_label", "2,2,so so"),
            ("a.csv", 4, "malformed", ""),
            ("b.csv.gz", 3, "malformed", '"cut off,4'),
            ("c.csv", 2, "no_header", "1,no label"),
        ],
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("".join(f"{n}\n" for n in range(1, 1001)))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    lines = corpus_csv.read_lines(
        small_split_session, {"train": str(tmp_path)}
    ).collect()
    assert len({row.line_id for row in lines}) == 2000
    assert all(row.line_no == int(row.raw_line) for row in lines)


def test_parsing_matches_strict_csv_reader_and_rejects_bare_quotes(frame):
    def parse_content(line):
        try:
            _, content = next(csv.reader([line], strict=True))
        except (csv.Error, ValueError):
            return None
        return content if '"' not in content or line.startswith('4,"') else None

    lines = [
        f"4,{''.join(chars)}"
        for size in range(7)
        for chars in itertools.product('a", ', repeat=size)
    ]
    rows = [
        (n, "f", "train", n, line)
        for n, line in enumerate(["sentiment,content", *lines], 1)
    ]
    parsed = corpus_csv.parse_lines(frame(rows, SCHEMAS["corpus_lines"])).select(
        "raw_line", "content"
    )
    assert_same_rows(parsed, [(line, parse_content(line)) for line in lines])


def test_long_quoted_field_is_not_truncated(frame):
    content = 'say "hi", ' * 100_000
    escaped = content.replace('"', '""')
    lines = [
        (1, "f", "train", 1, "sentiment,content"),
        (2, "f", "train", 2, f'4,"{escaped}"'),
    ]
    assert (
        corpus_csv.parse_lines(frame(lines, SCHEMAS["corpus_lines"])).first().content
        == content
    )

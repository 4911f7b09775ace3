"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with the labels and the benchmark.
All stages except the last preserve their input columns. Null text is treated as empty and remains null, and an empty
input produces an empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from moodwire.llm import (
    blocks,
    decontamination,
    near_duplicates,
    queries,
    secret_scan,
    toxicity,
)
from moodwire.llm.tables import read_table
from moodwire.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity grammar, whose abusive terms are learned from the labels in ``sf_dir``."""
    model = queries.fit_toxicity(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    return toxicity.drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and update ``n_chars``. No rows are dropped, and documents without secrets are unchanged."""
    masked = secret_scan.masked_text("text")
    return docs.withColumns(
        {
            "text": coalesce(masked, "text"),
            "n_chars": coalesce(length(masked), "n_chars"),
        }
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and split them into training sequence segments, placing similar documents together."""
    return queries.training_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        docs = blocks.stage_table(apply_stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder with documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="the new Parquet table of pieces"
    )
    args = parser.parse_args()
    run(build_session("moodwire-corpus"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()

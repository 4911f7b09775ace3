"""Queries that run each operator on a full table with production settings. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from moodwire import runtime
from moodwire.llm import decontamination, packing, secret_scan, url_rules
from moodwire.llm.main_text import extract_main_text
from moodwire.llm.near_duplicates import cluster_near_duplicates
from moodwire.llm.neighbours import nearest_neighbours
from moodwire.llm.repeated_passages import remove_repeated_passages
from moodwire.llm.tables import read_table, tokenizer_file
from moodwire.llm.toxicity import ToxicityModel, score_toxicity
from moodwire.llm.word_pieces import PieceAutomaton, count_word_pieces

PACKING_TOKENIZER = "word_bpe_49k.json"
SEPARATOR_ID = 1
COUNTING_VOCABULARY = "piece_bpe_32k.model"
QUERY_SPACING, N_NEIGHBOURS = 20, 20

# Crawl policy rules as (action, host, path).
URL_RULES = (
    (url_rules.ALLOW, "com", "/"),
    (url_rules.BLOCK, "example.com", "/en/"),
    (url_rules.ALLOW, "www.example.com", "/en/"),
    (url_rules.BLOCK, "net", "/es/"),
    (url_rules.BLOCK, "net", "/fr/"),
)


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the third of documents whose labels are used only for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents in ``docs``, excluding the holdout set."""
    return ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Return the pieces from ``pack_documents`` with a CRC32 checksum of their token ids."""
    pieces = packing.pack_documents(
        docs, tokenizer_file(PACKING_TOKENIZER), SEPARATOR_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    position_columns = ("sequence_id", "offset", "curve_key")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_columns, "ids"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count, and closest item with its edit distance."""
    contamination = decontamination.detect_contamination(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )
    best_match_columns = (
        get("matches", 0)[name].alias(name) for name in ("item_id", "edits")
    )
    return contamination.select(
        "doc_id",
        "contaminated",
        size("matches").cast("bigint").alias("n_items"),
        *best_match_columns,
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's finding counts by kind, a digest of its pattern match spans, and all finding spans.

    A span covers the full match, so an assignment's span starts at its keyword.
    """

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def to_span(finding: Column) -> Column:
        start = (finding["start"] - finding["prefix_length"]).alias("start")
        rank = array_position(lit(list(secret_scan.KINDS)), finding["kind"]).alias(
            "rank"
        )
        return struct(
            start, rank, finding["end"].alias("end"), finding["kind"].alias("kind")
        )

    def format_spans(findings: Column | str) -> Column:
        spans = sort_array(transform(findings, to_span))
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def count_findings(kind: str) -> Column:
        return size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")

    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_findings, secret_scan.PATTERN_KINDS),
        sha2(format_spans(filter_findings(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans("findings").alias("spans"),
        count_findings(secret_scan.LITERAL),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it is in the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, fit_toxicity(spark, docs, data_dir))
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        "n_clauses",
        "worst_clause",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier documents, and a digest of the remaining text."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return training_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, greedily matched word pieces and unknown words in each document."""
    automaton = PieceAutomaton.from_file(tokenizer_file(COUNTING_VOCABULARY))
    return count_word_pieces(read_table(spark, data_dir, "documents"), automaton)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl policy's allow or block verdict for each page. URLs that match no rule are allowed."""
    rules = runtime.create_small_dataframe(spark, URL_RULES, url_rules.RULES_SCHEMA)
    return url_rules.apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose ``vec_id`` is a multiple of 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(col("vec_id") % QUERY_SPACING == 0), embeddings, N_NEIGHBOURS
    )

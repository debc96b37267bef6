"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last return only the columns of `documents`. See each stage's operator for how
it handles null text, null or duplicate ids, and empty tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from termwise.llm import decontamination, packing, pii, quality, queries, simhash
from termwise.session import build_session
from termwise.sources.workspace import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on labelled documents and drop documents below the score threshold."""
    labels = queries.read_table(spark, sf_dir, "labels")
    scored = quality.score_quality(
        docs,
        queries.train_quality_model(queries.compute_document_statistics(docs), labels),
    )
    return scored.where(col("score") >= queries.QUALITY_THRESHOLD).select(*COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per cluster."""
    return simhash.drop_near_duplicates(docs.select(*COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item, as the surrounding text may leak the answer."""
    annotated = decontamination.find_contamination(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )
    return annotated.where("n_hit = 0").select(*COLUMNS)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and recompute `n_chars`. Documents without PII are unchanged."""
    redacted = pii.find_pii(docs, pii.default_model(spark)).withColumn(
        "text", pii.redact_pii()
    )
    n_chars = when(size("pii") > 0, length("text")).otherwise(col("n_chars"))
    return redacted.withColumn("n_chars", n_chars).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return each piece's token ids and position in a packed sequence."""
    return packing.pack_best_fit(
        queries.build_document_pieces(docs), queries.SEQUENCE_LENGTH
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("pii_redaction", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("--input", required=True, help="folder of the tables")
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    args = parser.parse_args()
    pieces = run(build_session("corpus pipeline"), args.input)
    packing.assemble_sequences(pieces).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Queries that run each corpus operator on its full table with the production parameters.

Every query takes a SparkSession and the folder that contains the tables as `<name>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    regexp_extract,
    sha1,
    sha2,
    size,
    transform,
    when,
)

from termwise.llm import (
    chunking,
    decontamination,
    packing,
    pii,
    quality,
    repeats,
    sharding,
    simhash,
    spans,
    tokenizing,
    warc,
)
from termwise.llm.pii_candidates import PII_KINDS
from termwise.llm.texts import encode_utf8
from termwise.sources.workspace import materialize, new_scratch_dir

NUM_SHARDS = 16
SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT_ID = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
QUALITY_THRESHOLD = 0.3
NUM_FOLDS = 5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def archived_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC archives, read them back and summarise each capture."""
    pages = read_table(spark, folder, "pages")
    archive_dir = new_scratch_dir(spark, "archives")
    warc.write_archives(pages, archive_dir)
    page_id = regexp_extract(col("payload").cast("string"), r"page-id: (\S+)", 1)
    records = warc.read_records(spark, archive_dir).select(
        "record_id",
        "type",
        "concurrent_to",
        "refers_to",
        when(col("type") == "metadata", page_id.try_cast("long")).alias("page_id"),
        length("payload").cast("long").alias("bytes"),
        when(col("type") == "response", sha1("payload")).alias("digest"),
    )
    captures = warc.assemble_captures(records).selectExpr(
        "get(metadata, 0).page_id as page_id",
        "coalesce(original.bytes, response.bytes) as payload_bytes",
        "coalesce(original.digest, response.digest) as payload_digest",
        "response.type as record_type",
        "coalesce(response.refers_to, response.record_id) as stored_as",
        "size(requests) as n_requests",
    )
    captures = materialize(captures, "captures", n_pages := pages.count())
    responses = captures.where("record_type = 'response'")
    stored_pages = responses.groupBy("stored_as").agg(
        F.max("page_id").alias("stored_page")
    )
    return captures.join(
        materialize(stored_pages, "pages", n_pages), "stored_as", "left"
    ).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "if(record_type = 'revisit', stored_page, null) as refers_to",
        "n_requests",
    )


def stratified_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and stratifying by source."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id",
        (length(encode_utf8("text")).cast("long") + 1).alias("size"),
        crc32(encode_utf8("text")).alias("text_crc32"),
        "source",
    )
    sharded_df = sharding.assign_shards(
        documents, NUM_SHARDS, identity=("doc_id", "text_crc32")
    )
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
        "source",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def chunk_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's set of content-defined chunks, for use with `chunking.containment`."""
    fingerprint = chunking.fingerprint("text").alias("fingerprint")
    return read_table(spark, folder, "documents").select("doc_id", fingerprint)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 200-byte substrings and summarise each document's removed and kept bytes."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return repeats.remove_repeats(documents).select(
        "doc_id",
        length(encode_utf8("text")).cast("long").alias("n_bytes"),
        spans.total_length(col("spans")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    contamination_df = decontamination.find_contamination(
        read_table(spark, folder, "documents").select("doc_id", "text"),
        read_table(spark, folder, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = build_document_pieces(read_table(spark, folder, "documents"))
    return packing.pack_best_fit(pieces.drop("ids"), SEQUENCE_LENGTH)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's rule-based PII counts and all spans found by the rules or model."""

    def filter_by_kind(spans_col: str, kind: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"] == kind)

    def format_spans(spans_col: str) -> Column:
        by_kind = concat(*(filter_by_kind(spans_col, kind) for kind in PII_KINDS))
        entries = transform(
            by_kind, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    pii_df = pii.find_pii(
        read_table(spark, folder, "documents"), pii.default_model(spark)
    )
    return pii_df.withColumn(
        "base", F.filter("pii", lambda span: span["by_rule"])
    ).select(
        "doc_id",
        *(
            size(filter_by_kind("base", kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_KINDS
        ),
        sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("pii").alias("spans"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over the context limit."""
    vocabulary = tokenizing.Vocabulary.load(COUNTING_TOKENIZER)
    return tokenizing.count_tokens(
        read_table(spark, folder, "documents"), vocabulary
    ).select(
        "doc_id",
        length(encode_utf8("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model trained without the held-out fold."""
    statistics_df = compute_document_statistics(read_table(spark, folder, "documents"))
    model = train_quality_model(statistics_df, read_table(spark, folder, "labels"))
    scored_df = statistics_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        model.score(col("statistics")).alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def build_document_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit a sequence, and checksum each piece's token ids."""
    vocabulary = tokenizing.Vocabulary.load(PACKING_TOKENIZER)
    pieces = packing.split_into_pieces(
        documents, vocabulary, SEQUENCE_LENGTH, END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Compute document statistics, materialized so each downstream task needs only one worker."""
    statistics = quality.text_statistics("text").alias("statistics")
    return materialize(documents.select("doc_id", statistics), "statistics")


def train_quality_model(
    statistics_df: DataFrame, labels: DataFrame
) -> quality.QualityModel:
    """Fit the model on labelled documents outside the held-out fold, deduplicating the labels."""
    train_labels = labels.where(~_is_held_out()).select(
        "doc_id", col("quality").alias("label")
    )
    return quality.fit_quality_model(
        statistics_df.join(train_labels.distinct(), "doc_id")
    )


def _is_held_out() -> Column:
    """Return whether a document is in the evaluation fold (false if `doc_id` is null)."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)

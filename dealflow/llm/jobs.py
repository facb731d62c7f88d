"""Jobs that run each operator on a full corpus table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm import (
    chat,
    licenses,
    line_dedup,
    mixing,
    near_dedup,
    pieces,
    quality,
    token_counts,
    warc,
)
from dealflow.llm.neighbours import NeighbourIndex
from dealflow.llm.tables import read_corpus_table
from dealflow.sources.scratch import new_scratch_path
from dealflow.sources.warehouse import Warehouse

# Vocabulary files, relative to `TOKENIZER_DIR`.
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_RANKS = "byte_bpe_50k.tiktoken"

RECIPE = mixing.MixConfig(weights=(5, 2, 1), volume=1.5, max_epochs=2)
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20


def quality_verdicts(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite `quality_ledger` and `quality_ablation`, and return per-document metrics and filter results.

    `kept` is true if the document passes the standard policy; `base_failed` if it fails even the minimal policy.
    """
    catalog = Warehouse(spark, warehouse)
    docs = read_corpus_table(spark, data_dir, "documents")
    metrics = catalog.table("quality_ledger").replace(
        quality.compute_quality_metrics(docs)
    )
    catalog.table("quality_ablation").replace(quality.ablate(metrics).coalesce(1))
    return quality.apply_policy(metrics).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.MINIMAL.keeps()).alias("base_failed"),
        "kept",
        "failed_rules",
        "policy_version",
        "rejected_by",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses. The base columns cover only licenses mentioned by name."""
    return licenses.scan_licenses(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        F.col("n_mentions").alias("n_base"),
        F.col("first_mention").alias("first_word"),
        F.col("last_mention").alias("last_word"),
        F.array_join("named_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in at least ten documents; return per-document line counts and the remaining text's hash."""
    deduped = line_dedup.strip_shared_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under the production mix config."""
    plan = mixing.plan_mix(read_corpus_table(spark, data_dir, "documents"), RECIPE)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "start"
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece IDs and report whether they round-trip to the original text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.encode_documents(docs, PIECE_MODEL, verify=True).drop("text")


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write pages to WARC files in `folder` (shared scratch space by default) and list the resulting captures."""
    folder = folder or new_scratch_path(spark, "archives")
    warc.write_pages(read_corpus_table(spark, data_dir, "pages"), folder)
    captures = warc.list_captures(warc.read_chunks(spark, folder))
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with a loss mask and token count."""
    messages = chat.with_text_parts(read_corpus_table(spark, data_dir, "conversations"))
    return chat.format_conversations(messages, TOKEN_RANKS)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the `NUM_NEIGHBOURS` nearest neighbours of each embedding whose ID is a multiple of `QUERY_STRIDE`."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return NeighbourIndex(embeddings).search(
        embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0), NUM_NEIGHBOURS
    )


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and sentence. A token spanning two sentences counts in the one it overlaps most."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    counts = token_counts.count_section_tokens(
        docs, token_counts.sentence_lengths("text"), TOKEN_RANKS
    )
    return counts.select(
        "doc_id", "n_tokens", "n_crossing", "section_chars", "section_tokens"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, flagging each cluster's representative as `kept`."""
    clusters = near_dedup.duplicate_classes(
        read_corpus_table(spark, data_dir, "documents")
    )
    return clusters.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))

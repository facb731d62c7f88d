"""Five-stage pipeline that converts raw documents into token ids for a training mix.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last
preserve the document columns.

All columns are nullable. The first stage drops null and empty texts; later stages treat them as having no
words. Long texts are not truncated. Duplicate rows remain until the third stage deduplicates them, breaking
ties by lowest id. Extra columns pass through every stage, except that the last overwrites any named `ids` or
`n_tokens`. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from dealflow.llm.jobs import PIECE_MODEL, RECIPE
from dealflow.llm.line_dedup import LineDedupOptions, without_shared_lines
from dealflow.llm.mixing import mix_documents
from dealflow.llm.near_dedup import drop_near_duplicates
from dealflow.llm.pieces import encode_documents
from dealflow.llm.quality import filter_by_policy
from dealflow.llm.tables import read_corpus_table
from dealflow.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including null and empty ones."""
    return filter_by_policy(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by ten or more documents, keeping the first copy so heavily duplicated texts aren't lost."""
    return without_shared_lines(docs, LineDedupOptions(keep_first=True))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source to its word budget, returning one row per document for each epoch that includes it."""
    return mix_documents(docs, RECIPE)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, replacing `text` with `ids` and `n_tokens`."""
    return encode_documents(docs, PIECE_MODEL).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

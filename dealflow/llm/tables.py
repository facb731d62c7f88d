"""Corpus input tables. Each is stored as `NAME.parquet` in one data directory, with at least these columns.

documents      doc_id, text, source
embeddings     vec_id, embedding
pages          page_id, url, html
conversations  conv_id, turn, role, text
"""

from pyspark.sql import DataFrame, SparkSession

from dealflow.sources.inputs import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet, keeping all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))

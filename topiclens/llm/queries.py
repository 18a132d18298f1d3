"""Each operator over a folder of tables, with the parameters for production.

Every function takes the session and the folder (``<base_dir>/<table>.parquet``)
and returns the operator's result for every row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from topiclens.llm.boilerplate import remove_boilerplate, shared_lines
from topiclens.llm.decontamination import benchmark_leaks
from topiclens.llm.near_duplicates import near_duplicate_groups
from topiclens.llm.page_text import extract_pages
from topiclens.llm.personal_data import personal_data_report
from topiclens.llm.pieces import encode_documents
from topiclens.llm.shards import balanced_shards
from topiclens.llm.token_counts import token_counts
from topiclens.llm.web_archives import archive_pages


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def shingle_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles are at least 85 % the same."""
    return near_duplicate_groups(_table(spark, base_dir, "documents"), words=4, percent=85)


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document, with positions."""
    return personal_data_report(_table(spark, base_dir, "documents"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal size."""
    return balanced_shards(_table(spark, base_dir, "documents"), shards=16)


def lines_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the lines that many sites share."""
    return remove_boilerplate(_table(spark, base_dir, "documents"), removed_col="lines_removed")


def document_line_report(spark: SparkSession, base_dir: str, least_sites: int = 10) -> DataFrame:
    """Lines that many sites share, with the number of sites."""
    return shared_lines(_table(spark, base_dir, "documents"), least_sites)


def leaked_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain benchmark items, and which."""
    return benchmark_leaks(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(_table(spark, base_dir, "pages"))


def document_pieces(spark: SparkSession, base_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document as ids of a SentencePiece vocabulary; by default the merge
    model in the folder that ``TOKENIZER_DIR`` names."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(_table(spark, base_dir, "documents"), model_file)


def document_token_counts(spark: SparkSession, base_dir: str, model_file: str | None = None) -> DataFrame:
    """Number of tokens of every document in a SentencePiece vocabulary; by default
    the merge model in the folder that ``TOKENIZER_DIR`` names."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(_table(spark, base_dir, "documents"), model_file)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages, written to WARC archives and read back."""
    return archive_pages(_table(spark, base_dir, "pages"))

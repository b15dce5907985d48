"""Pipeline that converts raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last return
the columns of the ``documents`` table. See each operator for how it handles nulls, duplicates and other edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tickframe.llm.frames import WORD_PATTERN, AliasedFrame
from tickframe.llm.line_dedup import remove_repeated_chunks
from tickframe.llm.mixing import mix_sources
from tickframe.llm.near_dedup import drop_near_duplicates
from tickframe.llm.packing import pack_documents
from tickframe.llm.quality import filter_by_policy
from tickframe.llm.queries import TRAINING_MIXTURE, training_packing
from tickframe.llm.workers import configure_workers
from tickframe.sources.tables import read_table
from tickframe.storage import save, scratch, work_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including those with null or empty text."""
    return filter_by_policy(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line chunks. Recompute ``n_chars`` for modified documents and drop them if no words remain."""
    configure_workers(spark)
    aliased = AliasedFrame.of(docs)
    renamed_df = aliased.rows.withColumnsRenamed(
        {aliased.private(name): name for name in ("doc_id", "text")}
    )
    is_unchanged = col("n_removed_lines") == 0
    deduplicated_df = remove_repeated_chunks(renamed_df).filter(
        is_unchanged | col("text").rlike(WORD_PATTERN)
    )
    updated_columns = {
        name: when(is_unchanged, aliased[name]).otherwise(length("text").cast(dtype))
        for name, dtype in docs.dtypes
        if name == "n_chars"
    }
    return aliased.release(deduplicated_df, "doc_id", "text", **updated_columns)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Copies keep their ``doc_id``."""
    return mix_sources(docs, TRAINING_MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return the segments with their token ids and positions in the packed sequences."""
    return pack_documents(docs, training_packing())


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_folder(spark, name)
        with scratch(spark):
            docs = save(stage(spark, docs, sf_dir), path)
    return docs

"""Predefined corpus queries with the signature ``query(spark, data_dir)``. Each runs one operator on a full table."""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2

from tickframe.llm import quality
from tickframe.llm.embedding_dedup import CoverTreeIndex
from tickframe.llm.language import LanguageModel
from tickframe.llm.line_dedup import remove_repeated_chunks
from tickframe.llm.mixing import MixtureSettings, plan_mix
from tickframe.llm.near_dedup import find_near_duplicates
from tickframe.llm.packing import PackingSettings, pack_documents
from tickframe.llm.sharding import assign_shards
from tickframe.llm.substring_dedup import remove_repeated_passages
from tickframe.llm.toxicity import ClassifierChain
from tickframe.sources.tables import read_table
from tickframe.storage import materialize

SHARDS = 8


def alternating_weights(sources: Sequence[str | None]) -> dict[str | None, float]:
    return dict(zip(sources, cycle((3, 1, 2))))


TRAINING_MIXTURE = MixtureSettings(alternating_weights, total_share=1.5, max_epochs=2)


def training_packing(tokenizer_dir: str | None = None) -> PackingSettings:
    """Return settings for sequences of 1,024 byte-level tokens. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    return PackingSettings(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        end_id=2,
    )


def read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_cols
    )


def line_chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen multi-line chunks from each text and report the removed line ranges."""
    return remove_repeated_chunks(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity from its words and its predicted probability of being low quality (``junk``)."""
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", (col("quality") == 0).alias("junk"), "toxic"
    )
    predictions = ClassifierChain.fit(docs, labels, ["junk", "toxic"]).predict(docs)
    return predictions.select("doc_id", "toxic", "toxic_score", "junk_score")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's match count and connected component at a cosine similarity threshold of 0.95."""
    return CoverTreeIndex.build(read_table(spark, data_dir, "embeddings")).duplicates(
        cosine=0.95
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture."""
    plan = plan_mix(read_documents(spark, data_dir, "source"), TRAINING_MIXTURE)
    sampled_words = col("size") * col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents, returning word counts and a hash of the remaining text."""
    deduped_df = remove_repeated_passages(read_documents(spark, data_dir))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity threshold of 75% over five-word shingles."""
    return find_near_duplicates(read_documents(spark, data_dir))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        quality.evaluate_rules(read_documents(spark, data_dir)).drop("text"),
        "quality-ledger",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, and results under the base and standard policies."""
    base_failed = quality.BASE_POLICY.violations(col("failed_rules")) != 0
    return quality.apply_policy(quality_ledger(spark, data_dir)).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *(base_failed.alias("base_failed"), "kept", "failed_rules", "policy"),
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how adding or removing each quality rule affects the documents and words kept by the standard policy."""
    return quality.ablate_rules(quality_ledger(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained on the 75% of documents that are not ``held_out``."""
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    docs = read_documents(spark, data_dir, "lang")
    predictions = LanguageModel.fit(docs.filter(~held_out)).predict(docs.drop("lang"))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    pieces = pack_documents(read_documents(spark, data_dir), training_packing())
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, keeping identical texts in the same shard."""
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    sharded_df = assign_shards(
        read_documents(spark, data_dir).withColumn("text_crc32", checksum),
        shards=SHARDS,
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )

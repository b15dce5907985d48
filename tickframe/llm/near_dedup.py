"""Detect near-duplicate documents using word shingles, SetSketch, LSH banding and exact Jaccard verification.

Documents with identical word sequences are first deduplicated into one node. Nodes that share an LSH bucket and
pass a likelihood-based similarity filter form candidate clusters. Each cluster's texts are then fetched once and
matched on their exact shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    substring,
    xxhash64,
)

from tickframe.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    slice_text_batches,
    to_binary,
)
from tickframe.llm.components import get_min_component_ids
from tickframe.llm.frames import DOC_KEYS, AliasedFrame
from tickframe.llm.set_sketch import REGISTER_DTYPE, estimate_similarity, sketch_sets
from tickframe.llm.tiles import Test, components_within_groups
from tickframe.llm.words import TokenizedTexts, hash_pairs, number_pairs, windows
from tickframe.llm.workers import configure_workers
from tickframe.operators.lookup import Lookup
from tickframe.storage import materialize

TEXT_BYTES_PER_TILE = 3 << 20
SHINGLES_PER_PRODUCT = 2048


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for near-duplicate matching.

    Two documents match when their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    With the default bands, LSH misses a pair at the threshold with probability 5e-6, and a pair at 80% similarity
    with probability 5e-8. A pair remains a candidate if its estimated similarity is no more than ``margin`` standard
    errors below the threshold.
    """

    width: int = 5
    percent: int = 75
    bands: int = 32
    band_registers: int = 4
    margin: float = 5.0
    tile_rows: int = 1024

    def __post_init__(self) -> None:
        if (
            min(
                self.width,
                self.percent,
                self.bands,
                self.band_registers,
                self.tile_rows,
            )
            < 1
            or self.percent > 100
        ):
            raise ValueError("all settings must be positive, and percent at most 100")

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    def plausible(self, table: pa.Table) -> Test:
        """Return a pairwise predicate that filters candidates by the similarity estimated from their sketches."""
        registers = from_binary(table["registers"], REGISTER_DTYPE)[0].reshape(
            len(table), -1
        )
        sizes = table["n_shingles"].to_numpy()
        threshold = self.percent / 100
        min_similarity = threshold - self.margin * math.sqrt(
            threshold * (1 - threshold) / self.registers
        )

        def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            right_registers, masks = registers[right], []
            for start in range(0, len(left), 16):
                rows = left[start : start + 16, None]
                frac_greater = (registers[rows] > right_registers).sum(
                    axis=2, dtype=np.uint16
                ) / self.registers
                frac_less = (registers[rows] < right_registers).sum(
                    axis=2, dtype=np.uint16
                ) / self.registers
                masks.append(
                    estimate_similarity(
                        frac_greater, frac_less, sizes[rows], sizes[right]
                    )
                    >= min_similarity
                )
            return np.concatenate(masks)

        return is_candidate

    def confirmed(self, table: pa.Table) -> Test:
        """Return a pairwise predicate that verifies Jaccard similarity on the full texts.

        Shingles are dictionary-encoded rather than hashed, so the result is exact.
        """
        words = TokenizedTexts.of(pc.ascii_lower(table["text"]))
        codes = words.values.dictionary_encode().indices.to_numpy() + 1
        shingles, offsets = self.shingles(codes, words.bounds, number_pairs)
        shingles, doc_indices = np.divmod(
            _distinct(
                shingles.astype(np.int64) * len(table) + offsets_to_segment_ids(offsets)
            ),
            len(table),
        )
        sizes = np.bincount(doc_indices, minlength=len(table))
        # Only shingles in two or more texts can be in an intersection; each gets a column in the incidence matrix.
        doc_freqs = np.diff(run_offsets(shingles))
        doc_indices = doc_indices[np.repeat(doc_freqs > 1, doc_freqs)]
        columns = offsets_to_segment_ids(sizes_to_offsets(doc_freqs[doc_freqs > 1]))

        def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            intersection_sizes = np.zeros((len(left), len(right)), np.int64)
            for start, end in pairwise(run_offsets(columns // SHINGLES_PER_PRODUCT)):
                incidence = np.zeros(
                    (len(table), columns[end - 1] - columns[start] + 1), np.float32
                )
                incidence[
                    doc_indices[start:end], columns[start:end] - columns[start]
                ] = 1
                intersection_sizes += (incidence[left] @ incidence[right].T).astype(
                    np.int64
                )
            return 100 * intersection_sizes >= self.percent * (
                sizes[left, None] + sizes[right] - intersection_sizes
            )

        return is_match

    def shingles(
        self, codes: np.ndarray, offsets: np.ndarray, combine: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingles, including duplicates, and their per-text offsets.

        A non-empty text with fewer than ``width`` words is zero-padded to form one shingle.
        """
        sizes = np.diff(offsets)
        padded_offsets = sizes_to_offsets(
            np.where(sizes > 0, np.maximum(sizes, self.width), 0)
        )
        padded = np.zeros(padded_offsets[-1], codes.dtype)
        padded[concat_ranges(padded_offsets[:-1], sizes)] = codes
        shingles, _, shingle_offsets = windows(
            padded, padded_offsets, self.width, combine
        )
        return shingles, shingle_offsets


def find_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the component)
    and ``kept``.

    Only ASCII letters are lowercased. A text shorter than the shingle width forms one shingle. Null and blank texts
    have no shingles and never match. Matching is by text, so duplicate rows get identical results and rows that only
    share an id are unrelated. A row with a null id is matched normally, but is kept only if all ids in its component
    are null and it has the lowest text hash. Other columns are ignored. Empty input returns no rows.
    """
    return _flag_duplicates(AliasedFrame.of(docs), settings).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the lowest id in each component, unchanged, breaking ties by lowest text hash."""
    aliased = AliasedFrame.of(docs)
    key_counts = (
        _flag_duplicates(aliased, settings).groupBy(*DOC_KEYS, "is_first").count()
    )
    duplicate_keys = Lookup.of(
        key_counts.filter("NOT is_first OR count > 1").select(*DOC_KEYS, "is_first")
    )
    df = aliased.identified()
    deduped_df = df.join(
        duplicate_keys.table.filter("is_first"), list(DOC_KEYS), "semi"
    ).dropDuplicates(list(DOC_KEYS))
    unique_df = duplicate_keys.attach(df, DOC_KEYS, "anti")
    return aliased.release(
        unique_df
        if duplicate_keys.table.filter("is_first").isEmpty()
        else unique_df.union(deduped_df)
    )


def _flag_duplicates(aliased: AliasedFrame, settings: SimilaritySettings) -> DataFrame:
    configure_workers(aliased.rows.sparkSession)
    texts = aliased.identified().select(
        *DOC_KEYS, aliased["doc_id"].cast("long").alias("doc_id"), aliased["text"]
    )
    texts = texts.toDF(*DOC_KEYS, "doc_id", "text")
    sketches = materialize(_compute_sketches(texts, settings), "set-sketches")
    first_copy = F.min(
        struct(struct(*DOC_KEYS, "doc_id").alias("least_id"), "n_shingles", "registers")
    )
    distinct_sketches = (
        sketches.filter("n_shingles > 0")
        .groupBy("wording")
        .agg(first_copy.alias("first"))
    )
    # Materialize the generated node ids so they stay stable if a downstream task is retried.
    nodes = materialize(
        distinct_sketches.select(
            "wording", "first.*", monotonically_increasing_id().alias("node")
        ),
        "nodes",
    )

    clusters = components_within_groups(
        _get_lsh_bucket_members(nodes, settings), settings.plausible
    )
    components = components_within_groups(
        _fetch_cluster_texts(texts, nodes, clusters, settings), settings.confirmed
    )

    labeled_nodes = nodes.join(get_min_component_ids(nodes, components), "node", "left")
    canonical_df = materialize(
        labeled_nodes.select(
            "wording", coalesce("component_id", "least_id").alias("first")
        ),
        "firsts",
    )
    row_key = struct(*DOC_KEYS, "doc_id")
    canonical_key = coalesce("first", row_key)
    is_canonical = (canonical_key.doc_rank == col("doc_rank")) & (
        canonical_key.text_hash == col("text_hash")
    )
    return sketches.join(canonical_df, "wording", "left").withColumns(
        {
            "component_id": canonical_key.doc_id,
            "is_first": is_canonical,
            "kept": coalesce(canonical_key.doc_id == row_key.doc_id, is_canonical),
        }
    )


def _compute_sketches(texts: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Compute each row's sketch registers, distinct shingle count and 128-bit word sequence digest (``wording``)."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, "text"):
            words = TokenizedTexts.of(pc.ascii_lower(batch["text"]))
            fingerprints = words.fingerprints()
            digests = [
                xxhash.xxh3_128_digest(text.tobytes())
                for text in np.split(fingerprints, words.bounds[1:-1])
            ]
            shingles, offsets = settings.shingles(
                fingerprints[:, 0], words.bounds, hash_pairs
            )
            sizes = [
                len(_distinct(shingles[start:end])) for start, end in pairwise(offsets)
            ]
            registers = to_binary(
                sketch_sets(shingles, offsets, settings.registers),
                np.arange(len(offsets)),
            )
            batch = batch.drop_columns("text").append_column(
                "wording", pa.array(digests, pa.binary())
            )
            yield batch.append_column(
                "n_shingles", pa.array(sizes, pa.int64())
            ).append_column("registers", registers)

    schema = "doc_rank long, text_hash long, doc_id long, wording binary, n_shingles long, registers binary"
    return texts.mapInArrow(sketch_batches, schema)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _get_lsh_bucket_members(
    nodes: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return the sketches in each LSH bucket with two or more nodes. Buckets with identical members form one group."""
    band_bytes = settings.band_registers * REGISTER_DTYPE.itemsize
    starts = range(1, settings.bands * band_bytes, band_bytes)
    bands = array(
        *(
            xxhash64(lit(start), substring("registers", start, band_bytes))
            for start in starts
        )
    )
    node_buckets = nodes.select("node", explode(bands).alias("bucket"))
    buckets = node_buckets.groupBy("bucket").agg(
        count("*").alias("size"), bit_xor(xxhash64("node")).alias("group")
    )
    shared_buckets = materialize(
        buckets.filter("size > 1").select("bucket", "group"), "shared-buckets"
    )
    groups = (
        node_buckets.join(shared_buckets.hint("merge"), "bucket")
        .groupBy("node")
        .agg(collect_set("group").alias("groups"))
    )
    load = lit(1 / settings.tile_rows).alias("load")
    members = nodes.join(groups.hint("merge"), "node")
    return members.select(
        explode("groups").alias("group"), "node", load, "n_shingles", "registers"
    )


def _fetch_cluster_texts(
    texts: DataFrame,
    nodes: DataFrame,
    clusters: DataFrame,
    settings: SimilaritySettings,
) -> DataFrame:
    cluster_lookup = Lookup.of(
        nodes.join(clusters, "node")
        .select("least_id.*", *clusters.columns)
        .drop("doc_id")
    )
    cluster_texts = (
        cluster_lookup.attach(texts, DOC_KEYS)
        .select("component", "node", "text")
        .distinct()
    )
    byte_load = least(octet_length("text") / TEXT_BYTES_PER_TILE, lit(1.0))
    return cluster_texts.toDF("group", "node", "text").withColumn(
        "load", greatest(byte_load, lit(1 / settings.tile_rows))
    )

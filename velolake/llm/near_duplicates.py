"""Cluster near-duplicate documents with HyperMinHash, verifying matches on full shingle sets.

1. Documents with identical shingle sets are linked to the lowest id, which represents them all.
2. The remaining documents' registers are split into LSH bands. Documents that match in a band
   share a *bucket*.
3. Each document is assigned a *hub*: the best-connected document that it shares a bucket with. A
   hub's documents are compared in blocks, with the hub replicated to each. This connects all
   documents that link to their hub in linear time, regardless of cluster size. If the rest contain
   another large cluster, one of its documents becomes their hub and the step is repeated.
4. A hub's documents form a *family* that is now resolved, except for its unmatched documents
   (`strays`): those that did not link to the hub and were split across blocks. The remaining
   *candidates*, also compared in blocks, are documents that share a bucket but not a resolved
   family. These mostly share only boilerplate, so those with too much text found in no other
   candidate are pruned first. The shingle sets of all other documents are not shuffled again.

Within a block, sketches filter out most pairs and the rest are verified on their full sets. Pairs
that are already connected are skipped, and a block returns at most one edge per document.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    struct,
)

from velolake.graph.components import connected_components
from velolake.llm.arrays import (
    to_binary_column,
    lengths_to_bounds,
    flatten,
    flatten_bytes,
    list_sums,
    concat_ranges,
    mix64,
)
from velolake.llm.frames import (
    IntermediateTables,
    replicate_to_tiles,
    map_tiles,
    deduplicate_by_id,
    store_result,
    text_or_empty,
)
from velolake.llm.hyperminhash import (
    REGISTER,
    REGISTERS,
    estimate_jaccard,
    registers_per_band,
    build_shingle_sets,
    sketch_sets,
)
from velolake.llm.words import rebatch_by_bytes
from velolake.operators.skew import lookup_join, salted_join

BLOCK_SHINGLES = 1 << 20
# Per-document overhead, in shingles, so that the block size also limits the row count.
_ROW_SHINGLES = 1024
# Minimum blocks that unmatched clusters must fill to get a new hub, and maximum number of passes.
_REGROUPED_BLOCKS, _HUB_PASSES = 8, 10
# A pair is verified unless its estimate is this many standard errors below the threshold.
_ESTIMATE_MARGIN = 5
# Target blocks per slice when counting candidates' shingles, and maximum number of slices.
_SLICE_BLOCKS, _SLICES = 8, 8


def _compute_sketches(
    texts: DataFrame, shingle_words: int, with_sets: bool = False
) -> DataFrame:
    """Compute each text's `n_shingles`, `registers`, and `shingles` or 128-bit `fingerprint`."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            shingles, bounds = build_shingle_sets(batch["text"], shingle_words)
            row_offsets = np.arange(len(bounds))
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(bounds),
                "registers": to_binary_column(
                    sketch_sets(shingles, bounds).ravel(), row_offsets * REGISTERS
                ),
            }
            if with_sets:
                columns["shingles"] = pa.ListArray.from_arrays(
                    bounds, shingles.view(np.int64)
                )
            else:
                sums = [
                    list_sums(hashes, bounds, np.uint64)
                    for hashes in (shingles, mix64(shingles))
                ]
                columns["fingerprint"] = to_binary_column(
                    np.column_stack(sums).ravel(), row_offsets * 2
                )
            yield pa.record_batch(columns)

    set_field = "shingles array<long>" if with_sets else "fingerprint binary"
    return texts.mapInArrow(
        sketch_batches, f"doc_id long, n_shingles long, registers binary, {set_field}"
    )


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each duplicate document to the lowest id (`first`) with the same shingle set."""
    duplicate_groups = (
        sketches.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    ids = sketches.select("fingerprint", "doc_id")
    duplicates = salted_join(ids, duplicate_groups, ["fingerprint"], "inner").filter(
        "doc_id <> first"
    )
    return duplicates.select("doc_id", "first")


def _find_candidate_buckets(sketches: DataFrame, band_registers: int) -> DataFrame:
    """Return the members of each LSH `bucket` with at least two documents.

    A document's `reach` is the total size of those buckets that contain it.
    """
    band_bytes = band_registers * REGISTER.itemsize
    bands = [
        f"xxhash64({band}, substring(registers, {band * band_bytes + 1}, {band_bytes}))"
        for band in range(REGISTERS // band_registers)
    ]
    members = sketches.selectExpr(
        "doc_id", f"explode(array({', '.join(bands)})) AS bucket"
    )
    shared_buckets = members.groupBy("bucket").count().filter("count > 1")
    total_bucket_size = F.sum("count").over(Window.partitionBy("doc_id")).alias("reach")
    return salted_join(members, shared_buckets, ["bucket"], "inner").select(
        "bucket", "doc_id", total_bucket_size
    )


def _assign_hubs(members: DataFrame) -> DataFrame:
    leaders = members.groupBy("bucket").agg(
        F.max(struct("reach", "doc_id")).alias("leader")
    )
    with_leaders = salted_join(members, leaders, ["bucket"], "inner")
    return with_leaders.groupBy("doc_id").agg(F.max("leader")["doc_id"].alias("hub"))


def _filter_multi_group_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key occurs in more than one comparison group (`party`)."""
    key_flags = rows.groupBy(key).agg(expr("min(party) <> max(party) AS several"))
    return salted_join(rows, key_flags.filter("several"), [key], "left_semi")


def _cluster_tile(tile: pa.Table, threshold: Fraction, across_only: bool) -> pa.Table:
    """Cluster a tile by verified matches, mapping each document to its representative (`first`).

    Rows flagged `is_visitor` take precedence as representatives. With `across_only`, only pairs of
    a flagged and an unflagged row are compared.
    """
    tile = tile.sort_by([("is_visitor", "descending"), ("doc_id", "ascending")])
    num_probe_rows = np.count_nonzero(tile["is_visitor"].to_numpy())
    sketches = flatten_bytes(tile["registers"])[0].view(REGISTER).reshape(-1, REGISTERS)
    hashes, bounds = flatten(tile["shingles"])
    sizes = np.diff(bounds)
    unique_hashes, shingle_ids = np.unique(hashes, return_inverse=True)
    in_current_row = np.zeros(len(unique_hashes), bool)
    min_similarity = float(threshold)

    def filter_by_estimate(row: int, candidates: np.ndarray) -> np.ndarray:
        estimate, trials = estimate_jaccard(
            sketches[row], sizes[row], sketches[candidates], sizes[candidates]
        )
        std_error = np.sqrt(min_similarity * (1 - min_similarity) / trials)
        return candidates[
            estimate + _ESTIMATE_MARGIN * std_error + 1 / trials >= min_similarity
        ]

    def verify_matches(row: int, candidates: np.ndarray) -> np.ndarray:
        row_shingles = shingle_ids[bounds[row] : bounds[row + 1]]
        in_current_row[row_shingles] = True
        hits = in_current_row[
            shingle_ids[concat_ranges(bounds[candidates], sizes[candidates])]
        ]
        in_current_row[row_shingles] = False
        intersection = list_sums(hits, lengths_to_bounds(sizes[candidates]))
        union = sizes[row] + sizes[candidates] - intersection
        return candidates[
            intersection * threshold.denominator >= union * threshold.numerator
        ]

    labels = np.arange(len(tile))
    for row in range(num_probe_rows if across_only else len(tile) - 1):
        start = num_probe_rows if across_only else row + 1
        unconnected = start + np.flatnonzero(labels[start:] != labels[row])
        if len(unconnected) and len(
            matches := verify_matches(row, filter_by_estimate(row, unconnected))
        ):
            labels_to_merge = labels[np.append(matches, row)]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    ids = tile["doc_id"]
    return pa.table({"doc_id": ids, "first": ids.take(labels)})


class _TileComparator:
    """Compares documents in tiles using their materialized shingle sets."""

    def __init__(
        self,
        tables: IntermediateTables,
        shingle_sets: DataFrame,
        threshold: float,
        block_shingles: int,
    ):
        self._steps, self._sets = tables, shingle_sets
        self._threshold = Fraction(threshold).limit_denominator()
        self._block_rows = block_shingles / _ROW_SHINGLES
        self._slice_shingles = block_shingles * _SLICE_BLOCKS
        self._blocks = least(
            (col("n_shingles") + _ROW_SHINGLES) / block_shingles, lit(1)
        )

    def _tiles(self, assignments: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Build tiles, joining the shingle sets last so only ids are partitioned and counted."""
        tiles = replicate_to_tiles(
            self._steps, assignments, "doc_id", self._blocks
        ).drop("n_shingles")
        return tiles.join(shingle_sets, "doc_id")

    def _around(self, hubs: DataFrame) -> DataFrame:
        """Cluster each hub's documents block by block.

        Returns each document's `hub`, its representative within the block (`first`), and whether
        it failed to link to a hub whose documents span several blocks (`strays`).
        """
        threshold = self._threshold

        def cluster_hub_tile(tile: pa.Table) -> pa.Table:
            clustered = _cluster_tile(tile, threshold, across_only=False)
            hub = clustered["doc_id"][0].as_py()
            members = clustered.slice(1)
            is_unmatched = (members["first"].to_numpy() != hub) & tile["is_split"][
                0
            ].as_py()
            members = members.append_column("hub", pa.repeat(hub, len(members)))
            return members.append_column("strays", pa.array(is_unmatched))

        members = hubs.join(self._sets, "doc_id").selectExpr(
            "hub AS cell", "doc_id", "n_shingles"
        )
        hub_rows = (
            hubs.select("hub")
            .distinct()
            .selectExpr("hub", "hub AS doc_id", "0L", "true")
        )
        assignments = members.withColumn("is_visitor", lit(False)).union(hub_rows)
        schema = "doc_id long, first long, hub long, strays boolean"
        return map_tiles(self._tiles(assignments, self._sets), cluster_hub_tile, schema)

    def _next_hubs(self, clustered: DataFrame) -> DataFrame:
        """For each hub with large unmatched clusters, select a `next_hub` from the largest."""
        cluster_sizes = clustered.filter("strays").groupBy("hub", "first").count()
        return (
            cluster_sizes.filter(col("count") > 1 + self._block_rows / 20)
            .groupBy("hub")
            .agg(
                expr("max((count, first)).first AS next_hub"),
                F.sum("count").alias("grouped"),
            )
            .filter(col("grouped") >= _REGROUPED_BLOCKS * self._block_rows)
        )

    def _reunited(self, families: DataFrame) -> DataFrame:
        """Merge each large connected component that is split across hubs into a single family."""
        edges = families.selectExpr("doc_id AS src", "first AS dst")
        components = connected_components(
            families.withColumn("node", col("doc_id")), edges
        )
        large_components = (
            components.groupBy("component")
            .count()
            .filter(col("count") > self._block_rows)
        )
        merged_family = "struct(component AS hub, false AS strays, 0 AS turn)"
        with_counts = lookup_join(
            components, self._steps.store(large_components), ["component"], "left"
        )
        return with_counts.selectExpr(
            "doc_id", "first", f"IF(count > 0, {merged_family}, family) AS family"
        )

    def families(self, hubs: DataFrame) -> DataFrame:
        """Return each document with its current representative (`first`) and its `family`."""
        finalized = []
        for iteration in range(1, _HUB_PASSES + 1):
            clustered = self._steps.store(self._around(hubs))
            columns = [
                "doc_id",
                "first",
                f"struct(hub, strays, {iteration} AS turn) AS family",
            ]
            next_hubs = self._next_hubs(clustered)
            if iteration == _HUB_PASSES or next_hubs.isEmpty():
                families = reduce(
                    DataFrame.union, finalized, clustered.selectExpr(*columns)
                )
                return (
                    self._steps.store(self._reunited(families))
                    if finalized
                    else families
                )
            with_next_hub = lookup_join(
                clustered, self._steps.store(next_hubs), ["hub"], "left"
            )
            is_reassigned = expr("strays AND next_hub IS NOT NULL")
            finalized.append(with_next_hub.filter(~is_reassigned).selectExpr(*columns))
            hubs = with_next_hub.filter(is_reassigned).selectExpr(
                "doc_id", "next_hub AS hub"
            )

    def _with_prospects(self, candidates: DataFrame) -> DataFrame:
        """Return the ids of candidates that share enough shingles with all other groups combined.

        Exploded shingles take many times the space of their text, so they are counted one hash
        slice at a time, and each slice's shuffle files are removed before the next one starts.
        """
        doc_cols = ["doc_id", "n_shingles"]
        threshold = self._threshold
        total_shingles = candidates.agg(F.sum("n_shingles")).first()[0]
        if not total_shingles:
            return candidates.select("doc_id")
        num_slices = min(math.ceil(total_shingles / self._slice_shingles), _SLICES)
        exploded = candidates.select(
            *doc_cols, "party", explode("shingles").alias("shingle")
        )
        counts = []
        for slice_id in range(num_slices):
            shared = _filter_multi_group_keys(
                exploded.filter(pmod("shingle", lit(num_slices)) == slice_id), "shingle"
            )
            counts.append(self._steps.store(shared.groupBy(*doc_cols).count()))
        return (
            reduce(DataFrame.union, counts)
            .groupBy(*doc_cols)
            .agg(F.sum("count").alias("shared"))
            .filter(
                f"shared * {threshold.denominator} >= n_shingles * {threshold.numerator}"
            )
            .select("doc_id")
        )

    def between_families(self, families: DataFrame, members: DataFrame) -> DataFrame:
        """Return edges connecting similar documents that share a bucket but no resolved family."""
        threshold = self._threshold
        store = self._steps.store
        # A resolved family is one comparison group; each unmatched document forms its own.
        group_key = expr("xxhash64(family, IF(family.strays, doc_id, NULL)) AS party")
        group_members = members.join(families, "doc_id").select(
            "bucket", "doc_id", "family", group_key
        )
        multi_group_buckets = store(_filter_multi_group_keys(group_members, "bucket"))
        candidate_ids = store(multi_group_buckets.select("doc_id", "party").distinct())
        candidates = store(lookup_join(self._sets, candidate_ids, ["doc_id"]))
        eligible_ids = store(self._with_prospects(candidates))
        shingle_sets = lookup_join(
            candidates.drop("party"), eligible_ids, ["doc_id"], "left_semi"
        )
        eligible_members = multi_group_buckets.join(
            eligible_ids, "doc_id", "left_semi"
        ).drop("party")
        bucket_families = eligible_members.selectExpr(
            "bucket", "family AS other"
        ).distinct()
        sides_expr = """CASE
            WHEN family <> other THEN array(family < other)
            WHEN family.strays THEN array(true, false) END"""
        assignments = (
            salted_join(eligible_members, bucket_families, ["bucket"], "inner")
            .select("doc_id", "family", "other")
            .distinct()
            .selectExpr(
                "xxhash64(least(family, other), greatest(family, other)) AS cell",
                "doc_id",
                f"explode({sides_expr}) AS is_visitor",
            )
            .join(shingle_sets.select("doc_id", "n_shingles"), "doc_id")
        )
        return map_tiles(
            self._tiles(store(assignments), shingle_sets),
            lambda tile: _cluster_tile(tile, threshold, across_only=True),
            "doc_id long, first long",
        )


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-4,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near duplicates, returning `n_shingles`, `component_id` and `kept` per `doc_id`.

    Documents are linked if the Jaccard similarity of their word shingles, after lowercasing A-Z,
    is at least `threshold`. Each cluster is a connected component, identified by its lowest id,
    which is the document kept. There are no false positives. A pair exactly at the threshold is
    missed with a probability of about `miss_rate`, and more similar pairs far less often. A task
    holds two blocks of about `block_shingles`; the block size affects only the execution plan.

    Text that is null or has no words yields no shingles and forms a singleton cluster. Rows with a
    null id are excluded. Rows that share an id are treated as one document, using the text that
    sorts first. Other columns are ignored.
    """
    texts = deduplicate_by_id(docs, "doc_id", "text")
    texts = texts.select(texts["doc_id"].cast("long"), text_or_empty("text"))
    with IntermediateTables() as tables:
        sketches = tables.store(_compute_sketches(texts, shingle_words))
        non_empty = sketches.filter("n_shingles > 0")
        exact_duplicates = tables.store(_find_exact_duplicates(non_empty))
        distinct = lookup_join(
            non_empty, exact_duplicates.select("doc_id"), ["doc_id"], "left_anti"
        )
        members = tables.store(
            _find_candidate_buckets(distinct, registers_per_band(threshold, miss_rate))
        )
        hubs = tables.store(_assign_hubs(members))
        candidates = lookup_join(texts, hubs.select("doc_id"), ["doc_id"], "left_semi")
        shingle_sets = tables.store(_compute_sketches(candidates, shingle_words, True))

        comparator = _TileComparator(tables, shingle_sets, threshold, block_shingles)
        families = comparator.families(hubs)
        edges = exact_duplicates
        for matches in (families, comparator.between_families(families, members)):
            edges = edges.union(matches.select("doc_id", "first"))
        nodes = sketches.selectExpr("doc_id AS node", "n_shingles")
        components = connected_components(nodes, edges.toDF("src", "dst").distinct())
        clusters = components.selectExpr(
            "node AS doc_id", "n_shingles", "component AS component_id"
        )
        return store_result(clusters.withColumn("kept", expr("doc_id = component_id")))


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Keep one row per `near_duplicate_classes` cluster, plus all rows with a null id."""
    kept_ids = near_duplicate_classes(docs, threshold).filter("kept").select("doc_id")
    docs_with_id = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", struct("*").alias("doc")
    )
    dedup_window = Window.partitionBy("doc_id").orderBy(asc_nulls_last("doc.text"))
    # Deduplicate before the join, so each task drops duplicate ids ahead of the single shuffle.
    deduplicated = docs_with_id.withColumn(
        "copy", row_number().over(dedup_window)
    ).filter("copy = 1")
    representatives = deduplicated.join(kept_ids, "doc_id", "left_semi").select("doc.*")
    return representatives.union(docs.filter("doc_id IS NULL"))

"""Verify LSH candidates and group the matches into connected components.

A bucket of ``n`` texts becomes a star graph of ``n`` edges from its centre. Two texts in the same
bucket belong to the same star, but may match each other without matching the centre. Each star is
therefore verified as a whole: its texts are shuffled once into bounded-size blocks, and a task
emits at most one edge per text instead of every pair. The blocks of an oversized star almost always
merge into one component. Members outside that component are then compared against the other
blocks, so no match is missed.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    least,
    length,
    lit,
    mode,
    pmod,
    sequence,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm import arrays
from tillhouse.llm.buckets import build_star_edges
from tillhouse.llm.frames import (
    Batches,
    digest,
    map_batches,
    with_join_hint,
    get_shuffle_partitions,
    store,
)
from tillhouse.llm.jaccard import find_similarity_components
from tillhouse.llm.shingles import ShingleStrategy, deduplicate_shingles
from tillhouse.operators.components import non_root_components
from tillhouse.operators.joins import lookup_join

# Fixed overhead added to each text's size, so that blocks of very short texts stay bounded too.
_BYTES_PER_TEXT = 200
_SLICE_BYTES = 1 << 17
_TILE_KEYS = ("centre", "block", "lane")


def find_verified_components(
    buckets: DataFrame,
    texts: DataFrame,
    shingler: ShingleStrategy,
    threshold: float,
    block_bytes: int,
) -> DataFrame:
    """Map each non-root text's ``digest`` to its ``component``, the smallest connected digest.

    ``buckets`` holds the shared LSH buckets, and ``texts`` holds the ``handle`` and ``text`` of
    their members, with duplicates allowed. A handle collision only makes texts candidates.
    Each task holds the shingle sets for about ``block_bytes`` of text, or twice that in the
    cross-block pass. The block size is reduced if it exceeds the average candidate bytes per task.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The similarity threshold must be above 0 and at most 1.")
    min_jaccard = Fraction(str(threshold))
    candidates = store(_candidates(build_star_edges(buckets), texts), "candidates")
    members = candidates.withColumn("centre", explode("centres"))
    task_bytes = (
        members.agg(F.sum("weight")).first()[0] or 0
    ) // get_shuffle_partitions(members)
    block_bytes = min(block_bytes, max(task_bytes, _SLICE_BYTES))
    oversized_stars = store(
        _compute_partition_counts(members, "blocks", block_bytes).filter("blocks > 1"),
        "crowded",
    )
    assignments = _assign_blocks(members, with_join_hint(oversized_stars))
    components = _compute_components(
        _links(assignments.withColumn("lane", lit(0)), shingler, min_jaccard)
    )
    if oversized_stars.isEmpty():
        return components

    assignments = assignments.filter("blocks > 1 AND NOT is_centre")
    unmatched = store(_find_unmatched_members(assignments, components), "strays")
    lane_counts = store(
        _compute_partition_counts(unmatched, "lanes", block_bytes), "lanes"
    )
    if not lane_counts.filter("lanes > 1").isEmpty():
        isolated = _find_isolated_members(assignments, shingler, min_jaccard)
        unmatched = store(
            unmatched.join(isolated, ["handle", "tag"], "left_anti"), "strays"
        )
        lane_counts = store(
            _compute_partition_counts(unmatched, "lanes", block_bytes), "lanes"
        )
    if lane_counts.isEmpty():
        return components
    unmatched_texts = unmatched.join(candidates.select("digest", "text"), "digest")
    tiles = _pair_lanes_with_blocks(
        assignments, unmatched_texts, with_join_hint(lane_counts)
    )
    return _compute_components(components.union(_links(tiles, shingler, min_jaccard)))


def _compute_components(edges: DataFrame) -> DataFrame:
    return non_root_components(edges).toDF("digest", "component")


def _candidates(edges: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct candidate text with the ``centres`` of its stars, at most one per band.

    ``tag`` is a secondary hash used alongside the handle.
    """
    edges_and_texts = edges.unionByName(
        texts.select("handle", col("text").cast("binary")), allowMissingColumns=True
    )
    return (
        edges_and_texts.groupBy("handle")
        .agg(collect_set("centre").alias("centres"), collect_set("text").alias("texts"))
        .filter("size(centres) > 0")
        .select("handle", "centres", explode("texts").alias("text"))
        .withColumn("digest", digest("text"))
        .withColumns(
            {"tag": xxhash64("digest"), "weight": length("text") + _BYTES_PER_TEXT}
        )
    )


def _assign_blocks(members: DataFrame, oversized_stars: DataFrame) -> DataFrame:
    """Hash-partition each star's texts into its ``blocks``, replicating the centre to each one."""
    df = (
        members.drop("centres")
        .join(oversized_stars, "centre", "left")
        .fillna({"blocks": 1})
    )
    is_centre = col("handle") == col("centre")
    block_ids = when(is_centre, _index_sequence("blocks")).otherwise(
        array(pmod("tag", "blocks"))
    )
    return df.withColumn("is_centre", is_centre).withColumn("block", explode(block_ids))


def _links(
    assignments: DataFrame, shingler: ShingleStrategy, threshold: Fraction
) -> DataFrame:
    """Return an edge from each non-root text to the ``root`` of its component within a tile."""

    def verify_tiles(batches: Batches) -> Iterator[tuple]:
        for batch in _batch_by_tile(batches):
            codes, offsets = deduplicate_shingles(*shingler.codes(batch["text"]))
            shingle_sets = [
                codes[start:end] for start, end in pairwise(offsets.tolist())
            ]
            roots = [
                start + root
                for start, end in pairwise(_tile_offsets(batch).tolist())
                for root in find_similarity_components(
                    shingle_sets[start:end], threshold
                )
            ]
            non_roots = np.flatnonzero(np.arange(len(roots)) != roots)
            yield batch["digest"].take(non_roots), batch["digest"].take(roots).take(
                non_roots
            )

    tiles = (
        assignments.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, desc("is_centre"), "digest")
        .select(*_TILE_KEYS, "digest", "text")
    )
    return map_batches(tiles, verify_tiles, "digest binary, root binary")


def _batch_by_tile(batches: Batches) -> Batches:
    """Regroup rows sorted by tile into small batches without splitting any tile."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        tile_starts = _tile_offsets(rows)[:-1]
        byte_offsets = arrays.flatten_texts(rows["text"])[1][tile_starts]
        split_points = tile_starts[
            arrays.run_offsets(byte_offsets[:-1] // _SLICE_BYTES)
        ].tolist()
        yield from (rows[start:end] for start, end in pairwise(split_points))
        pending = [rows[split_points[-1] :]]
    yield from pending


def _tile_offsets(batch: pa.RecordBatch) -> np.ndarray:
    return np.unique(
        np.concatenate(
            [arrays.run_offsets(batch[key].to_numpy()) for key in _TILE_KEYS]
        )
    )


def _find_unmatched_members(assignments: DataFrame, components: DataFrame) -> DataFrame:
    """Return members outside the most common component of their star's block 0, without text."""
    labelled = assignments.drop("text").join(components, "digest", "left")
    labelled = store(
        labelled.withColumn("component", coalesce("component", "digest")), "seats"
    )
    most_common = unhex(mode(F.hex("component"), deterministic=True)).alias("component")
    dominant = labelled.filter("block = 0").groupBy("centre").agg(most_common)
    return lookup_join(labelled, dominant, ["centre", "component"], "left_anti").drop(
        "component"
    )


def _find_isolated_members(
    assignments: DataFrame, shingler: ShingleStrategy, threshold: Fraction
) -> DataFrame:
    """Return texts with too many unshared shingles to match any other text in ``assignments``.

    This covers texts that share a bucket only because of common boilerplate. Skipping their
    cross-block comparisons keeps the work on their star linear.
    """

    def explode_shingles(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for rows in arrays.iter_slices(batch["text"], _SLICE_BYTES):
                handles, tags, texts = batch[rows].columns
                hashes, offsets = deduplicate_shingles(*shingler.hashes(texts))
                sizes = np.diff(deduplicate_shingles(*shingler.codes(texts))[1])
                parents = arrays.parent_indices(offsets)
                yield handles.take(parents), tags.take(parents), sizes[
                    parents
                ], hashes.astype(int)

    member_cols = ["handle", "tag", "size"]
    texts = assignments.select("handle", "tag", "text").distinct()
    unshared_counts = (
        map_batches(
            texts, explode_shingles, "handle long, tag long, size long, shingle long"
        )
        .groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            *(F.min(name).alias(name) for name in member_cols)
        )
        .filter("holders = 1")
        .groupBy(*member_cols)
        .count()
    )
    return unshared_counts.filter(
        col("count") > ceil(col("size") * float(1 - threshold))
    )


def _pair_lanes_with_blocks(
    assignments: DataFrame, unmatched: DataFrame, lane_counts: DataFrame
) -> DataFrame:
    """Pair each partition (``lane``) of a star's unmatched texts with each of its blocks."""
    return (
        unmatched.join(lane_counts, "centre")
        .withColumn("lane", pmod("handle", "lanes"))
        .withColumn("block", explode(_index_sequence("blocks")))
        .unionByName(
            assignments.join(lane_counts, "centre").withColumn(
                "lane", explode(_index_sequence("lanes"))
            )
        )
    )


def _compute_partition_counts(
    members: DataFrame, output_col: str, target_bytes: int
) -> DataFrame:
    return members.groupBy("centre").agg(
        least(ceil(F.sum("weight") / target_bytes), count("*")).alias(output_col)
    )


def _index_sequence(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)

"""Exact Jaccard similarity self-join on word shingles, using R-trees over count vectors.

A corpus does not fit in one tree, so the sets are first assigned to blocks such that any two similar sets share
a block. Each task then indexes a bounded tile of a block, searches the tree and verifies the candidates.

1. Identical sets are deduplicated, and sets with too many unique shingles to have a match are pruned.
2. A set is assigned to the block of each of its rarest shared shingles. Shingles with the same first document
   share a block, so a cluster of near-duplicates produces a few blocks rather than one per shingle.
3. Tiles are searched independently, which connects nearly all of a large cluster in linear time. The cross-tile
   search only looks for matches of sets that are still outside their block's largest component.

No step can drop a link that would connect two components. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.llm import texts as tx
from sunledger.llm.count_tree import SimilarPair, all_links, spanning_links
from sunledger.llm.frames import (
    Columns,
    content_key,
    stored,
    unique_column_name,
    with_measures,
)
from sunledger.llm.ragged import Ragged, sizes_to_offsets, concat_ranges, splitmix64
from sunledger.operators.components import connected_components
from sunledger.operators.joins import broadcast_if_small, hot_key_join

TILE_SETS = 256
# A set with more shingles than this counts as several sets towards a tile's capacity.
_SHINGLES_PER_PLACE = 4096
# The prefix filter tests the minimal prefix that must hold a shared shingle, plus one extra per this many shingles.
_EXTRA_TESTED = 10
_FINGERPRINT = ["n_shingles", "sum_a", "sum_b"]


@dataclass(frozen=True)
class JaccardJoinResult:
    """``groups`` has ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and
    ``copy_of`` (the smallest id with an identical shingle set).

    ``links`` has verified pairs ``doc_a``, ``doc_b`` of ``copy_of`` ids, with ``n_common`` and ``n_union``.
    """

    groups: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    tile_sets: int = TILE_SETS,
    every_link: bool = False,
) -> JaccardJoinResult:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    The links span every component, which is sufficient for deduplication. With ``every_link`` they also include
    similar pairs of distinct sets that are already connected transitively; these grow quadratically with cluster size.

    ASCII letters are lowercased. A text shorter than ``width`` words yields one shingle; a null or wordless text
    yields none and matches nothing. Rows that share an id are one document, represented by the text with the most
    shingles. Rows with a null id are skipped, other columns are ignored, and empty input gives empty output.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    texts = docs.where("doc_id IS NOT NULL").select(
        content_key("text").alias("doc"), "text"
    )
    documents, copy_counts = _group_exact_duplicates(
        _build_sketches(texts, width, percent)
    )
    # Recomputing the sketches is cheaper than storing them, as they are half the size of the compressed texts.
    candidates = broadcast_if_small(
        stored(
            _filter_candidate_docs(documents, _build_sketches(texts, width, percent))
        )
    )

    def compute_shingles(batch: pa.Array) -> Columns:
        return {"shingles": shingle_sets(batch, width).to_lists()}

    texts = texts.join(candidates, "doc", "left_semi").dropDuplicates(["doc"])
    sets = stored(
        with_measures(texts, compute_shingles, "shingles array<long>").select(
            "doc.doc_id", "shingles"
        )
    )
    find_links = _find_all_links if every_link else _find_spanning_links
    links, components = find_links(
        _get_candidate_block_members(sets, percent, tile_sets), sets, percent, tile_sets
    )

    labels = components.withColumnRenamed("node", "copy_of").join(
        copy_counts.select("copy_of", "copies"), "copy_of", "left"
    )
    groups = hot_key_join(
        documents, stored(labels), ["copy_of"], "copies", ["doc_id"], "left"
    )
    groups = groups.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, copy_of) AS component_id",
        "copy_of",
    )
    return JaccardJoinResult(groups, links.drop("least").distinct())


def with_link_counts(result: JaccardJoinResult) -> DataFrame:
    """Return the ``groups`` of an ``every_link`` join with ``n_links``, the number of other documents each one matches.

    Exact duplicates are counted without enumerating their pairs.
    """
    copy_counts = stored(
        result.groups.groupBy("copy_of").agg(F.count("*").alias("copies"))
    )
    directed_links = result.links.selectExpr(
        "stack(2, doc_a, doc_b, doc_b, doc_a) AS (owner, copy_of)"
    )
    match_counts = hot_key_join(
        directed_links, copy_counts, ["copy_of"], None, ["owner"]
    ).select("owner", "copies")
    link_counts = (
        copy_counts.union(match_counts)
        .groupBy("copy_of")
        .agg((F.sum("copies") - 1).alias("n_links"))
    )
    groups = hot_key_join(
        result.groups,
        stored(link_counts.join(copy_counts, "copy_of")),
        ["copy_of"],
        "copies",
        ["doc_id"],
    )
    return groups.select(*result.groups.columns, "n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the rows of ``docs`` with the smallest id in their ``jaccard_join`` component, and those with a null id.

    Rows with the same id and text are deduplicated.
    """
    groups = jaccard_join(docs, width, percent).groups
    duplicate_ids = broadcast_if_small(
        stored(groups.where("doc_id <> component_id").select("doc_id"))
    )
    deduplicated = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    # Unique ids rule out duplicate rows, so this check usually avoids shuffling and sorting every text.
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return deduplicated
    key_col = unique_column_name(docs, "doc")
    return (
        deduplicated.withColumn(key_col, content_key("text"))
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the distinct shingle hashes of each text, in ascending order."""
    words = tx.word_hashes(tx.lower_ascii(tx.encode_utf8(texts)))
    offsets = sizes_to_offsets(
        np.where(words.sizes > 0, np.maximum(words.sizes, width), 0)
    )
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.sizes)] = words.values
    return Ragged(padded, offsets).window_hashes(width).distinct()


def _build_sketches(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Compute each text's set fingerprint and its prefix of ``lowest`` shingle hashes, for prefix filtering.

    The lowest shingles shared by two similar sets appear in both prefixes. A set therefore has no match if
    more than ``max_own`` of its prefix shingles appear in no other prefix.
    """

    def sketch_batch(batch: pa.Array) -> Columns:
        sets = shingle_sets(batch, width)
        min_overlap = -(-percent * sets.sizes // 100)
        prefixes = sets.heads(
            np.minimum(
                sets.sizes, sets.sizes - min_overlap + 1 + sets.sizes // _EXTRA_TESTED
            )
        )
        mixed_hashes = splitmix64(sets.values)
        return {
            "n_shingles": sets.sizes,
            "sum_a": sets.sum(mixed_hashes).view(np.int64),
            "sum_b": sets.sum(splitmix64(mixed_hashes)).view(np.int64),
            "lowest": prefixes.to_lists(),
            "max_own": prefixes.sizes - (1 + min_overlap // _EXTRA_TESTED),
        }

    schema = "n_shingles long, sum_a long, sum_b long, lowest array<long>, max_own long"
    return with_measures(texts, sketch_batch, schema)


def _group_exact_duplicates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per id with its ``copy_of``, and the number of ``copies`` of each duplicated set."""
    largest_version = F.max(F.struct(*_FINGERPRINT, "doc", "max_own")).alias("version")
    documents = sketches.groupBy("doc.doc_id").agg(
        largest_version, F.count("*").alias("n_rows")
    )
    documents = stored(documents.select("doc_id", "n_rows", "version.*"))
    copy_counts = documents.where("n_shingles > 0").groupBy(*_FINGERPRINT)
    copy_counts = stored(
        copy_counts.agg(
            F.min("doc_id").alias("copy_of"), F.count("*").alias("copies")
        ).where("copies > 1")
    )
    documents = hot_key_join(
        documents, copy_counts, _FINGERPRINT, "copies", ["doc_id"], "left"
    )
    documents = documents.withColumn("copy_of", F.coalesce("copy_of", "doc_id"))
    return stored(documents.drop("copies", "sum_a", "sum_b")), copy_counts


def _filter_candidate_docs(documents: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return the ``doc`` key of each distinct set, pruning sets with too many shingles unique to their prefix."""
    postings = sketches.select("doc.doc_id", "sum_a", "lowest").withColumn(
        "shingle", F.explode("lowest")
    )
    is_unique = (F.min("sum_a") == F.max("sum_a")).alias("is_own")
    unique_shingles = (
        postings.groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), is_unique)
        .where("is_own")
    )
    distinct_docs = documents.where("n_shingles > 0 AND doc_id = copy_of")
    docs_with_counts = distinct_docs.join(
        unique_shingles.groupBy("doc_id").count(), "doc_id", "left"
    )
    # An id with several rows cannot be pruned, because its count may come from a different text.
    return docs_with_counts.where("n_rows > 1 OR nvl(count, 0) <= max_own").select(
        "doc"
    )


def _assign_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Assign each set to blocks, with the tile capacity it uses (``room``) and whether it ``may_be_smaller`` than a match.

    Shingles are ordered by document frequency and then by their smallest document id, which is their ``block`` key.
    Two similar sets share the block of their first common shingle. Their entire overlap lies in each set's suffix
    from that shingle on, which rules out all but a set's first few blocks.
    """
    postings = sets.select(
        "doc_id", F.size("shingles").cast("long").alias("size"), "shingles"
    )
    postings = postings.select("doc_id", "size", F.explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("block")
    )
    shared_postings = hot_key_join(
        postings,
        stored(shingle_stats.where("holders > 1")),
        ["shingle"],
        "holders",
        ["doc_id"],
    )
    suffix_window = Window.partitionBy("doc_id").orderBy(
        F.desc("holders"), F.desc("block")
    )
    can_match_equal_size = (100 + percent) * F.col("rest") >= 2 * percent * F.col(
        "size"
    )
    return stored(
        shared_postings.groupBy("doc_id", "size", "holders", "block")
        .count()
        .withColumn("rest", F.sum("count").over(suffix_window))
        .where(f"100 * rest >= {percent} * size")
        .groupBy(
            "doc_id", "block", F.ceil(F.col("size") / _SHINGLES_PER_PLACE).alias("room")
        )
        .agg(
            F.expr("max(rest / size) AS reach"),
            F.bool_or(can_match_equal_size).alias("may_be_smaller"),
        )
    )


def _get_candidate_block_members(
    sets: DataFrame, percent: int, tile_sets: int
) -> DataFrame:
    """Return the members of blocks that may contain a link, with each block's number of ``tiles`` and its ``hub``."""
    members = _assign_blocks(sets, percent)
    blocks = members.groupBy("block").agg(
        F.count("*").alias("n_members"),
        F.bool_or("may_be_smaller").alias("may_link"),
        F.ceil(F.sum("room") / tile_sets).alias("tiles"),
        F.max(F.struct("reach", "doc_id"))["doc_id"].alias("hub"),
    )
    blocks = stored(blocks.where("n_members > 1 AND may_link"))
    return stored(hot_key_join(members, blocks, ["block"], "n_members", ["doc_id"]))


def _find_all_links(
    members: DataFrame, sets: DataFrame, percent: int, tile_sets: int
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct sets and their connected components."""
    grid_conditions = [(F.col("may_be_smaller"), F.lit(True))]
    cells = stored(
        _build_grid_cells(
            members.withColumn("label", F.col("doc_id")), grid_conditions, tile_sets
        ).distinct()
    )
    links = _search(cells, sets, percent, all_links)
    return links, _find_components(links)


def _find_spanning_links(
    members: DataFrame, sets: DataFrame, percent: int, tile_sets: int
) -> tuple[DataFrame, DataFrame]:
    """Return the spanning links between distinct sets and their connected components."""
    # Replicate the hub, the set that overlaps most with its block, to every tile so that it connects them.
    tiles = F.when(F.col("doc_id") == F.col("hub"), _all_tile_ids("tiles")).otherwise(
        F.array(_tile_id("tiles"))
    )
    intra_tile_cells = members.select(
        "doc_id",
        F.col("doc_id").alias("label"),
        "block",
        F.explode(tiles).alias("cell"),
    )
    links = _search(intra_tile_cells, sets, percent)
    components = _find_components(links)

    cross_tile_cells = stored(
        _build_cross_tile_cells(members.where("tiles > 1"), components, tile_sets)
    )
    if (
        cross_tile_cells.isEmpty()
        or (cross_tile_links := _search(cross_tile_cells, sets, percent)).isEmpty()
    ):
        return links, components
    links = links.unionByName(cross_tile_links)
    return links, _find_components(links)


def _build_cross_tile_cells(
    members: DataFrame, components: DataFrame, tile_sets: int
) -> DataFrame:
    """Build cells that cover every pair in a multi-tile block that could still connect two components.

    In such a pair, at least one set is outside the block's largest component and at least one has ``may_be_smaller``.
    Outside sets with that flag are therefore compared with all members, and the other outside sets only with
    the flagged members of the largest component.
    """
    members = members.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    members = stored(
        members.selectExpr(
            "block",
            "doc_id",
            "room",
            "may_be_smaller",
            "nvl(component, doc_id) AS label",
        )
    )
    largest_label = F.max(F.struct("count", "label"))["label"]
    component_sizes = members.groupBy("block", "label").count()
    largest_components = component_sizes.groupBy("block").agg(
        largest_label.alias("main"), F.sum("count").alias("n")
    )
    members = hot_key_join(
        members, stored(largest_components), ["block"], "n", ["doc_id"]
    )

    outside = F.col("label") != F.col("main")
    smaller = F.col("may_be_smaller")
    return _build_grid_cells(
        members,
        [(outside & smaller, F.lit(True)), (outside & ~smaller, ~outside & smaller)],
        tile_sets,
    )


def _build_grid_cells(
    members: DataFrame, grid_conditions: Sequence[tuple[Column, Column]], tile_sets: int
) -> DataFrame:
    """For each (row, column) condition pair, split the cross product of a block's matching members into bounded cells."""
    memberships = [
        F.when(
            condition,
            F.struct(F.lit(grid).alias("grid"), F.lit(axis == 0).alias("is_row")),
        )
        for grid, assignments in enumerate(grid_conditions)
        for axis, condition in enumerate(assignments)
    ]
    assignments = stored(
        members.select(
            "block",
            "doc_id",
            "room",
            "label",
            F.inline(F.array_compact(F.array(*memberships))),
        )
    )
    grid_sizes = assignments.groupBy("block", "grid").agg(
        F.count("*").alias("n"),
        F.ceil(F.expr("sum(room) FILTER (WHERE is_row)") / tile_sets).alias("n_rows"),
        F.ceil(F.expr("sum(room) FILTER (WHERE NOT is_row)") / tile_sets).alias(
            "n_columns"
        ),
    )
    assignments = hot_key_join(
        assignments, stored(grid_sizes.dropna()), ["block", "grid"], "n", ["doc_id"]
    )
    opposite_tiles = F.when(F.col("is_row"), _all_tile_ids("n_columns")).otherwise(
        _all_tile_ids("n_rows")
    )
    assignments = assignments.withColumn("facing", F.explode(opposite_tiles))
    cell = F.when(F.col("is_row"), F.array("grid", _tile_id("n_rows"), "facing"))
    cell = cell.otherwise(F.array("grid", "facing", _tile_id("n_columns")))
    return assignments.select(
        "doc_id", "label", "block", F.xxhash64(cell).alias("cell")
    )


def _tile_id(n_tiles_col: str) -> Column:
    return F.pmod(F.xxhash64("block", "doc_id"), F.col(n_tiles_col))


def _all_tile_ids(n_tiles_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(n_tiles_col) - 1)


def _search(
    cells: DataFrame,
    sets: DataFrame,
    percent: int,
    find_links: Callable[..., Iterator[SimilarPair]] = spanning_links,
) -> DataFrame:
    """Find the links in each cell with an R-tree. ``least`` is the smallest id known to be connected to a link."""

    def search_cell(cell: pa.Table) -> pa.Table:
        ids, rows = np.unique(cell["doc_id"].to_numpy(), return_index=True)
        labels = cell["label"].to_numpy()[rows]
        links = list(
            find_links(Ragged.of_lists(cell["shingles"]).take(rows), labels, percent)
        )
        first, second, n_common, n_union = np.array(links, np.int64).reshape(-1, 4).T
        endpoints = {
            "doc_a": ids[np.minimum(first, second)],
            "doc_b": ids[np.maximum(first, second)],
        }
        return pa.table(
            endpoints
            | {"n_common": n_common, "n_union": n_union, "least": labels[first]}
        )

    schema = "doc_a long, doc_b long, n_common long, n_union long, least long"
    cells_with_shingles = hot_key_join(cells, sets, ["doc_id"], None, ["block", "cell"])
    return stored(
        cells_with_shingles.groupBy("block", "cell").applyInArrow(search_cell, schema)
    )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(
        links.selectExpr("explode(array(doc_a, doc_b)) AS a", "least AS b")
    )

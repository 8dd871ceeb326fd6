"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated to one representative.
2. :mod:`holdfast.llm.cells` assigns documents to cells so that every candidate pair shares a cell.
3. Each cell is indexed, and DivideSkip finds the members that meet the minimum overlap for a link.
4. The links from all cells are merged into connected components.

A cell too large for one task is split into blocks, and its most typical member, the hub, is replicated to each.
Documents connected to the hub within their block need no further comparison with each other. Only the rest probe the
other blocks, so a large cluster of near-duplicates takes roughly linear time, and pairs are never materialised.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import iter_sorted_groups, to_binary_array, utf8_bytes
from holdfast.llm.cells import assign_cells, summarise_shingles
from holdfast.llm.components import connected_components
from holdfast.llm.divide_skip import InvertedIndex
from holdfast.llm.frames import split_by_bitmap
from holdfast.llm.shingles import SHINGLE_WORDS, shingle_sets
from holdfast.llm.tasks import map_batches, map_texts
from holdfast.operators.skew import salted_join
from holdfast.sources.scratch import checkpoint_df

THRESHOLD = 0.8

# A block's load is its shingle count plus a per-member overhead, which caps a default block at about 4,000 members.
BLOCK_LOAD = 1 << 20
MEMBER_LOAD = 256


def _link_block(
    batch: pa.RecordBatch, threshold: Fraction, count_links: bool
) -> pa.RecordBatch:
    """Find the links in one block and update its ``root``, ``links`` and ``joined`` columns.

    Without cross-block probes, each row is compared with the rows after it. Otherwise the probe rows (``visits``)
    come first and are compared with the block's own rows, except for pairs that share a home block or are covered by
    the reverse probe. Unless ``count_links`` is set, rows already in the query row's component are skipped.
    """
    data, byte_offsets = utf8_bytes(batch["shingles"])
    values = data.view(np.uint64)
    offsets = byte_offsets // 8
    index = InvertedIndex(values, offsets)
    sizes = np.diff(offsets)
    ids, is_hub, home_blocks, copies, is_probe, is_hub_connected = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("doc_id", "hub", "home", "copies", "visits", "joined")
    )
    roots, labels = np.unique(batch["root"], return_inverse=True)
    link_counts = np.zeros(len(ids), np.int64)
    earlier_cells = batch["earlier_cells"].to_pylist()
    rows_by_cell = defaultdict(list)
    for row_idx, cells in enumerate(earlier_cells):
        for cell in cells or ():
            rows_by_cell[cell].append(row_idx)

    for query_idx in (
        np.flatnonzero(is_probe) if batch["party"][0].as_py() else range(len(ids) - 1)
    ):
        is_candidate = (
            ~is_probe if count_links else ~is_probe & (labels != labels[query_idx])
        )
        is_candidate[: query_idx + 1] = False
        if is_probe[query_idx]:
            is_candidate &= (
                home_blocks > home_blocks[query_idx]
            ) | is_hub_connected & (home_blocks != home_blocks[query_idx])
        for cell in earlier_cells[query_idx] or ():
            is_candidate[rows_by_cell[cell]] = False
        min_overlaps = -(
            -(sizes + sizes[query_idx])
            * threshold.numerator
            // (threshold.numerator + threshold.denominator)
        )
        is_candidate &= min_overlaps <= np.minimum(sizes, sizes[query_idx])
        for matches in index.search(
            values[offsets[query_idx] : offsets[query_idx + 1]],
            min_overlaps,
            is_candidate,
        ):
            link_counts[query_idx] += copies[matches].sum()
            link_counts[matches] += copies[query_idx]
            merge_mask = np.zeros(len(roots), bool)
            merge_mask[labels[matches]] = merge_mask[labels[query_idx]] = True
            is_connected = merge_mask[labels]
            labels[is_connected] = merge_mask.argmax()
            if not count_links:
                is_candidate[is_connected] = False

    updated_columns = {
        "root": roots[labels],
        "links": link_counts,
        "joined": np.isin(labels, labels[is_hub]),
    }
    return pa.record_batch(
        {name: updated_columns.get(name, batch[name]) for name in batch.column_names}
    )


def _search_blocks(
    members_df: DataFrame, threshold: Fraction, count_links: bool
) -> DataFrame:
    """Apply :func:`_link_block` per ``cell``, ``block`` and probe group (``party``, where 0 means no probes)."""
    group_cols = ("cell", "block", "party")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group_batches in iter_sorted_groups(batches, *group_cols):
            yield _link_block(
                pa.concat_batches(list(group_batches)), threshold, count_links
            )

    # The search is expensive relative to its input size, so fix the partition count to stop AQE coalescing by size.
    partitioned_df = members_df.repartition(
        int(members_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        *group_cols,
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        *group_cols, F.desc("visits"), F.desc("typicality"), "doc_id"
    )
    return map_batches(
        sorted_df,
        search_partition,
        ", ".join(f"{name} {dtype}" for name, dtype in members_df.dtypes),
    )


def _blocks_needed(block_load: int) -> Column:
    return F.ceil(F.sum(F.col("n_shingles") + MEMBER_LOAD) / block_load)


def _place(
    texts_df: DataFrame,
    members_df: DataFrame,
    width: int,
    block_load: int,
    count_links: bool,
) -> DataFrame:
    """Attach each member's shingle set and assign it to a block in each of its cells that can contain a link."""
    cells_df = (
        members_df.groupBy("cell")
        .agg(
            _blocks_needed(block_load).alias("blocks"),
            F.max(F.struct("typicality", "doc_id"))["doc_id"].alias("hub_id"),
            (F.bool_or("leads") & (F.count("*") > 1)).alias("can_link"),
        )
        .filter("can_link")
    )
    assignments_df = checkpoint_df(
        salted_join(members_df, cells_df, ["cell"], "doc_id", "inner")
        .groupBy("doc_id", "n_shingles", "copies", "typicality")
        .agg(
            F.sort_array(F.collect_list(F.struct("cell", "blocks", "hub_id"))).alias(
                "seats"
            )
        )
    )

    shingles = map_texts(
        "text", lambda batch: to_binary_array(*shingle_sets(batch, width)), "binary"
    )
    prefiltered_df, _ = split_by_bitmap(
        texts_df, "doc_id", assignments_df.select("doc_id")
    )
    shingled_df = (
        prefiltered_df.join(assignments_df, "doc_id")
        .withColumn("shingles", shingles)
        .drop("text")
    )
    exploded_df = shingled_df.select(
        "*", F.posexplode("seats").alias("earlier", "seat")
    ).select("*", "seat.*")
    # A pair that shares several cells is counted only in the first. Counting compares every pair, so it disables hubs.
    is_hub = (F.col("doc_id") == F.col("hub_id")) & F.lit(not count_links)
    all_blocks = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    home_blocks = F.when(is_hub, all_blocks).otherwise(
        F.array(F.pmod(F.xxhash64("doc_id"), "blocks"))
    )
    return exploded_df.withColumn("home", F.explode(home_blocks)).select(
        *(
            "cell",
            "blocks",
            "home",
            "doc_id",
            "n_shingles",
            "copies",
            "typicality",
            "shingles",
        ),
        F.when(F.lit(count_links), F.slice("seats.cell", 1, F.col("earlier"))).alias(
            "earlier_cells"
        ),
        F.col("home").alias("block"),
        F.lit(0).cast("long").alias("party"),
        F.lit(False).alias("visits"),
        is_hub.alias("hub"),
        is_hub.alias("joined"),
        F.col("doc_id").alias("root"),
        F.lit(0).cast("long").alias("links"),
    )


def _build_cross_block_probes(
    block_results_df: DataFrame, block_load: int
) -> DataFrame:
    """Group the members of split cells that are not connected to the hub, and pair each group with every block."""
    index_df = block_results_df.filter(F.col("blocks") > 1)
    group_counts_df = (
        index_df.filter(~F.col("joined"))
        .groupBy("cell")
        .agg(_blocks_needed(block_load).alias("parties"))
    )
    index_df = salted_join(index_df, group_counts_df, ["cell"], "doc_id", "inner")
    probes_df = index_df.filter(~F.col("joined")).withColumns(
        {"visits": F.lit(True), "party": F.pmod(F.xxhash64("doc_id"), "parties") + 1}
    )
    probes_df = probes_df.withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    )
    index_df = index_df.withColumn(
        "party", F.explode(F.sequence(F.lit(1).cast("long"), "parties"))
    )
    return probes_df.unionByName(index_df).drop("parties")


def _deduplicate_by_id(
    documents_df: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return one row per non-null id. Texts are shuffled only if an id-only check finds duplicates."""
    non_null_df = documents_df.filter(F.col(id_col).isNotNull())
    if (
        non_null_df.groupBy(F.col(id_col).alias("id"))
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        return non_null_df
    max_row = F.max_by(
        F.struct("*"), F.struct(text_col, F.to_json(F.struct("*")))
    ).alias("row")
    return checkpoint_df(
        non_null_df.groupBy(F.col(id_col).alias("id")).agg(max_row).select("row.*")
    )


def jaccard_join(
    documents_df: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WORDS,
    count_links: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_load: int = BLOCK_LOAD,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component).

    Two documents are linked if their shingle sets (see :func:`holdfast.llm.shingles.shingle_hashes`) have a Jaccard
    similarity of at least ``threshold``. No link is missed, barring 64-bit hash collisions. ``copy_of`` is the
    smallest id with the same set. With ``count_links``, ``n_links`` is the number of documents each one links to.
    Unlike finding components, counting requires comparing all pairs of distinct texts in a cluster.

    Null texts and texts without words have no links. Rows with a null id are dropped, and duplicate ids resolve to
    the maximum text. Other columns are ignored.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "A join needs a threshold above 0 and up to 1, and shingles of at least one word"
        )
    threshold_ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts_df = documents_df.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
    )
    texts_df = _deduplicate_by_id(texts_df, "doc_id", "text")
    summaries_df = checkpoint_df(summarise_shingles(texts_df, width))
    distinct_sets_df = checkpoint_df(
        summaries_df.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    members_df = checkpoint_df(
        assign_cells(texts_df, summaries_df, distinct_sets_df, threshold_ratio, width)
    )

    block_results_df = _search_blocks(
        _place(texts_df, members_df, width, block_load, count_links),
        threshold_ratio,
        count_links,
    )
    block_results_df = checkpoint_df(
        block_results_df.withColumn(
            "shingles", F.when(F.col("blocks") > 1, F.col("shingles"))
        )
    )
    edges_df = block_results_df.select("doc_id", "root", "links")
    if not block_results_df.filter((F.col("blocks") > 1) & ~F.col("joined")).isEmpty():
        edges_df = edges_df.union(
            checkpoint_df(
                _search_blocks(
                    _build_cross_block_probes(block_results_df, block_load),
                    threshold_ratio,
                    count_links,
                ).select(edges_df.columns)
            )
        )

    components_df = connected_components(
        edges_df.select("doc_id", "root")
    ).withColumnRenamed("node", "doc_id")
    distinct_sets_df = distinct_sets_df.join(components_df, "doc_id", "left")
    count_cols = []
    if count_links:
        distinct_sets_df = distinct_sets_df.join(
            edges_df.groupBy("doc_id").agg(F.sum("links").alias("links")),
            "doc_id",
            "left",
        )
        count_cols = [
            (
                F.coalesce("links", F.lit(0))
                + F.coalesce(F.col("copies") - 1, F.lit(0))
            ).alias("n_links")
        ]
    distinct_sets_df = distinct_sets_df.withColumnRenamed("doc_id", "copy_of").drop(
        "n_shingles"
    )
    return salted_join(
        summaries_df.drop("repeats"), distinct_sets_df, ["digest"], "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "copy_of", "doc_id").alias("component_id"),
        F.coalesce("copy_of", "doc_id").alias("copy_of"),
        *count_cols,
    )


def drop_near_duplicates(
    documents_df: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest id in each component. Rows with a null id are retained."""
    deduplicated_df = _deduplicate_by_id(documents_df, id_col, text_col)
    components_df = jaccard_join(
        deduplicated_df, threshold, width, id_col=id_col, text_col=text_col
    )
    drop_ids_df = checkpoint_df(
        components_df.filter(F.col("doc_id") != F.col("component_id")).select(
            F.col("doc_id").alias(id_col)
        )
    )
    candidates_df, unmatched_df = split_by_bitmap(deduplicated_df, id_col, drop_ids_df)
    retained_df = unmatched_df.unionByName(
        candidates_df.join(drop_ids_df, id_col, "left_anti")
    )
    return retained_df.unionByName(documents_df.filter(F.col(id_col).isNull()))

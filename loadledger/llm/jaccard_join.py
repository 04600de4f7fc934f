"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Combines the size-aware join of Deng, Tao and Li (2018) with prefix filtering. Under a global shingle order, rarest
first, the first few shingles shared by two similar sets fall within a short prefix of each. To generate candidates:

- small sets enumerate the fixed-size subsets of their prefix and match other small sets that share one;
- large sets, which have too many subsets, scan the inverted lists of their prefix and count overlaps;
- the size boundary between the two is chosen to minimize the estimated cost.

Sets with too many unique shingles (those found in no other set) are pruned first. Identical sets are collapsed into one
node, as are equivalent sets: linked sets that differ only in their unique shingles, such as pages from one template.

Set pairs are never enumerated per inverted list. Sets are grouped into bounded blocks, the lists yield candidate block
pairs, and one task per block pair compares the sets exactly and emits a row per set. This spreads a cluster of near
duplicates across many tasks. In a very large cluster, the sets close enough to its centre (the core) are guaranteed to
link with each other, so they are only compared with sets outside the core.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadledger.functions.columns import named
from loadledger.llm import ragged
from loadledger.llm.components import connected_components
from loadledger.llm.cores import links_within_cores, mark_cores
from loadledger.llm.shingles import label_components, shingle_sets, find_similar_pairs
from loadledger.llm.words import mix64
from loadledger.llm.workers import with_computed_columns, make_temp_column_name
from loadledger.session import Workspace, materialize
from loadledger.skew import broadcast_if_small, skew_join

# Profiles sample this fraction of a set on top of 1 - threshold, so sampling variance rarely leaves too few shingles.
_PROFILE_MARGIN = 0.08
# Shingles in at most this many sets rank as equally rare, so only the others need a frequency lookup.
_RARE_SHINGLE_THRESHOLD = 8
# For every this many shingles, a large set extends its prefix by one and requires one more inverted list hit.
_SHINGLES_PER_HIT = 25
# Largest size boundary to consider. Larger sets have thousands of subsets each.
_MAX_SIZE_BOUNDARY = 512
# The two halves of a shingle set's XOR fingerprint. XOR allows a subset's fingerprint to be removed from it.
_XOR_COLUMNS = ("first_xor", "second_xor")


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Join settings. ``shingle_words`` and ``threshold`` determine the result; the rest only affect performance.

    ``boundary`` sets the maximum size of a small set, which is otherwise chosen by estimated cost. A block holds about
    ``block_sets`` sets, or fewer if they would exceed ``block_shingles`` shingles. Core detection runs on clusters
    that span more than ``crowd_blocks`` blocks.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    subset_size: int = 2
    boundary: int | None = None
    block_sets: int = 1024
    block_shingles: int = 2**19
    crowd_blocks: int = 4

    def __post_init__(self) -> None:
        if not isinstance(self.threshold, Fraction) or not 0 < self.threshold <= 1:
            raise ValueError(
                f"threshold is {self.threshold!r}; expected a Fraction above 0 and at most 1"
            )

    def slack(self, size: Column) -> Column:
        """Return the maximum number of a set's shingles that can be missing from a similar set."""
        max_distance = 1 - self.threshold
        return F.call_function(
            "div", size * max_distance.numerator, F.lit(max_distance.denominator)
        )


def link_documents(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``docs``.

    Each document is represented by its distinct shingles of ``shingle_words`` words, split on ASCII whitespace with
    A to Z lowercased; shorter texts form one shingle. Shingles are compared by 64-bit hash. Two rows are linked if
    their similarity is at least the threshold. ``n_links`` counts the other rows linked to a row, including exact
    duplicates, and ``component_id`` is the smallest ``doc_id`` in its connected component.

    Null or blank text has an empty set and no links. Rows with a duplicate or null ``doc_id`` are processed normally,
    but ``component_id`` is null only if the component has no non-null id. Empty input returns an empty DataFrame.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return _classes(docs, config).select(
        "doc_id", "n_shingles", F.col("keeper.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest ``doc_id`` in each ``link_documents`` component.

    Null ids sort last and ties are broken by text hash; if both match, one row is kept. Rows with null or blank text
    are never duplicates. Retained rows are unchanged and keep all columns. Empty input returns an empty DataFrame.
    """
    linked = _classes(docs, config).where(F.col("n_links") > 0)
    is_canonical = F.col("keeper") == _document_sort_key()
    decisions = linked.groupBy("doc_id", "text_hash").agg(
        F.max(is_canonical).alias("stays"), F.count("*").alias("rows")
    )
    is_duplicate_key = F.col("rows") > 1
    retained = _join_on_document_key(
        docs, decisions.where(~F.col("stays") | is_duplicate_key), "anti"
    )
    hash_col = make_temp_column_name()
    exact_duplicates = _join_on_document_key(
        docs, decisions.where(F.col("stays") & is_duplicate_key), "semi"
    )
    deduped = (
        exact_duplicates.withColumn(hash_col, F.xxhash64("text"))
        .dropDuplicates(["doc_id", hash_col])
        .drop(hash_col)
    )
    return retained.union(deduped)


def choose_size_boundary(prefixes: DataFrame, config: JaccardJoinConfig) -> int:
    """Return the size boundary between subset enumeration and list scanning that minimizes the estimated row count.

    ``prefixes`` holds each set's ``size``, ``prefix`` and ``scan``, the estimated block count of its inverted lists.
    """
    by_size = prefixes.where(F.col("size") <= _MAX_SIZE_BOUNDARY).groupBy("size")
    n_subsets = F.lit(1.0)
    for i in range(config.subset_size):
        n_subsets = (
            n_subsets * (config.slack(F.col("size")) + config.subset_size - i) / (i + 1)
        )
    costs = np.zeros((_MAX_SIZE_BOUNDARY + 1, 3))
    for size, *size_costs in by_size.agg(
        F.sum(n_subsets), F.sum(F.size("prefix")), F.sum("scan")
    ).collect():
        costs[size] = size_costs
    subset_costs, index_costs, scan_costs = costs.T

    def estimate_cost(boundary: int) -> float:
        min_size = _min_indexed_size(boundary, config)
        return (
            subset_costs[: boundary + 1].sum()
            + index_costs[min_size:].sum()
            + scan_costs[boundary + 1 :].sum()
        )

    return min(range(_MAX_SIZE_BOUNDARY + 1), key=estimate_cost)


def _classes(docs: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``n_shingles``, ``n_links`` and its component's minimum sort key."""
    texts = docs.select("doc_id", F.col("text").cast("string"))
    with Workspace(docs.sparkSession) as workspace:
        profiles = workspace.keep(_profiles(texts, config), "profiles")
        members = workspace.keep(_group_identical_sets(profiles), "members")
        candidates = workspace.keep(
            _filter_candidate_nodes(profiles, members, config), "hopeful"
        )
        workspace.discard("profiles")
        sets = workspace.keep(
            _build_full_shingle_sets(texts, candidates, config), "sets"
        )
        shingle_stats = workspace.keep(_compute_shingle_stats(sets), "census")
        node_groups = workspace.keep(
            _group_equivalent_nodes(sets, shingle_stats, config), "twins"
        )
        representatives = broadcast_if_small(
            node_groups.where(F.col("node") == F.col("twin")).select("node", "copies")
        )
        sets = sets.drop("copies").join(representatives, "node")
        prefixes = workspace.keep(
            _build_prefixes(sets, shingle_stats, config), "prefixes"
        )
        boundary = (
            choose_size_boundary(prefixes, config)
            if config.boundary is None
            else config.boundary
        )
        inverted_lists = workspace.keep(
            _build_inverted_lists(prefixes, boundary, config), "lists"
        )
        links = _find_links(sets, inverted_lists, config, workspace)
        roots = connected_components(links.select("node", "root"), workspace)
        return materialize(
            _assign_component_ids(members, node_groups, links, roots), "jaccard-classes"
        )


def _profiles(texts: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Assign row ids and compute each set's size, 128-bit fingerprint and sample of lowest-hashing shingles."""
    sample_fraction = min(1.0, float(1 - config.threshold) + _PROFILE_MARGIN)
    max_hash = int(sample_fraction * 2**64) - 2**63 - 1

    def compute_profiles(batch: pa.Array) -> dict:
        shingles, offsets = shingle_sets(batch, config.shingle_words)
        sampled = shingles <= max_hash
        return {
            "size": np.diff(offsets),
            "sum": ragged.segment_sums(shingles, offsets),
            "mixed_sum": ragged.segment_sums(
                mix64(shingles.view(np.uint64)).view(np.int64), offsets
            ),
            "shingles": ragged.to_lists(
                shingles[sampled],
                ragged.lengths_to_offsets(ragged.segment_sums(sampled, offsets)),
            ),
        }

    schema = "size BIGINT, sum BIGINT, mixed_sum BIGINT, shingles ARRAY<BIGINT>"
    id_columns = {
        "text_hash": F.xxhash64("text"),
        "row": F.monotonically_increasing_id(),
    }
    return (
        with_computed_columns(texts, "text", compute_profiles, schema)
        .withColumns(id_columns)
        .drop("text")
    )


def _group_identical_sets(profiles: DataFrame) -> DataFrame:
    """Add ``node``, the lowest row id with an identical set, and ``copies``, the number of rows with that set."""
    rows = profiles.drop("shingles")
    fingerprint_cols = ["size", "sum", "mixed_sum"]
    groups = rows.where(F.col("size") > 0).groupBy(*fingerprint_cols)
    nodes = groups.agg(F.min("row").alias("node"), F.count("*").alias("copies")).where(
        F.col("copies") > 1
    )
    singleton_defaults = {
        "node": F.coalesce("node", "row"),
        "copies": F.coalesce("copies", F.lit(1)),
    }
    return (
        skew_join(rows, nodes, fingerprint_cols)
        .withColumns(singleton_defaults)
        .drop("sum", "mixed_sum")
    )


def _filter_candidate_nodes(
    profiles: DataFrame, members: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Return nodes that may have a link, pruning those whose profile already has too many unique shingles."""
    is_representative = F.col("row") == F.col("node")
    duplicates = broadcast_if_small(members.where(~is_representative).select("row"))
    frequencies = _shingle_frequencies(
        profiles.join(duplicates, "row", "anti").withColumnRenamed("row", "node")
    )
    unique_counts = (
        frequencies.where(F.col("holders") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )
    nodes = members.where(is_representative & (F.col("size") > 0)).join(
        unique_counts, "node", "left"
    )
    candidates = nodes.where(F.coalesce("own", F.lit(0)) <= config.slack(F.col("size")))
    return candidates.select("doc_id", "text_hash", "node", "copies")


def _build_full_shingle_sets(
    texts: DataFrame, nodes: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    def compute_sets(batch: pa.Array) -> dict:
        shingles, offsets = shingle_sets(batch, config.shingle_words)
        return {
            "size": np.diff(offsets),
            "shingles": ragged.to_lists(shingles, offsets),
        }

    node_texts = (
        _join_on_document_key(texts, nodes, "inner")
        .select("node", "copies", "text")
        .dropDuplicates(["node"])
    )
    return with_computed_columns(
        node_texts, "text", compute_sets, "size BIGINT, shingles ARRAY<BIGINT>"
    ).drop("text")


def _shingle_frequencies(sets: DataFrame) -> DataFrame:
    """Return the number of sets containing each shingle and the lowest node among them."""
    postings = sets.select("node", F.explode("shingles").alias("shingle"))
    return postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("node").alias("node")
    )


def _compute_shingle_stats(sets: DataFrame) -> DataFrame:
    """Count unique shingles per ``node`` and sets per frequent ``shingle`` in a single pass."""
    is_unique = F.col("holders") == 1
    is_frequent = F.col("holders") > _RARE_SHINGLE_THRESHOLD
    keys = F.when(is_unique, F.col("node")).alias("node"), F.when(
        is_frequent, F.col("shingle")
    ).alias("shingle")
    xors = (
        F.bit_xor(F.xxhash64(F.lit(name), "shingle")).alias(name)
        for name in _XOR_COLUMNS
    )
    return (
        _shingle_frequencies(sets)
        .where(is_unique | is_frequent)
        .groupBy(*keys)
        .agg(F.sum("holders").alias("count"), *xors)
    )


def _group_equivalent_nodes(
    sets: DataFrame, shingle_stats: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Map each node that can still link to its group's representative (``twin``) and total ``copies``.

    Equivalent nodes have the same size and the same non-unique shingles, so any other set is equally similar to each.
    """
    size = F.col("size")
    n_unique = F.zeroifnull("count")
    threshold = config.threshold
    full_xors = {f"all_{name}": _xor_fingerprint(name) for name in _XOR_COLUMNS}
    nodes = (
        sets.withColumns(full_xors)
        .drop("shingles")
        .join(shingle_stats.where(F.isnotnull("node")), "node", "left")
    )
    shared_xors = {
        name: F.col(f"all_{name}").bitwiseXOR(F.zeroifnull(name))
        for name in _XOR_COLUMNS
    }
    # Sets with too many unique shingles to link with each other must stay in separate groups.
    would_link = threshold.denominator * (size - n_unique) >= threshold.numerator * (
        size + n_unique
    )
    group_keys = shared_xors | {
        "size": size,
        "apart": F.when(would_link, -1).otherwise(F.col("node")),
    }
    nodes = nodes.where(n_unique <= config.slack(size)).select(
        "node", "copies", *named(group_keys)
    )
    groups = nodes.groupBy(*group_keys).agg(
        F.min("node").alias("twin"), F.sum("copies").alias("copies")
    )
    return skew_join(nodes.drop("copies"), groups, list(group_keys)).select(
        "node", "twin", "copies"
    )


def _xor_fingerprint(seed: str) -> Column:
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        "shingles",
        zero,
        lambda acc, shingle: acc.bitwiseXOR(F.xxhash64(F.lit(seed), shingle)),
    )


def _build_prefixes(
    sets: DataFrame, shingle_stats: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Build each set's prefix: rare shingles ordered by hash, then frequent shingles ordered by frequency."""
    size = F.col("size")
    counts = broadcast_if_small(
        shingle_stats.where(F.col("shingle").isNotNull()).select("shingle", "count")
    )
    postings = sets.select("node", F.explode("shingles").alias("shingle")).join(
        counts, "shingle"
    )
    frequent = postings.groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("last")
    )
    sets = sets.join(frequent, "node", "left").withColumn(
        "last", F.coalesce("last", F.array())
    )

    length = (
        config.slack(size)
        + F.greatest(_min_prefix_overlap(size, config), F.lit(config.subset_size))
    ).cast("int")
    rare = F.slice(F.array_except("shingles", "last.shingle"), 1, length)
    sets = sets.withColumn("rare", rare).withColumn(
        "last", F.slice("last", 1, length - F.size("rare"))
    )
    prefix = F.concat("rare", "last.shingle")
    # The scan cost assumes a few unclustered sets in every list. Sets in long lists are clustered and scanned by block.
    n_blocks = F.aggregate(
        "last.count", F.lit(0.0), lambda acc, count: acc + count / config.block_sets
    )
    return sets.select(
        "node",
        "size",
        prefix.alias("prefix"),
        (F.size(prefix) * _RARE_SHINGLE_THRESHOLD / 2 + n_blocks).alias("scan"),
    )


def _min_prefix_overlap(size: Column, config: JaccardJoinConfig) -> Column:
    """Return how many of the first shingles shared with any similar set are guaranteed to be in the prefix."""
    return F.least(2 + F.floor(size / _SHINGLES_PER_HIT), size - config.slack(size))


def _min_indexed_size(boundary: int, config: JaccardJoinConfig) -> int:
    """Return the minimum size of a set that can be similar to a large set."""
    return -(-(boundary + 1) * config.threshold // 1)


def _subset_signatures(prefixes: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Hash each fixed-size prefix subset to a ``signature``. Prefixes are zero-padded so that tiny sets get one too."""
    padded = F.concat(
        "prefix", F.array_repeat(F.lit(0).cast("bigint"), config.subset_size - 1)
    )
    length = (config.slack(F.col("size")) + config.subset_size).cast("int")
    subsets = prefixes.select(
        "node",
        "size",
        F.slice(padded, 1, length).alias("rest"),
        F.lit(0).alias("signature"),
    )
    for _ in range(config.subset_size):
        subsets = subsets.select(
            "*", F.posexplode("rest").alias("place", "shingle")
        ).select(
            "node",
            "size",
            F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
            F.xxhash64("signature", "shingle").alias("signature"),
        )
    return subsets.drop("rest")


def _build_inverted_lists(
    prefixes: DataFrame, boundary: int, config: JaccardJoinConfig
) -> DataFrame:
    """Return the postings of every inverted list that contains a probing set and at least one other set.

    Small sets probe by subset and need one hit. Large sets probe by shingle and can also match the larger small sets.
    """
    size = F.col("size")
    small = _subset_signatures(prefixes.where(size <= boundary), config).withColumns(
        {"needed": F.lit(1), "searches": F.lit(True)}
    )
    large = prefixes.where(size >= _min_indexed_size(boundary, config)).select(
        "node",
        "size",
        F.explode("prefix").alias("signature"),
        _min_prefix_overlap(size, config).alias("needed"),
        (size > boundary).alias("searches"),
    )
    postings = small.unionByName(large)
    list_stats = postings.groupBy("signature").agg(
        F.count("*").alias("length"),
        F.min("node").alias("head"),
        F.max("searches").alias("searched"),
    )
    shared_lists = list_stats.where((F.col("length") > 1) & F.col("searched")).drop(
        "searched"
    )
    return skew_join(postings.drop("searches"), shared_lists, ["signature"], "inner")


def _find_links(
    sets: DataFrame,
    inverted_lists: DataFrame,
    config: JaccardJoinConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return rows of ``node``, a reachable ``root`` and a partial ``links`` count. Links count once per endpoint."""
    cells = workspace.keep(
        _partition_cells(_assign_cells(inverted_lists, config)), "cells"
    )
    is_oversized = F.col("parts") > config.crowd_blocks
    oversized_cells = mark_cores(
        sets.join(broadcast_if_small(cells.where(is_oversized)), "node"),
        config.threshold,
    )
    oversized_cells = workspace.keep(
        oversized_cells.select("node", "cell", "in_core", "weight", "copies"), "crowds"
    )
    partitioned = cells.where(~is_oversized).unionByName(
        _partition_cells(oversized_cells.drop("copies"))
    )
    blocks = workspace.keep(_blocks(partitioned), "blocks")
    routes = workspace.keep(
        _route_to_block_pairs(
            blocks, _find_candidate_block_pairs(inverted_lists, blocks)
        ),
        "routes",
    )
    return workspace.keep(
        _verify_candidates(sets, routes, config.threshold).unionByName(
            links_within_cores(oversized_cells)
        ),
        "found",
    )


def _assign_cells(inverted_lists: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Cluster each node by the list head with the greatest total list length. ``weight`` is its fraction of a block."""
    heads = inverted_lists.groupBy("node", "head").agg(
        F.sum("length").alias("length"), F.max("size").alias("size")
    )
    weight = F.greatest(
        F.max("size") / config.block_shingles, F.lit(1 / config.block_sets)
    )
    nodes = heads.groupBy("node").agg(
        F.max(F.struct("length", "head"))["head"].alias("cell"), weight.alias("weight")
    )
    return nodes.withColumn("in_core", F.lit(False))


def _partition_cells(nodes: DataFrame) -> DataFrame:
    """Hash-partition each cell into block-sized ``parts``, keeping core and non-core nodes separate."""
    keys = ["cell", "in_core"]
    n_partitions = F.ceil(F.sum(F.col("weight").cast("decimal(20,9)"))).cast("bigint")
    with_counts = skew_join(
        nodes, nodes.groupBy(*keys).agg(n_partitions.alias("parts")), keys
    )
    return with_counts.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))


def _blocks(partitioned: DataFrame) -> DataFrame:
    """Assign each node a ``block`` id and, if it belongs to a core, a ``core`` id."""
    core_id = F.when(F.col("in_core"), F.xxhash64("cell"))
    return partitioned.select(
        "node",
        F.xxhash64("cell", "in_core", "part").alias("block"),
        core_id.alias("core"),
    )


def _find_candidate_block_pairs(
    inverted_lists: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Return the block pairs that co-occur in enough inverted lists to contain a similar pair of sets.

    A core is scanned as a single block: its blocks are never paired with each other, and a match expands to all of them.
    """
    postings = inverted_lists.join(
        broadcast_if_small(
            blocks.select("node", F.coalesce("core", "block").alias("block"))
        ),
        "node",
    )
    postings = postings.groupBy("signature", "block").agg(
        F.min("needed").alias("needed")
    )
    left, right = (
        postings.toDF("signature", side, f"{side}_needs") for side in ("left", "right")
    )
    matches = left.join(right, "signature")
    has_min_overlap = F.count("*") >= F.min(F.least("left_needs", "right_needs"))
    pairs = (
        matches.where(F.col("left") < F.col("right"))
        .groupBy("left", "right")
        .agg(has_min_overlap.alias("enough"))
    )
    pairs = pairs.where("enough").drop("enough")
    core_blocks = broadcast_if_small(
        blocks.where(F.isnotnull("core")).select("core", "block").distinct()
    )
    for side in ("left", "right"):
        pairs = pairs.join(core_blocks.toDF(side, "block"), side, "left")
        pairs = pairs.withColumn(side, F.coalesce("block", side)).drop("block")
    return pairs


def _route_to_block_pairs(blocks: DataFrame, pairs: DataFrame) -> DataFrame:
    """Route each node to every pair containing its block. Non-core nodes also go to their block's self-pair."""
    pairs_by_block = pairs.select(
        F.explode(F.array("left", "right")).alias("block"), "left", "right"
    )
    self_pairs = blocks.where(F.isnull("core")).withColumns(
        {"left": F.col("block"), "right": F.col("block")}
    )
    routes = self_pairs.unionByName(blocks.join(pairs_by_block, "block"))
    return routes.select(
        "node", "left", "right", (F.col("block") == F.col("left")).alias("is_left")
    )


def _verify_candidates(
    sets: DataFrame, routes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare sets exactly per block pair, returning each linked node's lowest reachable node and linked row count."""

    def compare_blocks(block_pair: pa.Table) -> pa.Table:
        block_pair = block_pair.sort_by("node")
        nodes, copies, is_left, sizes = (
            block_pair[name].to_numpy()
            for name in ("node", "copies", "is_left", "size")
        )
        shingles = block_pair["shingles"].combine_chunks().flatten().to_numpy()
        is_self_pair = is_left.all()
        left = np.flatnonzero(is_left)
        right = np.flatnonzero(is_left == is_self_pair)
        src, dst = find_similar_pairs(
            shingles, ragged.lengths_to_offsets(sizes), left, right, threshold
        )
        if is_self_pair:
            src, dst = src[src < dst], dst[src < dst]
        n_links = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
            dst, copies[src], len(nodes)
        )
        roots = nodes[label_components(len(nodes), src, dst)]
        linked = n_links > 0
        return pa.table(
            {
                "node": nodes[linked],
                "root": roots[linked],
                "links": n_links[linked].astype(np.int64),
            }
        )

    block_pairs = sets.join(broadcast_if_small(routes), "node").groupBy("left", "right")
    return block_pairs.applyInArrow(
        compare_blocks, "node BIGINT, root BIGINT, links BIGINT"
    )


def _assign_component_ids(
    members: DataFrame, node_groups: DataFrame, links: DataFrame, roots: DataFrame
) -> DataFrame:
    group_overrides = {
        "node": F.coalesce("twin", "node"),
        "copies": F.coalesce("twin_copies", "copies"),
    }
    members = skew_join(
        members, node_groups.withColumnRenamed("copies", "twin_copies"), ["node"]
    ).withColumns(group_overrides)
    nodes = (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(roots, "node", "left")
    )
    rows = skew_join(members, nodes, ["node"]).withColumn(
        "root", F.coalesce("root", "node")
    )
    canonical_docs = rows.groupBy("root").agg(
        F.min(_document_sort_key()).alias("keeper")
    )
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    columns = (
        "doc_id",
        "text_hash",
        F.col("size").alias("n_shingles"),
        n_links.alias("n_links"),
        "keeper",
    )
    return skew_join(rows, canonical_docs, ["root"]).select(*columns)


def _document_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")


def _join_on_document_key(docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` to ``lookup`` on ``doc_id`` and ``text_hash``, which distinguishes documents that share an id."""
    id_col = make_temp_column_name()
    hash_col = make_temp_column_name()
    lookup = broadcast_if_small(
        lookup.withColumnsRenamed({"doc_id": id_col, "text_hash": hash_col})
    )
    return docs.join(
        lookup,
        F.col("doc_id").eqNullSafe(F.col(id_col))
        & (F.xxhash64("text") == F.col(hash_col)),
        how,
    )

"""Near-duplicate clustering: generate candidates with an LSH forest and verify each edge on the full shingle sets.

Identical sets are collapsed into one node. In each tree, the nodes in a root bucket are sorted by label, and a node's
candidates are its neighbours with the longest common prefix, down to the depth of its leaf. Edges are verified in
three passes. The first checks two likely matches per node, which connects a group of similar documents of any size at
linear cost. The other two check only pairs that still span different clusters: first the remaining candidates, and
then, within the buckets that had to be split, every pair that exact filters cannot rule out. Two near-duplicates
therefore end up in the same cluster as long as they share one root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonesense.cluster.checkpoints import materialize_as_parquet
from zonesense.cluster.frames import aggregate_by, union_by_name
from zonesense.cluster.skew import lookup
from zonesense.graph.components import find_connected_components
from zonesense.llm.minhash import (
    TAIL_DEPTH,
    LSHForestConfig,
    shingle_set,
    minhash_sketch,
)
from zonesense.llm.rows import (
    ROW_KEY,
    attach_results,
    doc_id,
    attach_documents,
    select_with_row_key,
    text_or_empty,
)
from zonesense.llm.scratch import ScratchDirectory

SORT_SLICE_NODES = 1_000
MIN_TASK_LINKS = 100_000
BITMAP_WORDS = 32

_SET_KEY_COLUMNS = ("size", "set_sum", "set_xor")


def find_near_duplicate_clusters(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    forest: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Return ``ROW_KEY``, ``doc_id``, ``n_shingles``, ``component_id`` and ``leads`` for each row of ``docs``.

    Two documents are connected if the Jaccard similarity of their shingle sets is at least ``percent`` percent.
    ``component_id`` is the smallest id in the connected component. ``leads`` marks one ``ROW_KEY`` per cluster as its
    representative: the one with the smallest id, with ties broken by text hash. A text with no words has no shingles
    and forms a singleton cluster. Null ids sort last, so ``component_id`` is null only if every id in the cluster is
    null. Duplicate rows get identical results.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and percent between 1 and 100"
        )
    with ScratchDirectory(docs.sparkSession) as scratch:
        sketches = select_with_row_key(
            docs,
            doc_id(),
            minhash_sketch(text_or_empty(), shingle_words, forest).alias("sketch"),
        )
        node_id = F.monotonically_increasing_id().alias("node")
        sketches = scratch.store(
            sketches.select(*ROW_KEY, "doc_id", "sketch.*", node_id)
        )
        first_doc_agg = (
            "min(struct(doc_id IS NULL AS unnamed, doc, digest, doc_id)) AS first"
        )
        node_aggs = (
            "min(node) AS node",
            "first(roots) AS roots",
            "first(tails) AS tails",
        )
        distinct_sets = scratch.store(
            aggregate_by(
                sketches.filter("size > 0"), _SET_KEY_COLUMNS, first_doc_agg, *node_aggs
            )
        )
        bucket_members = scratch.store(_find_shared_roots(distinct_sets), large=True)

        texts = attach_documents(
            docs.select("doc_id", "text"),
            bucket_members.select(*ROW_KEY, "node").dropDuplicates(ROW_KEY),
        )
        shingles = texts.select(
            "node", shingle_set(text_or_empty(), shingle_words).alias("shingles")
        )
        shingles = scratch.store(shingles, large=True)
        labels = _label_components(
            bucket_members, shingles, percent, forest.leaf_size, scratch
        )

        distinct_sets = _attach_label(
            distinct_sets.drop("roots", "tails"), labels, "node", "label"
        )
        representatives = lookup(
            distinct_sets,
            aggregate_by(distinct_sets, ["label"], "min(first) AS leader"),
            ["label"],
        ).select(*_SET_KEY_COLUMNS, "leader")
        clusters = lookup(
            sketches.select(*ROW_KEY, "doc_id", *_SET_KEY_COLUMNS),
            representatives,
            _SET_KEY_COLUMNS,
        ).selectExpr(
            *ROW_KEY,
            "doc_id",
            "size AS n_shingles",
            "if(size = 0, doc_id, leader.doc_id) AS component_id",
            "size = 0 OR doc = leader.doc AND digest = leader.digest AS leads",
        )
        return materialize_as_parquet(clusters)


def with_near_duplicate_clusters(
    docs: DataFrame, **parameters: int | LSHForestConfig
) -> DataFrame:
    """Add the ``n_shingles`` and ``component_id`` columns from ``find_near_duplicate_clusters`` to ``docs``."""
    return attach_results(
        docs,
        find_near_duplicate_clusters(docs, **parameters)
        .drop("doc_id", "leads")
        .distinct(),
    )


def drop_near_duplicates(
    docs: DataFrame, **parameters: int | LSHForestConfig
) -> DataFrame:
    """Return exactly one representative row, unchanged, for each cluster from ``find_near_duplicate_clusters``."""
    return attach_documents(
        docs,
        find_near_duplicate_clusters(docs, **parameters)
        .filter("leads")
        .select(*ROW_KEY)
        .distinct(),
    )


def find_candidate_neighbours(bucket_members: DataFrame, leaf_size: int) -> DataFrame:
    """For each node ``b``, list the ``lower``-id nodes in its leaf or adjacent to it in any tree, closest first.

    A node's leaf is one level below the longest prefix shared by any ``leaf_size + 1`` consecutive nodes around it.
    Large buckets are salted into slices before sorting, so that no single task receives a whole one.
    """
    window_spec = "PARTITION BY root, slice ORDER BY tail, node"
    with_successors = bucket_members.selectExpr(
        "*",
        f"pmod(xxhash64(root, node), population DIV {SORT_SLICE_NODES} + 1) AS slice",
    )
    with_successors = with_successors.selectExpr(
        "*",
        f"collect_list(struct(node, tail)) OVER ({window_spec} ROWS BETWEEN 1 FOLLOWING AND {leaf_size} FOLLOWING) AS ahead",
    )
    overflow_depth_sql = f"if(size(ahead) = {leaf_size}, {_common_prefix_length_sql('tail', f'ahead[{leaf_size - 1}].tail')}, -1)"
    with_depth = with_successors.selectExpr(
        "*",
        f"1 + max({overflow_depth_sql}) OVER ({window_spec} ROWS {leaf_size} PRECEDING) AS depth",
    )
    pairs = with_depth.selectExpr(
        "node", "tail", "depth", "posexplode(ahead) AS (gap, other)"
    )
    pairs = pairs.selectExpr(
        "*", f"{_common_prefix_length_sql('tail', 'other.tail')} AS prefix"
    )
    pairs = pairs.filter("gap = 0 OR prefix >= depth").selectExpr(
        *_ordered_pair_sql("node", "other.node"), "prefix"
    )
    scored_pairs = aggregate_by(
        pairs.repartition("b"), ["b", "a"], "sum(1 + prefix) AS closeness"
    )
    return aggregate_by(
        scored_pairs,
        ["b"],
        "sort_array(collect_list(struct(closeness, a)), false).a AS lower",
    )


def _find_shared_roots(distinct_sets: DataFrame) -> DataFrame:
    """Return ``root``, ``node``, ``ROW_KEY``, ``tail`` and ``population`` for each member of a multi-node bucket."""
    entries = distinct_sets.selectExpr(
        "node",
        "first.doc",
        "first.digest",
        "inline(arrays_zip(roots, tails)) AS (root, tail)",
    )
    shared_roots = aggregate_by(entries, ["root"], "count(*) AS population").filter(
        "population > 1"
    )
    return lookup(entries, shared_roots, ["root"], "inner")


def _label_components(
    bucket_members: DataFrame,
    shingles: DataFrame,
    percent: int,
    leaf_size: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return ``(node, label)`` for each node that has an edge, with one label per connected component."""

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = lookup(pairs, shingles.toDF(side, f"of_{side}"), [side], "inner")
        overlaps = pairs.selectExpr(
            "*",
            "size(array_intersect(of_a, of_b)) AS both",
            "size(of_a) + size(of_b) AS sum",
        )
        return scratch.store(
            overlaps.filter(f"100L * both >= {percent}L * (sum - both)").select(
                "a", "b"
            ),
            large=True,
        )

    def compute_labels(edges: DataFrame) -> DataFrame:
        return scratch.store(
            find_connected_components(edges.toDF("src", "dst"), MIN_TASK_LINKS).toDF(
                "node", "label"
            )
        )

    def add_verified_edges(
        edges: DataFrame, labels: DataFrame, pairs: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        new_edges = verify_pairs(pairs)
        return (
            (edges, labels)
            if new_edges.isEmpty()
            else (edges := union_by_name([edges, new_edges]), compute_labels(edges))
        )

    large_buckets = bucket_members.filter(f"population > {leaf_size}")
    candidates = scratch.store(find_candidate_neighbours(bucket_members, leaf_size))
    edges = verify_pairs(
        union_by_name(
            [
                candidates.selectExpr("lower[0] AS a", "b"),
                _assign_bucket_hubs(large_buckets, scratch),
            ]
        )
    )
    labels = compute_labels(edges)

    remaining_pairs = candidates.selectExpr(
        "explode(slice(lower, 2, size(lower))) AS a", "b"
    )
    cross_cluster_pairs = _attach_label(
        _attach_label(remaining_pairs, labels, "a", "of_a"), labels, "b", "of_b"
    ).filter("of_a != of_b")
    edges, labels = add_verified_edges(
        edges, labels, cross_cluster_pairs.select("a", "b")
    )

    unresolved_nodes = scratch.store(_nodes_in_split_groups(large_buckets, labels))
    if unresolved_nodes.isEmpty():
        return labels
    return add_verified_edges(
        edges,
        labels,
        _candidate_edges(
            shingles.join(unresolved_nodes, "node"), percent, scratch
        ).distinct(),
    )[1]


def _assign_bucket_hubs(
    large_buckets: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Pair each node with the hub of its largest bucket.

    The hub is the member with the highest total size across its large buckets. This favours the original of many
    near-copies, since it appears in the most large buckets.
    """
    node_aggs = (
        "sum(population) AS weight",
        "max_by(root, population) AS root",
        "collect_list(root) AS roots",
    )
    nodes = scratch.store(aggregate_by(large_buckets, ["node"], *node_aggs))
    weighted_members = nodes.selectExpr("node", "weight", "explode(roots) AS root")
    hubs = aggregate_by(weighted_members, ["root"], "max_by(node, weight) AS hub")
    return (
        lookup(nodes.select("node", "root"), hubs, ["root"])
        .filter("node != hub")
        .selectExpr(*_ordered_pair_sql("node", "hub"))
    )


def _nodes_in_split_groups(large_buckets: DataFrame, labels: DataFrame) -> DataFrame:
    labelled_members = _attach_label(
        large_buckets.select("root", "node"), labels, "node", "label"
    )
    multi_label_roots = aggregate_by(
        labelled_members, ["root"], "min(label) < max(label) AS divided"
    ).filter("divided")
    return (
        lookup(labelled_members, multi_label_roots, ["root"], "inner")
        .select("node", "label")
        .distinct()
    )


def _candidate_edges(
    nodes: DataFrame, percent: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return a superset of the true edges between labels, using the positional prefix filter (Xiao et al. 2008).

    With shingles ordered rarest first, two sets can overlap only from their first common shingle onwards. This gives
    each shingle in a set an upper bound, ``room``: the size of the largest other set that could still meet the
    threshold from that position. The smaller set of a true edge has a ``room`` of at least its own size, which never
    holds for pages that share only a template.

    Similar documents just below the threshold pass the prefix filter, so a bitmap filter prunes them. Each shingle
    flips one bit of its set's bitmap, so the Hamming distance between two bitmaps is a lower bound on the number of
    shingles in which the sets differ (Sandes, Teodoro and Melo 2020).
    """
    word_shingles_sql = (
        f"filter(shingles, shingle -> pmod(shingle, {BITMAP_WORDS}) = word)"
    )
    bitmap_word_sql = f"aggregate({word_shingles_sql}, 0L, (bits, shingle) -> bits ^ shiftleft(1L, int(shiftrightunsigned(shingle, 58))))"
    nodes = scratch.store(
        nodes.selectExpr(
            "*",
            f"transform(sequence(0, {BITMAP_WORDS - 1}), word -> {bitmap_word_sql}) AS bits",
        )
    )
    postings = nodes.selectExpr(
        "node",
        "label",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    shingle_stats = aggregate_by(
        postings,
        ["shingle"],
        "count(*) AS holders",
        "min(label) < max(label) AS bridges",
    )
    suffix_length_sql = (
        "row_number() OVER (PARTITION BY node ORDER BY holders DESC, shingle)"
    )
    ranked_postings = lookup(
        postings, shingle_stats.filter("bridges"), ["shingle"], "inner"
    ).selectExpr(
        "shingle",
        "node",
        "label",
        "size",
        f"{suffix_length_sql} * {100 + percent}L DIV {percent} - size AS room",
    )
    prefixes = scratch.store(
        ranked_postings.filter(f"100 * room >= {percent} * size"), large=True
    )

    # The self-join never generates pairs within a shingle's most frequent label.
    label_stats = aggregate_by(
        prefixes, ["shingle", "label"], "count(*) AS holders", "min(size) AS smallest"
    )
    prefix_stats = aggregate_by(
        label_stats,
        ["shingle"],
        "max(struct(holders, label)).label AS main",
        "min(smallest) AS smallest",
    )
    prefixes = lookup(prefixes, prefix_stats, ["shingle"]).filter("room >= smallest")
    prefixes = prefixes.join(nodes.select("node", "bits"), "node")
    prefixes = scratch.store(
        prefixes.selectExpr("*", "label = main AS inside", "room >= size AS roomy")
    )
    join_key_sql = "explode(if(inside, array(false), array(false, true))) AS inside"
    left_df = prefixes.filter("roomy").selectExpr(
        "shingle", "struct(node, label, size, room, bits) AS this", join_key_sql
    )
    right_df = prefixes.selectExpr(
        "shingle", "inside", "struct(node, label, size, room, bits) AS that"
    )
    pair_filter = "this.label != that.label AND this.size <= that.size AND that.size <= this.room AND this.size <= that.room"
    hamming_distance_sql = " + ".join(
        f"bit_count(this.bits[{word}] ^ that.bits[{word}])"
        for word in range(BITMAP_WORDS)
    )
    pair_filter += f" AND {100 + percent} * ({hamming_distance_sql}) <= {100 - percent} * (this.size + that.size)"
    return (
        left_df.join(right_df, ["shingle", "inside"])
        .filter(pair_filter)
        .selectExpr(*_ordered_pair_sql("this.node", "that.node"))
    )


def _attach_label(
    rows: DataFrame, labels: DataFrame, node_col: str, label_col: str
) -> DataFrame:
    """Add the component label of ``node_col`` as ``label_col``, defaulting to the node id for isolated nodes."""
    return lookup(rows, labels.toDF(node_col, label_col), [node_col]).withColumn(
        label_col, F.coalesce(label_col, node_col)
    )


def _ordered_pair_sql(node: str, other: str) -> tuple[str, str]:
    return f"least({node}, {other}) AS a", f"greatest({node}, {other}) AS b"


def _common_prefix_length_sql(tail: str, other: str) -> str:
    """Return a SQL expression for the length in bytes of the common prefix of two tails."""
    return " + ".join(
        f"int(shiftrightunsigned({tail} ^ {other}, {8 * byte}) = 0)"
        for byte in range(TAIL_DEPTH)
    )

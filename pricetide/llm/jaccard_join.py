"""Near-duplicate clustering using a pigeonhole similarity join on parity sketches.

Each shingle of a document flips one bit of its sketch. Shared shingles cancel, so the Hamming
distance between two sketches never exceeds the symmetric difference of the two sets. For sets that
match at Jaccard threshold ``t``, that is at most ``d = size * (1 - t) / t``. Sketches in one size
band are split into the same parts, of which at most ``d`` can differ, so matching documents agree
on one of their ``d + 1`` rarest parts. There are no false negatives, and every match is verified
on the full sets of 64-bit shingle hashes.

1. Count shingle frequencies across the corpus to find the rare parts. Otherwise, all documents
   that contain a common line would join with each other.
2. Deduplicate identical sets, and join the rest on their rarest sketch parts.
3. Compare the documents that share a part with one of them, the *pivot*, instead of pairwise.
   This connects most of a duplicate group in linear time.
4. Use each document's overlap with the pivot to bound its overlap with the others. This separates
   a duplicate group from texts that only resemble it, also in linear time.
5. Compare the unresolved documents in size-bounded tiles, prefiltering by Hamming distance.
   Only this step is quadratic.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from pricetide.llm.arrays import (
    sizes_to_offsets,
    chunks,
    sort_and_group_keys,
    to_list_array,
    mix64,
    pack_records,
    hash_to_partition,
    find_run_offsets,
    offsets_to_segment_ids,
    segment_sums,
    unpack_records,
)
from pricetide.llm.exchange import (
    TASK_BYTES,
    Messages,
    ChunkState,
    pack_messages,
    run_exchange,
    build_key_state,
)
from pricetide.llm.frames import (
    KEY,
    broadcast_if_small,
    apply_keep_flags,
    select_keyed_docs,
    compute_num_partitions,
    store,
    total_text_bytes,
)
from pricetide.llm.words import build_shingle_sets
from pricetide.operators.families import find_connected_components

# Fixed overhead added to each set when sizing tiles, which bounds the number of pairs per tile.
_SET_BYTES = 4096

SET_ID_COLUMNS = ["set_high", "set_low"]
_PROFILE_SCHEMA = (
    "place long, version long, doc_id long, n_shingles long, n_shared long,"
    " set_high long, set_low long, commonness binary"
)
_COUNT_DTYPE = np.dtype([("key", "<u4"), ("at", "<u4"), ("count", "u1")])
_EDGE_DTYPE = np.dtype([("a", "<i8"), ("b", "<i8"), ("similarity", "<f8")])
_FREQUENCY_DTYPE = np.dtype([("at", "<u4"), ("level", "u1")])


def _build_shingle_requests(
    width: int, chunk: pa.RecordBatch, owners: int
) -> tuple[ChunkState, Messages]:
    hashes, bounds = build_shingle_sets(chunk["text"], width)
    state = {
        **build_key_state(chunk),
        "no_id": chunk["doc_id"].is_null().to_numpy(zero_copy_only=False),
        "bounds": bounds,
        "set_high": segment_sums(hashes, bounds).view(np.int64),
        "set_low": segment_sums(mix64(hashes), bounds).view(np.int64),
    }
    order = np.argsort(hashes).astype(np.uint32)
    hashes = hashes[order]
    run_offsets = find_run_offsets(hashes)
    starts = run_offsets[:-1]
    sizes = np.diff(run_offsets)
    counts = np.empty(len(starts), _COUNT_DTYPE)
    counts["key"], counts["at"], counts["count"] = (
        hashes[starts],
        order[starts],
        sizes.clip(max=255),
    )
    state |= {
        "unsent": np.delete(order, starts),
        "sent_as": np.repeat(order[starts], sizes - 1),
    }
    return state, pack_messages(counts, hash_to_partition(hashes[starts], owners))


def _compute_frequency_levels(messages: pa.Array) -> pa.Array:
    """Return each shared shingle's log-scaled frequency. Unique shingles (level 0) are omitted."""
    counts, bounds = unpack_records(messages, _COUNT_DTYPE)
    order, run_offsets = sort_and_group_keys(counts["key"])
    totals = segment_sums(counts["count"][order], run_offsets).astype(np.float32)
    levels = np.empty(len(counts), np.uint8)
    levels[order] = np.repeat(
        (8 * np.log2(totals)).clip(max=255).astype(np.uint8), np.diff(run_offsets)
    )
    is_shared = levels > 0
    shared = np.empty(is_shared.sum(), _FREQUENCY_DTYPE)
    shared["at"], shared["level"] = counts["at"][is_shared], levels[is_shared]
    return pack_records(shared, sizes_to_offsets(segment_sums(is_shared, bounds)))


def _build_profiles(percent: int, note: ChunkState, replies: pa.Array) -> pa.Table:
    """Build each document's shingle profile from the chunk state and the frequency responses.

    ``commonness`` has one frequency byte per shingle, and is empty if too few shingles are shared
    for any match.
    """
    shared = unpack_records(replies, _FREQUENCY_DTYPE)[0]
    bounds = note["bounds"]
    levels = np.zeros(bounds[-1], np.uint8)
    levels[shared["at"]] = shared["level"]
    levels[note["unsent"]] = levels[note["sent_as"]]
    sizes = np.diff(bounds)
    n_shared = segment_sums(levels > 0, bounds)
    is_candidate = 100 * n_shared >= percent * sizes
    return pa.table(
        {
            **{name: note[name] for name in KEY},
            "doc_id": pa.array(note["place"], mask=note["no_id"]),
            "n_shingles": sizes,
            "n_shared": n_shared,
            **{name: note[name] for name in SET_ID_COLUMNS},
            "commonness": pack_records(
                levels[np.repeat(is_candidate, sizes)],
                sizes_to_offsets(sizes * is_candidate),
            ),
        }
    )


def compute_sketch_join_keys(
    hashes: np.ndarray, commonness: np.ndarray, percent: int
) -> np.ndarray:
    """Compute the join keys for one set of shingle hashes, sorted in ascending order.

    A shingle's hash is its bit index, so the leading bits of the hash identify its part, and the
    XOR of a part's hashes represents that part's bits. A pair is joined in the band of its smaller
    set. A part with a unique shingle counts towards the rarest parts, but can never match. Sets
    with too few non-empty parts may agree only on empty ones, so they share a fallback key.
    """
    size = len(hashes)
    max_distance = size * (100 - percent) // percent
    min_match_size = -(-size * percent // 100)
    keys = []
    for band in range(min_match_size.bit_length(), size.bit_length() + 1):
        starts = find_run_offsets(hashes >> 64 - max(band, 8))[:-1]
        part_levels = np.minimum.reduceat(commonness, starts)
        rarest = np.argsort(part_levels, kind="stable")[: max_distance + 1]
        keys.append(
            np.bitwise_xor.reduceat(mix64(hashes), starts)[
                rarest[part_levels[rarest] > 0]
            ]
            + band
        )
        if len(starts) <= max_distance:
            keys.append(np.array([band], np.uint64))
    return np.concatenate(keys).view(np.int64)


def compute_folded_sketches(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute each set's parity sketch, folded to four bits per shingle of the largest set."""
    num_words = int(np.diff(bounds).max()) // 16 + 1
    sketches = np.zeros((len(bounds) - 1) * num_words, np.uint64)
    word_indices = offsets_to_segment_ids(bounds) * num_words + (
        (hashes >> 6) % num_words
    ).astype(np.int64)
    np.bitwise_xor.at(sketches, word_indices, np.uint64(1) << (hashes & 63))
    return sketches.reshape(-1, num_words)


def _sketch_batches(
    width: int, percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        hashes, bounds = build_shingle_sets(chunk["text"], width)
        levels = unpack_records(chunk["commonness"], np.uint8)[0]
        part_keys = [
            compute_sketch_join_keys(hashes[a:b], levels[a:b], percent)
            for a, b in pairwise(bounds)
        ]
        yield pa.record_batch(
            {
                **{name: chunk[name] for name in ("node", "n_shingles", "n_shared")},
                "typicality": segment_sums(levels, bounds) / np.diff(bounds),
                "parts": to_list_array(
                    np.concatenate(part_keys),
                    sizes_to_offsets([len(keys) for keys in part_keys]),
                ),
                "shingles": pack_records(hashes, bounds),
            }
        )


def _intersection_size(first: np.ndarray, second: np.ndarray) -> int:
    return len(np.intersect1d(first, second, assume_unique=True))


def _jaccard_if_similar(
    first: np.ndarray, second: np.ndarray, percent: int
) -> float | None:
    """Return the Jaccard similarity of two sets, or None if it is below ``percent``."""
    intersection = _intersection_size(first, second)
    union = len(first) + len(second) - intersection
    return intersection / union if 100 * intersection >= percent * union else None


def _unpack_shingle_sets(shingles: pa.Array) -> list[np.ndarray]:
    hashes, bounds = unpack_records(shingles, np.uint64)
    return [hashes[start:stop] for start, stop in pairwise(bounds)]


def _build_candidate_blocks(sets: DataFrame) -> DataFrame:
    """Return ``(pivot, node)`` pairs, assigning sets that share a sketch part to its pivot's block.

    The pivot is the set with the highest mean shingle frequency level, which tends to be the
    original document of a duplicate group.
    """
    postings = sets.select(F.explode("parts").alias("part"), "node", "typicality")
    pivots = postings.groupBy("part").agg(
        F.max(F.struct("typicality", "node"))["node"].alias("pivot"),
        F.count("*").alias("sets"),
    )
    pivots = store(pivots.filter("sets > 1").drop("sets"), "pivots")
    return (
        postings.join(pivots, "part")
        .filter("node <> pivot")
        .select("pivot", "node")
        .distinct()
    )


def _compare_with_pivots(
    candidates: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Add each candidate's ``overlap`` with its pivot, and their ``similarity`` if they match."""

    @F.arrow_udf("long")
    def compute_overlap(first: pa.Array, second: pa.Array) -> pa.Array:
        return pa.array(
            list(
                map(
                    _intersection_size,
                    _unpack_shingle_sets(first),
                    _unpack_shingle_sets(second),
                )
            ),
            pa.int64(),
        )

    pivots = sets.select("node", "n_shingles", "shingles").toDF(
        "pivot", "pivot_size", "pivot_set"
    )
    pairs = candidates.join(sets, "node").join(pivots, "pivot")
    union_sql = "(n_shingles + pivot_size - overlap)"
    similarity_sql = f"if(100 * overlap >= {percent} * {union_sql}, overlap / {union_sql}, NULL) AS similarity"
    scored_pairs = pairs.withColumn(
        "overlap", compute_overlap("shingles", "pivot_set")
    ).selectExpr("pivot", "node", "n_shingles", "n_shared", "overlap", similarity_sql)
    return store(scored_pairs, "circles")


def _find_tile_edges(percent: int, every_link: bool, tile: pa.Table) -> pa.Table:
    """Find the similarity edges between different groups within a tile.

    Unless ``every_link`` is set, each edge merges two groups, so there are fewer edges than nodes.
    """
    shingles = tile["shingles"].combine_chunks()
    hashes, bounds = unpack_records(shingles, np.uint64)
    sets = _unpack_shingle_sets(shingles)
    sketches = compute_folded_sketches(hashes, bounds)
    sizes = np.diff(bounds)
    nodes = tile["node"].to_pylist()
    group_ids = tile["group"].to_numpy().copy()
    block_ids, edges = tile["block"].to_numpy(), []
    is_pending = block_ids == tile["right"].to_numpy()
    for i in np.flatnonzero(block_ids == tile["left"].to_numpy()):
        is_pending[i] = False
        candidates = np.flatnonzero(is_pending & (group_ids != group_ids[i]))
        distance = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
            axis=1, dtype=np.int64
        )
        max_distance = (
            (100 - percent) * (sizes[candidates] + sizes[i]) // (100 + percent)
        )
        for j in candidates[distance <= max_distance]:
            in_different_groups = group_ids[j] != group_ids[i]
            if in_different_groups and (
                similarity := _jaccard_if_similar(sets[i], sets[j], percent)
            ):
                edges.append((nodes[i], nodes[j], similarity))
                if not every_link:
                    group_ids[group_ids == group_ids[j]] = group_ids[i]
    edge_records = np.array(edges, _EDGE_DTYPE)
    return pa.table({name: edge_records[name] for name in _EDGE_DTYPE.names})


def _with_pivot_groups(candidates: DataFrame) -> DataFrame:
    """Add ``group``, which connects nodes through the highest-degree pivot that each one matches."""
    pivot_edges = candidates.dropna(subset="similarity")
    degrees = store(pivot_edges.groupBy("pivot").count(), "pivot-degrees")
    matched_pivots = pivot_edges.join(degrees, "pivot").select("node", "count", "pivot")
    groups = (
        matched_pivots.unionByName(degrees.withColumn("node", F.col("pivot")))
        .groupBy("node")
        .agg(F.max(F.struct("count", "pivot"))["pivot"].alias("group"))
    )
    return candidates.join(groups, "node", "left").withColumn(
        "group", F.coalesce("group", "node")
    )


def _filter_unresolved_members(candidates: DataFrame, percent: int) -> DataFrame:
    """Keep the members of each candidate block that could still match a member of another group.

    Sets ``a`` and ``b`` match if ``(100 + percent) * |a & b| - percent * (|a| + |b|) >= 0``. Their
    intersection is at most the overlap of ``a`` with the pivot, plus the non-unique shingles of
    ``b`` outside the pivot. So the ``inside`` term of one and the ``outside`` term of the other
    must sum to at least 0, in both directions. Each member is checked against the maximum terms
    of the other groups.
    """

    def bound_term(shingles: str) -> Column:
        return F.expr(f"{100 + percent} * ({shingles}) - {percent} * n_shingles")

    terms = {
        "inside": bound_term("overlap"),
        "outside": bound_term("n_shared - overlap"),
    }
    members = store(_with_pivot_groups(candidates).withColumns(terms), "circle-members")
    block_stats = members.groupBy("pivot").agg(
        *(F.max(F.struct(name, "group")).alias(f"best_{name}") for name in terms),
        F.min("n_shingles").alias("smallest"),
        (F.min("group") < F.max("group")).alias("divided"),
    )
    block_stats = store(block_stats.filter("divided"), "divided-circles")
    # Materialize after each join on the pivot so that AQE can split a skewed candidate block.
    members = store(members.join(block_stats, "pivot"), "rival-members")
    second_best = members.groupBy("pivot").agg(
        *(
            F.expr(
                f"max({name}) FILTER (WHERE group <> best_{name}.group) AS next_{name}"
            )
            for name in terms
        )
    )

    def max_of_other_groups(name: str) -> Column:
        return F.expr(f"if(group = best_{name}.group, next_{name}, best_{name}.{name})")

    return (
        members.join(store(second_best, "runners-up"), "pivot")
        .filter(F.col("inside") + max_of_other_groups("outside") >= 0)
        .filter(F.col("outside") + max_of_other_groups("inside") >= 0)
        .filter(bound_term("n_shared") >= percent * F.col("smallest"))
        .select("pivot", "node", "group", "n_shingles")
    )


def _tiles(members: DataFrame, sets: DataFrame, task_bytes: int) -> GroupedData:
    """Group members and their shingles into size-bounded tiles that cover every unresolved pair.

    A candidate block is split into outer sub-blocks, followed by inner sub-blocks that hold its
    largest group. A tile pairs an outer sub-block with itself or a later sub-block, so the largest
    group is never compared with itself.
    """
    layout = (
        members.groupBy("pivot", "group")
        .agg(F.sum(8 * F.col("n_shingles") + _SET_BYTES).alias("weight"))
        .groupBy("pivot")
        .agg(
            F.max(F.struct("weight", "group")).alias("largest"),
            F.sum("weight").alias("weight"),
        )
        .selectExpr(
            "pivot",
            "largest.group AS largest",
            f"ceil((weight - largest.weight) / {task_bytes}) AS outers",
            f"ceil(largest.weight / {task_bytes}) AS inners",
        )
    )
    layout = store(layout.filter("outers > 0"), "circle-blocks")
    block_sql = (
        "if(inner, outers + pmod(xxhash64(node), inners), pmod(xxhash64(node), outers))"
    )
    paired_blocks_sql = "explode(sequence(0L, if(inner, outers, outers + inners) - 1))"
    tiles = (
        members.join(layout, "pivot")
        .join(sets.select("node", "shingles"), "node")
        .withColumn("inner", F.col("group") == F.col("largest"))
        .selectExpr("*", f"{block_sql} AS block", f"{paired_blocks_sql} AS partner")
        .selectExpr(
            "pivot",
            "least(block, partner) AS left",
            "greatest(block, partner) AS right",
            "block",
            "node",
            "group",
            "shingles",
        )
    )
    return tiles.groupBy("pivot", "left", "right")


def _find_similarity_edges(
    sets: DataFrame, percent: int, task_bytes: int, *, every_link: bool
) -> DataFrame:
    """Return ``(a, b, similarity)`` edges between matching sets.

    Unless ``every_link`` is set, return only enough edges to preserve the connected components.
    """

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(percent, every_link, tile)

    candidates = _compare_with_pivots(_build_candidate_blocks(sets), sets, percent)
    if every_link:
        members = candidates.withColumn("group", F.col("node"))
    else:
        members = store(_filter_unresolved_members(candidates, percent), "open-members")
    tiles = _tiles(members, sets, task_bytes)
    pivot_edges = candidates.dropna(subset="similarity").selectExpr(
        "pivot AS a", "node AS b", "similarity"
    )
    return pivot_edges.union(tiles.applyInArrow(find_edges, pivot_edges.schema))


def _sketch_documents(
    docs: DataFrame, width: int, percent: int, task_bytes: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row profiles, the distinct candidate sets with ``node`` ids, and their sketches."""
    if not 0 < percent <= 100 or width < 1:
        raise ValueError("percent must be from 1 to 100, and width at least 1")
    keyed_docs = select_keyed_docs(docs)
    num_owners = compute_num_partitions(docs, total_text_bytes(docs), task_bytes)
    build_requests = partial(_build_shingle_requests, width)
    build_results = partial(_build_profiles, percent)
    profiles = run_exchange(
        keyed_docs,
        num_owners,
        build_requests,
        _compute_frequency_levels,
        build_results,
        _PROFILE_SCHEMA,
        task_bytes,
    )
    profiles = store(profiles, "shingle-profiles")

    first_row = F.min(
        F.struct(*KEY, "doc_id", "n_shingles", "n_shared", "commonness")
    ).alias("first")
    distinct_sets = (
        profiles.filter("length(commonness) > 0")
        .groupBy(*SET_ID_COLUMNS)
        .agg(first_row)
    )
    node_id = F.monotonically_increasing_id().alias("node")
    distinct_sets = store(
        distinct_sets.select(node_id, *SET_ID_COLUMNS, "first.*"), "distinct-sets"
    )
    texts = keyed_docs.join(
        broadcast_if_small(distinct_sets.select(*KEY)), KEY, "semi"
    ).dropDuplicates(KEY)
    sets = (
        texts.drop("doc_id")
        .join(distinct_sets, KEY)
        .mapInArrow(
            partial(_sketch_batches, width, percent),
            "node long, n_shingles long, n_shared long, typicality double, parts array<long>,"
            " shingles binary",
        )
    )
    return profiles, distinct_sets, store(sets, "sketches")


def _assign_components(
    docs: DataFrame, width: int, percent: int, task_bytes: int
) -> DataFrame:
    """Return each row's profile, with the key and id of its component's first row in ``first``.

    ``first`` is null if the row shares too few shingles to match any other.
    """
    profiles, distinct_sets, sets = _sketch_documents(docs, width, percent, task_bytes)
    edges = _find_similarity_edges(sets, percent, task_bytes, every_link=False)
    members = distinct_sets.join(
        find_connected_components(edges), "node", "left"
    ).select(
        *SET_ID_COLUMNS,
        F.coalesce("leader", "node").alias("leader"),
        F.struct(*KEY, "doc_id").alias("row"),
    )
    members = store(members, "group-members")
    representatives = store(
        members.groupBy("leader").agg(F.min("row").alias("first")), "group-firsts"
    )
    labels = members.join(representatives, "leader").select(*SET_ID_COLUMNS, "first")
    return profiles.drop("commonness").join(labels, SET_ID_COLUMNS, "left")


def find_near_duplicate_groups(
    docs: DataFrame, *, width: int = 5, percent: int = 75, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Two rows match if the Jaccard similarity of their sets of ``width``-word shingles, with A-Z
    lowercased, is at least ``percent``. ``component_id`` is the smallest id in the row's connected
    component, including its own. A text with fewer than ``width`` words is a single shingle. A
    null text or one without words has no shingles and matches nothing. Duplicate ids and rows are
    treated as separate rows. A row with a null id is matched like any other, and its
    ``component_id`` is null if every id in its component is null.

    ``task_bytes`` controls the task size and does not affect the result.
    """
    return _assign_components(docs, width, percent, task_bytes).select(
        "doc_id",
        "n_shingles",
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
    )


def find_similar_pairs(
    docs: DataFrame, *, width: int = 5, percent: int = 75, task_bytes: int = TASK_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Return all ``(class_a, class_b, similarity)`` matches and a ``(doc_id, class_id)`` mapping.

    Rows with identical shingle sets form an equivalence class, identified by their smallest id,
    so duplicates are not expanded into pairs. Each matching pair of classes appears once, with the
    smaller id first and nulls last. Rows are handled as in :func:`find_near_duplicate_groups`,
    which is far cheaper when many distinct texts all match each other.
    """
    profiles, distinct_sets, sets = _sketch_documents(docs, width, percent, task_bytes)
    edges = _find_similarity_edges(sets, percent, task_bytes, every_link=True)
    edges = edges.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "similarity"
    ).distinct()
    for endpoint in "ab":
        class_ids = distinct_sets.select("node", F.struct("place", "doc_id")).toDF(
            endpoint, f"name_{endpoint}"
        )
        edges = edges.join(class_ids, endpoint)
    pairs = edges.selectExpr(
        "least(name_a, name_b).doc_id AS class_a",
        "greatest(name_a, name_b).doc_id AS class_b",
        "similarity",
    )
    members = profiles.join(
        distinct_sets.selectExpr(*SET_ID_COLUMNS, "doc_id AS class_id"),
        SET_ID_COLUMNS,
        "left",
    )
    return pairs, members.selectExpr("doc_id", "coalesce(class_id, doc_id) AS class_id")


def drop_near_duplicates(
    docs: DataFrame, *, width: int = 5, percent: int = 75, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Keep one row per group from :func:`find_near_duplicate_groups`, with all its columns.

    The row with the smallest id is kept, and only once if it is duplicated. Texts without words
    are all kept.
    """
    grouped = _assign_components(docs, width, percent, task_bytes).filter(
        "first IS NOT NULL"
    )
    keep_flag = F.expr("first.place = place AND first.version = version").alias("stays")
    return apply_keep_flags(docs, grouped.select(*KEY, keep_flag))

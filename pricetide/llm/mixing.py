"""Mixing sources to target weights, in fixed-length blocks and with built-in functions only.

1. Each source's documents are laid end to end in a seeded order, and cut into blocks of words.
2. Every slot of every output shard draws a source, with the targets as odds. These multinomial
   counts are scaled so that over all shards each source gets exactly its number of blocks.
3. A source's n-th slot takes the n-th block of a pseudorandom permutation, a new one per epoch.
   So no block returns before all others have been used.
4. Slots are joined to blocks by index. Until then only counts move, never text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.llm.frames import (
    key_struct,
    deduplicate_by_key,
    compute_num_partitions,
    store,
    with_prefix_sums,
)
from pricetide.llm.words import WORD_PATTERN
from pricetide.operators.frames import unbounded_frame, running_frame

Weights = Mapping[str | None, float] | Sequence[float]

ROWS_PER_TASK = 1_000_000
_CELLS = 4096
_SHUFFLE_ROUNDS = 48


def permute_index(index: Column, size: Column, seed: Column) -> Column:
    """Where a pseudorandom permutation of ``range(size)`` takes ``index``.

    This is the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no table and
    suits any size. Each round pairs up all indices, and a hash decides whether a pair swaps.
    """

    def swap_or_not(place: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(seed, turn), size) - place, size)
        swaps = F.xxhash64(seed, turn, F.greatest(place, partner)) < 0
        return F.when(swaps, partner).otherwise(place)

    turns = F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS))
    return F.aggregate(turns, index.cast("long"), swap_or_not)


def _source_order_window() -> Window:
    """All sources in order. There is one row for each, whatever its size."""
    return Window.orderBy(F.col("origin.source").asc_nulls_last())


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    if isinstance(weights, Mapping):
        source = F.col("origin.source")
        named = (
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return F.coalesce(*named, F.lit(0.0))
    turn = (F.row_number().over(_source_order_window()) - 1) % len(values)
    return F.lit([float(value) for value in values])[turn]


def _allocate_word_targets(
    sizes: DataFrame, weights: Weights, share: float, max_epochs: float
) -> DataFrame:
    """Share the words by weight, resharing what exceeds a source's cap until none is above.

    Sources reach their caps in the order of size per weight. Capping them one after another
    raises the words per weight that are left for the rest, up to the first that needs no cap.
    """
    cap = F.col("source_size") * float(max_epochs)
    in_turn = Window.orderBy(
        F.try_divide("source_size", "weight").asc_nulls_last(), "origin"
    )
    budget = F.sum("source_size").over(unbounded_frame(in_turn)) * float(share)
    words_left = budget - F.sum(cap).over(running_frame(in_turn)) + cap
    weight_left = F.sum("weight").over(
        in_turn.rowsBetween(0, Window.unboundedFollowing)
    )
    level = F.coalesce(F.max("level").over(unbounded_frame(in_turn)), F.lit(0.0))
    return (
        sizes.withColumn("weight", _source_weight(weights))
        .withColumn("level", F.try_divide(words_left, weight_left))
        .select(
            "origin",
            "source_size",
            F.least(cap, F.col("weight") * level).alias("target"),
        )
    )


def _compute_quotas(targets: DataFrame, length: int) -> DataFrame:
    """The ``words`` and ``slots`` that each source fills. Its last block may be short."""
    slots = f"words div source_size * blocks + (words % source_size + {length - 1}) div {length}"
    return (
        targets.withColumn("words", F.round("target").cast("long"))
        .filter("words > 0")
        .withColumn("blocks", F.expr(f"(source_size + {length - 1}) div {length}"))
        .withColumn("slots", F.expr(slots))
        .withColumn(
            "first_lot",
            F.sum("slots").over(running_frame(_source_order_window())) - F.col("slots"),
        )
    )


def _compute_shard_ranges(
    quotas: DataFrame, slots: int, shard_blocks: int, seed: int
) -> DataFrame:
    """For each source and shard, the ``start`` and ``stop`` of the source's draws that go there.

    A slot draws one of as many lots as there are slots, and each source holds a range of them. The
    ranges are joined through a fixed number of cells, so that side does not grow with the corpus.
    """
    width = slots // _CELLS + 1
    lots = quotas.sparkSession.range(slots).selectExpr(
        f"id div {shard_blocks} AS shard",
        f"pmod(xxhash64({seed}, id), {slots}L) AS lot",
    )
    first_cell, last_cell = (
        f"({lot}) div {width}" for lot in ("first_lot", "last_lot")
    )
    cells = quotas.selectExpr(
        "origin", "first_lot", "first_lot + slots - 1 AS last_lot"
    )
    cells = cells.selectExpr(
        "*", f"explode(sequence({first_cell}, {last_cell})) AS cell"
    )
    counts = (
        lots.withColumn("cell", F.expr(f"lot div {width}"))
        .join(cells, "cell")
        .filter("lot BETWEEN first_lot AND last_lot")
        .groupBy("origin", "shard")
        .count()
    )
    by_shard = Window.partitionBy("origin").orderBy("shard")
    return (
        quotas.join(counts, "origin", "left")
        .fillna({"shard": 0, "count": 1})
        .withColumn(
            "so_far", F.sum("count").over(running_frame(by_shard)).cast("decimal(18,0)")
        )
        .withColumn("drawn", F.sum("count").over(unbounded_frame(by_shard)))
        .withColumn("start", F.expr("(so_far - count) * slots div drawn"))
        .withColumn("stop", F.expr("so_far * slots div drawn"))
        .filter("start < stop")
    )


def _assign_blocks_to_slots(
    quotas: DataFrame, length: int, shard_blocks: int, seed: int
) -> DataFrame:
    """``(shard, origin, epoch, block, used)``: the block in each slot, and its words in use.

    A source's short last block also comes last in each epoch, and its very last draw is cut at
    the target.
    """
    slots = quotas.agg(F.sum("slots")).first()[0] or 0
    whole = F.expr(f"source_size div {length}")
    turn = F.col("turn")
    shuffled = permute_index(turn, whole, F.xxhash64(F.lit(seed), "origin", "epoch"))
    left = f"least(source_size, words - epoch * source_size) - turn * {length}"
    return (
        _compute_shard_ranges(quotas, slots, shard_blocks, seed)
        .repartition(
            compute_num_partitions(quotas, slots, ROWS_PER_TASK), "shard", "origin"
        )
        .withColumn("draw", F.explode(F.sequence("start", F.col("stop") - 1)))
        .selectExpr("*", "draw div blocks AS epoch", "draw % blocks AS turn")
        .select(
            "shard",
            "origin",
            "epoch",
            F.when(turn < whole, shuffled).otherwise(turn).alias("block"),
            F.expr(f"least({length}, {left})").alias("used"),
        )
    )


def _slice_text(text: Column, pieces: Column) -> Column:
    """The words of each of a text's ``(first, count)`` pieces. The text is split only once."""

    def cut(words: Column) -> Column:
        return F.transform(
            pieces,
            lambda piece: F.array_join(
                F.slice(words, piece.first + 1, piece["count"]), " "
            ),
        )

    return F.transform(
        F.array(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)), cut
    )[0]


@dataclass(frozen=True)
class MixPlan:
    """A planned mix of ``docs``. It can be reported on, or filled with text in two forms."""

    docs: DataFrame
    packed: DataFrame
    targets: DataFrame
    draws: DataFrame
    block_words: int

    def pieces(self) -> DataFrame:
        """The ``first`` word and word ``count`` of each document in each slot."""
        length = self.block_words
        covered = f"sequence(offset div {length}, (offset + size - 1) div {length})"
        return (
            self.packed.filter("size > 0")
            .withColumn("block", F.explode(F.expr(covered)))
            .join(self.draws, ["origin", "block"])
            .withColumn("block_start", F.col("block") * length - F.col("offset"))
            .withColumn("first", F.expr("int(greatest(block_start, 0))"))
            .withColumn("count", F.expr("int(least(block_start + used, size) - first)"))
            .filter("count > 0")
        )

    def report(self) -> DataFrame:
        """``(doc_id, size, source_size, target, taken, source)`` for every row, in words."""
        taken = self.pieces().groupBy("row_no").agg(F.sum("count").alias("taken"))
        return (
            self.packed.join(taken, "row_no", "left")
            .join(self.targets, "origin")
            .fillna({"taken": 0})
            .select("doc_id", "size", "source_size", "target", "taken", "origin.source")
        )

    def blocks(self) -> DataFrame:
        """``(shard, slot, source, n_words, doc_ids, text)``: the shuffled training blocks."""
        piece = F.struct(
            "shard", "origin", "epoch", "block", "offset", "doc_id", "first", "count"
        )
        wanted = self.pieces().groupBy("key").agg(F.collect_list(piece).alias("piece"))
        texts = _slice_text(F.col("row.text"), F.col("piece")).alias("text")
        rows = deduplicate_by_key(
            self.docs.select("doc_id", "text", "source"), "source"
        )
        shuffled = Window.partitionBy("shard").orderBy(
            F.xxhash64("origin", "epoch", "block")
        )
        return (
            rows.join(wanted, "key")
            .select(F.inline(F.arrays_zip("piece", texts)))
            .select("piece.*", "text")
            .groupBy("shard", "origin", "epoch", "block")
            .agg(
                F.sum("count").alias("n_words"),
                F.sort_array(
                    F.collect_list(F.struct("offset", "doc_id", "text"))
                ).alias("parts"),
            )
            .select(
                "shard",
                (F.row_number().over(shuffled) - 1).alias("slot"),
                "origin.source",
                "n_words",
                F.col("parts.doc_id").alias("doc_ids"),
                F.array_join("parts.text", " ").alias("text"),
            )
        )

    def documents(self) -> DataFrame:
        """The mix as rows with the columns of ``docs``: a document once per epoch that takes it.

        A text that is taken whole is unchanged. Otherwise it has just the words taken, joined by
        single spaces, and ``n_chars`` follows it if there is such a column.
        """
        taken = (
            self.pieces()
            .groupBy("key", "row_no", "size", "epoch")
            .agg(
                F.sum("count").alias("taken"),
                F.sort_array(F.collect_list(F.struct("first", "count"))).alias(
                    "pieces"
                ),
            )
        )
        part = F.array_join(_slice_text(F.col("row.text"), F.col("pieces")), " ")
        rows = deduplicate_by_key(self.docs, "source").join(taken, "key")
        rows = rows.select(
            "row", F.when(F.col("taken") < F.col("size"), part).alias("part")
        )
        row = F.col("row").withField("text", F.coalesce("part", "row.text"))
        if "n_chars" in self.docs.columns:
            length = F.length("part").cast(self.docs.schema["n_chars"].dataType)
            row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
        return rows.select(row.alias("row")).select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: float = 3,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``(doc_id, text, source)`` that holds ``share`` of all their words.

    ``weights`` maps sources to weights, with 0 for those left out. A sequence is instead dealt
    round and round to the sources in code point order. No source is taken more than
    ``max_epochs`` times over; the others make up for it by weight. Each source gives its target,
    rounded to a whole word, and the same rows and seed always give the same mix.

    Null is a source of its own, and the last. A null or empty text has size 0 and is never taken.
    Every row is packed, also where ids are null or rows repeat. No rows give an empty mix.
    """
    if min(block_words, shard_blocks) < 1 or min(share, max_epochs) < 0:
        raise ValueError(
            "sizes must be positive, and share and max_epochs not negative"
        )
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    sized = docs.select(
        F.monotonically_increasing_id().alias("row_no"),
        key_struct(docs, "source").alias("key"),
        F.col("doc_id").cast("long"),
        # As a struct, a null source joins and groups like any other.
        F.struct("source").alias("origin"),
        size.alias("size"),
    )
    sized = store(sized, "document-sizes")

    # Stretches are ranges of the hash, so the order does not depend on how many there are.
    lot = F.xxhash64(F.lit(seed), "key")
    bits = compute_num_partitions(docs, sized.count(), ROWS_PER_TASK).bit_length()
    dealt = sized.withColumn("stretch", F.shiftright(lot, 64 - bits))
    packed = with_prefix_sums(dealt, [lot, "key"], ["origin"], offset=F.col("size"))

    sizes = sized.groupBy("origin").agg(F.sum("size").alias("source_size"))
    targets = store(
        _allocate_word_targets(sizes, weights, share, max_epochs), "source-targets"
    )
    draws = _assign_blocks_to_slots(
        _compute_quotas(targets, block_words), block_words, shard_blocks, seed
    )
    # Unless stored, the draws would be taken for as few as the counts they expand, and broadcast.
    return MixPlan(
        docs,
        store(packed, "packed-documents"),
        targets,
        store(draws, "draws"),
        block_words,
    )

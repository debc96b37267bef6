"""Token sequence packing with bulk-synchronous best-fit bin packing.

Each superstep sorts the pending pieces and the gaps (free space in open sequences) together by
descending size. Assignment then reduces to bracket matching, with gaps as opening brackets and
pieces as closing ones: each piece gets the smallest gap that fits it and is not assigned to an
earlier piece. Matched pairs are adjacent at the same nesting depth, so matching is a window
partitioned by depth and runs on all executors. Each gap then shrinks by the size of its assigned
pieces before the next superstep.

As in best-fit decreasing, new sequences are opened only for the longest pieces that fit no gap.
The number of supersteps grows with the logarithm of the capacity, not with the corpus size, and
each one is materialized to shared storage. Only one count per size is collected to the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    get,
    greatest,
    inline,
    inline_outer,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from termwise.functions.choices import integer_array
from termwise.llm.spans import let
from termwise.llm.tokenizing import Vocabulary, encode_token_ids
from termwise.operators.numbering import number_rows
from termwise.sources.workspace import materialize

ID_BYTES = 4
MAX_SEQUENCES_PER_TASK = 1_000_000


def split_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id` and split the tokens into pieces.

    Returns `doc_id`, `piece`, `start`, `length` and `ids` (little-endian uint32 values). Only
    documents longer than `capacity` are split: the first piece may be shorter and the rest are
    full. Null or empty text yields only the end token. Rows with null or duplicate ids are
    processed like any other, and extra columns are ignored.
    """

    def split_ids(ids: Column) -> Column:
        num_tokens = (F.length(ids) / ID_BYTES).cast("long")

        def build_piece(end: Column, index: Column) -> Column:
            start = greatest(end - capacity, lit(0))
            piece_ids = substring(ids, start * ID_BYTES + 1, (end - start) * ID_BYTES)
            return struct(
                index.alias("piece"),
                start.alias("start"),
                (end - start).alias("length"),
                piece_ids.alias("ids"),
            )

        return transform(
            sequence((num_tokens - 1) % capacity + 1, num_tokens, lit(capacity)),
            build_piece,
        )

    ids = concat(
        encode_token_ids("text", vocabulary), lit(end_id.to_bytes(ID_BYTES, "little"))
    )
    return documents.select("doc_id", inline_outer(let(ids, split_ids)))


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, both zero-based and contiguous.

    Every `length` must be between 1 and `capacity`. Ties in length are broken by a hash of the
    row, so the result is independent of partitioning. Duplicate rows are each placed. Existing
    `sequence_id` and `offset` columns are overwritten, other columns are preserved, and empty
    input yields empty output.
    """
    hashable_cols = (
        struct("*")[name] for name, dtype in pieces.dtypes if "map<" not in dtype
    )
    materialized = materialize(
        pieces.select(
            struct("*").alias("row"),
            monotonically_increasing_id().alias("id"),
            xxhash64(*hashable_cols).alias("tie"),
            col("length").cast("long").alias("size"),
            lit(True).alias("is_piece"),
        ),
        "pieces",
    )
    state = materialized.drop("row")
    placements = [
        state.selectExpr("id", "id as sequence_id", "size as offset").limit(0)
    ]
    num_sequences = 0
    while (step := _plan_superstep(state, capacity)) is not None:
        matched = _match_pieces_to_slots(
            _build_superstep_entries(state, step, num_sequences), step
        )
        updated = materialize(
            _apply_placements(matched, capacity), "packing", step.entries
        )
        placements.append(
            updated.where("offset >= 0").select("id", "sequence_id", "offset")
        )
        state = updated.where("offset is null").drop("sequence_id", "offset")
        num_sequences += sum(step.opened.values())

    row = col("row").withField("sequence_id", col("sequence_id"))
    placed = materialized.join(reduce(DataFrame.union, placements), "id")
    return placed.select(row.withField("offset", col("offset")).alias("row")).select(
        "row.*"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its `ids` and its pieces' `doc_ids` and `offsets`, in order."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


@dataclass(frozen=True)
class _Superstep:
    """Plan for one superstep: counts by size of pending `pieces` and available slots (`seats`).

    A gap that fits the longest piece several times is split into that many equal slots, up to
    `most_seats`. `opened` counts the new sequences, keyed by slots per sequence.
    """

    capacity: int
    pieces: Mapping[int, int]
    seats: Mapping[int, int]
    opened: Mapping[int, int]
    most_seats: int

    @property
    def entries(self) -> int:
        return sum(self.pieces.values()) + sum(self.seats.values())


def _plan_superstep(state: DataFrame, capacity: int) -> _Superstep | None:
    """Plan the next superstep, or return None if no pieces are pending."""
    size = when(col("size").between(1, capacity), col("size"))
    counts = state.groupBy("is_piece", size).count().collect()
    piece_counts = {size: count for is_piece, size, count in counts if is_piece}
    if None in piece_counts:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    if not piece_counts:
        return None
    min_length = min(piece_counts)
    max_length = max(piece_counts)
    num_pending = sum(piece_counts.values())
    gap_counts = {
        size: count
        for is_piece, size, count in counts
        if not is_piece and size >= min_length
    }

    max_slots = 1
    while max_slots < capacity // max_length and num_pending > sum(
        min(gap // max_length, max_slots) * count for gap, count in gap_counts.items()
    ):
        max_slots *= 2

    overflow_counts = Counter()
    length_threshold = max([max_length // 2, *gap_counts])
    for length, count in piece_counts.items():
        if length > length_threshold:
            overflow_counts[capacity // length] += count
    new_sequences = {
        num_slots: -(-count // num_slots)
        for num_slots, count in sorted(overflow_counts.items())
    }

    slot_counts = Counter(
        {
            capacity // num_slots: num_slots * count
            for num_slots, count in new_sequences.items()
        }
    )
    for gap, count in gap_counts.items():
        num_slots = max(1, min(gap // max_length, max_slots))
        slot_counts[gap // num_slots] += num_slots * count
    return _Superstep(capacity, piece_counts, slot_counts, new_sequences, max_slots)


def _build_superstep_entries(
    state: DataFrame, step: _Superstep, next_sequence_id: int
) -> DataFrame:
    """Union pending pieces with the slots of open and new sequences, each with its full `gap`."""
    num_slots_sql = (
        f"greatest(1, least(size div {max(step.pieces)}, {step.most_seats}))"
    )
    usable_gaps = state.where(f"not is_piece and size >= {min(step.pieces)}")
    gaps = usable_gaps.selectExpr("id", "size as gap", f"{num_slots_sql} as seats")
    for num_slots, count in step.opened.items():
        new_ids = state.sparkSession.range(
            0, count, numPartitions=count // MAX_SEQUENCES_PER_TASK + 1
        )
        gaps = gaps.union(
            new_ids.select(
                new_ids.id + next_sequence_id, lit(step.capacity), lit(num_slots)
            )
        )
        next_sequence_id += count
    slots = gaps.selectExpr(
        "id",
        "id as tie",
        "explode(array_repeat(gap div seats, int(seats))) as size",
        "gap",
    )
    slots = slots.withColumn("is_piece", lit(False))
    return state.where("is_piece").unionByName(slots, allowMissingColumns=True)


def _match_pieces_to_slots(entries: DataFrame, step: _Superstep) -> DataFrame:
    """Return every slot with its matched piece, if any, in `taken`, plus the unmatched pieces."""

    def count_at_least(counts: Mapping[int, int], size: Column) -> Column:
        cumulative_counts = accumulate(
            counts.get(n, 0) for n in range(step.capacity + 1, 0, -1)
        )
        return get(
            integer_array(cumulative_counts), (step.capacity + 1 - size).cast("int")
        )

    ranked = number_rows(
        entries, [desc("size"), "is_piece", "tie", "id"], "rank", step.entries
    )
    is_piece = col("is_piece")
    size = col("size")
    rank = col("rank")
    depth = when(is_piece, 2 * count_at_least(step.seats, size) - rank + 1)
    depth = depth.otherwise(rank - 2 * count_at_least(step.pieces, size + 1))
    # A run of equal entries visits each depth once, so a window has at most two rows per size.
    depth_window = Window.partitionBy("depth").orderBy("rank")
    match_cols = {
        "taken": when(~is_piece, lead(struct("id", "size")).over(depth_window)),
        "seated": is_piece & (row_number().over(depth_window) > 1),
    }
    return ranked.withColumn("depth", depth).withColumns(match_cols).where("not seated")


def _apply_placements(matched: DataFrame, capacity: int) -> DataFrame:
    """Return the newly placed pieces (non-null `offset`) and the remaining pieces and gaps."""
    sequence_window = Window.partitionBy("is_piece", "id").orderBy("rank")
    with_free_space = matched.withColumns(
        {
            "rest": col("gap")
            - coalesce(F.sum("taken.size").over(sequence_window), lit(0)),
            "is_last": lead("rank").over(sequence_window).isNull(),
        }
    )
    output_rows = expr(
        f"""array(
            if(taken is not null,
               named_struct('id', taken.id, 'tie', tie, 'size', taken.size, 'is_piece', true,
                            'sequence_id', id, 'offset', {capacity} - rest - taken.size), null),
            if(is_piece or is_last and rest > 0,
               named_struct('id', id, 'tie', tie, 'size', nvl(rest, size), 'is_piece', is_piece,
                            'sequence_id', bigint(null), 'offset', bigint(null)), null))"""
    )
    return with_free_space.select(inline(output_rows)).where("id is not null")

"""Best-two-fit packing of tokenized documents into training sequences.

Based on Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm" (1991): fill a bin greedily,
then replace its smallest item with two unpacked items if that leaves less unused capacity.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm.frames import materialize_with_row_id, unique_column_name
from sunledger.llm.ragged import Ragged, sizes_to_offsets
from sunledger.llm.tokens import ID_BYTES
from sunledger.operators.joins import MAX_HOT_KEYS
from sunledger.session import HIGH_COMPRESSION_CODEC

SEQUENCE_TOKENS = 2048


def split_into_pieces(tokens: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Split the output of ``tokenize`` into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` are split. Every piece after the first has exactly ``capacity`` tokens.
    """
    n_tokens = F.expr(f"octet_length(ids) DIV {ID_BYTES}")
    pieces = tokens.select("doc_id", "ids", n_tokens.alias("total")).withColumn(
        "piece",
        F.explode(F.sequence(F.lit(0), F.expr(f"int((total - 1) DIV {capacity})"))),
    )
    end = (F.col("total") - 1) % capacity + 1 + F.col("piece").cast("long") * capacity
    start = F.greatest(end - capacity, F.lit(0))
    ids = F.substring(
        "ids",
        (ID_BYTES * start + 1).cast("int"),
        (ID_BYTES * (end - start)).cast("int"),
    )
    return pieces.select(
        "doc_id",
        "piece",
        start.alias("start"),
        (end - start).alias("length"),
        ids.alias("ids"),
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pool_size: int = 20_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, overwriting those columns if present.

    Pieces are hash-partitioned into pools of about ``pool_size``, each packed by one task. Every pool has the
    corpus's length distribution, so the overhead is about one partially filled sequence per pool.

    All rows are packed, including duplicates and rows with a null ``doc_id``. Ties in length are broken by
    ``doc_id`` and ``piece`` to keep the result deterministic. Empty input produces empty output.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row_id_col = unique_column_name(pieces, "row")
    pieces = materialize_with_row_id(pieces, row_id_col, HIGH_COMPRESSION_CODEC)
    n_pools = max(1, math.ceil(pieces.count() / pool_size))
    items = pieces.selectExpr(
        f"{row_id_col} AS row",
        "xxhash64(doc_id, piece) AS name",
        "doc_id",
        "piece",
        "length",
    )
    # Hot keys (more than pool_size rows) can only be spread across pools by hashing the row id.
    hot_keys = items.groupBy("name").count().where(F.col("count") > pool_size)
    hot_keys = F.broadcast(
        hot_keys.orderBy(F.desc("count"), "name").limit(MAX_HOT_KEYS)
    )
    partition_key = F.when(F.col("count").isNull(), F.col("name")).otherwise(
        F.xxhash64("row")
    )
    items = (
        items.join(hot_keys, "name", "left")
        .withColumn("pool", F.pmod(partition_key, F.lit(n_pools)))
        .drop("name", "count")
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [("length", "ascending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        bin_ids, offsets = _assign_bins_and_offsets(pool["length"].to_numpy(), capacity)
        return pa.table(
            {
                row_id_col: pool["row"],
                "sequence_id": bin_ids * n_pools + pool["pool"][0].as_py(),
                "offset": offsets,
            }
        )

    assignments = items.groupBy("pool").applyInArrow(
        pack_pool, f"{row_id_col} long, sequence_id long, offset long"
    )
    return pieces.join(assignments, row_id_col).drop(row_id_col)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``, in order."""
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def best_two_fit(lengths: np.ndarray, capacity: int) -> Iterator[list[int]]:
    """Pack ``lengths`` into bins and yield the lengths in each bin. Lengths must be from 1 to ``capacity``."""
    if len(lengths) and not 0 < lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"every length must be from 1 to {capacity}")
    unpacked = _LengthBitset(lengths, capacity)
    while unpacked.largest_up_to(capacity):
        packed, free_space = [], capacity
        while length := unpacked.largest_up_to(free_space):
            unpacked.add(length, -1)
            packed.append(length)
            free_space -= length
        if len(packed) > 1 and (
            pair := unpacked.tightest_pair(
                above=packed[-1], up_to=packed[-1] + free_space
            )
        ):
            unpacked.add(packed.pop(), 1)
            for length in pair:
                unpacked.add(length, -1)
                packed.append(length)
        yield packed


def _assign_bins_and_offsets(
    ascending_lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's bin index and its offset within that bin."""
    packed = list(best_two_fit(ascending_lengths, capacity))
    bins = Ragged(
        np.concatenate(packed), sizes_to_offsets([len(lengths) for lengths in packed])
    )
    global_offsets = sizes_to_offsets(bins.values)
    offsets = global_offsets[:-1] - global_offsets[bins.offsets[bins.owners()]]
    length_order = np.argsort(bins.values, kind="stable")
    return bins.owners()[length_order], offsets[length_order]


class _LengthBitset:
    """Unpacked lengths stored as a bitset and its reverse, so one bitwise AND finds all pairs with a given sum."""

    def __init__(self, lengths: np.ndarray, capacity: int) -> None:
        self.capacity = capacity
        self.counts = [0] * (capacity + 1)
        self.present = self.mirrored = 0
        for length, count in zip(*np.unique(lengths, return_counts=True), strict=True):
            self.add(int(length), int(count))

    def add(self, length: int, count: int) -> None:
        if 0 in (self.counts[length], self.counts[length] + count):
            self.present ^= 1 << length
            self.mirrored ^= 1 << (self.capacity - length)
        self.counts[length] += count

    def largest_up_to(self, limit: int) -> int:
        """Return the largest available length not exceeding ``limit``, or 0 if there is none."""
        return max(0, (self.present & ((2 << limit) - 1)).bit_length() - 1)

    def tightest_pair(self, above: int, up_to: int) -> tuple[int, int] | None:
        """Return the pair of lengths with the largest sum in ``(above, up_to]``, or None if there is none.

        Ties go to the most balanced pair, which saves short pieces for filling later gaps.
        """
        min_length = (self.present & -self.present).bit_length() - 1
        for total in range(up_to, max(above, 2 * min_length - 1), -1):
            max_smaller = total // 2 - (total % 2 == 0 and self.counts[total // 2] < 2)
            matches = (
                self.present
                & (self.mirrored >> (self.capacity - total))
                & ((2 << max_smaller) - 1)
            )
            if matches:
                smaller = matches.bit_length() - 1
                return total - smaller, smaller
        return None

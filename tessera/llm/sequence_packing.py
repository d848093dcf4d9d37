"""Best-fit packing of documents into training sequences of several permitted lengths.

Pieces of documents, longest first, go into the open sequence with the least room that still
holds them.  Where none does, a new one is opened.  Its length is the one that costs least
for each token that it will hold, looking at the pieces still to come.  So all permitted
lengths compete for every new sequence.  At the end each sequence shrinks to the shortest
permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from operator import neg

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read

# Permitted lengths in tokens.
LENGTHS = (2_048, 4_096, 8_192, 16_384)
# Length at which attention costs as much as everything else that grows with the length.
BALANCE = 32_768
# Documents packed together, about.  Each group leaves a few sequences that are not full.
GROUP = 20_000


def cost(length: int) -> float:
    """Relative cost of a training sequence: linear work plus attention."""
    return length * (1 + length / BALANCE)


def filled(sizes: list[int], at: int, room: int) -> int:
    """What ``room`` would hold of the sizes from ``at`` on (largest first), each time taking the largest that fits."""
    left = room
    while left and (at := bisect_left(sizes, -left, lo=at, key=neg)) < len(sizes):
        size = sizes[at]
        count = min(left // size, bisect_right(sizes, -size, lo=at, hi=min(len(sizes), at + left // size), key=neg) - at)
        left -= count * size
        at += count
    return room - left


def best_fit(sizes: list[int], lengths: tuple[int, ...]) -> tuple[list[int], list[int], list[int]]:
    """Pack sizes (largest first); gives each one's sequence and offset, and the sequences' lengths."""

    def least_cost(at: int) -> int:
        size = sizes[at]

        def per_token(length: int) -> float:
            held = size + filled(sizes, at + 1, length - size)
            return cost(lengths[bisect_left(lengths, held)]) / held

        return min(lengths[bisect_left(lengths, size):], key=per_token)

    room: list[tuple[int, int]] = []
    used: list[int] = []
    places, offsets = [], []
    for i, size in enumerate(sizes):
        at = bisect_left(room, (size, -1))
        if at < len(room):
            left, number = room.pop(at)
        else:
            left, number = least_cost(i), len(used)
            used.append(0)
        places.append(number)
        offsets.append(used[number])
        used[number] += size
        if left > size:
            insort(room, (left - size, number))
    return places, offsets, [lengths[bisect_left(lengths, total)] for total in used]


PACKED = "piece int, start long, length long, sequence string, sequence_length int, offset int"


def pack(documents: DataFrame, id_col: str, tokens: Column, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Place every document in training sequences.

    ``tokens`` is the number of tokens of a row; null and 0 take no room and give no row.
    A document longer than the longest sequence is cut into pieces of that length and a
    rest.  Repeated rows are packed as often as they occur.  Result, one row for each piece:
    ``id_col``, ``piece`` (from 0), ``start`` and ``length`` in the document's tokens,
    ``sequence``, ``sequence_length``, and the piece's ``offset`` in it.

    Documents are dealt to packing groups at random, so no task grows with the corpus.
    """
    lengths = tuple(sorted(lengths))
    longest = lengths[-1]
    sizes = documents.select(F.col(id_col).alias("id"), tokens.cast("long").alias("tokens")).where("tokens > 0")
    groups = max(1, -(-documents.count() // GROUP))
    names = ["id", *(part.split()[0] for part in PACKED.split(", "))]

    def run(batches):
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        rows = pa.Table.from_batches(batches)
        ids, tokens = rows.column("id").to_numpy(), rows.column("tokens").to_numpy()
        group = rows.column("group").to_numpy()
        pieces = -(-tokens // longest)
        owner = np.repeat(np.arange(len(ids)), pieces)
        piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        size = np.minimum(longest, tokens[owner] - piece * longest)
        order = np.lexsort((piece, ids[owner], -size, group[owner]))
        owner, piece, size = owner[order], piece[order], size[order]
        cuts = np.flatnonzero(np.diff(group[owner], prepend=-1, append=-1))
        for a, b in zip(cuts, cuts[1:]):
            places, offsets, final = best_fit(size[a:b].tolist(), lengths)
            number = group[owner[a]]
            yield pa.record_batch([
                pa.array(ids[owner[a:b]], rows.schema.field("id").type), pa.array(piece[a:b], pa.int32()),
                pa.array(piece[a:b] * longest), pa.array(size[a:b]), pa.array([f"{number}-{p}" for p in places]),
                pa.array([final[p] for p in places], pa.int32()), pa.array(offsets, pa.int32())], names)

    kind = documents.schema[id_col].dataType.simpleString()
    dealt = sizes.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"))
    return (dealt.repartitionById(groups, F.col("group"))
            .mapInArrow(run, f"id {kind}, {PACKED}").withColumnRenamed("id", id_col))


def byte_tokens(text_col: str) -> Column:
    """Tokens of a byte-level vocabulary: the UTF-8 bytes of a text, and one that ends it."""
    return F.octet_length(F.coalesce(text_col, F.lit(""))) + 1


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document goes in training sequences of byte-level tokens."""
    return pack(read(spark, tables_dir, "documents"), "doc_id", byte_tokens("text"))

"""Quartile bucket digests: short fingerprints of texts that show how alike two texts are.

Every triplet of neighbouring bytes is hashed into a bucket and counted.  A bucket's code
says in which quartile of all the buckets its count lies, so a digest keeps the shape of a
text and not its size; the length is kept beside it on a logarithmic scale.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import slices

BUCKETS = 1024
# Longer texts are counted in pieces of this many bytes, which bounds the memory of a task.
PIECE = 1 << 20


def digest(text: str) -> str:
    """The fingerprint: two hex digits for the length, then two bits for each bucket."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, max(len(raw) - 2, 0), PIECE):
        x = raw[start:start + PIECE + 2].astype(np.uint32)
        triplet = x[:-2] | x[1:-1] << np.uint32(8) | x[2:] << np.uint32(16)
        triplet *= np.uint32(2654435761)
        triplet ^= triplet >> np.uint32(15)
        triplet *= np.uint32(2246822519)
        counts += np.bincount(triplet >> np.uint32(22), minlength=BUCKETS)
    ranked = np.sort(counts)
    codes = sum((counts > ranked[BUCKETS * q // 4 - 1]).astype(np.uint8) for q in (1, 2, 3))
    packed = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return f"{min(255, round(8 * np.log2(1 + len(raw)))):02x}" + packed.astype(np.uint8).tobytes().hex()


def codes_of(fingerprint: str) -> tuple[int, np.ndarray]:
    raw = np.frombuffer(bytes.fromhex(fingerprint), np.uint8)
    return int(raw[0]), (raw[1:, None] >> np.array([0, 2, 4, 6], np.uint8) & 3).ravel()


def likeness(a: str, b: str) -> float:
    """1 minus the bounded difference of two fingerprints: 1 for equal ones, never below 0.

    The difference is the sum of the buckets' quartile steps and of the eighths of a doubling
    in length, against the most that these two digests could differ by.
    """
    (long_a, codes_a), (long_b, codes_b) = codes_of(a), codes_of(b)
    steps = abs(long_a - long_b)
    most = int(np.maximum(codes_a, codes_b).sum()) + steps
    if not most:
        return 1.0
    return 1.0 - (int(np.abs(codes_a.astype(np.int8) - codes_b.astype(np.int8)).sum()) + steps) / most


def fingerprints(texts: DataFrame, id_col: str, text_col: str = "text") -> DataFrame:
    """``id_col`` and ``fingerprint`` of every row.  Null texts count as empty ones."""

    def run(batches):
        for batch in slices(batches):
            found = [digest(text or "") for text in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.string())], ["id", "fingerprint"])

    kind = texts.schema[id_col].dataType.simpleString()
    return (texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, fingerprint string").withColumnRenamed("id", id_col))

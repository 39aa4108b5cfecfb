"""Hashed byte n-grams of many texts at once, and bounded training samples."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = 4 << 20
PAD = b" " * 8
# ASCII control characters and punctuation separate words; letters, digits and
# all bytes of other characters are kept.
SEPARATORS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def plain_words(text: str) -> bytes:
    """Lower-cased, with blanks for all separators."""
    return text.lower().encode("utf-8", "replace").translate(SEPARATORS)


def pieces(texts: Iterable[str | None], clean: Callable[[str], bytes] = plain_words, most: int = PIECE
           ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(bytes, starts, text numbers) of pieces of about ``most`` bytes, whole texts
    included. ``clean`` turns a text into bytes, and eight blanks follow each
    text. A longer text continues in the next piece, which repeats
    no start of an n-gram: callers use the bytes before the last eight."""
    parts, starts, numbers, size = [PAD], [], [], 8

    def done():
        return np.frombuffer(b"".join(parts), np.uint8), np.array(starts), np.array(numbers)

    for i, text in enumerate(texts):
        data = clean(text or "")
        for s in range(0, max(1, len(data)), most):
            part = data[s:s + most + 8] if s + most < len(data) else data[s:] + PAD
            if s:
                yield done()
                parts, starts, numbers, size = [], [], [], 0
            starts.append(max(0, size - 1) if not s else 0)
            numbers.append(i)
            parts.append(part)
            size += len(part)
        if size >= most:
            yield done()
            parts, starts, numbers, size = [PAD], [], [], 8
    if numbers:
        yield done()


def codes(data: np.ndarray, n: int, bits: int, at: np.ndarray | None = None) -> np.ndarray:
    """Hash of the n bytes (up to nine) from the positions ``at``, or from each
    but the last eight."""
    m = max(0, len(data) - 8)
    h = np.zeros(m if at is None else len(at), np.uint32)
    for i in range(n):
        h *= np.uint32(0x01000193)
        h ^= data[i:i + m] if at is None else data[at + i]
    h *= np.uint32(0x9E3779B1)
    h >>= np.uint32(32 - bits)
    return h


def excerpt(text: Column, most: int) -> Column:
    """The text, or the middle ``most`` characters of a longer one: what a model
    learns from at most. Predictions read whole texts."""
    extra = F.char_length(text) - most
    return F.when(extra > 0, F.substring(text, F.floor(extra / 2).cast("int") + 1, F.lit(most))).otherwise(text)


def bounded_sample(rows: DataFrame, stratum: Column, key: Column, most: int) -> DataFrame:
    """At most about ``most`` rows of each stratum, chosen by a hash of ``key``,
    the same on every run. ``weight`` is the number of rows that each stands
    for."""
    rows = rows.withColumn("stratum", stratum.cast("string"))
    share = {r["stratum"]: min(1.0, most / r["count"]) for r in rows.groupBy("stratum").count().collect()}
    if not share:
        return rows.limit(0).withColumn("weight", F.lit(1.0))
    kept = F.create_map(*[F.lit(x) for kv in share.items() for x in kv])[F.col("stratum")]
    place = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return rows.filter(place < kept).withColumn("weight", 1 / kept)

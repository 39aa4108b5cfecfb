"""Token ids of a corpus in binary files, packed with Simple-8b.

Documents are stored in ascending doc_id order. A file is a series of segments,
each with up to a million ids:

    8 bytes   magic ``IDS8B\\x00\\x00\\x01``
    4 x u64   numbers of document parts, ids, words, exceptions
    parts     i64 doc_id, u8 has an id, u8 continues in the next segment, u64 ids
    blocks    u64 first word of each block of 1024 ids
    words     u64 packed ids
    exceptions u64

All numbers are little-endian.
"""

from __future__ import annotations

import gc
import json
import os
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from mrrkit.llm import simple8b
from mrrkit.llm.tables import corpus_table, filesystem, new_shared_folder, stored

MAGIC = b"IDS8B\x00\x00\x01"
SEGMENT = 1 << 20
PART = np.dtype([("doc_id", "<i8"), ("known", "u1"), ("continues", "u1"), ("n", "<u8")])
MOST_CACHED_WORDS = 400_000  # twice as many are kept, in about 150 MB a task
# The usual pattern cuts words into runs of letters, runs of marks and single digits.
# Letters with marks after them, which most words are, need no search.
RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
MARKS = ",.;:!?)"


class Computed(dict):
    """Values that are computed when they are first asked for. Those not asked for
    between two calls of ``age`` are forgotten."""

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self.compute, self.older = compute, {}

    def __missing__(self, key: str) -> bytes:
        found = self.older.get(key)
        if found is None:
            found = self.compute(key)
        self[key] = found
        return found

    def age(self) -> None:
        self.older = dict(self)
        self.clear()


class WordTokenizer:
    """Token ids of long texts, word by word.

    For vocabularies whose tokens never cross white space: the ids of a text are
    then those of its words, and a word met before needs no new work. A new word is
    cut by the tokenizer's own pattern, so that its pieces may be known as well."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        # Spark runs a task on every core already; more threads only contend.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.words, self.others, self.pieces = (Computed(f) for f in (self.new_word, self.new_other, self.new_piece))
        rules = json.loads(definition)
        self.pattern = piece_pattern(rules)
        self.added = [t["content"] for t in rules.get("added_tokens", [])]
        # Byte-level vocabularies write each byte as a character of its own: itself,
        # or the next one above the bytes.
        alphabet = set(pre_tokenizers.ByteLevel.alphabet())
        above = iter(sorted(alphabet - {chr(b) for b in range(256)}))
        self.bytes = {b: chr(b) if chr(b) in alphabet else next(above) for b in range(256)}

    def is_plain(self, text: str) -> bool:
        """Whether a text's pieces may be encoded one by one. Below U+0250 nothing is
        left to compose, and libraries agree on what is a letter. Added tokens are found
        before texts are cut."""
        return bool(self.pattern) and not any(t in text for t in self.added) and (
            text.isascii() or np.frombuffer(text.encode("utf-16-le"), "<u2").max() < 0x250)

    def new_word(self, lower: str) -> bytes:
        """Ids of a plain word in lower case."""
        letters = lower.rstrip(MARKS)
        if self.pattern.pattern == RUNS and letters.isalpha():
            marks = lower[len(letters):]
            return self.pieces[letters] + self.pieces[marks] if marks else self.pieces[letters]
        pieces = self.pattern.findall(lower)
        if sum(map(len, pieces)) == len(lower):
            return b"".join(map(self.pieces.__getitem__, pieces))
        return self.encoded(lower)

    def new_other(self, word: str) -> bytes:
        if self.is_plain(word):
            return self.words[word.lower()]
        return self.encoded(word)

    def encoded(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def new_piece(self, piece: str) -> bytes:
        written = piece.encode().decode("latin-1").translate(self.bytes)
        ids = [t.id for t in self.tokenizer.model.tokenize(written)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def ids(self, text: str) -> np.ndarray:
        """uint32 ids without special tokens around the text."""
        text, known = text.replace("\n", " "), self.others
        if self.is_plain(text):
            text, known = text.lower(), self.words
        found = np.frombuffer(b"".join(map(known.__getitem__, text.split(" "))), "<u4")
        for known in (self.words, self.others, self.pieces):
            if len(known) > MOST_CACHED_WORDS:
                known.age()
        return found


def piece_pattern(definition: dict) -> regex.Pattern | None:
    """The pattern whose matches a tokenizer encodes one by one, if it lower-cases
    texts, keeps only those matches and has a byte-level vocabulary; else None."""
    normal, cut = (definition.get(k) or {} for k in ("normalizer", "pre_tokenizer"))
    steps = [n["type"] for n in normal.get("normalizers", [normal]) if n]
    match cut.get("pretokenizers"):
        case [{"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
              {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}] if steps == ["NFC", "Replace", "Lowercase"]:
            return regex.compile(pattern)
    return None


@lru_cache(maxsize=1)
def worker_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python worker, which keeps its words from task to task."""
    # They hold no cycles, and looking for some would go through all of them often.
    gc.set_threshold(1_000_000)
    return WordTokenizer(definition)


def pack_segment(parts: list[tuple[int | None, bool, int]], ids: np.ndarray) -> bytes:
    words, starts, exceptions = simple8b.encode(ids.astype(np.uint64))
    table = np.array([(i or 0, i is not None, more, n) for i, more, n in parts], PART)
    return b"".join([MAGIC, struct.pack("<4Q", len(parts), len(ids), len(words), len(exceptions)), table.tobytes(),
                     starts.astype("<u8").tobytes(), words.astype("<u8").tobytes(), exceptions.astype("<u8").tobytes()])


def read_segments(stream) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(document parts, ids) of each segment of a file."""
    def numbers(kind, n: int) -> np.ndarray:
        kind = np.dtype(kind)
        data = stream.read(n * kind.itemsize)
        if len(data) != n * kind.itemsize:
            raise ValueError("token file is cut short")
        return np.frombuffer(data, kind)

    while head := stream.read(8):
        if head != MAGIC:
            raise ValueError("not a token file")
        n_parts, n_ids, n_words, n_exceptions = (int(x) for x in numbers("<u8", 4))
        parts, starts = numbers(PART, n_parts), numbers("<u8", -(-n_ids // simple8b.BLOCK))
        words = numbers("<u8", n_words)
        yield parts, simple8b.decode(words, starts.astype(np.int64), numbers("<u8", n_exceptions), n_ids)


def write_token_files(documents: DataFrame, tokenizer_file: str, folder: str, end_id: int = 1) -> DataFrame:
    """Encode every text (NULL: empty), append ``end_id`` and write the ids in
    ascending doc_id order (NULL ids first; rows of one id in any order).
    Returns the files in that order: part, path, n_ids.

    One task writes one file; only files of tasks that finished are listed.
    """
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizer, store, root = None, *filesystem(folder)
        path, out, total = f"{uuid.uuid4().hex}.ids", None, 0
        parts: list[tuple[int | None, bool, int]] = []
        waiting: list[np.ndarray] = []
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                if out is None:
                    tokenizer = worker_tokenizer(definition.value)
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{path}")
                ids = np.append(tokenizer.ids(text.as_py() or ""), np.uint32(end_id))
                while len(ids):
                    now, ids = ids[:SEGMENT - size], ids[SEGMENT - size:]
                    parts.append((doc_id.as_py(), len(ids) > 0, len(now)))
                    waiting.append(now)
                    size += len(now)
                    if size == SEGMENT:
                        out.write(pack_segment(parts, np.concatenate(waiting)))
                        total, size, parts, waiting = total + size, 0, [], []
        if out is not None:
            if parts:
                out.write(pack_segment(parts, np.concatenate(waiting)))
            out.close()
            part = pa.array([TaskContext.get().partitionId()], pa.int32())
            yield pa.RecordBatch.from_pydict({"part": part, "path": [f"{folder}/{path}"], "n_ids": [total + size]})

    # The text's hash splits the rows of an id that many share.
    order = ("doc_id", F.xxhash64("text"))
    rows = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .repartitionByRange(*order).sortWithinPartitions(*order))
    return stored(rows.mapInArrow(write, "part int, path string, n_ids long"), f"{folder}/manifest")


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the listed files."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in (x for b in batches for x in zip(b.column("path").to_pylist(), b.column("start").to_pylist())):
            store, name = filesystem(path)
            n, crc = 0, 0
            with store.open_input_stream(name) as stream:
                for parts, ids in read_segments(stream):
                    data, at, rows = memoryview(ids.astype("<u4")).cast("B"), 0, []
                    for doc_id, known, more, size in parts.tolist():
                        crc = zlib.crc32(data[4 * at:4 * (at + size)], crc)
                        n, at = n + size, at + size
                        if not more:
                            rows.append((doc_id if known else None, start, n, crc))
                            start, n, crc = start + n, 0, 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)],
                                                         names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row per file; each learns how many ids the files before it hold.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0).cast("long")))
    return (placed.select("path", "start").repartitionByRange(max(1, files.count()), "start")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def tokenized(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write the documents' token files, read them back and report each
    document's place, length and checksum."""
    folder = new_shared_folder(documents.sparkSession, "token-ids")
    return read_token_files(write_token_files(documents, tokenizer_file, folder))


def document_tokens(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """``tokenized`` over all documents. The tokenizer defaults to
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    return tokenized(corpus_table(spark, source_dir, "documents"), tokenizer_file or default_tokenizer())


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

"""Ranked lexical search of whole texts as queries.

Documents are searched in blocks, each with its own inverted lists. A query
reads its short lists first, a term at a time, and sums them in accumulators.
The accumulators then count as one more list with known bounds, which is read
together with the long lists, a document at a time. Runs of documents that can't
reach the best k found so far are skipped in all lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mrrkit.llm.tables import corpus_table, new_shared_folder, stored

# Terms are runs of ASCII letters, digits and all other characters; A-Z are
# lower-cased.
FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
RUN = 2048  # documents that are skipped or read together
SHORT = 1 / 16  # lists of up to this share of a block's documents are summed first
MOST_POSTINGS = 4_000_000  # of one block, about 200 MB
MOST_QUERY_BYTES = 32 << 20  # text of the queries that are searched at once


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLDED).split()


@dataclass
class Queries:
    """Queries over numbered terms: of each its item, terms and their repeats."""

    items: list[int | None]
    asks: list[tuple[np.ndarray, np.ndarray]]
    numbers: dict[bytes, int]


def parse_queries(items: list[tuple[int | None, bytes]]) -> Queries:
    numbers: dict[bytes, int] = {}
    asks = []
    for _, text in items:
        found = [numbers.setdefault(t, len(numbers)) for t in terms(text)]
        asks.append(np.unique(np.array(found, np.int64), return_counts=True))
    return Queries([i for i, _ in items], asks, numbers)


class Block:
    """Inverted lists of some documents, numbered from 0 in ascending order."""

    def __init__(self, size: int, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_terms: int):
        order = np.lexsort((doc, term))
        self.size, self.doc, self.impact = size, doc[order], impact[order]
        self.runs = -(-size // RUN)
        place = term[order].astype(np.int64) * self.runs + self.doc // RUN
        # Where each term's entries of each run of documents begin, and their largest impact.
        self.starts = np.searchsorted(place, np.arange(n_terms * self.runs + 1))
        self.bounds = np.zeros(n_terms * self.runs, np.int64)
        used = np.flatnonzero(self.starts[1:] > self.starts[:-1])
        if len(used):
            self.bounds[used] = np.maximum.reduceat(self.impact, self.starts[used])
        self.bounds = self.bounds.reshape(n_terms, self.runs)
        self.lengths = self.starts[self.runs::self.runs] - self.starts[:-1:self.runs]

    def best(self, asked: np.ndarray, repeats: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) of the k best with a score above 0; of equal ones
        the first."""
        short = self.lengths[asked] <= max(k, SHORT * self.size)
        total = np.zeros(self.runs * RUN, np.int64)
        for t, n in zip(asked[short], repeats[short]):
            part = slice(self.starts[t * self.runs], self.starts[(t + 1) * self.runs])
            total[self.doc[part]] += self.impact[part] * n
        asked, repeats = asked[~short], repeats[~short]
        bounds = self.bounds[asked] * repeats[:, None]
        upper = total.reshape(-1, RUN).max(axis=1) + bounds.sum(axis=0)
        # k documents have at least this score, whatever the long lists add.
        least = max(1, int(np.partition(total, len(total) - k)[len(total) - k])) if len(total) > k else 1
        docs, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        for run in range(self.runs):
            if upper[run] < least:
                continue
            score = total[run * RUN:(run + 1) * RUN]
            rest = int(bounds[:, run].sum())
            for i in np.argsort(-bounds[:, run]):
                if not bounds[i, run] or int(score.max()) + rest < least:
                    break
                at = asked[i] * self.runs + run
                part = slice(self.starts[at], self.starts[at + 1])
                score[self.doc[part] - run * RUN] += self.impact[part] * repeats[i]
                rest -= int(bounds[i, run])
            if int(score.max()) < least:
                continue
            able = np.flatnonzero(score >= least)
            docs, scores = np.r_[docs, able + run * RUN], np.r_[scores, score[able]]
            if len(docs) > k:
                keep = np.sort(np.argsort(-scores, kind="stable")[:k])
                docs, scores = docs[keep], scores[keep]
                least = max(least, int(scores.min()))
        return docs, scores


def term_counts(documents: DataFrame, queries: Queries) -> DataFrame:
    """Per document with any term: doc_id, n (all its terms, repeats included),
    and the queries' terms in it with how often they occur."""
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(queries.numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            sizes, keys = np.zeros(len(batch), np.int64), [np.empty(0, np.int64)]
            for i, text in enumerate(batch.column("text")):
                words = terms(text.as_py())
                sizes[i] = len(words)
                found = np.fromiter(map(number, words, repeat(-1)), np.int64, len(words))
                keys.append(found[found >= 0] | i << 32)
            keys, n = np.unique(np.concatenate(keys), return_counts=True)
            ends = pa.array(np.searchsorted(keys, np.arange(len(batch) + 1) << 32), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (keys & 0xFFFFFFFF, n)]
            out = pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), *lists], names=["doc_id", "n", "terms", "counts"])
            yield out.filter(pa.array(sizes > 0))

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.encode("text", "UTF-8").alias("text"))
            .mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>"))


def _search(counted: DataFrame, queries: Queries, k: int) -> DataFrame:
    spark = counted.sparkSession
    totals = counted.agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("terms")).first()
    n_docs, all_terms, n_numbers = totals["docs"], totals["terms"] or 1, len(queries.numbers)
    weight = np.zeros(n_numbers, np.int64)
    # One row per term of the queries, whose text is bounded.
    for r in counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        weight[r["t"]] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["count"] + 1)))
    shared = spark.sparkContext.broadcast((queries.items, queries.asks, weight))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, asks, weight = shared.value

        def results(waiting: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(waiting).sort_by("doc_id").combine_chunks()
            lists = table.column("terms").combine_chunks()
            doc = np.repeat(np.arange(len(table)), np.diff(lists.offsets.to_numpy()))
            term, tf = lists.flatten().to_numpy(), table.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
            length = 25 + 75 * table.column("n").to_numpy() * n_docs // all_terms
            impact = weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[doc]))
            block = Block(len(table), doc, term, impact, n_numbers)
            found = [block.best(*ask, k) for ask in asks]
            query = np.repeat(np.arange(len(asks)), [len(d) for d, _ in found])
            docs, scores = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(query), pa.array(items, pa.int64()).take(pa.array(query)),
                 table.column("doc_id").combine_chunks().take(pa.array(docs)), pa.array(scores)], names=["query", "item_id", "doc_id", "score"])

        waiting, size = [], 0
        for batch in batches:
            for s in range(0, len(batch), 1000):
                part = batch.slice(s, 1000)
                waiting.append(part)
                size += len(part.column("terms").flatten()) + len(part)
                if size >= MOST_POSTINGS:
                    yield from results(waiting)
                    waiting, size = [], 0
        if size:
            yield from results(waiting)

    found = counted.mapInArrow(search, "query long, item_id long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def ranked_search(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k best documents for the text of every item: item_id, rank, doc_id, score.

    The score sums, over the item's terms with their repeats, a weight that falls
    with the number of documents holding the term, times a share that grows with
    its occurrences in the document and falls with the document's length. It is a
    64-bit integer. Equal scores go by doc_id. Documents and items without terms
    have no rows; repeated documents are ranked each, equal items once.

    Items are searched together up to a fixed amount of text, so what is shared
    with the tasks stays bounded."""
    spark = documents.sparkSession
    items = (items.select(F.col("item_id").cast("long").alias("item_id"), F.encode("text", "UTF-8").alias("text"))
             .filter(F.length("text") > 0).distinct())
    size = items.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    portions = -(-size // MOST_QUERY_BYTES)
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for p in range(portions):
        some = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(portions)) == p) if portions > 1 else items
        queries = parse_queries(sorted(((i, bytes(t)) for i, t in some.collect()), key=str))
        if queries.numbers:
            counted = stored(term_counts(documents, queries), new_shared_folder(spark, "term-counts"))
            result = result.unionByName(_search(counted, queries, k))
    return result


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match every benchmark item best."""
    return ranked_search(corpus_table(spark, source_dir, "documents"), corpus_table(spark, source_dir, "benchmark"))

"""Exact inner-product top-k search over sorted lists.

Every vector component is a list of candidates sorted by value. A query reads
each list from its better end, all lists to the same depth. Entries read so far
count with their value and unread ones with the value that the list has reached,
which bounds every candidate's score from above. Reading stops when few
candidates can still reach the k best scores known; only those are scored in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from mrrkit.llm.tables import corpus_table

# A list's range of values is cut into this many equal steps. Reading starts with
# several at once, as hardly any query is settled earlier.
STEPS = 10
FIRST_STOP = 5
# Queries that read the lists together.
QUERIES_AT_ONCE = 256
RESULT_SCHEMA = "query_id long, vec_id long, score long"


class SortedLists:
    """The candidates of a block, sorted by each component.

    Each component gives two lists: its values from the largest down, for positive
    query components, and its negated values likewise, for negative ones.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        order = np.argsort(vectors, axis=0, kind="stable").T
        values = np.take_along_axis(vectors.T, order, axis=1)
        self.who = np.vstack([order[:, ::-1], order])
        self.values = np.vstack([values[:, ::-1], -values])
        self.stop = FIRST_STOP
        self._read = {}

    def read(self, stop: int, kind: type) -> tuple[np.ndarray, np.ndarray]:
        """The value each list has reached after ``stop`` steps, and by how much the
        entries read until then exceed it (lists in rows, candidates in columns)."""
        if (stop, kind) not in self._read:
            first, last = self.values[:, 0], self.values[:, -1]
            reached = first - (first - last) * stop // STEPS
            above = np.zeros(self.who.shape, kind)
            for who, values, end, row in zip(self.who, self.values, reached, above):
                n = np.searchsorted(-values, -end)
                row[who[:n]] = values[:n] - end
            self._read[stop, kind] = reached, above
        return self._read[stop, kind]

    def contenders(self, queries: np.ndarray, excluded: np.ndarray, k: int) -> np.ndarray:
        """For all candidates (rows) and queries (columns): can the candidate be
        among the query's k best? ``excluded`` candidates never are."""
        if len(excluded) <= k:
            return ~excluded
        weights = np.hstack([np.maximum(queries, 0), np.maximum(-queries, 0)])
        # Sums of whole numbers are exact in floating point up to these sizes.
        largest = float((weights.astype(float) @ np.abs(self.values).max(axis=1).astype(float)).max())
        kind = np.float32 if 2 * largest < 2**24 else np.float64
        slack = 0 if 2 * largest < 2**53 else largest * 1e-12
        # Queries that read together mostly stop where those before them did.
        for self.stop in range(self.stop, STEPS + 1):
            reached, above = self.read(self.stop, kind)
            most = weights.astype(kind) @ above
            most += (weights.astype(kind) @ reached.astype(kind))[:, None]
            most[excluded.T] = -np.inf
            # The k most promising candidates are scored, and others must reach the least of these scores.
            likely = np.argpartition(most, -k, axis=1)[:, -k:]
            known = np.einsum("qkd,qd->qk", self.vectors[likely], queries).astype(float)
            known[np.take_along_axis(most, likely, axis=1) == -np.inf] = -np.inf
            able = (most >= (known.min(axis=1) - slack).astype(kind)[:, None]) & (most > -np.inf)
            if able.sum() <= 8 * k * len(queries):
                break
        return able.T


def search_lists(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best candidates of each query: positions of queries, positions of
    vectors, scores. Integer components; a query never meets its own id; ties go
    to the smaller id."""
    found = [(np.empty(0, np.int64),) * 3]
    lists = SortedLists(vectors) if len(vectors) else None
    for first in range(0, len(queries) if lists else 0, QUERIES_AT_ONCE):
        some = slice(first, first + QUERIES_AT_ONCE)
        able = lists.contenders(queries[some], (query_ids[some, None] == ids).T, k)
        for at, column in enumerate(able.T, first):
            who = np.flatnonzero(column)
            score = vectors[who] @ queries[at]
            best = np.lexsort((ids[who], -score))[:k]
            found.append((np.full(len(best), at), who[best], score[best]))
    at, who, score = (np.concatenate(x) for x in zip(*found))
    return at, who, score


def _usable(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, v): floor(scale * x) of each component; vectors without an id,
    or that are NULL, empty or hold NULL or non-finite components, are left out."""
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~bad)
            .select("vec_id", parts.alias("v")))


def top_k(vectors: DataFrame, is_query, k: int = 20, scale: int = 64, query_block: int = 8192,
          vector_block: int = 8192) -> DataFrame:
    """The k nearest other vectors of every query by integer inner product:
    (query_id, rank, vec_id, score).

    ``vectors`` has vec_id and embedding; ``is_query`` selects the queries among
    them. Queries meet vectors of their own length only. Rows are dealt into
    blocks by id; every block of queries searches every block of vectors in a
    task of its own, and only k rows per query and block are shuffled to be
    merged. Repeated rows count as candidates of their own.
    """
    rows = _usable(vectors, scale).withColumn("length", F.size("v"))
    counts = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(is_query).alias("q")).first()
    n_vectors, n_queries = -(-counts["n"] // vector_block) or 1, -(-counts["q"] // query_block) or 1

    def block(n: int):
        return F.pmod(F.xxhash64("vec_id", F.lit(n)), F.lit(n)).cast("int")

    queries = (rows.filter(is_query)
               .select("length", block(n_queries).alias("q_block"), F.lit(True).alias("is_query"), "vec_id", "v").distinct()
               .withColumn("v_block", F.explode(F.sequence(F.lit(0), F.lit(n_vectors - 1)))))
    others = (rows.select("length", block(n_vectors).alias("v_block"), F.lit(False).alias("is_query"), "vec_id", "v",
                          F.explode(F.sequence(F.lit(0), F.lit(n_queries - 1))).alias("q_block"))
              .select(queries.columns))

    def search(table: pa.Table) -> pa.Table:
        ids = table.column("vec_id").to_numpy()
        values = table.column("v").combine_chunks()
        flat = values.flatten().to_numpy().reshape(len(ids), -1)
        asks = table.column("is_query").to_numpy()
        at, who, score = search_lists(flat[asks], ids[asks], flat[~asks], ids[~asks], k)
        return pa.table({"query_id": ids[asks][at], "vec_id": ids[~asks][who], "score": score})

    # One pair of blocks a task: by hash, some tasks would get several and others none.
    pair = (F.col("q_block") * n_vectors + F.col("v_block")).cast("int")
    found = (queries.unionByName(others).withColumn("pair", pair).repartitionById(n_queries * n_vectors, "pair")
             .groupBy("pair", "length").applyInArrow(search, RESULT_SCHEMA))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    return top_k(corpus_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)

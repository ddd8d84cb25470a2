"""Exact top-k search over quantised vectors with an impact-ordered index.

The index holds postings, vector components with their positions, in segments
of descending impact (the size of the quantised component).  A search adds up
one segment after another for a block of queries at once.  After a segment,
what the remaining ones can still add to a vector's score is bounded by the
norm of its remaining components.  Once that proves all but a few vectors to
be out of the top k, the search stops and scores the possible members exactly.

Queries and vectors meet in blocks of bounded size; each pair of blocks sends
its best ``k`` for every query, and Spark ranks those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import table

#: Least impact of each segment; components of 0 have no posting.
SEGMENTS = (8, 4, 2, 1)
INDEX_ROWS = 8192
QUERY_ROWS = 1024
#: With so few possible members for each query, exact scoring costs less than another segment.
FEW = 64


def quantised(vector: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` for every component; NULL for a vector that is
    NULL or holds a NULL or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def impact_segments(vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Segments by descending impact: the components of each, 0 elsewhere,
    and for every vector the norm of what later segments hold."""
    size, above = np.abs(vectors), np.inf
    for least in SEGMENTS:
        rest = np.where(size < least, vectors, 0).astype(np.float64)
        yield np.where((size >= least) & (size < above), vectors, 0), np.sqrt((rest * rest).sum(axis=1))
        above = least


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The best ``k`` of a block for each query: positions of the queries,
    ids and scores.  Rows with the query's own id do not compete."""
    own = query_ids[:, None] == ids[None, :]
    top = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(vectors.shape[1], 1)
    exact = np.float32 if top < 2**24 else np.float64
    q, norms = queries.astype(exact), np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
    scores = np.zeros((len(queries), len(vectors)), exact)
    possible = ~own
    for segment, rest in impact_segments(vectors):
        scores += q @ segment.T.astype(exact)
        if len(ids) <= k:
            continue
        # A little wider than the bound, for rounding.
        most = norms.max(initial=0) * rest.max(initial=0)
        if most and np.median(scores.max(axis=1)) < 2 * most:
            continue  # too early to rule out much
        slack = np.outer(norms, rest).astype(exact) * exact(1.0001) + exact(top * 1e-12)
        low = np.where(own, -np.inf, scores - slack)
        kth = np.partition(low, len(ids) - k, axis=1)[:, len(ids) - k]
        possible = (scores + slack >= kth[:, None]) & ~own
        if possible.sum() <= FEW * len(queries):
            break
    at, who = np.nonzero(possible)
    found = np.empty(len(at), np.int64)
    for start in range(0, len(at), 1 << 17):
        part = slice(start, start + (1 << 17))
        found[part] = np.einsum("ij,ij->i", queries[at[part]], vectors[who[part]])
    order = np.lexsort((ids[who], -found, at))
    at, who, found = at[order], who[order], found[order]
    first = np.searchsorted(at, at)
    best = np.arange(len(at)) - first < k
    return at[best], ids[who[best]], found[best]


def _matrix(column: pa.ListArray, dims: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with 0."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(lengths), dims), np.int64)
    out[np.arange(dims)[None, :] < lengths[:, None]] = column.flatten().to_numpy()
    return out


def top_k(vectors: DataFrame, is_query: Column, *, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the integer
    inner product of the quantised vectors, for each query's ``k`` best, or
    all if there are fewer; ties go to the smaller id.

    Every row but those with the query's id competes.  Rows without an id or
    with an unusable vector (see ``quantised``) take no part.  A shorter
    vector counts as filled up with 0.  Scores must fit 64 bits.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), quantised(F.col(vector)).alias("v"), is_query.alias("q")).filter("id IS NOT NULL AND v IS NOT NULL")
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("v")).alias("dims"), F.count_if("q").alias("queries")).first()
    dims = size["dims"] or 0
    blocks, query_blocks = -(-size["n"] // INDEX_ROWS) or 1, -(-size["queries"] // QUERY_ROWS) or 1

    def blocked(df: DataFrame, n: int, name: str) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(n)).alias(name)
        return df.groupBy(block).agg(F.collect_list(F.struct("id", "v")).alias(f"{name}_rows"))

    index = blocked(rows, blocks, "block")
    queries = blocked(rows.filter("q").dropDuplicates(["id"]), query_blocks, "queries")
    pairs = queries.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))).join(index, "block")

    def run(batches):
        for batch in batches:
            for r in range(batch.num_rows):
                q, x = (batch[c].slice(r, 1).flatten() for c in ("queries_rows", "block_rows"))
                query_ids = q.field("id").to_numpy()
                at, ids, scores = search_block(query_ids, _matrix(q.field("v"), dims), x.field("id").to_numpy(), _matrix(x.field("v"), dims), k)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[at]), pa.array(ids), pa.array(scores)], ["query_id", "vec_id", "score"])

    found = pairs.select("queries_rows", "block_rows").mapInArrow(run, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth one."""
    return top_k(table(spark, tables_dir, "embeddings"), F.coalesce(F.col("vec_id") % 20 == 0, F.lit(False)))

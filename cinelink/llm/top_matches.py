"""Exact nearest vectors by inner product, from an index ordered by impact.

The index holds, per block of vectors, posting segments: which vectors have which value in which
dimension, the largest magnitudes (impacts) first. A search adds up segments level by level. What the
levels still to come can add to a score is bounded by the length of what is left of a vector, so a
search may stop as soon as few vectors can still reach the best scores found; those are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelink.workspace import checkpoint_dir

BLOCK = 4096
QUERY_BLOCK = 2048
# Components beyond this could make scores that do not fit 64 bits.
LARGEST = 1 << 24
# A search goes on to the next level while more than this share of a block's scores may still count.
FEW = 1 / 64
INDEX = "ids binary, dims binary, places binary, impacts binary, ends array<long>, rests array<double>, width int"


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of whole numbers as rows; shorter ones are filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(lengths), int(lengths.max(initial=0))), np.int64)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    if np.abs(rows).max(initial=0) > LARGEST:
        raise ValueError("a component is too large for exact scores")
    return rows


def _levels(values: np.ndarray) -> np.ndarray:
    """Impacts by magnitude: 0 for none, 1 for 1, 2 for 2 and 3, 3 for 4 to 7, and so on."""
    return np.frexp(np.abs(values).astype(float))[1]


def _index_blocks(k: int):
    """An index row per block: postings by falling level, then dimension, and the longest rest after each level."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK):
                part = batch.slice(first, BLOCK)
                ids, rows = part.column(0).to_numpy(), _matrix(part.column(1))
                order = np.lexsort([ids, *rows.T])
                ids, rows = ids[order], rows[order]
                # Equal vectors have equal scores: of each, only the k + 1 smallest ids can be among any k best.
                new = np.ones(len(rows), bool)
                new[1:] = (rows[1:] != rows[:-1]).any(axis=1)
                first_copy = np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))
                stays = np.arange(len(rows)) - first_copy <= k
                ids, rows = ids[stays], rows[stays]
                places, dims = np.nonzero(rows)
                impacts = rows[places, dims]
                level = _levels(impacts)
                order = np.lexsort([places, dims, -level])
                levels = np.arange(level.max(initial=0), 0, -1)
                # The part of each vector that lies below a level; rounding up keeps the bound safe.
                sizes = _levels(rows)
                rests = [float(np.sqrt((np.where(sizes < x, rows, 0).astype(float) ** 2).sum(axis=1).max(initial=0)) * (1 + 1e-9)) for x in levels]
                yield pa.RecordBatch.from_pylist([{
                    "ids": ids.astype(np.int64).tobytes(), "dims": dims[order].astype(np.int32).tobytes(), "places": places[order].astype(np.int32).tobytes(),
                    "impacts": impacts[order].astype(np.int32).tobytes(), "ends": np.searchsorted(-level[order], -levels, side="right").tolist(), "rests": rests, "width": rows.shape[1],
                }], pa.schema([("ids", pa.binary()), ("dims", pa.binary()), ("places", pa.binary()), ("impacts", pa.binary()), ("ends", pa.list_(pa.int64())), ("rests", pa.list_(pa.float64())), ("width", pa.int32())]))

    return run


def _query_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, QUERY_BLOCK):
            part = batch.slice(first, QUERY_BLOCK)
            rows = _matrix(part.column(2))
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.column(0).to_numpy().tobytes()]), pa.array([part.column(1).to_numpy().tobytes()]), pa.array([rows.astype(np.int32).tobytes()], pa.binary())],
                ["q_keys", "q_ids", "q_rows"],
            )


class _Best:
    """The best matches so far of a block of queries: scores and ids, the best first."""

    def __init__(self, keys: bytes, ids: bytes, rows: bytes, k: int):
        self.k, self.keys, self.ids = k, np.frombuffer(keys, np.int64), np.frombuffer(ids, np.int64)
        self.rows = np.frombuffer(rows, np.int32).reshape(len(self.ids), -1).astype(np.int64)
        self.lengths = np.sqrt((self.rows.astype(float) ** 2).sum(axis=1)) * (1 + 1e-9)
        self.query, self.score, self.match = (np.empty(0, np.int64) for _ in range(3))

    def floors(self) -> np.ndarray:
        """The score that a further match needs at least; minus infinity while there are fewer than k."""
        floors = np.full(len(self.ids), -np.inf)
        counts = np.bincount(self.query, minlength=len(self.ids))
        full = counts >= self.k
        floors[full] = self.score[np.cumsum(counts)[full] - 1]
        return floors

    def add(self, query: np.ndarray, score: np.ndarray, match: np.ndarray) -> None:
        other = match != self.ids[query]
        query, score, match = (np.concatenate([old, new[other]]) for old, new in ((self.query, query), (self.score, score), (self.match, match)))
        order = np.lexsort([match, -score, query])
        query, score, match = query[order], score[order], match[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.query, self.score, self.match = (x[rank < self.k] for x in (query, score, match))

    def search(self, block: dict) -> None:
        """Add the matches of an index block, the highest impacts first, until it is proven that few others can count."""
        ids, dims, places, impacts = (np.frombuffer(block[c], t) for c, t in (("ids", np.int64), ("dims", np.int32), ("places", np.int32), ("impacts", np.int32)))
        width = max(block["width"], self.rows.shape[1])
        queries = np.zeros((len(self.ids), width), np.float32)
        queries[:, : self.rows.shape[1]] = self.rows
        whole = np.zeros((len(ids), width), np.int64)
        whole[places, dims] = impacts
        # Sums of single precision stray from the exact score by less than this.
        doubt = self.lengths * (np.sqrt((whole.astype(float) ** 2).sum(axis=1)).max(initial=0) * (width + 2) * 2.0**-22)
        floors, start = self.floors(), 0
        scores = np.zeros((len(self.ids), len(ids)), np.float32)
        possible = None
        for end, rest in zip(block["ends"], block["rests"]):
            segment = np.zeros((len(ids), width), np.float32)
            segment[places[start:end], dims[start:end]] = impacts[start:end]
            scores += queries @ segment.T
            start = end
            if rest and np.isfinite(floors).all():
                possible = scores >= (floors - self.lengths * rest - doubt)[:, None]
                if np.count_nonzero(possible) <= FEW * possible.size:
                    break
                possible = None
        if possible is None:
            # All segments are in: at most the k + 1 best can count, the query's own vector among them, and what ties with them.
            if len(ids) > self.k + 1:
                floors = np.maximum(floors, np.partition(scores, len(ids) - self.k - 1, axis=1)[:, len(ids) - self.k - 1] - doubt)
            possible = scores >= (floors - doubt)[:, None]
        query, match = np.nonzero(possible)
        left = np.zeros((len(self.ids), width), np.int64)
        left[:, : self.rows.shape[1]] = self.rows
        step = max(1, 4_000_000 // max(1, width))
        exact = [np.einsum("ij,ij->i", left[query[i : i + step]], whole[match[i : i + step]]) for i in range(0, len(query), step)]
        self.add(query, np.concatenate([np.empty(0, np.int64), *exact]), ids[match])

    def rows_found(self) -> pa.RecordBatch:
        columns = [self.keys[self.query], self.ids[self.query], self.match, self.score]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["key", "query_id", "match_id", "score"])


def _search(k: int):
    """Search index blocks for blocks of queries; a query block keeps its best matches while it meets one index block after another."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, current = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                if current != row["q_keys"]:
                    if best:
                        yield best.rows_found()
                    current, best = row["q_keys"], _Best(row["q_keys"], row["q_ids"], row["q_rows"], k)
                best.search(row)
        if best:
            yield best.rows_found()

    return run


def top_matches(
    vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """For each query row, the ``k`` other rows whose vectors have the greatest inner product with it.

    Components x count as floor(scale * x), so that scores are whole numbers. Returns ``query_id``,
    ``rank`` from 1, ``match_id`` and ``score``; equal scores rank by the smaller id. Rows without an id,
    and vectors that are null or hold a null or a number that is not finite, take no part; missing
    components of shorter vectors count as 0. Rows with a query's own id are no matches of it; a query
    row that is there several times is answered each time. With fewer than ``k`` other rows, all are returned. Components over
    2 ** 24 after scaling raise an error. Other columns are ignored.

    The queries are a stated set, searched in blocks against the blocks of the whole index: each pair
    of blocks is one row, and the number of scores held at a time does not grow with the table.
    """
    checkpoint_dir(vectors.sparkSession)
    x = F.col("vector")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    sound = rows.where(F.col("id").isNotNull() & x.isNotNull() & finite)
    # Far beyond the limit it does not matter how large a component is.
    whole = sound.select("id", "asks", F.transform(x, lambda c: F.floor(F.greatest(F.lit(-1e12), F.least(F.lit(1e12), c * scale)))).alias("vector"))
    index = whole.select("id", "vector").mapInArrow(_index_blocks(k), INDEX).checkpoint()
    asking = whole.where("asks").select(F.monotonically_increasing_id().alias("key"), "id", "vector").checkpoint()
    groups = asking.repartition(max(1, -(-asking.count() // QUERY_BLOCK)))
    blocks = groups.mapInArrow(_query_blocks, "q_keys binary, q_ids binary, q_rows binary").checkpoint()
    found = blocks.crossJoin(index).mapInArrow(_search(k), "key long, query_id long, match_id long, score long")
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("score"), "match_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "match_id", "score")

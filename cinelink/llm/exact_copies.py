"""Find texts that are equal but for white space, shuffling only rows that may have a copy."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelink.workspace import checkpoint_dir

WHITE_SPACE = b" \t\n\x0b\x0c\r"
MIN_SLICES_LOG = 6
SLICE_CELLS_LOG = 26


def _normal(column: pa.Array) -> list[bytes]:
    return [(x or "").encode().translate(None, WHITE_SPACE) for x in column.to_pylist()]


def _hashes(texts: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(x) for x in texts], np.uint64)


def _cells(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
    """Two cells for each hash in a table of 2 ** bits cells."""
    return [(hashes >> np.uint64(shift) & np.uint64((1 << bits) - 1)).astype(np.int64) for shift in (0, bits)]


def _hashes_by_slice(slices_log: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hashes of a batch's texts, cut by their highest bits; what occurs more often than twice in it counts as twice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, counts = np.unique(_hashes(_normal(batch.column(0))), return_counts=True)
            hashes = np.repeat(hashes, np.minimum(counts, 2))
            slices, starts = np.unique((hashes >> np.uint64(64 - slices_log)).astype(np.int32), return_index=True)
            parts = [part.tobytes() for part in np.split(hashes, starts[1:])] if len(hashes) else []
            yield pa.RecordBatch.from_arrays([pa.array(slices), pa.array(parts, pa.binary())], ["slice", "hashes"])

    return run


def _mark_repeated(seen_bits: int, mark_bits: int) -> Callable[[tuple[pa.Scalar, ...], Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Of one slice's hashes, mark those that a Bloom filter of the earlier ones already holds."""
    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, marks = np.zeros(1 << seen_bits, bool), np.zeros(1 << mark_bits, bool)
        for batch in batches:
            hashes, counts = np.unique(np.frombuffer(b"".join(batch.column("hashes").to_pylist()), np.uint64), return_counts=True)
            first, second = _cells(hashes, seen_bits)
            again = (counts > 1) | (seen[first] & seen[second])
            seen[first] = seen[second] = True
            for cells in _cells(hashes[again], mark_bits):
                marks[cells] = True
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([np.packbits(marks).tobytes()])], ["slice", "marks"])

    return run


def _repeat_filter(texts: DataFrame, max_bits: int) -> tuple[Broadcast, int, int]:
    """First pass: a filter that holds the hashes of texts which may occur twice, in slices by their highest bits.

    Each slice first finds its repeated hashes with a filter of its own, 16 cells or more for each text; there are
    more slices for more texts, so that filter is as empty at every size. Only repeated hashes enter the
    filter that is sent to all executors. It has 2 ** max_bits cells at most. Returns it with the
    logarithms of its slices and of the cells in each.
    """
    bits = max(12, (16 * texts.count()).bit_length())
    slices_log = max(MIN_SLICES_LOG, bits - SLICE_CELLS_LOG)
    mark_bits = max(3, min(max_bits, bits) - slices_log)
    slices = (
        texts.mapInArrow(_hashes_by_slice(slices_log), "slice int, hashes binary")
        .groupBy("slice")
        .applyInArrow(_mark_repeated(bits - slices_log, mark_bits), "slice int, marks binary")
        .collect()
    )
    found, empty = {r["slice"]: r["marks"] for r in slices}, bytes(1 << (mark_bits - 3))
    marks = b"".join(found.get(i, empty) for i in range(1 << slices_log))
    return texts.sparkSession.sparkContext.broadcast(marks), slices_log, mark_bits


def _maybe_repeated(texts: list[bytes], repeated: tuple[Broadcast, int, int]) -> np.ndarray:
    filter_, slices_log, mark_bits = repeated
    marks, hashes = np.frombuffer(filter_.value, np.uint8), _hashes(texts)
    offset = (hashes >> np.uint64(64 - slices_log)).astype(np.int64) << mark_bits
    return np.logical_and.reduce([marks[cell >> 3] >> (7 - (cell & 7)) & 1 == 1 for cell in (offset + c for c in _cells(hashes, mark_bits))])


def find_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", max_filter_bits: int = 27) -> DataFrame:
    """Group documents whose texts are equal once white space is deleted, and pick the one that stays.

    Returns a row per document: ``id``, ``keep_id`` (the id of the row with the most code points in
    its original text, then the smallest id), ``group_size``, ``kept`` and ``text_sha256`` of the
    text without white space. Null texts count as empty, a null id as smaller than all others; rows
    that share both text and id stay or go together. Other columns are ignored.

    A first pass collects the hashes of repeated texts in a Bloom filter of 2 ** max_filter_bits bits at most; a
    second one probes it, and only rows whose text may occur twice are shuffled, as digests. All others pass
    straight through. The filter holds repeated texts alone: at its largest, with 5 million of them, it lets about
    one in 200 other rows through to the shuffle, which changes no result.
    """
    checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col(text_column).alias("text"))
    repeated = _repeat_filter(texts, max_filter_bits)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _normal(batch.column(1))
            digests = [hashlib.sha256(x).hexdigest() for x in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests), pa.array(_maybe_repeated(texts, repeated)), batch.column(2)], ["id", "text_sha256", "shuffled", "n_chars"])

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), F.coalesce(F.length(text_column), F.lit(0)).alias("n_chars"))
    rows = rows.mapInArrow(probe, "id long, text_sha256 string, shuffled boolean, n_chars int").checkpoint()
    shuffled = rows.where("shuffled")
    # The winners are dealt out anew for the join, so that Spark can split a text that very many rows share.
    winners = (
        shuffled.groupBy("text_sha256")
        .agg(F.min(F.struct(-F.col("n_chars"), "id")).alias("best"), F.count("*").alias("group_size"))
        .select("text_sha256", F.col("best.id").alias("keep_id"), "group_size")
        .hint("rebalance")
    )
    columns = ["id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"]
    alone = rows.where("not shuffled").withColumns({"keep_id": F.col("id"), "group_size": F.lit(1).cast("long")})
    return alone.select(columns).unionByName(shuffled.join(winners, "text_sha256").select(columns))


def drop_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", max_filter_bits: int = 27) -> DataFrame:
    """The documents with one row of each group of equal texts, chosen as in ``find_copies``, and all their columns.

    Of rows that share text and id, one stays. Whole rows are shuffled only where their text may occur twice.
    """
    repeated = _repeat_filter(documents.select(text_column), max_filter_bits)
    key, place = "key", documents.columns.index(text_column)
    while key in documents.columns:
        key += "_"

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _normal(batch.column(place))
            again = _maybe_repeated(texts, repeated)
            digests = [hashlib.sha256(x).digest() if a else None for x, a in zip(texts, again, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(digests, pa.binary())], [*batch.schema.names, key])

    rows = documents.mapInArrow(probe, T.StructType([*documents.schema.fields, T.StructField(key, T.BinaryType())]))
    row, order = F.struct(*(F.col(f"`{c}`") for c in documents.columns)), F.struct(-F.coalesce(F.length(text_column), F.lit(0)), id_column)
    best = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min_by(row, order).alias("row")).select("row.*")
    return rows.where(F.col(key).isNull()).drop(key).unionByName(best)

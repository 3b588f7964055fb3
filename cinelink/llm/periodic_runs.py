"""Find passages in which the same words come round again and again, and drop the repeats.

A run is a stretch of words in which every word equals the one a fixed number of words (its period)
before it, over two periods and a least length. Nearly all text falls away first: a word that occurs
only once in a segment has no partner at any distance, so it splits the segment, and the words are
counted anew in the parts until nothing changes. What is left is compared with itself at every lag.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelink.llm.arrays import list_column, offsets_of, pieces, ragged_positions

SLICE_BYTES = 4_000_000


def _split_by_frequency(codes: np.ndarray, segments: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers of the segments that stay, the start of each within these, and codes that no two segments share."""
    at = np.arange(len(codes))
    while True:
        _, codes, counts = np.unique(segments * (codes.max(initial=0) + 1) + codes, return_inverse=True, return_counts=True)
        paired = counts[codes] > 1
        at, codes, segments = at[paired], codes[paired], segments[paired]
        begins = np.ones(len(at), bool)
        begins[1:] = (np.diff(at) > 1) | (np.diff(segments) != 0)
        segments = np.cumsum(begins) - 1
        lengths = np.bincount(segments)
        long = lengths[segments] >= least
        at, codes, begins, segments = at[long], codes[long], begins[long], segments[long]
        if paired.all() and long.all():
            return at, np.flatnonzero(begins), codes


def _gram_ranks(codes: np.ndarray, longest: int) -> list[np.ndarray]:
    """For 1, 2, 4, ... words up to ``longest``, a number per place that equal stretches from there share."""
    ranks, size = [codes.astype(np.int64)], 1
    while 2 * size <= longest:
        last = ranks[-1]
        after = np.zeros_like(last)
        after[:-size] = last[size:]
        ranks.append(np.unique(last * (last.max() + 1) + after, return_inverse=True)[1])
        size *= 2
    return ranks


def _scan_lags(codes: np.ndarray, lengths: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs in segments that lie one after another, the longest first, each with a code of its own behind it: start, end, period.

    At lag q a run matches in q places in a row or more, and so in one whole block of a grid half as
    wide. Only these blocks are compared, by the numbers of their words, which takes n log n steps in all.
    """
    ranks = _gram_ranks(codes, int(lengths[0]) // 2)
    ends = np.cumsum(lengths + 1)
    starts, periods = [], []
    for lag in range(1, int(lengths[0]) // 2 + 1):
        block = (max(least - lag, lag) + 1) // 2
        level = block.bit_length() - 1
        rest = block - (1 << level)
        searched = ends[np.searchsorted(-lengths, -max(least, 2 * lag), side="right") - 1]
        grid = np.arange(0, searched - lag - block + 1, block)
        rank = ranks[level]
        same = (rank[grid] == rank[grid + lag]) & (rank[grid + rest] == rank[grid + rest + lag])
        same[1:] &= ~same[:-1]  # neighbouring blocks belong to one stretch
        hits = grid[same]
        starts.append(hits)
        periods.append(np.full(len(hits), lag))
    start, period = np.concatenate(starts), np.concatenate(periods)
    end = start.copy()
    for level in reversed(range(len(ranks))):
        rank, size, again = ranks[level], 1 << level, True
        while again:
            same = rank[end] == rank[end + period]
            end[same] += size
            back = np.maximum(start - size, 0)
            before = (start >= size) & (rank[back] == rank[back + period])
            start[before] -= size
            again = level == len(ranks) - 1 and bool(same.any() or before.any())
    end += period
    long = end - start >= np.maximum(least, 2 * period)
    start, end, period = start[long], end[long], period[long]
    # The same stretch also matches at multiples of its period; the smallest one counts.
    order = np.lexsort([period, end, start])
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(start) != 0) | (np.diff(end) != 0)
    return start[new], end[new], period[new]


def _runs(codes: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs in texts that lie one after another, by start and period."""
    at, begins, codes = _split_by_frequency(codes, np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)), least)
    if not len(at):
        return (np.empty(0, np.int64),) * 3
    lengths = np.diff(np.append(begins, len(at)))
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = begins[order], lengths[order]
    places = offsets_of(lengths + 1)
    laid_out = np.arange(places[-1]) + codes.max() + 1
    laid_out[ragged_positions(places[:-1], lengths)] = codes[ragged_positions(begins, lengths)]
    start, end, period = _scan_lags(laid_out, lengths, least)
    segment = np.searchsorted(places, start, side="right") - 1
    first = at[begins[segment]] + start - places[segment]
    order = np.lexsort([period, first])
    return first[order], (end - start)[order], period[order]


def _search(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", SLICE_BYTES):
            texts = [(text or b"").split() for text in batch.column("text").cast(pa.binary()).to_pylist()]
            offsets = offsets_of(np.array([len(words) for words in texts]))
            words = pa.array([word for words in texts for word in words], pa.binary())
            codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
            start, length, period = _runs(codes, offsets, least)
            text = np.searchsorted(offsets, start, side="right") - 1
            # How many runs a word repeats in: up by one after a run's first period, down at its end.
            depth = np.zeros(len(words) + 1, np.int64)
            np.add.at(depth, start + period, 1)
            np.add.at(depth, start + length, -1)
            stays = np.cumsum(depth)[:-1] == 0
            kept = [b" ".join(words) for words in texts]
            for i in np.unique(text):
                kept[i] = b" ".join(word for word, stay in zip(texts[i], stays[offsets[i] : offsets[i + 1]]) if stay)
            fields = {"start": start - offsets[text], "length": length, "period": period}
            runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in fields.values()], list(fields))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(offsets)), list_column(runs, np.bincount(text, minlength=len(texts))), pa.array(kept).cast(pa.string())],
                ["id", "n_words", "runs", "kept"],
            )

    return run


def find_periodic_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 12) -> DataFrame:
    """Runs of repeating words in each text, and the text with one period of each.

    Words are what white space (space, tab, line breaks) separates. Returns a row per row of
    ``documents``, repeated ones too: ``id``; ``n_words``; ``runs``, an array of ``start`` (a word number
    from 0), ``length`` and ``period`` in words, by start and period, of all runs that have ``min_words``
    words and twice their smallest period, and that no neighbouring word continues; ``kept``, the words
    that no run repeats, joined by single spaces. A null text counts as empty; ids may be null; other
    columns are ignored. Each text is searched whole within one task, in about n log n steps.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_search(min_words), f"id {id_type}, n_words long, runs array<struct<start:long,length:long,period:long>>, kept string")


def summarize_runs(found: DataFrame) -> DataFrame:
    """Per text, the number of its runs, the longest one (the first of equally long ones), and digests of all runs and of the kept words."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), (-F.col("longest.less")).alias("length"),
        F.col("longest.period").alias("period"), F.expr("1000 * -longest.less div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("kept", 256).alias("collapsed_sha256"),
    )

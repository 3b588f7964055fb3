"""Find passages of benchmark items in training documents with an index of each shard of the documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelink.llm.arrays import list_column, offsets_of, pieces, ragged_positions, strings, text_bytes
from cinelink.llm.fm_index import FmIndex
from cinelink.workspace import checkpoint_dir

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
#: Digits, letters and everything beyond ASCII make words.
IN_WORD = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.LargeBinaryArray, np.ndarray, np.ndarray]:
    """All words in lower case, their first bytes' places, and the offsets of each text's words."""
    within = IN_WORD[data]
    begins = within.copy()
    begins[1:] &= ~within[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = within[edges]
    starts = np.flatnonzero(begins)
    words = strings(LOWER[data[within]], np.append(np.flatnonzero(begins[within]), np.count_nonzero(within)))
    return words, starts, np.searchsorted(starts, offsets)


class _Windows:
    """The distinct word windows of some items, by length, as rows of word numbers, and the items that have each."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        data, offsets = text_bytes(pa.array([text for _, text in items], pa.string()))
        words, _, ends = words_of(data, offsets)
        encoded = words.dictionary_encode()
        self.vocabulary, numbers = encoded.dictionary, encoded.indices.to_numpy() + 1
        self.items = [item for item, _ in items]
        by_length: dict[int, list[tuple[np.ndarray, int]]] = {}
        for item, (i, j) in enumerate(zip(ends, ends[1:], strict=False)):
            length = min(window, j - i)
            for at in range(i, j - length + 1) if length else ():
                by_length.setdefault(int(length), []).append((numbers[at : at + length], item))
        self.patterns = {}
        for length, found in by_length.items():
            rows, which = np.unique(np.stack([row for row, _ in found]), axis=0, return_inverse=True)
            order = np.argsort(which, kind="stable")
            self.patterns[length] = rows, np.array([item for _, item in found])[order], np.searchsorted(which[order], np.arange(len(rows) + 1))
        self.shortest = min(by_length, default=0)


def _find(windows: _Windows, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", size):
            data, offsets = text_bytes(batch.column(1))
            words, starts, ends = words_of(data, offsets)
            hit, pairs = _occurrences(windows, words, ends)
            # Hit words next to each other in one document make a span.
            joined = hit[1:] & hit[:-1]
            inner = ends[(ends > 0) & (ends < len(hit))]
            joined[inner - 1] = False
            first = np.flatnonzero(hit & np.concatenate([[True], ~joined])[: len(hit)])
            last = np.flatnonzero(hit & np.concatenate([~joined, [True]])[: len(hit)])
            document = np.searchsorted(ends, first, "right") - 1
            stop = starts[last] + np.diff(text_bytes(words)[1])[last]
            spans = [pa.array(first - ends[document]), pa.array(last + 1 - ends[document]), pa.array(starts[first] - offsets[document]), pa.array(stop - offsets[document])]
            per_document = np.bincount(document, minlength=batch.num_rows)
            items = pa.array([windows.items[i] for i in pairs[:, 1]], pa.string())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), batch.column(2), pa.array(np.diff(ends)),
                    list_column(pa.StructArray.from_arrays(spans, ["first_word", "end_word", "start", "end"]), per_document),
                    list_column(items, np.bincount(pairs[:, 0], minlength=batch.num_rows)),
                ],
                ["id", "text_key", "n_words", "spans", "items"],
            )

    return run


def _occurrences(windows: _Windows, words: pa.LargeBinaryArray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words lie inside an occurrence of a window, and the distinct pairs of document and item, in order."""
    hit, none = np.zeros(len(words), bool), np.empty((0, 2), np.int64)
    if not windows.shortest or not len(words):
        return hit, none
    numbers = pc.index_in(words, value_set=windows.vocabulary).fill_null(-1).to_numpy() + 1
    # Only runs of benchmark words that are long enough for a window are indexed, each followed by a 0.
    breaks = np.zeros(len(words) + 1, bool)
    breaks[[0, -1]] = True
    breaks[ends] = True
    change = np.flatnonzero(breaks[:-1] | np.diff(numbers > 0, prepend=False))
    length = np.diff(np.append(change, len(words)))
    long = (numbers[change] > 0) & (length >= windows.shortest)
    if not long.any():
        return hit, none
    places = ragged_positions(change[long], length[long] + 1)
    symbols = np.append(numbers, 0)[places]
    symbols[np.cumsum(length[long] + 1) - 1] = 0
    index, pairs = FmIndex(symbols.astype(np.int64)), []
    change_in_cover = np.zeros(len(words) + 1, np.int32)
    for width, (patterns, items, holders) in windows.patterns.items():
        low, high = index.intervals(patterns)
        some = np.flatnonzero(low < high)
        count = (high - low)[some]
        at = places[index.locate(ragged_positions(low[some], count))]
        np.add.at(change_in_cover, at, 1)
        np.add.at(change_in_cover, at + width, -1)
        document, which = np.searchsorted(ends, at, "right") - 1, np.repeat(some, count)
        document, which = np.unique(np.stack([document, which]), axis=1)
        held = np.diff(holders)[which]
        pairs.append(np.stack([np.repeat(document, held), items[ragged_positions(holders[which], held)]], axis=1))
    hit = np.cumsum(change_in_cover[:-1]) > 0
    return hit, np.unique(np.concatenate(pairs), axis=0)


def _merged(spans: Column) -> Column:
    """Spans in order, with those that touch or overlap made one."""
    kind = "array<struct<first_word:bigint,end_word:bigint,start:bigint,end:bigint>>"

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["first_word"].alias("first_word"), F.greatest(last["end_word"], span["end_word"]).alias("end_word"), last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        touches = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end_word"] >= span["first_word"])
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.expr(f"cast(array() as {kind})"), add)


def find_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text", window: int = 13,
    shard_bytes: int = 8 << 20, block_bytes: int = 16 << 20,
) -> DataFrame:
    """Where documents hold ``window`` consecutive words of a benchmark item, or all of a shorter item.

    Words are runs of digits, letters and characters beyond ASCII, with A to Z in lower case. Returns
    a row per document: ``id``, ``n_words``, ``spans`` (merged runs of hit words, as word numbers
    ``first_word`` to ``end_word`` and bytes ``start`` to ``end``, ends exclusive) and ``items``, the ids of
    the items found, as strings. Null and empty texts have no words; items without words or id find
    nothing. Other columns are ignored.

    Each task indexes shards of its documents with an FM-index over word numbers and searches all
    windows of the benchmark backwards at once. Items are handed to the tasks in blocks of about
    ``block_bytes``, one block after another. What is found depends on a text only, so the finds of
    several blocks are merged by text: every row gives a row at every size of the benchmark, also
    repeated rows and rows without an id.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text")).where("item is not null and text is not null")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    rows = rows.withColumn("text_key", F.sha2("text", 256) if blocks > 1 else F.lit(None).cast("string"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, text_key string, n_words long, spans array<struct<first_word:long,end_word:long,start:long,end:long>>, items array<string>"

    def search(block: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        return rows.mapInArrow(_find(_Windows([tuple(r) for r in part], window), shard_bytes), schema).withColumn("items", F.array_distinct("items"))

    found = search(0)
    if blocks > 1:
        # A block's finds are written before the next one is collected, so that the driver holds one at a time.
        checkpoint_dir(documents.sparkSession)
        found, more = found.checkpoint(), None
        for block in range(1, blocks):
            hits = search(block).where(F.size("spans") > 0).groupBy("text_key").agg(F.any_value("spans").alias("spans"), F.any_value("items").alias("items")).checkpoint()
            more = hits if more is None else more.unionByName(hits)
        more = more.groupBy("text_key").agg(F.flatten(F.collect_list("spans")).alias("more_spans"), F.flatten(F.collect_list("items")).alias("more_items")).hint("rebalance")
        found = found.join(more, "text_key", "left").withColumns({
            "spans": F.when(F.col("more_spans").isNull(), F.col("spans")).otherwise(_merged(F.concat("spans", "more_spans"))),
            "items": F.when(F.col("more_items").isNull(), F.col("items")).otherwise(F.array_distinct(F.concat("items", "more_items"))),
        })
    return found.select("id", "n_words", "spans", "items")


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of the words are benchmark passages."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def hit_words(spans: Column) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, span: total + span["end_word"] - span["first_word"])

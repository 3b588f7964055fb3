"""Score the quality of texts with boosted trees over statistics of each text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelink.llm.arrays import pieces, text_bytes
from cinelink.llm.boosted_trees import BoostedTrees, train
from cinelink.llm.decontamination import words_of

#: Kinds of bytes whose shares describe a text; the last kind is everything else.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\r\n", ".,;:'\"()-", "!?", "*#$%&@^~", "|<>{}[]\\/=+_`"]
KIND = np.full(256, len(KINDS))
for _number, _letters in enumerate(KINDS):
    KIND[[ord(x) for x in _letters]] = _number
BLOCK = 1 << 20


def text_statistics(column: pa.Array) -> np.ndarray:
    """A row of numbers per text: sizes, shares of kinds of bytes, and how far words repeat."""
    data, offsets = text_bytes(column)
    count, kinds = len(column), len(KINDS) + 1
    length = np.diff(offsets)
    shares = np.bincount(np.repeat(np.arange(count) * kinds, length) + KIND[data], minlength=count * kinds).reshape(count, kinds)
    words, _, ends = words_of(data, offsets)
    number = words.dictionary_encode()
    codes, document = number.indices.to_numpy().astype(np.int64), np.repeat(np.arange(count), np.diff(ends))
    per_document = lambda mask: np.bincount(document[mask], minlength=count)
    again = np.zeros(len(codes), bool)
    again[1:] = (codes[1:] == codes[:-1]) & (document[1:] == document[:-1])
    distinct = np.bincount(np.unique(document * (len(number.dictionary) + 1) + codes) // (len(number.dictionary) + 1), minlength=count)
    n_words, lines = np.diff(ends), shares[:, 4] + 1
    some = np.maximum(n_words, 1)
    return np.column_stack([
        np.log1p(length), np.log1p(n_words), length / some, n_words / lines, per_document(again) / some, distinct / some,
        shares / np.maximum(length, 1)[:, None],
    ])


def is_held_out(id_column: Column | str) -> Column:
    """A fifth of all ids, picked by checksum, from which no labels are learnt."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary") if isinstance(id_column, str) else id_column) % 5 == 0, F.lit(False))


def train_quality_model(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality", max_rows: int = 20_000
) -> BoostedTrees:
    """Fit the classifier to at most ``max_rows`` labelled documents that are not held out.

    With more labels, those with the least hashed ids are taken. Null labels and ids are left out.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", BLOCK):
            rows = text_statistics(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(rows), pa.list_(pa.float64()))], ["id", "statistics"])

    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where(~is_held_out("id"))
    known = labels.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("double").alias("label")).where("label is not null")
    rows = texts.mapInArrow(measure, "id long, statistics array<double>").join(known, "id").orderBy(F.xxhash64("id"), "id").limit(max_rows).toArrow()
    width = text_statistics(pa.array([""])).shape[1]
    return train(np.array(rows.column("statistics").to_pylist()).reshape(-1, width), rows.column("label").to_numpy())


def _score(model: BoostedTrees, column: pa.Array) -> np.ndarray:
    rows = text_statistics(column)
    return np.concatenate([model.predict(rows[i : i + 4096]) for i in range(0, len(rows), 4096)] or [np.empty(0)])


def score_quality(documents: DataFrame, model: BoostedTrees, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The chance that each text is of good quality: a row per document with ``id`` and ``score``.

    Null texts score like empty ones. Other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", BLOCK):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_score(model, batch.column(1)))], ["id", "score"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double")


def keep_good_texts(documents: DataFrame, model: BoostedTrees, text_column: str = "text", least: float = 0.3) -> DataFrame:
    """The documents that score ``least`` or more, with all their columns."""
    return documents.mapInArrow(_keep(model, text_column, least), documents.schema)


def _keep(model: BoostedTrees, text_column: str, least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text_column, BLOCK):
            yield batch.filter(pa.array(_score(model, batch.column(text_column)) >= least))

    return run

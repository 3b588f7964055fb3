"""Group documents whose sets of word shingles are nearly the same, by MinHash postings and exact comparison."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelink.llm.arrays import list_column, pieces, text_bytes
from cinelink.llm.components import connected_components
from cinelink.workspace import checkpoint_dir

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
IN_WORD = np.ones(256, bool)
IN_WORD[[0x20, *range(0x09, 0x0E)]] = False

#: Signature coordinates, and how many of them a document is posted under at least. A pair at the limit
#: shares one of 12 posted ones but for 0.25 ** 12, and 71 of 128 in all but for five standard deviations.
COORDINATES, POSTED, DEVIATIONS = 128, 12, 5
#: A cell of values is common when it holds so many times the usual number of documents, and some more.
COMMON, SOME = 8, 32
_random = np.random.default_rng(20)
FACTORS = _random.integers(0, 1 << 63, (2, COORDINATES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLACES = _random.integers(0, 1 << 63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(column: pa.Array, size: int = 5) -> list[np.ndarray]:
    """The distinct hashes of each text's runs of ``size`` words, sorted; a shorter text is one run."""
    data, offsets = text_bytes(column)
    within = IN_WORD[data]
    begins = within.copy()
    begins[1:] &= ~within[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = within[edges]
    starts = np.flatnonzero(begins)
    ends = np.searchsorted(starts, offsets)
    if not len(starts):
        return [np.empty(0, np.uint64)] * len(column)
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data)))) if starts[0] == 0 else np.arange(len(data)) - np.concatenate([np.zeros(starts[0], np.int64), np.repeat(starts, np.diff(np.append(starts, len(data))))])
    # The part of a word beyond 4,096 bytes takes other factors by the block it lies in.
    factor = PLACES[place & 4095] + ((place >> 12).astype(np.uint64) << np.uint64(1))
    words = _mix(np.add.reduceat(np.where(within, (LOWER[data].astype(np.uint64) + np.uint64(1)) * factor, np.uint64(0)), starts))
    runs = np.zeros(len(words), np.uint64)
    for shift in range(min(size, len(words))):
        runs[: len(words) - shift] += words[shift:] * PLACES[shift]
    runs = _mix(runs)
    sets = []
    for first, end in zip(ends[:-1], ends[1:], strict=True):
        if first < end < first + size:
            short = np.sum(words[first:end] * PLACES[: end - first], dtype=np.uint64, keepdims=True) + PLACES[size + end - first]
            sets.append(_mix(short))
        else:
            sets.append(np.unique(runs[first : max(first, end - size + 1)]))
    return sets


def _sign(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 20):
            sets = shingle_sets(batch.column(1), size)
            counts = np.array([len(s) for s in sets])
            full = np.flatnonzero(counts)
            values = np.zeros((len(sets), COORDINATES), np.uint32)
            names = np.zeros((len(sets), 2), np.uint64)
            if len(full):
                hashes, starts = np.concatenate(sets), np.concatenate([[0], np.cumsum(counts[full])[:-1]])
                for i, (a, b) in enumerate(FACTORS.T):
                    least = np.minimum.reduceat((hashes ^ b) * a, starts)
                    values[full, i] = _mix(least) & np.uint64(0xFFFFFFFF)
                names[full] = np.stack([np.add.reduceat(hashes, starts), np.add.reduceat(_mix(hashes), starts)], axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(counts.astype(np.int64)), pa.array([n.tobytes() if c else None for n, c in zip(names, counts)], pa.binary()),
                    pa.array([v.tobytes() if c else None for v, c in zip(values, counts)], pa.binary()),
                ],
                ["id", "n_shingles", "set", "values"],
            )

    return run


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(text_bytes(column)[0], np.uint32).reshape(-1, COORDINATES)


def _cells(bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per coordinate, the cells that the documents' values lie in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.ascontiguousarray((_matrix(batch.column(0)) >> np.uint32(32 - bits)).T)
            yield pa.RecordBatch.from_arrays([pa.array(range(COORDINATES), pa.int32()), pa.array([c.tobytes() for c in cells], pa.binary())], ["coordinate", "cells"])

    return run


def _common_cells(bits: int, most: float) -> Callable[[tuple[pa.Scalar, ...], Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for cells in batch.column("cells"):
                counts += np.bincount(np.frombuffer(cells.as_py(), np.uint32), minlength=1 << bits)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([np.packbits(counts > most).tobytes()])], ["coordinate", "common"])

    return run


def _post(common: Broadcast, bits: int, limit: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The coordinate-value pairs that each document is posted under: rare ones, as far as these are enough.

    Values from a passage that very many documents share are common, and documents with nothing else
    in common meet only there. A document's rare values include one that it shares with a near copy, but for the
    chance given above, if enough of them are posted: the more of its values are common, the more.
    Where most are, as in a large group of near copies, ``POSTED`` of both kinds are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.unpackbits(np.frombuffer(common.value, np.uint8)).reshape(COORDINATES, -1).astype(bool)
        for batch in batches:
            values = _matrix(batch.column("values"))
            usual = marks[np.arange(COORDINATES), values >> np.uint32(32 - bits)]
            rare = np.count_nonzero(~usual, axis=1)
            differing = COORDINATES * (1 - limit)
            wanted = np.full(len(rare), np.inf)
            many = rare > differing
            wanted[many] = np.ceil(POSTED * np.log(1 - limit) / np.log(differing / rare[many]) - 1e-9)
            enough = wanted <= rare
            posted = ~usual & (np.cumsum(~usual, axis=1) <= np.where(enough, wanted, POSTED)[:, None])
            posted |= usual & ~enough[:, None] & (np.cumsum(usual, axis=1) <= POSTED)
            keys = _mix(values.astype(np.uint64) + (np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32))).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_shingles"), pa.array([v.tobytes() for v in values.astype(np.uint8)], pa.binary()), list_column(pa.array(keys[posted]), posted.sum(axis=1))],
                ["id", "n_shingles", "signature", "postings"],
            )

    return run


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole posting lists, many at once, from rows sorted by key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if cut or (held and len(keys) and held[-1].column(0)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _collisions(limit: float, partners: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of one posting list whose signatures agree often enough, by merging the list with itself.

    Rows are sorted by set size, so a row skips those before it whose sets are too small for it. It
    starts at a sixteenth of the others and goes round, so that the links of a large group form a flat
    tree, not a long chain. A row is done after ``partners`` pairs; if there is one more, a row without
    ``b`` tells that its list is open.
    """
    least = _least_agreement(limit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _lists(batches):
            keys, ids, sizes = (table.column(c).to_numpy() for c in ("key", "id", "n_shingles"))
            signatures = text_bytes(table.column("signature"))[0].reshape(-1, COORDINATES)
            rank = np.cumsum(np.append(0, keys[1:] != keys[:-1])) * (sizes.max(initial=0) + 1)
            first = np.searchsorted(rank + sizes, rank + np.ceil(limit * sizes).astype(np.int64))
            others = np.arange(len(keys)) - first
            found, out, step = np.zeros(len(keys), np.int64), [], 0
            active = np.flatnonzero(others)
            while len(active):
                other = first[active] + (others[active] // 16 + step) % others[active]
                alike = np.concatenate([np.count_nonzero(signatures[active[i : i + 8192]] == signatures[other[i : i + 8192]], axis=1) for i in range(0, len(active), 8192)]) >= least
                one, two = active[alike], other[alike]
                found[one] += 1
                out.append((keys[one], ids[one], np.where(found[one] > partners, -1, two)))
                step += 1
                active = active[(step < others[active]) & (found[active] <= partners)]
            if out:
                key, a, at = (np.concatenate(x) for x in zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(a), pa.array(ids[at], mask=at < 0)], ["key", "a", "b"])

    return run


def _links_between_groups(size: int, limit: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between different groups of whole posting lists, with at most one per row and other group.

    Rows hold their texts, so pairs are compared here by their full sets, and no pair leaves the task
    unless it links two groups. A pair that meets in several lists is compared in the first one only.
    """
    least = _least_agreement(limit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _lists(batches):
            keys, ids, groups = (table.column(c).to_numpy() for c in ("key", "id", "group"))
            groups = groups.copy()
            signatures = text_bytes(table.column("signature"))[0].reshape(-1, COORDINATES)
            postings = table.column("postings").to_pylist()
            sets = shingle_sets(table.column("text"), size)
            counts = np.array([len(x) for x in sets])
            ends, links = np.searchsorted(keys, keys, "right"), []
            for row, end in enumerate(ends):
                other = row + 1 + np.flatnonzero((groups[row + 1 : end] != groups[row]) & (counts[row] >= limit * counts[row + 1 : end]))
                other = other[np.count_nonzero(signatures[other] == signatures[row], axis=1) >= least]
                mine = set(postings[row])
                other = other[[min(mine.intersection(postings[i])) == keys[row] for i in other]] if len(other) else other
                if not len(other):
                    continue
                hashes = np.concatenate([sets[i] for i in other])
                at = np.minimum(np.searchsorted(sets[row], hashes), counts[row] - 1)
                shared = np.add.reduceat(sets[row][at] == hashes, np.concatenate([[0], np.cumsum(counts[other])[:-1]]), dtype=np.int64)
                near = other[shared >= limit * (counts[other] + counts[row] - shared)]
                joined, first = np.unique(groups[near], return_index=True)
                links += [(ids[row], ids[i]) for i in near[first]]
                groups[np.isin(groups, joined)] = groups[row]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return run


def _least_agreement(limit: float) -> int:
    return int(COORDINATES * limit - DEVIATIONS * (COORDINATES * limit * (1 - limit)) ** 0.5)


def _similar(size: int, limit: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces([batch], "text_a", 1 << 20):
                a, b = (shingle_sets(part.column(c), size) for c in ("text_a", "text_b"))
                shared = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(a, b, strict=True)])
                union = np.array([len(x) + len(y) for x, y in zip(a, b, strict=True)]) - shared
                yield part.select(["a", "b"]).filter(pa.array(shared >= limit * union))

    return run


def find_near_copies(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5, limit: float = 0.75, partners: int = 4
) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``limit`` or more between their sets of word shingles.

    Shingles are runs of ``size`` words between white space, with A to Z in lower case; a shorter text
    is one shingle. Returns a row per document: ``id``, ``n_shingles``, ``component`` (the smallest id
    reachable over links) and ``kept``, true where that is the document itself. Null and empty texts
    have no shingles and no links; a row with a null id joins its equals but finds no other links.
    Ids should be unique; other columns are ignored.

    Documents with one set are represented by the smallest id. Representatives are posted under
    coordinate-value pairs of their signatures, rare ones first (see ``_post``); pairs that meet in a list and agree in enough of all
    coordinates are compared by their full sets. At first each row brings up to ``partners`` pairs per
    list. Lists where that left some out are searched again, within their task, for all links between
    different components, so a large group links up without a pair for each two of its documents.
    """
    checkpoint_dir(documents.sparkSession)
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = rows.mapInArrow(_sign(size), "id long, n_shingles long, set binary, values binary").checkpoint()
    sets = signed.where("set is not null").groupBy("set", "n_shingles").agg(F.min("id").alias("first"))
    firsts = signed.join(sets.hint("rebalance"), ["set", "n_shingles"]).where("id = first")
    full = signed.where("set is not null").select("values")
    # About 32 documents a cell, however many there are, up to 16 MB of marks for all coordinates.
    count = full.count()
    bits = min(20, max(3, (count // 32).bit_length()))
    found = full.mapInArrow(_cells(bits), "coordinate int, cells binary").groupBy("coordinate").applyInArrow(_common_cells(bits, COMMON * count / 2**bits + SOME), "coordinate int, common binary").collect()
    marks = {r.coordinate: r.common for r in found}
    common = documents.sparkSession.sparkContext.broadcast(b"".join(marks.get(i, bytes(1 << (bits - 3))) for i in range(COORDINATES)))
    firsts = firsts.select("id", "n_shingles", "values").mapInArrow(_post(common, bits, limit), "id long, n_shingles long, signature binary, postings array<long>")
    lists = firsts.select(F.explode("postings").alias("key"), "id", "n_shingles", "signature", "postings")
    text = lambda side: rows.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}"))
    sort = lambda lists: lists.repartition("key").sortWithinPartitions("key", "n_shingles", "id")

    met = sort(lists.drop("postings")).mapInArrow(_collisions(limit, partners), "key long, a long, b long").checkpoint()
    pairs = met.where("b is not null").select("a", "b").distinct().join(text("a"), "a").join(text("b"), "b")
    links = pairs.select("a", "b", "text_a", "text_b").mapInArrow(_similar(size, limit), "a long, b long").checkpoint()
    components = connected_components(links)
    open_lists = met.where("b is null").select("key").distinct()
    if not open_lists.isEmpty():
        grouped = lists.join(open_lists, "key", "left_semi").join(components, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component").checkpoint()
        mixed = grouped.groupBy("key").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most").select("key")
        whole = grouped.join(mixed, "key", "left_semi").join(rows, "id")
        components = connected_components(links.union(sort(whole).mapInArrow(_links_between_groups(size, limit), "a long, b long")))
    named = sets.join(components.withColumnRenamed("id", "first"), "first", "left").select("set", "n_shingles", F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "id")
    return signed.select("id", "n_shingles", "set").join(named.hint("rebalance"), ["set", "n_shingles"], "left").select(
        "id", "n_shingles", component.alias("component"), F.col("id").eqNullSafe(component).alias("kept")
    )


def drop_near_copies(documents: DataFrame, id_column: str = "doc_id", **options: object) -> DataFrame:
    """The documents that stand for their group in ``find_near_copies``, with all their columns."""
    dropped = find_near_copies(documents, id_column, **options).where("not kept").select(F.col("id").alias(id_column)).checkpoint()
    return documents.join(dropped, id_column, "left_anti").select(documents.columns)

"""Find and remove passages that already occur in an earlier document, byte by byte."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelink.llm.arrays import eight_bytes, list_column, offsets_of, ragged_positions, strings, text_bytes
from cinelink.llm.fm_index import common_prefix_breaks, suffix_order

#: Texts are hashed over this many bytes at once, which processor caches hold, and suffix arrays built over about that many.
HASHED, SORTED = 1 << 17, 1 << 20
NO_ID = np.iinfo(np.int64).max


def _pack(values: np.ndarray) -> bytes:
    """Compress numbers, with their bytes of like weight side by side."""
    return zstandard.compress(np.ascontiguousarray(values.reshape(-1, 1).view(np.uint8).T).tobytes(), 1)


def _unpack(data: bytes, dtype: type) -> np.ndarray:
    flat = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(flat.T).reshape(-1).view(dtype)


def _window_keys(data: np.ndarray, length: int) -> np.ndarray:
    """A key for every window of ``length`` bytes: the least hash of the shorter strings in it.

    Equal windows have equal keys, and neighbouring windows mostly share theirs.
    """
    part = min(20, length // 2)
    count = len(data) - length + 1
    words = eight_bytes(data)
    starts = count + length - part
    key = words[:starts] * np.uint64(0x9E3779B97F4A7C15)
    for at, factor in {part - 8: 0xC2B2AE3D27D4EB4F, min(8, part - 8): 0xD6E8FEB86659FD93}.items():
        key ^= key >> np.uint64(32)
        key += words[at : at + starts] * np.uint64(factor)
    key ^= key >> np.uint64(29)
    key *= np.uint64(0x94D049BB133111EB)
    key ^= key >> np.uint64(32)
    size, wide = 1, length - part + 1
    while size * 2 <= wide:
        key = np.minimum(key[:-size], key[size:])
        size *= 2
    return np.minimum(key[:count], key[wide - size : wide - size + count])


def _spread(keys: np.ndarray) -> np.ndarray:
    """Least hashes are small numbers; spread them evenly over 48 bits."""
    return (keys * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(16)


def _segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows of one document that have one key: first window, number of windows, key."""
    starts, counts, keys = [], [], []
    for block in range(0, len(data) - length + 1, HASHED):
        key = _window_keys(data[block : block + HASHED + length - 1], length)
        within = np.ones(len(key), bool)
        for end in offsets[1:-1][(offsets[1:-1] > block) & (offsets[1:-1] < block + len(key) + length)] - block:
            within[max(0, end - length + 1) : end] = False
        change = np.concatenate([[True], (key[1:] != key[:-1]) | (within[1:] != within[:-1])])
        first = np.flatnonzero(change)
        run = np.diff(np.append(first, len(key)))
        inside = within[first]
        starts.append(first[inside] + block)
        counts.append(run[inside])
        keys.append(_spread(key[first[inside]]))
    if not starts:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.concatenate(starts), np.concatenate(counts), np.concatenate(keys)


class _Shard:
    """Some documents in a fixed order, with the window segments of their texts."""

    def __init__(self, table: pa.Table, length: int):
        table = table.select([1, 2]).rename_columns(["id", "text"]).sort_by([("id", "ascending"), ("text", "ascending")])
        self.ids = table.column("id")
        self.order = self.ids.fill_null(NO_ID).to_numpy()
        self.data, self.offsets = text_bytes(table.column("text"))
        self.length = length
        self.starts, self.counts, self.keys = _segments(self.data, self.offsets, length)
        self.documents = np.searchsorted(self.offsets, self.starts, "right") - 1

    def distinct_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """The keys in order, and which of them several documents have."""
        order = np.argsort(self.keys, kind="stable")
        keys, documents = self.keys[order], self.documents[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
        last = np.append(first[1:], len(keys)) - 1
        return keys[first], documents[first] != documents[last]

    def keep(self, repeated: np.ndarray) -> None:
        """Keep only the segments whose keys are repeated ones, and find the distinct strings among them."""
        at = np.searchsorted(repeated, self.keys)
        found = repeated[np.minimum(at, len(repeated) - 1)] == self.keys if len(repeated) else np.zeros(len(at), bool)
        self.starts, self.counts, self.keys, self.documents = (x[found] for x in (self.starts, self.counts, self.keys, self.documents))
        lengths = self.counts + self.length - 1
        texts = strings(self.data[ragged_positions(self.starts, lengths)], offsets_of(lengths)).dictionary_encode()
        self.entries = texts.dictionary
        self.entry = texts.indices.to_numpy()
        _, self.first = np.unique(self.entry, return_index=True)
        self.entry_id = self.order[self.documents[self.first]]  # documents are in order of their ids


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(16)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _ranges(sorted_buckets: np.ndarray) -> list[tuple[int, int, int]]:
    first = np.flatnonzero(np.concatenate([[True], sorted_buckets[1:] != sorted_buckets[:-1]])[: len(sorted_buckets)])
    return [(int(sorted_buckets[a]), int(a), int(b)) for a, b in zip(first, np.append(first[1:], len(sorted_buckets)), strict=True)]


def _keys_of_shard(length: int, buckets: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        shard = table.column(0)[0].as_py()
        keys, several = _Shard(table, length).distinct_keys()
        rows = [(b, shard, _pack(np.diff(keys[i:j], prepend=np.uint64(0))), np.packbits(several[i:j]).tobytes()) for b, i, j in _ranges(_bucket(keys, buckets))]
        return _rows(rows, ("bucket", "shard", "keys", "several"))

    return run


def _rows(rows: list[tuple], names: tuple[str, ...]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.table({n: pa.array(c, pa.binary() if n not in ("bucket", "shard", "kind") else pa.int32()) for n, c in zip(names, columns, strict=True)})


def _repeated_keys(table: pa.Table) -> pa.Table:
    """Of one bucket: which keys of each shard other documents have too."""
    shards = [np.cumsum(_unpack(x.as_py(), np.uint64), dtype=np.uint64) for x in table.column("keys")]
    several = [np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=len(k)).astype(bool) for x, k in zip(table.column("several"), shards, strict=True)]
    keys = np.concatenate(shards)
    distinct, index, count = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = count > 1
    repeated[index[np.concatenate(several)]] = True
    rows, at = [], 0
    for shard, own in zip(table.column("shard").to_pylist(), shards, strict=True):
        marked = own[repeated[index[at : at + len(own)]]]
        at += len(own)
        if len(marked):
            rows.append((0, table.column("bucket")[0].as_py(), shard, _pack(np.diff(marked, prepend=np.uint64(0)))))
    return _rows(rows, ("kind", "bucket", "shard", "marks"))


def _read_marks(table: pa.Table, kind: int) -> dict[int, bytes]:
    return {b: m for k, b, m in zip(*(table.column(c).to_pylist() for c in ("kind", "bucket", "marks")), strict=True) if k == kind}


def _marked_shard(table: pa.Table, marks: pa.Table, length: int) -> _Shard:
    shard = _Shard(table, length)
    found = _read_marks(marks, 0)
    shard.keep(np.concatenate([np.cumsum(_unpack(found[b], np.uint64), dtype=np.uint64) for b in sorted(found)] or [np.empty(0, np.uint64)]))
    return shard


def _strings_of_shard(length: int, buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(table: pa.Table, marks: pa.Table) -> pa.Table:
        names = ("bucket", "shard", "texts", "lengths", "ids")
        if not table.num_rows:
            return _rows([], names)
        shard = _marked_shard(table, marks, length)
        data, offsets = text_bytes(shard.entries)
        lengths = np.diff(offsets)
        bucket = _bucket(shard.keys[shard.first], buckets)
        rows = []
        for b, i, j in _ranges(np.sort(bucket)):
            own = np.flatnonzero(bucket == b)
            text = data[ragged_positions(offsets[own], lengths[own])]
            rows.append((b, table.column(0)[0].as_py(), zstandard.compress(text.tobytes(), 3), _pack(lengths[own].astype(np.uint32)), _pack(shard.entry_id[own])))
        return _rows(rows, names)

    return run


def _first_occurrences(texts: pa.LargeBinaryArray, ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of distinct strings the least id of a string that holds it, and the strings' offsets into these."""
    data, offsets = text_bytes(texts)
    lengths = np.diff(offsets)
    windows = offsets_of(lengths - length + 1)
    least = np.empty(windows[-1], np.int64)
    heads = data[ragged_positions(offsets[:-1], np.full(len(texts), length))]
    step = HASHED // length * length
    keys = np.concatenate([_window_keys(heads[i : i + step], length)[::length] for i in range(0, len(heads), step)])
    _, key, sharing = np.unique(keys, return_inverse=True, return_counts=True)
    alone = np.flatnonzero(sharing[key] == 1)  # no other string can hold one of their windows
    least[ragged_positions(windows[alone], lengths[alone] - length + 1)] = np.repeat(ids[alone], lengths[alone] - length + 1)
    order = np.flatnonzero(sharing[key] > 1)
    order = order[np.argsort(key[order], kind="stable")]
    key = key[order]
    size = np.cumsum(lengths[order] + 1)
    begin = 0
    while begin < len(order):  # strings of one key stay together
        end = int(np.searchsorted(size, (size[begin - 1] if begin else 0) + SORTED, "right"))
        end = int(np.searchsorted(key, key[max(end, begin + 1) - 1], "right"))
        own = order[begin:end]
        begin = end
        spaced = offsets_of(lengths[own] + 1)
        place = ragged_positions(spaced[:-1], lengths[own])
        text = data[ragged_positions(offsets[own], lengths[own])]
        code = np.zeros(256, np.int64)
        used = np.flatnonzero(np.bincount(text, minlength=256))
        code[used] = np.arange(1, len(used) + 1)
        symbols = np.zeros(spaced[-1], np.int64)
        symbols[place] = code[text]
        suffixes = suffix_order(symbols, length)
        group = np.cumsum(common_prefix_breaks(symbols, suffixes, length)) - 1
        holder = np.full(len(symbols), NO_ID)
        starts = ragged_positions(spaced[:-1], lengths[own] - length + 1)
        holder[starts] = np.repeat(ids[own], lengths[own] - length + 1)
        first = np.minimum.reduceat(holder[suffixes], np.flatnonzero(np.diff(group, prepend=-1)))
        holder[suffixes] = first[group]
        least[ragged_positions(windows[own], lengths[own] - length + 1)] = holder[starts]
    return least, windows


def _earlier_windows(length: int) -> Callable[[pa.Table], pa.Table]:
    """Of one bucket: which windows of each shard's strings a document with a smaller id holds."""

    def run(table: pa.Table) -> pa.Table:
        lengths = [_unpack(x.as_py(), np.uint32).astype(np.int64) for x in table.column("lengths")]
        ids = np.concatenate([_unpack(x.as_py(), np.int64) for x in table.column("ids")])
        data = np.frombuffer(b"".join(zstandard.decompress(x.as_py()) for x in table.column("texts")), np.uint8)
        texts = strings(data, offsets_of(np.concatenate(lengths))).dictionary_encode()
        entry = texts.indices.to_numpy()
        first = np.full(len(texts.dictionary), NO_ID)
        np.minimum.at(first, entry, ids)
        least, windows = _first_occurrences(texts.dictionary, first, length)
        rows, at = [], 0
        for shard, own in zip(table.column("shard").to_pylist(), lengths, strict=True):
            mine = entry[at : at + len(own)]
            counts = own - length + 1
            earlier = least[ragged_positions(windows[mine], counts)] < np.repeat(ids[at : at + len(own)], counts)
            at += len(own)
            rows.append((1, table.column("bucket")[0].as_py(), shard, zstandard.compress(np.packbits(earlier).tobytes(), 1)))
        return _rows(rows, ("kind", "bucket", "shard", "marks"))

    return run


def _remaining_text(length: int, buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(table: pa.Table, marks: pa.Table) -> pa.Table:
        shard = _marked_shard(table, marks, length)
        earlier = _read_marks(marks, 1)
        bucket = _bucket(shard.keys[shard.first], buckets)
        counts = shard.counts[shard.first]
        at = offsets_of(counts)
        marked = np.zeros(at[-1], bool)
        for b, data in earlier.items():
            own = np.flatnonzero(bucket == b)
            marked[ragged_positions(at[own], counts[own])] = np.unpackbits(np.frombuffer(zstandard.decompress(data), np.uint8), count=int(counts[own].sum()))
        # A later document of the shard that holds a string repeats it as a whole.
        repeats = shard.order[shard.documents] > shard.entry_id[shard.entry]
        covered = marked[ragged_positions(at[shard.entry], shard.counts)] | np.repeat(repeats, shard.counts)
        starts = ragged_positions(shard.starts, shard.counts)[covered]
        change = np.zeros(len(shard.data) + 1, np.int32)
        change[starts] += 1
        change[starts + length] -= 1
        removed = np.cumsum(change[:-1]) > 0
        if not table.num_rows:
            return pa.table({"id": pa.array([], pa.int64()), "n_bytes": pa.array([], pa.int64()), "removed": list_column(pa.array([], _SPAN), np.empty(0, int)), "kept": pa.array([], pa.binary())})
        edge = np.diff(removed.astype(np.int8), prepend=0, append=0)
        first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        # A run never crosses two documents unseen: it is cut where the next one starts.
        inner = shard.offsets[1:-1][(shard.offsets[1:-1] > 0) & (shard.offsets[1:-1] < len(removed))]
        inner = np.unique(inner[removed[inner] & removed[inner - 1]])
        first, last = np.sort(np.append(first, inner)), np.sort(np.append(last, inner))
        document = np.searchsorted(shard.offsets, first, "right") - 1
        base = shard.offsets[document]
        spans = pa.StructArray.from_arrays([pa.array(first - base), pa.array(last - base)], fields=list(_SPAN))
        kept = offsets_of(~removed)[shard.offsets]
        return pa.table({
            "id": shard.ids,
            "n_bytes": pa.array(np.diff(shard.offsets)),
            "removed": list_column(spans, np.bincount(document, minlength=table.num_rows)),
            "kept": strings(shard.data[~removed], kept).cast(pa.binary()),
        })

    return run


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def remove_earlier_passages(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 50,
    shard_bytes: int = 4 << 20, bucket_bytes: int = 8 << 20,
) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts in a document with a smaller id.

    Returns a row per document: ``id``, ``n_bytes`` of the whole text, ``removed`` (maximal
    removed byte ranges, ends exclusive) and ``kept``, the remaining bytes. Texts are judged as
    given, not by what is left of them, and strings never cross documents.

    Every window of ``length`` bytes has a key, the least hash of the short strings in it, so equal
    windows of any two documents meet in one bucket. First only keys travel, and those that a single
    document has drop out; then the distinct strings around repeated keys do. A bucket sorts their
    suffixes and expands intervals of the Burrows-Wheeler transform up to ``length`` symbols, which
    groups equal windows and gives the least id that holds each. Only bit marks travel back. Shards
    of about ``shard_bytes`` of text send each string once, however many of their documents repeat it.

    Null and empty texts, and texts shorter than ``length``, stay whole. A null id counts as larger
    than all others; rows with equal ids remove nothing from each other. Other columns are ignored.
    """
    if length < 16:
        raise ValueError("length must be 16 or more")
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards, buckets = 1 + total // shard_bytes, 1 + total // bucket_bytes
    rows = rows.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), "id", "text")
    by_shard = rows.groupBy("shard")
    marks = "kind int, bucket int, shard int, marks binary"
    keys = by_shard.applyInArrow(_keys_of_shard(length, buckets), "bucket int, shard int, keys binary, several binary")
    repeated = keys.groupBy("bucket").applyInArrow(_repeated_keys, marks)
    texts = by_shard.cogroup(repeated.groupBy("shard")).applyInArrow(
        _strings_of_shard(length, buckets), "bucket int, shard int, texts binary, lengths binary, ids binary"
    )
    earlier = texts.groupBy("bucket").applyInArrow(_earlier_windows(length), marks)
    return by_shard.cogroup(repeated.unionByName(earlier).groupBy("shard")).applyInArrow(
        _remaining_text(length, buckets), "id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    )

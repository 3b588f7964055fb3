"""SentencePiece vocabularies: encode texts into pieces, decode pieces, and count them.

One search serves both kinds of model. It goes through a word place by place and keeps the best way to
each place. For a unigram model the best way has the greatest sum of scores. A merge (BPE) model joins
letters in the order of its scores; there, a piece may follow another one only if merging would
have left the border between them alone. That holds for exactly one way to each place, so the same
search gives what the merges give, without carrying them out.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from cinelink.llm.arrays import list_column, offsets_of, pieces, ragged_positions, strings, text_bytes

SPACE = "▁"
FACTOR = np.uint64(0x9E3779B97F4A7C15)
BLOCK = 1 << 22
#: Longer words are searched one by one, by their matches only.
LONG = 400
MERGES = 2  # the number of this kind of model in its file
NEVER = 1 << 40
#: Words whose number of pieces a task remembers.
MOST_KNOWN = 1_000_000


class Merges:
    """In which order a merge model joins pieces, and which pieces can stand side by side in its result."""

    def __init__(self, names: list[str], scores: np.ndarray):
        number = {name: i for i, name in enumerate(names)}
        # Of equal ranks, the leftmost pair is joined first. Letters are there from the start.
        self.rank = np.unique(-scores, return_inverse=True)[1].tolist()
        self.joined = {
            (number[name[:i]], number[name[i:]]): self.rank[piece] for piece, name in enumerate(names) for i in range(1, len(name)) if name[:i] in number and name[i:] in number
        }
        self.parts = [self._last_parts([number.get(letter, -1) for letter in name], names, number) for name in names]
        for piece, name in enumerate(names):
            if len(name) == 1:
                self.rank[piece] = -1

    def _last_parts(self, parts: list[int], names: list[str], number: dict[str, int]) -> tuple[int, int]:
        """The two pieces that a piece is joined from at last."""
        while len(parts) > 2:
            first = min(range(len(parts) - 1), key=lambda i: self.joined.get((parts[i], parts[i + 1]), NEVER))
            parts[first : first + 2] = [number.get(names[parts[first]] + names[parts[first + 1]], -1)]
        return (parts[0], parts[-1])

    def border_stays(self, left: int, right: int) -> bool:
        """Whether merging leaves the border between two pieces alone.

        The joins that made the two pieces are undone, the latest first. At no time may the pieces then
        at the border have been the next ones to be joined.
        """
        limit = NEVER
        while True:
            if self.joined.get((left, right), NEVER) < limit:
                return False
            if self.rank[left] > self.rank[right]:
                limit, left = self.rank[left], self.parts[left][1]
            elif self.rank[right] >= 0:
                limit, right = self.rank[right] + 1, self.parts[right][0]
            else:
                return True


class Borders:
    """Remembers which pairs of pieces can stand side by side; -1 stands for a word's start or an unknown letter."""

    def __init__(self, merges: Merges):
        self.merges, self.count = merges, len(merges.rank)
        self.known: dict[int, bool] = {}
        self.keys, self.values = np.full(1 << 20, -1), np.zeros(1 << 20, bool)

    def allows(self, left: int, right: int) -> bool:
        key = left * self.count + right
        if key < 0:
            return True
        if (stays := self.known.get(key)) is None:
            stays = self.known[key] = self.merges.border_stays(left, right)
        return stays

    def allow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.count + right
        slots = ((keys.astype(np.uint64) * FACTOR) >> np.uint64(44)).astype(np.int64)
        out = self.values[slots] | (left < 0)
        new = np.flatnonzero((self.keys[slots] != keys) & (left >= 0))
        if len(new):
            distinct, which = np.unique(keys[new], return_inverse=True)
            out[new] = np.array([self.allows(*divmod(key, self.count)) for key in distinct.tolist()])[which]
            self.keys[slots[new]], self.values[slots[new]] = keys[new], out[new]
        return out


def _long_way(vocabulary: Vocabulary, borders: Borders | None, size: int, start: np.ndarray, length: np.ndarray, piece: np.ndarray) -> list[tuple[int, int]]:
    """The way through one word of ``size`` letters by its matches: pieces and where they start, -1 for an unknown letter."""
    best, came, last = [-np.inf] * (size + 1), [0] * (size + 1), [-1] * (size + 1)
    best[0] = 0.0
    known = np.zeros(size, bool)
    known[start[length == 1]] = True
    single = np.flatnonzero(~known)
    start, length, piece = np.append(start, single), np.append(length, np.ones(len(single), np.int64)), np.append(piece, np.full(len(single), -1))
    order = np.lexsort([length, start])
    scores = vocabulary.scores.tolist()
    for i, n, p in zip(start[order].tolist(), length[order].tolist(), piece[order].tolist()):
        if borders is None:
            total = best[i] + (scores[p] if p >= 0 else vocabulary.unknown_score)
        else:
            total = best[i] if p < 0 or borders.allows(last[i], p) else -np.inf
        if total > best[i + n]:
            best[i + n], came[i + n], last[i + n] = total, i, p
    way, place = [], size
    while place:
        way.append((last[place], came[place]))
        place = came[place]
    return way[::-1]


@dataclass
class Vocabulary:
    """The pieces of a model file that texts are made of, with what encoding and decoding need to know."""

    model: bytes
    pieces: list[str] = field(default_factory=list)
    ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.empty(0))
    byte_ids: np.ndarray | None = None

    def __post_init__(self) -> None:
        processor = self.processor()
        every = range(processor.get_piece_size())
        ordinary = [i for i in every if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i) or processor.is_byte(i))]
        self.pieces = [processor.id_to_piece(i) for i in ordinary]
        self.ids, self.scores = np.array(ordinary), np.array([processor.get_score(i) for i in ordinary])
        byte_ids = [i for i in every if processor.is_byte(i)]
        self.byte_ids = np.array(byte_ids) if len(byte_ids) == 256 else None
        self.unknown, self.unknown_score = processor.unk_id(), self.scores.min() - 10
        self.longest = max(map(len, self.pieces))
        self.leads_with_space = processor.normalize("a").startswith(SPACE)
        #: Pieces never reach over the start of a word, so words can be encoded one by one.
        self.by_words = not any(SPACE in piece.lstrip(SPACE) for piece in self.pieces)
        text = {i: processor.id_to_piece(i).replace(SPACE, " ").encode() for i in ordinary} | {i: bytes([b]) for b, i in enumerate(byte_ids)}
        text[self.unknown] = " ⁇ ".encode()
        self.output = [text.get(i, b"") for i in every]
        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(self.model)
        self.merges = Merges(self.pieces, self.scores) if model.trainer_spec.model_type == MERGES else None

    def processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """A vocabulary from a SentencePiece model file; by default the one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return Vocabulary(file.read())


def _words(vocabulary: Vocabulary, processor: sentencepiece.SentencePieceProcessor, column: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of normalised texts, each text's words as numbers, and the offsets of the texts in these."""
    texts = processor.normalize(column.fill_null("").to_pylist())
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    begins = np.zeros(len(data) + 1, bool)
    if vocabulary.by_words and len(data) > 2:
        mark = np.zeros(len(data) + 1, bool)
        mark[: len(data) - 2] = (data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81)
        begins = mark.copy()
        begins[3:] &= ~mark[:-3]  # more spaces belong to the word after them
    begins[offsets] = True
    starts = np.flatnonzero(begins[:-1])
    words = strings(data, np.append(starts, len(data))).dictionary_encode()
    return words.dictionary.cast(pa.large_string()).to_pylist(), words.indices.to_numpy(), np.searchsorted(starts, offsets)


class Encoder:
    """Viterbi search for the best way through each word, for all words of one length at once."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.processor = vocabulary, vocabulary.processor()
        self.borders = Borders(vocabulary.merges) if vocabulary.merges else None
        self.points = np.zeros((len(vocabulary.pieces), vocabulary.longest), np.uint64)
        for row, piece in enumerate(vocabulary.pieces):
            self.points[row, : len(piece)] = [ord(x) for x in piece]
        keys = np.zeros(len(self.points), np.uint64)
        length = np.array([len(piece) for piece in vocabulary.pieces])
        for column in range(vocabulary.longest):
            keys = np.where(column < length, (keys + self.points[:, column] + np.uint64(1)) * FACTOR, keys)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.near = np.zeros(1 << 18, bool)
        self.near[keys >> np.uint64(46)] = True

    def _lookup(self, keys: np.ndarray, points: np.ndarray, length: int) -> np.ndarray:
        """The piece that each substring is, or -1: hashes probe the sorted keys, then the letters are compared."""
        found = np.full(keys.shape, -1)
        row, start = np.nonzero(self.near[keys >> np.uint64(46)])
        at = np.searchsorted(self.keys, keys[row, start])
        piece = self.order[np.minimum(at, len(self.keys) - 1)]
        same = self.keys[np.minimum(at, len(self.keys) - 1)] == keys[row, start]
        row, start, piece = row[same], start[same], piece[same]
        for k in range(length):
            same = self.points[piece, k] == points[row, start + k]
            row, start, piece = row[same], start[same], piece[same]
        found[row, start] = piece
        return found

    def encode_words(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of words of one length (rows of code points), as one array, and their number per word.

        Of equally good ways to reach a place, the one whose last piece starts first wins; a merge model
        has one way only. Unknown letters come out as -1 minus the code point.
        """
        count, size = points.shape
        vocabulary, best = self.vocabulary, np.full((size + 1, count), -np.inf)
        best[0] = 0
        came, piece = np.zeros((size + 1, count), np.int64), np.zeros((size + 1, count), np.int64)
        keys, matches = np.zeros((count, size), np.uint64), []
        for length in range(1, min(vocabulary.longest, size) + 1):
            keys = (keys[:, : size - length + 1] + points[:, length - 1 :] + np.uint64(1)) * FACTOR
            matches.append(np.ascontiguousarray(self._lookup(keys, points, length).T))
        if size > LONG:
            ways = [self._encode_long(points[word], [match[:, word] for match in matches]) for word in range(count)]
            return np.concatenate(ways), np.array([len(way) for way in ways])
        last = np.full((size + 1, count), -1)
        for start in range(size):
            for length in range(1, min(vocabulary.longest, size - start) + 1):
                match = matches[length - 1][start]
                if self.borders:
                    here = np.flatnonzero((match >= 0) | (length == 1))
                    here = here[best[start, here] == 0]
                    found = match[here]
                    allowed = (found < 0) | self.borders.allow(last[start, here], np.maximum(found, 0))
                    here, found = here[allowed], found[allowed]
                    best[start + length, here], came[start + length, here], last[start + length, here] = 0, start, found
                    piece[start + length, here] = np.where(found >= 0, vocabulary.ids[found], -1 - points[here, start].astype(np.int64))
                    continue
                score = np.where(match >= 0, vocabulary.scores[match], vocabulary.unknown_score if length == 1 else -np.inf) + best[start]
                better = np.flatnonzero(score > best[start + length])
                best[start + length, better], came[start + length, better] = score[better], start
                piece[start + length, better] = np.where(match[better] >= 0, vocabulary.ids[match[better]], -1 - points[better, start].astype(np.int64))
        out, number = np.zeros((count, size), np.int64), np.zeros(count, np.int64)
        place, word = np.full(count, size), np.arange(count)
        while len(word):
            number[word] += 1
            out[word, size - number[word]] = piece[place, word]
            place = came[place, word]
            word, place = word[place > 0], place[place > 0]
        return out[np.arange(size) >= size - number[:, None]], number

    def _encode_long(self, points: np.ndarray, matches: list[np.ndarray]) -> np.ndarray:
        starts = [np.flatnonzero(match >= 0) for match in matches]
        length = np.repeat(np.arange(1, len(matches) + 1), [len(x) for x in starts])
        found = np.concatenate([match[x] for match, x in zip(matches, starts)])
        way = _long_way(self.vocabulary, self.borders, len(points), np.concatenate(starts), length, found)
        return np.array([self.vocabulary.ids[piece] if piece >= 0 else -1 - int(points[place]) for piece, place in way])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all texts, and the number of them in each text."""
        words, numbers, ends = _words(self.vocabulary, self.processor, column)
        lengths = np.array([len(w) for w in words], np.int64)
        parts, counts, order = [], [], np.argsort(lengths, kind="stable")
        order = order[lengths[order] > 0]
        begin = 0
        while begin < len(order):
            size = int(lengths[order[begin]])
            end = min(int(np.searchsorted(lengths[order], size, "right")), begin + max(1, (BLOCK >> 2) // size))
            text = "".join(words[i] for i in order[begin:end]).encode("utf-32-le")
            found, number = self.encode_words(np.frombuffer(text, np.uint32).reshape(-1, size).astype(np.uint64))
            parts.append(found)
            counts.append(number)
            begin = end
        found, count = _spell(np.concatenate([*parts, np.empty(0, np.int64)]), np.concatenate([*counts, np.empty(0, np.int64)]), self.vocabulary)
        starts, sizes = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        starts[order], sizes[order] = offsets_of(count)[:-1], count
        total = offsets_of(sizes[numbers])[ends]
        return found[ragged_positions(starts[numbers], sizes[numbers])], np.diff(total)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Texts from their piece ids; bytes that are no valid text become replacement characters."""
        data, offsets = text_bytes(pa.array(self.vocabulary.output, pa.binary()))
        lengths = np.diff(offsets)[ids]
        text, ends = data[ragged_positions(offsets[ids], lengths)], offsets_of(lengths)[offsets_of(counts)]
        begins = ends[:-1].copy()
        if self.vocabulary.leads_with_space:
            some = np.flatnonzero(np.diff(ends))
            begins[some] += text[begins[some]] == 32
        return pa.array([text[i:j].tobytes().decode("utf-8", "replace") for i, j in zip(begins, ends[1:], strict=True)], pa.string())


def _bytes_in(points: np.ndarray) -> np.ndarray:
    return 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)


def _spell(found: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Replace unknown letters by the pieces of their bytes, or by the unknown piece if there are none."""
    unknown = np.flatnonzero(found < 0)
    if vocabulary.byte_ids is None or not len(unknown):
        return np.where(found < 0, vocabulary.unknown, found), counts
    points = -1 - found[unknown]
    size = np.ones(len(found), np.int64)
    size[unknown] = _bytes_in(points)
    out = np.repeat(found, size)
    out[out < 0] = vocabulary.byte_ids[np.frombuffer("".join(map(chr, points)).encode(), np.uint8)]
    return out, np.diff(offsets_of(size)[offsets_of(counts)])


class Counter:
    """The number of pieces only: an automaton finds all pieces in all words, and scores and counts go along."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.processor = vocabulary, vocabulary.processor()
        self.borders = Borders(vocabulary.merges) if vocabulary.merges else None
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, piece in enumerate(vocabulary.pieces):
            self.automaton.add_word(piece, number)
        self.automaton.make_automaton()
        self.lengths = np.array([len(piece) for piece in vocabulary.pieces])
        self.known: dict[str, int] = {}

    def count(self, column: pa.Array) -> np.ndarray:
        """The number of pieces in each text, with the same choice among equal scores as ``Encoder``."""
        words, numbers, ends = _words(self.vocabulary, self.processor, column)
        new = [word for word in words if word not in self.known]
        if len(self.known) + len(new) > MOST_KNOWN:
            self.known, new = {}, words
        if new:
            self.known.update(zip(new, self._count_words(new).tolist()))
        counts = np.array([self.known[word] for word in words], np.int64)
        return np.diff(offsets_of(counts[numbers])[ends])

    def _count_words(self, words: list[str]) -> np.ndarray:
        vocabulary = self.vocabulary
        sizes = np.array([len(w) for w in words])
        places = offsets_of(sizes + 1)  # a word has a place before each letter and one at its end
        # No piece holds the character between the words, so one search finds the pieces of all of them.
        matches = chain.from_iterable(self.automaton.iter("\0".join(words)))
        stop, piece = np.fromiter(matches, np.int64).reshape(-1, 2).T
        stop = stop + 1
        length, score, number = self.lengths[piece], vocabulary.scores[piece], np.ones(len(piece), np.int64)
        points = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32)
        known = np.zeros(places[-1] + 1, bool)
        known[places[1:] - 1] = True
        known[stop[length == 1] - 1] = True
        unknown = np.flatnonzero(~known[:-1])
        letters = _bytes_in(points[unknown]) if vocabulary.byte_ids is not None else np.ones(len(unknown), np.int64)
        start, piece = np.concatenate([stop - length, unknown]), np.concatenate([piece, np.full(len(unknown), -1)])
        length, number = np.concatenate([length, np.ones(len(unknown), np.int64)]), np.concatenate([number, letters])
        score = np.concatenate([score, np.full(len(unknown), vocabulary.unknown_score)])
        word = np.searchsorted(places, start, side="right") - 1
        best, count, last = np.full(places[-1], -np.inf), np.zeros(places[-1], np.int64), np.full(places[-1], -1)
        best[places[:-1]] = 0
        for w in np.flatnonzero(sizes > LONG):
            mine = (word == w) & (piece >= 0)
            way = _long_way(vocabulary, self.borders, int(sizes[w]), start[mine] - places[w], length[mine], piece[mine])
            count[places[w + 1] - 1] = sum(found >= 0 for found, _ in way) + letters[(unknown >= places[w]) & (unknown < places[w + 1])].sum()
        # Places and lengths in words of limited length make small numbers, which are sorted in linear time.
        step = np.where(sizes[word] <= LONG, (start - places[word]) * (vocabulary.longest + 1) + length, -1)
        step = step.astype(np.int16 if (LONG + 1) * (vocabulary.longest + 1) < 1 << 15 else np.int64)
        order = np.argsort(step, kind="stable")
        order = order[np.searchsorted(step[order], 0) :]
        start, length, score, number, piece, step = (x[order] for x in (start, length, score, number, piece, step))
        edges = np.flatnonzero(np.diff(step, prepend=step.dtype.type(-1), append=step.dtype.type(-1)))
        for i, j in zip(edges[:-1], edges[1:], strict=True):  # pieces of one length from one place of their words
            source, target = start[i:j], start[i:j] + length[i:j]
            if self.borders:
                after = np.maximum(piece[i:j], 0)
                total = np.where((piece[i:j] < 0) | self.borders.allow(last[source], after), best[source], -np.inf)
            else:
                total = best[source] + score[i:j]
            better = total > best[target]
            best[target[better]], count[target[better]], last[target[better]] = total[better], (count[source] + number[i:j])[better], piece[i:j][better]
        return count[places[1:] - 1]


def _over(documents: DataFrame, id_column: str, text_column: str) -> tuple[DataFrame, str]:
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows, f"id {rows.schema['id'].dataType.simpleString()}"


def _run(vocabulary: Vocabulary, decode: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in pieces(batches, "text", BLOCK):
            ids, counts = encoder.encode(batch.column(1))
            columns = {"id": batch.column(0), "pieces": list_column(pa.array(ids.astype(np.int32)), counts)}
            if decode:
                columns["text"] = encoder.decode(ids, counts)
            yield pa.RecordBatch.from_pydict(columns)

    return run


def encode_texts(documents: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id", text_column: str = "text", decode: bool = False) -> DataFrame:
    """The piece ids that the vocabulary's model gives for each text: rows of ``id`` and ``pieces``.

    With ``decode``, ``text`` is what the pieces give back. Letters that no piece has are spelt in
    byte pieces where the vocabulary has these. Null and empty texts have no pieces; repeated rows are
    encoded each; other columns are ignored.
    """
    rows, id_type = _over(documents, id_column, text_column)
    return rows.mapInArrow(_run(vocabulary, decode), f"{id_type}, pieces array<int>" + ", text string" * decode)


def decode_pieces(rows: DataFrame, vocabulary: Vocabulary, id_column: str = "id", pieces_column: str = "pieces") -> DataFrame:
    """Texts from lists of piece ids: rows of ``id`` and ``text``; a null list gives an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            counts = pc.list_value_length(batch.column(1)).fill_null(0).to_numpy()
            yield pa.RecordBatch.from_arrays([batch.column(0), encoder.decode(batch.column(1).flatten().to_numpy(), counts)], ["id", "text"])

    rows = rows.select(F.col(id_column).alias("id"), F.col(pieces_column).cast("array<int>").alias("pieces"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text string")


def count_pieces(documents: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How many pieces ``encode_texts`` would give for each text: rows of ``id`` and ``n_pieces``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(vocabulary)
        for batch in pieces(batches, "text", BLOCK):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counter.count(batch.column(1)))], ["id", "n_pieces"])

    rows, id_type = _over(documents, id_column, text_column)
    return rows.mapInArrow(run, f"{id_type}, n_pieces long")

"""Score toxicity by comparing two language models of letters, one of toxic and one of ordinary texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelink.llm.arrays import eight_bytes, pieces, text_bytes
from cinelink.llm.boosted_trees import train
from cinelink.llm.quality import is_held_out
from cinelink.workspace import checkpoint_dir

#: Bytes in a gram. It backs off to models of its last four and two bytes that both classes share.
ORDER = 6
DISCOUNT = 0.75
#: Letters in lower case; everything else in ASCII is a space.
LETTER = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else b if b > 127 else 32 for b in range(256)], np.uint8)
BLOCK = 1 << 19
#: Texts of about so many bytes form a part, which asks for each of its distinct grams once.
PART = 1 << 25
#: Numbers in a text's evidence.
WIDTH = 9


def grams_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The grams of each text as numbers whose lowest byte comes first, each gram's text, and each text's number of words.

    A text is its words with spaces before each, so grams see where words start.
    """
    data, offsets = text_bytes(column)
    letters = LETTER[data]
    word = letters != 32
    use, begins = word.copy(), word.copy()
    use[:-1] |= word[1:]
    begins[1:] &= ~word[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    use[edges - 1], begins[edges] = word[edges - 1], word[edges]
    sizes = np.diff(np.concatenate([[0], np.cumsum(use)])[offsets])
    # Each text gets leading spaces, which also part it from the text before.
    starts = np.concatenate([[0], np.cumsum(sizes + ORDER - 1)])
    line = np.full(starts[-1] + ORDER, 32, np.uint8)
    document = np.repeat(np.arange(len(sizes)), sizes)
    line[np.arange(len(document)) + (document + 1) * (ORDER - 1)] = letters[use]
    ends = np.arange(len(document)) + (document + 1) * (ORDER - 1)
    grams = eight_bytes(line)[ends - ORDER + 1] & np.uint64((1 << 8 * ORDER) - 1)
    return grams, document, np.diff(np.concatenate([[0], np.cumsum(begins)])[offsets])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted into their parts, those of one part compressed together."""
    held: list[pa.RecordBatch] = []

    def packed() -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        part = table.column("part").to_numpy()
        order = np.argsort(part, kind="stable")
        parts, starts = np.unique(part[order], return_index=True)
        table, rows = table.drop_columns("part").take(order), []
        for start, end in zip(starts, [*starts[1:], len(part)], strict=True):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_table(table.slice(start, end - start))
            rows.append(sink.getvalue().to_pybytes())
        return pa.RecordBatch.from_arrays([pa.array(parts), pa.array(rows, pa.binary())], ["part", "rows"])

    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) > PART:
            yield packed()
            held = []
    if sum(map(len, held)):
        yield packed()


def _unpack(part: pa.Table) -> tuple[pa.Table, pa.Table]:
    """The documents of a part, and its labels."""
    rows = pa.concat_tables([pa.ipc.open_stream(rows.as_buffer()).read_all() for rows in part.column("rows")])
    is_label = pc.is_valid(rows.column("label"))
    return rows.filter(pc.invert(is_label)), rows.filter(is_label)


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(text_bytes(column)[0], kind)


def _merged(held: list[np.ndarray]) -> np.ndarray:
    """The distinct grams in the first row, sorted, and the sums of their counts in the others."""
    rows = np.concatenate([np.empty((3, 0), np.int64), *held], axis=1)
    grams, index = np.unique(rows[0], return_inverse=True)
    return np.stack([grams, *(np.bincount(index, count, len(grams)).astype(np.int64) for count in rows[1:])])


def _ask(shares: int) -> Callable[[pa.Table], pa.Table]:
    """The distinct grams of a part, with their counts in its toxic and its ordinary texts, dealt evenly into ``shares``."""

    def run(part: pa.Table) -> pa.Table:
        documents, labels = _unpack(part)
        ids, index = np.unique(labels.column("id").to_numpy(), return_inverse=True)
        toxic = labels.column("label").to_numpy().astype(bool)
        # How many toxic and ordinary labels each document has; the last place is for those without any.
        n_labels = np.array([np.bincount(index[toxic == kind], minlength=len(ids) + 1) for kind in (True, False)])
        place = pc.fill_null(pc.index_in(documents.column("id"), pa.array(ids, pa.int64())), len(ids)).to_numpy()
        n_labels, row, held = n_labels[:, place], 0, []
        for batch in pieces(documents.to_batches(), "text", BLOCK):
            grams, document, _ = grams_of(batch.column("text"))
            times = n_labels[:, row + document]
            row += len(batch)
            distinct = np.unique(grams[~times.any(axis=0)]).view(np.int64)
            held.append(np.stack([distinct, *np.zeros((2, len(distinct)), np.int64)]))
            for kind in (0, 1):
                distinct, count = np.unique(np.repeat(grams, times[kind]), return_counts=True)
                held.append(np.stack([distinct.view(np.int64), *(count * (kind == k) for k in (0, 1))]))
            if sum(x.shape[1] for x in held) > BLOCK + 2 * held[0].shape[1]:
                held = [_merged(held)]
        columns = _merged(held)
        used, chunks = _cut(columns, _spread(columns[0].view(np.uint64), shares))
        return pa.table({"share": used, "part": np.full(len(used), part.column("part")[0].as_py(), np.int64)} | chunks)

    return run


def _spread(keys: np.ndarray, shares: int) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((keys >> np.uint64(32)) % np.uint64(shares)).astype(np.int64)


def _cut(columns: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Grams and their counts by share: the shares, and a value for each in every column."""
    order = np.argsort(share, kind="stable")
    used, starts = np.unique(share[order], return_index=True)
    cut = lambda values: pa.array([x.tobytes() for x in np.split(values[order], starts[1:])][: len(used)], pa.binary())
    return used, dict(zip(("grams", "toxic", "ordinary"), map(cut, columns), strict=True))


def _deal(shares: int) -> Callable[[pa.Table], pa.Table]:
    """Add up what all parts have counted of the grams of one share, and deal these out by context.

    Contexts are the third to fifth byte, so that all counts that a gram's chance depends on, but for
    those of its last two bytes, meet again. Each gram is there once by now, however many parts have it.
    """

    def run(asked: pa.Table) -> pa.Table:
        columns = _merged([np.stack([_joined(asked.column(c), np.int64) for c in ("grams", "toxic", "ordinary")])])
        used, chunks = _cut(columns, _spread(columns[0].view(np.uint64) >> np.uint64(16) & np.uint64(0xFFFFFF), shares))
        return pa.table({"context": used, "share": np.full(len(used), asked.column("share")[0].as_py(), np.int64)} | chunks)

    return run


def _last_three(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct last three bytes of all grams."""
    found = np.zeros(1 << 24, bool)
    for batch in pieces(batches, "text", BLOCK):
        found[grams_of(batch.column("text"))[0] >> np.uint64(8 * (ORDER - 3))] = True
    yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(found))], ["ending"])


def _back_off(grams: np.ndarray, seen: np.ndarray, n: np.ndarray, size: int, chance: np.ndarray | float) -> np.ndarray:
    """The chance of the last byte of each of ``grams``, of ``size`` bytes, where those ``seen``, sorted, follow ``n`` different bytes."""
    if not len(seen):
        return np.broadcast_to(chance, len(grams))
    before = np.uint64((1 << 8 * (size - 1)) - 1)
    contexts, index = np.unique(seen & before, return_inverse=True)
    at, context = (np.minimum(np.searchsorted(keys, x), len(keys) - 1) for keys, x in ((seen, grams), (contexts, grams & before)))
    count = np.where(seen[at] == grams, n[at], 0)
    total, kinds = np.bincount(index, n)[context], np.bincount(index)[context]
    return np.where(contexts[context] == grams & before, (np.maximum(count - DISCOUNT, 0) + DISCOUNT * kinds * chance) / total, chance)


def log_ratios(grams: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray, pairs: np.ndarray, n_before: np.ndarray) -> np.ndarray:
    """For each gram's last letter, how much likelier toxic texts make it than ordinary ones, as a logarithm.

    These are interpolated Kneser-Ney models of two classes that back off to one shared model, in
    which a shorter gram counts once for each different byte that it follows. ``grams`` are sorted and
    hold all those with the same third to fifth byte; ``pairs`` are the last two bytes of all grams, and
    ``n_before`` how many different bytes each of them follows.
    """
    chance = _back_off(grams >> np.uint64(8 * (ORDER - 2)), pairs, n_before, 2, 1 / 64)
    endings = np.unique(grams[toxic + ordinary > 0] >> np.uint64(8 * (ORDER - 5)))
    chance = _back_off(grams >> np.uint64(8 * (ORDER - 4)), *np.unique(endings >> np.uint64(8), return_counts=True), 4, chance)
    _, context = np.unique(grams & np.uint64((1 << 8 * (ORDER - 1)) - 1), return_inverse=True)
    # Both classes smooth towards the shared chance as if they had seen a few more letters of it.
    of_toxic, of_ordinary = (
        (np.maximum(count - DISCOUNT, 0) + (DISCOUNT * np.bincount(context, count > 0)[context] + 1) * chance) / (np.bincount(context, count)[context] + 1)
        for count in (toxic, ordinary)
    )
    return np.log(of_toxic / of_ordinary)


def _answer(pairs: np.ndarray, n_before: np.ndarray) -> Callable[[pa.Table], pa.Table]:
    """The log ratios of all grams of some contexts, for each share that they came from."""

    def run(dealt: pa.Table) -> pa.Table:
        grams, toxic, ordinary = (_joined(dealt.column(c), k) for c, k in (("grams", np.uint64), ("toxic", np.int64), ("ordinary", np.int64)))
        order = np.argsort(grams)
        ratios = np.empty(len(grams), np.float32)
        ratios[order] = log_ratios(grams[order], toxic[order], ordinary[order], pairs, n_before)
        ends = text_bytes(dealt.column("grams"))[1] // 8
        of_share = pa.array([ratios[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())
        return pa.table({"share": dealt.column("share"), "grams": dealt.column("grams"), "ratios": of_share})

    return run


def _reply(asked: pa.Table, answers: pa.Table) -> pa.Table:
    """Each part's grams of one share with their log ratios."""
    known, ratios = _joined(answers.column("grams"), np.uint64), _joined(answers.column("ratios"), np.float32)
    order = np.argsort(known)
    known, ratios = known[order], ratios[order]
    of_part = pa.array([ratios[np.searchsorted(known, np.frombuffer(x.as_buffer(), np.uint64))].tobytes() for x in asked.column("grams")], pa.binary())
    return pa.table({"part": asked.column("part"), "grams": asked.column("grams"), "ratios": of_part})


def evidence(column: pa.Array, known: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """A row of numbers per text: the log-likelihood ratio per word, as a whole and of its toxic words only.

    ``known`` are all grams of the texts, sorted, and ``ratios`` their log ratios.
    """
    grams, document, n_words = grams_of(column)
    distinct, index = np.unique(grams, return_inverse=True)
    ratio, count, some = ratios[np.searchsorted(known, distinct)][index], len(n_words), np.maximum(n_words, 1)
    last, before = grams >> np.uint64(8 * (ORDER - 1)), (grams >> np.uint64(8 * (ORDER - 2))) & np.uint64(255)
    begins = (last != 32) & ((before == 32) | np.concatenate([[True], document[1:] != document[:-1]])[: len(document)])
    words, owner = np.bincount(np.maximum(np.cumsum(begins) - 1, 0), ratio, np.count_nonzero(begins)), document[begins]
    greatest = np.zeros(count)
    np.maximum.at(greatest, owner, words)
    per_text = lambda values: np.bincount(owner, values, count)
    return np.column_stack([
        np.bincount(document, ratio, count) / some, np.log1p(n_words), greatest,
        *(per_text(np.maximum(words - least, 0)) / some for least in (1, 2, 4)),
        *(per_text(words > least) for least in (2, 4)), per_text(words > 3) / some,
    ])


def _weigh(part: pa.Table, answers: pa.Table) -> pa.Table:
    """The evidence of each document of a part."""
    known, ratios = _joined(answers.column("grams"), np.uint64), _joined(answers.column("ratios"), np.float32)
    order = np.argsort(known)
    known, ratios = known[order], ratios[order]
    ids, rows = [pa.array([], pa.int64())], []
    for batch in pieces(_unpack(part)[0].to_batches(), "text", BLOCK):
        ids.append(batch.column("id"))
        rows += list(evidence(batch.column("text"), known, ratios))
    return pa.table({"id": pa.chunked_array(ids), "evidence": pa.array(rows, pa.list_(pa.float64()))})


def weigh_texts(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """The evidence (see ``evidence``) of all ``texts``, rows of ``id`` and ``text``, by models of those with ``labels``, rows of ``id`` and ``label``.

    Every gram has its own exact counts, however many there are. Texts are dealt into parts of bounded
    size, more of them as the texts grow. A part asks for its distinct grams; shares of all grams add up
    the counts of all parts, contexts turn them into ratios, and the answers go the same way back to the
    texts of the part.
    """
    spark = texts.sparkSession
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = max(size // PART + 1, 4 * spark.sparkContext.defaultParallelism)
    part = F.pmod(F.when(F.col("id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("id")), F.lit(n_parts)).alias("part")
    rows = texts.select(part, "id", "text", F.lit(None).cast("boolean").alias("label"))
    rows = rows.union(labels.where("id is not null and label is not null").withColumn("text", F.lit(None).cast("string")).select(part, "id", "text", "label"))
    parts = rows.mapInArrow(_pack, "part long, rows binary").repartition("part")
    asked = parts.groupBy("part").applyInArrow(_ask(n_parts), "share long, part long, grams binary, toxic binary, ordinary binary").repartition("share")
    # At most 65,536 pairs of bytes: the last two of any gram, with how many different bytes they follow.
    endings = texts.select("text").mapInArrow(_last_three, "ending long").distinct()
    pairs = endings.groupBy(F.shiftright("ending", 8).alias("pair")).agg(F.count("*").alias("n")).orderBy("pair").toArrow()
    model = _answer(pairs.column("pair").to_numpy().astype(np.uint64), pairs.column("n").to_numpy())
    dealt = asked.groupBy("share").applyInArrow(_deal(n_parts), "context long, share long, grams binary, toxic binary, ordinary binary")
    ratios = dealt.groupBy("context").applyInArrow(model, "share long, grams binary, ratios binary")
    answers = asked.groupBy("share").cogroup(ratios.groupBy("share")).applyInArrow(_reply, "part long, grams binary, ratios binary").repartition("part")
    return parts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(_weigh, "id long, evidence array<double>")


def score_toxicity(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic", max_rows: int = 20_000
) -> DataFrame:
    """The chance that each text is toxic: a row per document with ``id`` and ``score``.

    Labels of a fifth of all ids are never used (see ``is_held_out``). Of the other labelled texts, a
    fifth, but at most ``max_rows``, those with the least hashed ids, is set aside. All the rest are
    counted for two Kneser-Ney models of the letters of toxic and of ordinary texts; each letter
    sequence has its own counts, and rare ones fall back to counts that both models share. Small trees,
    fitted to the texts set aside, turn length-normalised log-likelihood ratios into a chance.

    Null texts score like empty ones, null labels and ids teach nothing, other columns are ignored.
    Without labels of both kinds, every text gets the share of toxic ones (a half without labels).
    """
    checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    known = labels.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("boolean").alias("label")).where("label is not null")
    known = known.where(~is_held_out("id"))
    # Only labelled texts that the trees are fitted to go uncounted: at most a fifth, and max_rows.
    fitted, place = F.pmod(F.xxhash64("id"), F.lit(5)) == 0, F.xxhash64("id").alias("place")
    places = known.where(fitted).join(texts.select("id"), "id").select(place).orderBy("place").limit(max_rows).toArrow().column("place")
    fitted &= place <= F.lit(pc.max(places).as_py() if len(places) else -(1 << 63))
    weighed = weigh_texts(texts, known.where(~fitted)).checkpoint()
    rows = weighed.join(known.where(fitted), "id").orderBy(F.xxhash64("id"), "id").limit(max_rows).toArrow()
    labelled = np.array(rows.column("evidence").to_pylist()).reshape(-1, WIDTH)
    trees = train(labelled, rows.column("label").to_numpy().astype(float), depth=3, rate=0.1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy().reshape(-1, WIDTH)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(trees.predict(rows))], ["id", "score"])

    return weighed.mapInArrow(score, "id long, score double")

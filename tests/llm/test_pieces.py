import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from cinelink.llm.pieces import Vocabulary, count_pieces, decode_pieces, encode_texts, read_vocabulary


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def unigram_model():
    """The same pieces for the library's own search for the best-scoring split.

    That adds up scores in single precision, so the few pieces scored at -1e9 are raised to where sums stay exact.
    """
    model = sentencepiece_model_pb2.ModelProto()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1
    for piece in model.pieces:
        piece.score = max(piece.score, -40_000)
    return model.SerializeToString()


def texts():
    rng = random.Random(6)
    parts = ["the", "ing", " ", "  ", "   ", "é", "ß", "Über", "\n", "\t", ".", "1", "23", "token", "ization", "a", "b", "aaaaaaaaaaaaaaaaaa", "▁", "=", "https://"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(500)] + ["", " ", "Hello world, this is a test.", "x" * 300, "lorem ipsum " * 50]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, pieces string")


def test_best_pieces_match_the_library(spark, unigram_model):
    rows, vocabulary = texts(), Vocabulary(unigram_model)
    expected = dict(enumerate(sentencepiece.SentencePieceProcessor(model_proto=unigram_model).encode(rows)))
    assert {r.id: r.pieces for r in encode_texts(frame(spark, rows), vocabulary).collect()} == expected
    assert {r.id: r.n_pieces for r in count_pieces(frame(spark, rows), vocabulary).collect()} == {i: len(p) for i, p in expected.items()}


def test_merges_match_the_library(spark, vocabulary, data_root):
    """The given file as it is: its pieces follow the order of merges."""
    rows = texts() + [r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect() if r.text]
    rng = random.Random(9)
    rows += [" " * n + "x" + " " * (40 - n) for n in range(40)] + ["🙂 ก" * 20, "".join(rng.choices("abcdefghABCDEFGH0123+/", k=5000)), "a" * 2000, "=" * 900 + "é" * 900]
    expected = dict(enumerate(vocabulary.processor().encode(rows)))
    assert {r.id: r.pieces for r in encode_texts(frame(spark, rows), vocabulary).collect()} == expected
    assert {r.id: r.n_pieces for r in count_pieces(frame(spark, rows), vocabulary).collect()} == {i: len(p) for i, p in expected.items()}


def test_a_megabyte_without_a_space(vocabulary):
    """In this process: a long string takes seconds, not minutes."""
    import time

    import pyarrow as pa

    from cinelink.llm.pieces import Counter, Encoder

    text = pa.array(["".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/", k=1_000_000))])
    start = time.process_time()
    ids, counts = Encoder(vocabulary).encode(text)
    assert counts[0] == len(ids) == Counter(vocabulary).count(text)[0]
    assert time.process_time() - start < 90


def test_repeated_rows_are_encoded_each(spark, vocabulary):
    rows = spark.createDataFrame([(1, "a b")] * 3 + [(None, "a b")], "doc_id long, text string")
    assert len({tuple(r.pieces) for r in encode_texts(rows, vocabulary).collect()}) == 1 and encode_texts(rows, vocabulary).count() == 4
    assert [r.n_pieces for r in count_pieces(rows, vocabulary).collect()] == [2] * 4


def test_round_trip_with_unknown_letters(spark, vocabulary):
    rows = [t.replace("▁", "") + "𝒳 🙂 ก\x00" for t in texts()] + ["y" * 30_000, None]
    encoded = encode_texts(frame(spark, rows), vocabulary, decode=True)
    wanted = {i: t or "" for i, t in enumerate(rows)}
    found = encoded.collect()
    assert {r.id: r.text for r in found} == wanted
    assert {r.id: r.text for r in decode_pieces(encoded, vocabulary).collect()} == wanted
    assert {r.id: r.n_pieces for r in count_pieces(frame(spark, rows), vocabulary).collect()} == {r.id: len(r.pieces) for r in found}


def test_empty_table_and_null_lists(spark, vocabulary):
    assert encode_texts(frame(spark, []), vocabulary).count() == count_pieces(frame(spark, []), vocabulary).count() == 0
    rows = spark.createDataFrame([(1, None), (2, [])], "id long, pieces array<int>")
    assert [r.text for r in decode_pieces(rows, vocabulary).collect()] == ["", ""]

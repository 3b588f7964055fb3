"""Group the spelling variants of the words in a text collection.

Each word is a path down a trie of beginnings and, read from its end, down a trie of endings. Two
words differ by one letter exactly when a node of the first trie and one of the second fit both of
them, with a letter skipped between the two nodes in one word and a letter skipped (replaced) or
none (inserted or deleted) in the other. Such pairs of node numbers are the keys of one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelink.workspace import checkpoint_dir

# Latin letters with the accented ones of Western European languages.
LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def count_words(documents: DataFrame, text_column: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """The distinct words of ``min_length`` code points and ``min_count`` occurrences: ``word`` and ``n``.

    Words are the longest runs of letters in whole texts; A to Z count as a to z. Null texts have none.
    """
    found = documents.select(F.explode(F.regexp_extract_all(F.translate(text_column, CAPITALS, CAPITALS.lower()), F.lit(LETTERS), F.lit(0))).alias("word"))
    return found.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _node_pairs(skip: int) -> Column:
    """Per place in a word, the trie nodes of what precedes it and of what follows ``skip`` letters after it.

    A node's number is a hash of the way to it, so all tasks number the tries alike without a shared table.
    """
    places = F.sequence(F.lit(0), F.length("word") - skip)
    pair = lambda i: F.struct(
        i.alias("place"),
        F.xxhash64(F.substring("word", F.lit(1), i)).alias("before"),
        F.xxhash64(F.substring("word", i + (1 + skip), F.length("word"))).alias("after"),
    )
    return F.transform(places, pair)


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of words that one inserted, deleted or replaced letter tells apart: ``word``, ``near`` and its ``near_n``.

    Words that share a pair of nodes differ in one letter at one place, so no key has more of them
    than there are letters, however large the vocabulary is.
    """
    skipping = words.select("word", "n", F.explode(_node_pairs(1)).alias("at"))
    # Leaving out any of several equal neighbours gives the same word; only the first of them counts.
    first = (F.col("at.place") == 0) | (F.substring("word", F.col("at.place"), F.lit(1)) != F.substring("word", F.col("at.place") + 1, F.lit(1)))
    skipping = skipping.select("word", "n", first.alias("first"), "at.before", "at.after")
    whole = words.select("word", "n", F.explode(_node_pairs(0)).alias("at")).select("word", "n", "at.before", "at.after")
    others = skipping.select(F.lit(True).alias("skips"), F.col("word").alias("near"), F.col("n").alias("near_n"), "before", "after").union(
        whole.select(F.lit(False), "word", "n", "before", "after")
    )
    pair = lambda word, near, near_n: F.struct(F.col(word).alias("word"), F.col(near).alias("near"), F.col(near_n).alias("near_n"))
    there, back = pair("word", "near", "near_n"), pair("near", "word", "n")
    # The distance check makes sure that no two nodes with the same number add a pair.
    met = skipping.join(others, ["before", "after"]).where("(skips and word != near or not skips and first) and levenshtein(word, near, 1) = 1")
    return met.select(F.explode(F.when(F.col("skips"), F.array(there)).otherwise(F.array(there, back))).alias("p")).select("p.*")


def _roots(links: DataFrame) -> DataFrame:
    """The end of each word's chain of forms; each round doubles how far a word sees, so a few rounds do."""
    links = links.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        links = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return links


def group_spellings(documents: DataFrame, text_column: str = "text", min_length: int = 5, min_count: int = 3, dominance: int = 2) -> DataFrame:
    """Each word of a text collection with the more usual spelling that it is a variant of.

    Returns a row per distinct word (see ``count_words``): ``word``; ``form``, the most frequent word one
    letter away (of equally frequent ones, the first in code-point order) if that has ``dominance``
    times as many occurrences, else null; ``root``, where following forms ends, the word itself if it
    has none; ``n`` occurrences; ``n_near``, how many words are one letter away; ``form_n``, the
    form's occurrences or null. Repeated documents count each time; other columns are ignored; an
    empty table has no words.
    """
    checkpoint_dir(documents.sparkSession)
    words = count_words(documents, text_column, min_length, min_count).checkpoint()
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= dominance * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n"),
    ).checkpoint()
    return found.join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

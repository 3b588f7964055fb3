"""Articles to suggest where the title match finds none, or several equally good ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelink.functions.fields import release_year
from cinelink.functions.text import film_title_key, text_words
from cinelink.operators.linkage import FALLBACK_SLOT, article_title_keys
from cinelink.plans.catalog import row_digest, unmatched_films
from cinelink.plans.films import link_all_films

FILM = ["id", "title_key", "year"]

# Constants of the BM25 weight: how fast repeated words stop counting, and how much a text's length counts.
BM25_K1, BM25_B = 1.2, 0.75

# Films, and articles, of one year that a task compares at a time.
TEXTS_PER_BLOCK = 8192


def near_title_matches(films: DataFrame, articles: DataFrame, min_length: int = 8, max_edits: int = 2) -> DataFrame:
    """For each unmatched film, the film article whose title key is ``max_edits`` typing errors away at most.

    Articles of another year are no candidates. The best candidate has the fewest edits, then the
    lowest tier, least url and least key. Films without a candidate give no row.

    Cut into one part more than there may be edits, an article's key has a part that stands unchanged
    in the film's key, moved by no more places than letters were added or lost before it. So both
    sides meet on such parts in an equi-join, and only those pairs are compared letter by letter.
    """
    parts = max_edits + 1
    lost = unmatched_films(films, articles).where(F.length("title_key") >= min_length)
    keyed = article_title_keys(articles.select("title", "url")).where("tier < 3 and title_key is not null")
    slot = F.when(F.col("tier") == 1, F.col("year")).otherwise(F.lit(FALLBACK_SLOT))
    pages = keyed.groupBy(F.col("title_key").alias("article_key"), slot.alias("slot"), "tier").agg(F.min(F.struct("url")).alias("page"))

    size, part = F.length("article_key"), F.col("part")
    cuts = pages.withColumn("size", size).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    cuts = cuts.withColumn("piece", F.expr(f"substring(article_key, part * size div {parts} + 1, (part + 1) * size div {parts} - part * size div {parts})"))

    # longer: by how much the article's key is longer; moved: how far its part stands to the right in the film's key.
    reach = range(-max_edits, max_edits + 1)
    moves = [F.struct(F.lit(d).alias("longer"), F.lit(m).alias("moved"), F.lit(p).alias("part"))
             for d in reach for m in reach if abs(m) + abs(d + m) <= max_edits for p in range(parts)]
    probes = lost.select("title_key", "year").distinct().withColumn("slot", F.explode(F.array_compact(F.array("year", F.lit(FALLBACK_SLOT)))))
    probes = probes.select("title_key", "year", "slot", F.explode(F.array(*moves)).alias("m")).selectExpr(
        "title_key", "year", "slot", "m.part", "length(title_key) + m.longer as size", "m.moved"
    ).withColumns({"first": F.expr(f"part * size div {parts} + moved"), "last": F.expr(f"(part + 1) * size div {parts} + moved")})
    probes = probes.where((F.col("first") >= 0) & (F.col("last") <= F.length("title_key")) & (F.col("last") > F.col("first")))
    probes = probes.withColumn("piece", F.expr("substring(title_key, first + 1, last - first)")).select("title_key", "year", "slot", part, "size", "piece")

    # Spark does not count the rows that explode adds, so without the hint it broadcasts a large side that looks small.
    met = probes.join(cuts.hint("merge"), ["slot", "size", "part", "piece"]).withColumn("edits", F.levenshtein("title_key", "article_key", max_edits))
    best = met.where("edits >= 0").groupBy(F.col("title_key").alias("_k"), F.col("year").alias("_y")).agg(F.min(F.struct("edits", "tier", "page", "article_key")).alias("b"))
    return lost.join(best, (F.col("title_key") == F.col("_k")) & F.col("year").eqNullSafe(F.col("_y"))).select(*FILM, "b.article_key", "b.edits", "b.tier", "b.page.url")


def _overview_words(films: DataFrame, wanted: DataFrame) -> DataFrame:
    """The wanted films with the set of words in the overviews of all their rows; films without words are left out."""
    rows = films.where(F.col("id").isNotNull()).select(
        F.col("id").alias("_i"), film_title_key("title").alias("_k"), release_year("release_date").alias("_y"), "overview"
    )
    same = (F.col("id") == F.col("_i")) & F.col("title_key").eqNullSafe(F.col("_k")) & F.col("year").eqNullSafe(F.col("_y"))
    words = wanted.join(rows, same).select(*wanted.columns, F.explode(F.array_distinct(text_words("overview"))).alias("word"))
    return words.groupBy(*wanted.columns).agg(F.collect_set("word").alias("words"))


def resolve_ambiguous_links(films: DataFrame, articles: DataFrame) -> DataFrame:
    """For each film whose winning tier offers several articles, the one whose abstract shares most words with its overview.

    ``similarity`` is the number of distinct words in both texts over that in either, 0 without words;
    ties go to the least url. Words in both are counted by a join on title and word, so the articles
    of a title that very many share are spread over their words.
    """
    linked = link_all_films(films, articles, with_counts=True, with_abstract=False).where("candidates >= 2")
    slot = F.when(F.col("tier") == 1, F.col("year")).otherwise(F.lit(FALLBACK_SLOT))
    place = ["title_key", "tier", "slot"]
    unsure = linked.select(*FILM, "tier", "url", slot.alias("slot"))
    keyed = article_title_keys(articles).select("title_key", "tier", slot.alias("slot"), "url", "abstract")
    pages = keyed.join(unsure.select(*place), place, "left_semi").distinct().select(
        *place, F.col("url").alias("page_url"), row_digest(["url", "abstract"]).alias("page"), F.array_distinct(text_words("abstract")).alias("words")
    )
    page_words = pages.select(*place, "page_url", "page", F.size("words").alias("page_size"), F.explode("words").alias("word"))
    film_words = _overview_words(films, unsure.drop("url")).select(*FILM, "tier", "slot", F.size("words").alias("film_size"), F.explode("words").alias("word"))
    both = film_words.join(page_words, [*place, "word"]).groupBy(*FILM, "page", "page_url", "film_size", "page_size").agg(F.count("*").alias("n"))
    similarity = F.col("n") / (F.col("film_size") + F.col("page_size") - F.col("n"))
    best = both.groupBy(*FILM).agg(F.min(F.struct((-similarity).alias("less"), F.col("page_url").alias("url"))).alias("b"))
    best = best.select(F.col("id").alias("_i"), F.col("title_key").alias("_k"), F.col("year").alias("_y"), "b")
    same = (F.col("id") == F.col("_i")) & (F.col("title_key") == F.col("_k")) & F.col("year").eqNullSafe(F.col("_y"))
    # Where no article shares a word, all are equally similar, and the title match has picked the least url.
    return unsure.join(best, same, "left").select(
        *FILM, "tier", F.when(F.col("b").isNull(), F.col("url")).otherwise(F.col("b.url")).alias("url"), F.coalesce(-F.col("b.less"), F.lit(0.0)).alias("similarity")
    )


def _best_in_block(films: pa.Table, pages: pa.Table, k: int) -> pa.Table:
    """For each film, the ``k`` pages of this block with the greatest score above 0, then least url."""
    pages = pages.take(pc.array_sort_indices(pages["url"], null_placement="at_start"))
    texts = pages["words"].combine_chunks()
    words = texts.flatten().dictionary_encode()
    n = len(texts)
    # Each word's pages stand together, from starts[word] to starts[word + 1].
    places = np.repeat(np.arange(n), pc.list_value_length(texts).to_numpy(zero_copy_only=False))
    cells, times = np.unique(words.indices.to_numpy().astype(np.int64) * n + places, return_counts=True)
    word, page = np.divmod(cells, max(n, 1))
    starts = np.searchsorted(word, np.arange(len(words.dictionary) + 1))
    weight = (BM25_K1 + 1) * times / (times + pages["damping"].to_numpy()[page])

    asked = films["words"].combine_chunks()
    known = pc.fill_null(pc.index_in(asked.flatten(), value_set=words.dictionary), -1).to_numpy()
    rarity = films["rarity"].combine_chunks().flatten().to_numpy()
    ends = np.cumsum(pc.list_value_length(asked).to_numpy(zero_copy_only=False))
    owners, found, scores = [], [], []
    for film, (first, last) in enumerate(zip([0, *ends], ends)):
        score = np.zeros(n)
        for w, r in zip(known[first:last], rarity[first:last]):
            if w >= 0:
                held = slice(starts[w], starts[w + 1])
                score[page[held]] += r * weight[held]
        score = score.round(6)
        least = np.partition(score, n - k)[n - k] if n > k else 0
        best = np.flatnonzero((score > 0) & (score >= least))
        best = best[np.argsort(-score[best], kind="stable")[:k]]
        owners.append(np.full(len(best), film))
        found.append(best)
        scores.append(score[best])
    if not found or not n:
        return pa.table({**{c: films[c].slice(0, 0) for c in FILM}, "url": pages["url"].slice(0, 0), "score": pa.array([], pa.float64())})
    rows = films.select(FILM).take(np.concatenate(owners))
    return rows.append_column("url", pages["url"].take(np.concatenate(found))).append_column("score", pa.array(np.concatenate(scores)))


def link_films_by_text(films: DataFrame, articles: DataFrame, k: int = 3) -> DataFrame:
    """For each film that no title matches, the ``k`` film articles of its year whose abstracts fit its overview best.

    Texts are compared by BM25: shared words count by how rare they are among all abstracts, by how
    often the abstract has them and by its length. ``score`` is rounded to 6 decimals; ties go to the
    least url. Nearly every film shares some word with every article of its year, so pairs are never
    stored: films and articles of a year meet in blocks, and only a film's best of each block go on.
    """
    pages = article_title_keys(articles).where("tier = 1").select("year", "url", "abstract").distinct()
    texts = pages.select("url", "abstract").distinct().select(text_words("abstract").alias("words"))
    totals = texts.agg(F.count("*").alias("pages"), F.avg(F.coalesce(F.greatest(F.size("words"), F.lit(0)), F.lit(0))).alias("mean_size"))
    holding = texts.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count("*").alias("n"))

    lost = unmatched_films(films, articles).where("year is not null")
    rarity = F.log(1 + (F.col("pages") - F.col("n") + 0.5) / (F.col("n") + 0.5))
    # The totals are a single row.
    asked = _overview_words(films, lost).select(*FILM, F.explode("words").alias("word")).join(holding, "word").join(F.broadcast(totals))
    asked = asked.groupBy(*FILM).agg(F.sort_array(F.collect_list(F.struct("word", rarity.alias("rarity")))).alias("w"))
    asked = asked.select(*FILM, F.col("w.word").alias("words"), F.col("w.rarity").alias("rarity"))

    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("year").agg(F.ceil(F.count("*") / TEXTS_PER_BLOCK).cast("int").alias(name))

    # One row per year. Films with a title match count too, which only makes blocks smaller.
    blocks = F.broadcast(parts(films.select(release_year("release_date").alias("year")), "film_parts").join(
        parts(article_title_keys(articles.select("title")).where("tier = 1"), "page_parts"), "year"))
    damping = BM25_K1 * (1 - BM25_B + BM25_B * F.size("words") / F.col("mean_size"))
    held = pages.select("year", "url", text_words("abstract").alias("words"), F.xxhash64("url", "abstract").alias("h")).where(F.size("words") > 0)
    held = held.join(F.broadcast(totals)).join(blocks, "year").select(
        "year", "url", "words", damping.alias("damping"), F.expr("pmod(h, page_parts)").alias("page_part"), F.explode(F.expr("sequence(0L, film_parts - 1L)")).alias("film_part"))
    asked = asked.join(blocks, "year").select(
        *FILM, "words", "rarity", F.expr("pmod(xxhash64(id, title_key), film_parts)").alias("film_part"), F.explode(F.expr("sequence(0L, page_parts - 1L)")).alias("page_part"))

    block = ["year", "film_part", "page_part"]
    best = asked.groupBy(*block).cogroup(held.groupBy(*block)).applyInArrow(
        lambda some_films, some_pages: _best_in_block(some_films, some_pages, k), "id int, title_key string, year int, url string, score double")
    rank = F.row_number().over(Window.partitionBy(*FILM).orderBy(F.desc("score"), "url"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select(*FILM, "rank", "url", "score")

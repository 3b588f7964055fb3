import pytest
from pyspark.sql import functions as F

from cinelink.functions.text import article_title_key, film_flag, film_title_key, match_tier, qualifier_year


def keys(spark, titles, fn):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "i int, t string")
    return [r.k for r in df.select("i", fn(F.col("t")).alias("k")).orderBy("i").collect()]


def test_film_key_order_and_punctuation(spark):
    got = keys(spark, ["Go !", " Order 5! ", "Star Wars: A New Hope", "Spider-Man", "a   b", "Tab\tKept", None,
                       "Who's There?", "Rock & Roll (1999)"], film_title_key)
    assert got == ["go ", "order 5", "star wars a new hope", "spiderman", "a  b", "tab\tkept", None,
                   "who's there?", "rock & roll (1999)"]


def test_film_key_full_unicode_lowercase(spark):
    # Word-final capital sigma and dotted capital I follow the locale-independent full mapping.
    got = keys(spark, ["ΟΔΟΣ", "İstasyon", "ÉCOLE", " Nbsp "], film_title_key)
    assert got == ["οδος", "i̇stasyon", "école", " nbsp "]


def test_article_key_rules(spark):
    titles = ["Wikipedia: Go !", "Wikipedia: A (B) (film)", "Wikipedia: (9) A (film)", "Wikipedia: A (2003 American film)",
              "Wikipedia: A (film series)", "Wikipedia: A (book)", None, "  Wikipedia: Star Wars (1977 film)  ",
              "No Prefix (2001 film)", "Wikipedia: Lower (Film)"]
    assert keys(spark, titles, article_title_key) == [
        "go", "a", "", "a", "a (film series)", "a (book)", None, "star wars", "no prefix", "lower (film)"]
    assert keys(spark, titles, film_flag) == [False, True, True, True, False, False, False, True, True, False]
    assert keys(spark, titles, qualifier_year) == [None, None, None, None, None, None, None, 1977, 2001, None]


def test_trim_order_means_no_match(spark):
    film = keys(spark, ["Go !"], film_title_key)[0]
    article = keys(spark, ["Wikipedia: Go !"], article_title_key)[0]
    assert film != article


def test_tiers(spark):
    df = spark.createDataFrame(
        [("A (2003 film)",), ("A (film)",), ("A (2003 American film)",), ("A (book)",), (None,)], "t string")
    got = [r.tier for r in df.select(match_tier(film_flag("t"), qualifier_year("t")).alias("tier")).collect()]
    assert got == [1, 2, 2, 3, 3]


@pytest.mark.parametrize("title,key", [("a   b", "a  b"), ("a    b", "a  b"), ("a  b", "a b")])
def test_space_pairs_collapse_once(spark, title, key):
    assert keys(spark, [title], film_title_key) == [key]

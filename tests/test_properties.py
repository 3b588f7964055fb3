"""Property checks of the linkage and the report on generated catalogs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cinelink.plans import films as P

from test_linkage import _py_link, articles_df, films_df

WORDS = ["Lantern Road", "Night", "Go !", "A-B", "", "ΟΔΟΣ", "Tab\tx"]
QUALS = ["", " (film)", " (1999 film)", " (2000 film)", " (2000 American film)", " (book)"]

film = st.tuples(
    st.one_of(st.none(), st.integers(1, 25)),
    st.one_of(st.none(), st.sampled_from(WORDS)),
    st.one_of(st.none(), st.sampled_from(["1999-01-01", "2000-06-30"])),
    st.sampled_from([999_999.0, 1_000_000.0, 3_000_000.0, float("nan")]),
    st.one_of(st.none(), st.sampled_from([0, 2_000_000, 4_000_000, 9_000_000])),
)
article = st.tuples(
    st.builds(lambda p, w, q: None if w is None else p + w + q,
              st.sampled_from(["Wikipedia: ", ""]), st.one_of(st.none(), st.sampled_from(WORDS)), st.sampled_from(QUALS)),
    st.one_of(st.none(), st.sampled_from(["u1", "u2", "u3"])),
    st.one_of(st.none(), st.sampled_from(["x", "y"])),
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(film, max_size=25), st.lists(article, max_size=40))
def test_linkage_matches_brute_force_and_partitions_triples(spark, films, articles):
    out = P.link_all_films(films_df(spark, films), articles_df(spark, articles)).collect()
    got = {(r.id, r.title_key, r.year): (r.tier, r.url) for r in out}
    assert len(got) == len(out)
    assert got == _py_link(films, articles)


@SETTINGS
@given(st.lists(film, max_size=25), st.lists(article, max_size=40), st.integers(1, 7))
def test_report_is_independent_of_partitioning(spark, films, articles, parts):
    f, a = films_df(spark, films), articles_df(spark, articles)
    base = sorted(tuple(r) for r in P.film_report(f, a, n=10).collect())
    again = sorted(tuple(r) for r in P.film_report(f.repartition(parts), a.repartition(parts + 1), n=10).collect())
    assert repr(base) == repr(again)
    ratings = sorted(r[3] for r in base)
    assert ratings == list(range(1, len(base) + 1))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 10_000)), max_size=60, unique_by=lambda t: t[1]),
       st.integers(1, 9))
def test_global_rank_equals_sorted_position(spark, rows, parts):
    from cinelink.operators.relational import rank_global

    df = spark.createDataFrame(rows, "score int, id int").repartition(parts)
    got = {r.id: r.rating for r in rank_global(df, ["score", "id"]).collect()}
    assert got == {i: pos + 1 for pos, (_, i) in enumerate(sorted(rows))}

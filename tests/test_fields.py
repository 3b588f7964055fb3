from decimal import Decimal

from cinelink.functions.fields import cost_ratio, list_names, object_id, profit_flag, release_year


def test_ratio_and_profit(spark):
    rows = [(1, 500, 200.0), (2, 1000, 0.0), (3, 10, 20.0), (4, 10_000_000, 9_999_600.0), (5, 0, 5.0),
            (6, None, 5.0), (7, -10, 5.0), (8, 10, None), (9, 1, 1e13), (10, 10, float("nan")), (11, 20000, 3.0)]
    df = spark.createDataFrame(rows, "id int, revenue bigint, budget float")
    out = {r.id: (r.ratio, r.profit) for r in df.select(
        "id", cost_ratio().alias("ratio"), profit_flag(cost_ratio()).alias("profit")).collect()}
    assert out[1] == (Decimal("0.4000"), True)
    assert out[2] == (Decimal("0.0000"), True)
    assert out[3] == (Decimal("2.0000"), False)
    assert out[4] == (Decimal("1.0000"), False)
    assert out[11] == (Decimal("0.0002"), True)
    for i in (5, 6, 7, 8, 9, 10):
        assert out[i] == (None, None)


def test_release_year(spark):
    df = spark.createDataFrame([("2019-12-01",), ("junk",), (None,)], "d string")
    assert [r.y for r in df.select(release_year("d").alias("y")).collect()] == [2019, None, None]


def test_list_names(spark):
    texts = [
        "[{'id': 1, 'name': 'Drama'}, {'id': 2, 'name': 'Comedy'}, {'id': 3, 'name': 'War'}]",
        "[{'name': \"Pryl's Films\", 'id': 7}]",
        "[]",
        "{}",
        "{'name': 'Solo', 'id': 1}",
        "[{'id': 4}]",
        "",
        "junk",
        "[{'name': None, 'id': 1}]",
        "[{'name': 'A\\xa0B', 'id': 1}]",
        None,
        "[{'name': '  Spaced  Ünïcode '}]",
        "[{'name': 'A'}], 'x': 2",
        "[{'name': 'A'}], [{'name': 'B'}]",
        "{'name': 'A'}, {'name': 'B'}",
        "{'name': 'A'}] x",
        "[{'name': 'A'}], [] ] x",
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.n for r in df.select("i", list_names("t").alias("n")).orderBy("i").collect()]
    assert got == [["Drama", "Comedy", "War"], ["Pryl's Films"], [], [None], ["Solo"], [None], None, None, None,
                   None, None, ["  Spaced  Ünïcode "], None, None, None, None, None]


def test_ratio_matches_shortest_decimal_rounding(spark):
    # Half-way quotients round up from their shortest decimal form.
    pairs = [(3, 20000), (1, 8), (5, 16), (123, 40000), (7, 160000)]
    df = spark.createDataFrame([(float(b), r) for b, r in pairs], "budget float, revenue bigint")
    got = [r.ratio for r in df.select(cost_ratio().alias("ratio")).collect()]
    from decimal import ROUND_HALF_UP

    want = [Decimal(repr(b / r)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP) for b, r in pairs]
    assert got == want


def test_half_way_ratios_round_up_like_their_shortest_form(spark):
    from decimal import ROUND_HALF_UP

    from pyspark.sql import functions as F

    # budget / revenue = (2m + 1) / 20000 exactly, for many scales t.
    grid = spark.range(20_000).select((F.col("id") % 200 + 1).alias("t"), F.floor(F.col("id") / 200).alias("m"))
    df = grid.select(((2 * F.col("m") + 1) * F.col("t")).cast("float").alias("budget"),
                     (F.col("t") * 20000).cast("bigint").alias("revenue"))
    for r in df.select("budget", "revenue", cost_ratio().alias("ratio")).collect():
        want = Decimal(repr(r.budget / r.revenue)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
        assert r.ratio == want, (r.budget, r.revenue)


def test_object_id(spark):
    texts = ["{'id': 7, 'name': 'Trilogy', 'poster_path': None}", "{'id': 1}, 'x': 2", "{'id': 1}, {'id': 2}", "[{'id': 1}]", "{'id': 'x'}", "{}", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r.n for r in df.select("i", object_id("t").alias("n")).orderBy("i").collect()] == [7, None, None, None, None, None, None, None]

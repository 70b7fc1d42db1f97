"""Hand-written edge cases for keys, coercions, analysis and highlighting."""

import datetime as dt

from pyspark.sql import functions as F

from docweave.functions import analysis, scalars
from docweave.functions.keys import doc_key
from docweave.operators.pinyin import Readings


def _one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col(F.col("v")).alias("r")).first().r


def test_key_length_limit(spark):
    assert _one(spark, doc_key, "a" * 512) == "a" * 512
    long_ascii = _one(spark, doc_key, "a" * 513)
    assert len(long_ascii) == 64 and long_ascii == long_ascii.lower()
    han = "中" * 171  # 513 bytes
    assert len(_one(spark, doc_key, han)) == 64
    assert _one(spark, doc_key, None) is None
    assert _one(spark, doc_key, "GD1 ") != _one(spark, doc_key, "GD1")


def test_numbers(spark):
    assert _one(spark, scalars.integer_or_null, "5.7") == 5
    assert _one(spark, scalars.integer_or_null, "-3") == -3
    assert _one(spark, scalars.integer_or_null, "1e3") == 1000
    assert _one(spark, scalars.integer_or_null, " 12 ") == 12
    for bad in ("3000000000", "abc", "", "many", "1,299.00", "N/A"):
        assert _one(spark, scalars.integer_or_null, bad) is None, bad
    assert _one(spark, scalars.double_or_null, "1,299.00") is None
    assert _one(spark, scalars.double_or_null, "1e999") is None
    assert _one(spark, scalars.double_or_null, None) is None


def test_booleans(spark):
    assert _one(spark, scalars.boolean_or_null, "true") is True
    assert _one(spark, scalars.boolean_or_null, "false") is False
    for bad in ("TRUE", "False", "yes", "1", "0", ""):
        assert _one(spark, scalars.boolean_or_null, bad) is None


def test_dates(spark):
    a = _one(spark, scalars.date_or_null, "2024-01-02 03:04:05")
    b = _one(spark, scalars.date_or_null, "1704164645000")
    assert a == b == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert _one(spark, scalars.date_or_null, "2024-01-02") == dt.datetime(2024, 1, 2)
    for bad in ("2024-02-30", "2024-01-02T03:04:05", "9223372036854775807", "2024/01/02", "0000-01-01", " 2024-01-02"):
        assert _one(spark, scalars.date_or_null, bad) is None, bad


def test_dates_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        v = spark.createDataFrame([("2024-01-02 03:04:05",)], "v string").select(
            F.unix_millis(scalars.date_or_null(F.col("v"))).alias("ms")
        ).first().ms
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert v == 1704164645000


def test_tokens(spark):
    assert _one(spark, analysis.tokens, "Hello 中国abc") == ["hello", "中", "国", "abc"]
    assert _one(spark, analysis.lower_text, "Hello 中国abc") == "hello 中国abc"
    assert _one(spark, analysis.tokens, "école") == ["e", "cole"]
    assert _one(spark, analysis.tokens, "a　b") == ["a", "b"]
    assert _one(spark, analysis.tokens, "  ") == []
    assert _one(spark, analysis.tokens, None) is None


def test_copy_to(spark):
    df = spark.createDataFrame([("A b", None), (None, None)], "title string, body string")
    got = df.select(
        analysis.concat_tokens(analysis.tokens(F.col("title")), analysis.tokens(F.col("body"))).alias("all")
    ).collect()
    assert [r.all for r in got] == [["a", "b"], []]


def test_pinyin(spark):
    # A made-up dictionary for the test; 行 has two readings.
    dictionary = spark.createDataFrame(
        [("刘", "liu", 10), ("德", "de", 10), ("华", "hua", 10), ("北", "bei", 5), ("京", "jing", 5),
         ("中", "zhong", 9), ("国", "guo", 9), ("行", "xing", 50), ("行", "hang", 50),
         ("𠀀", "he", 1)],
        "ch string, syllable string, freq int",
    )
    titles = spark.createDataFrame(
        [(1, "刘德华"), (2, "北京"), (3, "中国abc"), (4, None), (5, "行"), (6, "龘x"), (7, "𠀀한국")], "id long, t string"
    ).withColumn("tok", analysis.tokens(F.col("t")))
    got = {r.id: r.py for r in titles.select("id", Readings.of(dictionary).romanized(F.col("tok")).alias("py")).collect()}
    assert got == {
        1: ["liu", "de", "hua"], 2: ["bei", "jing"], 3: ["zhong", "guo", "abc"], 4: None, 5: ["hang"], 6: ["龘", "x"],
        7: ["he", "한국"],
    }


def test_highlight(spark):
    df = spark.createDataFrame([("École écoles école",)], "t string")
    got = df.select(analysis.highlight(F.col("t"), analysis.tokens(F.lit("école"))).alias("h")).first().h
    assert got == "\u200bÉcole\u200c écoles \u200bécole\u200c"
    han = spark.createDataFrame([("中国中",)], "t string")
    got = han.select(analysis.highlight(F.col("t"), analysis.tokens(F.lit("中"))).alias("h")).first().h
    assert got == "\u200b中\u200c国\u200b中\u200c"


def test_flattened_list_matching(spark):
    from docweave.operators.lists import flat_match, leaf_values, same_element

    df = spark.createDataFrame(
        [(1, [(1, 9), (8, 2)]), (2, [(1, 2)]), (3, None), (4, []), (5, [(None, 2), None])],
        "id int, items array<struct<a:int,b:int>>",
    )
    want = {"a": 1, "b": 2}
    got = {r.id: (r.flat, r.same, r.bs) for r in df.select(
        "id", flat_match(F.col("items"), want).alias("flat"), same_element(F.col("items"), want).alias("same"),
        leaf_values(F.col("items"), "b", "int").alias("bs"),
    ).collect()}
    assert got == {1: (True, False, [9, 2]), 2: (True, True, [2]), 3: (False, False, []),
                   4: (False, False, []), 5: (False, False, [2])}


def test_top_k_by_reading_with_ties(spark):
    from docweave.operators.search import ranked_top

    # Made-up romanized titles: two documents share a reading.
    df = spark.createDataFrame(
        [("d", "zhongguo"), ("a", "liudehua"), ("c", None), ("b", "beijing"), ("e", "beijing")],
        "_id string, pinyin_raw string",
    )
    top = ranked_top(df, [F.col("pinyin_raw").asc_nulls_last(), F.col("_id").asc()], 4).collect()
    assert [(r.rank, r._id) for r in top] == [(1, "b"), (2, "e"), (3, "a"), (4, "d")]

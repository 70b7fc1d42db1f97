"""Property checks with generated inputs: tokens, coercions, JSON round trip, resolution."""

import json
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from docweave.catalogue import CATALOGUE, RECORD_SCHEMA
from docweave.functions import analysis, scalars
from docweave.operators.conform import source_json
from docweave.operators.versioning import merge_into_state, resolve

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

# Text mixing Latin, accents, combining marks, Han, digits, blanks and punctuation.
ALPHABET = st.sampled_from(list("aZé́ß中国龘0٣ 　\t-_.,!İΣς'") + ["\U00020000"])
texts = st.lists(st.text(ALPHABET, max_size=20) | st.none(), min_size=1, max_size=40)


@SETTINGS
@given(texts)
def test_tokens_match_the_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = dict(df.select("i", analysis.tokens(F.col("v")).alias("t")).collect())
    assert got == {i: brute.tokens(v) for i, v in enumerate(values)}


numbers = st.lists(
    st.one_of(
        st.from_regex(r"\A[ ]?[+-]?[0-9]{0,12}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,3})?[ ]?\Z"),
        st.sampled_from(["", "abc", "N/A", "1,299.00", "inf", "NaN", "1e999", "5.7", "3000000000", "-0.5"]),
    ),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(numbers)
def test_number_coercion_matches_the_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: (r.d, r.n) for r in df.select(
        "i", scalars.double_or_null(F.col("v")).alias("d"), scalars.integer_or_null(F.col("v")).alias("n")
    ).collect()}
    assert got == {i: (brute.number(v), brute.integer(v)) for i, v in enumerate(values)}


words = st.text(ALPHABET, max_size=8)
records = st.lists(
    st.fixed_dictionaries({
        "rec_id": words,
        "title": words | st.none(),
        "tags": st.none() | st.lists(words | st.none(), max_size=3),
        "price": st.none() | words,
        "shop": st.none() | st.tuples(st.none() | st.integers(0, 2**40), st.none() | words, st.none() | words,
                                      st.none() | st.integers(0, 9)),
    }),
    min_size=1,
    max_size=15,
)


@SETTINGS
@given(records)
def test_decoding_inverts_serializing(spark, recs):
    rows = [(r["rec_id"], r["title"], r["tags"], r["price"], r["shop"]) for r in recs]
    df = spark.createDataFrame(
        rows, "rec_id string, title string, tags array<string>, price string, "
              "shop struct<shop_id:bigint,shop_name:string,city:string,level:int>"
    )
    for c in CATALOGUE.stored:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(RECORD_SCHEMA[c].dataType))
    body = df.select(source_json(CATALOGUE).alias("j"), *CATALOGUE.stored)
    back = body.select(F.from_json("j", RECORD_SCHEMA).alias("r"), F.struct(*CATALOGUE.stored).alias("o"))
    for r in back.collect():
        assert r.r == r.o


writes = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 4), st.booleans()), min_size=1, max_size=25
)


@SETTINGS
@given(writes, st.integers(1, 4))
def test_resolution_is_split_independent_and_idempotent(spark, ws, parts):
    rows = [(k, v, d, 1, None, i, None if d else json.dumps({"n": i})) for i, (k, v, d) in enumerate(ws)]
    schema = ("_id string, _version long, _deleted boolean, _origin int, _arrived_at timestamp, "
              "_change_id long, _source string")
    allw = spark.createDataFrame(rows, schema)
    once = {r._id: tuple(r) for r in resolve(allw).collect()}
    random.Random(len(ws)).shuffle(rows)
    chunks = [rows[i::parts] for i in range(parts)]
    state = resolve(spark.createDataFrame(chunks[0], schema))
    for chunk in chunks[1:]:
        if chunk:
            state = merge_into_state(state, spark.createDataFrame(chunk, schema))
    state = merge_into_state(state, allw)
    assert {r._id: tuple(r) for r in state.collect()} == once


dates = st.lists(
    st.one_of(
        st.from_regex(r"\A[0-9]{4}-[0-1][0-9]-[0-3][0-9]( [0-2][0-9]:[0-6][0-9]:[0-6][0-9])?\Z"),
        st.from_regex(r"\A[0-9]{1,16}\Z"),
        st.sampled_from(["2024-02-29", "2023-02-29", "0000-01-01", "2024-01-02T03:04:05", "2024/01/02", " 2024-01-02",
                         "9223372036854775807", "253402300799999", "253402300800000"]),
    ),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(dates)
def test_date_coercion_matches_the_rule(spark, values):
    import datetime as dt

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.d for r in df.select("i", scalars.date_or_null(F.col("v")).alias("d")).collect()}
    want = {i: brute.date(v) for i, v in enumerate(values)}
    assert {i: None if d is None else d.replace(tzinfo=dt.timezone.utc) for i, d in got.items()} == want

import math

from pyspark.sql import functions as F

from martkit.operators.columns import dense_row_index, normalize_headers
from martkit.operators.encoding import alphabetical_dictionary, frequency_dictionary
from martkit.operators.frequency import column_modes, drop_incomplete, impute_modes, nth_frequent, value_counts


def col_df(spark, values):
    return spark.createDataFrame([(v,) for v in values], "c string")


def mode_and_rank2(spark, values):
    df = col_df(spark, values)
    mode = column_modes(df, ["c"]).first()["mode_value"]
    rank2 = nth_frequent(df, ["c"], 2).collect()
    return mode, rank2[0]["value"] if rank2 else "absent"


def test_modes_and_second_ranks(spark):
    assert mode_and_rank2(spark, [None] * 3 + ["a"] * 2 + ["b"]) == ("a", "a")
    assert mode_and_rank2(spark, ["a"] * 3 + ["b"] * 2 + [None]) == ("a", "b")
    assert mode_and_rank2(spark, ["a"] * 3 + [None] * 2 + ["b"]) == ("a", None)
    assert mode_and_rank2(spark, ["b", "b", "a", "a"])[0] == "a"


def test_mode_of_all_null_column(spark):
    row = column_modes(col_df(spark, [None, None]), ["c"]).first()
    assert row["mode_value"] is None and row["mode_count"] == 0


def test_impute_leaves_all_null_column_and_empty_strings(spark):
    df = spark.createDataFrame([(None, ""), (None, None), (None, "x,y"), (None, "x,y")], "a string, b string")
    filled, values = impute_modes(df, ["a", "b"], first_token_of=["b"])
    assert values == {"a": None, "b": "x"}
    assert sorted(filled.collect(), key=str) == sorted(
        [(None, ""), (None, "x"), (None, "x,y"), (None, "x,y")], key=str
    )


def test_value_counts_include_null_and_sum_to_rows(spark):
    df = col_df(spark, ["a", None, "a", "A", " a"])
    counts = {r["value"]: r["row_count"] for r in value_counts(df, ["c"]).collect()}
    assert counts == {"a": 2, None: 1, "A": 1, " a": 1}


def test_code_orders(spark):
    df = col_df(spark, ["z"] * 3 + ["b"] * 2 + ["a"] * 2 + ["c"])
    freq = {r["c"]: r["code"] for r in frequency_dictionary(df, "c").collect()}
    alpha = {r["c"]: r["code"] for r in alphabetical_dictionary(df, "c").collect()}
    assert sorted(freq, key=freq.get) == ["z", "a", "b", "c"]
    assert sorted(alpha, key=alpha.get) == ["a", "b", "c", "z"]


def test_drop_incomplete_keeps_empty_strings_only(spark):
    df = spark.createDataFrame([(float("nan"), "a"), (None, "b"), (1.0, ""), (2.0, None)], "x double, s string")
    assert drop_incomplete(df).collect() == [(1.0, "")]


def test_normalize_headers_needs_both(spark):
    both = spark.createDataFrame([(1, 2.0)], "_c0 int, `nutrition-score-fr_100g` double")
    only_index = spark.createDataFrame([(1, 2.0)], "_c0 int, score double")
    assert normalize_headers(both).columns == ["id", "nutrition_score_fr_100g"]
    assert normalize_headers(only_index).columns == ["_c0", "score"]


def test_dense_row_index_is_gapless_and_ordered(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k"), (F.col("id") % 3).alias("tie"))
    for parts in (1, 3, 8):
        rows = dense_row_index(df, ["k"], partitions=parts).orderBy("row_index").collect()
        assert [r["row_index"] for r in rows] == list(range(5000))
        assert [r["k"] for r in rows] == sorted(r["k"] for r in rows)


def test_dense_row_index_with_ties_and_hot_key(spark):
    # one key holds half the rows
    df = spark.range(0, 3000).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("k"))
    idx = [r["row_index"] for r in dense_row_index(df, ["k"], partitions=6).collect()]
    assert sorted(idx) == list(range(3000))
    assert not math.isnan(sum(idx))


def test_large_vocabulary_is_ranked_distributed(spark, monkeypatch):
    import martkit.operators.encoding as enc

    df = spark.range(0, 3000).select((F.col("id") % 700).cast("string").alias("c"))
    small = {r["c"]: r["code"] for r in enc.frequency_dictionary(df, "c").collect()}
    monkeypatch.setattr(enc, "SMALL_DICTIONARY_ROWS", 10)
    large = {r["c"]: r["code"] for r in enc.frequency_dictionary(df, "c").collect()}
    assert small == large and sorted(small.values()) == list(range(700))


def test_column_operators_and_encoders(spark):
    from pyspark.ml.functions import vector_to_array

    from martkit.operators.columns import drop_columns, rename_columns, select_columns, surrogate_id
    from martkit.operators.encoding import encode_alphabetical, encode_frequency
    from martkit.operators.features import assemble_features

    df = spark.createDataFrame([("b", 1.0, 2.0), ("a", 3.0, 4.0), ("b", 5.0, 6.0), (None, 7.0, 8.0)], "p string, x double, y double")
    assert select_columns(df, ["y", "p"]).columns == ["y", "p"]
    assert drop_columns(df, ["x"]).columns == ["p", "y"]
    assert rename_columns(df, {"x": "fat_g", "missing": "z"}).columns == ["p", "fat_g", "y"]
    coded, _ = encode_frequency(df, "p", "code")
    assert {r["p"]: r["code"] for r in coded.collect()} == {"b": 0, "a": 1, None: None}
    alpha, _ = encode_alphabetical(df, "p", "code")
    assert {r["p"]: r["code"] for r in alpha.collect()} == {"a": 0, "b": 1, None: -1}
    vec = assemble_features(df, ["x", "y"]).select(vector_to_array("features").alias("f"))
    assert sorted(r["f"] for r in vec.collect())[0] == [1.0, 2.0]
    ids = [r["id"] for r in surrogate_id(df.repartition(3)).collect()]
    assert len(set(ids)) == 4

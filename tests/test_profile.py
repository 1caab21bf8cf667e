"""Column profiles count short values as they are and long ones by a digest."""

from storelens.operators.profile import column_profile


def test_values_around_the_length_of_a_digest_stay_apart(spark):
    texts = ["", "a" * 31, "a" * 32, "a" * 33, "é" * 16, "é" * 15, "a" * 31, "a" * 33, None]
    frame = spark.createDataFrame([(t, 0.0 if k % 2 else -0.0) for k, t in enumerate(texts)], "text string, number double")
    profile = column_profile({"one": frame, "two": frame.limit(0)})
    assert sorted(map(tuple, profile.collect())) == [("one", "number", 9, 9, 1), ("one", "text", 9, 8, 6), ("two", "number", 0, 0, 0), ("two", "text", 0, 0, 0)]
    partial = profile._jdf.queryExecution().optimizedPlan().toString()
    assert "CASE WHEN (octet_length" in partial

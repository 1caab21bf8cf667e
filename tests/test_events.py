"""Visits, funnels and event properties against plain Python on made-up events."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from storelens.operators import events
from storelens.sources.tables import SCHEMAS
from storelens.streaming import jobs

T0 = dt.datetime(2024, 3, 30, 22)  # clocks change during the following night in many places


def made_up_events(seed, n=400, users=5, hours=60):
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        at = T0 + dt.timedelta(minutes=rng.randrange(hours * 60 // 5) * 5, microseconds=rng.choice([0, 0, 1]))
        user = rng.choice([None, *range(users), 0, 0])  # user 0 has most events
        rows.append((k, rng.choice([at] * 30 + [None]), user, rng.choice(["signup", "view", "click", "purchase", "Purchase", None]), 1.0, None))
    return rows + rows[:30]


def visits_by_hand(rows, gap):
    found = set()
    for user in {r[2] for r in rows if r[2] is not None}:
        seen = sorted({(r[1], r[0]) for r in rows if r[2] == user and r[1]})
        bought = {(r[1], r[0]) for r in rows if r[2] == user and r[3] == "purchase"}
        visit = []
        for e in [*seen, None]:
            if visit and (e is None or e[0] - visit[-1][0] > gap):
                found.add((user, visit[0][0], visit[-1][0], len(visit), not bought.isdisjoint(visit)))
                visit = []
            visit.append(e)
    return found


@pytest.mark.parametrize("gap", [30, 90])
def test_visits_stay_right_while_events_stream_in_any_order(spark, tmp_path, gap):
    rows = made_up_events(gap)
    random.Random(1).shuffle(rows)
    source, checkpoint, table = (str(tmp_path / n) for n in ("source", "checkpoint", "table"))
    for upto in (100, 250, len(rows)):
        start = {100: 0, 250: 100}.get(upto, 250)
        spark.createDataFrame(rows[start:upto], SCHEMAS["events"]).coalesce(2).write.mode("append").parquet(source)
        jobs.start_event_sessions(spark, source, checkpoint, table, max_files=1, gap_minutes=gap).awaitTermination()
        got = [tuple(r) for r in jobs.read_event_sessions(spark, table, gap).collect()]
        assert len(got) == len(set(got)) and set(got) == visits_by_hand(rows[:upto], dt.timedelta(minutes=gap))


@pytest.mark.parametrize("zone", ["UTC", "Europe/Madrid"])
@pytest.mark.parametrize("steps", [("signup", "view", "click", "purchase"), ("signup", "view", "view"), ("signup",)])
def test_funnel_finds_every_attempt_that_reaches_a_step(spark, steps, zone):
    rows, limit = made_up_events(3, hours=200), dt.timedelta(hours=10)
    want = Counter()
    for user, at in {(r[2], r[1]) for r in rows if r[3] == steps[0] and r[1] and r[2] is not None}:
        now = at
        for k, step in enumerate(steps):
            if k:
                now = min((r[1] for r in rows if r[2] == user and r[3] == step and r[1] and r[1] > now), default=None)
            if now is None or now - at > limit:
                break
            want[at.date(), k + 1] += 1
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = {(r.attempt_date, r.step): r.n_attempts for r in events.ordered_funnel(spark.createDataFrame(rows, SCHEMAS["events"]), steps, 10).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == {(day, k + 1): want[day, k + 1] for day in {d for d, _ in want} for k in range(len(steps))}


def test_properties_by_type_with_unreadable_text_set_aside(spark):
    texts = ['{"a": 1, "b": "5"}', ' {"b":null,"a":-2.5e1} ', '{"a":true,"c d":[1],"":{}}', None, '{"a":1' + '0' * 40 + '}']
    bad = ['{"a":1} x', '{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1}] []', '{"a":1,"a":2}', '{"x":{"b":1,"b":2}}', "[1]", "5", "", "{'a':1}", '{"a":NaN}', '{"a":01}', '{"a":1', '{"a":1,}']
    rows = [(k, T0, 1, "view" if k % 2 else None, 0.0, t) for k, t in enumerate(texts + bad)]
    read = events.with_properties(spark.createDataFrame(rows, SCHEMAS["events"]))
    assert {r.props for r in read.where("unreadable").collect()} == set(bad)
    got = {tuple(r) for r in events.property_profile(read).collect()}
    assert got == {
        (None, "a", "number", 2, 1.0, 1e40), (None, "b", "string", 1, None, None), ("view", "b", "null", 1, None, None),
        ("view", "a", "number", 1, -25.0, -25.0), (None, "a", "boolean", 1, None, None), (None, "c d", "array", 1, None, None), (None, "", "object", 1, None, None),
    }


def test_reviews_meet_their_posts_whichever_comes_first(spark, tmp_path):
    # Made-up reviews and posts; 4 has no post and 9 no review, and 3 is posted at an unknown time.
    reviews = [(k, f"app{k}" if k != 2 else None, None, None, None, None) for k in (1, 2, 3, 4)]
    posts = [(3, None), (9, T0), (1, T0), (2, T0)]
    paths = [str(tmp_path / n) for n in ("reviews", "posts", "checkpoint", "table")]
    waiting = []
    for k in range(4):
        spark.createDataFrame([reviews[k]], SCHEMAS["app_reviews"]).write.mode("append").parquet(paths[0])
        spark.createDataFrame([posts[k]], SCHEMAS["review_posts"]).write.mode("append").parquet(paths[1])
        jobs.start_review_match(spark, *paths).awaitTermination()
        waiting.append(jobs.read_waiting_reviews(spark, paths[3]).count())
    assert sorted(map(tuple, jobs.read_matched_reviews(spark, paths[3]).collect())) == [(1, "app1", None, T0), (2, None, None, T0), (3, "app3", None, None)]
    assert {(r.review_id, r.side) for r in jobs.read_waiting_reviews(spark, paths[3]).collect()} == {(4, "review"), (9, "post")}
    assert waiting == [2, 4, 2, 2]


def test_wall_clock_times_do_not_depend_on_the_zone(spark):
    row = spark.createDataFrame([(dt.datetime(1969, 12, 31, 23, 59, 59, 999_999),), (dt.datetime(2024, 3, 31, 2, 30, 0, 1),)], "t timestamp_ntz")
    want = [-1, 1_711_852_200_000_001]
    assert [r[0] for r in row.select(events.wall_micros(F.col("t"))).collect()] == want

"""Trusted songplays and the reports on accounts, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tunelake.plans.account_use import simultaneous_streams, weekly_user_snapshot
from tunelake.plans.trusted import monthly_artist_payouts, trusted_songplays
from tunelake.schemas import ACTIVITY_COLUMNS, ACTIVITY_SCHEMA, CATALOG_COLUMNS, CATALOG_SCHEMA
from tunelake.sources.tables import listen_events, song_catalog

MONDAY_MS = 1_728_259_200_000  # 2024-10-07, 00:00 UTC


def log(spark, *rows):
    """Plays by default; each row names the fields that matter."""
    base = dict.fromkeys(ACTIVITY_COLUMNS) | {"page": "NextSong", "userId": "u", "sessionId": 1, "level": "paid"}
    return spark.createDataFrame([tuple((base | row)[c] for c in ACTIVITY_COLUMNS) for row in rows], ACTIVITY_SCHEMA)


def songs(spark, *rows):
    return spark.createDataFrame([tuple(row.get(c) for c in CATALOG_COLUMNS) for row in rows], CATALOG_SCHEMA)


def song(song_id, title="Tea", artist="Bo", duration=200.0, artist_id="A"):
    return {"song_id": song_id, "title": title, "artist_name": artist, "duration": duration, "artist_id": artist_id}


def test_the_best_song_is_chosen(spark):
    play = lambda item, **rest: {"itemInSession": item, "ts": MONDAY_MS, "song": "Tea", "artist": "Bo", "length": 200.0} | rest
    activity = log(
        spark, play(0), play(0), play(1, song=" tea "), play(2, length=200.009), play(3, length=200.02), play(4, artist=None),
        play(5, ts=MONDAY_MS // 1000), play(6, length=300.0), play(7, length=float("inf")),
    )
    catalog = songs(
        spark, song("S3"), song("S2", title="TEA"), song("S2", title="TEA"), song("S1", duration=200.004), song(None),
        song("S5", duration=300.0, artist_id=None), song("S5", duration=300.0, artist_id="Z"),
    )
    got = {r.item_in_session: (r.song_id, r.artist_id, r.match_type) for r in trusted_songplays(activity, catalog).collect()}
    assert got == {
        0: ("S3", "A", "exact"), 1: ("S2", "A", "near"), 2: ("S1", "A", "near"), 3: (None, None, "none"), 4: (None, None, "none"),
        5: ("S3", "A", "exact"), 6: ("S5", "Z", "exact"), 7: (None, None, "none"),
    }
    times = trusted_songplays(activity, catalog).where("item_in_session in (0, 5)").select("start_time", "year", "month").collect()
    assert {tuple(r) for r in times} == {("2024-10-07 00:00:00.000", 2024, 10)} and len(times) == 2


def test_payouts_add_up_and_copies_change_nothing(spark, odd):
    activity, catalog = listen_events(spark, odd), song_catalog(spark, odd)
    trusted = trusted_songplays(activity, catalog)
    paid = monthly_artist_payouts(trusted)
    subscribers = trusted.where("level = 'paid' and user_id <> '' and start_time is not null").groupBy("year", "month").agg(
        F.count_distinct("user_id").alias("subscribers")
    )
    sums = paid.groupBy("year", "month").agg(F.sum("pro_rata").alias("a"), F.sum("user_centric").alias("b")).join(subscribers, ["year", "month"])
    assert sums.count() == subscribers.count() > 0
    assert sums.where("abs(a - subscribers) > 1e-6 or abs(b - subscribers) > 1e-6").isEmpty()
    again = trusted_songplays(activity.union(activity), catalog.union(catalog))
    assert again.exceptAll(trusted).isEmpty() and trusted.exceptAll(again).isEmpty()


def test_parallel_sessions(spark):
    at = lambda user, session, second, length: {"userId": user, "sessionId": session, "ts": second * 1000, "length": length}
    activity = log(
        spark,
        # Two sessions share 10 seconds on either side of a full hour; the first is cut short by its next play.
        at("u", 1, 3590, 500.0), at("u", 1, 3610, 5.0), at("u", 2, 3600, 12.5), at("u", 2, 3600, 12.5),
        # One session after the other, and one without sound.
        at("v", 1, 0, 10.0), at("v", 2, 10, 10.0), at("v", 3, 5, None), at("v", 4, 5, 0.0), at("v", 5, 5, float("nan")),
        # A length far too large still ends somewhere.
        at("w", 1, 0, 1e300), at("w", 2, 1, 1.0),
    )
    got = {r.user_id: r for r in simultaneous_streams(activity).collect()}
    assert set(got) == {"u", "w"}
    assert tuple(got["u"]) == ("u", 2, 3_600_000, 12_500, 25_000)
    assert (got["w"].peak_sessions, got["w"].peak_ts, got["w"].overlap_ms) == (2, 1000, 1000)


def test_snapshots_look_back_only(spark):
    day = 86_400_000
    rows = [
        {"ts": MONDAY_MS - 1, "level": "free"}, {"ts": MONDAY_MS - 1, "level": "paid", "page": "Home"},
        {"ts": MONDAY_MS - 40 * day}, {"ts": MONDAY_MS, "level": None, "page": "Cancellation Confirmation"},
    ]
    first, second, third = (dt.date(2024, 10, 7) + dt.timedelta(days=7 * i) for i in range(3))
    got = [tuple(r) for r in weekly_user_snapshot(log(spark, *rows), first, third).orderBy("snapshot_date").collect()]
    assert got == [
        (first, "u", "paid", 1, 2, 1, 0, False), (second, "u", None, 0, 2, 2, 7, True), (third, "u", None, 0, 2, 2, 14, True),
    ]
    assert [tuple(r) for r in weekly_user_snapshot(log(spark, *rows[:3]), first, first).collect()] == got[:1]
    assert weekly_user_snapshot(log(spark, rows[3]), first, first).isEmpty()

"""Streams whose results change: bursts in any order of arrival, snapshots of result tables, refreshed profiles."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from conftest import rows
from quarry.plans import feeds
from quarry.streaming import feed as fd

START = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def append(spark, folder: str, records: list[tuple]) -> None:
    """Write made-up records (seconds since the start, value) as one more file of a topic."""
    made = [("tweets", 0, i, START + dt.timedelta(seconds=s), None, value) for i, (s, value) in enumerate(records)]
    spark.createDataFrame(made, fd.RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def expected_bursts(records: list[tuple]) -> list[tuple]:
    found: list[list] = []
    for seconds, value in sorted(r for r in records if "sismo" in r[1].lower()):
        if not found or seconds - found[-1][1] >= 600:
            found.append([seconds, seconds, 0, set()])
        found[-1][1] = seconds
        found[-1][2] += 1
        user = (value.split("\t") + [""])[1].strip()
        found[-1][3] |= {user} - {"", "NULL"}
    return [(a, b, n, len(users)) for a, b, n, users in found]


@pytest.mark.parametrize("seed", [1, 2])
def test_bursts_hold_for_any_arrival_order_and_restarts(spark, tmp_path, seed):
    pick = random.Random(seed)
    values = ["x\tana\tSismo", "x\t eva \tsismo", "x\tNULL\tsismo", "sismo", "x\tana\tnothing", "x\t\tsismo"]
    records = [(pick.randrange(0, 60_000), pick.choice(values)) for _ in range(60)]
    # Exactly the gap apart: two bursts. The last record to arrive joins two others into one.
    records += [(100_000, values[0]), (100_600, values[1]), (200_000, values[0]), (200_900, values[1])]
    pick.shuffle(records)
    records.append((200_450, values[2]))
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    for end in (40, 64, 65):
        append(spark, topic, records[{40: 0, 64: 40, 65: 64}[end]:end])
        found = feeds.earthquake_bursts(spark, "no such folder", out, topic=topic, files_per_batch=1).collect()
        got = sorted(((r.burst_start.astimezone(dt.timezone.utc) - START).total_seconds(),
                      (r.burst_end.astimezone(dt.timezone.utc) - START).total_seconds(), r.records, r.authors) for r in found)
        assert got == expected_bursts(records[:end])


def test_readers_apply_few_changes_after_many_micro_batches(spark, tmp_path):
    schema = spark.createDataFrame([], "key string, n long").schema
    path, held = str(tmp_path / "table"), {}
    table = fd.ResultTable(spark, path, "key", schema, snapshot_rows=10)
    for number in range(14):
        if number == 8:  # a restart, which repeats the last micro-batch
            table = fd.ResultTable(spark, path, "key", schema, snapshot_rows=10)
            table.write(spark.createDataFrame(changed, schema), 7)
        changed = [(f"k{k}" if k else None, number) for k in range(number % 3, 8 + number % 3)]
        held |= dict(changed)
        table.write(spark.createDataFrame(changed, schema), number)
        assert dict(rows(fd.ResultTable(spark, path, "key", schema).rows(), sort=False)) == held
        assert len(table.changes()) <= 3
    assert len(list((tmp_path / "table").glob("batch_id=*"))) < 14
    # A snapshot that was not completed does not count.
    spark.createDataFrame([("k", 0)], schema).write.parquet(f"{path}/_snapshots/000000000099-broken")
    (tmp_path / "table/_snapshots/000000000099-broken/_SUCCESS").unlink()
    assert dict(rows(table.rows(), sort=False)) == held


def test_a_changed_profile_reaches_later_alerts(spark, sf001, tmp_path):
    topic, out, profiles = (str(tmp_path / n) for n in ("topic", "out", "profiles"))
    user = feeds.refresh_profiles(spark, sf001, profiles).orderBy("user_id").first()
    append(spark, topic, [(0, f"x\t{user['user_id']}\tsismo")])
    first = feeds.earthquake_alerts_with_author(spark, sf001, out, topic=topic, profiles=profiles)
    assert [r["name"] for r in first.collect()] == [user["name"]]
    # Made-up update: the same user appears again under another name.
    line = spark.read.parquet(f"{sf001}/raw_users.parquet").filter(f"split(line, '\t')[1] = '{user['user_id']}'").first()["line"]
    fields = line.split("\t")
    fields[5] = "New Name"
    spark.createDataFrame([(10**9, "\t".join(fields))], "line_no long, line string").write.parquet(
        str(tmp_path / "more/raw_users.parquet"))
    feeds.refresh_profiles(spark, str(tmp_path / "more"), profiles)
    append(spark, topic, [(60, f"x\t{user['user_id']}\tsismo"), (90, "x\tnobody\tsismo")])
    both = feeds.earthquake_alerts_with_author(spark, "no such folder", out, topic=topic, profiles=profiles)
    assert [r["name"] for r in both.orderBy("timestamp").collect()] == [user["name"], "New Name", None]

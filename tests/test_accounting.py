"""The fates of topic messages and evaluation on later traffic, against plain-Python versions."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from anomalog.config import checkpoint_root
from anomalog.operators.accounting import account_for_messages
from anomalog.plans import detection, live, windows
from anomalog.sources.logs import parse_messages
from anomalog.sources.tables import load_table

CUT = dt.datetime(2024, 3, 9, tzinfo=dt.timezone.utc)


def fates(messages, detector):
    """Counts per partition by looking up both windows of each record."""
    records = parse_messages(messages)
    groups = {}
    for row in detector.score(windows.slide(windows.usable_records(records), payload=False)).select(
            F.unix_seconds("window_start").alias("start"), "client_ip", "level", "anomaly_score", "flagged").collect():
        groups[row.start, row.client_ip, row.level] = row
    found, rows = defaultdict(dict), Counter()
    for row in records.select("partition", "offset", "reject_reason", F.unix_seconds("event_time").alias("at"), "client_ip", "level").collect():
        rows[row.partition] += 1
        fate = "unreadable"
        if row.reject_reason is None:
            # groups of a level that the detector does not know have no score
            own = [groups[key] for start in (row.at // 5 * 5, row.at // 5 * 5 - 5) if (key := (start, row.client_ip, row.level)) in groups]
            fate = ("flagged" if any(one.flagged == 1 for one in own)
                    else "quiet" if any(one.anomaly_score is not None for one in own) else "unscored")
        found[row.partition][row.offset] = fate
    return {partition: {"offsets": max(own) + 1, "lost": max(own) + 1 - len(own), "copies": rows[partition] - len(own),
                        **{name: list(own.values()).count(name) for name in ("unreadable", "unscored", "quiet", "flagged")}}
            for partition, own in found.items()}


def test_every_offset_has_one_fate(spark, data_root):
    checkpoint_root(spark)
    folder = f"{data_root}/sf0.001"
    messages = load_table(spark, folder, "log_messages")
    # made-up losses and copies, the first offsets among them
    damaged = messages.where("offset % 7 > 0").union(messages.where("offset % 11 = 3 and offset % 7 > 0"))
    detector = detection.stored_detector(spark, folder)
    got = {row.partition: row.asDict() for row in account_for_messages(damaged, detector).collect()}
    want = fates(damaged, detector)
    assert {partition: {name: row[name] for name in want[partition]} for partition, row in got.items()} == want
    assert all(row["lost"] > 0 and row["copies"] > 0 for row in got.values())
    for name in ("unreadable", "quiet", "flagged", "unscored"):
        assert sum(row[name] for row in got.values()) > 0
    for row in live.account_for_messages(spark, folder).collect():
        assert row.lost + row.unreadable + row.unscored + row.quiet + row.flagged == row.offsets


def test_no_messages(spark, data_root):
    checkpoint_root(spark)
    messages = load_table(spark, f"{data_root}/sf0.001", "log_messages").limit(0)
    assert account_for_messages(messages, detection.stored_detector(spark, f"{data_root}/sf0.001")).isEmpty()


def test_evaluation_on_later_traffic(spark, data_root):
    folder = f"{data_root}/sf0.001"
    row = detection.holdout_evaluation(spark, folder).first()
    groups = windows.labelled_windows(spark, folder)
    known = {one.level for one in groups.where(F.col("window_start") < F.lit(CUT)).select("level").distinct().collect()} - {None}
    whole = groups.where("avg_bytes_transferred is not null and max_message_length is not null").where(F.col("level").isin(known))
    assert row.train_groups == whole.where(F.col("window_start") < F.lit(CUT)).count()
    later = whole.where(F.col("window_start") >= F.lit(CUT)).where("is_anomaly is not null")
    assert (row.test_groups, row.attacks) == (later.count(), later.where("is_anomaly = 1").count()) and row.test_groups > 0
    assert row.accuracy == pytest.approx((row.test_groups - row.attacks - row.flagged + 2 * row.flagged_attacks) / row.test_groups)


def test_nothing_to_train_on(spark, data_root):
    with pytest.raises(ValueError):
        detection.holdout_evaluation(spark, f"{data_root}/sf0.001", cut=dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc))

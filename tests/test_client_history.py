"""Flagged windows per client and day against a plain count."""

from collections import defaultdict

from anomalog.plans import detection


def test_history_matches_a_plain_count(spark, data_root):
    folder = f"{data_root}/sf0.001"
    windows = defaultdict(lambda: [False, False])
    for row in detection.scored_training_groups(spark, folder).where("level is not null").collect():
        window = windows[row.client_ip, row.window_start]
        window[0] |= row.flagged == 1.0
        window[1] |= row.flagged == 1.0 and row.is_anomaly == 1.0
    want = defaultdict(lambda: [0, 0, 0])
    for (client, start), (flagged, attack) in windows.items():
        day = want[client, start.date()]
        day[0] += 1
        day[1] += flagged
        day[2] += attack
    got = detection.client_anomaly_history(spark, folder).collect()
    assert {(row.client_ip, row.day): [row.windows, row.flagged_windows, row.attack_windows] for row in got} == dict(want)
    for row in got:
        assert row.flagged_days == sum(1 for (client, day), counts in want.items()
                                       if client == row.client_ip and day <= row.day and counts[1])

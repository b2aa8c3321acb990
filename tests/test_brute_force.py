"""Whole-table jobs against plain-Python versions of the same rules (sf0.001)."""

import datetime as dt
import json
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from anomalog.plans import alerting, live, windows

EPOCH = dt.datetime(1970, 1, 1)
TS = re.compile(r"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})?", re.ASCII)


class _Obj(dict):
    repeated = False


def _pairs(pairs):
    o = _Obj(pairs)
    o.repeated = len(o) != len(pairs)
    return o


def _reject(c):
    raise ValueError(c)


def _micros(text):
    m = TS.fullmatch(text) if isinstance(text, str) else None
    if not m:
        return None
    try:
        t = dt.datetime.strptime(m.group(1) + " " + m.group(2), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    us = int((m.group(3) or "").ljust(6, "0")[:6])
    z = m.group(4)
    if z and z != "Z":
        sign = 1 if z[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(z[1:3]), minutes=int(z[4:6]))
    return (t - EPOCH) // dt.timedelta(microseconds=1) + us


def _record(text):
    """(ts_text, level, message, ip, bytes, micros) or None for a reject."""
    try:
        v = json.loads(text, object_pairs_hook=_pairs, parse_constant=_reject)
    except (ValueError, TypeError):
        return None
    if not isinstance(v, dict) or v.repeated:
        return None
    ctx = v.get("context")
    if isinstance(ctx, _Obj) and ctx.repeated:
        return None

    def s(x):
        return x if isinstance(x, str) else None

    ts = s(v.get("@timestamp"))
    us = _micros(ts)
    if us is None:
        return None
    ip = b = None
    if isinstance(ctx, dict):
        ip = s(ctx.get("client_ip"))
        raw_b = ctx.get("bytes_sent")
        b = raw_b if isinstance(raw_b, int) and not isinstance(raw_b, bool) and -2**63 <= raw_b < 2**63 else None
    return ts, s(v.get("level")), s(v.get("message")), ip, b, us


def _features(items):
    groups = defaultdict(lambda: [0, 0.0, 0, None, None, None])
    for key, (ts, msg, b, raw) in items:
        g = groups[key]
        if msg is not None:
            g[0] += 1
            g[3] = max(g[3] or 0.0, float(len(msg)))
        if b is not None:
            g[1] += b
            g[2] += 1
        g[4] = raw if g[4] is None else max(g[4], raw)
        g[5] = ts if g[5] is None else max(g[5], ts)
    return {k: (g[0], g[1] / g[2] if g[2] else None, g[3], g[4], g[5]) for k, g in groups.items()}


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_tumbling_features(spark, folder):
    lines = pq.read_table(f"{folder}/log_lines.parquet").column("line").to_pylist()
    items = []
    for line in lines:
        rec = _record(line)
        if rec:
            ts, level, msg, ip, b, us = rec
            items.append(((us - us % 10_000_000, ip, level), (ts, msg, b, line)))
    expected = _features(items)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = windows.tumbling_features(spark, folder).selectExpr(
        "unix_micros(window_start) AS s", "client_ip", "level", "log_count", "avg_bytes_transferred",
        "max_message_length").collect()
    assert len(got) == len(expected)
    for r in got:
        e = expected[(r.s, r.client_ip, r.level)]
        assert (r.log_count, r.max_message_length) == (e[0], e[2])
        assert r.avg_bytes_transferred == pytest.approx(e[1]) if e[1] is not None else r.avg_bytes_transferred is None


def test_sliding_features(spark, folder):
    values = pq.read_table(f"{folder}/log_messages.parquet").column("value").to_pylist()
    items = []
    for value in values:
        if value is None:
            continue
        try:
            text = value.decode("utf-8")
        except UnicodeDecodeError:
            continue
        rec = _record(text)
        if rec:
            ts, level, msg, ip, b, us = rec
            start = us - us % 5_000_000
            for s in (start, start - 5_000_000):
                items.append(((s, ip, level), (ts, msg, b, text)))
    expected = _features(items)
    got = windows.sliding_features(spark, folder).selectExpr(
        "unix_micros(window_start) AS s", "client_ip", "level", "log_count", "json_string", "ts_text").collect()
    assert len(got) == len(expected)
    for r in got:
        e = expected[(r.s, r.client_ip, r.level)]
        assert (r.log_count, r.json_string, r.ts_text) == (e[0], e[3], e[4])


def test_alert_statuses(spark, folder):
    table = pq.read_table(f"{folder}/alert_messages.parquet").to_pylist()
    expected = {}
    for row in table:
        v = row["value"]
        if v is None:
            status = "null_value"
        else:
            try:
                text = v.decode("utf-8")
                try:
                    obj = json.loads(text, parse_constant=_reject)
                    status = "ok" if isinstance(obj, dict) else "not_object"
                except ValueError:
                    status = "not_json"
            except UnicodeDecodeError:
                status = "bad_utf8"
        expected[(row["partition"], row["offset"])] = status
    got = {(r.partition, r.offset): r.status for r in alerting.read_alerts(spark, folder).collect()}
    assert got == expected


def test_late_rows(spark, folder):
    table = pq.read_table(f"{folder}/log_messages.parquet").to_pylist()
    recs = []
    for row in table:
        v = row["value"]
        try:
            rec = _record(v.decode("utf-8")) if v is not None else None
        except UnicodeDecodeError:
            rec = None
        if rec:
            arrival = (row["timestamp"].replace(tzinfo=None) - EPOCH) // dt.timedelta(microseconds=1)
            recs.append((arrival, rec[5], row["partition"], row["offset"]))
    recs.sort()
    late = set()
    best = None
    i = 0
    while i < len(recs):
        j = i
        while j < len(recs) and recs[j][0] == recs[i][0]:
            j += 1
        for k in range(i, j):
            if best is not None and recs[k][1] < best - 60_000_000:
                late.add((recs[k][2], recs[k][3]))
        for k in range(i, j):
            best = recs[k][1] if best is None else max(best, recs[k][1])
        i = j
    got = {(r.partition, r.offset) for r in live.late_rows_report(spark, folder).collect()}
    assert got == late

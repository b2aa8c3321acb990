"""Queries against their DuckDB reference SQL on the sf0.01 tables."""

import duckdb
import pytest

from anomalog.plans import detection, logs

TABLES = ("log_lines", "label_lines", "detectors", "detector_centers")
CASES = [
    (logs.number_lines, logs.NUMBER_LINES_SQL),
    (logs.read_labels, logs.READ_LABELS_SQL),
    (logs.attach_labels, logs.ATTACH_LABELS_SQL),
    (logs.label_alignment_check, logs.LABEL_ALIGNMENT_SQL),
    (logs.replay_logs, logs.REPLAY_LOGS_SQL),
    (detection.load_detector, detection.LOAD_DETECTOR_SQL),
    (detection.cluster_centers, detection.CLUSTER_CENTERS_SQL),
]


def _norm(rows):
    return sorted((tuple(bytes(v) if isinstance(v, (bytes, bytearray, memoryview)) else v for v in r) for r in rows),
                  key=repr)


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, job, sql):
    folder = f"{data_root}/sf0.01"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = con.execute(sql).fetchall()
    got = [tuple(r) for r in job(spark, folder).collect()]
    assert _norm(got) == _norm(expected)

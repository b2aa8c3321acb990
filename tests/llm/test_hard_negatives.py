"""Hard negatives against scores of all pairs, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from anomalog.llm import hard_negatives, queries
from anomalog.llm.storage import Tables


@pytest.mark.parametrize("most", [1, 300, 2**20, 2**31, 2**62])
def test_products_are_exact(most):
    rng = np.random.default_rng(1)
    a, b = rng.integers(-most, most, (7, 9)), rng.integers(-most, most // 2 + 1, (12, 9))
    exact = [[sum(x * y for x, y in zip(row, other)) for other in b.tolist()] for row in a.tolist()]
    bounds = np.iinfo(np.int64)
    assert hard_negatives.packed_products(a, b).tolist() == [[min(max(x, bounds.min), bounds.max) for x in row] for row in exact]


def expected(rows: list[tuple], every: int) -> set[tuple]:
    found = set()
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), n, other_label) for n, other_label, other in rows if n != anchor)
        for reached, positive, _ in [row for row in scored if row[2] == label][:5]:
            near = [row for row in scored if row[2] != label and 50 * -reached <= 100 * -row[0] <= 95 * -reached][:3]
            found |= {(anchor, positive, -reached, n, -score, rank) for rank, (score, n, _) in enumerate(near, 1)}
    return found


def mined(spark, rows: list[tuple], every: int) -> list[tuple]:
    table = spark.createDataFrame(rows, "id long, label long, vector array<long>").repartition(3)
    return [tuple(row) for row in hard_negatives.mine_hard_negatives(
        table, F.col("id") % every == 0, Tables(spark, "negatives")).collect()]


def test_against_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(2)
    # few different values, so many scores are equal; a third of all vectors are the same one
    rows = [(n, int(rng.integers(3)), [3, 1, 2] if n % 3 == 0 else rng.integers(-3, 6, 3).tolist()) for n in range(300)]
    for size in ("ANCHORS", "CANDIDATES", "CELL"):
        monkeypatch.setattr(hard_negatives, size, {"ANCHORS": 4, "CANDIDATES": 50, "CELL": 20}[size])
    found = mined(spark, rows, 10)
    assert len(found) == len(set(found)) and set(found) == expected(rows, 10)


def test_rows_without_a_part(spark):
    rows = [(10, 1, [5, 5]), (1, 1, [5, 5]), (2, 2, [4, 4]), (3, 2, [4]), (4, None, [5, 5]), (5, 1, None), (None, 1, [5, 5]),
            (6, 2, [4, None]), (2, 2, [4, 4]), (7, 3, [])]
    assert sorted(mined(spark, rows, 10)) == [(10, 1, 50, 2, 40, 1)]
    assert mined(spark, [], 10) == []


def test_real_components(spark):
    schema = "vec_id long, embedding array<float>, label int, id string, vector int"
    rows = [(0, [1.0, 0.5], 1, "x", 1), (1, [1.0, 0.5], 1, "x", 1), (2, [0.9, 0.3], 2, "x", 1), (3, [0.9, float("nan")], 2, "x", 1),
            (4, [float("inf"), 0.5], 2, "x", 1), (5, [0.9, None], 2, "x", 1)]
    found = queries.mine_hard_negatives(spark, spark.createDataFrame(rows, schema)).collect()
    assert [tuple(row) for row in found] == [(0, 1, 1, 2, 256 * 256 + 128 * 128, 256 * 230 + 128 * 76)]

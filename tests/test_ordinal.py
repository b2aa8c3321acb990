"""Dense ordinals and label alignment across many partitions."""

from pyspark.sql import functions as F

from anomalog.operators.labels import number_lines
from anomalog.operators.ordinal import dense_ordinal


def test_dense_ordinal_matches_sort(spark):
    rows = [(f"f{i % 7}", i // 7) for i in range(3000)] + [("f1", 5), ("f1", 5)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint").repartition(13)
    got = sorted((r.ordinal, r.file_name, r.line_no) for r in number_lines(df).collect())
    expected = sorted(rows)
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    assert [(g[1], g[2]) for g in got] == expected


def test_dense_ordinal_on_doubles(spark):
    df = spark.createDataFrame([(float(x),) for x in [3, 1, 2, 2, 5]], "d double")
    got = [r.d for r in dense_ordinal(df, [F.col("d")], num_partitions=3).orderBy("ordinal").collect()]
    assert got == [1.0, 2.0, 2.0, 3.0, 5.0]

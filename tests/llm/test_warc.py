"""Archives: an exact round trip, revisits and reading single records."""

import hashlib

from anomalog.llm import warc
from anomalog.llm.storage import Tables, shared_folder


def test_round_trip(spark):
    big, bigger = "<p>é\r\n\r\n</p>" * 100, "x" * 3_000_000
    pages = [(1, "http://a/", big), (2, None, big), (3, "http://c/ d", big), (4, "u", None), (5, "u", ""), (6, "u", "small"), (7, "u", "small"),
             (8, "u", bigger), (9, "u", bigger)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    tables, folder = Tables(spark, "index"), shared_folder(spark, "archives")
    index = warc.write_archives(warc.link_repeats(table, tables), folder, tables)
    got = {row.page_id: row for row in warc.read_archives(spark, index, folder).collect()}
    holders = {1: 3, 2: 3, 8: 9}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        data, row = (html or "").encode(), got[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (row.refers_to, row.record_type) == (holders.get(page_id), "revisit" if page_id in holders else "response")
        assert row.payload == (None if page_id in holders else data)
    for entry in index.collect():
        assert warc.read_record(folder, entry.file, entry.frame, entry.offset, entry.length)[0] == entry.page_id
    assert warc.read_archives(spark, index.limit(0), folder).isEmpty()


def test_files_are_read_side_by_side(spark, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 1)
    pages = spark.range(40).selectExpr("id AS page_id", "'u' AS url", "repeat(CAST(id AS string), 600) AS html").repartition(8)
    tables, folder = Tables(spark, "index"), shared_folder(spark, "archives")
    index = warc.write_archives(warc.link_repeats(pages, tables), folder, tables)
    records = warc.read_archives(spark, index, folder).selectExpr("page_id", "spark_partition_id() AS task").collect()
    assert len(records) == 40 and len({row.task for row in records}) > min(4, index.select("file").distinct().count() // 2)

"""Archives of small made-up pages: round trip, revisits, pushed filters, foreign files."""

import gzip
import hashlib

from spanlens.llm.warc import register_warc, warc_record, write_pages


def test_round_trip_with_revisits(spark, tmp_path):
    register_warc(spark)
    long, short = "é<p>\r\n\r\n" * 40, "short"
    rows = [(5, "http://a.example/", long, "x"), (2, "http://b.example/\r\nX: y", long, "x"), (9, None, long, "x"),
            (1, "http://c.example/", short, "x"), (3, "http://c.example/", short, "x"), (4, "u", None, "x"),
            (6, "u", "", "x"), (7, "u", "z" * 500_000, "x"), (8, "u", "WARC/1.1\r\n\r\n" * 20, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string").repartition(3)
    uri = f"file://{tmp_path}/pages"
    write_pages(pages, uri)
    records = spark.read.format("warc").option("path", uri).load()
    got = {r.record_id: r for r in records.collect()}
    assert len(got) == len(rows)
    for page_id, _, html, _ in rows:
        payload, r = (html or "").encode(), got[f"urn:page:{page_id}"]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        copy = html == long and page_id != 2
        assert (r.record_type, r.refers_to) == (("revisit", "urn:page:2") if copy else ("response", None))
        assert bytes(r.payload) == (b"" if copy else payload)
    heads = spark.read.format("warc").schema("record_id string, target_uri string, record_type string").option(
        "path", uri).load()
    assert {r.record_id for r in heads.where("record_type = 'revisit'").collect()} == {"urn:page:5", "urn:page:9"}
    assert heads.where("record_type in ('response', 'x') and target_uri = 'u'").count() == 4
    assert heads.where("target_uri like 'http://c%'").count() == 2


def test_empty_tables_and_foreign_archives(spark, tmp_path):
    register_warc(spark)
    uri = f"file://{tmp_path}"
    write_pages(spark.createDataFrame([], "page_id long, url string, html string"), uri)
    assert spark.read.format("warc").option("path", uri).load().count() == 0
    records = [warc_record("response", f"r{i}", "u", None, None, b"body %d" % i * 9000, "2020-01-01T00:00:00Z")
               for i in range(5)]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    rows = spark.read.format("warc").option("path", uri).option("splitBytes", 1).load()
    assert sorted((r.record_id, bytes(r.payload)) for r in rows.collect()) == sorted(
        (f"r{i}", b"body %d" % i * 9000) for i in range(5) for _ in range(2))
    assert rows.select("record_id").where("record_id = 'r3'").count() == 2

"""Round trip through the bundles, revisits and the seek table."""

import hashlib

from ledgerlens.llm import warc_bundles as warc

BIG = "<p>ünïcode body</p>" * 100


def test_round_trip(spark, tmp_path):
    pages = [(1, "http://a/?q=ü\r\nx", BIG), (2, None, BIG), (3, "http://c", None), (4, "http://d", ""), (5, "http://e", BIG),
             (6, "http://f", "short"), (7, "http://g", "short"), (7, "http://g", "short"), (8, "h", BIG + "!")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 as refers_to", "2 as digest")
    index = warc.write_bundles(df.repartition(3), folder=f"file://{tmp_path}", frame_bytes=500)
    rows = warc.read_records(index).collect()
    assert sorted(r.page_id for r in rows) == [p[0] for p in pages]
    html = {p[0]: (p[2] or "").encode() for p in pages}
    for r in rows:
        revisit = r.page_id in (1, 2)
        assert (r.record_type, r.refers_to) == (("revisit", 5) if revisit else ("response", None))
        assert r.payload_digest == hashlib.sha1(html[r.page_id]).hexdigest()
        assert r.payload_bytes == len(html[r.page_id])
        assert (r.payload is None) if revisit else bytes(r.payload) == html[r.page_id]
    only = warc.read_records(index.where("page_id = 8")).collect()
    assert bytes(only[0].payload) == html[8]
    for bundle in tmp_path.glob("*.zst"):
        frames = warc.seek_table(bundle.read_bytes())
        known = {(r.frame_start, r.frame_bytes) for r in index.where(f"bundle like '%{bundle.name}'").collect()}
        assert {(a, b) for a, b, _ in frames} == known


def test_addresses_and_mandatory_headers():
    digest = hashlib.sha1(b"x").hexdigest()
    for url, stored in [("http://a/x%20y?q=ü&r=a b", None), ("http://a/\r\nWARC-Type: x", "http://a/%0D%0AWARC-Type: x"), (" a ", "%20a%20"), (None, "")]:
        records = [warc.warc_record(7, url, b"x", digest, "2024-05-06T07:08:09Z", refers_to, url) for refers_to in (None, None, 9)]
        heads = [warc.record_headers(r) for r in records]
        assert len({h["WARC-Record-ID"] for h in heads}) == 3
        assert {h["WARC-Date"] for h in heads} == {"2024-05-06T07:08:09Z"}
        assert [warc.parse_record(r)["url"] for r in records] == [url if stored is None else stored] * 3
        assert [warc.parse_record(r)["refers_to"] for r in records] == [None, None, 9]


def test_empty_table(spark):
    index = warc.write_bundles(spark.createDataFrame([], "page_id long, url string, html string"))
    assert warc.read_records(index).count() == 0

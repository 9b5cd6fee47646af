import base64
import gzip
import hashlib

import pytest

from carelake.llm import queries, warc

SCHEMA = "page_id long, url string, html string, payload string"
PAGES = [
    (2**60 + 3, "https://a.example/1", "<p>same</p>", ""), (2**60 + 1, "https://a.example/2", "<p>same</p>", ""),
    (7, None, None, None), (8, "https://b.example/\r\nWARC-Type: none", "", ""), (None, "https://c.example", "<p>same</p>", ""),
    (9, "https://d.example/ü", "WARC/1.1\r\n\r\nnot a record ü\r\n\r\nWARC/1.1", ""), (10, "x", "y" * 70_000, ""),
]


def records(path, files):
    out = []
    for name in sorted(files):
        data = (path / name).read_bytes()
        out.append(gzip.decompress(data) if name.endswith(".gz") else data)
    return b"".join(out)


@pytest.mark.parametrize("compress", [True, False])
def test_round_trip(spark, tmp_path, compress):
    warc.write_warc(spark.createDataFrame(PAGES, SCHEMA), str(tmp_path / "w"), compress=compress, file_bytes=100)
    rows = {r["id"]: r for r in warc.read_warc(spark, str(tmp_path / "w")).withColumn(
        "id", warc.page_id(warc.col("record_id"))).collect()}
    assert len(rows) == len(PAGES)
    for page, url, html, _ in PAGES:
        body = (html or "").encode()
        r = rows[None if page is None else str(page)]
        assert r["payload_digest"] == "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert r["payload_length"] == len(body)
        if page in (2**60 + 3, 8):
            first = 2**60 + 1 if page > 8 else 7
            assert (r["record_type"], r["refers_to"], r["payload"]) == ("revisit", f"<urn:page:{first}>", None)
        else:
            assert (r["record_type"], r["refers_to"], r["payload"]) == ("response", None, body)
        assert (r["target_uri"] is None) == (url is None)
    names = {p.name for p in (tmp_path / "w").iterdir()}
    assert len(names) > 1 and not any(n.startswith("_") for n in names)
    assert records(tmp_path / "w", names).count(b"WARC-Record-ID: ") == len(PAGES)


def test_conditions_reach_the_reader(spark, tmp_path):
    warc.write_warc(spark.createDataFrame(PAGES, SCHEMA), str(tmp_path / "w"))
    df = warc.read_warc(spark, str(tmp_path / "w"))
    found = df.where("record_type = 'revisit' and target_uri like 'https://a%' and payload_length > 3")
    assert [r["refers_to"] for r in found.collect()] == [f"<urn:page:{2**60 + 1}>"]
    assert df.where("record_type in ('response', 'request') and refers_to is null").count() == 5
    assert df.where("target_uri is null").count() == 1
    reader = warc.WarcReader("", df.schema)
    left = list(reader.pushFilters([warc.ds.EqualTo(("record_type",), "revisit"), warc.ds.EqualTo(("payload_length",), 3)]))
    assert len(left) == 1 and not reader._wanted({"warc-type": "response"}) and reader._wanted({"warc-type": "revisit"})


def test_unwanted_blocks_are_skipped(tmp_path):
    # An archive made up for the test, whose first block is never read.
    record = b"WARC/1.0\r\nwarc-type: %s\r\nX-Long: a\r\n b\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(record % (b"resource", 9, b"WARC/1.0\n") + record % (b"metadata", 2, b"ok"))
    with open(tmp_path / "a.warc", "rb") as f:
        got = [(fields, block.read()) for fields, block in warc.read_records(f, lambda h: h["warc-type"] == "metadata")]
    assert got == [({"warc-type": "metadata", "x-long": "a b", "content-length": "2"}, b"ok")]


def test_small_payloads_empty_tables_and_overwriting(spark, tmp_path):
    df = spark.createDataFrame(PAGES, SCHEMA)
    warc.write_warc(df, str(tmp_path / "a"), min_revisit_bytes=12)
    assert warc.read_warc(spark, str(tmp_path / "a")).where("record_type = 'revisit'").count() == 0
    warc.write_warc(df.where("false"), str(tmp_path / "b"))
    assert warc.read_warc(spark, str(tmp_path / "b")).count() == 0
    with pytest.raises(Exception, match="only added to"):
        df.write.format("warc").mode("overwrite").save(str(tmp_path / "a"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archived_pages(spark, data_dir, folder):
    pages = spark.read.parquet(f"{data_dir}/{folder}/pages.parquet").select("page_id", "html").collect()
    bodies = {p["page_id"]: (p["html"] or "").encode() for p in pages}
    first = {}
    for i in sorted(bodies):
        first.setdefault(bodies[i], i)
    want = {(i, len(b), base64.b32encode(hashlib.sha1(b).digest()).decode(), "response" if first[b] == i else "revisit",
             None if first[b] == i else first[b]) for i, b in bodies.items()}
    got = queries.archived_pages(spark, f"{data_dir}/{folder}").collect()
    assert set(map(tuple, got)) == want and len(got) == len(pages)

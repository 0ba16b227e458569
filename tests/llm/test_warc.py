import gzip
import hashlib

from nestframe.llm.warc import parse_archive, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, kind string"


def _pages():
    long = "<p>é" + "x" * 200
    rows = [(i, f"https://example.org/{i}?q=ü 1\r\nX: y", f"<html>{i}" + "ab " * i, "k") for i in range(120)]
    rows += [(200, None, long, "k"), (201, "u", long, "k"), (150, "u", long, "k"), (202, "u", None, "k"), (203, "u", "", "k"), (204, "u", "short", "k"), (205, "u", "short", "k")]
    return rows + [(206, "u", "WARC/1.1\r\n\r\n\r\n" * 20_000, "k"), (None, "u", long, "k"), (201, "u", long, "k")]


def test_round_trip(spark, tmp_path):
    folder = f"file://{tmp_path}/archives"
    write_archives(spark.createDataFrame(_pages(), SCHEMA).repartition(5), folder, max_bytes=4000)
    got = read_archives(spark, folder, payloads=True).collect()
    key = lambda r: tuple(map(str, r))
    first = {"150": None, "200": "150", "201": "150"}
    want = []
    for page_id, _, html, _ in _pages():
        data = (html or "").encode()
        refers = first.get(str(page_id))
        want.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if refers else "response", refers, None if refers else html or ""))
    assert sorted(key((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.html)) for r in got) == sorted(map(key, want))


def test_archives_roll_and_stay_in_order(spark, tmp_path):
    pages = spark.createDataFrame(_pages()[:120], SCHEMA)
    contents = []
    for name in ("a", "b"):
        write_archives(pages.repartition(3), f"file://{tmp_path}/{name}", max_bytes=4000)
        files = sorted((tmp_path / name).glob("*.warc.gz"))
        assert len(files) > 8 and all(f.stat().st_size < 5000 for f in files)
        assert not [f for f in (tmp_path / name).iterdir() if ".warc.gz." in f.name]
        ids = [int(h["Page-ID"]) for f in files for h, _ in parse_archive(gzip.open(f)) if h["WARC-Type"] != "warcinfo"]
        assert ids == sorted(ids) == list(range(120))
        contents.append([b for f in files for h, b in parse_archive(gzip.open(f)) if h["WARC-Type"] != "warcinfo"])
    assert contents[0] == contents[1]


def test_empty_table(spark, tmp_path):
    write_archives(spark.createDataFrame([], SCHEMA), f"file://{tmp_path}/none")
    assert read_archives(spark, f"file://{tmp_path}/none").count() == 0

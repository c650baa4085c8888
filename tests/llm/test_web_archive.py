"""Web archives: exact round trips, revisits, and one global order of captures."""

import base64
import gzip
import hashlib
import io
import random

import pytest

from branchwise.llm import web_archive
from branchwise.llm.web_archive import (
    LoserTree, capture_histories, capture_runs, members, order_key, parse, record, url_key, write_archives,
)

DATE = "2024-05-06T07:08:09Z"
# Made-up pages with the odd cases: nulls, equal and empty payloads, text that looks like a record, a long page.
PAGES = [
    (5, "http://b.example.org/x", "<p>same</p>"), (2, "https://a.example.org:443/x#part", "<p>same</p>"),
    (9, "http://b.example.org/x", "<p>same</p>"), (1, None, None), (3, "http://a.example.org/ä b\r\nHost: x", ""),
    (4, "not a url", "WARC/1.1\r\nWARC-Type: revisit\r\n\r\n\r\n\r\n"), (7, "http://[broken", "\r\n\r\n ÄÖ€😀 \x00"),
    (8, "http://b.example.org:8080/", "long " * 500_000), (6, "", " "),
]


def archived(spark, pages, folder):
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    files = write_archives(df, folder, DATE)
    return files, capture_histories(capture_runs(files, folder))


def test_round_trip_finds_every_page_and_its_original(spark, scratch):
    _, histories = archived(spark, PAGES, scratch)
    rows = histories.orderBy("part", "place").collect()
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows}
    expected = {}
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        first = min(i for i, _, other in PAGES if (other or "") == (html or ""))
        expected[page_id] = (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                             *(("response", None) if first == page_id else ("revisit", first)))
    assert found == expected and len(rows) == len(PAGES)
    assert [(r.url_key, r.page_id) for r in rows] == sorted((r.url_key, r.page_id) for r in rows)


def test_index_leads_to_the_record(spark, scratch):
    _, histories = archived(spark, PAGES, scratch)
    for r in histories.collect():
        with open(f"{scratch}/{r.file}", "rb") as f:
            f.seek(r.offset)
            content = gzip.decompress(f.read(r.length))
        assert parse(content)["page_id"] == r.page_id


def test_many_runs_and_parts_keep_one_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(web_archive, "FILE_RECORDS", 7)
    monkeypatch.setattr(web_archive, "RANGE_RECORDS", 50)
    # One URL has a third of all captures.
    pages = [(i, "http://hot.example.org/" if i % 3 == 0 else f"http://s{i % 17}.example.org/{i % 5}", f"p{i % 90}")
             for i in range(400)]
    files, histories = archived(spark, pages, scratch)
    rows = histories.orderBy("part", "place").collect()
    assert files.count() > 50 and len({r.part for r in rows}) > 3
    assert [(r.url_key, r.page_id) for r in rows] == sorted((url_key(url), i) for i, url, _ in pages)
    assert all(r.refers_to == r.page_id % 90 for r in rows if r.page_id >= 90)


def test_no_pages(spark, scratch):
    files, histories = archived(spark, [], scratch)
    assert files.count() == 0 and histories.count() == 0


def test_damage_is_an_error():
    content = record(1, "http://a.example.org/", DATE, b"payload", None)
    assert parse(content)["payload_bytes"] == 7
    with pytest.raises(ValueError, match="damaged payload"):
        parse(content.replace(b"payload\r\n", b"paXload\r\n"))
    packed = gzip.compress(content) + gzip.compress(content)
    assert [data for _, _, data in members(io.BytesIO(packed))] == [content, content]
    with pytest.raises(ValueError, match="ends inside"):
        list(members(io.BytesIO(packed[:-9])))


@pytest.mark.parametrize("runs", [0, 1, 2, 3, 7, 16, 33])
def test_loser_tree_merges_like_a_sort(runs):
    rng = random.Random(runs)
    lists = [sorted((rng.randrange(20), i) for _ in range(rng.randrange(9))) for i in range(runs)]
    assert list(LoserTree([iter(run) for run in lists])) == sorted(item for run in lists for item in run)


def test_url_keys():
    assert url_key("https://a.example.org:443/x#part") == url_key("http://A.example.org/x") == "org,example,a)/x"
    assert url_key("http://a.example.org:8080?q=1") == "org,example,a:8080)/?q=1"
    assert url_key(None) == url_key("") == "" and url_key("http://[broken") == "http://[broken"
    assert order_key(("k", DATE, None)) < order_key(("k", DATE, 0))

"""URL rules, packaged web archives and chat repair on small invented rows."""

import hashlib
import io
import itertools
import random
import re
import zipfile

import pytest

from navpulse.llm import archives, chat, url_rules
from navpulse.llm.components import connected_components
from navpulse.llm.storage import Workspace

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "org/a/b"), ("block", "example.com/en/")]


def test_url_verdicts(spark):
    hosts = ["example.com", "www.EXAMPLE.com", "a.www.example.com", "badexample.com", "x.net", "net", "example.org", ""]
    paths = ["", "/", "/en", "/en/", "/en/1?x=/es/", "/es/#/", "/a/bc/d", "/a/", "?/en/", "/EN/"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "no-scheme.com/en/", "://", "http://a://b/en/", "http://x.com/" + "a/" * 2000]
    pages = spark.createDataFrame([(i, url, "h", "p") for i, url in enumerate(urls)], "page_id long, url string, host string, path string")
    got = {r.page_id: r for r in url_rules.url_verdicts(pages, url_rules.rule_table(spark, RULES)).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = host.lower()
        fits = [(len(rule), verdict, rule) for verdict, rule in RULES if f".{host}".endswith("." + rule.partition("/")[0]) and path.startswith("/" + rule.partition("/")[2])]
        _, verdict, rule = max(fits, default=(0, "allow", None))
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, rule, verdict), url
    assert url_rules.url_verdicts(pages.where("false"), url_rules.rule_table(spark, RULES)).count() == 0
    assert {r.verdict for r in url_rules.url_verdicts(pages, url_rules.rule_table(spark, []), "block").collect()} == {"block"}


def test_archives_round_trip(spark, monkeypatch):
    page = "<p>é</p>" * 200
    html = [page, page, None, "", "", "short", page, page + "x", "\r\n\r\nWARC/1.1\r\n" * 90]
    rows = [(i, f"http://x/{i}" if i else None, text, 1) for i, text in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload int")
    got = {r.id: r for r in archives.read_archives(archives.write_archives(pages, Workspace(spark, "test"))).collect()}
    assert len(got) == len(html)
    for i, text in enumerate(html):
        data = (text or "").encode()
        refers = 6 if i in (0, 1) else None
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == ("revisit" if refers else "response", refers)
        assert got[i].payload == (None if refers else data)
    assert archives.read_archives(archives.write_archives(pages.where("false"), Workspace(spark, "test"))).count() == 0


def test_pages_beyond_a_full_archive_go_to_the_next(spark):
    pages = spark.range(0, 50, 1, 2).selectExpr("id AS page_id", "'u' AS url", "repeat(CAST(id AS string), 100) AS html")
    written = archives.write_archives(pages, Workspace(spark, "test"), archive_bytes=2000)
    assert written.count() > 2
    assert sorted(r.id for r in archives.read_archives(written).collect()) == list(range(50))


def test_archives_of_pages_without_an_id(spark):
    page = "<p>same</p>" * 200
    pages = spark.createDataFrame([(None, page), (None, page), (None, None), (4, page), (4, page), (3, page)], "page_id long, html string").selectExpr("*", "'u' AS url")
    got = archives.read_archives(archives.write_archives(pages, Workspace(spark, "test"))).collect()
    found = [(r.id, r.record_type, r.refers_to, r.payload_bytes) for r in got]
    size = len(page)
    assert sorted(found, key=str) == sorted(
        [(None, "response", None, 0), *[(None, "response", None, size)] * 2, *[(4, "response", None, size)] * 2, (3, "revisit", 4, size)], key=str
    )


def test_damaged_payloads_show():
    payload = b"<p>as it was served</p>"
    page = {"id": 1, "url": "u", "payload": payload, "payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest(), "refers_to": None}
    record = archives._record(page, "2020-01-01T00:00:00Z")
    assert archives.parse_record(record)["intact"]
    # Corrupted on purpose, as a fault on the way to the archive would.
    damaged = archives.parse_record(record.replace(b"served", b"sexved"))
    assert not damaged["intact"] and damaged["payload_digest"] == hashlib.sha1(payload.replace(b"served", b"sexved")).hexdigest()


def test_zip64_directories_are_read(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 5)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w", zipfile.ZIP_STORED) as archive:
        for name in ("first", "second"):
            archive.writestr(name, name * 3)
        archive.comment = b"made for a test"
    members = archives.zip_members(file, len(file.getvalue()))
    assert {name: file.getvalue()[at : at + size] for name, (at, size) in members.items()} == {"first": b"first" * 3, "second": b"second" * 3}
    with pytest.raises(ValueError):
        archives.zip_members(io.BytesIO(b"plain"), 5)


def brute_cost(roles):
    """Least total cost over every choice of role for each turn."""
    best = float("inf")
    for choice in itertools.product((1, 2, 3), repeat=len(roles)):
        cost, before = 0, 0
        for role, after in zip(roles, choice, strict=True):
            cost, before = cost + chat._step(role, before, after)[0], after
        best = min(best, cost + chat._END[before])
    return best


def test_repair_is_cheapest():
    for roles in itertools.chain.from_iterable(itertools.product((*chat.ROLES, None), repeat=n) for n in range(1, 5)):
        table = chat.stretch_costs(list(roles))
        stop = chat.best_end(table[0])
        assert table[0][stop] + chat._END[stop] == brute_cost(roles)
        before, cost = 0, 0
        for role, after in zip(roles, chat.cheapest_path(list(roles), 0, stop), strict=True):
            cost, before = cost + chat._step(role, before, after)[0], after
        assert cost == table[0][stop]


def test_chats_are_rendered_in_legal_order(spark):
    """Turns are made up for the test; one conversation spans many partitions."""
    rng = random.Random(1)
    rows = [(c, t, rng.choice(["user", "assistant", "Human", "gpt", "system", "tool", None]), f"c{c}t{t}") for c in range(30) for t in range(rng.randint(1, 7))]
    rows += [(99, t, rng.choice(["user", "assistant"]), f"c99t{t}") for t in range(400)] + [(99, 5, "user", None), (7, None, "user", "first"), (None, 0, "user", "none")]
    turns = spark.createDataFrame([(*row, 0) for row in rows], "conv_id long, turn long, role string, text string, action int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = chat.format_chats(turns).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == len(rows)
    for conversation in {row[0] for row in rows}:
        whole = "".join(r.rendered for r in got if r.conv_id == conversation)
        assert re.fullmatch(r"(<\|system\|>\n[^<]*<\|end\|>\n)?(<\|user\|>\n[^<]*<\|end\|>\n<\|assistant\|>\n[^<]*<\|end\|>\n)+", whole)
        assert [int(t) for t in re.findall(r"c\d+t(\d+)", whole)] == sorted(row[1] for row in rows if row[0] == conversation and row[3] and row[3][0] == "c")
    assert chat.format_chats(turns.where("false")).count() == 0


def test_connected_components(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    links = spark.createDataFrame([*chain, (5, 3), (3, 9), (9, 5), (9, 5), (7, 7), (160, 20)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links, Workspace(spark, "test")).collect()}
    assert got == {**{i: 20 for i in (20, *range(100, 161))}, 3: 3, 5: 3, 9: 3}

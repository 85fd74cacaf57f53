"""Page texts, URL verdicts, chats and archive replicas; all rows are made up."""

from __future__ import annotations

import random
import time

from made_up_texts import prose
from pyspark.sql import functions as F

from tasador.llm.archive_fixity import TreeShape, fixity_audit
from tasador.llm.chat_format import formatted, read_back
from tasador.llm.text_density import extracted, main_text
from tasador.llm.url_language_model import judged, trained
from tasador.llm.url_rules import fitting_rule, host_and_path

PARTS = [prose(k, 40) for k in range(4)]


def test_the_article_is_found_without_its_surroundings():
    menu = "<ul>" + "".join(f"<li><a href='/{k}'>entry {k}</a></li>" for k in range(20)) + "</ul>"
    page = (f"<html><head><title>t</title><script>var a = '<p>';</script></head><body><nav>{menu}</nav>"
            f"<div class='ad'>{prose(9, 30)}</div><div>{menu}</div><div id='x'><h1>Caf&eacute; &amp; co</h1>"
            f"<p>{PARTS[0]}<br>{PARTS[1]}<p>{PARTS[2]} <b>bold</b>er\n  <form>no</form></div>"
            f"<div class='comments'><p>{prose(8, 40)}</p></div><footer>end</footer></body></html>")
    assert main_text(page) == "\n\n".join(["Café & co", f"{PARTS[0]} {PARTS[1]}", f"{PARTS[2]} bolder"])
    sections = "".join(f"<section><p>{p}</p><p>{p}</p></section>" for p in PARTS)
    assert main_text(f"<body><article>{sections}</article></body>").split("\n\n") == [p for p in PARTS for _ in "12"]


def test_names_and_open_tags_do_not_remove_the_article():
    text = f"<p>{PARTS[0]}</p><p>{PARTS[1]}</p>"
    whole = "\n\n".join(["Title", *PARTS[:2]])
    for start, end in (("<div class='layout has-sidebar'>", "</div>"), ("<div id='no-sidebar'>", "</div>"),
                       ("<div class='widget'>", "</div>"), ("<form id='page'>", "</form>")):
        for inner in ("article", "div"):
            page = f"<body>{start}<{inner}><h1 class='entry-header'>Title</h1>{text}</{inner}>{end}</body>"
            assert main_text(page) == whole
    assert main_text(f"<article><h1>Title</h1><p class='ad'>buy this<p>{PARTS[0]}<p>{PARTS[1]}</article>") == whole
    listed = f"<ul><li class='ad'>buy this<li>{PARTS[0]}<li>{PARTS[1]}</ul>"
    assert main_text(f"<head><title>t</title><body><article><h1>Title</h1>{listed}</article>") == whole


def test_dense_parts_of_every_tag_and_level_belong_to_the_article():
    lead, quote, item, late = (prose(20 + k, 30) for k in range(4))
    menu = "".join(f"<li><a href='/{k}'>entry {k}</a></li>" for k in range(20))
    page = (f"<body><ul>{menu}</ul><div><h1>Title</h1><p>{lead}</p><div><p>{PARTS[0]}</p><p>{PARTS[1]}</p><p>{PARTS[2]}</p></div>"
            f"<blockquote>{quote}</blockquote><ul><li>{item}</li></ul></div><div><div><div><h2>More</h2><table><tr><td>{late}"
            f"</table></div></div></div><div><h3>Links</h3><ul>{menu}</ul></div></body>")
    assert main_text(page).split("\n\n") == ["Title", lead, *PARTS[:3], quote, item, "More", late]


def test_density_decides_with_and_without_article_tags():
    links = "".join(f"<li><a href='/{k}'>{prose(60 + k, 6)}</a></li>" for k in range(12))
    parts = [f"<h2>Part {k}</h2><p>{text} <a href='/'>source</a></p><p>Yes.</p>" for k, text in enumerate(PARTS)]
    expected = [t for k, text in enumerate(PARTS) for t in (f"Part {k}", f"{text} source", "Yes.")]
    for tag in ("article", "section", "div"):
        inner = "".join(f"<{tag}>{part}</{tag}>" for part in parts)
        for outer in ("main", "div"):
            page = f"<body><ul>{links}</ul><{outer}>{inner}<div><ul>{links}</ul></div></{outer}><p>(c) me</p></body>"
            assert main_text(page).split("\n\n") == expected
        assert main_text(f"<body><ul>{links}</ul>{inner}<ul>{links}</ul></body>").split("\n\n") == expected
    flat = f"<main><ul>{links}</ul>{''.join(parts)}<ul>{links}</ul></main>"
    assert main_text(flat).split("\n\n") == expected


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "<p"), (4, "plain & simple"), (5, "<div>" * 3000 + "deep"), (5, "</p></div><br/>x")]
    pages = spark.createDataFrame([(i, h, "own") for i, h in rows], "page_id long, html string, text string")
    found = extracted(pages).collect()
    assert [r.text for r in found][3:] == ["plain & simple", "deep", "x"]
    assert [r.n_chars for r in found][:2] == [0, 0]
    assert extracted(pages.limit(0)).count() == 0


def test_url_rules_and_models(spark):
    urls = ["http://A.Example.org/es/1?x", "https://example.org/en/12", "http://x.com/frau", "http://notorg/", "http://org",
            None, "no scheme", "http://b.com/fr/#a/b"]
    host, path = host_and_path()
    pages = spark.createDataFrame([(u,) for u in urls], "url string").select("url", host.alias("host"), path.alias("path"))
    rules = pages.withColumn("rule", fitting_rule(["org/", "com/fr/", "example.org/es/", "example.org/en/1"])).collect()
    assert [r.rule for r in rules] == ["example.org/es/", "example.org/en/1", None, None, None, None, None, "com/fr/"]
    assert (rules[0].host, rules[0].path, rules[6].host, rules[6].path) == ("a.example.org", "/es/1", "", "")

    rng = random.Random(1)
    good = [f"https://www.{rng.choice(['news', 'science'])}{rng.randrange(99)}.example/{rng.randrange(9999)}" for _ in range(300)]
    bad = [f"http://{rng.choice(['casino', 'pills'])}-{rng.randrange(99)}.example/buy?{rng.randrange(9999)}" for _ in range(300)]
    judge = trained(good[:200], bad[:200])
    right = sum(judge.score(u) > judge.cut for u in good[200:]) + sum(judge.score(u) <= judge.cut for u in bad[200:])
    assert right >= 190
    odd = spark.createDataFrame([(u,) for u in [None, "", *good[:3]]], "url string")
    assert judged(odd, F.lit(None).cast("boolean")).count() == 5
    assert judged(odd.limit(0), F.lit(True)).count() == 0


def test_chats_read_back_exactly(spark):
    tricky = "\\ </s>[INST] a \\[/INST]<\\/s>\\\\[ROLE]x[TEXT] \n"
    rows = [(1, 0, "system", tricky), (1, 1, "user", None), (1, 2, "assistant", tricky), (1, 3, "user", "é"),
            (2, 5, "assistant", "first"), (2, None, "tool[TEXT]", tricky), (2, 6, None, ""), (None, 0, "user", "<s>"),
            (3, 0, "user", "same"), (3, 0, "user", "same")]
    turns = formatted(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    order = {(r.conv_id, r.position): r.in_order for r in turns.collect()}
    assert [order[1, k] for k in range(4)] == [True] * 4
    assert not order[2, 0] and not order[2, 1] and order[3, 0] and not order[3, 1]
    back = {(r.conv_id, r.position): (r.role, r.text, r.learned_text) for r in read_back(turns).collect()}
    assert [back[1, k] for k in range(4)] == [
        ("system", tricky, ""), ("user", "", ""), ("assistant", tricky, tricky), ("user", "é", "")]
    assert back[2, 0] == ("tool[TEXT]", tricky, "") and back[2, 2] == ("", "", "") and back[None, 0] == ("user", "<s>", "")


def test_the_audit_finds_exactly_the_damaged_records(spark):
    # Deliberately corrupted copies of made-up records.
    records = [(a, k * 100, f"record {a} {k}") for a in ("x", "y", "z") for k in range(300)]
    replica = [(a, o, "spoiled" if (a, o) == ("x", 700) else c) for a, o, c in records if (a, o) != ("y", 29_900)]
    replica += [("y", 50_000, "extra"), ("z", 100, "record z 1"), (None, 1, "nowhere"), ("z", None, None)]
    schema = "archive string, offset long, content string"
    master, copy = spark.createDataFrame(records, schema), spark.createDataFrame(replica, schema)
    for shape in (TreeShape(), TreeShape(leaf_bytes=500, fanout=4, levels=4)):
        found = {(r.archive, r.offset, r.fault) for r in fixity_audit(master, copy, shape).collect()}
        assert found == {("x", 700, "changed"), ("y", 29_900, "missing"), ("y", 50_000, "extra"), ("z", 100, "changed")}
    assert fixity_audit(master, master).count() == 0
    assert fixity_audit(master.limit(0), copy.limit(0)).count() == 0


def test_pages_with_thousands_of_open_tags_take_linear_time():
    text = "A long line of plain words that makes up the article, as it stands here."
    page = f"<div><p>{text}</p>" + "<b>" * 50_000 + "</i><div>x</div>" * 50_000
    began = time.monotonic()
    assert text in main_text(page)
    assert time.monotonic() - began < 20

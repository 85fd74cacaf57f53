"""Quality rules, leaks, mixing and sharding on small texts and odd rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from made_up_texts import make_docs, prose
from pyspark.sql import functions as F

from tasador.llm.balanced_shards import balanced_shards
from tasador.llm.benchmark_leaks import benchmark_leaks
from tasador.llm.compression_bands import repeated_window_words, with_quality
from tasador.llm.shared_sentences import sentence_links
from tasador.llm.source_mixing import mixed


def test_repeated_windows_equal_a_direct_count():
    rng = random.Random(3)
    for size in (0, 5, 8, 9, 40, 300):
        words = [rng.choice([b"a", b"b"]) for _ in range(size)]
        windows = [tuple(words[k:k + 8]) for k in range(size - 7)]
        seen = Counter(windows)
        inside = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
        assert repeated_window_words(words) == len(inside)


def test_quality_keeps_prose_and_rejects_repetition_and_noise(make_docs):
    noise = "".join(random.Random(4).choices([chr(c) for c in range(0x4E00, 0x9000)], k=3000))
    spaced = " ".join(noise[k:k + 9] for k in range(0, len(noise), 9))
    rows = [(1, prose(1, 400), "a"), (2, "buy now " * 300, "a"), (3, None, "a"), (4, "", "a"), (5, "few # words\n", "a"),
            (6, spaced, "a"), (7, "x y\nx y\n\n\n é", "a"), (None, prose(2, 50_000), "a"), (1, prose(1, 400), "a")]
    judged = with_quality(make_docs(rows)).collect()
    assert [(r.doc_id, r.quality.kept) for r in judged] == [
        (1, True), (2, False), (3, False), (4, False), (5, False), (6, False), (7, False), (None, True), (1, True)]
    assert judged[0].kept == "own"
    assert (judged[4].quality.n_symbols, judged[6].quality.n_dup_lines, judged[6].quality.word_chars) == (1, 1, 5)
    assert with_quality(make_docs([])).collect() == []


def test_leaks_survive_replaced_words_and_leave_clean_texts(spark, make_docs):
    rng = random.Random(5)
    items = [(k, prose(1000 + k, 40)) for k in range(8)]
    rows, guilty = [], set()
    for k, (item, text) in enumerate(items * 3):
        words = text.split()
        for place in range(rng.randrange(6), 40, 9):
            words[place] = "changed"
        inside = " ".join(words).upper().replace(" ", ", ")
        rows.append((k, prose(k, 70) + " " + inside + ". " + prose(k + 50, 70), "a"))
        guilty.add((k, item))
    rows += [(k, prose(k, 300), "a") for k in range(100, 160)] + [(200, None, "a"), (201, "", "a")]
    benchmark = spark.createDataFrame([*items, (90, None), (91, ""), (92, "ba r")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(make_docs(rows), benchmark).collect()} == guilty
    assert benchmark_leaks(make_docs(rows), benchmark.limit(0)).count() == 0
    assert benchmark_leaks(make_docs([]), benchmark).count() == 0


def test_each_source_stays_within_a_block_of_its_weight(spark, make_docs):
    weights = {"=a": 5, "=b": 3, "=c": 1, "": 2}
    sizes = {"a": 500, "b": 300, "c": 100, None: 200}
    docs = make_docs([(k, prose(k, 3), s) for s, n in sizes.items() for k in range(n)])
    recipe = spark.createDataFrame(list(weights.items()), "source_key string, parts int")
    rows = mixed(docs, recipe, block_rows=1).orderBy("mix_position").collect()
    assert len(rows) == 1100 and len({r.mix_position for r in rows}) == 1100
    seen = Counter()
    for place, row in enumerate(rows, 1):
        seen["" if row.source is None else "=" + row.source] += 1
        assert all(abs(seen[key] - place * parts / 11) < 1 for key, parts in weights.items())
    assert mixed(docs).count() == 1100 and mixed(docs.limit(0)).count() == 0
    with pytest.raises(Exception, match="no weight for source"):
        mixed(docs, recipe.where("parts > 1")).collect()


def test_shards_are_even_and_keep_linked_rows_together(spark):
    links = ["hot"] * 400 + [f"pair{k // 2}" for k in range(200)] + [f"one{k}" for k in range(300)] + [None] * 101
    items = spark.createDataFrame([(k, link, "own") for k, link in enumerate(links)], "doc_id long, link string, slot string")
    rows = balanced_shards(items, 4).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert sorted(map(len, slots.values())) == [250, 250, 250, 251]
    assert all(found == list(range(len(found))) for found in slots.values())
    homes = {}
    for r in rows:
        homes.setdefault(r.link, Counter())[r.shard] += 1
    assert all(len(homes[f"pair{k}"]) == 1 for k in range(100))
    # 400 rows do not fit one shard of 250, but most of them share one.
    assert max(homes["hot"].values()) >= 200
    assert balanced_shards(items.limit(0), 4).count() == 0
    nameless = items.limit(3).withColumn("doc_id", F.lit(None).cast("long"))
    assert balanced_shards(nameless, 8).count() == 3


def test_groups_stay_whole_when_every_row_has_a_copy(spark):
    def split(links, shards):
        items = spark.createDataFrame(list(enumerate(links)), "doc_id long, link string")
        homes, sizes = {}, Counter()
        for r in balanced_shards(items, shards).collect():
            homes.setdefault(r.link, set()).add(r.shard)
            sizes[r.shard] += 1
        assert sum(sizes.values()) == len(links) and max(sizes.values()) - min(sizes.values()) <= 1
        return sum(len(found) > 1 for found in homes.values())

    assert split([f"pair{k // 2}" for k in range(1600)], 8) == 0
    assert split([f"three{k // 3}" for k in range(6)] + [f"two{k // 2}" for k in range(6)], 2) == 0
    # Shards of 15 rows cannot be filled with pairs alone.
    assert split([f"pair{k // 2}" for k in range(60)], 4) == 2


def test_damaged_utf8_is_measured(spark):
    """Made up: a text with bytes that no character has."""
    docs = spark.sql("SELECT CAST(unhex('C3A92061FF6220C3') AS STRING) AS text UNION ALL SELECT 'é ñandú'")
    found = sorted((r.quality.n_words, r.quality.word_chars) for r in with_quality(docs).select("quality").collect())
    assert found == [(2, 6), (3, 5)]


def test_short_items_are_found_whole_but_everyday_phrases_are_not(spark, make_docs):
    short, phrase = prose(900, 7), prose(901, 3)
    near = " ".join(["other", *short.split()[1:]])
    docs = make_docs([(1, f"{prose(1, 30)} {short} {prose(2, 30)}", "a"), (2, f"{prose(3, 30)} {near}", "a"),
                      (3, f"{phrase} {prose(4, 30)}", "a"), (4, short, "a"), (5, None, "a")])
    items = spark.createDataFrame([(1, short), (2, phrase), (3, "")], "item_id long, text string")
    found = benchmark_leaks(docs, items).collect()
    assert {(r.doc_id, r.item_id, r.word_at) for r in found} == {(1, 1, 30), (4, 1, 0)}


def test_columns_named_like_those_of_the_search_stay(spark):
    names = "members into near best linked others room part _part _key key doc number parts slots".split()
    rows = spark.range(60).selectExpr("id AS doc_id", "id % 20 AS link", "concat('s', id % 3) AS source",
                                      *[f"concat('{n}', id) AS {n}" for n in names])
    for found in (balanced_shards(rows), mixed(rows)):
        kept = found.collect()
        assert len(kept) == 60 and all(r[n] == f"{n}{r.doc_id}" for r in kept for n in names)
    assert balanced_shards(rows.select("doc_id", "link")).columns == ["doc_id", "link", "shard", "slot"]


def test_documents_are_linked_by_the_sentence_shared_with_most(make_docs):
    a, b, line = (prose(k, 12) for k in (801, 802, 803))
    texts = [f"{a}. {b}! {line}", f"{b}?\n{line}", f"{line}. {a}. {b}", f"{a}. {line}", line, prose(804, 12), "", None]
    docs = make_docs([(k, text, "a") for k, text in enumerate(texts)])
    found = {r.doc_id: r.link for r in sentence_links(docs, "doc_id", 4).collect()}
    # The line stands in five texts, more than may be linked.
    assert set(found) == {0, 1, 2, 3}
    assert found[0] == found[2] and found[0] in (found[1], found[3])
    assert len({r.link for r in sentence_links(docs, "doc_id", 5).collect()}) == 1

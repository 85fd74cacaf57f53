"""The stages one after the other, on odd rows too."""

from __future__ import annotations

import tempfile

from made_up_texts import make_docs, prose

import corpus_pipeline


def test_stages_keep_clean_documents_and_their_columns(spark):
    leak = prose(500, 40)
    rows = [(k, prose(k, 200), f"s{k % 3}") for k in range(60)]
    rows += [(100 + k, prose(k, 200), None) for k in range(10)]  # copies
    rows += [(200, prose(200, 90) + " " + leak, "s1"), (201, "again " * 200, "s1"), (202, None, None), (203, "", "s1"),
             (None, prose(1, 200), "s1"), (None, prose(301, 200), "s1"), (59, prose(59, 200), "s2")]
    folder = tempfile.mkdtemp(prefix="run-")
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, source string, slot string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id for r in found if r.doc_id is not None) == list(range(60))
    assert [r.text for r in found if r.doc_id is None] == [prose(301, 200)]
    sizes = [sum(r.shard == s for r in found) for s in range(8)]
    assert max(sizes) - min(sizes) <= 1
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_each_shard_read_by_slot_keeps_to_the_source_weights(spark, make_docs):
    docs = make_docs([(k, f"text {k}", "rare" if k % 10 == 0 else "common") for k in range(4000)])
    stored = corpus_pipeline.in_mixed_order(spark, docs, "").checkpoint()
    place = {r.doc_id: r.mix_position for r in stored.collect()}
    rows = corpus_pipeline.in_shards(spark, stored, "").orderBy("shard", "slot").collect()
    for shard in range(8):
        found = [r for r in rows if r.shard == shard]
        assert [r.slot for r in found] == list(range(500))
        assert [r.doc_id for r in found] == sorted((r.doc_id for r in found), key=place.get)
        # One document in ten is rare, but its weight is a quarter for as long as the source lasts.
        assert 0.15 < sum(r.source == "rare" for r in found[:160]) / 160 < 0.35


def test_different_texts_with_one_id_all_stay(spark, make_docs):
    docs = make_docs([(1, prose(1, 80), "a"), (1, prose(2, 80), "b"), (1, prose(3, 80), "c"), (2, prose(3, 80), "c")])
    found = corpus_pipeline.one_of_each(spark, docs, "").collect()
    assert {(r.doc_id, r.text) for r in found} == {(1, prose(k, 80)) for k in (1, 2, 3)} and len(found) == 3

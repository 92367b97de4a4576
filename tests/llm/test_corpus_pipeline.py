"""Stages of the corpus pipeline where there is nothing to learn from, on rows made up for the tests."""

import corpus_pipeline


def _docs(spark):
    rows = [(1, "some plain words", None, "a"), (2, "слова", None, "b"), (3, "12 !", None, "a"), (4, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def test_without_declared_languages_all_documents_with_letters_stay(spark, tmp_path):
    kept = corpus_pipeline.keep_identified_languages(spark, _docs(spark), str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_without_toxic_and_other_labels_all_documents_stay(spark, tmp_path):
    for place, labels in enumerate(([], [(77, 0), (78, 1)], [(i, 1) for i in range(1, 5)], [(i, None) for i in range(1, 5)])):
        folder = f"{tmp_path}/{place}"
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
        kept = corpus_pipeline.drop_toxic(spark, _docs(spark), folder)
        assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4]


def _prose(start, length=40):
    """Invented words, none of which another start uses."""
    return [f"w{start}x{i}" for i in range(length)]


def _changed(words, place):
    return [*words[:place], "other", *words[place + 1:]]


def test_one_document_of_each_group_of_copies_stays(spark, tmp_path):
    texts = {5: _prose(1, 90), 3: _changed(_prose(1, 90), 0), 9: _prose(1, 90), 4: _prose(2), 8: _prose(3), 2: [], 7: []}
    rows = [(i, " ".join(words), "en", "a") for i, words in texts.items()] + [(8, " ".join(_prose(3)), "en", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 7, 8]


def test_documents_that_hold_a_benchmark_item_go(spark, tmp_path):
    items = [(1, " ".join(_prose(1))), (2, None), (3, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = {1: _prose(7, 300) + _prose(1) + _prose(8, 300), 2: _prose(7, 300), 3: _prose(1), 4: _prose(1)[:12] + _prose(9), 5: []}
    rows = [(i, " ".join(words), "en", "a") for i, words in texts.items()] + [(6, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5, 6]


def test_the_mix_repeats_documents_of_heavy_sources_only(spark, tmp_path):
    rows = [(i, " ".join(_prose(i, 10)), "en", "abc"[i % 3], i) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, copies int")
    mixed = corpus_pipeline.mix_to_targets(spark, docs, str(tmp_path)).collect()
    words, copies = dict.fromkeys("abc", 0), {}
    for r in mixed:
        words[r.source] += len(r.text.split())
        copies.setdefault(r.doc_id, []).append(r.copy)
    # Each source has 1,000 words; 4,500 are wanted by 5 : 2 : 1, at most 2,000 of a source, the excess shared by 2 : 1.
    assert all(abs(words[s] - target) <= 10 for s, target in {"a": 2000, "b": 5000 / 3, "c": 2500 / 3}.items())
    assert all(sorted(c) == list(range(1, len(c) + 1)) and len(c) <= 2 for c in copies.values())

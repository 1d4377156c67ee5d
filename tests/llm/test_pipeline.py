import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_handle_odd_rows(spark, tmp_path):
    english = "the water of this town was cold and the people there were waiting for a warm day {} again"
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, _found string"
    leak = "seven brown birds sat on that old wall near the long river today"
    clean = [(i, english.format(word), "en", "a", 1, "x") for i, word in enumerate(["in spring", "by noon or night"])]
    odd = [(10, clean[0][1], None, None, None, None), clean[0], (11, None, "en", "a", 1, "x"), (12, "", "en", "a", 1, "x"),
           (13, "123 --", "en", "a", 1, "x"), (14, f"we saw that {leak} and left", "en", "a", 1, "x"),
           # A password made up for this test.
           (15, "my password: hunter2hunter2 is what they told me at the door of the house", "en", "a", 1, "x")]
    spark.createDataFrame(clean + odd, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak), (None, None)], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, step in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stage(step(spark, docs, str(tmp_path)), name)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "_found"]
    assert {r._found for r in docs.collect()} <= {"x", None}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert docs.count() == len(texts)
    assert set(texts) == {0, 1, 15}
    assert texts[15] == "my [secret] is what they told me at the door of the house"
    last = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert all(r.n_tokens == len(r.ids) > 0 for r in last)


def test_different_texts_stay_whatever_their_ids(spark):
    def text(seed):
        return " ".join(random.Random(seed).choices(["ba", "ke", "lo", "mi", "nu", "ra", "so", "ti"], k=80))

    rows = [(None, text(1)), (None, text(2)), (None, text(2)), (None, text(3)), (7, text(3)), (7, text(4)), (7, text(5)),
            (5, text(5)), (8, text(4))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id) for r in kept if r.doc_id) == sorted([(text(3), 7), (text(4), 7), (text(5), 5)])
    assert sorted(r.text for r in kept if r.doc_id is None) == sorted([text(1), text(2)])

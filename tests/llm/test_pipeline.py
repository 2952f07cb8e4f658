"""The corpus pipeline on made-up documents: each stage's decisions take effect, clean ones stay."""

import corpus_pipeline
from tessera.llm.piece_sampling import decode, default_model, load_vocabulary

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_drop_what_they_should(spark, words, scratch):
    clean = {i: " ".join(words(80)) for i in range(40)}
    passage = " ".join(words(30))
    # The address is made up for the test.
    texts = clean | {50: clean[3], 51: clean[4] + " more", 52: "123 456", 53: passage + " " + " ".join(words(9)), 54: " ".join(words(30)) + " me@mail.example.org", 55: None}
    rows = [(i, t, "xx" if i % 2 else None, None, 1) for i, t in texts.items()]
    spark.createDataFrame([*rows, (None, clean[5] + " x y z", "xx", "s", None)], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r.doc_id: r.samples for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(found) == {*clean, 54, None}
    text = decode(found[54][0].ids, load_vocabulary(default_model()))
    assert text.endswith("[email]") and len(found[0]) == 2


def test_empty_tables_pass_through(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_personal_data_goes_from_rows_without_an_id_of_their_own(spark):
    # The addresses are made up for the test.
    rows = [(None, "write to a@mail.example.com", 27), (None, None, None), (1, "b@mail.example.com is mine", 26), (1, "so mine is b@mail.example.com", 29), (2, "none", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    found = corpus_pipeline.without_personal_data(spark, docs, "")
    assert sorted(map(str, found.collect())) == sorted(map(str, spark.createDataFrame([
        (None, "write to [email]", 16), (None, None, None), (1, "[email] is mine", 15), (1, "so mine is [email]", 18), (2, "none", 4)], docs.schema).collect()))

"""The corpus pipeline on odd rows. The credential is made up for the test."""

import corpus_pipeline as p


def test_stages_keep_clean_documents_and_act(spark):
    clean = [" ".join(f"{w}{chr(97 + i)}{w}" for w in "the of and some other text that is quite long".split()) for i in range(20)]
    texts = [*clean, clean[3], "  ".join(clean[4].split(" ")), None, "", "123", "some clean words with password=hunter2hunter inside"]
    docs = spark.createDataFrame(
        [(i, t, None if i == 1 else "en", "s", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars int"
    )
    columns, sizes = docs.schema, []
    for _, stage in p.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        assert [(f.name, f.dataType) for f in docs.schema] == [(f.name, f.dataType) for f in columns]
        sizes.append(docs.count())
    assert sizes == [23, 21, 21, 21]
    rows = {r.doc_id: r for r in docs.collect()}
    assert sorted(rows) == [*range(20), 25] and all(rows[i].text == texts[i] for i in range(20))
    assert rows[25].text == "some clean words with [assign] inside" and rows[25].n_chars == len(rows[25].text)
    assert {r.doc_id for r in p.pack(spark, docs, "").collect()} == set(rows)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int")
    for _, stage in p.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0

"""The corpus pipeline over odd documents."""

import corpus_pipeline
from lakerefine.llm.queries import tokenizer_path
from lakerefine.llm.tokens import tokenizer


def test_documents_without_language_labels_stay(spark):
    docs = spark.createDataFrame([(1, "hello", None), (2, "été 漢字", None), (3, "12 !", None), (4, None, None)],
                                 "doc_id long, text string, lang string")
    for table in (docs, docs.drop("lang")):
        kept = corpus_pipeline.keep_known_languages(spark, table, "")
        assert kept.columns == table.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_documents_without_a_main_language_go(spark):
    parts = {"en": "the house and the garden with that thing ", "de": "das haus und der garten mit dem ding ", "ru": "дом и сад с этой вещью "}
    # Made-up texts: one language each, then all three in equal shares, then mostly one.
    texts = [*(p * 9 for p in parts.values()), "".join(p * 9 for p in parts.values()), parts["en"] * 20 + parts["ru"] * 9]
    docs = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate(zip(texts, [*parts, None, None], strict=True))],
                                 "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [0, 1, 2, 4]


def test_each_decision_takes_effect(spark):
    long = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300))
    # Made-up documents: letters missing, copies, a near copy, an invented address, repeated rows and ids.
    rows = [(1, "hello there world", "en"), (2, "hello  there world", "en"), (3, None, "en"), (4, "123", None), (5, long, "en"),
            (6, long + " end", "en"), (7, "write to me@mail.example now", "en"), (7, "write to me@mail.example now", "en"),
            (None, "no id at all", None), (1, "another text under the same id", "en")]
    docs = spark.createDataFrame([(*r, 0, "clash") for r in rows], "doc_id long, text string, lang string, n_chars long, pii string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, "")
        assert docs.columns == before.columns
        docs = spark.createDataFrame(docs.collect(), docs.schema)
    kept = sorted((r.doc_id or 0, r.text) for r in docs.collect())
    assert kept == [(0, "no id at all"), (1, "another text under the same id"), (2, "hello  there world"), (5, long),
                    (7, "write to [email] now")]
    pieces = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert sum(len(r.ids) // 4 for r in pieces) == sum(
        len(ids) + 1 for ids in tokenizer(tokenizer_path()).encode_all([t for _, t in kept]))

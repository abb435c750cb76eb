"""The whole corpus pipeline on a small folder. All texts are made up for the tests."""

import corpus_pipeline
from clickpulse.llm.storage import stored

NAMES = ["weight", "identity", "tokens", "quota", "whole", "key", "node", "score", "predicted", "lang_pred", "leads", "repeated", "doc", "position", "parts"]


def sentence(seed, n):
    return " ".join(f"word{(seed * 7919 + i * i * 31) % 9973}" for i in range(n))


def test_pipeline_keeps_what_it_should(spark, scratch):
    texts = [
        (1, sentence(1, 200)), (2, sentence(1, 200)), (3, sentence(1, 199) + " changed"),
        (4, sentence(2, 120)), (4, sentence(3, 120)), (4, sentence(3, 120)),
        (5, sentence(5, 60_000)), (6, "12 34 ..."), (7, None), (8, ""), (None, sentence(6, 80)),
    ]
    kept = [(1, texts[0][1]), (4, texts[3][1]), (4, texts[4][1]), (5, texts[6][1]), (None, texts[10][1])]
    rows = [(i, t, None, "web", len(t or ""), *range(len(NAMES))) for i, t in texts]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} int" for n in NAMES)
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, scratch)
        assert found.columns == docs.columns
        docs = stored(found, name)
    assert sorted((str(r.doc_id), r.text) for r in docs.collect()) == sorted((str(i), t) for i, t in kept)
    result = corpus_pipeline.run(spark, scratch).collect()
    assert sorted(str(r.doc_id) for r in result) == sorted(str(i) for i, _ in kept)

import corpus_pipeline
from tests.llm.made_up import documents, words


def test_stages_work_on_what_their_predecessor_kept(spark, tmp_path):
    good = [" ".join(words(i, 90)) for i in range(40)]
    junk = [" ".join(w + "%%%" for w in words(i, 90)) for i in range(100, 140)]
    near = " ".join(["other", *words(0, 90)[1:]])
    texts = [t for pair in zip(good, junk) for t in pair] + [good[0], near, None]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(80)], "doc_id long, quality int, toxic int") \
        .write.parquet(str(tmp_path / "labels.parquet"))
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {i for i in packed if i < 80} == set(range(0, 80, 2)) and not packed & {80, 81}

"""Stages of the corpus pipeline, on small rows made up for these tests."""

import corpus_pipeline


def test_documents_stay_when_files_are_split_anew(spark, tmp_path, monkeypatch):
    setting = "spark.sql.leafNodeDefaultParallelism"
    path = str(tmp_path / "documents")
    texts = [" ".join(f"w{i}x{k}" for k in range(20)) for i in range(40)]
    rows = [(i, text) for i, text in enumerate(texts)] + [(100, texts[0])]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(8, "doc_id").write.parquet(path)
    search = corpus_pipeline.near_duplicates

    def search_then_lose_cores(*args, **options):
        found = search(*args, **options)
        spark.conf.set(setting, "1")
        return found

    monkeypatch.setattr(corpus_pipeline, "near_duplicates", search_then_lose_cores)
    spark.conf.set(setting, "8")
    try:
        kept = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(path), "").collect()
    finally:
        spark.conf.unset(setting)
    assert sorted(r["doc_id"] for r in kept) == list(range(40))

"""The corpus pipeline from documents to tokens."""

import corpus_pipeline as pipeline


def test_every_stage_works_on_what_the_one_before_kept(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, kept = docs.columns, {r["doc_id"] for r in docs.select("doc_id").collect()}
    for i, (name, stage) in enumerate(pipeline.STAGES):
        stage(spark, docs, sf001).write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        ids = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert ids and ids <= kept, name
        assert name == "token output" or docs.columns == columns, name
        assert len(ids) < len(kept) or name in ("benchmark decontamination", "source mix", "token output"), name
        kept = ids
    rows = docs.orderBy("start").collect()
    assert all(a["start"] + a["n_tokens"] == b["start"] for a, b in zip(rows, rows[1:]))

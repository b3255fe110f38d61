"""The corpus pipeline: every stage's decisions take effect on the next one's input."""

from __future__ import annotations

import corpus_pipeline
from harmonia.llm.shared import stored, table


def test_stages_shrink_the_corpus_and_keep_its_columns(spark, small):
    docs = raw = table(spark, small, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stored(stage(spark, docs, small), name)
        assert after.columns == raw.columns
        assert after.join(docs, "doc_id", "left_anti").count() == 0
        docs = after
    assert 0 < docs.count() < raw.count()
    assert docs.where(r"text rlike 'AKIA[A-Z0-9]{16}'").count() == 0
    final = corpus_pipeline.run(spark, small)
    assert final.join(docs, "doc_id", "left_anti").count() == 0
    assert final.select("doc_id", "copy").distinct().count() == final.count()


def test_short_benchmark_items_drop_no_documents(spark, scratch_dir):
    passage = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, "Yes"), (2, passage)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "yes it is"), (2, f"yes {passage} eleven"), (3, "one two three")], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_benchmark_passages(spark, docs, scratch_dir).collect()} == {1, 3}

"""The stages one after the other, and each on odd rows."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from regimeflow.llm.common import over_texts


def test_run(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, data_dir)
    assert 0.5 * docs.count() < out.count() <= docs.count()
    assert out.where(F.size("ids") < 3).count() == 0
    assert out.select("doc_id").distinct().count() == out.count()


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_odd_rows(spark, data_root, make_docs, stage):
    run = dict(corpus_pipeline.STAGES)[stage]
    data_dir = f"{data_root}/sf0.001"
    text = "the of and to in that is with for the words of a plain text"
    docs = make_docs([(1, text, "en"), (1, text, "en"), (None, text, None), (2, None), (3, ""), (4, "¿ 1 ?"), (5, text * 9000)])
    # Columns with the names of those that stages add.
    extra = ["row", "_row", "n_hit", "score", "languages", "lang_pred", "background", "ids", "decoded", "key", "line", "own_1"]
    docs = docs.withColumns({name: F.lit(f"own {name}") for name in extra})
    out = run(spark, docs, data_dir)
    if stage != "tokens":
        assert out.columns == docs.columns
    else:
        assert out.columns == [*[c for c in docs.columns if c != "text"], "ids_", "decoded_"]
    assert out.select(extra).distinct().collect() == [tuple(f"own {name}" for name in extra)]
    expected = {"language": 4, "lines": 5, "near_duplicates": 5, "benchmark": 7, "tokens": 7}
    assert out.count() == expected[stage]
    assert run(spark, docs.limit(0), data_dir).count() == 0


def test_long_texts_pass_to_python_in_small_batches(spark):
    texts = spark.range(0, 32, 1, 1).select("id", F.expr("repeat('ab', 500000)").alias("text"))
    assert over_texts(texts, ["id"], "size long", lambda: lambda text: (len(text),)).agg(F.sum("size")).first()[0] == 32_000_000

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    assert texts.mapInArrow(sizes, "size long").agg(F.max("size")).first()[0] < 8_000_000


def test_contaminated_are_dropped_without_a_copy_of_the_documents(spark, small_dir, small_docs, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "staged", None)
    docs = small_docs.union(small_docs)
    assert 0 < corpus_pipeline.drop_contaminated(spark, docs, small_dir).count() <= docs.count()

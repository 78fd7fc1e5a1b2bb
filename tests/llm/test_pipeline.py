"""The whole pipeline over a small corpus."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from forgepulse.llm.toxicity import TOXIC, fit_on_labels, toxicity
from forgepulse.sources.tables import read_table


def test_stages_keep_columns_and_drop_copies(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").cache()
    exact = corpus_pipeline.drop_exact_copies(spark, docs.union(docs.limit(20)), sf0001)
    near = corpus_pipeline.drop_near_copies(spark, docs, sf0001)
    mixed = corpus_pipeline.mix(spark, docs, sf0001)
    assert docs.dtypes == exact.dtypes == near.dtypes == mixed.dtypes
    texts = Counter(r.text for r in exact.collect())
    assert set(texts.values()) == {1} and len(texts) == docs.select("text").distinct().count()
    assert 0 < near.count() <= docs.count()
    words = [len(r.text.split()) for r in docs.collect()]
    assert abs(sum(len(r.text.split()) for r in mixed.collect()) - 1.5 * sum(words)) <= 20
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.count() > 0 and {r.doc_id for r in packed.collect()} <= {r.doc_id for r in docs.collect()}


def test_stages_on_odd_rows_and_clashing_columns(spark, sf0001):
    schema = "doc_id long, text string, source string, n_chars long, toxic_score string, kept_id long, component_id long, kept boolean"
    plain = "a quiet walk along the river before the rain came down"
    rows = [(1, plain, "a", 54, "x", 7, 8, True), (2, plain, "a", 54, "y", 7, 8, False), (3, None, None, None, None, None, None, None),
            (4, "", "b", 0, "x", 1, 1, True), (None, "another text about trains and the towns they pass", "b", 49, "x", 1, 1, True)]
    docs = spark.createDataFrame(rows, schema)
    score = toxicity(F.col("text"), fit_on_labels(spark, sf0001)).alias("score")
    mild = [r.doc_id for r in docs.select("doc_id", score).collect() if r.score < TOXIC]
    assert Counter(r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, sf0001).collect()) == Counter(mild)
    for name, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs, sf0001).columns == docs.columns, name
        assert stage(spark, docs.limit(0), sf0001).collect() == [], name
    assert {r.doc_id for r in corpus_pipeline.drop_exact_copies(spark, docs, sf0001).collect()} == {2, 4, None}
    assert {r.doc_id for r in corpus_pipeline.pack(spark, docs, sf0001).collect()} == {1, 2, 3, 4, None}
    assert corpus_pipeline.pack(spark, docs.limit(0), sf0001).collect() == []

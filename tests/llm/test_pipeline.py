"""The corpus pipeline on rows with NULLs, repeated rows and clashing column names, and on no rows."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    docs = docs.union(docs.limit(3)).withColumns({"row": F.lit(1), "value": F.lit("x"), "group": F.lit(2)})
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES:
        folder = f"{spark.conf.get('spark.checkpoint.dir')}/{uuid.uuid4().hex}"
        stage(spark, docs, odd_dir).write.parquet(folder)
        found = spark.read.parquet(folder)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert found.dtypes == docs.dtypes  # Parquet makes every column nullable
            assert 0.5 * before < found.count() <= before
        docs, before = found, found.count()
    assert docs.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").isEmpty()

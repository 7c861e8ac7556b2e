import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from curbcast.llm.datasets import read_corpus
from curbcast.sources.scratch import materialize
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents


def test_each_stage_removes_its_injected_bad_data(spark, folders, tmp_path):
    inputs = {
        name: read_corpus(spark, folders["small"], name)
        for name in ("documents", "labels", "benchmark")
    }
    quality_docs = (
        inputs["documents"]
        .join(inputs["labels"].filter("quality = 1"), "doc_id")
        .orderBy(F.desc("n_chars"))
        .take(6)
    )
    # Reverse the words of high-quality documents to get synthetic texts with no near-duplicates in the corpus.
    unique_texts = [" ".join(reversed(row.text.split())) for row in quality_docs]
    boilerplate = unique_texts[0][:200]
    injected = {
        10_001: " ".join(f"{word.upper()}!!" for word in unique_texts[0].split()),
        **{10_002 + i: f"{unique_texts[1 + i]}\n{boilerplate}" for i in range(2)},
        10_004: boilerplate,
        10_005: unique_texts[3],
        10_006: f"{unique_texts[3]} too",
        10_007: f"{unique_texts[4]} {inputs['benchmark'].first().text}",
        10_008: unique_texts[5],
    }
    injected_df = documents(spark, injected.items()).select("doc_id", "text")
    inputs["documents"] = inputs["documents"].unionByName(
        injected_df, allowMissingColumns=True
    )
    for name, df in inputs.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    token_counts = dict(
        corpus_pipeline.run(spark, str(tmp_path))
        .select("doc_id", "doc_tokens")
        .collect()
    )
    assert token_counts.keys() & injected.keys() == {
        10_002,
        10_003,
        10_004,
        10_005,
        10_008,
    }
    count_without_boilerplate = (
        corpus_pipeline.pack(
            spark, documents(spark, [(1, unique_texts[1])]), str(tmp_path)
        )
        .first()
        .doc_tokens
    )
    assert token_counts[10_002] == count_without_boilerplate


@pytest.mark.parametrize("rows", [[], EDGE_CASE_DOCUMENTS], ids=["empty", "odd"])
@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_preserve_schema_on_edge_case_input(spark, folders, stage, rows):
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("bigint"))
    result = materialize(stage(spark, docs, folders["small"]))
    assert result.dtypes == docs.dtypes and result.count() <= len(rows)
    assert result.filter(~F.col("n_chars").eqNullSafe(F.length("text"))).isEmpty()


def test_malformed_text_passes_through_all_stages(spark, folders):
    # Append a synthetic invalid UTF-8 byte to each document.
    docs = read_corpus(spark, folders["small"], "documents").withColumn(
        "text", F.expr("text || string(x'FF')")
    )
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folders["small"]))
    assert (
        docs.select("doc_id").distinct().count() > 100
        and docs.filter("length(ids) != 4 * length").isEmpty()
    )

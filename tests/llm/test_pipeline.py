import pytest
from pyspark.sql.functions import col, concat, lit, raise_error, when

import corpus_pipeline
from porchlight.llm.documents import settle
from porchlight.llm.piece_lattice import PieceVocabulary
from porchlight.llm.pieces import decode_pieces
from porchlight.llm.tables import SCHEMAS, read_table
from tests.llm.made_up import make_edge_case_texts, add_conflicting_columns


def test_each_stage_transforms_previous_stage_output(spark, corpus_dir, corpus):
    docs = read_table(spark, corpus_dir, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs = docs
        docs = settle(
            stage(spark, add_conflicting_columns(docs, "quality"), corpus_dir)
        )
        assert docs.dtypes == input_docs.dtypes
        assert docs.filter("n_chars != length(text)").isEmpty()
        stage_outputs.append(dict(docs.select("doc_id", "text").collect()))
    quality_filtered, line_deduped, near_deduped, decontaminated = stage_outputs
    assert (
        set(corpus)
        > set(quality_filtered)
        > set(line_deduped)
        >= set(near_deduped)
        > set(decontaminated)
    )
    assert len(decontaminated) > 0.7 * len(corpus)

    labelled = [row for row in corpus.values() if row.quality is not None]
    assert sum(
        (row.doc_id in quality_filtered) == row.quality for row in labelled
    ) > 0.98 * len(labelled)
    lines = [
        line
        for text in line_deduped.values()
        for line in text.split("\n")
        if line.strip()
    ]
    assert len(lines) == len(set(lines))
    items = [row.text for row in read_table(spark, corpus_dir, "benchmark").collect()]
    assert any(item in text for item in items for text in near_deduped.values())
    assert not any(item in text for item in items for text in decontaminated.values())

    decoded_col = decode_pieces("piece_ids", PieceVocabulary.load())
    result_df = corpus_pipeline.run(spark, corpus_dir).select("doc_id", decoded_col)
    assert set(result_df.collect()) == set(decontaminated.items())


def test_every_stage_handles_edge_case_rows_and_empty_input(spark, corpus_dir):
    rows = [
        (n or None, text, None, None, None)
        for n, text in enumerate(make_edge_case_texts()[::-1])
    ] * 2
    edge_case_df = settle(spark.createDataFrame(rows, SCHEMAS["documents"]))
    counts = {}
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, edge_case_df.limit(0), corpus_dir).collect() == []
        counts[name] = len(stage(spark, edge_case_df, corpus_dir).collect())
    assert counts["line_dedup"] == counts["benchmark_decontamination"] == len(rows)
    # Null, empty and whitespace-only texts all have fingerprint 0.
    assert counts["simhash_near_dedup"] == len(rows) - 4


def test_failed_run_resumes_after_last_completed_stage(
    spark, corpus_dir, corpus, tmp_path, monkeypatch
):
    started_stages = []

    def make_stage(name, text_expr):
        def apply(spark, docs, sf_dir):
            started_stages.append(name)
            return docs.withColumn("text", text_expr)

        return name, apply

    def run_pipeline(second_text_expr):
        stages = [make_stage("first", lit("a")), make_stage("second", second_text_expr)]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, corpus_dir, out_dir=str(tmp_path))

    with pytest.raises(Exception, match="broke off"):
        run_pipeline(
            when(col("doc_id") == max(corpus), raise_error("broke off")).otherwise(
                "half"
            )
        )
    result_df = run_pipeline(concat("text", lit("b")))
    assert started_stages == ["first", "second", "second"]
    assert sorted(result_df.select("doc_id", "text").collect()) == [
        (n, "ab") for n in sorted(corpus)
    ]

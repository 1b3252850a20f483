"""Test end to end that each pipeline stage applies its filter and leaves other data unchanged."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    perturb_words,
    add_edge_case_rows,
)
from tests.support import frame, collect_sorted_rows
from tillhouse.llm.queries import read_table


def write_data_folder(data_dir, docs, items):
    docs.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        str(data_dir / "documents.parquet")
    )
    benchmark = frame(docs.sparkSession, enumerate(items), "item_id long, text string")
    benchmark.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    clean = [generate_text(rng, size) for size in (*range(100, 160), 30_000)]
    item = generate_text(rng, 30)
    unique_line = generate_text(rng, 50)
    rejects_by_stage = {
        # Synthetic, deliberately corrupted texts.
        "quality": [text.replace(" ", "$$$ ") for text in clean[:15]]
        + EDGE_CASE_TEXTS[:5],
        "line_dedup": [clean[0], perturb_words(rng, clean[1], 1)],
        "near_dedup": [clean[2].replace(". ", ".\n")],
        "decontamination": [f"{generate_text(rng, 80)} {item}"],
    }
    texts = [
        *clean,
        f"{unique_line}\n{clean[3]}",
        *(text for rejects in rejects_by_stage.values() for text in rejects),
    ]
    data_dir = write_data_folder(
        tmp_path, add_edge_case_rows(documents(spark, texts)), [item]
    )

    pieces = corpus_pipeline.run(
        spark, data_dir, output_dir := str(tmp_path / "stages")
    )

    num_retained = next_reject_id = len(clean) + 1
    for name, rejects in rejects_by_stage.items():
        stage_df = read_table(spark, output_dir, name)
        next_reject_id += len(rejects)
        assert stage_df.dtypes == read_table(spark, data_dir, "documents").dtypes
        expected = [*range(num_retained), *range(next_reject_id, len(texts))]
        assert [
            doc_id for (doc_id,) in collect_sorted_rows(stage_df, "doc_id")
        ] == expected
    expected = [
        (n, text, len(text), "extra") for n, text in enumerate([*clean, unique_line])
    ]
    assert (
        collect_sorted_rows(stage_df, "doc_id", "text", "n_chars", "lines") == expected
    )
    assert {piece.doc_id for piece in pieces.collect()} == set(range(num_retained))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:-1])
def test_intermediate_stages_handle_edge_case_rows(spark, tmp_path, name, stage):
    docs = add_edge_case_rows(documents(spark, ["Some first words.", *EDGE_CASE_TEXTS]))
    data_dir = write_data_folder(tmp_path, docs, ["one two"])
    result = stage(spark, docs, data_dir)
    dropped_ids = {
        "line_dedup": {10},
        "near_dedup": {2, 9, 10},
        "decontamination": {8},
    }[name]
    assert result.dtypes == docs.dtypes
    assert [doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id")] == sorted(
        set(range(11)) - dropped_ids
    )


def test_handles_empty_corpus(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, documents(spark, []), [])
    assert corpus_pipeline.run(spark, data_dir).collect() == []

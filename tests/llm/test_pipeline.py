from __future__ import annotations

from collections import Counter
from random import Random

import corpus_pipeline
from letwatch.session import materialize, summary_frame
from tests.llm.made_up import make_documents_df, make_edge_case_rows, generate_text

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
LABEL_SCHEMA = "doc_id bigint, quality int"


def test_each_stage_processes_previous_stage_output(spark, tmp_path, ids_of):
    rng = Random(1)
    clean = {n: generate_text(rng, rng.randint(20, 200)) for n in range(120)} | {
        120: generate_text(rng, 6_000)
    }
    # Synthetic data: spam, two exact duplicates and one near-duplicate.
    spam = {
        n: generate_text(rng, 80).upper().replace(" ", "$$$ ") for n in range(200, 240)
    }
    duplicates = {300: clean[0], 301: clean[0], 302: clean[120] + " tail"}
    rows = [
        (n, text, ["a", "b", None][n % 3])
        for n, text in (clean | spam | duplicates).items()
    ]
    rows += [rows[1], *((*row, "a") for row in make_edge_case_rows())]
    labels = [(n, int(n in clean)) for n in clean | spam if n % 2]
    summary_frame(spark, labels, LABEL_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    docs = make_documents_df(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        outputs[name] = docs.collect()

    def count_ids(stage: str) -> Counter:
        return Counter(row.doc_id for row in outputs[stage] if 0 <= row.doc_id < 1_000)

    assert count_ids("quality_classifier") == Counter([*clean, *duplicates, 1])
    assert count_ids("quality_classifier") - count_ids("exact_dedup") == Counter(
        [0, 300, 1]
    )
    assert count_ids("exact_dedup") - count_ids("simhash_near_dedup") == Counter([302])
    assert set(count_ids("source_mixing")) < set(count_ids("simhash_near_dedup"))
    assert max(count_ids("source_mixing").values()) == 3
    packed = sorted(
        outputs["packing"], key=lambda piece: (piece.sequence_id, piece.offset)
    )
    tokens_by_position: dict[int, list[int]] = {}
    for piece in packed:
        tokens_by_position.setdefault(piece.doc_position, []).extend(piece.token_ids)
    assert sorted(tokens_by_position.values()) == sorted(
        ids_of(row.text) for row in outputs["source_mixing"]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_documents_df(spark, [], SOURCE_DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    summary_frame(spark, [], LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

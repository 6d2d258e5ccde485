"""End-to-end tests for the corpus pipeline."""

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.samples import (
    make_edge_case_rows,
    documents,
    needs_vocabularies,
    generate_prose,
    table,
)
from tests.llm.test_tokens import encode_with_reference

pytestmark = needs_vocabularies


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_text = generate_prose(100, seed=0)
    other_text = generate_prose(100, seed=1)
    # The password is fake. The first document is rejected, so its near-duplicate must be kept.
    texts = [
        clean_text + " " + "#" * 20,
        clean_text,
        clean_text + " More.",
        f"password=hunter22 {other_text}",
        "short",
    ]
    rows = [(n, text, "en", "test", len(text)) for n, text in enumerate(texts)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    table(spark, rows, schema).write.parquet(str(tmp_path / "documents.parquet"))

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids_by_doc = {
        piece.doc_id: np.frombuffer(piece.ids, "<u4").tolist() for piece in pieces
    }
    assert ids_by_doc == {
        1: encode_with_reference(clean_text),
        3: encode_with_reference(f"password=[SECRET] {other_text}"),
    }


@pytest.mark.parametrize(
    ("given", "kept"),
    [(make_edge_case_rows(), {6, 7, 9, None, 1 << 62}), ([], set())],
    ids=["awkward", "empty"],
)
def test_all_stages_handle_edge_case_input(spark, given, kept):
    docs_df = documents(spark, given)
    input_columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = stage(spark, docs_df, "")
    output_doc_ids = [piece.doc_id for piece in docs_df.filter("start = 0").collect()]
    assert set(output_doc_ids) == kept and len(output_doc_ids) == len(kept)

"""Tests that each pipeline stage applies its transformation and leaves clean documents unchanged.

The low-quality documents, benchmark item and email address are synthetic.
"""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from regionfeed.llm.queries import END_OF_DOCUMENT_ID, TOKENIZER, load
from regionfeed.llm.tokens import resolve_tokenizer_path
from regionfeed.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_table,
    add_text_columns,
)
from tests.support import collect_column, collect_sorted_rows

N_CLEAN = 120
JUNK = range(120, 160)
COPY = 160
NEAR_COPY = 161
LEAK = 162
PERSONAL = 163
BENCHMARK_ITEM = generate_text(999, 20)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    texts = [generate_text(n, 100 + n) for n in range(N_CLEAN)]
    texts += [generate_text(n, n).replace(" ", "$$$ ") for n in JUNK]
    texts += [texts[0], f"{texts[1]} more"]
    texts += [
        f"{generate_text(LEAK, 100)} {BENCHMARK_ITEM}",
        f"{generate_text(PERSONAL, 150)} a@b.c",
    ]
    labelled_ids = range(JUNK.stop)
    tables = {
        "documents": {
            "doc_id": range(len(texts)),
            "text": texts,
            "n_chars": list(map(len, texts)),
        },
        "labels": {
            "doc_id": labelled_ids,
            "quality": [int(n not in JUNK) for n in labelled_ids],
        },
        "benchmark": {"item_id": [1], "text": [BENCHMARK_ITEM]},
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_affects_only_its_target_documents(spark, data_dir):
    docs_df = load(spark, data_dir, "documents")
    changed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, data_dir))
        assert output_df.dtypes == docs_df.dtypes
        changed_ids[name], docs_df = (
            collect_column(docs_df.exceptAll(output_df), "doc_id"),
            output_df,
        )
    assert changed_ids == {
        "quality": list(JUNK),
        "near_duplicates": [COPY, NEAR_COPY],
        "decontamination": [LEAK],
        "personal_data": [PERSONAL],
    }
    redacted_text = f"{generate_text(PERSONAL, 150)} [EMAIL]"
    assert collect_sorted_rows(docs_df.filter(docs_df.doc_id == PERSONAL)) == [
        (PERSONAL, redacted_text, len(redacted_text))
    ]


def test_end_to_end_run_packs_retained_documents(spark, data_dir):
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert set(collect_column(packed_df, "doc_id")) == {*range(N_CLEAN), PERSONAL}
    assert packed_df.filter(
        "octet_length(ids) != 4 * length OR crc32(ids) != ids_crc32"
    ).isEmpty()


def test_written_sequences_decode_to_redacted_texts(spark, data_dir, tmp_path):
    corpus_pipeline.write_training_data(spark, data_dir, str(tmp_path))
    ids_by_piece = {}
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    for sequence in read_table(tmp_path, "sequences"):
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        assert len(ids) == sum(piece["length"] for piece in sequence["pieces"]) <= 1024
        for piece in sequence["pieces"]:
            ids_by_piece[piece["doc_id"], piece["piece"]] = ids[piece["offset"] :][
                : piece["length"]
            ]

    texts = {row["doc_id"]: row["text"] for row in read_table(tmp_path, "documents")}
    assert texts[PERSONAL].endswith("[EMAIL]") and len(texts) == N_CLEAN + 1
    for doc_id, text in texts.items():
        *ids, end_id = (
            token_id
            for key in sorted(ids_by_piece)
            if key[0] == doc_id
            for token_id in ids_by_piece[key]
        )
        assert (tokenizer.decode(ids), end_id) == (text, END_OF_DOCUMENT_ID)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_column_collisions_and_empty_input(
    spark, data_dir, name, stage
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, generate_text(7, 107)),
        (7, generate_text(7, 107)),
        (None, generate_text(8, 108)),
    ]
    docs_df = add_text_columns(
        create_documents_df(spark, rows), "score", "spans", "document", "contaminated"
    )
    result_df = stage(spark, docs_df, data_dir)
    assert {7, None} <= set(collect_column(result_df, "doc_id"))
    if name != "packing":
        assert result_df.dtypes == docs_df.dtypes and set(
            collect_sorted_rows(result_df)
        ) <= set(collect_sorted_rows(docs_df))
    assert collect_sorted_rows(stage(spark, docs_df.limit(0), data_dir)) == []

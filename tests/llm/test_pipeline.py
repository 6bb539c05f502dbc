"""End-to-end tests for the corpus pipeline. All texts, insults and addresses are synthetic."""

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    TextGenerator,
)
from tests.support import create_df, sort_rows, collect_sorted_rows, write_table
from vaultmart.llm.queries import PIECE_MODEL, get_tokenizer_path
from vaultmart.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        **DOCUMENT_SCHEMA,
        "n_chars": "bigint",
        **dict.fromkeys(CONFLICTING_COLUMNS, "int"),
    },
)
LABELS = Table("labels", {"doc_id": "bigint", "toxic": "int"})
BENCHMARK = Table("benchmark", {"item_id": "bigint", "text": "string"})


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    generator = TextGenerator(20)
    clean_rows = [(doc_id, generator.text(100)) for doc_id in range(200)] + [
        (200, generator.text(30_000))
    ]
    toxic_rows = [
        (doc_id, f"{generator.text(50)} zorkface {generator.text(50)}")
        for doc_id in range(300, 340)
    ]
    duplicate_rows = [
        (400, clean_rows[0][1]),
        (401, generator.altered(clean_rows[1][1], 1)),
    ]
    benchmark_text = generator.text(30)
    contaminated_and_pii_rows = [
        (500, f"{generator.text(50)} {benchmark_text}"),
        (501, "write to me@example.org today"),
    ]
    write_table(
        tmp_path,
        DOCUMENTS,
        [
            *clean_rows,
            *toxic_rows,
            *duplicate_rows,
            *contaminated_and_pii_rows,
            *EDGE_CASE_ROWS,
        ],
    )
    write_table(
        tmp_path,
        LABELS,
        [
            (doc_id, int(doc_id >= 300))
            for doc_id, _ in clean_rows[:150] + toxic_rows[:30]
        ],
    )
    write_table(tmp_path, BENCHMARK, [(1, benchmark_text)])

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokenizer = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    expected = {
        (doc_id, text or "")
        for doc_id, text in [
            *clean_rows,
            *EDGE_CASE_ROWS,
            (501, "write to [EMAIL] today"),
        ]
    }
    assert sort_rows(
        (row.doc_id, tokenizer.decode_ids(row.ids)) for row in result
    ) == sort_rows(expected)
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in result)


def test_redaction_updates_n_chars(spark):
    docs_df = create_df(
        spark,
        {**DOCUMENT_SCHEMA, "n_chars": "bigint"},
        [(1, "me@example.org", 14), (2, None)],
    )
    assert collect_sorted_rows(corpus_pipeline.redact(spark, docs_df, "")) == [
        (1, "[EMAIL]", 7),
        (2, None, None),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    for table in (DOCUMENTS, LABELS, BENCHMARK):
        write_table(tmp_path, table, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

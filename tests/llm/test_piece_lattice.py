"""Tests for lattice encoding against the SentencePiece library, and for decoding token ids."""

import struct

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_ROWS, TextGenerator, documents
from tests.support import create_df, sort_rows, physical_plan, collect_sorted_rows
from vaultmart.llm.piece_lattice import make_decoder, encode, encode_words
from vaultmart.llm.piece_table import PieceTable
from vaultmart.llm.queries import PIECE_MODEL, get_tokenizer_path


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def table():
    return PieceTable.load(get_tokenizer_path(PIECE_MODEL))


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a unigram model containing `<unk>` and the given pieces as a protocol buffer."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [encode_field(1, b"<unk>") + b"\x18\x02"]
    pieces += [
        encode_field(1, p.encode()) + b"\x15" + struct.pack("<f", s)
        for p, s in scores.items()
    ]
    return b"".join(encode_field(1, piece) for piece in pieces)


@pytest.mark.parametrize("common_words", [0, 50])
def test_token_ids_match_sentencepiece_and_round_trip(
    spark, library, table, common_words
):
    text_gen = TextGenerator(7)
    pieces = list(table.pieces)
    texts = [text_gen.text(text_gen.randint(1, 80)) for _ in range(50)]
    texts += ["".join(text_gen.choices(pieces, k=60)) for _ in range(150)]
    texts += [
        "".join(text_gen.choices("aeinrst", k=size)) for size in (255, 256, 257, 5000)
    ]
    texts += [f"x{' ' * size}y{'=' * size}{' ' * size}" for size in range(70)]
    texts += [
        "a" * 3000,
        " " * 900,
        text_gen.text(30_000),
        "if (x) {\r\n\treturn 12;\r\n}",
        "<s> 𓀀",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    encoded_df = encode(documents(spark, rows), table, common_words)
    result = encoded_df.select(
        "doc_id", make_decoder(spark, table)("ids").alias("decoded"), "ids"
    )
    assert collect_sorted_rows(result) == sort_rows(
        (i, text or "", library.encode(text or "")) for i, text in rows
    )


def test_unigram_model_selects_highest_scoring_path(spark, tmp_path):
    text_gen = TextGenerator(8)
    pieces = {
        text_gen.choice(["", "▁"]) + "".join(text_gen.choices("abc", k=k))
        for k in [2, 3, 4] * 20
    }
    scores = {
        piece: -text_gen.randint(64, 640) / 64 for piece in sorted({*pieces, *"▁abc"})
    }
    path = tmp_path / "unigram.model"
    path.write_bytes(build_unigram_model(scores))
    texts = ["".join(text_gen.choices("aabbcc ", k=60)) for _ in range(100)] + [
        "abc" * 200,
        "ab?ca",
    ]
    processor = SentencePieceProcessor(model_file=str(path))
    encoded_df = encode(documents(spark, enumerate(texts)), PieceTable.load(str(path)))
    assert collect_sorted_rows(encoded_df) == [
        (n, ids, processor.decode(ids) == texts[n])
        for n, ids in enumerate(processor.encode(texts))
    ]


def test_decoder_handles_null_and_invalid_ids(spark, library, table):
    hello_ids = library.encode("Hello")
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [
        (0, None),
        (1, []),
        (2, [*hello_ids, 2, None, -5, 10**6]),
        (3, [lead_byte_id]),
    ]
    ids_df = spark.createDataFrame(rows, "n int, ids array<int>")
    decoded_df = ids_df.select("n", make_decoder(spark, table)("ids").alias("text"))
    assert collect_sorted_rows(decoded_df) == [
        (0, ""),
        (1, ""),
        (2, "Hello"),
        (3, "\ufffd"),
    ]


def test_grouping_edges_adds_no_shuffle(spark, table):
    plan = physical_plan(
        encode_words(create_df(spark, {"word": "string"}, [(" hello",)]), table)
    )
    assert plan.count("hashpartitioning(") == 1


def test_empty_input_returns_no_rows(spark, table):
    assert encode(documents(spark, []), table).collect() == []

import random

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from furrow.llm.pieces import decode_pieces, encode_pieces
from furrow.llm.queries import PIECE_MODEL, piece_encodings
from furrow.llm.tokenizer_files import read_tokenizer_file
from tests.builders import collect_rows
from tests.llm.corpus import (
    collect_by_id,
    documents,
    read_table_rows,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_tokenizer_file(PIECE_MODEL))


@pytest.fixture(scope="module")
def hard_texts(library):
    """Generate texts that randomly mix vocabulary pieces, whitespace runs and out-of-vocabulary characters."""
    rng = random.Random(1)
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, library.vocab_size())
    ]
    edge_cases = [
        " ",
        "   ",
        " " * 37,
        "\n",
        "\t",
        "\0",
        "🦩",
        "ﬁ",
        "<s>",
        "<0x41>",
        "aaaaaaa",
        "=" * 41,
        "\r\n",
    ]
    return [
        "".join(
            rng.choice(rng.choice([pieces, pieces[:900], edge_cases]))
            for _ in range(60)
        )
        for _ in range(400)
    ]


def write_edited_model(tmp_path, edit_fn):
    model = ModelProto.FromString(read_tokenizer_file(PIECE_MODEL))
    edit_fn(model)
    (tmp_path / "edited.model").write_bytes(model.SerializeToString())
    return str(tmp_path / "edited.model")


def test_query_ids_match_sentencepiece(spark, archive, library):
    results = collect_by_id(piece_encodings(spark, archive))
    for document in read_table_rows(archive, "documents"):
        expected_ids = library.encode(document["text"])
        row = results[document["doc_id"]]
        assert (row["piece_ids"], row["n_pieces"], row["round_trip"]) == (
            expected_ids,
            len(expected_ids),
            True,
        )


def test_adversarial_texts_match_sentencepiece_and_round_trip(
    spark, library, hard_texts
):
    texts = [*hard_texts, "ab" * 60_000, "word " * 100_000]
    encoded_df = encode_pieces(documents(spark, texts), PIECE_MODEL)
    assert collect_rows(encoded_df) == list(enumerate(library.encode(texts)))
    assert collect_rows(decode_pieces(encoded_df, PIECE_MODEL)) == list(
        enumerate(texts)
    )


@pytest.mark.parametrize("has_byte_pieces", [True, False])
def test_unigram_model_selects_highest_scoring_segmentation(
    spark, tmp_path, hard_texts, has_byte_pieces
):
    def convert_to_unigram(model):
        rng = random.Random(2)
        model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
        model.normalizer_spec.remove_extra_whitespaces = True
        if not has_byte_pieces:
            model.trainer_spec.byte_fallback = False
            del model.pieces[3:259]
        for piece in model.pieces:
            piece.score = -rng.randrange(512, 4096) / 256

    model_file = write_edited_model(tmp_path, convert_to_unigram)
    expected = SentencePieceProcessor(model_file=model_file).encode(hard_texts)
    assert collect_rows(
        encode_pieces(documents(spark, hard_texts), model_file)
    ) == list(enumerate(expected))


def test_rejects_unsupported_model(spark, tmp_path):
    model_file = write_edited_model(
        tmp_path,
        lambda model: setattr(model.trainer_spec, "treat_whitespace_as_suffix", True),
    )
    with pytest.raises(ValueError, match="space before"):
        encode_pieces(documents(spark, []), model_file)


def test_handles_edge_case_rows(spark, library):
    input_df = with_clashing_columns(
        documents(spark, [(None, "a"), (1, None), (2, ""), (2, ""), (3, "a▁b")])
    )
    assert collect_rows(encode_pieces(input_df, PIECE_MODEL, verify=True)) == [
        (None, library.encode("a"), True),
        (1, None, None),
        (2, [], True),
        (2, [], True),
        (3, library.encode("a b"), False),
    ]
    assert decode_pieces(
        encode_pieces(documents(spark, []), PIECE_MODEL), PIECE_MODEL
    ).isEmpty()


def test_decodes_control_tokens_partial_utf8_and_invalid_ids(spark, library):
    word_id = library.piece_to_id("▁a")
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [
        (1, [1, word_id, 2]),
        (2, [word_id, lead_byte_id]),
        (3, [word_id, None, -5, 10**6]),
        (4, None),
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "doc_id long, piece_ids array<long>"), PIECE_MODEL
    )
    assert collect_rows(decoded_df) == [
        (1, "a"),
        (2, "a�"),
        (3, "a" + " ⁇ " * 3),
        (4, None),
    ]

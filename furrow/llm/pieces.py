"""SentencePiece encoding and decoding.

An Aho-Corasick automaton over the vocabulary scans each text once. At each position, its output links list the pieces
that end there, and each piece is used to update the best path score for that position (Viterbi).

This is sufficient for unigram models. BPE scores are merge priorities, so maximizing their sum does not give the BPE
encoding. However, a sequence is the BPE encoding of a text if and only if every adjacent pair of pieces re-encodes to
itself, so for BPE models the search allows only those transitions. Both model types then produce the same ids as the
SentencePiece library.
"""

import math
from collections import deque
from collections.abc import Callable, Mapping
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.tasks import Batches, MemoCache, slice_batches, broadcast_factory
from furrow.llm.tokenizer_files import read_tokenizer_file

# SentencePiece's whitespace marker. It is converted back to a space here so that ASCII text stays ASCII.
_SPACE_SIGN = "▁"
_NEIGHBOUR_CACHE_CAPACITY = 100_000
_SEGMENT_CACHE_CAPACITY = 6_000_000
_SLICE_BYTES = 512 * 1024
_CONTINUATION_BYTES = slice(0x80, 0xC0)


def encode_pieces(
    documents: DataFrame, model_file: str, verify: bool = False
) -> DataFrame:
    """Tokenize `text`, returning `doc_id` and `piece_ids`.

    With `verify`, a `round_trip` column indicates whether the ids decode to the original text.

    Null text produces nulls, and empty text produces no pieces. Texts are never truncated, and no BOS or EOS tokens are
    added. A literal U+2581 is the model's whitespace marker and decodes to a space. Returns one row per input row,
    including duplicates and null ids, so empty input returns no rows. Other columns are ignored. For unigram models,
    ties are broken in favor of the path with the longer last piece.
    """
    get_vocabulary = _broadcast_vocabulary(documents.sparkSession, model_file)

    def encode_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            piece_ids = get_vocabulary().encode(batch["text"])
            columns = {"doc_id": batch["doc_id"], "piece_ids": piece_ids}
            if verify:
                decoded = get_vocabulary().decode(piece_ids).cast(batch["text"].type)
                columns["round_trip"] = pc.equal(decoded, batch["text"])
            yield pa.record_batch(columns)

    texts = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")
    )
    return texts.mapInArrow(
        encode_batches,
        "doc_id long, piece_ids array<int>"
        + (", round_trip boolean" if verify else ""),
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode `piece_ids`, returning `doc_id` and `text`. A null array decodes to null.

    Control pieces produce no text. Null and out-of-vocabulary ids decode as the unknown piece, and byte pieces that
    are not valid UTF-8 decode as U+FFFD.
    """
    get_vocabulary = _broadcast_vocabulary(encoded.sparkSession, model_file)

    def decode_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "piece_ids"):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": get_vocabulary().decode(batch["piece_ids"]),
                }
            )

    piece_ids = encoded.select(
        F.col("doc_id").cast("long"), F.col("piece_ids").try_cast("array<int>")
    )
    return piece_ids.mapInArrow(decode_batches, "doc_id long, text string")


def _broadcast_vocabulary(
    spark: SparkSession, model_file: str
) -> Callable[[], "_Vocabulary"]:
    model_bytes = read_tokenizer_file(model_file)
    _parse_model(model_bytes)
    return broadcast_factory(spark, _Vocabulary, model_bytes)


def _parse_model(model_bytes: bytes):
    """Parse a serialized model. Raise ValueError for the rare model variants this encoder would handle incorrectly."""
    # Imported locally because the generated protobuf classes cannot be pickled with a task's closure.
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    model = ModelProto.FromString(model_bytes)
    trainer = model.trainer_spec
    if (
        trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
        or trainer.treat_whitespace_as_suffix
    ):
        raise ValueError(
            "Only unigram and BPE models that put the space before a word are supported."
        )
    if any(piece.type in (piece.USER_DEFINED, piece.UNUSED) for piece in model.pieces):
        raise ValueError("Models with user-defined or unused pieces are not supported.")
    pieces = {piece.piece for piece in model.pieces if piece.type == piece.NORMAL}
    if not pieces.issuperset("".join(pieces) + _SPACE_SIGN):
        raise ValueError(
            "The space and every character of a piece must be pieces themselves."
        )
    return model


class _AutomatonState(dict):
    """An Aho-Corasick state mapping characters to next states. `outputs` lists the pieces along its output links."""

    __slots__ = ("failure", "outputs")

    def __init__(self):
        self.failure, self.outputs = None, ()


def _build_automaton(outputs: Mapping[str, tuple]) -> _AutomatonState:
    """Build a trie of the pieces, add failure and output links breadth-first, and return the root."""
    root = _AutomatonState()
    for piece, output in outputs.items():
        state = root
        for character in piece:
            state = state.setdefault(character, _AutomatonState())
        state.outputs = (output,)
    queue = deque([root])
    while queue:
        parent = queue.popleft()
        for character, state in parent.items():
            suffix = parent.failure
            while suffix is not None and character not in suffix:
                suffix = suffix.failure
            state.failure = root if suffix is None else suffix[character]
            state.outputs += state.failure.outputs
            queue.append(state)
    return root


class _Vocabulary:
    """Executor-side encoder and decoder for a SentencePiece model.

    Ids are packed as four bytes each so they can be concatenated without a loop. Texts are split between bytes that
    are never adjacent within a piece, since no piece can span such a boundary. The resulting segments, mostly words,
    repeat often, so their encodings are cached.
    """

    def __init__(self, model_bytes: bytes):
        from sentencepiece import SentencePieceProcessor

        model = _parse_model(model_bytes)
        processor = SentencePieceProcessor(model_proto=model_bytes)
        normalizer_spec = model.normalizer_spec
        self._prefix = " " if normalizer_spec.add_dummy_prefix else ""
        skip_normalization = (
            not normalizer_spec.precompiled_charsmap
            and not normalizer_spec.remove_extra_whitespaces
        )
        self._normalise = (
            self._prefix.__add__ if skip_normalization else processor.normalize
        )
        self._surfaces = pa.array(
            [
                _get_surface_bytes(piece, model.trainer_spec.unk_surface)
                for piece in model.pieces
            ]
        )
        self._unknown_id = processor.unk_id()
        byte_ids = [
            _pack_piece_id(processor.piece_to_id(f"<0x{byte:02X}>"))
            for byte in range(256)
        ]
        self._byte_ids = byte_ids if model.trainer_spec.byte_fallback else None

        is_bpe = model.trainer_spec.model_type == model.trainer_spec.BPE
        entries = (entry for entry in model.pieces if entry.type == entry.NORMAL)
        self._scores = {
            entry.piece.replace(_SPACE_SIGN, " "): entry.score for entry in entries
        }

        def build_output(piece: str) -> tuple:
            can_follow = (
                MemoCache(
                    partial(self._survives_merging, second=piece),
                    _NEIGHBOUR_CACHE_CAPACITY,
                )
                if is_bpe
                else None
            )
            return piece, len(piece), self._scores[piece], can_follow

        self._root = _build_automaton(
            {piece: build_output(piece) for piece in self._scores}
        )
        self._ids = {
            piece: _pack_piece_id(
                processor.piece_to_id(piece.replace(" ", _SPACE_SIGN))
            )
            for piece in self._scores
        }
        self._alphabet = frozenset(piece for piece in self._scores if len(piece) == 1)
        # Without byte fallback, a run of unknown characters is a single piece, so only split before spaces.
        self._is_cut = np.full((256, 256), model.trainer_spec.byte_fallback)
        self._is_cut[:, ord(" ")], self._is_cut[:, _CONTINUATION_BYTES] = True, False
        for pair in {
            pair for piece in self._scores for pair in pairwise(piece.encode())
        }:
            self._is_cut[pair] = False
        self._stretches = MemoCache(self._encode_stretch, _SEGMENT_CACHE_CAPACITY)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each UTF-8 text as a list of piece ids."""
        normalized = (
            self._normalise(text.decode(errors="replace")) if text else ""
            for text in texts.to_pylist()
        )
        text_bytes = [text.replace(_SPACE_SIGN, " ").encode() for text in normalized]
        buffer = np.frombuffer(b"".join(text_bytes), np.uint8)
        text_offsets = np.cumsum([0, *map(len, text_bytes)])
        is_boundary = np.zeros(len(buffer) + 1, bool)
        is_boundary[1:-1] = self._is_cut[buffer[:-1], buffer[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)

        segments = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(buffer)
        )
        segments = segments.dictionary_encode()
        unique_encodings = list(
            map(
                self._stretches.__getitem__,
                segments.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        encoded_segments = _unpack_id_lists(unique_encodings).take(segments.indices)
        offsets = encoded_segments.offsets.take(
            np.searchsorted(boundaries, text_offsets)
        )
        return pa.ListArray.from_arrays(
            offsets, encoded_segments.values, mask=texts.is_null()
        )

    def decode(self, piece_ids: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to text."""
        ids = piece_ids.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        offsets = np.append(
            0, np.cumsum(piece_ids.value_lengths().fill_null(0))
        ).astype(np.int32)
        surfaces = pa.ListArray.from_arrays(
            offsets, self._surfaces.take(ids), mask=piece_ids.is_null()
        )
        joined = pc.binary_join(surfaces, b"").to_pylist()
        texts = [
            (
                None
                if text is None
                else text.decode(errors="replace").removeprefix(self._prefix)
            )
            for text in joined
        ]
        return pa.array(texts, pa.string())

    def _encode_stretch(self, text: str) -> bytes:
        """Encode one segment. Unknown characters use byte fallback if enabled, otherwise one unknown piece per run."""
        if self._alphabet.issuperset(text):
            return self._best_path(text)
        ids = []
        for is_known, characters in groupby(text, self._alphabet.__contains__):
            run = "".join(characters)
            if is_known:
                ids.append(self._best_path(run))
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in run.encode())
            else:
                ids.append(_pack_piece_id(self._unknown_id))
        return b"".join(ids)

    def _best_path(self, text: str) -> bytes:
        """Return the packed piece ids of the Viterbi path.

        `best_scores` and `last_pieces` track the best path ending at each character. Index -1 is the empty path.
        """
        best_scores = [-math.inf] * len(text) + [0.0]
        last_pieces = [""] * len(best_scores)
        state = self._root
        for end, character in enumerate(text):
            while character not in state:
                state = state.failure
            state = state[character]
            for piece, length, score, can_follow in state.outputs:
                if can_follow is None:
                    if (path_score := best_scores[end - length] + score) > best_scores[
                        end
                    ]:
                        best_scores[end], last_pieces[end] = path_score, piece
                elif can_follow[last_pieces[end - length]]:
                    # With BPE, exactly one valid piece ends here, so there are no scores to compare.
                    last_pieces[end] = piece
                    break
        path, end = [], len(text) - 1
        while piece := last_pieces[end]:
            path.append(self._ids[piece])
            end -= len(piece)
        return b"".join(path[::-1])

    def _survives_merging(self, first: str, second: str) -> bool:
        """Check whether BPE merges (highest score first, then leftmost) turn `first + second` back into those pieces."""
        symbols = list(first + second)
        while True:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(scores, default=-math.inf)) == -math.inf:
                return symbols == ([first, second] if first else [second])
            merge_index = scores.index(best_score)
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]


def _pack_piece_id(piece_id: int) -> bytes:
    return np.int32(piece_id).tobytes()


def _unpack_id_lists(packed: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.frombuffer(b"".join(packed), np.int32)
    )


def _get_surface_bytes(piece, unknown_surface: str) -> bytes:
    """Return the bytes that a piece decodes to."""
    if piece.type == piece.BYTE:
        return bytes.fromhex(piece.piece[3:5])
    surface_by_type = {
        piece.NORMAL: piece.piece.replace(_SPACE_SIGN, " "),
        piece.UNKNOWN: unknown_surface,
    }
    return surface_by_type.get(piece.type, "").encode()

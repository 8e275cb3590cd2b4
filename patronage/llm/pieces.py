"""SentencePiece BPE encoding (using a prefix table) and decoding, matching the ``sentencepiece`` library's output.

A piece sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*: running BPE on just
their characters yields the same two pieces. Each prefix of a text therefore has exactly one valid last piece. Among the
Aho-Corasick matches ending at that position, it is the one compatible with the last piece of the preceding prefix. The
table is filled in one linear-time pass, and the ids are recovered by backtracking from the end.

Ids are stored in a binary column as little-endian unsigned 32-bit integers, the format training loaders memory-map.
"""

import os
import re
from collections.abc import Callable
from dataclasses import astuple, dataclass
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.texts import (
    Kernel,
    lengths_to_offsets,
    sanitize_text,
    with_kernel_columns,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_NO_PIECE_ID = -1
_ID_BYTES = 4
_SLICE_BYTES = 4_000_000

# Maximum number of entries in each per-task cache, such as encoded words or piece compatibility results.
_MAX_CACHE_SIZE = 400_000

# Sentinel for control ids during decoding. This byte never appears in valid UTF-8.
_CONTROL_BYTE = b"\xff"


@dataclass(frozen=True)
class Vocabulary:
    """Model data needed for encoding and decoding. Pieces use literal spaces instead of the space marker."""

    ids: dict[str, int]
    ranks: dict[str, float]
    surfaces: list[bytes]
    byte_ids: list[int]
    begin_id: int
    end_id: int


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a model file, by default from the directory in the ``TOKENIZER_DIR`` environment variable.

    The file is read only on the driver. It must be a BPE model with byte fallback that prepends a space and applies no
    other normalization. The model is rejected if its reference encoding of a sample text differs from ours.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids, ranks, surfaces = {}, {}, []
    for piece_id in range(model.get_piece_size()):
        piece = model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
        if model.is_control(piece_id):
            surfaces.append(_CONTROL_BYTE)
        elif model.is_unknown(piece_id):
            surfaces.append(model.decode([piece_id]).encode())
        elif model.is_byte(piece_id):
            surfaces.append(bytes.fromhex(piece[3:5]).replace(_CONTROL_BYTE, b"\xfe"))
        else:
            ids[piece], ranks[piece] = piece_id, -model.get_score(piece_id)
            surfaces.append(piece.encode())
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    vocabulary = Vocabulary(
        ids, ranks, surfaces, byte_ids, model.bos_id(), model.eos_id()
    )
    sample_text = "  Unbelievably ﬁne,\tＷide  \U0010fffd tokenization\n" + "".join(
        list(ids)[::50]
    )
    actual_ids = np.frombuffer(
        _PrefixTable(vocabulary).encode(" " + sample_text), "<u4"
    ).tolist()
    if min(model.bos_id(), model.eos_id()) < 0 or actual_ids != model.encode(
        sample_text
    ):
        raise ValueError(
            f"{path} is not a BPE model with byte fallback, begin and end ids and no normalization"
        )
    return vocabulary


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full text and add ``ids``, including BOS and EOS, and ``n_tokens``. Null text is treated as empty."""

    def make_kernel(vocab: Vocabulary) -> Kernel:
        encoder = _Encoder(vocab)
        return lambda texts: [encoder(texts)]

    return _with_token_count(
        _with_tokenizer_columns(
            docs, sanitize_text(), vocabulary, make_kernel, "ids binary"
        )
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Null ids become empty text; each invalid UTF-8 byte becomes U+FFFD."""

    def make_kernel(vocab: Vocabulary) -> Kernel:
        decoder = _Decoder(vocab)
        return lambda ids: [decoder(ids)]

    return _with_tokenizer_columns(
        encoded,
        F.coalesce("ids", F.lit(b"")),
        vocabulary,
        make_kernel,
        "decoded string",
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in a single Python worker pass, to show each text as a model would see it."""

    def make_kernel(vocab: Vocabulary) -> Kernel:
        encoder = _Encoder(vocab)
        decoder = _Decoder(vocab)
        return lambda texts: [ids := encoder(texts), decoder(ids)]

    return _with_token_count(
        _with_tokenizer_columns(
            docs, sanitize_text(), vocabulary, make_kernel, "ids binary, decoded string"
        )
    )


def _with_tokenizer_columns(
    df: DataFrame,
    values: Column,
    vocabulary: Vocabulary,
    make_kernel: Callable[[Vocabulary], Kernel],
    schema: str,
) -> DataFrame:
    broadcast = df.sparkSession.sparkContext.broadcast(astuple(vocabulary))
    return with_kernel_columns(
        df,
        values,
        lambda: make_kernel(Vocabulary(*broadcast.value)),
        schema,
        _SLICE_BYTES,
    )


def _with_token_count(encoded: DataFrame) -> DataFrame:
    return encoded.withColumn("n_tokens", (F.length("ids") / _ID_BYTES).cast("bigint"))


def _pack_id(number: int) -> bytes:
    return number.to_bytes(_ID_BYTES, "little")


class _BoundedCache(dict):
    """Memoizes a function. All entries are evicted when the cache is full, so a hit is a plain dict lookup."""

    def __init__(self, compute: Callable) -> None:
        super().__init__()
        self._compute = compute

    def __missing__(self, key: object) -> object:
        if len(self) >= _MAX_CACHE_SIZE:
            self.clear()
        self[key] = value = self._compute(key)
        return value


class _PrefixTable:
    """Encodes one text segment at a time."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._ranks = vocabulary.ranks
        self._pieces = {piece_id: piece for piece, piece_id in vocabulary.ids.items()}
        self._byte_ids = list(map(_pack_id, vocabulary.byte_ids))
        self._size = len(vocabulary.surfaces)
        self._emitted = {
            piece_id: (_pack_id(piece_id), len(piece))
            for piece_id, piece in self._pieces.items()
        }
        self._automaton = ahocorasick.Automaton()
        for piece, piece_id in vocabulary.ids.items():
            self._automaton.add_word(piece, (piece_id, len(piece)))
        self._automaton.make_automaton()
        self._merges, self._compatible = _BoundedCache(self._merges_of), _BoundedCache(
            self._are_compatible
        )

    def encode(self, text: str) -> bytes:
        """Return the packed ids for ``text``. Out-of-vocabulary characters fall back to byte ids."""
        # ``last[n]`` is the last piece of the prefix ending at character n. The extra element is the ``last[-1]`` sentinel.
        last = [_NO_PIECE_ID] * (len(text) + 1)
        compatible = self._compatible
        vocab_size = self._size
        filled = -1
        for end, (piece_id, length) in self._automaton.iter(text):
            if end != filled and compatible[last[end - length] * vocab_size + piece_id]:
                last[end], filled = piece_id, end
        reversed_ids, end = [], len(text) - 1
        while end >= 0:
            if last[end] == _NO_PIECE_ID:
                ids = b"".join(self._byte_ids[byte] for byte in text[end].encode())
                length = 1
            else:
                ids, length = self._emitted[last[end]]
            reversed_ids.append(ids)
            end -= length
        return b"".join(reversed(reversed_ids))

    def _merges_of(self, number: int) -> list[tuple[str, str, float]]:
        """Return ``(first symbol, last symbol, next merge rank)`` for each BPE step over a piece's characters."""
        symbols, states = list(self._pieces[number]), []
        while True:
            ranks = [
                self._ranks.get(left + right, inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            best_rank = min(ranks, default=inf)
            states.append((symbols[0], symbols[-1], best_rank))
            if best_rank == inf:
                return states
            i = ranks.index(best_rank)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]

    def _are_compatible(self, pair: int) -> bool:
        """Replay both pieces' merges in rank order and check that no merge across their boundary takes priority."""
        left, right = divmod(pair, self._size)
        if self._merges[right][-1][0] != self._pieces[right]:
            return False
        if left == _NO_PIECE_ID:
            return True
        left_states = iter(self._merges[left])
        right_states = iter(self._merges[right])
        (_, tail, left_rank), (head, _, right_rank) = next(left_states), next(
            right_states
        )
        while True:
            # On a rank tie, the leftmost merge is applied first.
            boundary_rank = self._ranks.get(tail + head, inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == inf:
                return True
            if left_rank <= right_rank:
                _, tail, left_rank = next(left_states)
            else:
                head, _, right_rank = next(right_states)


class _Encoder:
    """Splits texts at boundaries no piece can span, usually word starts, and encodes each distinct segment once."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._ends = _pack_id(vocabulary.begin_id), _pack_id(vocabulary.end_id)
        self._encoded = _BoundedCache(_PrefixTable(vocabulary).encode)
        piece_bytes = np.frombuffer(
            _CONTROL_BYTE.join(piece.encode() for piece in vocabulary.ids), np.uint8
        )
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[piece_bytes[:-1], piece_bytes[1:]] = False
        self._may_cut[:, 0x80:0xC0] = False

    def __call__(self, texts: pa.Array) -> pa.Array:
        prefixed = [
            f" {text}".replace(_SPACE_MARK, " ").encode() if text else b""
            for text in texts.to_pylist()
        ]
        data = np.frombuffer(b"".join(prefixed), np.uint8)
        starts = lengths_to_offsets(list(map(len, prefixed)))
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = self._may_cut.take(
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        )
        is_split[starts] = True
        splits = np.flatnonzero(is_split)
        segments = pa.Array.from_buffers(
            pa.large_string(),
            len(splits) - 1,
            [None, *map(pa.py_buffer, (splits, data))],
        )
        dict_array = segments.dictionary_encode()
        ids = pa.array(
            map(self._encoded.__getitem__, dict_array.dictionary.to_numpy(False)),
            pa.binary(),
        )
        ids_by_text = pa.ListArray.from_arrays(
            np.searchsorted(splits, starts), ids.take(dict_array.indices)
        )
        bos, eos = self._ends
        return pc.binary_join_element_wise(
            bos, pc.binary_join(ids_by_text, b""), eos, b""
        )


class _Decoder:
    """Decodes packed ids to text."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        # A text's first piece uses a second copy of the lookup table, which strips the space prepended during encoding.
        first_surfaces = list(vocabulary.surfaces)
        for piece, piece_id in vocabulary.ids.items():
            first_surfaces[piece_id] = piece.removeprefix(" ").encode()
        self._surfaces = pa.array([*vocabulary.surfaces, *first_surfaces], pa.binary())
        self._is_control = np.array(
            [surface == _CONTROL_BYTE for surface in vocabulary.surfaces]
        )

    def __call__(self, encoded: pa.Array) -> pa.Array:
        packed = encoded.to_pylist()
        ids = np.frombuffer(b"".join(packed), "<u4").copy()
        starts = lengths_to_offsets(list(map(len, packed))) // _ID_BYTES
        non_control_indices = np.append(
            np.flatnonzero(~self._is_control[ids]), len(ids)
        )
        first_indices = non_control_indices[
            np.searchsorted(non_control_indices, starts[:-1])
        ]
        ids[first_indices[first_indices < starts[1:]]] += len(self._is_control)
        text_bytes = pc.binary_join(
            pa.ListArray.from_arrays(starts, self._surfaces.take(ids)), b""
        )
        return pa.array(map(_decode_utf8, text_bytes.to_pylist()), pa.string())


def _decode_utf8(spelled: bytes) -> str:
    try:
        return spelled.strip(_CONTROL_BYTE).decode()
    except UnicodeDecodeError:
        parts = (
            part.decode(errors="surrogateescape")
            for part in spelled.split(_CONTROL_BYTE)
        )
        return re.sub("[\udc80-\udcff]", "\ufffd", "".join(parts))

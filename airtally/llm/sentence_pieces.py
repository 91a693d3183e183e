"""SentencePiece BPE encoding and decoding (Kudo and Richardson, 2018), vectorised with numpy.

The distinct words of a batch are concatenated into one symbol array. Each round finds the
lowest-ranked pair in every word, merges its leftmost occurrence in all words at once, and compacts
the array. A word is finished when it has no mergeable pairs left. This matches the merge order of
the sentencepiece library, so the ids are identical. The library is only used to load the model.
"""

from __future__ import annotations

import hashlib
import heapq
import re
import sys
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from airtally.llm.tables import sanitize_text, with_struct_fields
from airtally.llm.tasks import make_batch_udf
from airtally.llm.words import flatten_string_bytes

_SPACE_MARK = "▁"
_UNKNOWN_SURFACE = " ⁇ "
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")
_NO_RANK = np.iinfo(np.int32).max

# A word needs roughly one merge round per symbol, and each round scans the whole word. To avoid
# that quadratic cost, longer words use a heap, which applies merges in the same order.
_MAX_VECTORISED_WORD_LENGTH = 256


def with_token_ids(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Add a ``token_ids`` column containing the BOS id, the encoded text and the EOS id.

    Null or empty text yields only BOS and EOS. Preserves the row count and does not shuffle.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    encode_udf = make_batch_udf(
        lambda texts: model_bc.value.encode(texts), "array<int>"
    )
    return docs.withColumn("token_ids", encode_udf(sanitize_text(text)))


def with_decoded_text(
    docs: DataFrame, model: PieceModel, ids: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column containing the text decoded from an array of token ids.

    Control ids, null ids and null arrays decode to the empty string. Each invalid UTF-8 byte
    decodes to U+FFFD. An out-of-vocabulary id raises an error.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    decode_udf = make_batch_udf(
        lambda id_lists: model_bc.value.decode(id_lists), "string"
    )
    return docs.withColumn("decoded", decode_udf(F.col(ids).cast("array<int>")))


def with_round_trip(
    docs: DataFrame, model: PieceModel, text: str = "text"
) -> DataFrame:
    """Combine :func:`with_token_ids` and :func:`with_decoded_text` in one Python worker per task.

    Also adds ``ids_sha256``, the digest of the ids serialised as little-endian 32-bit integers.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def round_trip(texts: pa.Array) -> pa.Array:
        encoded = model_bc.value.encode(texts)
        ids = encoded.values.to_numpy().astype("<u4")
        offsets = encoded.offsets.to_pylist()
        digests = [
            hashlib.sha256(ids[start:end]).hexdigest()
            for start, end in pairwise(offsets)
        ]
        fields = {
            "token_ids": encoded,
            "decoded": model_bc.value.decode(encoded),
            "ids_sha256": digests,
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    schema = "token_ids array<int>, decoded string, ids_sha256 string"
    return with_struct_fields(
        docs, make_batch_udf(round_trip, schema)(sanitize_text(text))
    )


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary stored as lookup tables whose size depends only on the model file.

    A symbol is a piece id, or the vocabulary size plus the code point for an out-of-vocabulary
    character. ``pairs`` holds the sorted keys of all mergeable symbol pairs, followed by a larger
    sentinel. ``ranks`` and ``merged`` hold each pair's merge rank and resulting symbol.
    """

    surfaces: pa.Array
    is_control: np.ndarray
    starts_word: np.ndarray
    character_ids: dict[int, int]
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    begin_id: int
    end_id: int

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a BPE model, which must use byte fallback and normalise only spaces."""
        sp = SentencePieceProcessor(model_file=path)
        ids = list(range(len(sp)))
        vocab = sp.id_to_piece(ids)
        scores = np.array(sp.get_score(ids))
        is_control = np.array(sp.is_control(ids))
        byte_ids = np.array([sp.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)])
        special_ids = {
            sp.unk_id(),
            *byte_ids.tolist(),
            *np.flatnonzero(is_control).tolist(),
        }
        piece_to_id = {
            vocab[i].replace(_SPACE_MARK, " "): i for i in ids if i not in special_ids
        }
        _check_supported(sp, piece_to_id)

        surfaces = {sp.unk_id(): _UNKNOWN_SURFACE.encode()}
        surfaces |= {int(i): bytes([byte]) for byte, i in enumerate(byte_ids)}
        surfaces |= {i: piece.encode() for piece, i in piece_to_id.items()}
        merges = sorted(
            (_pair_key(piece_to_id[piece[:split]], piece_to_id[piece[split:]]), i)
            for piece, i in piece_to_id.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_to_id and piece[split:] in piece_to_id
        )
        pairs, merged = np.array(merges, np.int64).reshape(-1, 2).T
        ranks = np.unique(-scores, return_inverse=True)[1][merged]
        model = cls(
            surfaces=pa.array([surfaces.get(i, b"") for i in ids], pa.large_binary()),
            is_control=is_control,
            starts_word=np.array([piece.startswith(_SPACE_MARK) for piece in vocab]),
            character_ids={
                ord(piece): i for piece, i in piece_to_id.items() if len(piece) == 1
            },
            byte_ids=byte_ids.astype(np.int32),
            pairs=np.append(pairs, np.iinfo(np.int64).max),
            ranks=np.append(ranks, _NO_RANK).astype(np.int32),
            merged=merged.astype(np.int32),
            begin_id=sp.bos_id(),
            end_id=sp.eos_id(),
        )
        sample_text = "".join(sorted(piece_to_id)[::50])
        if model.encode(pa.array([sample_text]))[0].as_py()[1:-1] != sp.encode(
            sample_text
        ):
            raise ValueError(f"{path} does not encode by merging pairs")
        return model

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids, wrapped in BOS and EOS."""
        words, text_offsets = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        ids_per_word = self._encode_words(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        offsets = ids_per_word.offsets.to_numpy()[text_offsets]
        insert_positions = np.column_stack([offsets[:-1], offsets[1:]]).ravel()
        bos_eos_ids = np.tile([self.begin_id, self.end_id], len(texts))
        ids = np.insert(ids_per_word.values.to_numpy(), insert_positions, bos_eos_ids)
        return pa.ListArray.from_arrays(offsets + 2 * np.arange(len(offsets)), ids)

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of token ids to a string."""
        ids = id_lists.flatten().fill_null(self.begin_id).to_numpy()
        offsets = _lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        data, byte_offsets = flatten_string_bytes(self.surfaces.take(ids))
        # A character cannot span a control id, so decode the segments between them separately.
        splits = np.union1d(offsets, np.flatnonzero(self.is_control[ids]) + 1)
        segments: list[list[str]] = [[] for _ in range(len(id_lists))]
        for i, start, end in zip(
            np.searchsorted(offsets, splits, "right") - 1, splits, splits[1:]
        ):
            if text := _decode_utf8(
                data[byte_offsets[start] : byte_offsets[end]].tobytes()
            ):
                has_dummy_prefix = not segments[i] and self.starts_word[ids[start]]
                segments[i].append(text[1:] if has_dummy_prefix else text)
        return ["".join(parts) for parts in segments]

    @cached_property
    def _character_symbols(self) -> np.ndarray:
        symbols = np.arange(sys.maxunicode + 1, dtype=np.int32) + len(self.surfaces)
        symbols[list(self.character_ids)] = list(self.character_ids.values())
        return symbols

    @cached_property
    def _merge_of_pair(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.merged.tolist()))
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word as a list of token ids."""
        text = flatten_string_bytes(words)[0].tobytes().decode()
        symbols = self._character_symbols[
            np.frombuffer(text.encode("utf-32-le"), "<u4")
        ]
        lengths = pc.utf8_length(words).to_numpy()
        offsets = _lengths_to_offsets(lengths)
        is_short = lengths <= _MAX_VECTORISED_WORD_LENGTH

        # Store each fully merged symbol at the position of its first character.
        merged = np.full(len(symbols), -1, np.int32)
        positions = np.flatnonzero(np.repeat(is_short, lengths))
        self._merge_all(symbols[positions], positions, lengths[is_short], merged)
        for start, end in zip(offsets[:-1][~is_short], offsets[1:][~is_short]):
            merged[start:end] = self._merge_one(symbols[start:end].tolist())

        is_oov = merged >= len(self.surfaces)
        oov_bytes = [
            chr(code_point).encode()
            for code_point in merged[is_oov] - len(self.surfaces)
        ]
        n_ids = (merged >= 0).astype(np.int64)
        n_ids[is_oov] = [len(char_bytes) for char_bytes in oov_bytes]
        ids = np.repeat(merged, n_ids)
        ids[ids >= len(self.surfaces)] = self.byte_ids[
            np.frombuffer(b"".join(oov_bytes), np.uint8)
        ]
        return pa.ListArray.from_arrays(_lengths_to_offsets(n_ids)[offsets], ids)

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge table index, or the last (sentinel) index if it cannot merge."""
        keys = pa.array(_pair_key(left.astype(np.int64), right)).dictionary_encode()
        distinct_keys = keys.dictionary.to_numpy()
        indices = np.searchsorted(self.pairs, distinct_keys)
        indices[self.pairs[indices] != distinct_keys] = len(self.pairs) - 1
        return indices[keys.indices.to_numpy()]

    def _merge_all(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        lengths: np.ndarray,
        out: np.ndarray,
    ) -> None:
        """Apply vectorised merges to words of the given lengths, writing the symbols to ``out``.

        ``pair_idx`` caches the merge table index of each adjacent symbol pair. Only entries next to
        a merge need to be recomputed.
        """
        pair_idx = self._find(symbols, np.roll(symbols, -1))
        while len(lengths):
            offsets = _lengths_to_offsets(lengths)
            ranks = self.ranks[pair_idx].astype(np.int64)
            ranks[offsets[1:] - 1] = _NO_RANK
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 != _NO_RANK
            active = np.repeat(can_merge, lengths)
            finished_idx = np.flatnonzero(~active)
            out[positions[finished_idx]] = symbols[finished_idx]

            left = best_pairs[can_merge] & 0xFFFFFFFF
            symbols[left] = self.merged[pair_idx[left]]
            active[left + 1] = False
            symbols = symbols[active]
            positions = positions[active]
            pair_idx = pair_idx[active]
            lengths = lengths[can_merge] - 1
            merged_idx = (
                _lengths_to_offsets(lengths)[:-1] + left - offsets[:-1][can_merge]
            )
            stale = np.concatenate([merged_idx - 1, merged_idx])
            pair_idx[stale] = self._find(
                symbols[stale], symbols.take(stale + 1, mode="wrap")
            )

    def _merge_one(self, symbols: list[int]) -> list[int]:
        """Merge one long word using a heap. Symbols merged into their left neighbour become -1."""
        n_symbols, heap = len(symbols), []
        prev_idx = list(range(-1, n_symbols))
        next_idx = list(range(1, n_symbols + 1))

        def get_merge(left: int) -> tuple[int, int] | None:
            if left < 0 or symbols[left] < 0 or next_idx[left] == n_symbols:
                return None
            return self._merge_of_pair.get(
                _pair_key(symbols[left], symbols[next_idx[left]])
            )

        def push_candidate(left: int) -> None:
            if merge := get_merge(left):
                heapq.heappush(heap, merge[0] * n_symbols + left)

        for left in range(n_symbols):
            push_candidate(left)
        while heap:
            rank, left = divmod(heapq.heappop(heap), n_symbols)
            if (merge := get_merge(left)) and merge[0] == rank:
                right = next_idx[left]
                symbols[left], symbols[right] = merge[1], -1
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return symbols


def _check_supported(sp: SentencePieceProcessor, piece_to_id: dict[str, int]) -> None:
    sample_text = " Aﬁ  ①\t"
    requirements = {
        "byte fallback": sp.is_byte(sp.piece_to_id("<0x00>")),
        "begin and end ids": min(sp.bos_id(), sp.eos_id()) >= 0,
        "a leading space as its only normalisation": (
            sp.normalize(sample_text).replace(_SPACE_MARK, " ") == f" {sample_text}"
        ),
        "pieces that stay within a word": all(
            " " not in piece.lstrip(" ") for piece in piece_to_id
        ),
        "a piece for each character of a piece": set("".join(piece_to_id))
        <= piece_to_id.keys(),
    }
    if missing := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the model needs {' and '.join(missing)}")


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words, including their leading spaces, and the index of each text's first word.

    Prepends a space to every non-empty text to match the model's dummy prefix.
    """
    data, offsets = flatten_string_bytes(pc.replace_substring(texts, _SPACE_MARK, " "))
    is_non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_non_empty], ord(" "))
    offsets = offsets + _lengths_to_offsets(is_non_empty)
    is_space = data == ord(" ")
    is_word_start = np.append(is_space, True)
    is_word_start[1:-1] &= ~is_space[:-1]
    is_word_start[offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(word_offsets, offsets)


def _pair_key(left: int | np.ndarray, right: int | np.ndarray) -> int | np.ndarray:
    return left << 32 | right


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))

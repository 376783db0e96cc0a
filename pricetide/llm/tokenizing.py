"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from codecs import charmap_decode
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from pricetide.llm.arrays import sizes_to_offsets, chunks, pack_records, flatten_bytes
from pricetide.llm.words import hash_byte_ranges

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
REMEMBERED_PIECES = 2_000_000
_CHUNK_BYTES = 1 << 18
_SPACE = 1
_LINE_FEED = 2
_LETTER = 4
_STARTS_WORD = 8
_ENDS_WORD = 16
# Whitespace bytes, and lead bytes of possible whitespace: U+0085, U+1680, U+2003, U+3000...
_POSSIBLE_WHITESPACE_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_WORD_TERMINATORS = b'\n!"#$%&()*,.:;?'
# Byte-level BPE maps visible Latin-1 bytes to themselves, and the rest sequentially from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_ALPHABET = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialized with the tasks so executors do not need the file.

    With ``special_as_text``, special token strings in the input are encoded as ordinary text.
    """

    definition: str
    largest_id: int
    special_as_text: bool = False

    @classmethod
    def from_file(
        cls, path: str | None = None, *, special_as_text: bool = False
    ) -> Vocabulary:
        """Load ``path``, defaulting to the byte-level vocabulary in ``TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        definition = file.read_text("utf-8")
        largest_id = max(Tokenizer.from_str(definition).get_vocab().values())
        return cls(definition, largest_id, special_as_text)

    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.special_as_text
        return tokenizer


def _is_plain_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Check for plain byte-level BPE, where no token crosses a :class:`TextEncoder` split point."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        and all(
            token.content.isascii()
            and not (
                token.content.isalpha()
                or token.lstrip
                or token.rstrip
                or token.single_word
            )
            and not set(token.content.encode()) & {*_WORD_TERMINATORS, *b" "}
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _flatten_id_lists(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(id_lists), np.int32), sizes_to_offsets(
        [*map(len, id_lists)]
    )


class _TokenCache:
    """A linear-probing cache of token ids for up to ``capacity`` pieces, keyed by 64-bit hash.

    Entries are indexed from 1 in insertion order, and 0 marks an empty slot.
    """

    def __init__(self, capacity: int, id_type: np.dtype):
        self.room, self.count = capacity, 1
        self.table = np.zeros(2 << capacity.bit_length(), np.int32)
        self.hashes = np.zeros(capacity + 1, np.uint64)
        self.bounds = np.zeros(capacity + 2, np.int64)
        self.ids = np.zeros(0, id_type)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's entry index and slot, or 0 and the insertion slot on a cache miss."""
        slots = hashes.view(np.int64) & len(self.table) - 1
        entry_indices = self.table.take(slots).astype(np.intp)
        pending = np.flatnonzero(self.hashes.take(entry_indices) != hashes)
        while len(pending := pending[entry_indices[pending] > 0]):
            slots[pending] = slots[pending] + 1 & len(self.table) - 1
            entry_indices[pending] = self.table[slots[pending]]
            pending = pending[self.hashes[entry_indices[pending]] != hashes[pending]]
        return entry_indices, slots

    def add(
        self, hashes: np.ndarray, ids: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Insert pieces, which must be distinct and uncached, and return their entry indices."""
        pending = entry_indices = self.count + np.arange(len(hashes))
        n_stored = self.bounds[self.count]
        if n_stored + len(ids) > len(self.ids):
            old_ids, self.ids = self.ids[:n_stored], np.empty(
                2 * (n_stored + len(ids)), self.ids.dtype
            )
            self.ids[:n_stored] = old_ids
        self.ids[n_stored : n_stored + len(ids)] = ids
        self.hashes[entry_indices], self.bounds[entry_indices + 1] = (
            hashes,
            n_stored + bounds[1:],
        )
        self.count, self.room = self.count + len(hashes), self.room - len(hashes)
        while len(pending):
            _, slots = self.find(self.hashes[pending])
            self.table[slots] = pending
            pending = pending[self.table[slots] != pending]
        return entry_indices

    def ids_of(self, entry_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the given entries, with per-entry offsets."""
        starts = self.bounds.take(entry_indices)
        ends = self.bounds.take(entry_indices + 1)
        offsets = sizes_to_offsets(ends - starts)
        # Pieces are never empty, so the gather indices are a cumulative sum of deltas: 1 within a
        # piece, and the distance to the next piece's start at each boundary.
        deltas = np.ones(offsets[-1], np.intp)
        starts[1:] -= ends[:-1] - 1
        deltas[offsets[:-1]] = starts
        return self.ids.take(np.cumsum(deltas, out=deltas)), offsets


class TextEncoder:
    """A caching encoder that matches the tokenizer's output and is several times faster.

    Byte-level BPE encodes word by word, and most words recur. Texts are therefore split into
    pieces at guaranteed pre-tokenizer boundaries, and only pieces missing from the task's cache
    are tokenized. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = vocabulary.tokenizer()
        self.by_pieces = _is_plain_byte_level_bpe(self.tokenizer)
        self.model = self.tokenizer.model
        if self.by_pieces:
            # The model's own cache would get no hits, and a reused worker never frees it.
            self.model._resize_cache(0)
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        ambiguous_bytes = {
            *_POSSIBLE_WHITESPACE_BYTES,
            *(token.content.encode()[0] for token in added_tokens),
        }
        self.byte_kinds = bytes(
            _SPACE * (byte == ord(" "))
            + _LINE_FEED * (byte == ord("\n"))
            + _LETTER * bytes([byte]).isalpha()
            + _STARTS_WORD * (byte not in ambiguous_bytes)
            + _ENDS_WORD * (byte in _WORD_TERMINATORS)
            for byte in range(256)
        )
        self.id_type = np.min_scalar_type(vocabulary.largest_id)
        self.known = _TokenCache(REMEMBERED_PIECES, self.id_type)

    def _cuts(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which to split texts into pieces.

        Splits fall before a word's leading space, around its leading line feed, and at word ends.
        """
        flags = np.frombuffer(data.translate(self.byte_kinds), np.uint8)
        prev_flags, next_flags = flags[:-1], flags[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        in_same_text = ~is_boundary[1:-1]
        precedes_word = (
            (prev_flags & (_SPACE | _LINE_FEED) > 0)
            & (next_flags & _STARTS_WORD > 0)
            & in_same_text
        )
        is_boundary[:-2] |= precedes_word
        is_boundary[1:-1] |= precedes_word & (prev_flags & _LINE_FEED > 0)
        is_boundary[1:-1] |= (prev_flags & _LETTER > 0) & (next_flags & _ENDS_WORD > 0)
        return np.flatnonzero(is_boundary)

    def _tokenize(self, piece: bytes) -> list[int]:
        """Tokenize one piece.

        Alphabetic words need no pre-tokenization, so they are mapped to the byte-level alphabet
        and passed directly to the model.
        """
        if (text := piece.decode()).removeprefix(" ").isalpha():
            byte_level_text, _ = charmap_decode(piece, "strict", _BYTE_ALPHABET)
            return [token.id for token in self.model.tokenize(byte_level_text)]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        piece_offsets = self._cuts(raw := data.tobytes(), text_offsets)
        hashes = hash_byte_ranges(raw, piece_offsets[:-1], piece_offsets[1:])
        if self.known.room < len(hashes):
            self.known = _TokenCache(max(REMEMBERED_PIECES, len(hashes)), self.id_type)
        entry_indices, _ = self.known.find(hashes)
        misses = np.flatnonzero(entry_indices == 0)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        pieces = (
            pack_records(data, piece_offsets)
            .take(misses[first_indices])
            .to_numpy(zero_copy_only=False)
        )
        entry_indices[misses] = self.known.add(
            new_hashes, *_flatten_id_lists([*map(self._tokenize, pieces)])
        )[inverse]
        ids, token_offsets = self.known.ids_of(entry_indices)
        return ids, token_offsets[np.searchsorted(piece_offsets, text_offsets)]

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.fill_null("").to_pylist()
        encodings = self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return _flatten_id_lists([encoding.ids for encoding in encodings])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets, appending ``end_id`` to each text. Nulls count as empty."""
        encode = self._encode_pieces if self.by_pieces else self._encode_whole
        id_chunks, token_counts = [], []
        for chunk in chunks([pa.record_batch({"text": texts})], _CHUNK_BYTES):
            ids, offsets = encode(chunk["text"])
            ids = ids.astype(
                np.promote_types(self.id_type, np.min_scalar_type(end_id)), copy=False
            )
            id_chunks.append(np.insert(ids, offsets[1:], end_id))
            token_counts.append(np.diff(offsets) + 1)
        return np.concatenate(id_chunks), sizes_to_offsets(np.concatenate(token_counts))

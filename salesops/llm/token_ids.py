"""Token ids of whole texts, with each distinct piece of text encoded once per worker.

A byte-level BPE tokenizer cuts texts by a pattern into words, numbers, signs
and white space, and no token crosses such a border.  Most borders show from
the two or three bytes around them.  Texts are cut there, a whole column at
once.  Pieces repeat far more often than they are new: their ids are looked up
in a cache, and only new ones go through the tokenizer.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

_CHUNK_CHARS = 1_000_000
_CHUNK_BYTES = 4_000_000
_JOINED = 400
_SPACES = "\t\n\v\f\r "
_BLANK_IN_TOKENS = "\u0120"  # how byte-level vocabularies write a blank

_LETTER, _DIGIT, _SIGN, _APOSTROPHE, _OTHER, _BREAK, _BLANK = range(7)
_KINDS = np.full(256, _OTHER, np.uint8)  # bytes of longer characters may be anything but these white spaces
for _kind, _bytes in {
    _SIGN: bytes(range(28)) + bytes(range(33, 128)),
    _LETTER: b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    _DIGIT: b"0123456789",
    _APOSTROPHE: b"'",
    _BREAK: b"\t\n\v\f\r",
    _BLANK: b" ",
}.items():
    _KINDS[list(_bytes)] = _kind
#: Whether a token always ends between two bytes of these kinds.
_BORDERS = np.zeros((7, 7), bool)
_BORDERS[_LETTER, [_DIGIT, _SIGN, _APOSTROPHE]] = True
_BORDERS[_DIGIT, [_LETTER, _SIGN, _APOSTROPHE]] = True
_BORDERS[_SIGN, [_LETTER, _DIGIT]] = True
_BORDERS[_APOSTROPHE, _DIGIT] = True  # with letters it can be one token, as in 's
_BORDERS[:_BREAK, _BREAK:] = True
_BORDERS[_BREAK, :_BREAK] = True  # a blank goes with what follows


def _bounds(texts: pa.StringArray | pa.BinaryArray) -> np.ndarray:
    """Where each of ``texts`` begins in their buffer, and where the last one ends."""
    return np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]


def text_pieces(texts: pa.StringArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """``texts`` cut at borders of tokens, with an empty piece after each text; and how many pieces there are up to each text's end."""
    bounds = _bounds(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    kinds = _KINDS[data]
    border = np.zeros(len(data) + 1, bool)
    border[1:-1] = _BORDERS.ravel()[kinds[:-1] * np.uint8(7) + kinds[1:]]
    # Of several white spaces before a word, the last one is apart from the others.
    space = kinds >= _BREAK
    last = np.flatnonzero(space[:-2] & space[1:-1] & ~space[2:]) + 1
    border[last[~np.isin(last + 1, bounds)]] = True
    border[bounds] = True
    border[0] = False
    ends = np.flatnonzero(border)
    before = np.searchsorted(ends, bounds[1:], "right")
    offsets = np.append(0, np.insert(ends, before, bounds[1:])).astype(np.int32)
    pieces = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return pieces, before + np.arange(1, len(texts) + 1)


class TextEncoder:
    """Encodes texts with the tokenizer at ``path``; remembers about ``cached`` pieces at most."""

    def __init__(self, path: str, cached: int = 1_000_000):
        self._tokenizer = Tokenizer.from_file(path)
        self._cached = cached
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        cut = self._tokenizer.pre_tokenizer
        self._cuts = isinstance(cut, ByteLevel) and cut.use_regex and not cut.add_prefix_space and self._tokenizer.normalizer is None
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        self._line_end = self._whole(["\n"])[0][0]
        self._begins = np.zeros(self._tokenizer.get_vocab_size(with_added_tokens=True), bool)
        self._begins[[self._line_end, *(i for token, i in vocabulary.items() if token[0] == _BLANK_IN_TOKENS)]] = True
        self._known: dict[bytes, bytes] = {}
        self._earlier: dict[bytes, bytes] = {}

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: Iterable[bytes]) -> None:
        """Encode pieces not met yet.  Those with other white space at an end get no ids, as it may belong to the next piece."""
        words, texts, spaces = [], [], []
        for piece in new:
            if piece in self._earlier:
                self._known[piece] = self._earlier[piece]
                continue
            text = piece.decode("utf-8")
            core = text.strip(_SPACES)
            if core != core.strip():
                self._known[piece] = b""
            elif core:
                words.append(piece)
                texts.append(text if text[0] == " " else "\n" + text)
            else:
                spaces.append(piece)
        for i in range(0, len(words), _JOINED):
            ids = np.array(self._whole(["".join(texts[i : i + _JOINED])])[0], "<u4")
            starts = np.flatnonzero(self._begins[ids])
            ends = 4 * np.append(starts[1:], len(ids))
            starts = 4 * (starts + (ids[starts] == self._line_end))
            data = ids.tobytes()
            for piece, start, end in zip(words[i : i + _JOINED], starts.tolist(), ends.tolist(), strict=True):
                self._known[piece] = data[start:end]
        for piece in spaces:
            self._known[piece] = self._encode_whole(piece.decode("utf-8"))

    def _encode_whole(self, text: str) -> bytes:
        return np.array(self._whole([text])[0], "<u4").tobytes()

    def encode_column(self, texts: pa.StringArray, end: bytes = b"") -> pa.BinaryArray:
        """The ids of each text (none null), as little-endian unsigned 32-bit integers, and ``end`` after them."""
        if not self._cuts:
            return pa.array([self._encode_whole(text) + end for text in texts.to_pylist()], pa.binary())
        if len(self._known) > self._cached // 2:  # pieces not met again until the next time are forgotten
            self._earlier, self._known = self._known, {}
        self._known[b""] = end
        pieces, lasts = text_pieces(texts)
        pieces = pieces.dictionary_encode()
        data, bounds = pieces.dictionary.buffers()[2].to_pybytes(), _bounds(pieces.dictionary).tolist()
        distinct = [data[a:b] for a, b in zip(bounds, bounds[1:])]
        found = list(map(self._known.get, distinct))
        new = [i for i, ids in enumerate(found) if ids is None]
        self._learn([distinct[i] for i in new])
        for i in new:
            found[i] = self._known[distinct[i]]
        found = pa.array(found, pa.binary())
        ids = found.take(pieces.indices)
        offsets = _bounds(ids)[np.append(0, lasts)]
        encoded = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), ids.buffers()[2]])

        whole = np.zeros(len(texts), bool)
        for token in self._added:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        odd = [i for i in np.flatnonzero(np.diff(_bounds(found)) == 0).tolist() if distinct[i]]
        if odd:
            whole[np.searchsorted(lasts, np.flatnonzero(np.isin(pieces.indices, odd)), "right")] = True
        if whole.any():
            out = encoded.to_pylist()
            for i in np.flatnonzero(whole).tolist():
                out[i] = self._encode_whole(texts[i].as_py()) + end
            encoded = pa.array(out, pa.binary())
        return encoded

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        return self.encode_column(pa.array(texts, pa.string())).to_pylist() if texts else []


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """This worker's encoder for the tokenizer at ``path``."""
    return TextEncoder(path)


def encoded_chunks(batches: Iterable[pa.RecordBatch], text: str, path: str, end: bytes) -> Iterator[tuple[pa.RecordBatch, pa.BinaryArray]]:
    """Slices of ``batches`` with a bounded amount of text (one row at least), and the ids of their texts; null texts are empty."""
    for batch in batches:
        texts = batch.column(text).cast(pa.string()).fill_null("")
        start, bounds = 0, _bounds(texts) if len(texts) else None
        while start < len(texts):
            stop = max(start + 1, int(np.searchsorted(bounds, int(bounds[start]) + _CHUNK_BYTES, "right")) - 1)
            yield batch.slice(start, stop - start), encoder(path).encode_column(texts.slice(start, stop - start), end)
            start = stop


def chunks(batches: Iterable[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of ``batches`` with a bounded amount of text (one row at least); null texts are empty."""
    for batch in batches:
        texts = [x or "" for x in batch.column(text).to_pylist()]
        start = size = 0
        for i, t in enumerate(texts):
            if i > start and size + len(t) > _CHUNK_CHARS:
                yield batch.slice(start, i - start), texts[start:i]
                start, size = i, 0
            size += len(t)
        if texts[start:]:
            yield batch.slice(start), texts[start:]

"""Exact subword encoding of whole texts with a vocabulary file of the tokenizers library.

Both kinds of vocabulary supported here split a text between a character that
is no white space and one that is, whatever stands around it. So a text's ids are the ids of its
blank-led words put together, and each word of many texts is looked up or encoded once.
A text that holds a control string of the vocabulary, such as an end mark, is
encoded as a whole, and the string becomes its own id as the library has it.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from string import ascii_letters
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from summcorpus.llm.hashing import text_buffers

_SPACES = frozenset("\t\n\v\f\r ")
_IS_SPACE = np.isin(np.arange(256), [ord(c) for c in _SPACES])
_LETTERS = frozenset(ascii_letters)
#: Stands between words whose ends could not be told otherwise.
_MARK = "\x01"
#: The mark, white space beyond ASCII, and characters that are white space to Python but not to the vocabularies; words with one are encoded apart.
_UNCLEAR = re.compile(r"[\x01\x1c-\x1f]|[^\S\x00-\x20]")
#: Words each Python worker keeps, and their length at most; other words are encoded anew for each call.
KEPT_WORDS, KEPT_LENGTH = 400_000, 64
#: A word is kept when it is met again, which this many places tell by its hash.
_PLACES = 1 << 22
_PER_CALL = 2_000


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._control = [t.content for t in self._tokenizer.get_added_tokens_decoder().values() if t.content]
        # A byte-level token is written with one character for each byte it stands for.
        tokens = map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size()))
        self._bytes = np.array([len(t.removesuffix("</w>")) for t in tokens])
        self._drops_space = self._bytes[self._ids(" a")].sum() == 1
        # Where blanks leave no ids, one more keeps words apart that have none in front.
        self._gap = " " if self._drops_space else ""
        mark = self._ids("a " + _MARK)[1:]
        self._mark_id, self._mark_bytes = mark[-1], 4 * (len(mark) - 1)
        self._stops = {c: self._ids(c).tobytes() for c in ".,"}
        self._known: dict[str, bytes] = {}
        self._met = bytearray(_PLACES)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _encode_by_length(self, words: list[str]) -> dict[str, bytes] | None:
        """Encode words in one go and cut the ids where each word's bytes end; None if normalisation changed their lengths."""
        text = self._gap.join(words)
        ids, written = self._ids(text), words
        if self._tokenizer.normalizer and not text.isascii():
            if not is_normalized("NFC", text):
                return None
            written = map(str.lower, written)
        if self._drops_space:
            written = map(str.lstrip, written)
        ends = np.cumsum(np.fromiter(map(len, written if text.isascii() else map(str.encode, written)), np.int64, len(words)))
        reached = np.cumsum(self._bytes[ids])
        last = np.searchsorted(reached, ends)
        if reached[-1] != ends[-1] or (reached[last] != ends).any():
            return None
        raw, cuts = ids.tobytes(), (4 * (last + 1)).tolist()
        return {w: raw[a:b] for w, a, b in zip(words, [0, *cuts], cuts)}

    def _encode_by_mark(self, words: list[str]) -> dict[str, bytes]:
        """Encode words in one go with a mark after each."""
        ids = self._ids("".join(f"{self._gap}{w} {_MARK}" for w in words))
        raw, ends = ids.tobytes(), (4 * np.flatnonzero(ids == self._mark_id)).tolist()
        return {w: raw[a:b] for w, a, b in zip(words, [0, *(e + 4 for e in ends)], (e - self._mark_bytes for e in ends))}

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of different words, and of some of them without their last character."""
        # A full stop or comma right after a letter is always a token of its own.
        stopped = [w for w in words if w[-1] in self._stops and w[-2:-1] in _LETTERS]
        needed = {*words}.difference(stopped)
        needed.update(s for w in stopped if (s := w[:-1]) not in self._known)
        plain = [w for w in needed if (self._drops_space or w[0] in _SPACES) and w[-1] not in _SPACES]
        if _UNCLEAR.search("".join(plain)):
            plain = [w for w in plain if not _UNCLEAR.search(w)]
        out = {w: self._ids(w).tobytes() for w in needed.difference(plain)}
        for i in range(0, len(plain), _PER_CALL):
            some = plain[i : i + _PER_CALL]
            out |= self._encode_by_length(some) or self._encode_by_mark(some)
        for w in stopped:
            stem = w[:-1]
            out[w] = (out[stem] if stem in out else self._known[stem]) + self._stops[w[-1]]
        return out

    def _keep(self, words: dict[str, bytes]) -> None:
        for w, ids in words.items():
            place = hash(w) % _PLACES
            if not self._met[place]:
                self._met[place] = 1
            elif len(w) <= KEPT_LENGTH:
                self._known[w] = ids

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """The ids of each text as bytes; null counts as empty."""
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())
        data, offsets = text_buffers(texts)
        if not len(data):
            return [b""] * len(texts)
        space = _IS_SPACE[data]
        begins = np.append(True, space[1:] & ~space[:-1])
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.large_string(), len(starts), buffers).dictionary_encode()
        words = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self._known.get, words))
        fresh = self._encode_words([w for w, ids in zip(words, found) if ids is None])
        found = [fresh[w] if ids is None else ids for w, ids in zip(words, found)]
        if len(self._known) < KEPT_WORDS:
            self._keep(fresh)
        encoded = pa.array(found, pa.large_binary()).take(pieces.indices)
        ends = np.frombuffer(encoded.buffers()[1], np.int64)[np.searchsorted(starts, offsets)].tolist()
        raw = memoryview(encoded.buffers()[2] or b"")
        out = [bytes(raw[a:b]) for a, b in zip(ends, ends[1:])]
        # White space beyond ASCII may go on in the next word.
        open_ = [not w[-1].isascii() and w[-1].isspace() for w in words]
        whole = np.zeros(len(texts), bool)
        if any(open_):
            at = starts[np.array(open_)[pieces.indices.to_numpy()]]
            whole[np.searchsorted(offsets, at, "right") - 1] = True
        for c in self._control:
            whole |= pc.fill_null(pc.match_substring(texts, c), False).to_numpy(zero_copy_only=False)
        for i in np.flatnonzero(whole).tolist():
            out[i] = self._ids(texts[i].as_py()).tobytes()
        return out


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Encoder:
    """One encoder per Python worker and vocabulary.

    vocabulary is a path, or the name of a file in the folder that TOKENIZER_DIR names in this process.
    """
    return Encoder(os.path.join(os.environ.get("TOKENIZER_DIR", ""), vocabulary))

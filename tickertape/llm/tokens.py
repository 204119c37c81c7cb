"""Token ids of whole texts, encoded word by word.

The vocabulary never joins characters across white space, nor letters with digits or signs, so a
text's ids are the ids of such parts in a row.  Most parts of a corpus repeat: each is encoded
once in a worker, and Arrow lays the ids out by text.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END_OF_TEXT = 2
_ID_BYTES = 4
# Parts kept in a worker, about 200 bytes each: as many new ones, and those that were in use when the last as many filled up.
_KEPT_PARTS = 150_000
# Bytes of the texts whose words are looked up together.
_HELD_BYTES = 1_000_000
# New parts that are encoded as one text.
_TOGETHER = 200
# Kinds of characters.  Odd ones may be changed, or cut in another way, by the vocabulary's own rules.
_ODD, _SPACE, _LETTER, _NUMBER, _SIGN = range(5)
_CHARACTERS = 0x3000  # the first code point whose characters all count as odd


class WordEncoder:
    """Encodes texts with a lower-casing word vocabulary of the tokenizers library."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.full = Tokenizer.from_file(path)
        # For words without odd characters, splitting at spaces is enough once they are cut in parts.  Many go in
        # one text, as the last token of each is marked as such.
        self.plain = Tokenizer(self.full.model)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.full.get_vocab()
        self.ends_part = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_part[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True
        self.kinds, self.lower = _characters()
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers; a null text has none."""
        held = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy()) // _HELD_BYTES
        for first, following in pairwise([0, *(np.flatnonzero(np.diff(held)) + 1).tolist(), len(texts)]):
            if first < following:
                yield from self._encode(texts.slice(first, following - first).cast(pa.string()).fill_null(""))

    def _encode(self, texts: pa.Array) -> Iterator[bytes]:
        words = pc.ascii_split_whitespace(texts)
        distinct = words.values.dictionary_encode()
        ends, data = _content(self._word_ids(distinct.dictionary).take(distinct.indices))
        return (data[a:b].tobytes() for a, b in pairwise(ends[words.offsets.to_numpy()].tolist()))

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """The ids of each word."""
        parts, firsts, odd = self._parts(words)
        distinct = parts.dictionary_encode()
        names = distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(names, {names[i] for i in distinct.indices.take(pa.array(firsts[:-1][odd])).to_pylist()})
        ends, data = _content(pa.array([self.known[name] for name in names], pa.large_binary()).take(distinct.indices))
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(ends[firsts]), pa.py_buffer(data)])

    def _parts(self, words: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The lower-cased runs of letters, single digits and runs of signs of all words, where those of each word
        start, and which words are odd: these stay as they are."""
        text = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[0].as_py() + " "
        points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        known = np.minimum(points, _CHARACTERS)
        kinds = self.kinds[known]
        ends = np.flatnonzero(kinds == _SPACE) + 1
        starts = np.append(0, ends[:-1])
        strange = kinds == _ODD
        strange[1:] |= (points[:-1] == ord("<")) & (points[1:] == ord("|"))  # a special token may start here
        odd = np.logical_or.reduceat(strange, starts)
        kept = np.repeat(odd, ends - starts)
        before, after = kinds[:-1], kinds[1:]
        cuts = 1 + np.flatnonzero(((before != after) | (after == _NUMBER)) & (before != _SPACE) & (after != _SPACE) & ~kept[1:])
        cut = np.insert(np.where(kept, points, self.lower[known]), cuts, ord(" "))[:-1]
        parts = pc.split_pattern(pa.array([cut.astype("<u4").tobytes().decode("utf-32-le")]), " ").values
        firsts = np.arange(len(words) + 1) + np.searchsorted(cuts, np.append(starts, len(points)))
        return parts, firsts, odd

    def _learn(self, parts: list[str], odd: set[str]) -> None:
        """Makes the ids of all `parts` known; those in `odd` are whole words for the vocabulary's own rules."""
        if len(self.known) > _KEPT_PARTS:
            self.older, self.known = self.known, {}
        missing = [part for part in parts if part not in self.known]
        self.known.update((part, self.older[part]) for part in missing if part in self.older)
        self.known[""] = b""
        missing = [part for part in missing if part not in self.known]
        new = [part for part in missing if part not in odd]
        if new:
            texts = [" ".join(new[at:at + _TOGETHER]) for at in range(0, len(new), _TOGETHER)]
            found = self.plain.encode_batch_fast(texts, add_special_tokens=False)
            ids = np.concatenate([np.array(encoding.ids, "<u4") for encoding in found])
            ends = (_ID_BYTES * (np.flatnonzero(self.ends_part[ids]) + 1)).tolist()
            data = ids.tobytes()
            self.known.update(zip(new, (data[a:b] for a, b in pairwise([0, *ends])), strict=True))
        others = [part for part in missing if part in odd]
        found = self.full.encode_batch_fast(others, add_special_tokens=False) if others else []
        self.known.update(zip(others, (np.array(encoding.ids, "<u4").tobytes() for encoding in found), strict=True))


def _characters() -> tuple[np.ndarray, np.ndarray]:
    """Kind and lower case of every character below `_CHARACTERS`, and last those of all others."""
    kinds, lower = np.full(_CHARACTERS + 1, _ODD, np.uint8), np.arange(_CHARACTERS + 1, dtype="<u4")
    for point in range(_CHARACTERS):
        low = chr(point).lower()
        # Korean letters from U+1100 join into syllables.
        if len(low) == 1 and ord(low) < _CHARACTERS and unicodedata.is_normalized("NFC", chr(point)) and not 0x1100 <= point < 0x1200:
            kinds[point] = {"L": _LETTER, "N": _NUMBER, "P": _SIGN, "S": _SIGN}.get(unicodedata.category(low)[0], _ODD)
            lower[point] = ord(low)
    kinds[ord(" ")], kinds[ord("'")] = _SPACE, _ODD  # an apostrophe may start an English ending
    return kinds, lower


def _content(values: pa.Array) -> tuple[np.ndarray, memoryview]:
    """Where the values of a large binary array start and end in its bytes, and these bytes."""
    _, ends, data = values.buffers()
    return np.frombuffer(ends, np.int64)[values.offset:values.offset + len(values) + 1], memoryview(data or b"")

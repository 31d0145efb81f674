"""Encode texts piece by piece: numpy finds repeated pieces, only new ones are encoded."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex

from tidystar.llm.text_arrays import byte_table, hash_spans, text_slices

#: The split pattern of the byte-level vocabularies; each match is encoded on its own.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 2 << 20
#: Memoised strings per worker and generation; forgetting one changes no result.
MEMO_SIZE = 250_000
_split = regex.compile(SPLIT_PATTERN)
_SPACE = 32
_WHITE = np.isin(np.arange(256), [*range(9, 14), *range(28, 33)])
_ASCII_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
#: Second bytes of the letters from U+00C0 to U+00FF, whose first byte is 0xC3.
_LATIN_LETTER = np.isin(np.arange(256), [x for x in range(128, 192) if x not in (0x97, 0xB7)])
_PUNCTUATION = np.isin(np.arange(256), list(b"!\"#$%&()*+,-./:;<=>?@[]^_`{|}~"))


def _packed(ids: Iterable[int]) -> bytes:
    return array("i", ids).tobytes()


class _Memo(dict):
    """A bounded memo of two generations: what is used again outlives the older one."""

    def __init__(self):
        super().__init__()
        self._older: dict = {}

    def make_room(self) -> None:
        if len(self) > MEMO_SIZE:
            self._older = dict(self)
            self.clear()

    def recall(self, wanted: list) -> list:
        """Bring wanted keys back from the older generation; return the unknown ones."""
        unknown = []
        for key in wanted:
            if key not in self:
                found = self._older.get(key)
                if found is None:
                    unknown.append(key)
                else:
                    self[key] = found
        return unknown


class PieceEncoder:
    """Token ids of whole texts from an encoder of single split-pattern matches.

    A space after a character that is not white space always starts a new match, and so does
    punctuation after a letter, so texts are cut there.  A single line break is a match.
    Texts with a space after white space beyond ASCII are cut by the pattern itself.
    ``encode_matches`` maps a list of matches to their ids.
    """

    def __init__(self, encode_matches: Callable[[list[str]], Iterable[Iterable[int]]]):
        self._encode_matches = encode_matches
        self._matches = _Memo()
        self._pieces = _Memo()
        self._table = byte_table(lower=False)

    def _learn_matches(self, wanted: Iterable[str]) -> None:
        new = self._matches.recall(list(set(wanted)))
        self._matches.update(zip(new, map(_packed, self._encode_matches(new))))

    def _learn_pieces(self, pieces: dict[int, str]) -> None:
        words = {k: piece for k, piece in pieces.items() if piece.removeprefix(" ").isalpha()}
        # A word is a match of its own, remembered as a piece only.
        self._pieces.update(zip(words, map(_packed, self._encode_matches(list(words.values())))))
        cut = {k: _split.findall(piece) for k, piece in pieces.items() if k not in words}
        self._learn_matches(m for matches in cut.values() for m in matches)
        for key, matches in cut.items():
            ids = b"".join([self._matches[m] for m in matches])
            last = pieces[key][-1]
            self._pieces[key] = (ids,) if last.isspace() and not last.isascii() else ids

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; null and empty texts have none."""
        for _, data, offsets in text_slices(texts, SLICE_BYTES):
            yield from self._encode_slice(data, offsets)

    def _encode_slice(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        if not len(data):
            return [np.zeros(0, np.int32)] * (len(offsets) - 1)
        self._pieces.make_room()
        self._matches.make_room()
        begins = _cuts(data)
        begins[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        keys, first, which = np.unique(hash_spans(data, starts, ends, self._table),
                                       return_index=True, return_inverse=True)
        keys = keys.tolist()
        if unknown := self._pieces.recall(keys):
            at = dict(zip(keys, first.tolist()))
            raw = data.tobytes()
            self._learn_pieces({k: raw[starts[at[k]]:ends[at[k]]].decode() for k in unknown})
        ids = list(map(self._pieces.__getitem__, keys))
        closes = np.zeros(len(ids), bool)
        for k in [k for k, x in enumerate(ids) if type(x) is tuple]:
            ids[k], closes[k] = ids[k][0], True
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        tokens = np.frombuffer(b"".join(ids), np.int32)
        # Copy the ids of each piece, in text order, to their place in the result.
        own = sizes[which]
        ends_at = np.cumsum(own)
        source = np.repeat((np.cumsum(sizes) - sizes)[which] - (ends_at - own), own)
        source += np.arange(len(source))
        values = tokens[source]
        text_starts = np.searchsorted(starts, offsets)
        borders = np.append(0, ends_at)[text_starts]
        result = [values[a:b] for a, b in zip(borders[:-1].tolist(), borders[1:].tolist())]
        wide = closes[which][:-1] & (data[starts[1:]] == _SPACE)
        for row in np.unique(np.searchsorted(text_starts, np.flatnonzero(wide), "right") - 1):
            matches = _split.findall(data[offsets[row]:offsets[row + 1]].tobytes().decode())
            self._learn_matches(matches)
            result[row] = np.frombuffer(b"".join([self._matches[m] for m in matches]), np.int32)
        return result


def _cuts(data: np.ndarray) -> np.ndarray:
    """Bytes at which a new match begins, if no white space beyond ASCII precedes a space."""
    begins = data == _SPACE
    begins[1:] &= ~_WHITE[data[:-1]]
    letter = _ASCII_LETTER[data]
    letter[1:] |= _LATIN_LETTER[data[1:]] & (data[:-1] == 0xC3)
    begins[1:] |= letter[:-1] & _PUNCTUATION[data[1:]]
    breaks = np.flatnonzero(data == 10)
    breaks = breaks[(breaks > 0) & (breaks < len(data) - 1)]
    # Other white space has a byte up to 32 or, beyond ASCII, is left to the pattern.
    alone = breaks[((letter | _PUNCTUATION[data])[breaks - 1]) & _ASCII_LETTER[data[breaks + 1]]]
    begins[alone] = True
    begins[alone + 1] = True
    return begins


def id_lists(encoded: list[np.ndarray]) -> pa.Array:
    """An Arrow list<int32> column from the encoded ids of each text."""
    offsets = np.zeros(len(encoded) + 1, np.int32)
    np.cumsum([len(x) for x in encoded], out=offsets[1:])
    values = np.concatenate(encoded) if encoded else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))

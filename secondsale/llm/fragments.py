"""Split texts into word-sized fragments so that a tokenizer only has to process the distinct ones."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from secondsale.llm.batches import to_binary_array, to_bytes_and_offsets

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@dataclass(frozen=True)
class Fragments:
    """Dictionary-encoded fragments. Text ``i`` is the concatenation of ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def at(
        cls, data: np.ndarray, text_offsets: np.ndarray, starts: np.ndarray
    ) -> "Fragments":
        encoded = to_binary_array(
            data, np.append(starts, len(data))
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, text_offsets),
        )


def split_into_fragments(texts: pa.Array, separable: np.ndarray) -> Fragments:
    """Split texts between adjacent bytes wherever ``separable[left byte, right byte]`` is true."""
    data, offsets = to_bytes_and_offsets(texts)
    is_start = np.ones(len(data) + 1, bool)
    is_start[1:-1] = separable.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    is_start[offsets] = True
    return Fragments.at(data, offsets, np.flatnonzero(is_start[:-1]))


def byte_level_words(texts: pa.Array) -> Fragments:
    r"""Pre-tokenize a chunk of texts with a vectorised equivalent of the standard byte-level BPE pattern::

        's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

    The texts must be valid UTF-8.
    """
    data, offsets = to_bytes_and_offsets(texts)
    char_starts = np.flatnonzero(data & 0xC0 != 0x80)
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    char_classes = _build_character_classes().take(chars)
    continues_text = np.ones(len(chars) + 1, bool)
    continues_text[np.searchsorted(char_starts, offsets)] = False

    is_start = ~continues_text
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    # Split off the last whitespace character before a word, and attach it to the word if it is a plain space.
    before_word = np.flatnonzero(
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & continues_text[1:-1]
    )
    is_start[before_word] = True
    is_start[before_word + 1] = chars[before_word] != ord(" ")

    apostrophes = np.flatnonzero((chars == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, 1):
            matches = matches[continues_text[matches + distance]]
            matches = matches[chars[matches + distance] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return Fragments.at(data, offsets, char_starts[np.flatnonzero(is_start[:-1])])


@cache
def _build_character_classes() -> np.ndarray:
    all_chars = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    char_classes = np.full(len(all_chars), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\p{White_Space}+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            char_classes[match.start() : match.end()] = char_class
    return char_classes

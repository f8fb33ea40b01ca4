"""Encode text to token ids with a ``tokenizers`` file, for the packing and storage operators."""

import json
import string
from functools import lru_cache
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from secondsale.llm.arrays import lengths_to_offsets
from secondsale.llm.batches import to_binary_array, iter_chunks, to_bytes_and_offsets
from secondsale.llm.fragments import split_into_fragments

ID_TYPE = np.dtype("<u4")

# Limits the cache to about 100 MB per Python worker.
MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_BYTES = 40

# ``tokenizers`` uses about 100 bytes of memory per input byte in a single call.
_TOKENIZER_BATCH_BYTES = 128 << 10
_SEPARATOR = b"\x01"
_PROBE_TEXT = "Plain words, it's 1,024.5 \u00a0\n\n\tÉte\u0301 \u0301x ΟΔΟΣ.\r\n漢字 a..b <|endoftext|>, end. "


class TokenEncoder:
    """Encodes full texts as ``tokenizers`` does with ``add_special_tokens=False``, and appends ``end_id``.

    The tokenizer file is read once and serialised with the tasks.
    """

    def __init__(self, tokenizer_path: str, end_id: int) -> None:
        self._definition = Path(tokenizer_path).read_bytes()
        self._end_id = end_id

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the per-text offsets. Nulls are treated as empty texts."""
        ids, offsets = _get_tokenizer(self._definition).encode(texts)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )


class _CachingTokenizer:
    """Caches token ids per word for tokenizers with an end-of-word suffix, which encode words independently.

    Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, definition: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._separable = np.zeros((256, 256), bool)
        self._separable[:, list(b" \n")] = True
        self._separable[np.ix_(list(string.ascii_letters.encode()), list(b".,"))] = True
        self._divider, _ = self._by_text(pa.array([_SEPARATOR]))
        probe = pa.array([_PROBE_TEXT])
        can_encode_by_word = (
            json.loads(definition)["model"].get("end_of_word_suffix")
            and len(self._divider) == 1
            and np.array_equal(self._by_word(probe)[0], self._by_text(probe)[0])
        )
        self.encode = self._by_word if can_encode_by_word else self._by_text

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._library_ids(text or b"")
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return np.concatenate(encoded), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        fragments = split_into_fragments(texts, self._separable)
        words = fragments.distinct.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(map(self._known.get, words), object, len(words))
        cache_misses = np.flatnonzero(np.equal(encoded, None))
        encoded_chunks = map(
            self._encode_words,
            iter_chunks(fragments.distinct.take(cache_misses), _TOKENIZER_BATCH_BYTES),
        )
        encoded[cache_misses] = np.fromiter(
            chain.from_iterable(encoded_chunks), object, len(cache_misses)
        )
        self._remember(words[cache_misses], encoded[cache_misses])
        data, offsets = to_bytes_and_offsets(
            pa.array(encoded, pa.large_binary()).take(fragments.codes)
        )
        return data.view(ID_TYPE), offsets[fragments.bounds] // ID_TYPE.itemsize

    def _encode_words(self, words: pa.Array) -> list[bytes] | np.ndarray:
        """Encode the words in one call, joined by a rare token, since per-call overhead costs as much as a word."""
        words = words.to_numpy(zero_copy_only=False)
        ids = self._library_ids((b" %b " % _SEPARATOR).join(map(bytes.strip, words)))
        separator_indices = np.flatnonzero(ids == self._divider)
        if len(separator_indices) != len(words) - 1:
            return [self._library_ids(word).tobytes() for word in words]
        offsets = np.concatenate(
            [[0], np.append(separator_indices, len(ids)) - np.arange(len(words))]
        )
        return to_binary_array(np.delete(ids, separator_indices), offsets).to_numpy(
            zero_copy_only=False
        )

    def _remember(self, words: np.ndarray, encoded: np.ndarray) -> None:
        if len(self._known) > MAX_CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached early.
            for word in list(islice(reversed(self._known), len(self._known) // 4)):
                del self._known[word]
        self._known.update(
            entry
            for entry in zip(words, encoded)
            if len(entry[0]) <= MAX_CACHED_WORD_BYTES
        )

    def _library_ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)


_get_tokenizer = lru_cache(maxsize=1)(_CachingTokenizer)

"""Reference implementations of the operators, using brute force or the tokenizer libraries."""

import base64
import bisect
import itertools
import re
from collections.abc import Sequence
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from secondsale.llm.corpus import tokenizer_file
from secondsale.llm.queries import WORD_TOKENIZER

# Pre-tokenization regex used with the BPE rank files.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@cache
def rank_encoding(name: str) -> tiktoken.Encoding:
    with open(tokenizer_file(name), "rb") as rank_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }
    return tiktoken.Encoding(
        name, pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def reference_token_ids(
    text: str | None, eos_id: int, name: str = WORD_TOKENIZER
) -> list[int]:
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]


def packed(token_ids: Sequence[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def near_duplicate_groups(docs: Sequence[tuple], shingle_size: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in docs}
    group_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in itertools.combinations(shingle_sets, 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 80 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            min_id, max_id = sorted((group_ids[a], group_ids[b]))
            group_ids = {
                doc_id: min_id if group_id == max_id else group_id
                for doc_id, group_id in group_ids.items()
            }
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            group_ids[doc_id],
            group_ids[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    ]


def repeated_spans(
    docs: Sequence[tuple], min_bytes: int
) -> dict[int, list[tuple[int, int]]]:
    seen_windows, spans = set(), {}
    for doc_id, text in sorted(docs):
        text_bytes = (text or "").encode()
        duplicate_mask = bytearray(len(text_bytes))
        for start in range(len(text_bytes) - min_bytes + 1):
            if (window := text_bytes[start : start + min_bytes]) in seen_windows:
                duplicate_mask[start : start + min_bytes] = b"x" * min_bytes
            seen_windows.add(window)
        spans[doc_id] = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
    return spans


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> int:
    """Return the number of sequences used by sequential best-fit-decreasing bin packing."""
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def top_k(
    vectors: dict[int, Sequence], query_ids: Sequence[int], k: int
) -> list[tuple]:
    hits = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        hits += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return hits

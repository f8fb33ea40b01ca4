"""Count SentencePiece tokens without encoding most of the text.

Before the job starts, each vocabulary entry is encoded on its own. Entries that encode to a single
token are *whole tokens*. Tasks split texts into pre-tokens at boundaries that no vocabulary piece
spans, count 1 for each whole token, and run BPE merges only on the remaining distinct pre-tokens.
"""

import string
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, make_valid_utf8, replace, when
from sentencepiece import SentencePieceProcessor

from secondsale.llm.arrays import row_sums
from secondsale.llm.batches import map_texts
from secondsale.llm.columns import text_or_empty
from secondsale.llm.fragments import split_into_fragments

SPACE_MARK = "▁"
_CHUNK_BYTES = 4 << 20


def count_tokens(
    docs: DataFrame, model_path: str, text: str = "text", output: str = "n_tokens"
) -> DataFrame:
    """Add the ``sentencepiece`` token count of each full text, excluding BOS and EOS tokens.

    Null and empty texts count as 0. Each row is counted independently, including duplicates. Other columns
    pass through, except that an existing ``output`` column is replaced. Requires no shuffle.
    """
    return docs.withColumn(
        output, TokenCounter.prove(model_path).column(text_or_empty(text))
    )


@dataclass(frozen=True)
class TokenCounter:
    model: bytes
    separable: np.ndarray
    whole_tokens: pa.Array

    @classmethod
    def prove(cls, model_path: str) -> "TokenCounter":
        """Precompute whole tokens and safe splits. The model must use byte fallback and must not normalise text."""
        model = Path(model_path).read_bytes()
        processor = SentencePieceProcessor(model_proto=model)
        normal_pieces = [
            processor.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode()
            for piece_id in range(len(processor))
            if not (
                processor.is_byte(piece_id)
                or processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
            )
        ]
        probe = " Ａﬁ  é\t \n"
        preserves_text = processor.normalize(probe) == f" {probe}".replace(
            " ", SPACE_MARK
        )
        isolates_newlines = processor.is_byte(
            processor.encode("\n")[-1]
        ) and b"\n" not in b"".join(normal_pieces)
        if not (preserves_text and isolates_newlines):
            raise ValueError(
                f"{model_path} normalises text or merges line feeds, so pre-tokens don't add up"
            )
        is_whole_token = _count_tokens_per_pre_token(processor, normal_pieces) == 1
        return cls(
            model,
            _find_safe_splits(normal_pieces),
            pa.array(normal_pieces).filter(is_whole_token),
        )

    def column(self, text: Column) -> Column:
        # SentencePiece treats its whitespace marker as a space, and prepends one to every non-empty text.
        prefixed = concat(
            lit(" "), replace(make_valid_utf8(text), lit(SPACE_MARK), lit(" "))
        )
        return map_texts(when(text != "", prefixed), self._count, "long", _CHUNK_BYTES)

    def _count(self, texts: pa.Array) -> pa.Array:
        pre_tokens = split_into_fragments(texts, self.separable)
        needs_encoding = ~pc.is_in(pre_tokens.distinct, self.whole_tokens).to_numpy(
            zero_copy_only=False
        )
        counts = np.ones(len(needs_encoding), np.int64)
        to_encode = pre_tokens.distinct.filter(needs_encoding).to_numpy(
            zero_copy_only=False
        )
        counts[needs_encoding] = _count_tokens_per_pre_token(self._processor, to_encode)
        return pa.array(row_sums(counts[pre_tokens.codes], pre_tokens.bounds))

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)


def _count_tokens_per_pre_token(
    processor: SentencePieceProcessor, pre_tokens: list[bytes] | np.ndarray
) -> np.ndarray:
    """Count each pre-token's tokens as if it were mid-text. A newline isolates it from the dummy prefix space."""
    encoded = processor.encode(
        ["\n", *("\n" + pre_token.decode() for pre_token in pre_tokens)], num_threads=1
    )
    counts = np.fromiter(map(len, encoded), np.int64)
    return counts[1:] - counts[0]


def _find_safe_splits(pieces: list[bytes]) -> np.ndarray:
    """Allow splits before spaces and punctuation and around newlines, except for byte pairs found inside a piece."""
    separable = np.zeros((256, 256), bool)
    separable[:, list(f" \n{string.punctuation}".encode())] = True
    separable[ord("\n")] = True
    for left, right in {pair for piece in pieces for pair in zip(piece, piece[1:])}:
        separable[left, right] = False
    return separable

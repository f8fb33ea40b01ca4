"""Small test corpora. All texts, addresses and vectors are synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}
TEXT_SCHEMA = "doc_id long, text string"

SYLLABLES = {
    "en": ["th", "he", "in", "er", "an", "ed", "sh", "ly", "wh", "ing", "ou"],
    "de": ["sch", "ung", "ein", "ver", "ä", "ö", "ü", "tz", "pf", "keit", "er"],
    "fr": ["é", "è", "eau", "oi", "que", "aux", "ç", "elle", "ment", "ou", "an"],
}

# Edge cases: blank text, unusual whitespace, combining marks, control characters and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  leading  and   trailing  ",
    "it's I'll 'em ''s x'RE 'll've 9's",
    "tabs\tand\r\nlines\n\n\nend;\r\n",
    "no\u00a0break\u2003em\u3000wide\u0085next\x1cfile \u00a0 x",
    "e\u0301 \u0301mark É İ ΟΔΟΣ ß ﬁ",
    "漢字かな交じり文。한국어 👩\u200d👩\u200d👧 \U0010ffff",
    "nul\x00byte \x01 a\x01b \x01\x01 \x7f \ufffd",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> <s></s> <unk> <0x0A> ▁ ▁▁x▁",
    "1234567890 ½ ²³ 3.14, 1,000... a.,b",
    "a" * 3001 + " " + "ab" * 700 + " " * 150 + "=" * 333,
]


def random_text(rng: random.Random, n_words: int, language: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_documents() -> list[tuple]:
    """Build documents with sparse IDs: edge cases, shared lines and passages, exact and near duplicates, and one long text."""
    rng = random.Random(1)
    passage = random_text(rng, 60)
    footer = random_text(rng, 6)
    texts = [(text, None) for text in EDGE_CASE_TEXTS]
    for index in range(60):
        language = list(SYLLABLES)[index % 3]
        lines = [random_text(rng, rng.randint(20, 90), language) for _ in range(3)]
        lines += [footer] * (index % 2) + [f"{index} {passage}"] * (index % 15 == 0)
        texts.append(("\n".join(lines), language))
    texts += [
        texts[20],
        texts[20],
        (texts[21][0].upper(), "en"),
        (apply_random_edits(rng, texts[24][0], 2), "en"),
    ]
    texts.append((random_text(rng, 30_000), "en"))
    doc_ids = rng.sample([*range(-3, 200), 2**40, 2**62], len(texts))
    return [
        (
            doc_id,
            text,
            language,
            f"site{index % 13}" if index % 17 else None,
            text and len(text) or None,
        )
        for index, (doc_id, (text, language)) in enumerate(zip(doc_ids, texts))
    ]


def edge_case_embeddings() -> list[tuple]:
    """Build random embeddings with a large duplicate group, and invalid vectors at both query and non-query IDs."""
    vectors = np.random.default_rng(2).normal(0, 0.3, (300, 8)).tolist()
    vectors[100:160] = [vectors[100]] * 60
    for index, invalid_vector in enumerate(
        [None, [0.0] * 8, [None] * 8, [np.nan] * 8, [np.inf] + [1.0] * 7]
    ):
        vectors[20 * index] = vectors[20 * index + 1] = invalid_vector
    return list(enumerate(vectors))


def write_corpus(path: Path, **tables: Sequence[tuple]) -> str:
    """Write a corpus directory. Omitted tables are written empty."""
    for name, table_schema in SCHEMAS.items():
        rows = [dict(zip(table_schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, table_schema), path / f"{name}.parquet"
        )
    return str(path)


def read_texts(data_dir: str) -> list[tuple[int, str]]:
    """Return (doc_id, text) pairs sorted by ID, replacing null texts with empty strings."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return sorted(
        (doc_id, text or "")
        for doc_id, text in zip(table["doc_id"].to_pylist(), table["text"].to_pylist())
    )

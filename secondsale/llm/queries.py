"""Predefined jobs for a corpus directory. Each applies one operator to full tables with its standard settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from secondsale.llm import byte_bpe
from secondsale.llm.columns import text_or_empty
from secondsale.llm.corpus import Corpus, tokenizer_file
from secondsale.llm.exact_search import quantize, search_top_k
from secondsale.llm.graph_search import GraphIndex
from secondsale.llm.language_id import (
    UNDETERMINED,
    LanguageModel,
    extract_declared_language,
    identify_languages,
    extract_visible_text,
)
from secondsale.llm.line_dedup import remove_boilerplate
from secondsale.llm.near_dedup import near_duplicate_groups
from secondsale.llm.packing import split_into_pieces, pack_best_fit
from secondsale.llm.suffix_dedup import find_repeats, remaining_bytes
from secondsale.llm.token_counts import count_tokens
from secondsale.llm.token_ids import TokenEncoder
from secondsale.llm.token_store import TokenStore
from secondsale.sources.scratch import output_folder

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

CONTEXT_TOKENS = 4096
N_NEIGHBOURS = 20
QUERY_STRIDE = 20


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents (two-word shingles, similarity threshold 0.8) and flag the ones to keep."""
    return near_duplicate_groups(
        Corpus(spark, data_dir).documents, shingle_words=2, threshold=0.8
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of the token ids and the decoded bytes."""
    tokenizer = byte_bpe.ByteBpe(tokenizer_file(BYTE_RANKS, tokenizer_dir))
    token_ids = col("token_ids")
    id_bytes = [
        token_id.to_bytes(4, "little") for token_id in range(len(tokenizer.pieces))
    ]
    return byte_bpe.encode(_read_texts(spark, data_dir), tokenizer).select(
        "doc_id",
        size(token_ids).cast("long").alias("n_tokens"),
        sha2(byte_bpe.concat_token_bytes(token_ids, id_bytes), 256).alias("ids_sha256"),
        sha2(tokenizer.decode(token_ids), 256).alias("decoded_sha256"),
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 4,096-token sequences and return each piece's position and token id checksum."""
    encoder = TokenEncoder(tokenizer_file(WORD_TOKENIZER, tokenizer_dir), end_id=1)
    pieces = split_into_pieces(
        Corpus(spark, data_dir).documents, encoder, CONTEXT_TOKENS
    )
    return pack_best_fit(_with_checksum(pieces), CONTEXT_TOKENS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by previously seen 100-byte substrings, and hash the remaining bytes."""
    repeats = col("repeats")
    n_removed = aggregate(
        repeats, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return find_repeats(_read_texts(spark, data_dir), min_bytes=100).select(
        "doc_id",
        _n_bytes(),
        n_removed.alias("n_removed"),
        size(repeats).cast("long").alias("n_spans"),
        sha2(remaining_bytes(col("text"), repeats), 256).alias("kept_sha256"),
    )


def wavelet_token_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Store all token ids in wavelet matrices, then read back each document's start offset, length and checksum."""
    encoder = TokenEncoder(tokenizer_file(WORD_TOKENIZER, tokenizer_dir), end_id=2)
    store = TokenStore(output_folder(spark, output_dir)).write(
        Corpus(spark, data_dir).documents, encoder
    )
    return _with_checksum(store.documents())


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other embeddings by inner product for every 20th id, after quantising in steps of 1/64."""
    vectors = Corpus(spark, data_dir).embeddings.select(
        "vec_id", quantize(col("embedding"), 64).alias("embedding")
    )
    return search_top_k(vectors, _select_query_vectors(vectors), N_NEIGHBOURS)


def graph_neighbours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index all embeddings in pruned graphs and find the 20 nearest neighbours of every 20th id, excluding itself."""
    vectors = Corpus(spark, data_dir).embeddings
    return (
        GraphIndex(output_folder(spark, output_dir))
        .build(vectors)
        .search(_select_query_vectors(vectors), N_NEIGHBOURS)
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and raw page, setting ``kept`` if it is one of the corpus languages.

    Each row has either a ``doc_id`` or a ``page_id``. Markup and URL are extra signals for pages, and the source
    is one for documents. Document labels are used only to train the text model.
    """
    corpus = Corpus(spark, data_dir)
    html = col("html")
    documents = corpus.documents.select(
        "doc_id", "text", col("source").alias("address")
    )
    pages = corpus.pages.select(
        "page_id",
        extract_visible_text(html).alias("text"),
        col("url").alias("address"),
        extract_declared_language(html).alias("tag"),
    )
    combined = documents.unionByName(pages, allowMissingColumns=True)
    predictions = identify_languages(
        combined, LanguageModel.fit(corpus.documents), address="address", declared="tag"
    )
    is_known = col("language") != UNDETERMINED
    return predictions.select(
        "doc_id", "page_id", "language", "confidence", is_known.alias("kept")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and SentencePiece tokens per document, and flag documents over the 4,096-token context limit."""
    counted = count_tokens(
        _read_texts(spark, data_dir), tokenizer_file(PIECE_MODEL, tokenizer_dir)
    )
    return counted.select(
        "doc_id",
        _n_bytes(),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines, those found in ten or more sources, from every document."""
    cleaned = remove_boilerplate(Corpus(spark, data_dir).documents)
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).documents.select("doc_id", "text")


def _n_bytes() -> Column:
    return octet_length(text_or_empty("text")).cast("long").alias("n_bytes")


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")


def _select_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(col("vec_id") % QUERY_STRIDE == 0)

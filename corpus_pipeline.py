"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages
except the last preserve the input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from secondsale.llm.corpus import Corpus, tokenizer_file
from secondsale.llm.language_id import UNDETERMINED, LanguageModel, identify_languages
from secondsale.llm.line_dedup import remove_boilerplate
from secondsale.llm.near_dedup import drop_near_duplicates
from secondsale.llm.packing import split_into_pieces, pack_best_fit
from secondsale.llm.queries import CONTEXT_TOKENS, WORD_TOKENIZER
from secondsale.llm.suffix_dedup import remove_repeats
from secondsale.llm.token_ids import TokenEncoder
from secondsale.sources.scratch import scratch_folder

END_OF_DOCUMENT = 1


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the detected language and drop undetermined documents, including null and empty texts.

    The model is fitted on a bounded sample of the existing labels. If there are none, the input is returned unchanged.
    """
    model = LanguageModel.fit(docs)
    if not model.languages:
        return docs
    identified = identify_languages(docs, model, language="lang", confidence=None)
    return identified.filter(col("lang") != UNDETERMINED)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, keeping the first occurrence of a widely copied article.

    Documents with no remaining text are dropped.
    """
    return _filter_nonblank_docs(
        remove_boilerplate(docs, count=None, keep_originals=True)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster and drop duplicate rows. Rows with a null id are kept."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each 100-byte substring. Documents with no remaining text are dropped."""
    return _filter_nonblank_docs(remove_repeats(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk with its token ids, sequence and offset in that sequence."""
    encoder = TokenEncoder(tokenizer_file(WORD_TOKENIZER), END_OF_DOCUMENT)
    return pack_best_fit(
        split_into_pieces(docs, encoder, CONTEXT_TOKENS), CONTEXT_TOKENS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_per_group),
    ("suffix_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage's output is written to shared storage and read back."""
    docs = Corpus(spark, sf_dir).documents
    folder = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = folder.save(name, stage(spark, docs, sf_dir))
    return docs


def _filter_nonblank_docs(docs: DataFrame) -> DataFrame:
    return docs.filter(col("text").rlike(r"\S")).withColumn(
        "n_chars", length("text").cast("long")
    )

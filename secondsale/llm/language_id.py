"""Identify document languages by combining four signals with Bayes' rule::

    P(language | all) ~ P(text | language) P(declared | language) P(country suffix | language) P(language | host)

The text likelihood comes from a character trigram model. The host prior is estimated from the corpus:
text-only predictions are aggregated by host, domain, suffix and globally, and each level is smoothed towards
its parent. The likelihood dominates for long texts, while the prior and metadata decide short ones.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    create_map,
    desc,
    greatest,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from secondsale.llm.arrays import row_sums
from secondsale.llm.batches import (
    iter_chunks,
    to_list_array,
    map_texts,
    to_bytes_and_offsets,
)
from secondsale.llm.columns import let, pack_columns, unpack_columns
from secondsale.llm.shipping import ship_package
from secondsale.operators.joins import lookup_join
from secondsale.operators.ordered import top_k_per_group
from secondsale.sources.scratch import materialize

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 1_000
MAX_LANGUAGES = 256
MIN_CONFIDENCE = 0.5
# Likelihood ratios in favour of a language that matches the declared tag or the country suffix.
DECLARED_ODDS = 20.0
SUFFIX_ODDS = 5.0
# Weight of the parent level's prior, as a pseudo-count of documents.
SMOOTHING = 10.0

# Country-code top-level domains where each language is widely used.
COUNTRY_SUFFIXES = {
    "de": ("at", "ch", "de", "li"),
    "en": ("au", "ca", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe", "uy"),
    "fr": ("be", "ca", "ch", "fr", "lu"),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("be", "nl"),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("by", "ru"),
    "zh": ("cn", "hk", "tw"),
}

_TRIGRAM_BITS = 16
_NO_TRIGRAM = 0
_MIN_NOVELTY = 0.01
_LEVELS = ["suffix", "domain", "host"]
# Lowercase ASCII letters, leave non-ASCII bytes unchanged, and map everything else to a space.
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class LanguageModel:
    """Trigram model. ``log_odds[language, trigram]`` is relative to a uniform baseline, the undetermined class."""

    languages: Sequence[str]
    log_odds: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        text: str = "text",
        label: str = "lang",
        sample_per_language: int = SAMPLE_PER_LANGUAGE,
        max_languages: int = MAX_LANGUAGES,
    ) -> "LanguageModel":
        """Train on the ``max_languages`` most frequent labels, using up to ``sample_per_language`` full texts each.

        Sampling is based on a hash of the text. Rows with a null or undetermined label, or no text, are excluded.
        """
        ship_package(labelled_docs.sparkSession)
        rows = labelled_docs.select(
            col(label).cast("string").alias("lang"),
            col(text).cast("string").alias("text"),
        )
        rows = rows.filter((col("lang") != UNDETERMINED) & (col("text") != ""))
        n_docs = dict(
            rows.groupBy("lang")
            .count()
            .orderBy(desc("count"), "lang")
            .take(max_languages)
        )
        languages = sorted(n_docs)
        counts = np.zeros((len(languages), 1 << _TRIGRAM_BITS))
        if languages:
            # Downsample first so that only about twice the sample size is shuffled.
            rates = create_map(
                *[
                    lit(x)
                    for lang in n_docs
                    for x in (lang, 2 * sample_per_language / n_docs[lang])
                ]
            )
            sample_key = pmod(xxhash64("text"), lit(1 << 53)) / (1 << 53)
            sample = top_k_per_group(
                rows.filter(sample_key < rates[col("lang")]),
                ["lang"],
                [sample_key],
                sample_per_language,
            )
            partial_counts = sample.mapInArrow(
                _count_trigrams, "lang string, trigram long, n long"
            )
            totals = (
                partial_counts.groupBy("lang", "trigram")
                .agg(F.sum("n").alias("n"))
                .toArrow()
            )
            language_idx = pc.index_in(totals["lang"], pa.array(languages)).to_numpy()
            counts[language_idx, totals["trigram"].to_numpy()] = totals["n"].to_numpy()
        return cls(languages, _smoothed_log_odds(counts))

    @property
    def classes(self) -> list[str]:
        return [*self.languages, UNDETERMINED]

    def likelihoods(self, text: Column) -> Column:
        """Return the full text's class likelihoods, normalized to sum to 1. Text with no letters is undetermined."""
        return map_texts(text, self._likelihoods, "array<double>", 256 << 10)

    def _likelihoods(self, texts: pa.Array) -> pa.Array:
        trigrams, offsets = _hash_trigrams(texts)
        # Divide by 3 because overlapping trigrams count each letter three times.
        language_scores = [
            row_sums(log_odds.take(trigrams), offsets, np.float64) / 3
            for log_odds in self.log_odds
        ]
        log_scores = np.column_stack([*language_scores, np.zeros(len(texts))])
        log_scores[row_sums(trigrams, offsets) == 0, :-1] = -np.inf
        scaled = np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
        return to_list_array(
            (scaled / scaled.sum(axis=1, keepdims=True)).ravel(),
            log_scores.shape[1] * np.arange(len(offsets)),
        )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    address: str | None = "source",
    declared: str | None = None,
    min_confidence: float = MIN_CONFIDENCE,
    language: str = "language",
    confidence: str | None = "confidence",
) -> DataFrame:
    """Add each row's most probable ``language`` and, if ``confidence`` is set, its posterior probability.

    The ``address`` column holds a URL, host or source name, and ``declared`` a language tag such as ``en-GB``.
    Rows without an address are treated as one host, and missing tags are ignored. The language is ``und`` if the
    text is null, has no letters, matches no known language, or scores below ``min_confidence``. Ties are broken
    alphabetically. Every row, including duplicates, is returned and contributes to the prior for other rows on its
    host. Output columns overwrite existing columns of the same name; all others pass through.
    """
    null_string = lit(None).cast("string")
    host = _extract_host(col(address) if address else null_string)
    tag = col(declared) if declared else null_string
    likelihoods = model.likelihoods(col(text))
    priors = materialize(
        _compute_host_priors(
            docs.select(host.alias("host"), likelihoods.alias("votes")),
            len(model.classes),
        )
    )
    rows = pack_columns(
        docs,
        host=xxhash64(host),
        country=_extract_suffix(host),
        declared=regexp_extract(lower(tag), "[a-z]+", 0),
        likelihoods=likelihoods,
    )

    def compute_hint_odds(lang: str) -> Column:
        is_declared = col("declared") == lang
        matches_country = col("country").isin(*COUNTRY_SUFFIXES.get(lang, ()))
        return when(is_declared, DECLARED_ODDS).otherwise(1.0) * when(
            matches_country, SUFFIX_ODDS
        ).otherwise(1.0)

    prior = _leave_one_out_mean(col("host_votes"), col("likelihoods"), col("prior"))
    hint_odds = array(*map(compute_hint_odds, model.classes))
    joint = zip_with(
        zip_with("likelihoods", prior, lambda a, b: a * b),
        hint_odds,
        lambda a, b: a * b,
    )
    posterior = array_max("joint") / _array_sum(col("joint"))
    prediction = lit(model.classes)[array_position("joint", array_max("joint")) - 1]
    return unpack_columns(
        lookup_join(rows, priors, ["host"]).select("row", joint.alias("joint")),
        {
            language: when(posterior >= min_confidence, prediction).otherwise(
                UNDETERMINED
            ),
            confidence: posterior,
        },
    )


def extract_declared_language(html: Column) -> Column:
    """Extract the ``lang`` attribute of the ``html`` element, or null if it is missing."""
    return nullif(
        regexp_extract(
            html, r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z][\w-]*)""", 1
        ),
        lit(""),
    )


def extract_visible_text(html: Column) -> Column:
    """Extract a page's text, stripping markup and site boilerplate, which may be in another language.

    Menus and footers are always removed. If the page has ``main`` or ``article`` elements, only those are kept.
    """
    element_tail = r"\b.*?(?:</\1\s*>|\z)"
    cleaned = regexp_replace(
        html,
        rf"(?is)<(script|style|nav|aside|footer){element_tail}|<!--.*?(?:-->|\z)",
        " ",
    )
    content = array_join(
        regexp_extract_all(cleaned, lit(f"(?is)<(main|article){element_tail}"), 0), " "
    )
    return regexp_replace(
        coalesce(nullif(content, lit("")), cleaned), r"<[^<>]*>|&#?\w+;", " "
    )


def _extract_host(address: Column) -> Column:
    return regexp_extract(
        lower(trim(address)),
        r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)",
        1,
    )


def _extract_suffix(host: Column) -> Column:
    return regexp_extract(host, r"\.([^.]+)$", 1)


def _compute_host_priors(votes: DataFrame, n_classes: int) -> DataFrame:
    """Return the vote totals for each hashed ``host`` and a ``prior`` estimated from all other hosts."""

    def sum_votes(
        df: DataFrame, keys: Sequence[str], input_col: str, output_col: str
    ) -> DataFrame:
        return df.groupBy(*keys).agg(
            array(*[F.sum(col(input_col)[i]) for i in range(n_classes)]).alias(
                output_col
            )
        )

    host = col("host")
    level_keys = dict(
        zip(
            _LEVELS,
            map(
                xxhash64, (_extract_suffix(host), substring_index(host, ".", -2), host)
            ),
        )
    )
    hosts = materialize(
        sum_votes(votes, ["host"], "votes", "host_votes").withColumns(level_keys)
    )
    global_votes = [
        total or 0.0
        for total in sum_votes(hosts, [], "host_votes", "votes").first().votes
    ]

    priors = hosts.withColumn("prior", lit([1 / n_classes] * n_classes))
    parent_votes = lit(global_votes)
    for level in _LEVELS:
        if level != "host":
            priors = lookup_join(
                priors,
                sum_votes(hosts, [level], "host_votes", f"{level}_votes"),
                [level],
            )
        priors = priors.withColumn(
            "prior",
            _leave_one_out_mean(parent_votes, col(f"{level}_votes"), col("prior")),
        )
        parent_votes = col(f"{level}_votes")
    return priors.select("host", "host_votes", "prior")


def _leave_one_out_mean(
    group_votes: Column, own_votes: Column, prior: Column
) -> Column:
    """Compute a group's Dirichlet mean, excluding one member's own votes to avoid double counting."""
    other_votes = zip_with(
        group_votes, own_votes, lambda total, own: greatest(total - own, lit(0.0))
    )
    weights = zip_with(other_votes, prior, lambda vote, prob: vote + SMOOTHING * prob)
    return let(
        weights,
        lambda arr: let(
            _array_sum(arr), lambda total: transform(arr, lambda weight: weight / total)
        ),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the trigram centred on each letter byte. Return the hashes and each text's offsets into them."""
    data, offsets = to_bytes_and_offsets(texts)
    letters = np.frombuffer(
        np.insert(data, offsets, 0).tobytes().translate(_LETTER_TRANSLATION_TABLE)
        + b" ",
        np.uint8,
    )
    codes = letters.astype(np.uint32)
    hashes = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(
        0x9E3779B1
    ) >> (32 - _TRIGRAM_BITS)
    return (np.maximum(hashes, 1) * (letters[1:-1] != ord(" "))).astype(
        np.intp
    ), offsets + np.arange(len(offsets))


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = sum(
                np.bincount(_hash_trigrams(chunk)[0], minlength=1 << _TRIGRAM_BITS)
                for chunk in iter_chunks(texts)
            )
            counts[_NO_TRIGRAM] = 0
            seen = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(seen)),
                    "trigram": seen,
                    "n": counts[seen],
                }
            )


def _smoothed_log_odds(counts: np.ndarray) -> np.ndarray:
    """Compute Witten-Bell smoothed log odds, reserving mass for unseen trigrams at each language's rate of new ones."""
    total = counts.sum(axis=1, keepdims=True) + 1
    n_distinct = np.count_nonzero(counts, axis=1, keepdims=True)
    unseen_mass = np.maximum(n_distinct / (total + n_distinct), _MIN_NOVELTY)
    log_odds = np.log(
        (1 - unseen_mass) * counts / total * counts.shape[1] + unseen_mass
    )
    log_odds[:, _NO_TRIGRAM] = 0
    return log_odds.astype(np.float32)

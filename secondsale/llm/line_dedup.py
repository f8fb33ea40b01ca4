"""Remove boilerplate, defined as lines that appear on many distinct sites.

Total frequency is ignored, so a line repeated within one site is kept while a cookie notice is removed.
Distinct sites per line are estimated with a fixed-size HyperLogLog sketch that is merged before and
after the shuffle. Exact counts are computed only for estimates too close to the threshold to trust.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from secondsale.llm.columns import let, pack_columns, unpack_columns
from secondsale.operators.joins import lookup_join
from secondsale.sources.scratch import materialize

MIN_SITES = 10
# 2 ** 10 registers give a standard error of about 3%. Lines within five standard errors of the threshold are recounted.
LOG2_REGISTERS = 10
MARGIN_STD_ERRORS = 5
# Use two hashes, because a single hash would have collisions at a trillion lines.
LINE_KEY = ["line_hash", "line_check"]
# A document is an original if more than this fraction of its text is boilerplate that appears under no smaller id.
ORIGINAL_SHARE = 0.5


def find_boilerplate_lines(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site: str = "source",
    text: str = "text",
    log_registers: int = LOG2_REGISTERS,
) -> DataFrame:
    """Return the key, ``n_sites`` count and ``is_exact`` flag of each line found on at least ``min_sites`` sites."""
    lines = _explode_lines(
        docs.filter(col(site).isNotNull()), col(text), site=xxhash64(site)
    )
    margin = math.ceil(
        min_sites * MARGIN_STD_ERRORS * 1.04 / math.sqrt(1 << log_registers)
    )
    n_sites = col("n_sites")
    approx_counts = materialize(
        lines.groupBy(*LINE_KEY)
        .agg(
            hll_sketch_estimate(hll_sketch_agg("site", log_registers)).alias("n_sites")
        )
        .filter(n_sites >= min_sites - margin)
    )
    borderline = approx_counts.filter(n_sites < min_sites + margin).select(*LINE_KEY)
    exact_counts = (
        lookup_join(lines, borderline, LINE_KEY, "inner")
        .groupBy(*LINE_KEY)
        .agg(count_distinct("site").alias("n_sites"))
    )
    return (
        approx_counts.filter(n_sites >= min_sites + margin)
        .withColumn("is_exact", lit(False))
        .unionByName(
            exact_counts.filter(n_sites >= min_sites).withColumn("is_exact", lit(True))
        )
    )


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    doc_id: str = "doc_id",
    site: str = "source",
    text: str = "text",
    count: str | None = "n_lines_removed",
    log_registers: int = LOG2_REGISTERS,
    keep_originals: bool = False,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites and, if ``count`` is set, add the number removed per row.

    Texts are split on line feeds, and lines are compared after trimming spaces, tabs and carriage returns. Blank
    lines are always kept. Every row is returned: null text stays null, and text that is all boilerplate becomes
    empty. Rows without a site are cleaned but do not affect site counts. Duplicate rows do not inflate the counts,
    and ids may be null or duplicated. An existing ``count`` column is overwritten; other columns pass through.

    By default, a widely syndicated article is removed from every site. With ``keep_originals``, a document keeps the
    lines for which it has the smallest id, if they make up most of its text. Rows with a null id are never originals.
    """
    boilerplate = materialize(
        find_boilerplate_lines(docs, min_sites, site, text, log_registers).select(
            *LINE_KEY
        )
    )
    doc_key = {"id_hash": xxhash64(doc_id), "text_hash": xxhash64(text)}
    all_lines = _explode_lines(
        docs, col(text), **doc_key, id=col(doc_id), text_chars=length(text)
    )
    matches = lookup_join(all_lines, boilerplate, LINE_KEY, "inner")
    if keep_originals:
        matches = _exclude_originals(materialize(matches.distinct()), list(doc_key))
    removals = matches.groupBy(*doc_key).agg(collect_set("line_no").alias("removed"))
    raw_text = col("row")[text]
    removed = col("removed")

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), removed)
        return array_join(transform(line_numbers, lambda line_no: lines[line_no]), "\n")

    cleaned_text = when(removed.isNull(), raw_text).otherwise(
        let(split(raw_text, "\n"), join_remaining_lines)
    )
    return unpack_columns(
        lookup_join(pack_columns(docs, **doc_key), removals, list(doc_key)),
        {text: cleaned_text, count: coalesce(array_size(removed), lit(0)).cast("long")},
    )


def _exclude_originals(matches: DataFrame, doc_key: list[str]) -> DataFrame:
    """Filter out boilerplate matches that form the body of an original document. Expects deduplicated matches."""
    first_ids = matches.groupBy(*LINE_KEY).agg(F.min("id").alias("first_id"))
    is_first = col("id") == col("first_id")
    original_chars = F.sum(when(is_first, col("line_chars"))).over(
        Window.partitionBy(*doc_key)
    )
    is_original = is_first & (original_chars > ORIGINAL_SHARE * col("text_chars"))
    return (
        lookup_join(matches, first_ids, LINE_KEY)
        .withColumn("stays", is_original)
        .filter("stays IS NOT TRUE")
    )


def _explode_lines(docs: DataFrame, text: Column, **extra_cols: Column) -> DataFrame:
    """Return one row per non-blank line, with its line number, length, key and ``extra_cols``."""
    line = btrim("line", lit(" \t\r"))
    keys = [
        key.alias(name)
        for key, name in zip((xxhash64(line), xxhash64(lit(1), line)), LINE_KEY)
    ]
    return (
        docs.select(
            text.alias("text"),
            *[value.alias(name) for name, value in extra_cols.items()]
        )
        .select(*extra_cols, posexplode(split("text", "\n")).alias("line_no", "line"))
        .filter(line != "")
        .select(*extra_cols, "line_no", length("line").alias("line_chars"), *keys)
    )

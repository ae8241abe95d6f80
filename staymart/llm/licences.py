"""Detect licences by hashing their canonical text, using only built-in Spark functions.

Normalisation follows the SPDX matching guidelines: it ignores case, whitespace, punctuation,
comment markers, list numbers and copyright lines, and standardises spelling variants. Each document
is looked up as a whole, by paragraph and by line. There is no partial matching: neither a sentence
that only mentions a licence nor a licence with a modified clause will match.
"""

import json
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    bool_or,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    from_json,
    inline,
    lit,
    lower,
    nullif,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    when,
)

from staymart.llm.licence_texts import FAMILIES, LICENCES

# Spelling variants of words and stems, mapped to their canonical form.
_CANONICAL_SPELLINGS = {
    " &": " and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# Patterns for the start of a line, after its indent and comment marker. A wrapped line that merely
# begins with "copyright notice" or "(c) any later version" is not a copyright line.
_LINE_PREFIX = r"[^\p{L}\p{N}\n©(]*+"
_YEAR = r"\d{4}|[<\[{](?:year|yyyy)"
_COPYRIGHT_LINE = (
    rf"(?:copyright[ :]*+(?:\(c\)|©|{_YEAR})|©|\(c\) *+(?:copyright|{_YEAR}))[^\n]*+"
    rf"(?:\n{_LINE_PREFIX}all rights reserved{_LINE_PREFIX}(?![^\n]))?"
)
_LIST_NUMBER = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)][ \t]"

# Catalogues above this size (about 50 MB) use a shuffle join instead of a broadcast join.
_MAX_BROADCAST_DIGESTS = 300_000


def _with_canonical_lines(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Select `keep_cols` and normalise `text` into lowercase alphanumeric `lines`."""
    lowercased = concat(lit("\n"), lower(coalesce(col("text").cast("string"), lit(""))))
    normalised = text = col("text")
    for variant, canonical in _CANONICAL_SPELLINGS.items():
        normalised = replace(normalised, lit(variant), lit(canonical))
    # Searching is several times cheaper than replacing, and most texts have nothing to replace.
    normalised = when(
        reduce(or_, map(text.contains, _CANONICAL_SPELLINGS)), normalised
    ).otherwise(text)
    body = regexp_replace(
        normalised, rf"\n{_LINE_PREFIX}(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})", "\n"
    )
    lines = btrim(regexp_replace(body, r"[^\p{L}\p{N}\n]++", ""), lit("\n"))
    return df.select(*keep_cols, lowercased.alias("text")).select(
        *keep_cols, lines.alias("lines")
    )


def _digest(lines: Column) -> Column:
    """Compute the SHA-256 digest of canonical text, ignoring line breaks."""
    unwrapped = replace(lines, lit("\n"))
    return sha2(replace(unwrapped, lit("copyrightowner"), lit("copyrightholder")), 256)


def catalogue(texts: DataFrame) -> DataFrame:
    """Build a (`digest`, `licence`, `family`) lookup table from (`licence`, `family`, `text`) rows.

    Texts with no letters or digits get a null digest, as they would match every blank line.
    """
    digest = when(col("lines") != "", _digest(col("lines"))).alias("digest")
    return _with_canonical_lines(texts, "licence", "family").select(
        digest, "licence", "family"
    )


def load_common_licences(spark: SparkSession) -> DataFrame:
    """Load the built-in texts from `licence_texts` as input for `catalogue`."""
    rows = [
        {"licence": licence.identifier, "family": licence.family, "text": text}
        for licence in LICENCES
        for text in licence.wordings()
    ]
    schema = "array<struct<licence: string, family: string, text: string>>"
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(json.dumps(rows)), schema))
    )


def read_licence_files(
    spark: SparkSession, directory: str, family: str | None = None
) -> DataFrame:
    """Read a directory of text files, each named after its licence, as input for `catalogue`."""
    licence_col = regexp_replace(col("_metadata.file_name"), r"\.txt$", "").alias(
        "licence"
    )
    files = spark.read.text(directory, wholetext=True)
    family_col = lit(family).cast("string").alias("family")
    return files.select(licence_col, family_col, col("value").alias("text"))


def scan_licences(documents: DataFrame, licence_catalogue: DataFrame) -> DataFrame:
    """Match documents against `licence_catalogue`, the output of `catalogue`.

    Returns one row per `doc_id` (including null) with the sorted `licences` found across its rows
    and the most restrictive `licence` and `family`. Unknown families rank as most restrictive, and
    ties go to the name that sorts last. `is_licence_text` is true if an entire text is a licence.
    Null, empty or unmatched texts get no licences and a null `licence`. The join uses only
    digests, so no text is shuffled.
    """
    if licence_catalogue.count() <= _MAX_BROADCAST_DIGESTS:
        licence_catalogue = broadcast(licence_catalogue)
    segment_arrays = array("lines"), split("lines", r"\n\n+"), split("lines", r"\n")
    segments = _with_canonical_lines(documents, "doc_id").select(
        "doc_id",
        posexplode_outer(array_distinct(concat(*segment_arrays))).alias(
            "number", "unit"
        ),
    )
    digests = segments.select("doc_id", "number", _digest(col("unit")).alias("digest"))

    family_rank = nullif(array_position(lit(list(FAMILIES)), col("family")), lit(0))
    finding = struct(coalesce(family_rank, lit(len(FAMILIES) + 1)), "licence", "family")
    is_match = col("licence").isNotNull()
    findings_by_doc = digests.join(licence_catalogue, "digest", "left").groupBy(
        "doc_id"
    )
    findings_by_doc = findings_by_doc.agg(
        collect_set(when(is_match, finding)).alias("found"),
        bool_or(is_match & (col("number") == 0)).alias("is_licence_text"),
    )
    return findings_by_doc.select(
        "doc_id",
        array_max("found")["licence"].alias("licence"),
        array_max("found")["family"].alias("family"),
        sort_array(array_distinct("found.licence")).alias("licences"),
        "is_licence_text",
    )

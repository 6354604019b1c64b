"""Detect licence texts and notices by matching digests of normalized text. No Python runs on executors."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    inline,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from snaptide.functions.reuse import let
from snaptide.llm.documents import (
    DOC_KEY,
    join_findings,
    broadcast_if_small,
    select_keyed_text,
)
from snaptide.llm.known_licenses import (
    SPELLING_VARIANTS,
    LICENSE_TERMS,
    load_known_digests,
    load_known_licenses,
)

# Matches a copyright line, optionally followed by "all rights reserved" on its own line.
# Does not match wrapped licence lines that happen to start with "copyright notice" or a clause label "(c)".
_COPYRIGHT_LINE = (
    r"(?md)^[^\p{L}\p{N}\n]*?(?:©|\(c\) *\d{4}|copyright[ \t:]*+(?:©|\(c\)|\d{4}|[\[<{])).*"
    r"(?:\n[^\p{L}\p{N}\n]*+all rights reserved[^\p{L}\p{N}\n]*+$)?"
)
_NON_ALPHANUMERIC = r"[^a-z0-9\n\p{L}\p{N}]++"


def scan_licenses(
    docs: DataFrame, known: DataFrame | None = None, digests: DataFrame | None = None
) -> DataFrame:
    """Detect licences in each document and add ``licenses``, ``strictest_terms`` and ``is_license_text``.

    The full text, each paragraph and each line are looked up, so notices inside longer documents are found too.
    Matching ignores case, punctuation, whitespace, copyright lines and ``SPELLING_VARIANTS``, but is otherwise
    exact. ``known`` has one row of ``license``, ``terms`` and ``text`` per variant; see ``load_known_licenses``.
    ``digests`` supplies further variants as the ``digest`` of their normalized text; see ``load_known_digests``.

    Unmatched documents, including null and empty texts, get an empty ``licenses`` array and null terms. The array
    is deduplicated and sorted. If the full text matches a licence, ``is_license_text`` is true and any notices
    quoted inside it are ignored. Documents are processed independently, so ids and duplicates have no effect.
    """
    known = load_known_licenses(docs.sparkSession) if known is None else known
    digests = load_known_digests(docs.sparkSession) if digests is None else digests
    digests = hash_license_texts(known).union(
        digests.select("license", "terms", "digest")
    )

    segments_df = select_keyed_text(docs).select(
        *DOC_KEY, inline(let(normalize_license_text(col("text")), _hash_text_segments))
    )
    strictness = array_position(lit(list(LICENSE_TERMS)), col("terms"))
    is_full_text = col("is_whole")
    full_text_licenses = collect_set(when(is_full_text, col("license")))
    all_licenses = collect_set("license")
    matches_df = (
        segments_df.join(broadcast_if_small(digests), "digest")
        .groupBy(*DOC_KEY)
        .agg(
            sort_array(
                when(F.max(is_full_text), full_text_licenses).otherwise(all_licenses)
            ).alias("licenses"),
            F.max(struct(is_full_text, strictness, "terms")).terms.alias("terms"),
            F.max(is_full_text).alias("is_whole"),
        )
    )
    return join_findings(
        docs,
        matches_df,
        licenses=coalesce("licenses", array()),
        strictest_terms=col("terms"),
        is_license_text=coalesce("is_whole", lit(False)),
    )


def hash_license_texts(known: DataFrame) -> DataFrame:
    """Return ``license``, ``terms`` and the ``digest`` of each normalized ``text``, skipping empty results."""
    normalized_df = known.select(
        "license",
        "terms",
        _remove_newlines(normalize_license_text(col("text"))).alias("wording"),
    )
    return normalized_df.filter(col("wording") != "").select(
        "license", "terms", _sha256_digest(col("wording"))
    )


def normalize_license_text(
    text: Column, spellings: Mapping[str, str] = SPELLING_VARIANTS
) -> Column:
    """Lowercase the text, strip copyright lines, keep only alphanumerics and newlines, and standardize spelling."""
    lowercased = replace(lower(text), lit("&"), lit("and"))
    cleaned = regexp_replace(
        regexp_replace(lowercased, _COPYRIGHT_LINE, ""), _NON_ALPHANUMERIC, ""
    )
    return reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)), spellings.items(), cleaned
    )


def _remove_newlines(lines: Column) -> Column:
    return replace(lines, lit("\n"))


def _sha256_digest(text: Column) -> Column:
    return sha2(text, 256).alias("digest")


def _hash_text_segments(lines: Column) -> Column:
    """Hash the full text, then each paragraph and line, skipping duplicates such as a line equal to the full text."""
    segments = concat(
        transform(concat(array(lines), split(lines, "\n\n")), _remove_newlines),
        split(lines, "\n"),
    )
    return transform(
        array_distinct(segments),
        lambda segment, i: struct(_sha256_digest(segment), (i == 0).alias("is_whole")),
    )

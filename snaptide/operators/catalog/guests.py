"""Entity resolution for the guest names in titles and labels.

The title rule that populates the cumulative table matches literally: it treats two guests as one, truncates a
name at a hyphen or at "with", and is case-sensitive. Manually entered labels add formats like "Last, First".
"""

import re
import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    greatest,
    inline,
    length,
    levenshtein,
    lit,
    lower,
    overlay,
    regexp_extract,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    translate,
    trim,
    when,
    xxhash64,
    zip_with,
)

from snaptide.functions.parsing import null_if_empty
from snaptide.functions.reuse import compute_once, let
from snaptide.operators.catalog.daily import TITLE_KEY
from snaptide.operators.common.groups import join_summary
from snaptide.settings import GuestRule, TitleRules
from snaptide.workspace import CheckpointScope, materialize

# Placeholder labels entered for episodes that have no guest.
PLACEHOLDER_NAMES = ("n/a", "na", "none", "unknown", "tbd")

# Suffixes that can follow a comma without starting a new name.
NAME_SUFFIXES = ("jr", "sr", "ii", "iii", "iv", "phd", "md")

# Across episodes, a spelling counts as a typo only if the correct one appears in at least this many times as many titles.
MIN_TYPO_FREQUENCY_RATIO = 5

_SUFFIX = rf"(?i:{'|'.join(NAME_SUFFIXES)})\b"
_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x250))
    if unicodedata.normalize("NFD", letter)[0].isascii()
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def resolve_guests(
    snapshots: DataFrame,
    labels: DataFrame,
    rules: TitleRules = TitleRules(),
    max_edit_ratio: float = 0.15,
) -> DataFrame:
    """Return one row per episode and guest, from the titles in ``snapshots`` and the ``guest_name`` in ``labels``.

    ``person_id`` is the normalized name and ``person_name`` its canonical spelling. ``written_as``
    is the spelling in this episode, and ``in_title`` and ``in_label`` flag its source. ``episodes`` counts the
    person's episodes across all channels. An edit distance of at most ``max_edit_ratio`` of a name's length is
    treated as a typo, but two names on the same episode are never merged.
    """
    with CheckpointScope() as checkpoints:
        appearances = checkpoints.write(
            _aggregate_per_episode(
                _extract_mentions(snapshots, labels, rules, max_edit_ratio), "key"
            )
        )
        corrected = join_summary(
            appearances,
            _find_typo_corrections(appearances, max_edit_ratio),
            ["key"],
            "left",
        )
        with_person_id = corrected.withColumn("person_id", coalesce("corrected", "key"))
        resolved = materialize(_aggregate_per_episode(with_person_id, "person_id"))
    return join_summary(resolved, _aggregate_persons(resolved), ["person_id"]).select(
        *TITLE_KEY,
        "person_id",
        "person_name",
        "written_as",
        "in_title",
        "in_label",
        "episodes",
    )


def name_key(name: Column) -> Column:
    """Normalize a name for matching: lowercase it, strip Latin accents and replace punctuation with spaces."""
    unaccented = regexp_replace(
        translate(lower(name), _ACCENTED, _UNACCENTED), r"(?<=[a-z])\p{M}+", ""
    )
    return trim(regexp_replace(unaccented, r"[^\p{L}\p{M}\p{N}]+", " "))


def _aggregate_per_episode(mentions: DataFrame, person_col: str) -> DataFrame:
    return mentions.groupBy(*TITLE_KEY, person_col).agg(
        F.min(struct(~col("in_title"), "written_as")).written_as.alias("written_as"),
        bool_or("in_title").alias("in_title"),
        bool_or("in_label").alias("in_label"),
    )


def _extract_mentions(
    snapshots: DataFrame, labels: DataFrame, rules: TitleRules, max_edit_ratio: float
) -> DataFrame:
    """Extract title and label names with their ``key``. A label that fuzzy-matches a name in its title gets that key."""
    key = col("key")
    titles = snapshots.select(*TITLE_KEY).union(labels.select(*TITLE_KEY)).distinct()
    title_mentions = _explode_names(
        titles, _extract_names_from_title(rules)
    ).withColumn("in_title", lit(True))

    def is_match(candidate: Column) -> Column:
        distance = _edit_distance(key, candidate)
        has_closer_name = exists(
            "keys", lambda other: _edit_distance(other, candidate) < distance
        )
        suffix_differs = regexp_extract(key, rf" {_SUFFIX}\z", 0) != regexp_extract(
            candidate, rf" {_SUFFIX}\z", 0
        )
        return (
            candidate.startswith(key)
            | (_is_typo(key, candidate, max_edit_ratio) & ~suffix_differs)
        ) & ~has_closer_name

    distinct_labels = (
        labels.filter(col("title").isNotNull())
        .select(*TITLE_KEY, "guest_name")
        .distinct()
    )
    last_first_pattern = rf"\A([^,]+), ?(?! ?{_SUFFIX})([^,]+)(, ?{_SUFFIX}\.?|)\z"
    label_names = _split_names(col("guest_name"), "&")
    reordered_names = transform(
        label_names, lambda name: regexp_replace(name, last_first_pattern, "$2 $1$3")
    )
    candidates = F.filter(
        transform(_extract_names_from_title(rules), name_key), is_match
    )
    best_match = array_min(
        transform(
            candidates,
            lambda candidate: struct(
                _edit_distance(key, candidate), candidate.alias("key")
            ),
        )
    ).key
    label_mentions = _explode_names(distinct_labels, reordered_names).withColumns(
        {"key": coalesce(best_match, key), "in_title": lit(False)}
    )

    excluded_keys = [
        name_key(lit(text))
        for text in (*PLACEHOLDER_NAMES, *_get_episode_type_keywords(rules))
    ]
    mentions = title_mentions.unionByName(label_mentions).filter(
        ~name_key(col("written_as")).isin(excluded_keys)
    )
    return mentions.withColumn("in_label", ~col("in_title"))


def _explode_names(episodes: DataFrame, names: Column) -> DataFrame:
    """Explode ``names`` into ``written_as`` and ``key`` rows, keeping the ``keys`` of all names in the same array."""
    with_keys = compute_once(
        compute_once(episodes, names=names), keys=transform("names", name_key)
    )
    pairs = zip_with(
        "names",
        "keys",
        lambda name, key: struct(name.alias("written_as"), key.alias("key")),
    )
    return with_keys.select(*TITLE_KEY, "keys", inline(pairs)).filter(col("key") != "")


def _get_episode_type_keywords(rules: TitleRules) -> tuple[str, ...]:
    return *rules.mma_episode.fragments, *rules.toon_episode.fragments


def _extract_names_from_title(rules: TitleRules) -> Column:
    """Extract the names after the show name, optional episode number and separator, unless an episode type follows."""
    episode_type_lookahead = "".join(
        rf"(?!\s*{re.escape(name)})" for name in _get_episode_type_keywords(rules)
    )

    def extract_guest_text(rule: GuestRule) -> Column:
        separator = (
            r"\p{Pd}"
            if rule.separator == "-"
            else rf"{re.escape(rule.separator)}(?!(?<=\w)\w)"
        )
        pattern = rf"(?isU)\A\s*{re.escape(rule.prefix)}\w*\s*(?:#?\s*\d+\s*)?{separator}{episode_type_lookahead}(.+)"
        return null_if_empty(regexp_extract("title", pattern, 1))

    guests = coalesce(*map(extract_guest_text, rules.guests), lit(None).cast("string"))
    return _split_names(guests, rf"(?:&|,(?! ?{_SUFFIX}))")


def _split_names(text: Column, separator: str) -> Column:
    without_brackets = regexp_replace(text, r"\([^()]*\)|\[[^\[\]]*\]", " ")
    cleaned = trim(regexp_replace(without_brackets, r"(?U)\s+", " "))
    return split(cleaned, f" ?{separator} ?| (?i:and) ")


def _edit_distance(key: Column, other: Column) -> Column:
    """Return the Levenshtein distance, counting a transposition as one edit when it is the only difference."""
    is_anagram = sort_array(split(key, "")) == sort_array(split(other, ""))
    return let(
        levenshtein(key, other),
        lambda edits: when((edits == 2) & is_anagram, 1).otherwise(edits),
    )


def _is_typo(key: Column, other: Column, max_edit_ratio: float) -> Column:
    return _edit_distance(key, other) <= max_edit_ratio * greatest(
        length(key), length(other)
    )


def _aggregate_persons(resolved: DataFrame) -> DataFrame:
    """Count each person's episodes and pick a canonical spelling, preferring titles, then mixed case, then frequency."""
    name = col("written_as")
    is_mixed_case = name.rlike(r"\p{Lu}") & name.rlike(r"\p{Ll}")
    sort_key = struct(~col("in_title"), ~is_mixed_case, -col("uses"), name)
    return (
        resolved.groupBy("person_id", "written_as")
        .agg(count("*").alias("uses"), bool_or("in_title").alias("in_title"))
        .groupBy("person_id")
        .agg(
            F.min(sort_key).written_as.alias("person_name"),
            F.sum("uses").alias("episodes"),
        )
    )


def _find_typo_corrections(appearances: DataFrame, max_edit_ratio: float) -> DataFrame:
    """Map each ``key`` that is one edit away from a much more frequent key to that key, as ``corrected``.

    Two such keys become equal after deleting at most one character from each (symmetric delete). A key is
    compared only with the most frequent key for each deletion variant, which avoids a pairwise self-join. A
    correction is discarded if it would merge two names on any episode.
    """
    key, candidate = col("key"), col("rival.key")
    positions = sequence(lit(1), length(key) + 1)
    deletion_hashes = transform(
        positions, lambda pos: xxhash64(overlay(key, lit(""), pos, lit(1)))
    )
    key_counts = appearances.groupBy("key").agg(count_if("in_title").alias("titles"))
    variants = key_counts.withColumn("form", explode(deletion_hashes))
    candidates = variants.groupBy("form").agg(
        F.max(struct("titles", "key")).alias("rival")
    )
    is_rare = col("rival.titles") >= greatest(
        MIN_TYPO_FREQUENCY_RATIO * col("titles"), lit(1)
    )
    typos = variants.join(candidates, "form").filter(
        is_rare
        & (_edit_distance(key, candidate) == 1)
        & _is_typo(key, candidate, max_edit_ratio)
    )
    corrections = typos.groupBy("key").agg(F.max("rival").key.alias("corrected"))

    episode_person_window = Window.partitionBy(*TITLE_KEY, coalesce("corrected", "key"))
    corrected = join_summary(appearances, corrections, ["key"], "left").withColumn(
        "names", count("*").over(episode_person_window)
    )
    return corrections.join(
        corrected.filter(col("names") > 1).select("key").distinct(), "key", "left_anti"
    )

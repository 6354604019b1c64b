"""Column expressions for deriving labels from video titles and for serializing and parsing tags."""

import operator
import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sort_array,
    split_part,
    substring,
    transform,
    trim,
    when,
)

from snaptide.settings import FlagRule, TitleRules

LABEL_COLUMNS = ("guest_name", "main_episode", "mma_episode", "toon_episode")


def guest_name(title: Column, rules: TitleRules) -> Column:
    """Extract the guest name using the first matching rule. A name containing the separator is truncated there."""
    candidates = [
        when(
            title.startswith(rule.prefix),
            trim(split_part(title, lit(rule.separator), lit(2))),
        )
        for rule in rules.guests
    ]
    return coalesce(*candidates, lit(rules.no_guest))


def matches_rule(title: Column, rule: FlagRule) -> Column:
    """Return whether the title matches a flag rule, or false if the title is null."""
    if rule.ignore_case:
        conditions = [
            title.rlike(rf"(?iu)\A{re.escape(prefix)}") for prefix in rule.prefixes
        ]
        conditions += [
            title.rlike(f"(?iu){re.escape(fragment)}") for fragment in rule.fragments
        ]
    else:
        conditions = [title.startswith(prefix) for prefix in rule.prefixes]
        conditions += [title.contains(fragment) for fragment in rule.fragments]
    return title.isNotNull() & reduce(operator.or_, conditions, lit(False))


def derive_title_labels(title: Column, rules: TitleRules) -> dict[str, Column]:
    """Return the guest name and the three independent episode flags, keyed by column name."""
    return {
        "guest_name": guest_name(title, rules),
        "main_episode": matches_rule(title, rules.main_episode),
        "mma_episode": matches_rule(title, rules.mma_episode),
        "toon_episode": matches_rule(title, rules.toon_episode),
    }


def episode_type(title: Column, rules: TitleRules) -> Column:
    """Classify a title by the first episode flag it matches, defaulting to ``other``."""
    return (
        when(matches_rule(title, rules.main_episode), "main")
        .when(matches_rule(title, rules.mma_episode), "mma")
        .when(matches_rule(title, rules.toon_episode), "toon")
        .otherwise("other")
    )


def tags_text(tags: Column) -> Column:
    """Serialize an array of tags in the snapshot file format, e.g. ``['talk', "it's"]``."""

    def quote_tag(tag: Column) -> Column:
        quote = when(tag.contains("'") & ~tag.contains('"'), '"').otherwise("'")
        escaped = replace(
            replace(tag, lit("\\"), lit("\\\\")), quote, concat(lit("\\"), quote)
        )
        return concat(quote, escaped, quote)

    return concat(lit("["), array_join(transform(tags, quote_tag), ", "), lit("]"))


def parse_tags(text: Column) -> Column:
    """Parse serialized tags into a sorted array of distinct, lowercased, trimmed, non-empty tags."""
    quoted_tags = regexp_extract_all(text, lit("'[^']*+'|\"[^\"]*+\""), 0)
    tags = transform(
        quoted_tags, lambda tag: trim(lower(substring(tag, 2, length(tag) - 2)))
    )
    return sort_array(array_distinct(array_remove(tags, "")))

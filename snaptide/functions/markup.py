"""HTML text extraction using JVM regular expressions, which avoids serializing pages to Python."""

import html
import html.entities
import json
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    btrim,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    get,
    lit,
    lower,
    lpad,
    ltrim,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
)

from snaptide.functions.reuse import let

# Atomic groups and possessive quantifiers keep matching linear and prevent stack overflows on long pages.
# Character classes inside them use plain greedy quantifiers, which Java matches several times faster.
_NAME_END = r"(?=[\s/>])"
_TAG_REST = r"""(?>[^>=]*(?:=\s*(?:"[^"]*"|'[^']*'|)[^>=]*)*+>?)"""
_ATTRIBUTE = r"""(?>[\s/]*[^\s/>=]+(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s>]*)|))"""
_DIV = rf"(?i:div){_NAME_END}"
_DIV_UP_TO_CLASS = rf"<{_DIV}{_ATTRIBUTE}*?\s*(?i:class)\s*=\s*"
# Matches the rest of a tag, or of an entire comment, script or style block, after the leading "<".
_MARKUP_TOKEN_REST = "|".join(
    [
        "/[^>]*>?",
        r"!--.*?(?:-->|\z)",
        *(
            rf"(?i:{name}){_NAME_END}.*?(?:</(?i:{name})\s*>|\z)"
            for name in ("script", "style")
        ),
        f"[a-zA-Z]{_TAG_REST}",
    ]
)
_MARKUP_TOKEN = f"<(?:{_MARKUP_TOKEN_REST})"
_MARKUP_START = "<(?:[/a-zA-Z]|!--)"
_CLASS_VALUE = (
    rf"""\A<[^\s/>]++{_ATTRIBUTE}*?\s*(?i:class)\s*=\s*("[^"]*"|'[^']*'|[^\s>]*)"""
)
_TAG_PAIR_FIELDS = ("first", "last", "tag")

_ENTITY_OR_TEXT = r"&#[xX][0-9a-fA-F]++;?|&#\d++;?|&[a-zA-Z0-9]*+;?|[^&]++"
_NAMED_ENTITIES = json.dumps(
    {f"&{name}": text for name, text in html.entities.html5.items()}
)
# HTML decodes numeric entities in this range as Windows-1252.
_WINDOWS_1252_CODES = range(0x80, 0xA0)


def div_class_pattern(css_class: str, *, whole_attribute: bool) -> str:
    """Build a regex for the start of a ``div`` whose class includes ``css_class``, or equals it if ``whole_attribute``."""
    escaped_class = re.escape(css_class)
    if whole_attribute:
        alternatives = [f"{quote}{escaped_class}{quote}" for quote in "\"'"]
    else:
        alternatives = [
            rf"{quote}(?:[^{quote}]*?\s)??{escaped_class}[\s{quote}]" for quote in "\"'"
        ]
    if " " not in css_class:
        alternatives.append(rf"{escaped_class}[\s>]")
    return f"{_DIV_UP_TO_CLASS}(?:{'|'.join(alternatives)})"


def skip_to_first_tag(page: Column, *tag_patterns: str) -> Column:
    """Return the page from the first tag matching any of ``tag_patterns``, so that several searches share one scan."""
    return regexp_extract(
        page, rf"(?s)\A{_markup_until_pattern('|'.join(tag_patterns))}(.*)", 1
    )


def div_text(page: Column, opening: str) -> Column:
    """Extract the text of the first ``div`` that matches ``opening``, or null if there is no match.

    The text includes all descendants, untrimmed and with entities decoded. Matches inside comments,
    scripts and attribute values are ignored.
    """
    # A div with no nested divs ends at the next closing div tag. Otherwise, capture the rest of the page.
    content_pattern = rf"{_markup_until_pattern(f'</?{_DIV}')}(?:<{_DIV}.*|)"
    # Also capture the opening tag's last character to distinguish an empty div from no match.
    pattern = rf"(?s)\A{_markup_until_pattern(opening)}<{_TAG_REST}(?<=(?=(>{content_pattern}))>)"
    matched = regexp_extract(page, pattern, 1)
    return let(
        matched,
        lambda text: when(text != "", let(substr(text, lit(2)), _extract_div_text)),
    )


def elements(page: Column) -> Column:
    """Extract all elements, at any depth and in document order, as ``struct(first, last, tag, css_class, text)``.

    ``first`` and ``last`` are the indexes of the opening and closing tags among all tags, and the text includes
    all descendants. An unclosed element ends at the next tag.
    """

    def parse_segments(segments: Column) -> Column:
        tag_names = transform(
            segments,
            lambda segment: lower(
                regexp_extract(segment, r"\A<(/?[a-zA-Z][^\s/>]*)", 1)
            ),
        )
        raw_texts = transform(
            segments,
            lambda segment: regexp_replace(segment, rf"(?s)\A{_MARKUP_TOKEN}", ""),
        )
        texts = transform(raw_texts, decode_entities)
        return let(
            texts,
            lambda texts: transform(
                _pair_tags(tag_names), lambda pair: build_element(pair, segments, texts)
            ),
        )

    def build_element(pair: Column, segments: Column, texts: Column) -> Column:
        css_class = btrim(
            regexp_extract(segments[pair.first], _CLASS_VALUE, 1), lit("\"'")
        )
        text = array_join(F.slice(texts, pair.first + 1, pair.last - pair.first), "")
        return struct(
            *(pair[name].alias(name) for name in _TAG_PAIR_FIELDS),
            css_class.alias("css_class"),
            text.alias("text"),
        )

    # Each segment is one tag, comment or script plus the text that follows it.
    return let(
        regexp_extract_all(
            page,
            lit(rf"(?s){_MARKUP_TOKEN}(?>[^<]*(?:(?!{_MARKUP_START})<[^<]*)*+)"),
            0,
        ),
        parse_segments,
    )


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML character entities."""

    def decode_token(token: Column) -> Column:
        named_entity_text = try_element_at(
            from_json(lit(_NAMED_ENTITIES), "map<string, string>"), token
        )
        return (
            when(~token.startswith("&"), token)
            .when(
                token.startswith("&#"),
                let(_parse_numeric_entity(token), _decode_code_point),
            )
            .otherwise(coalesce(named_entity_text, token))
        )

    tokens = regexp_extract_all(text, lit(_ENTITY_OR_TEXT), 0)
    return when(
        text.contains("&"), array_join(transform(tokens, decode_token), "")
    ).otherwise(text)


def _pair_tags(tag_names: Column) -> Column:
    """Match each opening tag to its closing tag. In ``tag_names``, closing tags have a leading slash.

    After sorting by name, a tag at index k within its type (opening or closing) and index i overall is preceded
    by k - (i - k) more tags of its own type than of the other. This gives its depth without a running sum.
    Opening and closing tags alternate at each depth.
    """

    def build_tag(name: Column, position: Column) -> Column:
        tag_name = ltrim(name, lit("/"))
        is_closing = name.startswith("/")
        return struct(
            tag_name.alias("tag"),
            lit(0).alias("depth"),
            position.alias("at"),
            is_closing.alias("closes"),
        )

    def assign_depths(tags: Column) -> Column:
        opening_tags = F.filter(tags, lambda tag: ~tag.closes)
        closing_tags = F.filter(tags, lambda tag: tag.closes)
        opening_tags = transform(
            opening_tags, lambda tag, k: tag.withField("depth", 2 * k - tag.i)
        )
        closing_tags = transform(
            closing_tags, lambda tag, k: tag.withField("depth", tag.i - 2 * k - 1)
        )
        return sort_array(concat(opening_tags, closing_tags))

    def pair_adjacent_tags(tags: Column) -> Column:
        def build_pair(tag: Column, index: Column) -> Column:
            next_tag = get(tags, index + 1)
            is_matching_close = (
                next_tag.closes
                & (next_tag.tag == tag.tag)
                & (next_tag.depth == tag.depth)
            )
            values = (
                tag.at,
                when(is_matching_close, next_tag.at).otherwise(tag.at + 1),
                tag.tag,
            )
            return when(
                ~tag.closes,
                struct(
                    *(
                        value.alias(name)
                        for name, value in zip(_TAG_PAIR_FIELDS, values)
                    )
                ),
            )

        return sort_array(array_compact(transform(tags, build_pair)))

    sorted_tags = sort_array(
        F.filter(
            transform(tag_names, build_tag),
            lambda tag: ~tag.tag.isin("", "script", "style"),
        )
    )
    return let(
        let(
            transform(sorted_tags, lambda tag, i: tag.withField("i", i)), assign_depths
        ),
        pair_adjacent_tags,
    )


def _markup_until_pattern(stop_pattern: str) -> str:
    """Build a regex that consumes complete tags and text up to the first tag matching ``stop_pattern``."""
    return rf"(?>[^<]*(?:(?!{stop_pattern})(?:{_MARKUP_TOKEN}|<)[^<]*)*+)"


def _extract_div_text(content: Column) -> Column:
    """Extract a div's text from the content that follows its opening tag."""

    def truncate_at_div_end(fragment: Column) -> Column:
        return when(
            fragment.contains("<"), _take_until_closing_div(fragment)
        ).otherwise(fragment)

    text_with_div_tags = regexp_replace(
        content, f"(?s)<(?!/?{_DIV})(?:{_MARKUP_TOKEN_REST})", ""
    )
    return let(
        when(
            content.contains("<"), let(text_with_div_tags, truncate_at_div_end)
        ).otherwise(content),
        decode_entities,
    )


def _take_until_closing_div(fragment: Column) -> Column:
    """Return the text before the first unmatched closing div tag in ``fragment``."""
    opening_pattern = rf"<{_DIV}{_TAG_REST}"

    def make_state(depth: Column, text: Column) -> Column:
        return struct(depth.alias("depth"), text.alias("text"))

    def accumulate(acc: Column, segment: Column) -> Column:
        depth = acc.depth + regexp_count(segment, lit(opening_pattern)) - 1
        text = concat(acc.text, regexp_replace(segment, opening_pattern, ""))
        return when(acc.depth > 0, make_state(depth, text)).otherwise(acc)

    return aggregate(
        split(fragment, rf"</{_DIV}{_TAG_REST}"),
        make_state(lit(1), lit("")),
        accumulate,
    ).text


def _parse_numeric_entity(entity: Column) -> Column:
    """Parse a numeric entity into its code point, or null if the value is too large to parse."""
    digits = btrim(entity, lit("&#xX;"))
    return when(entity.rlike(r"\A&#\d"), digits.try_cast("int")).when(
        digits.rlike(r"\A0*+.{0,6}\z"), conv(digits, 16, 10).cast("int")
    )


def _decode_code_point(code: Column) -> Column:
    is_valid_code_point = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    decoded = translate(
        decode(unhex(lpad(F.hex(code), 8, "0")), "UTF-32"),
        "".join(map(chr, _WINDOWS_1252_CODES)),
        "".join(
            html.unescape(f"&#{code_point};") for code_point in _WINDOWS_1252_CODES
        ),
    )
    return when(is_valid_code_point, decoded).otherwise("\N{REPLACEMENT CHARACTER}")

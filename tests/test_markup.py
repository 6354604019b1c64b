"""Tests for HTML extraction, checked against the standard library's parser. All pages are synthetic."""

from functools import partial
from html.parser import HTMLParser
from random import Random

import pytest

from snaptide.functions.markup import (
    div_text,
    div_class_pattern,
    elements,
    skip_to_first_tag,
)
from tests.support import evaluate_column_function

HTML_FRAGMENTS = [
    '<div class="price now">',
    "<DIV id=a CLASS='price now' dir=ltr>",
    '<div title="a > b" class = "price now">',
    '<div class="now price">',
    '<div class="price now up">',
    '<div class="prices">',
    "<div class=price>",
    '<div data-class="price now">',
    '<span class="price now">',
    '<divider class="price now">',
    "<div>",
    *["</div>", "</DIV >"] * 3,
    '<!-- <div class="price now">0</div> -->',
    "<script>row = '<div class=\"price now\">0</div>';</script>",
    "<style>div > p {}</style>",
    "<a title='<div class=\"price now\">'>",
    '<a title="<!--">',
    "</a>",
    "<br/>",
    "1,234",
    " it's\n",
    "1 < 2",
    "&amp;lt; &middot;&#183;&#xB7;&#150;&#128512;&#0;&#99999999999;&nbsp;&comma; &unknown; & ",
]


class FirstDivParser(HTMLParser):
    def __init__(self, page, class_predicate):
        super().__init__()
        self.is_wanted = class_predicate
        self.depth = 0
        self.text = None
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "div" and self.depth:
            self.depth += 1
        elif (
            tag == "div"
            and self.text is None
            and self.is_wanted(dict(attrs).get("class", ""))
        ):
            self.depth, self.text = 1, ""

    def handle_endtag(self, tag):
        if tag == "div" and self.depth:
            self.depth -= 1

    def handle_data(self, data):
        if self.depth and not self.cdata_elem:
            self.text += data


@pytest.mark.parametrize(
    ("css_class", "whole_attribute", "is_wanted"),
    [
        ("price now", True, "price now".__eq__),
        ("price", False, lambda value: "price" in value.split()),
    ],
    ids=["whole attribute", "one class"],
)
def test_div_text_matches_html_parser_on_random_pages(
    spark, css_class, whole_attribute, is_wanted
):
    rng = Random(0)
    pages = [
        "".join(rng.choices(HTML_FRAGMENTS, k=rng.randrange(25))) for _ in range(3000)
    ]
    tag_pattern = div_class_pattern(css_class, whole_attribute=whole_attribute)
    actual = evaluate_column_function(
        spark,
        lambda page: div_text(skip_to_first_tag(page, tag_pattern), tag_pattern),
        pages,
    )
    for page, text in zip(pages, actual):
        assert text == FirstDivParser(page, is_wanted).text, page


def test_div_text_handles_large_deeply_nested_and_truncated_pages(spark):
    filler = '<p class="news">words</p><!-- note -->' * 50_000
    cases = {
        f'{filler}<div class="price">7</div>': "7",
        f'<div class="price">{"<div>" * 3000}8{"</div>" * 3000}9</div>0': "89",
        '<div class="price">1<b': "1",
        '<div class="price"': None,
        "<a " * 50_000: None,
        None: None,
    }
    extract_price = partial(
        div_text, opening=div_class_pattern("price", whole_attribute=False)
    )
    assert evaluate_column_function(spark, extract_price, cases) == list(cases.values())


def test_elements_returns_all_visible_elements_with_full_text(spark):
    page = '<div>a<div class="x y"><b>1</b>&amp;2</div><!-- <div>no</div> --><p>3 < 4<br></div><I id=1 class=z></i>'
    expected = [
        ("div", "", "a1&23 < 4"),
        ("div", "x y", "1&2"),
        ("b", "", "1"),
        ("p", "", "3 < 4"),
    ]
    (actual,) = evaluate_column_function(spark, elements, [page])
    assert [tuple(element.values())[2:] for element in actual] == [
        *expected,
        ("br", "", ""),
        ("i", "z", ""),
    ]


def test_element_nesting_matches_html_parser(spark):
    rng = Random(1)
    pages = [
        "".join(rng.choices(HTML_FRAGMENTS, k=rng.randrange(25))) + "</div>" * 25
        for _ in range(500)
    ]
    pages.append(f'<div class="price now">1{"<div>" * 500}2{"</div>" * 500}3</div>4')
    for page, actual in zip(pages, evaluate_column_function(spark, elements, pages)):
        texts = (
            element["text"]
            for element in actual
            if (element["tag"], element["css_class"]) == ("div", "price now")
        )
        assert next(texts, None) == FirstDivParser(page, "price now".__eq__).text, page

"""Test the HTML selector matcher on malformed markup. These tests do not require Spark."""

import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lotatlas.sources.markup import attributes, compile_selectors, parse_selector


def texts(selector, html, own=False):
    tokens, matches = compile_selectors([parse_selector(selector)])(html)
    return [
        "".join(tokens[index] for index in (match.own_texts if own else match.texts))
        for match in matches
    ]


@pytest.mark.parametrize(
    ("selector", "html", "expected"),
    [
        ("li.next", "<ul><li class=next>a<li>b</ul>c", ["a"]),
        ("li", "<ul><li>a<ul><li>b</ul>c<li>d</ul>", ["abc", "b", "d"]),
        ("p", "<p>a<br>b<p>c<div>d</div>", ["ab", "c"]),
        ("tr td", "<TABLE><TR><TD>a<TD>b<TR><th>c<td>d</TABLE>e", ["a", "b", "d"]),
        (
            ".a",
            "<div class='x\ta'>1</div><div class=a-b>2</div><div data-class=a>3</div><div class=A>4</div>",
            ["1"],
        ),
        (
            ".a",
            "<div class=a>1<!-- </div> -->2<SCRIPT>'</div><div class=a>'</script >3</div>",
            ["123"],
        ),
        (".a", '<div title="a > b" class="a">1 < 2</div>', ["1 < 2"]),
        (".a", "<div class=a><b>1</i>2</div>3", ["12"]),
        (".a", "<div class=a><table><tr><td></div>1</table>2</div>3", ["12"]),
        (".a", "<div class=a>cut off <b", ["cut off "]),
        (".a .b", "<i class='a b'>1<i class=b>2</i></i><i class=b>3</i>", ["2"]),
        ("#x a[href]", "<div id=x><a>1</a><a HREF>2</a></div><a href=y>3</a>", ["2"]),
        ("p", "<p>a<figure>b</figure>", ["a"]),
        ("dt", "<dl><dt>a<dd>b<dt>c</dl>", ["a", "c"]),
        (".a", "<TEXTAREA><b class=a>1</b></textarea><b class=a>2</b>", ["2"]),
        (".a", "<div class=a><textarea></div>1</textarea>2</div>", ["&lt;/div>12"]),
        ("h1", "<h1>a<h2>b</h2><h1>c</h3>d", ["a", "c"]),
        ("a", "<a>1<a>2</a>3", ["1", "2"]),
        ("div", "<span><div>1</span>2</div>3", ["12"]),
        ("tr", "<table><caption>a<td>b<td>c<tbody><tr><td>d</table>", ["bc", "d"]),
    ],
)
def test_selector_matches_expected_text(selector, html, expected):
    assert texts(selector, html) == expected


def test_own_texts_exclude_child_element_text():
    assert texts(".price", "<div class=price>a<del>b</del>c</div>", own=True) == ["ac"]


def test_parses_attribute_values():
    tag = "<a HREF='?a=1&amp;b=2&copy=3&#x26;' href=second title=x/y disabled>"
    assert attributes(tag) == {
        "href": "?a=1&b=2&copy=3&",
        "title": "x/y",
        "disabled": "",
    }


@pytest.mark.parametrize("selector", ["", "a > b", "a:first-child", "a[href=x]"])
def test_rejects_unsupported_selectors(selector):
    with pytest.raises(ValueError, match="Selectors may use only"):
        parse_selector(selector)


def test_pages_sharing_a_template_return_their_own_text():
    matcher = compile_selectors([parse_selector("b")])
    for word in ("one", "", "two"):
        tokens, (match,) = matcher(f"<p><b id={word}>{word}</b>")
        assert [tokens[index] for index in match.texts] == [word]


@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "</",
                "<a",
                "<td",
                "<!--",
                "-->",
                "<script",
                '"',
                "=",
                " class=a",
                "x",
            ]
        )
    )
)
def test_tokenization_is_lossless_for_arbitrary_markup(fragments):
    html = "".join(fragments)
    assert "".join(compile_selectors([parse_selector(".a")])(html)[0]) == html


@pytest.mark.parametrize(
    "fragment",
    ["<a ", '<a b="', "<!--", "<script>", "<", "<a b='c", "<div>", "<b></i>"],
)
def test_unclosed_markup_parses_in_linear_time(fragment):
    start_time = time.perf_counter()
    texts(".a", fragment * 50_000)
    assert time.perf_counter() - start_time < 5

"""The tolerant HTML tree builder and the path subset."""

from __future__ import annotations

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleaner.functions.html import compile_path, parse_html, select, select_rows


def sel(src, path):
    return select(parse_html(src), path, src)


def test_text_nodes_are_direct_and_untrimmed():
    src = "<div> a <b>x</b> b <i>y</i>c</div>"
    assert sel(src, "//div/text()") == [" a ", " b ", "c"]


def test_entities_decoded_in_text_and_attributes():
    src = '<p title="a &amp; b">x &lt; y &copy;</p><a href="/q?a=1&amp;b=2">l</a>'
    assert sel(src, "//p/text()") == ["x < y ©"]
    assert sel(src, "//p/@title") == ["a & b"]
    assert sel(src, "//a/@href") == ["/q?a=1&b=2"]


def test_void_elements_and_unclosed_paragraphs():
    src = "<body><p>one<br>two<img src=x><p>three<div>four</div></body>"
    assert sel(src, "//p/text()") == ["one", "two", "three"]
    assert sel(src, "//div/text()") == ["four"]
    assert sel(src, "//body/div/text()") == ["four"]


def test_list_items_close_each_other():
    src = "<ul><li>a<li>b<li>c</ul>"
    assert sel(src, "//ul/li/text()") == ["a", "b", "c"]


def test_script_content_is_text_not_markup():
    src = "<head><script>if(a<b){x='</p>'}</script></head><body><p>t</p></body>"
    assert sel(src, "//script/text()") == ["if(a<b){x='</p>'}"]
    assert sel(src, "//p/text()") == ["t"]


def test_comments_split_text_and_are_not_selected():
    src = "<div>a<!-- c -->b</div>"
    assert sel(src, "//div/text()") == ["a", "b"]


def test_positions_count_same_named_children():
    src = "<div id='m'><span>s</span><div>1</div><p>x</p><div>2</div><div>3</div></div>"
    assert sel(src, "//*[@id='m']/div[2]/text()") == ["2"]
    assert sel(src, "//*[@id='m']/div[4]/text()") == []
    assert sel(src, '//*[@id="m"]/span[1]/text()') == ["s"]


def test_descendant_results_are_unique_and_in_document_order():
    src = "<div><ul><li><input value='a'/></li><div><ul><li><input value='b'/></li></ul></div></ul></div>"
    assert sel(src, "//div/ul//input/@value") == ["a", "b"]


def test_element_result_is_source_markup():
    src = "<body><span id='j'>City <b>x</b></span><span id='k'>open"
    assert sel(src, "//span[@id='j']") == ["<span id='j'>City <b>x</b></span>"]
    assert sel(src, "//span[@id='k']") == ["<span id='k'>open"]


def test_attribute_predicates_and_missing_attributes():
    src = '<a href="1">x</a><a>y</a><a href="">z</a><a class="c" href="2">w</a>'
    assert sel(src, "//a/@href") == ["1", "", "2"]
    assert sel(src, '//a[@class="c"]/@href') == ["2"]
    assert sel(src, "//a[@href]/text()") == ["x", "z", "w"]


def test_rows_gather_the_ith_child_of_each_container():
    src = "<div id='m'><div><span>d1</span><div>e1</div></div><div><span>d2</span></div></div>"
    rows = select_rows(parse_html(src), "//*[@id='m']", "div", {"d": "span/text()", "e": "div/text()"}, src, 30)
    assert [r["d"] for r in rows] == [["d1"], ["d2"]]
    assert [r["e"] for r in rows] == [["e1"], []]
    assert rows[1]["_markup"] == ["<div><span>d2</span></div>"]
    assert len(select_rows(parse_html(src), "//*[@id='m']", "div", {}, src, 1)) == 1


def test_unsupported_paths_are_rejected():
    with pytest.raises(ValueError):
        compile_path("//a[contains(@href, 'x')]")
    with pytest.raises(ValueError):
        compile_path("//a/following-sibling::b")


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("<>/=\"' abcdpli&;#!-x\né")), max_size=200))
def test_parsing_never_raises(text):
    root = parse_html(text)
    for path in ("//a/@href", "//p/text()", "//div", "//*[@id='m']/div[2]/span/text()"):
        select(root, path, text)


# Expected values below are written by hand from the HTML standard's rules.


@pytest.mark.parametrize(
    "page,path,want",
    [
        ("<title>a<b>x</b>c &amp; d</title><a href=y>z</a>", "//title/text()", ["a<b>x</b>c & d"]),
        ("<textarea><a href=q></textarea><a href=r>", "//a/@href", ["r"]),
        ("<title>never closed <a href=r>", "//a/@href", ["r"]),
        ("<div>a</span>b</div>", "//div/text()", ["ab"]),
        ("<div><p>1</p></p><p>3</p></div>", "//div/p[3]/text()", ["3"]),
        ("<p>a</p><![foo[ bar ]]><a href=x>y</a>", "//a/@href", ["x"]),
    ],
)
def test_markup_is_read_as_a_browser_reads_it(page, path, want):
    assert select(parse_html(page), path, page) == want


def test_unclosed_tags_are_read_in_linear_time():
    page = "<p>" + "<div>" * 50_000 + "<table>" + "<span>" * 50_000
    started = time.monotonic()
    parse_html(page)
    assert time.monotonic() - started < 10


def test_references_in_attributes():
    """Expected values by the HTML standard's attribute rule, written by hand."""
    cases = {
        "x?a=1&amp;b=2&copy=3": "x?a=1&b=2&copy=3",
        "x?a&reg=2&lt;": "x?a&reg=2<",
        "&copy": "©",
        "&copy;=&copyx;&#65;&#x42 &nosuch; &notit;": "©=&copyx;AB &nosuch; &notit;",
        "&ampamp=1 &amp": "&ampamp=1 &",
    }
    for written, value in cases.items():
        page = f"<p>1<a class=b href=\"{written}\" TITLE='{written}' data-x>t</a>"
        root = parse_html(page)
        assert select(root, "//a/@href", page) == [value]
        assert select(root, "//a/@title", page) == [value]
    page = "<a href=/a&amp;b&copy=1/>x</a><input value=&lt;b&gt; disabled>"
    assert select(parse_html(page), "//a/@href", page) == ["/a&b&copy=1/"]
    assert select(parse_html(page), "//input/@value", page) == ["<b>"]

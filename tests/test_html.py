"""Ballot and article extraction on small pages built here (all names and text made up)."""

import time

import pytest

from pickrank.functions import html


def _page(blocks_html):
    return f"<html><head><meta charset='utf-8'></head><body>{blocks_html}</body></html>"


def _block(name, tickers, attr=True):
    rows = "".join(f"<tr><td>{i}</td><td>{t}</td></tr>" for i, t in enumerate(tickers, 1))
    name_attr = f' data-name="{name}"' if attr else ""
    return f'<div class="bx-corretoras"{name_attr}><table><tbody>{rows}</tbody></table></div>'


def _ballots(text):
    return [(b, s, i) for b, _named, s, i in html.ballot_blocks(text) if i]


def test_blocks_come_in_page_order():
    page = _page(_block("Norte", ["QZLA4", "QMNB3", "QZLA4"]) + "<p>between</p>" + _block("Serra Azul", ["QTRE3"]))
    assert _ballots(page) == [(1, "Norte", ["QZLA4", "QMNB3", "QZLA4"]), (2, "Serra Azul", ["QTRE3"])]


def test_blocks_without_tickers_are_no_ballots():
    for inside in ("", "<table></table>", "<tbody><tr><td>only a number</td></tr></tbody>", "<tbody><tr><td>7</td><td> \n </td></tr></tbody>"):
        assert _ballots(_page(f'<div class="bx-corretoras" data-name="Norte">{inside}</div>')) == []
    assert _ballots(_page("<p>no list this month</p>")) == []


def test_block_without_or_with_empty_name():
    rows = "<tbody><tr><td>9</td><td>QTRE3</td></tr></tbody></div>"
    assert _ballots(_page('<div class="bx-corretoras">' + rows)) == [(1, "Desconhecida", ["QTRE3"])]
    assert _ballots(_page('<div class="bx-corretoras" data-name="">' + rows)) == [(1, "", ["QTRE3"])]


def test_text_ends_at_comments_and_stray_end_tags():
    page = _page(_block("Norte", ["AB <!-- x --> CD", "EF </i> GH", "IJ <![if x]> KL"]))
    assert _ballots(page) == [(1, "Norte", ["ABCD", "EFGH", "IJKL"])]


def test_odd_declarations_and_charsets_do_not_stop_a_page():
    body = ('<meta charset="hex"><![foo]><!wrong><?pi?>' + _block("Norte", ["QZLA4"])).encode()
    assert _ballots(html.page_text(body)) == [(1, "Norte", ["QZLA4"])]
    for charset in ("hex", "idna", "undefined", "rot13", "no such", "a\0b", ""):
        assert html.decode_body(b"abc", charset) == ("abc", False)


def test_main_text_of_layout_classes_and_deep_pages():
    assert html.main_text('<div class="layout no-sidebar"><p>Story.</p></div>') == "Story."
    assert html.main_text('<article class="post has-comments"><p>Story.</p></article>') == "Story."
    assert html.main_text("<article>" + "<p>x" * 5000 + "</article>") == "\n".join("x" * 5000)


def test_main_text_ignores_containers_within_boilerplate():
    comment = '<div class="comments"><article>A reader says so.</article></div><aside><article>Also read</article></aside>'
    assert html.main_text(f"<main><p>Story.</p></main>{comment}") == "Story."
    assert html.main_text(f"<main><p>Story.</p>{comment}</main>") == "Story."


def test_decoys_are_not_blocks():
    page = _page(
        "<script>var x='<div class=\"bx-corretoras\" data-name=\"Fake\">';</script>"
        '<!-- <div class="bx-corretoras" data-name="Commented"><tbody><tr><td>1</td><td>Q</td></tr></tbody></div> -->'
        '<div class="bx-corretoras-resumo" data-name="S"><tbody><tr><td>1</td><td>Q</td></tr></tbody></div>'
        + _block("Real", ["AAAA3"]))
    assert _ballots(page) == [(1, "Real", ["AAAA3"])]


def test_cell_text_rules():
    page = _page('<div class="card bx-corretoras shadow" data-name="  N \n"><table><tbody>'
                 '<tr><td>1</td><td><b>QM</b>RZ11</td></tr>'
                 '<tr><td>2</td><td><a href="/x" title="T">QPHX3</a></td></tr>'
                 '<tr><td>3</td><td>\n   QWFX3  </td></tr>'
                 '<tr><td colspan=4>-</td></tr>'
                 '<tr><th>h</th><td>only one td</td></tr>'
                 '<tr><td>4</td><td>A&amp;B</td></tr>'
                 '</tbody><tbody><tr><td>5</td><td>SECOND</td></tr></tbody></table></div>')
    assert _ballots(page) == [(1, "N", ["QMRZ11", "QPHX3", "QWFX3", "A&B"])]


def test_same_name_twice_and_nested_blocks():
    inner = _block("In", ["I1"])
    page = _page('<div class="bx-corretoras" data-name="Out">' + inner + "</div>" + _block("Out", ["O2"]))
    blocks = html.ballot_blocks(page)
    # The outer block's first tbody is the inner block's.
    assert [(b, s, i) for b, _n, s, i in blocks] == [(1, "Out", ["I1"]), (2, "In", ["I1"]), (3, "Out", ["O2"])]


def test_unclosed_tags_and_stray_end_tags():
    page = ('<html><body></span><div class="bx-corretoras" data-name="U"><tbody>'
            '<tr><td>1<td><b>ABCD3</tr><tr><td>2</td><td>EFGH4</td></tr></tbody></div>')
    assert _ballots(page) == [(1, "U", ["ABCD3", "EFGH4"])]


def test_charset_detection_and_decoding():
    latin = "<html><head><meta charset=\"ISO-8859-1\"></head><body>Gest\xe3o</body></html>".encode("latin-1")
    assert html.declared_charset(latin) == "iso-8859-1"
    assert html.page_text(latin).endswith("Gestão</body></html>")
    assert html.declared_charset(b"<html><body>x</body></html>") == "utf-8"
    # Invalid UTF-8 bytes are replaced, and flagged.
    text, invalid = html.decode_body(b"<p>a\xff\xfeb</p>", "utf-8")
    assert invalid and "�" in text
    assert html.decode_body(b"", "utf-8") == ("", False)
    # A charset inside a comment or script does not count.
    tricky = b"<!-- <meta charset='latin-1'> --><script>'<meta charset=x>'</script><meta charset='UTF-8'>"
    assert html.declared_charset(tricky) == "utf-8"


def test_main_text_prefers_article():
    page = ("<html><head><title>T</title><style>.a{}</style></head><body><nav><a href='/'>Home</a></nav>"
            "<div class='ad banner'>Buy now</div><article><h1>Headline</h1><p>First <b>para</b>graph with "
            "<a href='/x'>a link</a>.<p>Second &amp; last.</article><aside>side</aside>"
            "<div class='comments'>bad comment</div><form>f</form><footer>foot</footer></body></html>")
    assert html.main_text(page) == "Headline\nFirst paragraph with a link.\nSecond & last."


def test_main_text_falls_back_to_dense_blocks():
    page = ("<html><body><div><a href='/1'>one</a> <a href='/2'>two</a></div>"
            "<div><p>A paragraph of real words that is not a list of links at all.</p></div></body></html>")
    assert html.main_text(page) == "A paragraph of real words that is not a list of links at all."


def test_main_text_nothing_left():
    assert html.main_text("<html><body><nav>menu</nav><footer>f</footer></body></html>") is None
    assert html.main_text(None) is None


def test_text_between_tags_is_one_string():
    page = _page('<div class="bx-corretoras" data-name="N"><tbody><tr><td>1</td><td> a < b </td></tr></tbody></div>')
    assert _ballots(page) == [(1, "N", ["a < b"])]


@pytest.mark.parametrize("piece", ["<p>x</b>", "</i>", "a < b ", "<div><p>t</span></em>", "<form><input>"])
def test_broken_pages_take_time_in_proportion(piece):
    # Made-up pages of half a megabyte with tags that never close or were never opened.
    began = time.process_time()
    html.main_text(piece * (500_000 // len(piece)))
    assert time.process_time() - began < 20


def test_a_form_around_the_page_keeps_its_article():
    page = "<body><form id='page'><input name='q'><nav>n</nav><article><p>Story</p><form>box <input></form></article></form></body>"
    assert html.main_text(page) == "Story"
    assert html.main_text("<body><form><form><div><p>Text</p></div></form></form></body>") == "Text"

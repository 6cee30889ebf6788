"""Pages without an article element: nothing of the text may be lost."""

from __future__ import annotations

import pytest

from ledgerflow.llm.main_text import _Lines, main_text


def prose(name: str, words: int) -> str:
    return f"{name} " + "reads as plain text with enough words " * (words // 7) + "here."


LONG, OTHER = prose("First", 260), prose("Second", 140)
TABLE = "<table>" + "".join(f"<tr><td>{prose(str(i), 60)}</td></tr>" for i in range(8)) + "</table>"
MENU = "<nav><a href=/>Home</a></nav>"


@pytest.mark.parametrize("body, kept", [
    (f"<div class=top><h1>Title</h1><p>In short.</p></div><div class=entry-content><p>{LONG}</p><p>{OTHER}</p></div>",
     ["Title", "In short.", LONG, OTHER]),
    (f"<div><p>{LONG}</p></div><div><p>{OTHER}</p></div>", [LONG, OTHER]),
    (f"<div><p>{OTHER}</p>{TABLE}<p>{LONG}</p></div>", [OTHER, *(prose(str(i), 60) for i in range(8)), LONG]),
])
def test_all_of_the_text_is_kept(body, kept):
    page = f"<html><body>{MENU}<div id=page>{body}</div><footer>Imprint</footer></body></html>"
    assert main_text(page).split("\n\n") == kept


@pytest.mark.parametrize("page, kept", [
    (f"<body><form id=aspnetForm>{MENU}<div><h1>Title</h1><p>{LONG}</p></div></form></body>", ["Title", LONG]),
    (f"<div class='elementor-widget-wrap'><p>{LONG}</p><p>{OTHER}</p></div>", [LONG, OTHER]),
    (f"<div class='site has-sidebar'><p>{LONG}</p><div class=sidebar>More</div><p>{OTHER}</p></div>", [LONG, OTHER]),
    (f"<article><p>{LONG}<p class=share>Share this<p>{OTHER}</article>", [LONG, OTHER]),
    (f"<article><p>{LONG}</p></article><article><p>{OTHER}</p></article>", [LONG, OTHER]),
    (f"<article><p>{LONG}</p></article><article class=comment><p>{OTHER}</p></article>", [LONG]),
    (f"<article><p>{LONG}</p></article><section class=comments><article><p>{OTHER}</p></article></section>", [LONG]),
    (f"<article><p>{LONG}</p><form><p>Your address</p></form></article>", [LONG]),
])
def test_wrappers_unclosed_paragraphs_and_comments(page, kept):
    assert main_text(page).split("\n\n") == kept


def test_unclosed_elements_do_not_pile_up():
    parser = _Lines()
    parser.feed("<article>" + "<p>some text" * 5000 + "<ul>" + "<li>an item" * 5000)
    assert len(parser.open) < 10 and len(parser.lines) == 9999

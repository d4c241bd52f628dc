"""What belongs to an article stays, whatever its parts are called; made-up pages."""

import pytest

from starmart.llm.html_text import extract_main_text, main_text

PROSE = ("Some text, with marks; it goes on, and on. " * 14).strip()


@pytest.mark.parametrize("around", ["<article>{}</article>", "<div>{}</div>", "<main>{}</main>"])
def test_headings_with_ids_stay(around):
    body = f"<p>{PROSE}</p><h2 id='related-work'>Related work</h2><p>{PROSE}</p><h2 id=search>Search</h2><p>{PROSE}</p>"
    assert main_text(around.format(body)).split("\n\n") == [PROSE, "Related work", PROSE, "Search", PROSE]


@pytest.mark.parametrize("name", ["id='search'", "id='informed-consent'", "class='share-prices'", "class='social-history intro'"])
def test_sections_of_an_article_stay(name):
    page = f"<article><p>{PROSE}</p><section {name}><p>{PROSE} Here.</p></section></article>"
    assert main_text(page) == f"{PROSE}\n\n{PROSE} Here."


@pytest.mark.parametrize("name", ["share", "share-buttons", "related-posts", "comment-list", "ad", "newsletter-form", "menu--open"])
def test_foreign_parts_of_an_article_go(name):
    page = f"<article><p>{PROSE}</p><div class='x {name}'><p>{PROSE} There.</p></div><p>{PROSE}</p></article>"
    assert main_text(page) == f"{PROSE}\n\n{PROSE}"
    assert main_text(page.replace("class='x", "role='").replace(name, "complementary")) == f"{PROSE}\n\n{PROSE}"


@pytest.mark.parametrize("around", ["<article>{}</article>", "<div>{}</div>"])
def test_tables_and_lists_between_paragraphs_stay(around):
    cells = "".join(f"<tr><td>a{k}</td><td>{k}.5</td></tr>" for k in range(6))
    items = "".join(f"<li>part {k}" for k in range(5))
    links = "".join(f"<li><a href='/{k}'>Page {k}</a></li>" for k in range(9))
    body = f"<p>{PROSE}</p><table>{cells}</table><p>{PROSE}</p><ul>{items}</ul><p>{PROSE}</p>"
    expected = [PROSE, *(x for k in range(6) for x in (f"a{k}", f"{k}.5")), PROSE, *(f"part {k}" for k in range(5)), PROSE]
    assert main_text(f"<ul>{links}</ul>{around.format(body)}<ul>{links}</ul>").split("\n\n") == expected


def test_quotes_count_only_around_attribute_values():
    assert main_text("<p title=Don't>First one.</p><p>Second one isn't here.</p>") == "First one.\n\nSecond one isn't here."
    assert main_text("<p title=\"a > b\" lang='<en>'>First one.</p><p data-x = 'y>z'>Second.</p>") == "First one.\n\nSecond."
    assert main_text(f"<p>{PROSE}</p><p title='open>Rest of it.") != ""


def test_repeated_rows_empty_tables_and_long_pages(spark):
    long = "".join(f"<p>{PROSE} {k}</p>" for k in range(3000))
    rows = [(1, "u", long, "own"), (1, "u", long, "own"), (None, None, None, "own"), (2, "v", "", None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    got = extract_main_text(pages).collect()
    assert sorted((r.page_id or 0, r.n_chars) for r in got) == [(0, 0), (1, got[0].n_chars), (1, got[0].n_chars), (2, 0)]
    assert got[0].text.count("\n\n") == 2999
    assert extract_main_text(pages.limit(0)).collect() == []

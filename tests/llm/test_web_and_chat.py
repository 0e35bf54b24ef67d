import hashlib

import pytest

from lotcast.llm import chat, html_text, warc

TURNS = "conv_id long, turn long, role string, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_read_back_exactly(spark):
    # Made-up turns that hold the template's own marks and other control strings.
    texts = ["<|end|>\n", "<\\|end|>", "<|>", "<\\\\|user|>\n", "</s>[INST] ok [/INST]", "||>", "", None, "a\r\n$1 \\", "\\<|\\", "long " * 50_000]
    rows = [(i, n, role, texts[(i + n) % len(texts)]) for i in range(len(texts)) for n, role in enumerate(["system", "user", "assistant", "user", "assistant"])]
    got = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(rows, TURNS)).collect()}
    for i in range(len(texts)):
        own = [(role, text or "") for c, _, role, text in rows if c == i]
        loss = "".join(text for role, text in own if role == "assistant")
        assert tuple(got[i])[1:5] == (5, sha("".join(f"{r}\n{t}\n" for r, t in own)), len(loss), sha(loss))
        assert got[i].in_order


@pytest.mark.parametrize(
    ("roles", "in_order"),
    [(["user", "assistant"], True), (["system", "user"], True), (["assistant"], False), (["user", "user"], False), ([None, "user"], False), (["user", "tool|>\nx"], False), (["user", "system"], False)],
)
def test_turn_order(spark, roles, in_order):
    rows = spark.createDataFrame([(1, n, role, "x") for n, role in enumerate(roles)], TURNS).selectExpr("*", "'y' AS state", "1 AS part")
    row = chat.conversation_digests(rows).first()
    assert row.in_order is in_order and row.turns_sha256 == sha("".join(f"{r or ''}\nx\n" for r in roles))


def test_no_conversations(spark):
    assert chat.conversation_digests(spark.createDataFrame([], TURNS)).count() == 0


PAGES = "page_id long, url string, html string, captured_at timestamp"


def test_archives_and_index(spark):
    from datetime import datetime

    day = lambda n: datetime(2026, 1, n)
    rows = [
        (5, "https://www.example.com/b?x=1", "<p>é</p>", day(3)),
        (2, "http://example.com/b?x=1", "<p>é</p>", day(4)),
        (3, "http://a.example.com/", "WARC/1.1\r\n\r\nContent-Length: 7\r\n\r\n", day(1)),
        (7, None, None, None),
        (8, "http://[bad\r\nurl", "", day(2)),
        (9, "http://example.com/b?x=1", "long " * 100_000, day(2)),
    ]
    frame = spark.createDataFrame(rows, PAGES).selectExpr("*", "'z' AS payload_digest", "'z' AS first")
    found = warc.archive_and_index(frame.repartition(3)).collect()
    assert [r.url_key for r in found] == sorted(r.url_key for r in found)
    assert [r.page_id for r in found if r.url_key == "com,example)/b?x=1"] == [9, 5, 2]
    assert {r.page_id: r.refers_to for r in found} == {5: 2, 2: None, 3: None, 7: None, 8: 7, 9: None}
    assert {r.page_id: r.payload_bytes for r in found} == {i: len((h or "").encode()) for i, _, h, _ in rows}
    assert warc.archive_and_index(spark.createDataFrame([], PAGES)).count() == 0


@pytest.mark.parametrize("k", [0, 1, 2, 5, 8])
def test_loser_tree_merges_runs(k):
    runs = [sorted((f"k{(i * j) % 7}", str(j), i * 100 + j) for j in range(i * 3)) for i in range(k)]
    assert list(warc.merge(runs)) == sorted(row for run in runs for row in run)


def test_article_without_the_rest(spark):
    article = "<article><h1>Title &amp; more</h1><p>One <b>bo</b>ld word&nbsp;here.<br>Next\n line<div class='ad'>Buy</div><p>Last &lt;p&gt;.</p><section id=comments>Me too</section></article>"
    page = f"<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href='/'>Home page</a></nav>{article}<aside>More</aside><footer>Imprint of the site</footer></body>"
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<nav>only a menu</nav>"), (5, "u", "plain text"), (6, "u", "<div><form>x<p>never closed"), (7, "u", "<p>" + "w " * 50_000)]
    got = {r.page_id: r for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS text")).collect()}
    assert got[1].text == "Title & more One bold word here. Next line Last <p>."
    assert [got[i].text for i in (2, 3, 4, 5)] == ["", "", "", "plain text"]
    assert got[6].text == "x never closed" and got[7].n_chars == 99_999
    assert html_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


WRAPPERS = ["form id='aspnetForm'", "div class='has-sidebar'", "div class='with-sidebar'", "div class='no-sidebar'", "section class='no-comments'", "div id='modalPage'"]


@pytest.mark.parametrize("inner", ["article", "main", "div"])
def test_wrappers_keep_the_article(inner):
    words = "The text of the page has some words of its own."
    menu = "<nav><a href='/'>Home</a></nav><div class='menu'>" + "<a href='/x'>Some other page</a>" * 9 + "</div>"
    for wrapper in WRAPPERS:
        close = f"</{wrapper.split()[0]}>"
        body = f"<{inner}><p>{words}</p></{inner}><div class='sidebar'>Beside it</div>"
        for page in (f"<{wrapper}>{menu}{body}{close}", f"{menu}<{wrapper}>{body}{close}<footer>Imprint</footer>",
                     f"<form>{menu}<{wrapper}>{body}{close}</form>", f"<main><{wrapper}>{body}{close}</main>"):
            assert html_text.article_text(f"<html><body>{page}</body></html>", {}, 0.1) == words, page


def test_long_comments_and_teasers_stay_out():
    """Made-up pages whose comments are longer than the article, also as article elements."""
    comments = "<div id='comments'>" + "<article class='comment'><p>I have a lot to say about this.</p></article>" * 5 + "</div>"
    related = "<section class='related'><article><p>Read this too</p></article></section>"
    aside = "<aside><article><p>A teaser of another page</p></article></aside>"
    for text in ("<article><p>A short text of the page.</p></article>", "<div><p>A short text of the page.</p></div>"):
        for page in (f"{aside}{text}{comments}", f"<main>{text}{comments}</main>", f"<form>{aside}{text}{comments}</form>"):
            assert html_text.article_text(page, {}, 0.1) == "A short text of the page.", page
    assert html_text.article_text(f"<main><article><p>A short text of the page.</p></article>{related}</main>", {}, 0.1) == "A short text of the page."
    advert = "<div class='ad'>This made-up advert has many more words than the text that it stands beside.</div>"
    assert html_text.article_text(f"{advert}<article><p>A short text of the page.</p></article>", {}, 0.1) == "A short text of the page."


def words(n, letter):
    return " ".join(f"{letter}{i}" for i in range(n))


def made_up_site(spark):
    """Thirty made-up pages of one site whose markup names the article."""
    menu = "<nav><ul><li><a href='/a'>One</a></li><li><a href='/b'>Two</a></li></ul></nav><div class='teaser'>" + words(15, "t") + "</div>"
    rows = [(i, "u", f"<html><body>{menu}<article><h1>{words(4, 'h')}</h1><p>{words(60, 'p')}</p></article><footer>{words(12, 'f')}</footer></body></html>") for i in range(30)]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_learned_costs_reject_menus_without_name_lists(spark, monkeypatch):
    site = made_up_site(spark)
    costs = html_text.tag_costs(site)
    twice = html_text.tag_costs(site.unionByName(site.selectExpr("page_id + 100 AS page_id", "url", "html")))
    assert twice == pytest.approx(costs)  # costs don't grow with the number of pages
    monkeypatch.setattr(html_text, "_left_out", lambda *_: False)
    assert {html_text.article_text(r.html, costs) for r in site.collect()} == {f"{words(4, 'h')} {words(60, 'p')}"}


def test_learned_costs_keep_every_word_of_other_layouts(spark):
    costs = html_text.tag_costs(made_up_site(spark))
    for page, want in [
        (f"<main><h1>Short title here</h1><article>{words(40, 'a')}</article></main>", f"Short title here {words(40, 'a')}"),
        (f"<article>{words(20, 'a')}</article><div>{words(30, 'b')}</div><div>{words(20, 'c')}</div>", f"{words(20, 'a')} {words(30, 'b')} {words(20, 'c')}"),
        (f"<main><article>{words(40, 'a')}</article><article>{words(45, 'b')}</article></main>", f"{words(40, 'a')} {words(45, 'b')}"),
        (f"<article>{words(9, 'a')}<div class='ad'>Buy this</div>{words(90, 'b')}<ul><li>x<li><a href='/'>y</a></ul></article>", f"{words(9, 'a')} {words(90, 'b')} x y"),
        (f"<my-custom-element>{words(9, 'a')}</my-custom-element>", words(9, "a")),
    ]:
        assert html_text.article_text(f"<html><body><nav><a href='/'>Home</a></nav>{page}</body></html>", costs) == want


@pytest.mark.parametrize("piece", ["<a ", "<a '", "<!", "<b x=\"<", "<div class='", "<main>", "<form><main>"])
def test_broken_markup_is_read_in_linear_time(piece):
    import time

    begun = time.perf_counter()
    html_text.article_text(piece * (1_000_000 // len(piece)), {})
    assert time.perf_counter() - begun < 15  # minutes or hours if every tag searched the whole page


def test_best_stretch_equals_brute_force():
    import random

    rng = random.Random(1)
    for _ in range(200):
        scores = [rng.randint(-5, 5) for _ in range(rng.randint(0, 12))]
        start, end = html_text.best_stretch(scores)
        assert sum(scores[start:end]) == max([0, *(sum(scores[i:j]) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1))])

"""Main texts of pages made up for the test."""

from __future__ import annotations

import random
import time

import pytest

from spikelake.llm import main_text

SCHEMA = "page_id long, url string, html string, text string, host string, template int"
WORDS = "the of and river stone light under seven quiet paper window morning table green letter".split()


def words(seed: object, n: int = 12) -> str:
    rng = random.Random(str(seed))
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<div class='layout has-sidebar'><article><p>A b<p>c</article><div class=sidebar>x</div></div>", "A b c"),
        ("<div id=no-comments><article>A</article></div>", "A"),
        ("<form action=/><nav>menu</nav><article>A <form><input> find</form></article></form>", "A"),
        ("<form><div>A long text without an article element</div><div class=menu>x</div></form>", "A long text without an article element"),
        ("<article>A <div class='share-price-analysis'>b</div><div class='share-buttons'>x</div></article>", "A b"),
        ("<article>A</article><article class=comment>x</article><div class='comment-list'><article>y</article></div>", "A"),
        ("<p title=it's>A</p><p title='a > b'>c</p>", "A c"),
        ("<div>x</div><main><h1>A</h1>b</main>", "A b"),
        ("<div role=main>A</div><p>x", "A"),
        ("<div class='content-sidebar-wrap'><p>All of the text stands here</div><div class=sidebar>x</div>", "All of the text stands here"),
        ("<ul><li>A<ul><li>b</ul><li>c</ul>", "A b c"),
        ("<p>A" + "<b>" * 20 + "b<div>c</div>", "A b c".replace("A b", "Ab")),
        ("<table><tr><td><p>A<td>b</table>", "A b"),
        ("A &amp;  &lt;b&gt;<script>x<p></script><!-- y --><br>c", "A & <b> c"),
        (None, ""),
        ("", ""),
    ],
)
def test_marks_decide_by_whole_names(page, text):
    assert main_text.main_text(main_text.parse(page)) == text


def extracted(spark, rows):
    pages = spark.createDataFrame([(i, url, html, "old", "clash", 1) for i, url, html in rows], SCHEMA)
    return [(r.page_id, r.text) for r in main_text.extract(pages).collect()]


def test_template_behind_long_and_differing_pages(spark):
    """An unmarked menu, a notice in the middle and a footer go, however many blocks stand between them."""
    rows, want = [], {}
    for i in range(12):
        before, after = ([words((i, k, part)) for k in range(150 + 9 * i)] for part in "ab")
        body = [*(f"<p>{t}</p>" for t in before), "<div>Follow us today</div>", *(f"<p>{t}</p>" for t in after)]
        rows.append((i, f"https://h.example/{i}", f"<body><div>Home News</div><div>{''.join(body)}</div><div>All rights reserved</div></body>"))
        want[i] = " ".join(before + after)
    odd = [(50, "https://h.example/empty", ""), (51, "https://h.example/null", None), (52, None, "a < b &lt;c"), (53, "https://h.example/x", "<p>other</p>")]
    copies = [(100 + k, f"https://h.example/copy{k}", rows[0][2]) for k in range(30)]  # most pages of the host are one article
    got = extracted(spark, rows + odd + copies + rows[:1])
    assert len(got) == len(rows) + len(odd) + len(copies) + 1
    assert dict(got) == want | {50: "", 51: "", 52: "a < b <c", 53: "other"} | {100 + k: want[0] for k in range(30)}


def test_two_articles_tell_no_template_and_no_pages_give_no_rows(spark):
    rows = [(i, "https://two.example/", f"<p>Home</p><p>{words(i)}</p>") for i in range(2)]
    assert dict(extracted(spark, rows)) == {i: f"Home {words(i)}" for i in range(2)}
    assert extracted(spark, []) == []


def test_constant_texts_are_found_behind_many_more_children():
    """A notice is matched although one page has 150 more teasers before it, all with a text that the other page has."""

    def page(seed, teasers):
        before = "".join(f"<div><p>{words((seed, k))}</p><p>more</p></div>" for k in range(teasers))
        notices = "".join(f"<section><p>Notice {k}</p><p>{words((seed, k, 'n'))}</p></section>" for k in range(60))
        return main_text.parse(f"<body>{before}{notices}<p>{seed}</p></body>")

    long, short = page("a", 155), page("b", 5)
    notices = {main_text._key(p) for p in long.nodes if p.text.startswith("Notice")}
    assert len(notices) == 60
    assert notices <= main_text.constants(long, short)
    assert notices <= main_text.constants(short, long)


def test_long_lists_are_aligned_as_well_as_short_ones(monkeypatch):
    def children(seed):
        rng = random.Random(seed)
        return main_text.parse("".join(f"<{t}><i>{rng.randrange(9)}</i><b>{rng.randrange(9)}</b></{t}>" for t in rng.choices(["div", "section"], k=70))).inner

    def common(pairs):
        return sum(1 + (x.text == y.text) + len({c.likeness for c in x.inner} & {c.likeness for c in y.inner}) for x, y in pairs)

    a, b = children(1), children(2)
    divided = list(main_text._aligned(a, b))
    monkeypatch.setattr(main_text, "ALIGNED", 100)
    assert common(divided) == common(main_text._aligned(a, b))


def test_large_and_deep_pages_end_in_seconds():
    def table(seed):
        cells = ("".join(f"<td>{words((seed, r, c), 2)}</td>" for c in range(20)) for r in range(500))
        return main_text.parse("<table>" + "".join(f"<tr>{row}</tr>" for row in cells) + "</table><p>footer</p>")

    start = time.perf_counter()
    found = main_text.constants(table(1), table(2))
    deep = main_text.parse("<div>" * 20_000 + "deep" + "</div>" * 20_000)
    assert main_text.main_text(deep) == "deep"
    assert main_text.constants(deep, deep)
    assert time.perf_counter() - start < 20
    assert main_text._key(main_text.parse("<p>footer</p>").inner[0]) in found

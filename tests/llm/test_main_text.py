"""Main text of pages made up for these tests."""

import random

import pytest

from tallyframe.llm.main_text import learnt_costs, main_text, with_main_text

STORY = ["A long way home", "The first paragraph has a good number of words in it.", "Short one.", "The last paragraph ends the story after some more words."]
AROUND = {
    "menu": "<nav><ul><li><a href='/'>Home</a><li><a href='/news'>All the latest news</a></ul></nav>",
    "class menu": "<div id='mainMenu'><a href='/'>Home page of this site</a></div>",
    "header": "<header><h2>The site with many interesting stories for everyone</h2></header>",
    "advert": "<div class='ad'>Buy one and get another one for free, today only!</div>",
    "aside": "<aside><article><h3>More stories you may want to read next</h3></article></aside>",
    "notice": "<div class='cookie-notice'><p>This site uses cookies to remember you. <button>Fine</button></p></div>",
    "form": "<form action='/s'><label>Write to us and say what you think</label><input name=q><textarea>Text</textarea></form>",
    "comments": "<section id='comments'><article class='comment'><p>First! What a great story, thank you so much for it.</p></article></section>",
    "script": "<script>if (a < b) document.write('<p>text of a script</p>')</script><style>p > a {color: red}</style>",
    "footer": "<footer>&copy; The site, all rights reserved, and so on and on</footer>",
    "hidden": "<div style='display: none'>Text that nobody sees on this page</div>",
    "comment": "<!-- <p>a remark of the author with enough words to count</p> -->",
}


def page(rng, container):
    parts = [f"<h1>{STORY[0]}</h1>", f"<p>{STORY[1].replace('good', '<b>good</b>')}", f"<p>\n {STORY[2]}<br>", f"<div><p>{STORY[3]}</p></div>"]
    for name in rng.sample(list(AROUND), 3):
        if name != "header":
            parts.insert(rng.randint(0, 4), AROUND[name])
    before, after = ("".join(rng.sample(list(AROUND.values()), 4)) for _ in range(2))
    return f"<!DOCTYPE html><html><head><title>Title</title></head><body class='has-sidebar'>{before}<{container}>{''.join(parts)}</{container}>{after}</body></html>"


@pytest.mark.parametrize("container", ["article", "main", "div class='content'", "td"])
def test_only_the_story_is_left(container):
    rng = random.Random(5)
    for _ in range(200):
        made = page(rng, container).replace("</div class='content'>", "</div>")
        assert main_text(made, {}).split("\n") == STORY, made


def test_unlabelled_text_around_the_story_loses_to_it():
    made = ("<div><div>Site of stories</div></div><div><h1>{}</h1><p>{}<p>{}<p>{}</div><div><div>Imprint and terms</div></div>").format(*STORY)
    assert main_text(made, {}).split("\n") == STORY


def test_costs_follow_the_labelled_pages(spark):
    labelled = "<body><center>Words outside</center><article><p>Words inside</p><section><p>and more</p></section></article></body>"
    pages = spark.createDataFrame([(labelled,)] * 30 + [(None,), ("",), ("<article><article>",)], "html string")
    costs = learnt_costs(pages)
    assert costs["p"] < 0.01 and costs["section"] < 0.1 and costs["center"] > 50 and costs["article"] > 50
    long_edge = "<center>{}</center><section><p>{}</p></section>".format("outside " * 20, "inside " * 30)
    assert main_text(long_edge, costs) == ("inside " * 30).strip()


def test_odd_pages(spark):
    odd = [None, "", " \n", "plain &amp; simple", "<p>caf&eacute;&nbsp;&#33;\n\n x", "<p", "a < b and <b c", "<script>never closed", "<a href='open>one</a> two",
           "<p>" + "word " * 300_000, "<b>" * 3000 + "x" + "</i></div>" * 3000, "<div hidden>gone</div>"]
    rows = with_main_text(spark.createDataFrame([(i, p, 7) for i, p in enumerate(odd)], "page_id int, html string, text int"), {}).collect()
    texts = [r.text for r in sorted(rows)]
    assert texts[:5] == ["", "", "", "plain & simple", "café ! x"] and texts[7] == texts[11] == ""
    assert texts[9] == ("word " * 300_000).strip() and [len(t) for t in texts] == [r.n_chars for r in sorted(rows)]
    assert with_main_text(spark.createDataFrame([], "html string"), {}).collect() == []

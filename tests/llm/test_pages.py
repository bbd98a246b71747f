"""Main text of pages.  The pages here are made up for the tests."""

import random
import time
from itertools import product
from math import exp

from revtally.llm import pages


def _sentence(rng, n):
    return " ".join(rng.choice("lorem ipsum dolor sit amet elit sed".split()) for _ in range(n)).capitalize() + "."


def _page(rng, plain=False):
    body = [_sentence(rng, rng.randint(15, 60)) for _ in range(rng.randint(2, 8))]
    main = "".join(f"<p>{b.replace(' sit ', ' <b>sit</b>&#32;')}" for b in body)
    title = _sentence(rng, 6)
    menu = "".join(f"<li><a href='/{i}'>{_sentence(rng, 1)}</a></li>" for i in range(6))
    box = f"<div class='content'><h1>{title}</h1>{main}</div>" if plain else f"<article><h1>{title}</h1>\n{main}</article>"
    notice = f"<div class='ad'>{_sentence(rng, 9)}</div><div id=comments><p>{_sentence(rng, 12)}</p></div>"
    page = f"<html><head><title>{title}</title><script>x='<p>';</script></head><body><nav><ul>{menu}</ul></nav>{box}{notice}"
    return page + f"<footer>&copy; {_sentence(rng, 4)}</footer></body></html>", " ".join([title, *body])


def test_held_out_pages():
    rng = random.Random(11)
    model = pages.train(pages.labelled(_page(rng)[0] for _ in range(120)))
    for plain, least in ((False, 1.0), (True, 0.9)):
        tried = [_page(rng, plain) for _ in range(60)]
        assert sum(pages.main_text(p, model) == want for p, want in tried) >= least * len(tried)


def test_blocks_of_odd_pages():
    text = lambda page: [b.text for b in pages.blocks(page)]
    assert text("") == [] and text("a<b") == ["a<b"] and text("<!-- x") == [] and text("<script>x") == []
    assert text("<p>a<p>b&amp;c<br>d \n e<div title='x>y'>f<i>g</i>h") == ["a", "b&c d e", "fgh"]
    assert text("</p></x>1 < 2 <b>" * 3) == ["1 < 2"] * 3
    assert len(text("<div>" * 3000 + "x")) == 1


def test_deep_nesting_takes_linear_time():
    model, took = pages.PageField({"any": 1.0}), {}
    for depth in (5_000, 50_000):
        start = time.process_time()
        assert pages.main_text("<div>word " * depth, model) == " ".join(["word"] * depth)
        took[depth] = time.process_time() - start
    assert took[50_000] < 20 * took[5_000]


def test_decoding_and_chances_match_all_labellings():
    model = pages.PageField({"a": 1.3, "b": -0.7, "c": 0.2}, ((0.5, -0.3), (0.1, 0.9)))
    page = [["a", "b"], ["b"], ["c"], ["b", "b"], ["a"]]
    scores = [sum(model.weights[f] for f in found) for found in page]
    total = {
        y: sum(s * v for s, v in zip(scores, y)) + sum(model.steps[a][b] for a, b in zip(y, y[1:]))
        for y in product((0, 1), repeat=len(page))
    }
    assert tuple(model.decode(page)) == max(total, key=total.get)
    each, _ = model.chances(page)
    mass = sum(map(exp, total.values()))
    for i, p in enumerate(each):
        assert abs(p - sum(exp(t) for y, t in total.items() if y[i]) / mass) < 1e-9


def test_job_keeps_every_page(spark, scratch):
    rng = random.Random(12)
    made = [_page(rng) for _ in range(40)]
    rows = [(i, f"u{i}", p) for i, (p, _) in enumerate(made)] + [(90, None, None), (None, "x", ""), (0, "u0", made[0][0])]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    got = pages.page_texts(spark, scratch).collect()
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    assert all(r.text == (made[r.page_id][1] if r.page_id in range(40) else "") for r in got)


def _old_page(rng, table):
    body = [_sentence(rng, rng.randint(15, 60)) for _ in range(rng.randint(2, 6))]
    menu = "".join(f"<a href='/{i}'>{_sentence(rng, 1)[:-1]}</a><br>" for i in range(6))
    parts = [menu, "".join(f"<p>{b}</p>" for b in body), f"&copy; {_sentence(rng, 4)}"]
    rows = "".join(f"<tr><td>{x}</td></tr>" if table else f"<div>{x}</div>" for x in parts)
    return f"<html><head><title>{_sentence(rng, 4)}</title></head><body>{f'<table>{rows}</table>' if table else rows}</body></html>", " ".join(body)


def test_pages_that_name_no_main_part_lose_menus_and_footers(spark):
    rng = random.Random(13)
    made = [_old_page(rng, i % 2) for i in range(60)]
    model = pages.fit(spark.createDataFrame([(p,) for p, _ in made], "html string"))
    assert sum(pages.main_text(p, model) == want for p, want in made) >= 0.9 * len(made)

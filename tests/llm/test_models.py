"""Held-out accuracy of the text classifiers, and page extraction on made-up pages."""

from __future__ import annotations

import time

import numpy as np
import pyarrow as pa
import pytest

from cartwright.llm.labelled import scored
from cartwright.llm.main_text import extract_main_text, tokens
from cartwright.llm.quality import QualityModel, passages
from cartwright.llm.textbytes import chunks
from cartwright.llm.toxicity import learn


def made_up_texts(n: int, mark, seed: int) -> tuple[pa.Array, np.ndarray]:
    """Invented words; ``mark`` changes the words of every third text, which gets label 1."""
    draw = np.random.default_rng(seed)
    words = np.array([f"{a}{b}" for a in "tklmr" for b in ("an", "or", "isu", "e", "ep")])
    texts = [list(draw.choice(words, draw.integers(5, 200))) for _ in range(n)]
    labels = np.arange(n) % 3 == 0
    return pa.array([" ".join(mark(t, draw) if y else t) for t, y in zip(texts, labels)]), labels.astype(np.float32)


def insulted(text: list, draw) -> list:
    text.insert(int(draw.integers(len(text))), str(draw.choice(["nitwit", "Dolt!"])))
    return text


def toxicity_model(spark, texts: pa.Array, labels: np.ndarray):
    rows = list(zip(texts.to_pylist(), labels.tolist()))
    return learn(spark.createDataFrame(rows, "text string, label float").repartition(3))


@pytest.mark.parametrize(
    "model, mark",
    [(toxicity_model, insulted), (lambda spark, *known: QualityModel().fit(*known), lambda text, draw: [w.upper() + "!!" for w in text])],
)
def test_held_out_accuracy(spark, model, mark):
    fitted = model(spark, *made_up_texts(600, mark, 1))
    texts, labels = made_up_texts(300, mark, 2)
    assert ((fitted(texts) >= 0.5) == labels).mean() > 0.95
    odd = fitted(pa.array([None, "", " \n", "é" * 100_000, "x " * 50_000]))
    assert len(odd) == 5 and ((0 <= odd) & (odd <= 1)).all() and odd[0] == odd[1]
    ends_short = fitted(pa.array(["x y z " * 50, "x " * 65, "x", ""]))  # texts whose last passage has no run of three words
    assert len(ends_short) == 4
    docs = spark.createDataFrame([(1, None, "x"), (None, "tan", "y")], "doc_id long, text string, score string")
    assert [t for _, t in scored(docs, fitted).dtypes] == ["bigint", "string", "double"] and scored(docs, fitted).count() == 2
    assert scored(docs.limit(0), fitted).count() == 0
    assert len(model(spark, pa.array([], pa.string()), np.zeros(0, np.float32))(texts)) == 300


def test_quality_reads_words():
    """Made-up texts whose labels differ in one word of twenty, which looks like all others."""
    def texts(seed: int) -> tuple[pa.Array, np.ndarray]:
        draw = np.random.default_rng(seed)
        words = np.array([a + b + c for a in "tklmr" for b in "aeiou" for c in "nrsdg"])
        plain, good, bad = words[:105], words[105:115], words[115:]
        labels = np.arange(600) % 2
        rows = [draw.permutation(np.concatenate((draw.choice(plain, n * 19), draw.choice(good if y else bad, n)))) for y, n in zip(labels, draw.integers(1, 12, 600))]
        return pa.array([" ".join(r) for r in rows]), labels.astype(np.float32)

    model = QualityModel().fit(*texts(1))
    unseen, labels = texts(2)
    assert ((model(unseen) >= 0.5) == labels).mean() >= 0.9


def test_quality_gradients():
    """Every weight's gradient against the change of the loss."""
    texts = pa.array(["One two, three! " * 30, "", "four FIVE six", "seven " * 100, "1 2 3\n4"])
    (_, chunk), = chunks(texts)
    x, text = passages(chunk)
    begin, labels = np.searchsorted(text, np.arange(5)), np.array([1, 0, 1, 0, 1.0])
    model, draw = QualityModel(), np.random.default_rng(3)
    model.w = {k: draw.normal(size=v.shape) * 0.3 for k, v in model.w.items()}

    def loss() -> float:
        score = model.forward(x, begin, text)[0]
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for name, gradient in model.gradients(x, begin, text, labels).items():
        weights = model.w[name]
        for place in [np.unravel_index(np.abs(gradient).argmax(), gradient.shape), (0,) * gradient.ndim]:
            old, step = weights[place], 1e-5
            weights[place] = old + step
            above = loss()
            weights[place] = old - step
            below = loss()
            weights[place] = old
            assert abs((above - below) / (2 * step) - gradient[place]) < 1e-6, (name, place)


PAGE = (
    "<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t='</p>';</script></head><body><header>Site</header>"
    "<nav><ul><li><a href='/x'>Menu</a></ul></nav><div class=\"ad wide\">Buy</div>{}<footer>&copy; us</footer></body></html>"
)


def test_main_text(spark):
    article = "<article><h1>A &amp; B</h1><p>one <b>two</b>\n three<br>four<p>five&nbsp;six<div class='comments'><p>me too</div></article>"
    plain = "<div><p>Read more</p><p>text {}</p></div>"
    rows = [(1, "http://a.example/1", PAGE.format(article)), (2, None, None), (3, "x", ""), (4, "http://a.example/2", "<p>cut <a hre")]
    rows += [(10 + i, f"http://b.example/{i}", PAGE.format(plain.format(i))) for i in range(4)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "A & B\none two three four\nfive six"
    assert (got[2], got[3], got[4]) == ("", "", "cut")
    assert [got[10 + i] for i in range(4)] == [f"text {i}" for i in range(4)]
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("part", ["a<b", "a<b ", '<b "', "<!", "<div>", "<p title='x>", "<svg ", '<i "\'', "</p>", "<p class=\"", "<script", "&lt;<"])
def test_odd_markup_takes_no_longer_than_text(part):
    """A megabyte of one broken piece, made up for the test."""
    start = time.process_time()
    tokens(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 20


def test_boxes_inside_articles(spark):
    boxes = "".join(f'<div class="{name}"><p>drop {name}</p></div>' for name in ("comment-list", "share-buttons", "cookie-banner", "ad-slot", "CommentList comment_item"))
    page = '<article class="no-sidebar"><p title="x>First {0}</p><h2>What readers should know</h2><p class="ad-free-text">Own {0}</p>' + boxes + "<h2>Number {0}</h2></article>"
    page += "<div class='promo-x'><p>Outside</p></div>"
    rows = [(i, f"http://c.example/{i}", page.format(i)) for i in range(6)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"First {i}\nWhat readers should know\nOwn {i}\nNumber {i}" for i in range(6)}

"""Language, quality, page text and encoding: brute force, round trips and held-out accuracy."""

import math
import os
import random
import time

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from perrong.llm import language, pieces, queries
from perrong.llm.html_text import main_text, minimum_cut
from perrong.llm.quality import isotonic


def code_length(counts, lang, context, symbol):
    """Bits of ``symbol`` after ``context`` by definition: the longest context, else an escape."""
    after = counts[lang].get(context, {})
    if context == b"":
        shorter = 1 / 256
    else:
        shorter = code_length(counts, lang, context[1:], symbol)
    total, kinds = sum(after.values()), len(after)
    return after.get(symbol, 0) / (total + kinds) + kinds / (total + kinds) * shorter if total else shorter


def test_code_lengths_follow_the_context_tree():
    rng = random.Random(8)
    train = {0: "".join(rng.choice("abc ") for _ in range(400)), 1: "".join(rng.choice("bcdé") for _ in range(300))}
    grams, lang, n, counts = [], [], [], {0: {}, 1: {}}
    for k, text in train.items():
        data = text.encode()
        for i in range(len(data) - 3):
            grams.append(int.from_bytes(data[i : i + 4], "big"))
            lang.append(k)
            n.append(1.0)
            for order in range(4):
                after = counts[k].setdefault(data[i + 3 - order : i + 3], {})
                after[data[i + 3]] = after.get(data[i + 3], 0) + 1
    model = language.LanguageModel(["x", "y"], np.array(grams), np.array(lang), np.array(n))
    texts = [b"abcabb dq", b"", "éd".encode(), b"a"]
    bounds = np.cumsum([0, *map(len, texts)])
    got = model.code_lengths(np.frombuffer(b"".join(texts), np.uint8), bounds)
    for i, t in enumerate(texts):
        for k in (0, 1):
            want = sum(-math.log2(code_length(counts, k, t[max(0, j - 3) : j], t[j])) for j in range(len(t)))
            assert abs(got[i, k] - want) < 1e-3


def test_rare_contexts_of_many_languages_are_kept():
    rng = np.random.default_rng(3)
    texts = [bytes(rng.integers(1, 256, 2000, np.uint8)) for _ in range(40)]
    grams = [int.from_bytes(t[i : i + 4], "big") for t in texts for i in range(len(t) - 3)]
    lang = np.repeat(np.arange(40), 1997)
    model = language.LanguageModel([str(i) for i in range(40)], np.array(grams), lang, np.ones(len(grams)))
    for i in (0, 39):  # each three bytes were seen once, so the next byte has a chance of over a half
        assert model.code_lengths(np.frombuffer(texts[i], np.uint8), np.array([0, 2000]))[0, i] < 2000 * 1.1


def test_language_of_held_out_and_odd_texts(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    found = queries.document_language(spark, root).join(queries.documents(spark, root).select("doc_id", "lang"), "doc_id")
    right = found.filter("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "É")], "doc_id long, text string")
    model = language.fit(queries.documents(spark, root))
    assert [r["lang_pred"] == "und" for r in language.identify(odd, model).orderBy("doc_id").collect()] == [True] * 3 + [False]
    none = language.fit(queries.documents(spark, root).filter("false"))
    assert {r["lang_pred"] for r in language.identify(odd, none).collect()} == {"und"}


def test_quality_of_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    found = queries.document_quality(spark, root).join(labels, "doc_id").filter("held_out")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.98


def test_isotonic_means_never_fall():
    assert isotonic(np.array([0, 2, 1, 4]), np.array([1, 2, 2, 4])).tolist() == [0, 0.75, 0.75, 1]


# A made-up page with every kind of boilerplate and a cut-off end.
PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
<nav><ul><li><a href=/>Home</a><li><a href=/x>News</a></ul></nav><div class="cookie-notice"><p>We use cookies here.</p></div>
<div id=main><h2>Title &amp; more</h2><p>First   paragraph<br>of <b>text</b>.<script>var t="</p>";</script><p>Short.</p>
<div class=advert><p>Buy a thing today, it is a very good thing.</p></div><form><label>Name</label></form><p>Last &lt;one&gt;.</p></div>
<aside><p>Side stuff in a sentence.</p></aside><section id="comments"><p>I disagree with this article.</p></section>
<footer>&copy; us</footer><di"""


def test_main_text_of_pages():
    assert main_text(PAGE) == "Title & more\nFirst paragraph of text.\nShort.\nLast <one>."
    assert [main_text(x) for x in (None, "", "<p></p>", "plain words")] == ["", "", "", "plain words"]


def test_formulas_stay_in_the_text():
    formula = "<math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi></mrow>{}</semantics></math>"
    for note in ("", '<annotation encoding="tex">E=m</annotation>', "<annotation-xml><ci>E</ci></annotation-xml>"):
        assert main_text(f"<article><p>Here {formula.format(note)} holds.</p></article>") == "Here E=m holds."


def test_layout_names_around_the_main_text_do_not_drop_it():
    story = "<p>A first paragraph of the story.</p><p>And a second one, which ends it.</p>"
    aside = '<div class="sidebar widget"><p>Other things to read.</p></div>'
    notes = '<div id="comments"><article class="comment"><p>I disagree.</p></article></div>'
    want = "A first paragraph of the story.\nAnd a second one, which ends it."
    for page in (
        f'<html class="has-menu"><body class="single right-sidebar"><article>{story}</article>{aside}{notes}</body></html>',
        f'<body class="fixed-header"><div>{story}</div>{aside}{notes}',
        f'<body><div class="text-widget"><article>{story}</article></div>{aside}{notes}',
        f'<body><div class="page with-sidebar"><main class="share">{story}{notes}</main>{aside}</div>',
        f'<body><article class="post share-buttons">{story}{notes}</article>{aside}',
        f'<body><div id="story">{story}</div>{aside}{notes}',
    ):
        assert main_text(page) == want, page


def test_names_and_links_of_parts_of_an_article_do_not_drop_them():
    one, two = "A first paragraph of the story.", "And a second one, which ends it."
    for page, want in (
        (f'<article><p>{one}</p><section id="discussion"><p>{two}</p></section></article>', f"{one}\n{two}"),
        (f'<article><h2 id="related-work">Related work</h2><p>{one}</p><h2 id="search">Search</h2><p>{two}</p></article>',
         f"Related work\n{one}\nSearch\n{two}"),
        (f'<main><p>{one}</p><p class="alert">Mind the step.</p><p>{two}</p></main>', f"{one}\nMind the step.\n{two}"),
        (f'<div id="content"><p>{one}</p><p><a href="/x">The whole report</a></p><p>{two}</p></div>',
         f"{one}\nThe whole report\n{two}"),
        (f"<body><article><p>{one}</p><p>{two}</p></article><div>© 2026 A Company. All rights reserved.</div>", f"{one}\n{two}"),
        (f'<body><article><p>{one}</p></article><div class="comments"><p>{two}</p></div>', one),
        (f'<body><p><a href="/">Home</a></p><p><a href="/b">Boards</a></p><article><p>{one}</p></article>', one),
    ):
        assert main_text(page) == want, page


def test_broken_pages_take_linear_time():
    story = "<article><p>The story so far.</p></article>"
    for broken in ('<a "x', "<a 'x ", "<div>x", "<script ", "<p><b ", "</p><div>", "<svg", '<a class="'):
        page = story + broken * (400_000 // len(broken))
        start = time.process_time()
        assert main_text(page).startswith("The story so far."), broken
        assert time.process_time() - start < 10, broken


def test_minimum_cut_costs_least():
    rng = random.Random(9)
    for _ in range(200):
        n = rng.randrange(1, 8)
        own = [rng.uniform(-2, 2) for _ in range(n)]
        ties = [(rng.randrange(n), rng.randrange(n), rng.uniform(0, 2)) for _ in range(n + 2)]
        ties = [t for t in ties if t[0] != t[1]]

        def cost(labels):
            wrong = sum(abs(e) for e, x in zip(own, labels) if x != (e > 0))
            return wrong + sum(w for a, b, w in ties if labels[a] != labels[b])

        best = min(cost([m >> i & 1 == 1 for i in range(n)]) for m in range(1 << n))
        assert abs(cost(minimum_cut(own, ties)) - best) < 1e-6


TEXTS = ["", " ", "a  b ", "  a\n\tb", "▁ ▁x", "é😀ﬁ　", "x" * 300 + " " * 70 + "the" * 60, "the thousand things " * 20]


def test_pieces_decode_exactly_and_match_the_library():
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary, library = pieces.Pieces.load(path), SentencePieceProcessor(model_file=path)
    ids, count = vocabulary.encode(TEXTS)
    for text, own in zip(TEXTS, np.split(ids, np.cumsum(count)[:-1])):
        assert "▁" in text or own.tolist() == library.encode(text)
    for dropout in (0.1, 0.5, 1.0):
        varied, n = vocabulary.encode(TEXTS, dropout, seed=3)
        assert vocabulary.decode(varied, n).to_pylist() == TEXTS and len(varied) > len(ids)
        assert (vocabulary.encode(TEXTS, dropout, seed=3)[0] == varied).all()


def test_every_occurrence_skips_its_own_merges(monkeypatch):
    vocabulary = pieces.Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    whole = lambda word: len(vocabulary.encode([word])[0])
    assert whole("a") == 1  # a space and a letter: a single merge
    _, n = vocabulary.encode(["a"] * 20000, 0.1)
    assert abs((n > 1).mean() - 0.1) < 0.01
    _, n = vocabulary.encode([" ".join(["a"] * 20000)], 0.1)
    assert abs(n[0] / 20000 - 1.1) < 0.01
    ids, n = vocabulary.encode(["thousand"] * 2000, 0.1)
    ways = {tuple(x) for x in np.split(ids, np.cumsum(n)[:-1])}
    assert len(ways) > 10
    monkeypatch.setattr(pieces, "KEPT_SYMBOLS", 0)  # what was encoded before makes no difference
    assert (vocabulary.encode(["thousand"] * 2000, 0.1)[0] == ids).all()
    monkeypatch.setattr(pieces, "LONG_WORD", 2)  # nor does the way in which long words are merged
    assert (vocabulary.encode(["thousand"] * 2000, 0.1)[0] == ids).all()


def test_copies_and_parts_of_documents_skip_their_own_merges(spark, monkeypatch):
    text = "the thousand things " * 20
    docs = spark.createDataFrame([(1, text, 1), (1, text, 2), (2, text, 1)], "doc_id long, text string, copy int")
    encoded = lambda: [r["pieces"] for r in pieces.encode_documents(docs, copy="copy").coalesce(1).collect()]
    found = encoded()
    assert len(set(map(tuple, found))) == 3 and found == encoded()
    monkeypatch.setattr(pieces, "SLAB", 50)
    assert found == encoded()


def test_encoding_long_and_odd_documents(spark, monkeypatch):
    monkeypatch.setattr(pieces, "SLAB", 50)
    rows = [(i, t, "x") for i, t in enumerate([*TEXTS, None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pieces string")
    got = pieces.encode_documents(docs).collect()
    assert len(got) == len(rows) and all(r["lossless"] and r["n_pieces"] == len(r["pieces"]) for r in got)


def test_pipeline_keeps_columns_and_clean_documents(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    docs = queries.documents(spark, root)
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns
        assert kept.count() >= 0.8 * docs.count(), name
        docs = kept

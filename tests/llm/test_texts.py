"""Languages, scores, fingerprints, benchmark passages, pages, token files and
mixing, on small made-up rows."""

import os
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from touchline.llm import decontamination, language, mixing, neural_lm, parsing, tag_paths, token_store

SCHEMA = "doc_id bigint, text string, lang string, source string, id int, hits string"
ENGLISH = "the people of the town were walking through the streets when the weather changed "
GERMAN = "die menschen der stadt gingen durch die strassen als sich das wetter schnell wieder aenderte "
FRENCH = "les gens de la ville marchaient dans les rues quand le temps a soudainement change "
SPANISH = "la gente de la ciudad caminaba por las calles cuando el tiempo cambio de repente "


@pytest.fixture(scope="module")
def docs(spark):
    rows = []
    for k, (lang, words) in enumerate([("en", ENGLISH), ("de", GERMAN), ("fr", FRENCH), ("es", SPANISH)] * 25):
        parts = words.split()
        rows.append((k, " ".join(parts[k % 7 :] + parts[: k % 5]), lang, f"s{k % 3}", 1, "clash"))
    rows += [(100, None, "en", None, None, None), (101, "", None, "s1", None, None), (102, "12 34 !!", None, "s1", None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_languages_of_rows_not_learned_from(docs):
    held = F.col("doc_id") % 3 == 1
    model = language.fit_language_model(docs, ~held)
    found = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    truth = {r.doc_id: r.lang for r in docs.where(held & F.col("lang").isNotNull() & F.col("text").isNotNull()).collect()}
    assert all(found[i].lang_pred == lang and 0 <= found[i].score <= 1 for i, lang in truth.items() if i < 100)
    assert [found[i].lang_pred for i in (100, 101, 102)] == ["und"] * 3
    assert language.identified_documents(docs, model).count() == 100
    assert language.fit_language_model(docs.limit(0), F.lit(True)) is None


def test_scores_are_normalised_and_learn_contexts(spark, docs):
    rows = neural_lm.score_documents(docs, F.col("doc_id") % 5 != 1).collect()
    assert len(rows) == 103 and all(r.score < 0 and r.n_known <= r.n_tokens for r in rows)
    assert {r.n_tokens for r in rows if r.doc_id in (100, 101)} == {1}
    assert neural_lm.score_documents(docs.limit(0), F.lit(True)).count() == 0
    random = np.random.default_rng(0)
    shapes = [(neural_lm.CLASSES, neural_lm.WIDTH)] * 3
    model = neural_lm.LogBilinearModel(
        *[random.normal(size=s) for s in shapes], np.zeros(neural_lm.CLASSES), *[np.zeros(0, dtype=np.int64)] * 2,
        np.full(neural_lm.CLASSES, 1 / neural_lm.CLASSES), np.full(neural_lm.CLASSES, 0.5),
    )
    every = np.arange(neural_lm.CLASSES)
    one = model.log10_probability(model.normalisers(), every, every * 0 + 3, every * 0 + 9, every * 0)
    assert np.isclose((10**one).sum(), 1)


def test_fingerprints_follow_shared_text(docs):
    rows = {r.doc_id: r for r in parsing.edit_likeness(docs).collect()}
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(rows) == 103 and all(rows[i].n_chars == len(t) for i, t in texts.items())
    by_text = {}
    for i, text in texts.items():
        by_text.setdefault(text, set()).add(rows[i].fingerprint)
    assert all(len(v) == 1 for v in by_text.values())
    assert parsing.edit_likeness(docs.limit(0)).count() == 0


def test_benchmark_words_match_a_direct_search(spark, docs):
    items = [(1, " ".join(ENGLISH.split()[2:14]).upper()), (2, "Wetter, schnell"), (3, None), (None, "rues quand"), (5, "!!")]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    texts = {r.doc_id: re.findall("[a-z0-9]+", (r.text or "").lower()) for r in docs.collect()}
    for row in decontamination.benchmark_hits(docs, bench).collect():
        words, hits, found = texts[row.doc_id], set(), set()
        for name, text in items:
            item = re.findall("[a-z0-9]+", (text or "").lower())
            for window in [item[i : i + 10] for i in range(max(1, len(item) - 9))] if item else []:
                for k in range(len(words)):
                    if words[k : k + len(window)] == window:
                        hits.update(range(k, k + len(window)))
                        found.update([str(name)] if name else [])
        assert (row.n_words, row.hits, row.found) == (len(words), sorted(hits), sorted(found))
    clean = decontamination.clean_documents(docs, bench)
    assert clean.columns == docs.columns and 0 < clean.count() < 103
    assert decontamination.benchmark_hits(docs, bench.limit(0)).where("size(hits) > 0").count() == 0


def test_main_text_leaves_furniture_out(spark):
    page = """<html><head><title>T</title><script>if (a < b) {}</script></head><body><header>Site name</header>
    <div id="main-menu"><a href="/">Home</a> <a href="/b">About</a></div><div class="cookie-notice">We use cookies, see here.</div>
    <div class="post"><h2>A   heading</h2><p>First &amp; foremost, this paragraph tells the story.<p>It goes on&nbsp;here, <b>with
    weight</b>, and ends.</div><form><label>Mail</label></form><ul class="comments"><li>Nice post, thank you, really good.</li></ul>
    <aside><p>Other news, from elsewhere, that is long enough to count.</p></aside><footer>&copy; us</footer></body></html>"""
    want = "A heading\nFirst & foremost, this paragraph tells the story.\nIt goes on here, with weight, and ends."
    assert tag_paths.main_text(page) == want
    assert [tag_paths.main_text(p) for p in (None, "", "<p", "<nav><a>x</a></nav>")][:2] == ["", ""]
    rows = spark.createDataFrame([(1, page, "u"), (2, None, "v")], "page_id int, html string, text string")
    assert {r.page_id: r.text for r in tag_paths.extract_main_text(rows).collect()} == {1: want, 2: ""}


@pytest.mark.parametrize("around", ["article", "div class='post'"])
def test_main_text_keeps_lists_tables_and_captions(around):
    story = "This paragraph, made up for the test, tells a part of the story; it is long, and it ends. " * 7
    page = f"""<body><nav><a href="/">Home</a></nav><div class="logo">Site name</div><ul><li><a href="/a">Section</a></li></ul>
    <{around}><section><h1>An unpunctuated title</h1></section><p>{story}</p><ul><li>a list item without any marks</li><li>two</li></ul>
    <section><h2>Figures</h2><table><caption>Goals by year</caption><tr><th>Year<th>Goals<tr><td>2019<td>31</table>
    <figure><img src="x"><figcaption>The ground at night</figcaption></figure></section><div class="share">Share this</div>
    <p>{story}</p></{around.split()[0]}><div>Imprint</div><footer>All rights reserved.</footer></body>"""
    parts = ["An unpunctuated title", story.strip(), "a list item without any marks", "two", "Figures", "Goals by year"]
    parts += ["Year", "Goals", "2019", "31", "The ground at night", story.strip()]
    assert tag_paths.main_text(page).split("\n") == parts


def test_main_text_keeps_a_title_beside_the_text():
    story = "This paragraph, made up for the test, tells a part of the story; it is long, and it ends. " * 7
    page = f"<div><div id=logo><h1>Site</h1></div><h1>Title</h1><div id=text><p>{story}</p><ul><li>item</ul></div><div>Imprint</div></div>"
    assert tag_paths.main_text(page).split("\n") == ["Title", story.strip(), "item"]
    header = f"<main><article><header><h1>Title</h1></header><div><p>{story}</p></div><div><ol><li>item</ol></div></article></main>"
    assert tag_paths.main_text(header).split("\n") == ["Title", story.strip(), "item"]


STORY = "This paragraph, made up for the test, tells a part of the story; it is long, and it ends. " * 7


@pytest.mark.parametrize(
    "inside, text",
    [
        ("<svg/>", []),
        ("<svg-icon name='x'></svg-icon>", []),
        ("<iframe src='/x'/>", []),
        ("<object data='x'>", []),
        ("<svg><title>Logo</title><text>drawn</text></svg>", []),
        ("<h2 id='related-work'>Related work</h2>", ["Related work"]),
        ("<section id='social-impact'><p>Impact</p></section>", ["Impact"]),
        ("<section id='search'><p>Searching</p></section>", ["Searching"]),
        ("<ol class='commentlist'><li>Nice post, thank you.</li></ol>", []),
        ("<div class='adsbygoogle'>Buy this.</div>", []),
        ("<div class='relatedPosts'><p>Read on, here.</p></div>", []),
        ("<p>So <math><mi>a</mi><mo>=</mo><mn>2</mn></math> holds</p>", ["So a=2 holds"]),
    ],
)
def test_ordinary_markup_within_an_article(inside, text):
    page = f"<body><div id='main-menu'><p>Home.</p></div><article><p>{STORY}</p>{inside}<p>{STORY}</p></article></body>"
    assert tag_paths.main_text(page).split("\n") == [STORY.strip(), *text, STORY.strip()]


def test_a_page_of_many_named_blocks_is_read_in_linear_time():
    blocks = [f"<p id='p{k}' class='c{k}'>Sentence {k}, made up; it ends.</p>" for k in range(20_000)]
    began = time.process_time()
    assert tag_paths.main_text(f"<article>{''.join(blocks)}</article>").count("\n") == 19_999
    assert time.process_time() - began < 10  # comparing all pairs of blocks takes minutes


@pytest.mark.parametrize("top", [1, 255, 256, 70000, 2**32 - 1])
def test_codes_round_trip_and_random_access(top):
    ids = np.random.default_rng(top).integers(0, top, 3000, endpoint=True, dtype=np.uint32)
    codes = token_store.Codes(token_store.encode_codes(ids))
    assert np.array_equal(codes.all(), ids)
    assert [codes[i] for i in range(0, 3000, 7)] == ids[::7].tolist()


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = spark.createDataFrame([(200, "Don't, STOP!!, <|endoftext|> ½ é́ ΑΣ\tx y", "en", "s", 1, "")], SCHEMA)
    token_store.write_tokens(docs.union(odd), f"{tmp_path}/t", path, 2)
    start, tokenizer = 0, Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in docs.union(odd).collect()}
    found = {r.doc_id: r for r in token_store.read_tokens(spark, f"{tmp_path}/t").collect()}
    for i in sorted(texts):
        ids = np.array([*tokenizer.encode(texts[i], add_special_tokens=False).ids, 2], dtype="<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_shortage_goes_to_siblings_before_other_branches(spark):
    supply = spark.createDataFrame([("a", "x", 10.0), ("a", "y", 1000.0), ("b", "x", 1000.0)], "d string, s string, supply double")
    given = {(r.d, r.s): r.budget for r in mixing.leaf_budgets(supply, ["d", "s"], {"d": {"a": 1, "b": 1}}, 200.0).collect()}
    assert given == {("a", "x"): 10.0, ("a", "y"): 90.0, ("b", "x"): 100.0}


def test_siblings_without_weights_of_their_own_can_share_by_size(spark):
    supply = spark.createDataFrame([("a", "x", 40.0, 10), ("a", "y", 120.0, 30), ("b", "x", 80.0, 20)], "d string, s string, supply double, size int")
    given = {(r.d, r.s): r.budget for r in mixing.leaf_budgets(supply, ["d", "s"], {"d": {"a": 1, "b": 1}, "s": None}, 80.0).collect()}
    assert given == {("a", "x"): 10.0, ("a", "y"): 30.0, ("b", "x"): 40.0}


def test_mix_reaches_its_budget(docs):
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    rows = mixing.mix_documents(docs, levels, {"lang": {"en": 3.0}}, budget_share=0.6).collect()
    taken = sum(r.copies * r.n_tokens for r in rows)
    assert len(rows) == 103 and abs(taken / sum(r.n_tokens for r in rows) - 0.6) < 0.1
    assert mixing.mixed_documents(docs, levels, budget_share=0.6).columns == docs.columns
    assert mixing.mix_documents(docs.limit(0), levels).count() == 0


def test_pipeline_mix_keeps_a_corpus_that_has_its_target_weights(spark):
    shape = [(s, lang) for s, n in (("src0", 13), ("src1", 4), ("src5", 3)) for lang, m in (("en", 12), ("de", 3), ("fr", 3), ("es", 2)) for _ in range(n * m)]
    docs = spark.createDataFrame([(k, "five words in each text", lang, s) for k, (s, lang) in enumerate(shape)], "doc_id int, text string, lang string, source string")
    assert sorted(r.doc_id for r in corpus_pipeline.mix_sources(spark, docs, "").collect()) == list(range(400))


def test_short_leaves_repeat_before_others_lose_documents(spark):
    def copies(short):
        rows = [(k, "one two three four", "a" if k < short else "b") for k in range(40 + short)]
        docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
        mix = mixing.mix_documents(docs, {"source": F.col("source")}, budget_share=None)
        return {r.source: (r.least, r.n) for r in mix.groupBy("source").agg(F.min("copies").alias("least"), F.sum("copies").alias("n")).collect()}

    assert copies(20) == {"a": (2, 40), "b": (1, 40)}
    taken = copies(8)  # four epochs of the short source are fewer than the other's documents
    assert taken["a"] == (4, 32) and taken["b"][0] == 0 and abs(taken["b"][1] - 32) <= 1

"""Operators that judge or encode single texts, against the libraries or rules they follow."""

import os
import random
import re
import struct
import time
from collections import Counter

import pytest
from tokenizers import Tokenizer

from shipment_audit.llm import host_rules, licenses, main_text, subwords, toxicity

ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "Hello, world! it's 12 <|endoftext|> ÉÀΣ\x1cx"), (4, "Hello, world!"), (5, "a b c " * 3000)]


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows: null, empty, blank, repeated and long texts, and columns whose names operators use themselves."""
    rows = [(i, t, None if i == 1 else f"s{i % 2}", 0.5, "x") for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, score double, key string")


def test_codec_equals_the_tokenizers_library():
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    library, codec = Tokenizer.from_file(path), subwords.SubwordCodec(path)
    random.seed(1)
    parts = [*"aB'sS tT \n\x1c\x85,.!?9½٣ÉΣςßİ漢字🙂", "<|endoftext|>", "don't", "internationalization"]
    for _ in range(3000):
        text = "".join(random.choice(parts) for _ in range(random.randint(0, 14)))
        ids, decoded = codec.encode(text)
        expected = library.encode(text, add_special_tokens=False).ids
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == expected
        assert decoded == library.decode(expected, skip_special_tokens=False)


def test_encoding_keeps_every_row(odd, spark):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    rows = subwords.encode_documents(odd, path).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in ODD)
    assert all(r.token_ids == b"" and r.decoded == "" for r in rows if r.doc_id < 4)
    assert subwords.encode_documents(odd.where("false"), path).count() == 0


def test_toxicity_learns_from_labels(spark):
    random.seed(2)
    plain = ["river", "stone", "winter", "garden", "letter", "window", "music", "bread"]
    # Made-up insults stand for toxic words.
    texts = [(i, " ".join(random.choices(plain, k=30) + (["blorfhead"] if i % 2 else []))) for i in range(400)]
    docs = spark.createDataFrame([*texts, (1000, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(5, None)], "doc_id bigint, toxic int")
    model = toxicity.train(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_documents(docs, model).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(300, 400))
    assert 0 <= scores[1000] <= 1
    one_class = toxicity.train(docs, labels.where("toxic = 0"))
    assert one_class.score("blorfhead") < 0.5


def test_license_places_and_expressions(odd):
    assert licenses.scan("CC BY by cc-by. All rights\nreserved. GNU General Public License")[:4] == (12, 4, 0, 9)
    assert licenses.read_expression("MIT OR GPL-2.0-only") == ({"mit", "gpl"}, 0.9)
    assert licenses.read_expression("MIT AND (GPL-3.0 OR Apache-2.0) and so on")[0] == {"mit", "gpl", "apache"}
    assert licenses.read_expression("GPL-2.0 WITH Classpath-exception-2.0")[1] == pytest.approx(0.65)
    assert licenses.read_expression("(MIT") is None
    assert licenses.scan("SPDX-License-Identifier: Apache-2.0")[5] == ["apache"]
    assert licenses.scan_documents(odd).count() == len(ODD)


def test_text_measures_equal_a_plain_count(odd):
    word = re.compile("[^\x20\x09-\x0d]+")
    judged = host_rules.judge_documents(odd).collect()
    assert len(judged) == len(ODD)
    expected = []
    for i, text in ODD:
        words = word.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        expected.append((i, len(words), sum(map(len, words)), len(covered)))
    assert sorted((r.doc_id, r.n_words, r.word_chars, r.n_repeat_words) for r in judged) == sorted(expected)


def test_bad_hosts_reject_their_documents(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, good if i % 10 == 0 else "too short", "bad") for i in range(100)] + [(100 + i, good, "fine") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = {r.doc_id for r in host_rules.judge_documents(docs).where("kept").collect()}
    assert kept == set(range(100, 200))


def test_hosts_of_one_text_are_not_judged_by_chance(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, good + " #" * 60 if i % 10 == 0 else good, f"host{i}") for i in range(200)]
    judged = host_rules.judge_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    assert judged.where("kept").count() == 200
    assert host_rules.judge_documents(spark.createDataFrame([], "doc_id bigint, text string, source string")).count() == 0


def test_many_notices_take_linear_time():
    start = time.thread_time()
    found = licenses.scan("cc by nothing " * 100_000)
    assert found[:4] == (300_000, 100_000, 0, 299_997)
    assert time.thread_time() - start < 30


PAGE = """<html><head><title>T</title></head><body><nav>Menu {0}</nav><div class="teaser">Follow our channel</div>
<div class="story"><p>Story {0} begins &amp; goes on.<p>It <b>ends</b>
here {0}.</div><div class="comments">Nice {0}</div><script>var p = "</p>";</script><footer>(c)</footer></body></html>"""


def test_site_tree_removes_what_recurs(spark):
    rows = [(i, f"https://news.example.com/{i}", PAGE.format(i)) for i in range(8)]
    rows += [(90, None, None), (91, "x", ""), (92, "http://a.example.com/", "<article><h1>A</h1><p>B</p></article><p>ad</p>")]
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert all(found[i] == f"Story {i} begins & goes on.\nIt ends here {i}." for i in range(8))
    assert (found[90], found[91], found[92]) == ("", "", "A\nB")


def test_names_never_remove_the_article():
    def text(page):
        return [b["text"] for b in main_text.read_page(page)[0]]

    # Made-up pages.
    for page in (
        '<div class="site has-sidebar"><p>Story</p></div>',
        '<div class="entry-content no-sidebar"><p>Story</p></div>',
        '<article class="post category-social"><p>Story</p></article>',
        '<article class="social"><p>Story</p></article>',
        '<div class="widget"><article><p>Story</p></article></div><p>ad</p>',
        '<main><div class="widget"><article><p>Story</p></article></div><div class="ad">Buy</div></main>',
        '<div id="widget"><p>Story</p></div>',
        '<div><p>Story</p></div><div class="comments"><article>Nice</article></div>',
        '<form id="aspnetForm"><nav>Menu</nav><div class="ad">Buy</div><article><p>Story</p></article><div class="site-footer">(c)</div></form>',
        '<form id="aspnetForm"><nav>Menu</nav><div class="ad">Buy</div><div><p>Story</p></div></form>',
        '<article><p>Story</p><form>Your name</form><ol class="comment-list"><li class="comment-body">Nice</li></ol></article>',
        '<div class="site-header">News</div><div class="cookie-banner">We care</div><div><p>Story</p></div>',
    ):
        assert text(page) == ["Story"], page


def test_a_teaser_does_not_replace_the_story():
    story = " ".join(["Story"] * 40)
    blocks = main_text.read_page(f"<article><p>Read more</p></article><div><p>{story}</p><p>{story}</p></div>")[0]
    assert [b["text"] for b in blocks] == ["Read more", story, story]


def test_much_boilerplate_does_not_remove_the_story(spark):
    # Made-up pages with a long menu that recurs and one story each.
    menu = "".join(f"<li>Entry {i}</li>" for i in range(60))
    rows = [(i, f"https://shop.example.com/{i}", f'<body><div class="w-1/2"><ul>{menu}</ul><div class="text"><p>Story {i}</p></div></div></body>') for i in range(6)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert sorted(r.text for r in found) == [f"Story {i}" for i in range(6)]
    assert main_text.extract_main_text(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def test_copies_of_a_page_keep_their_text(spark):
    # Made-up copies of one article under several URLs.
    pages = ["<div><p>Story</p><p>It ends.</p></div>", "<article><div><p>Story</p></div><ul><li>It ends.</li></ul></article>"]
    rows = [(i, f"https://host{i % 2}.example.com/?v={i}", pages[i % 2]) for i in range(16)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert [r.text for r in found] == ["Story\nIt ends."] * 16

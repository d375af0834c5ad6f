"""Corpus operators against plain versions of the same work, on small made-up rows."""

import random
import tracemalloc

import numpy as np
from tokenizers import Tokenizer

from tillstream.llm import bpe, decontaminate, embeddings, reshard, simhash, wrapper
from tillstream.llm.common import tokenizer_path


def test_tokens_equal_the_tokenizers_library():
    vocabulary, known = bpe.Vocabulary.load(tokenizer_path()), Tokenizer.from_file(tokenizer_path())
    encode, letters = vocabulary.encoder(), random.Random(1)
    for _ in range(500):
        text = "".join(letters.choices("ab 's\n\t\x1c\x85é漢½🙂!?01'll", k=40)) + letters.choice(["", "<|endoftext|>"])
        ids = np.frombuffer(encode(text), "<i4").tolist()
        assert ids == known.encode(text, add_special_tokens=False).ids
        assert b"".join(vocabulary.tokens[i] for i in ids).decode() == text


def test_texts_come_back_from_their_tokens(spark):
    rows = [(1, "Zwölf  Boxkämpfer\n", 5), (1, "Zwölf  Boxkämpfer\n", 5), (None, "a<|endoftext|>b", 1), (2, None, 2), (3, "", 3),
            (4, "long " * 300_000, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, IDS int")
    vocabulary = bpe.Vocabulary.load(tokenizer_path())
    once = bpe.encode_and_decode(docs, vocabulary).collect()
    assert sorted(map(str, once)) == sorted(map(str, bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()))
    assert [(r.doc_id, r.text) for r in once] == [(i, t or "") for i, t, _ in rows]
    assert [r.ids for r in once if r.doc_id in (2, 3)] == [[], []]
    assert bpe.encode_and_decode(docs.limit(0), vocabulary).count() == 0


def test_documents_without_words_form_one_group(spark):
    docs = spark.createDataFrame([(3, None), (2, " \n"), (5, "a b c d"), (7, "A b  c d"), (None, "")], "doc_id long, text string")
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {(3, 2), (2, 2), (None, 2), (5, 5), (7, 5)}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_items_with_a_few_edits_are_found(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards boil purple tea near an old mill"
    rows = [(1, "x " * 50 + item.replace("wizards", "wizzards") + " y" * 50), (2, item[:40]), (3, None)]
    found = decontaminate.contaminated(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame([(9, item), (8, None)], "item_id long, text string"))
    assert [(r.doc_id, r.item_id, r.edits) for r in found.collect()] == [(1, 9, 1)]


def test_short_items_are_whole_words(spark):
    docs = [(1, "He said: 42, Main st."), (2, "142 main street"), (3, "42 main\n42 main st"), (4, "42 main st")]
    found = decontaminate.contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame([(9, "42 Main St"), (8, "?!"), (7, "main")], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.edits, r.end) for r in found.collect()) == [
        (1, 7, 0, 15), (1, 9, 0, 18), (2, 7, 0, 8), (3, 7, 0, 7), (3, 9, 0, 18), (4, 7, 0, 7), (4, 9, 0, 10)]


def test_texts_and_items_that_repeat_themselves_take_little_memory():
    item, text = b"0 1 " * 250 + b"the end", b"0 1 " * 250_000
    index = decontaminate.ItemIndex([(1, item), (2, b"0 1 " * 100 + b"0")], 0.08)
    tracemalloc.start()
    found = index.matches(text + b"the end", index.hits(np.frombuffer(text + b"the end", np.uint8)))
    assert tracemalloc.get_traced_memory()[1] < 400 << 20
    tracemalloc.stop()
    assert (2, 0, 401) in found and any(number == 1 and edits <= 7 for number, edits, _ in found)


def test_bands_are_the_same_counted_at_once_or_in_parts(monkeypatch):
    some = random.Random(8)
    for _ in range(60):
        items = [(i, bytes(some.choices(b"ab ", k=some.randint(16, 60)))) for i in range(3)]
        text = bytes(some.choices(b"ab ", k=300)) + items[0][1] + bytes(some.choices(b"ab ", k=50))
        index = decontaminate.ItemIndex(items, 0.1)
        at = index.hits(np.frombuffer(text, np.uint8))
        whole = index.matches(text, at)
        with monkeypatch.context() as few:
            few.setattr(decontaminate, "MOST_PAIRS", 10)
            assert sorted(index.matches(text, at)) == sorted(whole)
        assert (0, 0) in [m[:2] for m in whole]


def test_embeddings_without_direction_link_with_nothing(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.01]), (3, [0.0, 0.0]), (4, None), (5, [float("nan"), 1.0]), (6, [1.0, 0.0])]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept)
             for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert found == {1: (2, 1, True), 2: (2, 1, False), 6: (2, 1, False), 3: (0, 3, True), 4: (0, 4, True), 5: (0, 5, True)}


def test_flow_moves_only_what_is_too_much():
    assert reshard.min_cost_flow([10, 2], [6, 6], [[0, 1], [1, 0]]) == [[6, 4], [0, 2]]


def test_article_text():
    page = "<nav>x</nav><article><h1>T &amp; t</h1><p>a <b>b<p>c<br>d<div class='comments'>no</div></article><footer>f"
    assert wrapper.main_text(wrapper.parse(page), set()) == "T & t\na b\nc d"


def test_text_after_a_malformed_declaration_is_kept():
    # Made-up broken pages.
    for broken in ("<![ endif]>", "<![foo[", "<![if x>", "<![endif]-->"):
        page = f"<article><p>before</p>{broken}<i>></i><p>after</p></article>"
        assert wrapper.main_text(wrapper.parse(page), set()).split("\n")[-1] == "after"


def test_names_never_drop_an_article():
    for start in ("<body class='has-sidebar'><article>", "<body class='sidebar'><main>", "<article class='post no-comments'>",
                  "<div id='banner'><div class='menu'><article class='notice'>", "<main><div class='related'><article>"):
        page = start + "<p>kept<div class='wide comments'>no</div>"
        assert wrapper.main_text(wrapper.parse(page), set()) == "kept"
    page = "<article><p>kept<div class='comments'><article>no</article></div>"
    assert wrapper.main_text(wrapper.parse(page), set()) == "kept"


def test_what_all_pages_of_a_host_say_is_left_out(spark):
    page = "<article><p>Share this story<p>{0} is what only page {0} says, at some length</article>"
    rows = [(i, f"http://a.org/{i}", page.format(i)) for i in range(12)]
    rows += [(20, "http://a.org/error", "<main>not found</main>"), (21, "http://b.org/", page.format(21)), (22, None, None)]
    # Near copies of one article have no template in common.
    copy = "<article><p>first long paragraph<p>second long paragraph<p>{}</article>"
    rows += [(30 + i, f"http://c.org/{i}", copy.format(i)) for i in range(3)]
    found = {r.page_id: r.text for r in wrapper.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    own = "{0} is what only page {0} says, at some length"
    assert found == {**{i: own.format(i) for i in range(12)}, 20: "not found", 21: "Share this story\n" + own.format(21), 22: "",
                     **{30 + i: f"first long paragraph\nsecond long paragraph\n{i}" for i in range(3)}}


def test_alignment_equals_plain_tree_matching():
    def plain(a, b):
        if isinstance(a, int) or isinstance(b, int):
            return int(a == b)
        if a[0] != b[0]:
            return 0
        table = [[0] * len(b) for _ in a]
        for i in range(1, len(a)):
            for j in range(1, len(b)):
                table[i][j] = max(table[i - 1][j], table[i][j - 1], table[i - 1][j - 1] + plain(a[i], b[j]))
        return 1 + table[-1][-1]

    chance = random.Random(3)

    def tree(depth):
        parts = (tree(depth - 1) if depth and chance.random() < 0.6 else chance.randint(1, 4) for _ in range(chance.randint(1, 4)))
        return (chance.choice([-1, -2]), *parts)

    for _ in range(2000):
        a, b = (0, tree(2), tree(2)), (0, tree(2), tree(2))
        size, texts = wrapper.align(a, b)
        assert size == plain(a, b) and len(texts) <= size


def test_names_of_what_surrounds_an_article():
    for name in ("comment-list", "cookie-notice", "site-footer", "ad-slot", "comments", "ad_box"):
        assert wrapper.main_text(wrapper.parse(f"<article><p>kept<div class='x {name}'>no</div>"), set()) == "kept"
    for name in ("no-comments", "with-sidebar", "share-price", "adhoc", "-", "list"):
        assert wrapper.main_text(wrapper.parse(f"<article><div class='{name}'>kept</div>"), set()) == "kept"


def test_a_template_is_what_stands_at_one_place(spark):
    # Made-up pages: a notice longer than the article, and a saying that each article has somewhere else.
    notice = "This notice is much longer than anything that the articles of this host have to say. " * 3
    page = "<article>{}<section><p>{}</section><p>{}</article>"
    rows = [(i, f"http://a.org/{i}", page.format("".join(f"<p>{i} {j}" for j in range(3)), f"text {i}", notice)) for i in range(5)]
    moved = [["<p>so it goes<h2>{0}</h2><ul><li>{0}a</ul>", "<h2>{0}</h2><ul><li>so it goes<li>{0}a</ul>",
              "<h2>{0}<div>so it goes</div></h2><ul><li>{0}a</ul>"][i % 3].format(i) for i in range(9)]
    rows += [(10 + i, f"http://b.org/{i}", f"<article>{x}</article>") for i, x in enumerate(moved)]
    pages = spark.createDataFrame([(*r, 1) for r in rows + rows[:2]], "page_id long, url string, html string, host int")
    found = {r.page_id: r.text for r in wrapper.extract(pages).collect()}
    assert [found[i] for i in range(5)] == [f"{i} 0\n{i} 1\n{i} 2\ntext {i}" for i in range(5)]
    assert all("so it goes" in found[10 + i] for i in range(9))
    assert wrapper.extract(pages.limit(0)).count() == 0

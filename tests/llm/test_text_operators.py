"""Secrets, quality, likelihood, page text and vector search on small rows, against brute force."""

from __future__ import annotations

import itertools
import math
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa

from feedstage.llm import main_text, neighbours, quality, secrets, suffix_tree
from tests.llm.conftest import ODD_TEXTS

ASSIGNED = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)


def _unchecked_spans(text: str) -> list[tuple[str, int, int]]:
    found = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[1]) >= 12]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found, key=lambda s: (s[1], secrets.KINDS.index(s[0])))


def test_secrets_equal_a_full_search():
    draw = random.Random(2)
    # All credentials here are made up for the test.
    parts = ["token", "secret", "passwd", "password", "API_KEY", "apikey", " ", ":", "=", '"', "'", "é", "AKIA", "0123456789abcdef", "abcdefabcdefabcdefabcd", "Zz9", "中", "\n"]
    for _ in range(5_000):
        text = "".join(draw.choice(parts) for _ in range(12))
        assert secrets.find_secrets(text) == _unchecked_spans(text)


def test_checksum_decides():
    body = "Ab3" * 10  # a made-up token
    good = f"ghp_{body}{secrets.checksum(body.encode())}"
    assert secrets.find_secrets(f"é {good}.") == [("checked", 2, 42)]
    assert secrets.find_secrets(f"é {good[:-1]}{'0' if good[-1] != '0' else '1'}.") == []
    assert secrets.redact(f"my {good} and token = '{'x' * 12}'") == "my [checked] and [assign]'"


def test_secret_scan_of_documents(odd_docs, no_docs):
    assert [r.spans for r in secrets.scan_secrets(odd_docs).collect()] == [[]] * len(ODD_TEXTS)
    blanked = secrets.redact_secrets(odd_docs)
    assert blanked.columns == odd_docs.columns and Counter(map(tuple, blanked.collect())) == Counter(map(tuple, odd_docs.collect()))
    assert secrets.scan_secrets(no_docs).count() == 0


def test_quality_model_learns_and_keeps(spark, odd_docs, no_docs):
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7)))
    good = [" ".join(word() for _ in range(60)) + "." for _ in range(300)]
    poor = [" ".join([word().upper() + "!!" for _ in range(60)]) if i % 2 else " ".join([word()] * 60) for i in range(300)]
    rows = [(i, t, int(i < 300)) for i, t in enumerate(good + poor)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 3] + [(None, 1), (5, None), (9999, 0)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert sum((scores[i] >= 0.5) == q for i, _, q in rows if i % 3 == 0) >= 190  # of 200 held out
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd_docs, model).collect())
    assert quality.keep_good(docs, model, 0.5).count() == sum(s >= 0.5 for s in scores.values())
    assert quality.keep_good(odd_docs, model, 0.0).count() == len(ODD_TEXTS) and quality.keep_good(no_docs, model, 0.0).count() == 0
    alone = quality.fit_quality(docs, labels.limit(0))
    assert alone.score("x") == alone.score("") == 0.5


def _words(text: str) -> list[bytes]:
    """The tokens of a text, an empty one for its end."""
    return [*text.encode().lower().split(), b""]


def _hash(word: str) -> int:
    return int(suffix_tree._hashes(pa.array([word]))[0][0])


def test_words_are_hashed_whole():
    texts = ["", None, " ", "a", " A\x0bb\x1cc  É\t", "longer-than-eight longer-than-eighu x" * 3, "é" * 5_000, "12345678 123456789 1234567", "\x00 \x00\x00 a\x00"]
    hashes, sizes = suffix_tree._hashes(pa.array(texts))
    words = [w for t in texts for w in _words(t or "")]
    assert sizes.tolist() == [len(_words(t or "")) for t in texts]
    assert len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(set(hashes.tolist()))
    assert suffix_tree._hashes(pa.array(texts).slice(3, 2))[0].tolist() == hashes[3:9].tolist()


def test_likelihoods(spark, odd_docs, no_docs):
    draw = random.Random(6)
    # Two made-up languages whose words never follow each other: a past tells what comes next.
    texts = [" ".join(draw.choice(words) for _ in range(40)) for words in (["aa", "bb", "cc"], ["xx", "yy", "zz"]) for _ in range(60)]
    train = spark.createDataFrame([(t,) for t in texts], "text string")
    counts = suffix_tree.word_counts(train)
    tree = suffix_tree.fit(train, counts)
    held = [*texts[:3], texts[-1], "aa NEW bb", None, "", "aa", "aa"]
    docs = spark.createDataFrame(list(enumerate(held)), "doc_id int, text string")
    n = Counter(w for t in texts for w in _words(t))
    mass = sum(n.values()) + 0.5 * (len(n) + 1)
    for r in suffix_tree.score_texts(docs, tree, counts).collect():
        words = _words(held[r.doc_id] or "")
        assert r.n_tokens == len(words) and r.n_known == sum(w in n for w in words)
        assert math.isclose(r.base_score, sum(math.log10((n[w] + 0.5) / mass) for w in words))
        assert r.doc_id > 3 or r.score > r.base_score + 5
    assert len(suffix_tree.score_texts(odd_docs, tree, counts).collect()) == len(ODD_TEXTS)
    nothing = suffix_tree.word_counts(no_docs)
    empty = suffix_tree.fit(no_docs, nothing)
    assert suffix_tree.score_texts(no_docs, empty, nothing).count() == 0
    assert all(r.n_known == 0 for r in suffix_tree.score_texts(odd_docs, empty, nothing).collect())


def test_tree_probabilities_sum_to_one(spark):
    draw = random.Random(8)
    train = spark.createDataFrame([(" ".join(draw.choice("abcdefgh") for _ in range(50)) + " a b c" * 9,) for _ in range(50)], "text string")
    tree = suffix_tree.fit(train, suffix_tree.word_counts(train))
    root = {r.word: (r.n + 0.5) / (tree.tokens + 0.5 * (tree.types + 1)) for r in suffix_tree.word_counts(train).collect()}
    a, b = map(_hash, "ab")
    run = int(suffix_tree._followed(np.array([a]), np.array([b]))[0])
    chances, given = {}, {**root, None: 1 - sum(root.values())}  # None: all words that were never seen
    for depth, node in enumerate((b, run)):
        lean = next(r.lean for r in tree.nodes[depth].collect() if r.key == node)
        own = {r.word: r for r in tree.followers[depth].collect() if int(suffix_tree._followed(np.array([node]), np.array([r.word]))[0]) == r.key}
        chances = {w: lean * p * (10 ** own[w].gain if w in own else 1) for w, p in given.items()}
        assert own and math.isclose(sum(chances.values()), 1, rel_tol=1e-6)
        assert all(math.isclose(chances[w], r.chance) for w, r in own.items())
        given = chances


def test_followers_are_shuffled_in_shares(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "SHARE_TOKENS", 100)  # so that there are many shares
    draw = random.Random(7)
    texts = [" ".join(draw.choices("abcde", k=draw.randrange(30))) for _ in range(100)]
    train = spark.createDataFrame([(t,) for t in texts], "text string")
    nodes = suffix_tree.word_counts(train).withColumnRenamed("word", "key")
    found = suffix_tree._count_followers(train, nodes, 1, 2, sum(len(_words(t)) for t in texts))
    plan = found._jdf.queryExecution().toString()
    assert "hashpartitioning(share" in plan and "hashpartitioning(depth" not in plan  # not one row for each follower
    expected = Counter()
    for words in ([b"", *_words(t)] for t in texts):  # the end before a text is its first word's past
        for depth in (1, 2):
            expected.update(tuple(w.decode() for w in words[i : i + depth + 1]) for i in range(len(words) - depth))
    key = {1: lambda run: _hash(run[0]), 2: lambda run: int(suffix_tree._followed(*(np.array([_hash(w)]) for w in run[:2]))[0])}
    rows = {(r.depth, r.node, r.word): r.n for r in found.collect()}
    assert rows == {(len(run) - 1, key[len(run) - 1](run), _hash(run[-1])): n for run, n in expected.items() if n >= suffix_tree.FOLLOWER_COUNT}


def test_tree_has_rare_and_long_pasts(spark):
    draw = random.Random(9)
    common = [" ".join(f"w{draw.randrange(50)}" for _ in range(1_000)) for _ in range(400)]
    told = [f"{a} mid way {b}" for a, b in (("red", "north"), ("blue", "south")) for _ in range(30)]  # the word three back tells the last
    train = spark.createDataFrame([(t,) for t in common + told], "text string")
    counts = suffix_tree.word_counts(train)
    docs = spark.createDataFrame([(0, "red mid way north"), (1, "red mid way south")], "doc_id int, text string")
    right, wrong = sorted(suffix_tree.score_texts(docs, suffix_tree.fit(train, counts), counts).collect(), key=lambda r: r.doc_id)
    assert right.score > right.base_score + 8 and right.score > wrong.score + 0.5


def test_minimum_cut_is_minimal():
    draw = random.Random(1)
    for _ in range(300):
        n = draw.randint(1, 7)
        evidence = [float(draw.randint(-5, 5)) for _ in range(n)]
        links = {(a, b): float(draw.randint(1, 4)) for a in range(n) for b in range(a + 1, n) if draw.random() < 0.4}
        cost = lambda label: sum(abs(e) for e, kept in zip(evidence, label) if e and (e > 0) != kept) + sum(w for (a, b), w in links.items() if label[a] != label[b])
        assert math.isclose(cost(main_text.minimum_cut(evidence, links)), min(map(cost, itertools.product([False, True], repeat=n))))


PAGE = """<html><body class="has-sidebar"><header><h1>Site</h1><p>Welcome to the site, which is long enough to be text.</p></header>
<div class="cookie-notice">We use cookies on this page, please accept all of them now.</div><div id="content"><h1>Real title</h1>
<p>First paragraph of the article with a <a href="x">link</a> and more text.<p>Ok.</p><div class="advert">Buy something great today for cheap.</div>
<p>Second &amp; last   paragraph is here&nbsp;too, with words.</p><form><p>Please subscribe with your mail address today.</p></form></div>
<aside>Side text that is long and has many words in it, really.</aside><section id="comments"><article><p>I think this is great, thanks.</p></article></section>
<script>var a = "<p>no text</p>";</script><footer>Some company, all rights reserved.</footer></body></html>"""


def test_main_text_of_pages(spark):
    rows = [(1, PAGE), (2, None), (3, ""), (1, PAGE), (None, "<article><p>Cut off in the mid")]
    pages = spark.createDataFrame(rows, "page_id long, html string").selectExpr("*", "'x' AS text")
    want = "Real title\n\nFirst paragraph of the article with a link and more text.\n\nOk.\n\nSecond & last paragraph is here too, with words."
    got = Counter((r.page_id, r.text) for r in main_text.extract_main_text(pages).collect())
    assert got == Counter([(1, want), (2, ""), (3, ""), (1, want), (None, "Cut off in the mid")])
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_boilerplate_longer_than_the_article_goes():
    article = "<h1>Title</h1><p>A short article has only one sentence, but that one says all there is to say about what happened on that day in the town.</p>"
    sentence = "<p>This is a long sentence that somebody wrote below the article for all to read.</p>"
    for start, end in (("<section id='comments'><h2>Replies</h2>", "</section>"), ("<footer>", "</footer>"), ("<div class='cookie-consent'>", "</div>"), ("<div class='fusszeile'>", "</div>")):
        for before, after in (("", ""), ("<form action='x'>", "</form>"), ("<main>", "</main>")):
            page = f"<body>{before}<div>{article}</div>{start}{sentence * 30}{end}{after}</body>"
            assert main_text.main_text(page).endswith("on that day in the town."), page[:200]


def test_many_open_elements_take_little_time():
    started = time.monotonic()
    main_text.main_text("<div>" * 20_000 + "text</b>" * 20_000)
    assert time.monotonic() - started < 2


def test_wrappers_named_like_boilerplate_keep_the_article():
    first, second = ("The %s paragraph of this page has as many words as one in an article that people read from start to end." % n for n in ("first", "second"))
    text, want = f"<p>{first}</p><p>{second}</p>", f"{first}\n\n{second}"
    menu = "<nav><a href='x'>Home</a></nav>"
    for start, end in (("<form action='x'>", "</form>"), ("<article class='post category-social'>", "</article>"), ("<div class='no-search'>", "</div>")):
        assert main_text.main_text(f"<body>{start}{menu}{text}{end}</body>") == want


def test_broken_tags_hide_no_text():
    # The broken markup is made up for the test.
    for broken in ('<p class="x"">', "<p class='x' it's>", "<svg width='1'/><p>", "<p><button>", "<p><select>", "<p><iframe src='x'/>"):
        blocks = main_text.read_blocks(f"{broken}One &gt; none.</p><p title='a > b'>Two.</p><button>Go</button><svg><text>No</text></svg><p id=\"y\">Three.</p>")
        assert [b.text for b in blocks] == ["One > none.", "Two.", "Three."], broken


def test_nearest_neighbours(spark):
    chance = np.random.default_rng(0)
    centres = chance.standard_normal((30, 24))
    vectors = [(centres[i % 30] + 0.5 * chance.standard_normal(24)).tolist() for i in range(3_000)]
    vectors[100:130] = [vectors[100]] * 30  # equal vectors: ties go to the smaller id
    rows = [*enumerate(vectors), (0, vectors[0]), (None, vectors[1]), (5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] + [1.0] * 23), (5004, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0 OR vec_id > 4999"), k=20).collect()
    data, right = np.array(vectors), 0
    for query in range(0, 3_000, 100):
        scores = (data * data[query]).sum(1)
        best = [i for i in np.lexsort((np.arange(3_000), -scores)).tolist() if i != query][:20]
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [m[0] for m in mine] == list(range(1, 21)) and all(math.isclose(s, scores[i]) for _, i, s in mine)
        right += len({m[1] for m in mine} & set(best))
    assert right >= 0.9 * 600 and len(found) == 600
    few = table.where("vec_id < 4")
    assert sorted((r.query_id, r.rank) for r in neighbours.nearest_neighbours(few, few).collect()) == [(q, k) for q in range(4) for k in (1, 2, 3)]
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0

"""Corpus operators against brute-force versions, on small made-up rows."""

import html
import os
import random
import textwrap
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

import corpus_pipeline
from tickvault.llm import (licenses, main_text, mixing, packing, quality_rules, quality_votes, shingle_join, tokens,
                           url_filter, vector_links)


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, near copies, odd and empty texts, a long one."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6)))
    base = [[word() for _ in range(rng.randint(6, 200))] for _ in range(12)]
    rows = [" ".join(w) for w in base]
    for words in base:
        for edits in (0, 1, 2, 8):
            own = list(words)
            for _ in range(edits):
                own[rng.randrange(len(own))] = word()
            rows.append(" ".join(own))
    return [*rows, None, "", " \n\t", "one", "ONE", "one two", "a\x1cb \xa0 c", "<|endoftext|>  x\n\n y", "a <|endoftext|> b<|endoftext|><|endoftext|>", "long " * 5000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns have names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, score string, n_words int")


def components(ids, linked):
    head = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(head[a], head[b])
            changed |= head[a] != low or head[b] != low
            head[a] = head[b] = low
    return head


def expected_groups(texts):
    """(n_shingles, component_id) by doc_id, from comparing all pairs."""
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    linked = [(a, b) for a in range(len(sets)) for b in range(a)
              if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    head = components(range(len(sets)), linked)
    return {i: (len(s), head[i]) for i, s in enumerate(sets)}


def test_similar_documents_equal_brute_force(docs, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_documents(docs).collect()}
    assert got == expected_groups(texts)


def test_families_of_near_copies_on_both_sides_of_the_threshold(spark):
    # Texts made up for the test: up to five changed words or a cut end each.
    rng, texts = random.Random(5), []
    for family in range(4):
        base = [f"f{family}w{i}" for i in range(40 + 45 * family)]
        for copy in range(40):
            words = base[:len(base) - rng.choice([0, 0, 3, 8, 12])]
            for at in rng.sample(range(len(words)), rng.randrange(1, 6)):
                words[at] = f"own{copy}x{at}"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_documents(docs).collect()}
    expected = expected_groups(texts)
    assert got == expected
    assert 4 < len({c for _, c in expected.values()}) < len(texts)


def test_texts_of_wanted_documents_pass_the_bit_map(spark):
    docs = spark.range(-500, 20000).selectExpr("id as doc_id", "string(id) as text")
    wanted = docs.where("doc_id % 7 = 0").select("doc_id")
    passed = shingle_join._likely(docs, wanted)
    assert wanted.exceptAll(passed.select("doc_id")).count() == 0
    assert passed.count() < 1.1 * wanted.count()


def test_copies_without_own_ids_are_dropped(spark):
    """Made-up rows: one text under a repeated id and without any."""
    text, other = (" ".join(f"{w}{i}" for i in range(60)) for w in "ab")
    rows = [(1, text), (1, text), (2, text), (None, text), (None, other), (None, other), (3, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(map(str, got)) == sorted(str(Row(doc_id=i, text=t)) for i, t in [(1, text), (None, other), (3, None), (4, None)])


def test_a_document_with_two_texts_links_by_both(spark):
    # Words made up for the test: 7 holds a copy of 1's text and a near copy of 9's.
    one, other = (" ".join(f"{c}{i}" for i in range(60)) for c in "xy")
    rows = [(1, one), (7, one), (7, other), (9, other + " end"), (11, None), (None, one)]
    got = shingle_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.component_id) for r in got.collect()} == {(1, 1), (7, 1), (9, 1), (11, 11), (None, None)}


def test_pieces_round_trip_and_fit(docs, texts):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packing.pack(packing.token_pieces(docs, with_ids=True)).collect():
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
        assert r.length <= 1024 and zlib.crc32(r.ids) == r.ids_crc32
    for i, t in enumerate(texts):
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in pieces), "<u4").tolist()
        assert ids == reference.encode(t or "", add_special_tokens=False).ids + [2]
        assert len(pieces) == -(-len(ids) // 1024)
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024


def test_runs_pack_as_tightly_as_single_pieces():
    assert len({first + i for _, _, n, first, _ in packing.plan_runs({6: 3, 4: 3, 5: 2}, 10) for i in range(n)}) == 4


def test_histogram_answers_every_limit(docs, texts):
    lengths = [r.n_tokens for r in tokens.token_lengths(docs).collect()]
    histogram = tokens.length_histogram(tokens.token_lengths(docs)).cache()
    for r in histogram.collect():
        assert r.documents == lengths.count(r.length)
        assert r.tokens_truncated == sum(min(n, r.length) for n in lengths)
    assert tokens.truncated_tokens(histogram, 37) == sum(min(n, 37) for n in lengths)
    assert tokens.length_quantile(histogram, 0.5) == sorted(lengths)[(len(lengths) + 1) // 2 - 1]


def test_counts_and_monotone_trees():
    counts, _ = quality_rules.text_counts("a b c\na b c\n\n \nx # a b c")
    assert counts == [11, 11, 1, 1, 9]
    assert quality_rules.text_counts(None)[0] == [0] * 5
    rng = np.random.default_rng(1)
    x = rng.random((600, 2))
    y = ((x[:, 0] < 0.5) ^ (rng.random(600) < 0.1)).astype(float)
    forest = quality_rules.train_forest(x, y, [-1, 0])
    scores = forest.score(np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.3)]))
    assert (np.diff(scores) <= 1e-12).all() and scores[0] > 0.8 > 0.2 > scores[-1]


def test_quality_is_learnt_without_held_out_ids(spark, docs):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice(["alpha", "beta", "gamma."] if i % 2 else ["##", "%%x", "&&"]) for _ in range(80)))
            for i in range(400)]
    own = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows] + [(None, 1), (3, None)], "doc_id long, label int")
    scored = quality_votes.classify(own, quality_votes.fit(own, labels)).collect()
    held = [r for r in scored if zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert held and all(r.predicted == r.doc_id % 2 for r in held)
    unlabelled = quality_votes.classify(docs, quality_votes.fit(docs, labels.limit(0)))
    assert {r.score for r in unlabelled.collect()} == {0.5}
    judged = quality_rules.apply_rules(docs, quality_rules.fit(docs, labels.limit(0)))
    assert judged.count() == docs.count()


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    x = np.concatenate([centres, centres[:1] + rng.normal(size=(150, 16)) * 0.12, centres[1:9] * 3, centres[:20] + 0.2])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16)]
    got = {r.vec_id: r for r in vector_links.near_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    head = components(range(len(x)), np.argwhere(near).tolist())
    assert near.sum() > 2 * len(x)
    assert all((got[i].n_links, got[i].component_id) == (near[i].sum() - 1, head[i]) for i in range(len(x)))
    assert all((got[i].n_links, got[i].kept) == (0, True) for i, _ in odd)


def test_vectors_of_other_lengths_do_not_link(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0, 0.0]), (3, [2.0, 4.0]), (4, [1.0, 2.0, 0.0]), (5, [1.0])]
    found = vector_links.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {(r.vec_id, r.n_links, r.component_id) for r in found.collect()} == {(1, 1, 1), (3, 1, 1), (2, 1, 2), (4, 1, 2), (5, 0, 5)}


def test_main_text_keeps_the_article_only():
    """A made-up page with every kind of boilerplate."""
    page = """<html><head><title>T</title><script>if (a < b) "</p>"</script></head><body><nav><a href=x>Home</a></nav>
      <div class="cookie-notice">We use cookies, really.</div><article><h1>Head&amp;line</h1>
      <p>First <b>long</b> paragraph, with\n marks.<p>Second one &eacute;: it is long as well.</article>
      <aside>Other stories, and more.</aside><div id="comments"><p>I, too, have an opinion.</p></div>
      <form>Mail: <input></form><footer>&copy; 2026.</footer>"""
    assert main_text.main_text(page) == (
        "Head&line\nFirst long paragraph, with marks.\nSecond one \xe9: it is long as well.")
    assert [main_text.main_text(p) for p in (None, "", "<p", "<!-- x")] == [""] * 4
    assert main_text.main_text("<p>" + html.escape("a < b, ") * 20000) == ("a < b, " * 20000).strip()


def test_main_text_keeps_short_parts_of_the_article():
    """Made-up pages, with and without an article element."""
    long = "A long paragraph, with marks, that goes on; and on, and on. " * 8
    parts = (f"<h1>Head</h1><p>{long}</p><ul><li>Salt</li><li><b>Oil</b></li></ul><table><tr><td>1 kg</td><td>2 l</td></tr></table>"
             f"<figure><img src=x><figcaption>A pan</figcaption></figure><pre>x = 1 <span class=comment># one</span></pre><p>{long}</p>")
    want = "\n".join(["Head", long.strip(), "Salt", "Oil", "1 kg", "2 l", "A pan", "x = 1 # one", long.strip()])
    menu = "<div><ul><li><a href=x>Home</a></li></ul></div>"
    for tag in ("article", "div"):
        assert main_text.main_text(f"<body>{menu}<{tag}>{parts}</{tag}><div>Log in</div></body>") == want


def test_main_text_survives_marked_wrappers():
    """Made-up pages whose layout names contain words that mark boilerplate."""
    long = "A long paragraph, with marks, that goes on; and on, and on."
    extra = f"<div class=sidebar><p>{long[:30]}</p></div><div id=comments><p>{long * 2}</p></div>"
    want = "\n".join([long] * 3)
    text = f"<p>{long}</p>" * 3
    for page in (f'<div class="site has-sidebar"><article>{text}</article>{extra}</div>',
                 f'<div class="site has-sidebar"><div>{text}</div>{extra}</div>',
                 f'<div class="elementor-widget-container">{text}</div>{extra}',
                 "<div>" + f'<div class="elementor-widget-container"><p>{long}</p></div>' * 3 + f"</div>{extra}",
                 f'<form id=page><div>{text}</div>{extra}</form>'):
        assert main_text.main_text(f"<body>{page}</body>") == want


def test_url_rules_and_words(spark):
    """Made-up hosts; one runs an unwanted name together."""
    urls = ["http://a.example.net/en/1", "http://x.net/", "https://EXAMPLE.com/de/2?q", "http://bet-win.example.com/a",
            "http://betwin.example.com/b", "http://garden.example.com/c#d", "no scheme", None, "http://notexample.org/fr/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(9, "http://garden.example.com/z", "x")],
                                  "page_id long, url string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert got[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[1][2:] == ("net/", "block")
    assert got[2] == ("example.com", "/de/2", "example.com/de/", "block")
    assert [got[i][3] for i in (3, 4, 5, 6, 7)] == ["block", "block", "allow", "allow", "allow"]
    assert got[7][:2] == ("", "") and got[8][2] == "org/fr/"


def test_rare_unwanted_words_count_among_many(spark):
    """Made-up URLs: 60,000 words are more frequent than the unwanted one."""
    word = "translate(cast(id as string), '0123456789', 'bcdfghjklm')"
    many = spark.range(60_000).selectExpr("id as page_id", f"concat('http://a.example.com/', {word}, '/', {word}) as url")
    rare = spark.createDataFrame([(-1, "http://a.example.com/casino")], "page_id long, url string")
    got = url_filter.judge_urls(many.union(rare)).where("verdict = 'block'").collect()
    assert [r.page_id for r in got] == [-1]


def test_unwanted_words_are_found_beside_unknown_names(spark):
    """Made-up hosts and ordinary names that hold an unwanted word by chance."""
    bad = "mycasino adultx casinozorbly zorblypoker pornhaven qcasinoq".split()
    good = "essex tibet specialists elizabeth roads downloads updating alphabet garden diabetes socialism".split()
    pages = spark.createDataFrame([(n, f"http://{n}.example.com/down/{i}") for i, n in enumerate(bad + good)],
                                  "page_id string, url string")
    assert {r.page_id for r in url_filter.judge_urls(pages).where("verdict = 'block'").collect()} == set(bad)


def test_rates_reach_the_target_weights(spark):
    members = spark.createDataFrame([(10, [0.9, 0.1])] * 6 + [(10, [0.2, 0.8])] * 2 + [(0, [0.5, 0.5])],
                                    "tokens long, memberships array<double>")
    rate, gap = mixing.fit_rates(members, [0.5, 0.5], total=80.0)
    assert gap < 0.001
    rows = members.select("tokens", "memberships", rate.alias("rate")).collect()
    assert all(r.rate >= 0 for r in rows)
    for k in range(2):
        assert sum(r.tokens * r.rate * r.memberships[k] for r in rows) == pytest.approx(40, rel=0.01)


def test_overlapping_domains_reach_their_weights(spark):
    members = spark.createDataFrame([(10, [0.6, 0.4])] * 5 + [(10, [0.4, 0.6])] * 5, "tokens long, memberships array<double>")
    rate, gap = mixing.fit_rates(members, [0.55, 0.45], total=100.0)
    found = members.select((F.col("tokens") * rate * F.get("memberships", F.lit(0))).alias("x")).agg(F.sum("x")).first()[0]
    assert gap < 0.001 and found == pytest.approx(55, abs=0.1)
    # Where no row may be used less than once, the others are used more. They add a little to the first domain too.
    members = spark.createDataFrame([(10, [0.99, 0.01])] * 8 + [(10, [0.01, 0.99])] * 2 + [(10, [0.5, 0.5])], "tokens long, memberships array<double>")
    rate, gap = mixing.fit_rates(members, [0.5, 0.5], least=1.0)
    rates = [r[0] for r in members.select(rate).collect()]
    assert gap < 0.01 and min(rates) == 1 and max(rates) > 3
    members = members.where("memberships[0] between 0.4 and 0.6")
    # No mix of these holds 90 % of the first domain.
    rate, gap = mixing.fit_rates(members, [0.9, 0.1], total=100.0)
    assert gap > 0.2


def test_licence_is_stated_or_inherited(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Released under the MIT license."), ("a/b/c/x.py", "no word"), ("a/b/LICENSE.txt", "nothing"),
        ("a/y.py", "code\nLicensed under the Apache License, Version 2.0.\ncode"), ("z.py", None), (None, "MIT license"),
        ("ab/q.py", "")], "path string, text string")
    got = {r.path: (r.licence, r.licence_from) for r in licenses.file_licences(files).collect()}
    assert got == {"a/LICENSE": ("MIT", "a/LICENSE"), "a/b/c/x.py": ("MIT", "a/LICENSE"),
                   "a/b/LICENSE.txt": ("MIT", "a/LICENSE"), "a/y.py": ("Apache-2.0", "a/y.py"), "z.py": (None, None),
                   None: (None, None), "ab/q.py": (None, None)}


def test_wrapped_headers_and_whole_licences(spark):
    """Standard notices, wrapped as comments before made-up code."""
    texts = [(f"{i}", licence, "\n".join(["# Copyright 2020 A. Author", *("# " + line for line in textwrap.wrap(text, 60)),
                                          "", *["total = price * count  # of the order"] * 50]))
             for i, (licence, text) in enumerate(licenses.TEXTS)]
    texts += [("a", "Apache-2.0", "// SPDX-License-Identifier: Apache-2.0\nint x;"), ("b", "GPL-3.0", "/* SPDX-License-Identifier: GPL-3.0-or-later */"),
              ("c", "GPL-3.0", "# Licensed under the GNU General Public License,\n# version 3"),
              ("d", None, "With the permission of the author, and of the owner of the house, it is used in the film. " * 9)]
    files = spark.createDataFrame([(path, text) for path, _, text in texts], "path string, text string")
    got = {r.path: r.licence for r in licenses.stated_licences(files).collect()}
    assert {path: got.get(path) for path, _, _ in texts} == {path: licence for path, licence, _ in texts}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert shingle_join.similar_documents(none).count() == 0
    assert packing.pack(packing.token_pieces(none)).count() == 0
    assert tokens.length_histogram(tokens.token_lengths(none)).count() == 0
    labelled = docs.selectExpr("doc_id", "'en' as domain").limit(0)
    assert mixing.mixing_rates(none, labelled, {"en": 1.0}).count() == 0
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
    assert vector_links.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0

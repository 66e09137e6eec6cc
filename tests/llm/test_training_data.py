"""The training-data operators against plain-Python versions, on rows made up
for the tests: nulls, empty and long texts, repeated rows, ties, empty tables
and extra columns with clashing names."""

import itertools
import random
import re
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from wikiloom.llm import (containment, fixity, graph, kdtree, licenses, mixing, rangecoder, simhash, site_tree,
                          token_files, toxicity, url_rules)

DOCS = "doc_id long, text string, source string, n_chars long, size string, mix string"


def sentence(rng, n):
    return " ".join(rng.choice(["red", "Green", "blue", "café", "x1", "of", "the"]) + rng.choice("abcdefgh")
                    for _ in range(n))


def doc_rows(seed=1, n=60):
    rng = random.Random(seed)
    rows = [(i, sentence(rng, rng.randint(1, 40)), rng.choice(["a", "b", "é", None]), 0, "s", "m") for i in range(n)]
    rows += [(n, None, "a", 0, None, None), (n + 1, "", "b", 0, None, None), (n + 2, " \t\n", None, 0, None, None),
             (n + 3, sentence(rng, 5000), "a", 0, None, None), rows[0], rows[0]]
    return rows


def test_url_rules_take_the_longest_fit(spark):
    rules = [url_rules.Rule("com", "/", "allow"), url_rules.Rule("x.com", "/en/", "block")]
    urls = ["https://A.x.com/en/1?q", "http://x.com/de#f", "http://x.com", "http://notx.com/en/", "x.com/en/", None,
            "http://b.org/en/3", "http://b.org/en/3"] + [f"http://s{i}.x.com/en/{i}" for i in range(9)]
    pages = spark.createDataFrame([(i, u, "h", "t") for i, u in enumerate(urls)],
                                  "page_id int, url string, host string, tokens string")
    got = [r.judged for r in url_rules.judge_urls(pages, rules).orderBy("page_id").collect()]
    assert [(g.host, g.path, g.rule) for g in got[:6]] == [
        ("a.x.com", "/en/1", "x.com/en/"), ("x.com", "/de", "com/"), ("x.com", "", None), ("notx.com", "/en/", "com/"),
        ("", "", None), ("", "", None)]
    # Learnt from the blocked /en/ pages; no given rule fits b.org.
    assert [g.verdict for g in got[4:8]] == ["allow", "allow", "block", "block"]
    assert "path en" in got[6].tokens
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_mined_rules_equal_all_combinations(spark):
    rng = random.Random(9)
    # Ten words stand in every decided URL, so that they would be 1,023 combinations.
    fixed = "/".join(f"fixed{i}" for i in range(10))
    urls = [f"http://{h}/{fixed}/{rng.choice(['cats', 'dogs'])}/{rng.choice(['news', 'shop'])}"
            for h in ("good.org", "bad.org") for _ in range(20)]
    asked = ["http://x.net/cats/news", "http://x.net/fixed3/fixed7/dogs", "http://bad.net/shop/fixed1", "http://x.net/new"]
    rules = [url_rules.Rule("good.org", "/", "allow"), url_rules.Rule("bad.org", "/", "block")]
    pages = spark.createDataFrame([(u,) for u in urls + asked], "url string")
    split = pages.select("url", url_rules.url_tokens(url_rules.url_host(F.col("url")), url_rules.url_path(F.col("url"))))
    tokens = {u: frozenset(t) for u, t in split.collect()}
    decided = [(tokens[u], "allow" if "good.org" in u else "block") for u in urls]

    def best(held):
        found = []
        for size in range(1, len(held) + 1):
            for combination in itertools.combinations(sorted(held), size):
                verdicts = [v for t, v in decided if t.issuperset(combination)]
                for verdict in set(verdicts):
                    n = verdicts.count(verdict)
                    if n >= 0.1 * len(decided) and n >= 0.5 * len(verdicts):
                        found.append((n / len(verdicts), n / len(decided), size, verdict, list(combination)))
        return max(found, default=None)

    got = {r.url: r.judged for r in url_rules.judge_urls(pages, rules, min_support=0.1, min_confidence=0.5).collect()}
    for url in asked:
        want = best(tokens[url])
        assert (got[url].confidence, got[url].tokens, got[url].verdict) == (
            (want[0], want[4], want[3]) if want else (None, None, "allow"))
    assert got[asked[1]].tokens is not None and got[asked[3]].tokens is None


def test_toxicity_learns_from_positives_and_unlabelled(spark):
    rng = random.Random(3)
    # Made-up insults stand for toxic text.
    rows = [(i, sentence(rng, 60) + (" you grumblewort!" if i % 8 == 0 else "")) for i in range(600)]
    docs = spark.createDataFrame(rows + [(600, None), (601, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(400)] + [(None, 1), (5, None)],
                                   "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    got = {r.doc_id: r.score for r in toxicity.with_scores(docs, model).collect()}
    assert all((got[i] >= toxicity.CUTOFF) == (i % 8 == 0) for i in range(400, 600))
    assert 0 <= got[600] == got[601] < toxicity.CUTOFF
    empty = toxicity.train(docs, labels.limit(0))
    assert toxicity.with_scores(docs, empty).where("score >= 0.7").count() == 0


PAGE = ("<html><head><title>t</title></head><body><nav>Menu</nav><div class='promo-box'>Buy</div><article>"
        "<h1>Head &amp; {0}</h1><p>One <b>t</b>wo<br>three {0}<p>four\n  &lt;five&gt; {0}"
        "<div class='lead'>Follow us everywhere</div><section id=comments><p>Nice</section></article>"
        "<script>var a='<p>no</p>';</script><footer>f</footer></body></html>")


def test_main_text_drops_boilerplate_by_name_and_by_style_tree(spark):
    pages = [(i, f"http://h.com/{i}", PAGE.format(f"w{i}"), "t") for i in range(12)]
    pages += [(12, None, PAGE.format("w"), "t"), (13, "http://h.com/", None, None), (14, "http://h.com/", "", None),
              (15, "http://h.com/", "plain <b", None)]
    df = spark.createDataFrame(pages, "page_id int, url string, html string, text string")
    got = {r.page_id: r.text for r in site_tree.extract_main_text(df).collect()}
    for i in range(12):
        # "Follow us" stands on every page of the host, so it goes.
        assert got[i] == f"Head & w{i} One two three w{i} four <five> w{i}"
    assert got[12].endswith("Follow us everywhere")
    assert (got[13], got[14], got[15]) == ("", "", "plain <b")


def test_a_site_of_copies_keeps_its_text(spark):
    df = spark.createDataFrame([(i, "http://h.com/", PAGE.format("same")) for i in range(20)],
                               "page_id int, url string, html string")
    assert {r.text for r in site_tree.extract_main_text(df).collect()} == {
        "Head & same One two three same four <five> same Follow us everywhere"}


def texts_of(spark, pages):
    """The main texts of (url, html) rows, in their order."""
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id int, url string, html string")
    return [r.text for r in site_tree.extract_main_text(df).orderBy("page_id").collect()]


def test_lists_of_copies_and_recurring_headings_stay(spark):
    recipe = "<article><h2>Ingredients</h2><p>eggs and {0} spoons of milk<h2>Method</h2><p>stir it {0} times</article>"
    copied = "<article><p>a long story that was copied<ul><li>one<li>two</ul></article><footer>{}</footer>"
    pages = [("http://h.com/", recipe.format(i)) for i in range(12)] + [("http://h.com/", copied.format(i)) for i in range(30)]
    got = texts_of(spark, pages)
    assert got[:12] == [f"Ingredients eggs and {i} spoons of milk Method stir it {i} times" for i in range(12)]
    assert set(got[12:]) == {"a long story that was copied one two"}


@pytest.mark.parametrize("name", ["elementor-widget-container", "content-sidebar-right", "search-result-body"])
def test_a_frame_named_like_boilerplate_keeps_its_article(spark, name):
    page = (f"<body><nav><a href=/>Home</a></nav><div class='{name}'><h1>Head {{0}}</h1><p>the story {{0}}"
            "<span class=share>Share</span></div><div class=ad>Buy {0}</div><footer>f</footer></body>")
    # With and without other pages of the site.
    assert texts_of(spark, [("http://h.com/", page.format(i)) for i in range(10)] + [("http://b.org/", page.format(10))]) == [
        f"Head {i} the story {i}" for i in range(11)]


def test_a_teaser_in_an_article_element_leaves_the_story(spark):
    page = ("<div><a href=/>Other {0}</a></div><main><div>the story {0}</div><article class=card>a teaser {0}</article></main>"
            "<footer>f</footer>")
    for n in (1, 10):
        for i, text in enumerate(texts_of(spark, [("http://h.com/", page.format(i)) for i in range(n)])):
            assert f"the story {i} a teaser {i}" in text
    # Links around an article that holds most of the text are a menu.
    page = "<div><a href=/>Other</a></div><div>A summary</div><article>the long story</article>"
    assert site_tree.main_text(page) == "A summary the long story"


def test_a_notice_is_found_on_small_sites(spark):
    page = "<article><p>a story about {0}<div class=lead>Follow us</div><p>and its end {0}</article>"
    pages = [(f"http://h{n}.com/{i}", page.format(i)) for n in (2, 3, 7) for i in range(n)]
    assert texts_of(spark, pages) == [f"a story about {i} and its end {i}" for n in (2, 3, 7) for i in range(n)]


@pytest.mark.parametrize("n", [2, 12, 150])
def test_the_tree_alone_finds_filled_in_lines_and_changing_menus(spark, n):
    # No tag, class or id tells boilerplate here, and no two pages share a line.
    page = ("<div><ul><li><a href=/a>Item {0}</a><li><a href=/b>Thing {0}</a></ul></div><div><h1>Head {0}</h1>"
            "<p>{0} is what the long story is about<ol><li>{0} eggs<li>{0} spoons of milk</ol></div>"
            "<section>Made by Example Ltd for {0}</section>")
    assert texts_of(spark, [("http://h.com/", page.format(f"w{i}")) for i in range(n)]) == [
        f"Head w{i} w{i} is what the long story is about w{i} eggs w{i} spoons of milk" for i in range(n)]


def test_links_in_an_article_stay(spark):
    page = ("<div><a href=/>Item {0}</a></div><article><p>the long story about {0}"
            "<ul><li><a href=/b>Source {0}</a></ul></article>")
    assert texts_of(spark, [("http://h.com/", page.format(f"w{i}")) for i in range(9)]) == [
        f"the long story about w{i} Source w{i}" for i in range(9)]


@pytest.mark.parametrize("name", ["comments", "comment-list", "cookie-banner", "disqus_thread", "consent"])
def test_comments_and_consent_notices_go_however_long(name):
    page = f"<article><p>the story</article><div class='{name}'><p>{'I liked it very much. ' * 60}</div>"
    assert site_tree.main_text(page) == "the story"
    assert site_tree.main_text(page.replace("div", "section").replace("class", "id")) == "the story"


@pytest.mark.parametrize("page,text", [
    ("<p>hi</p><script>var a = 1;", "hi"), ("<p>hi</p><style>p > b {", "hi"), ("<p>hi</p><!-- no > end", "hi"),
    ("<p>hi</p> there <!-- no end", "hi there"), ("<p>hi</p><script>a</script> there", "hi there"), ("<p>1 < 2", "1 < 2"),
    ("<p>Write to us.<form><label>Name</label><input><label>Message</label><textarea>x</textarea></form>", "Write to us."),
    ("<header>Site</header><article><header><h1>Title</h1><nav>Menu</nav></header><p>the story</article>", "Title the story"),
])
def test_scripts_forms_and_headers(page, text):
    assert site_tree.main_text(page) == text


@pytest.mark.parametrize("share", [1.0, 0.3])
def test_mix_meets_its_targets_exactly(spark, share):
    rows = doc_rows()
    mixed = mixing.mix(spark.createDataFrame(rows, DOCS), share=share)
    got = mixed.select("doc_id", "source", "text", "mix.*").toPandas()
    assert len(got) == len(rows)
    assert (got["size"] == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in got["text"]]).all()
    assert (got["taken"] <= 3 * got["size"]).all()
    by = got.groupby("source", dropna=False)
    assert (by["taken"].sum() - by["target"].first()).abs().max() <= 0.5
    assert got.drop_duplicates("source")["target"].sum() == pytest.approx(share * got["size"].sum())
    # The documents taken hold just the words that the mix takes.
    taken = mixing.take_mix(mixed).select("doc_id", "text", "n_chars", "size").toPandas()
    assert sum(len(t.split()) for t in taken["text"]) == got["taken"].sum()
    assert mixing.mix(spark.createDataFrame([], DOCS)).count() == 0


def test_a_mix_takes_the_same_documents_for_any_number_of_ranges(spark, monkeypatch):
    docs = spark.createDataFrame(doc_rows(), DOCS)
    taken = []
    for n in (1000, 5):
        monkeypatch.setattr(mixing, "RANGE_DOCS", n)
        taken.append(sorted(map(tuple, mixing.mix(docs, share=0.3).select("doc_id", "mix.taken").collect())))
    assert taken[0] == taken[1]


def test_targets_share_excess_by_weight():
    assert mixing.fill_targets([10, 100, 100], [1, 2, 3], 210, 1) == pytest.approx([10, 100, 100])
    assert mixing.fill_targets([1, 100, 100], [1, 1, 2], 120, 3) == pytest.approx([3, 39, 78])
    assert mixing.fill_targets([], [], 0, 3) == []


def test_containment_equals_brute_force(spark):
    rng = random.Random(5)
    items = [(i, sentence(rng, rng.randint(1, 30))) for i in range(30)] + [(99, None), (100, ""), (101, "?!"), (102, "Red-a, x1B")]
    docs = []
    for i in range(80):
        words = sentence(rng, rng.randint(0, 900)).split()
        if i % 2:
            copy = re.sub("[a-z]", lambda m: m[0].upper(), items[i % 30][1]).split()
            for _ in range(i % 5):
                copy[rng.randrange(len(copy))] = "changed"
            words[len(words) // 2:len(words) // 2] = copy
        docs.append((i, ", ".join(words), "x"))
    docs += [(200, None, "x"), (201, "", "x"), docs[1]]
    want = []
    for d, text, _ in docs:
        for i, item in items:
            # A shorter item is one shingle.
            n = min(5, len(re.findall(r"[^\W_]+", item or "")))
            own, held = (containment.shingles(x or "", n) if n else set() for x in (item, text))
            if own and len(own & held) >= 0.8 * len(own):
                want.append((d, i, len(own & held) / len(own)))
    a = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    b = spark.createDataFrame(items, "item_id long, text string")
    assert want
    assert sorted(map(tuple, containment.find_contained(a, b).collect())) == sorted(want)
    assert containment.find_contained(a, b.limit(0)).count() == 0
    assert containment.find_contained(a.limit(0), b).count() == 0
    unlike = spark.createDataFrame([(1, "nothing of that kind"), (2, "?")], "doc_id long, text string")
    assert containment.find_contained(unlike, b).count() == 0


def test_containment_keeps_null_and_repeated_ids(spark):
    item, other = "one two three four five six seven", "nine lives"
    docs = spark.createDataFrame([(None, f"so {item} then"), (1, item), (1, f"{other} {item}"), (1, "else"), (2, other)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(None, other), (7, item), (7, item)], "item_id long, text string")
    got = containment.find_contained(docs, items).select("doc_id", "item_id").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(
        ["(None, 7)"] * 2 + ["(1, 7)"] * 4 + ["(1, None)", "(2, None)"])


@pytest.mark.parametrize("size", [1, 2, 7, 8, 31, 100])
def test_sketches_share_what_they_promise(size):
    rng = np.random.default_rng(size)
    hashes = rng.integers(0, 1 << 60, size).astype(np.uint64)
    kept, need = containment.sketch(hashes, 0.8)
    # The worst case: the text misses the smallest hashes.
    held = np.sort(hashes)[size - int(np.ceil(0.8 * size - 1e-9)):]
    assert 1 <= need <= len(np.intersect1d(kept, held))


def test_license_places_equal_a_word_by_word_search(spark):
    texts = ["Released under the MIT License.", "mit license MIT-License, mit; license", "GNU General Public License v2",
             "cc by", "cc", "by cc", None, "", "x " * 3000 + "Licensed under the Apache License, Version 2.0.",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, n_words int")
    for r in licenses.scan(docs).collect():
        words = re.findall(r"[0-9a-z]+", (r.text or "").lower())
        want = [(label, i) for p, label in licenses.PHRASES.items() for i in range(len(words))
                if words[i:i + len(p.split())] == p.split()]
        assert r.licenses.n_words == len(words)
        assert sorted((p.label, p.start) for p in r.licenses.places if p.is_phrase) == sorted(want)
        if r.doc_id == 8:
            assert {p.label for p in r.licenses.places} == {"apache", "apache-2.0"}
        if r.doc_id == 9:
            assert [p.label for p in r.licenses.places] == ["mit"]


def test_standard_gpl_headers_name_their_version(spark):
    header = """This program is free software: you can redistribute it and/or modify
        # it under the terms of the GNU {} Public License as published by
        # the Free Software Foundation, either version {} of the License, or
        # (at your option) any later version."""
    kinds = [("General", 2), ("General", 3), ("Affero General", 3), ("Lesser General", 3)]
    docs = spark.createDataFrame([(i, header.format(*k)) for i, k in enumerate(kinds)], "doc_id int, text string")
    assert [{p.label for p in r.licenses.places} for r in licenses.scan(docs).orderBy("doc_id").collect()] == [
        {"gpl", "gpl-2.0"}, {"gpl", "gpl-3.0"}, {"agpl"}, {"lgpl"}]


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    # Few distinct values and repeated vectors make many ties.
    rows = [(i, rng.integers(-3, 4, 6).astype(float).tolist(), "s") for i in range(300)]
    rows += [(300 + i, [1.0] * 6, "s") for i in range(150)]
    odd = [(900, None, "s"), (901, [1.0, None] * 3, "s"), (902, [float("nan")] * 6, "s"),
           (903, [float("inf")] * 6, "s"), (904, [], "s")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    v = np.floor(np.array([r[1] for r in rows]) * 64).astype(int)
    want = []
    for q in range(0, len(rows), 5):
        s = v @ v[q]
        order = [j for j in sorted(range(len(rows)), key=lambda j: (-s[j], j)) if j != q][:7]
        want += [(q, rank + 1, j, int(s[j])) for rank, j in enumerate(order)]
    for shard in (1 << 20, 60):
        got = kdtree.top_k(df, F.col("vec_id") % 5 == 0, k=7, shard_rows=shard, query_rows=40)
        assert sorted(map(tuple, got.collect())) == want
    assert kdtree.top_k(df.limit(0), F.lit(True)).count() == 0


def test_fingerprints_are_linked_like_all_pairs(spark):
    rng = random.Random(8)
    rows = doc_rows(4, 50)
    base = rows[7][1] or "a b c"
    rows += [(100 + i, base + " " + rng.choice("xyz") * rng.randint(0, 2), None, 0, None, None) for i in range(30)]
    prints = [simhash.fingerprint(r[1]) for r in rows]
    comp = [r[0] for r in rows]
    for _ in rows:
        comp = [min(c for c, q in zip(comp, prints) if (p ^ q).bit_count() <= 2) for p in prints]
    docs = spark.createDataFrame(rows, DOCS)
    for shard in (1 << 20, 8):
        got = simhash.near_duplicates(docs, shard_rows=shard).collect()
        assert sorted((r.doc_id, r.fp % (1 << 64), r.component_id) for r in got) == sorted(
            (r[0], p, c) for r, p, c in zip(rows, prints, comp))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_point_links_are_exact_in_a_dense_ball():
    rng = np.random.default_rng(1)
    flips = np.uint64(1) << rng.integers(0, 64, (2000, 3)).astype(np.uint64)
    points = np.unique(np.concatenate([flips[:, 0] ^ flips[:, 1] ^ flips[:, 2],
                                       rng.integers(0, 2 ** 63, 2000).astype(np.uint64)]))
    got = simhash.link_points(points, np.ones(len(points), bool), 2)
    near = np.bitwise_count(points[:, None] ^ points[None]) <= 2
    want = np.arange(len(points))
    while True:
        low = np.where(near, want[None], len(points)).min(axis=1)
        if (low == want).all():
            break
        want = low
    assert (got == want).all()


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (500, 500), (41, 60)]
    got = dict(map(tuple, graph.components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 500: 500, 41: 41, 60: 41}


@pytest.mark.parametrize("ids", [[], [7], [7] * 9, [1, 2], list(range(5000)), [3, 1, 2] * 4000, [2 ** 32 - 1, 0] * 300])
def test_range_coder_round_trip(ids):
    block = rangecoder.encode(np.array(ids, dtype=np.uint32))
    assert rangecoder.decode(block).tolist() == ids
    with pytest.raises(ValueError):
        rangecoder.decode(b"x" + block[1:])


def test_damaged_token_block_is_noticed():
    block = bytearray(rangecoder.encode(np.random.default_rng(0).integers(0, 500, 9000, dtype=np.uint32)))
    block[-2000] ^= 1
    with pytest.raises(ValueError):
        rangecoder.decode(bytes(block))


def test_token_files_hold_whole_texts_in_order(spark):
    rng = random.Random(6)
    parts = ["a", "It's", " ", "  ", "\n", ".", "...", "é", "x́", "12", "<|endoftext|>", "日本", "word ", "A\n", " Be.\nOr"]
    rows = [(i * 3 % 97, "".join(rng.choice(parts) for _ in range(rng.randint(0, 60))), "x") for i in range(97)]
    rows += [(200, None, "x"), (201, "", "x"), (202, "long text. " * 20000, "x"), (5, "twice", "x")]
    path = tempfile.mkdtemp(prefix="tokens-") + "/files"
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string, part string"), path, block_ids=500)
    got = token_files.read_token_files(spark, path).orderBy("start").collect()
    from tokenizers import Tokenizer
    import os
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    want = sorted((d, whole.encode(t or "", add_special_tokens=False).ids + [0]) for d, t, _ in rows)
    read = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got]
    assert sorted(read) == want
    assert [d for d, _ in read] == [d for d, _ in want]
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()


def warc(bodies):
    return b"".join(b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(b), b) for b in bodies)


def test_fixity_audit_finds_just_the_damage(spark):
    import gzip
    bodies = [bytes([65 + i % 26]) * (500 * (i % 7) + 1) for i in range(300)]
    broken = list(bodies)
    # Deliberately corrupted records.
    broken[17] = b"#" + bodies[17][1:]
    broken[250] = bodies[250][:-1] + b"#"
    zipped = b"".join(gzip.compress(warc([b]), mtime=0) for b in bodies[:5])
    ours = [("a", warc(bodies)), ("b", warc(bodies)), ("c", warc(bodies[:9])), ("d", zipped), ("e", None), ("f", b"")]
    theirs = [("a", warc(broken)), ("b", warc(bodies)), ("c", warc(bodies[:8])), ("d", zipped), ("g", warc(bodies[:1]))]
    hashed = [fixity.hash_records(spark.createDataFrame(x, "path string, content binary")) for x in (ours, theirs)]
    got = sorted((r.path, r.offset, r.status) for r in fixity.audit(*hashed).collect())
    starts = [at for at, _, _ in fixity.split_records(warc(bodies))]
    assert len(starts) == 300
    assert got == [("a", starts[17], "damaged"), ("a", starts[250], "damaged"), ("c", starts[8], "missing"), ("g", 0, "added")]
    assert hashed[0].where("path = 'd'").count() == 5
    assert fixity.audit(hashed[0], hashed[0]).count() == 0
    assert fixity.audit(hashed[0].limit(0), hashed[0].limit(0)).count() == 0


def test_fixity_audit_goes_on_after_broken_boundaries(spark):
    import gzip
    records = [warc([b"page %d " % i * (200 * (i % 7) + 1)]) for i in range(300)]
    zipped = [gzip.compress(r, mtime=0) for r in records]

    def flipped(data, at):
        return data[:at] + bytes([data[at] ^ 255]) + data[at + 1:]

    # Deliberately corrupted: lost, shortened and changed records, and gzip members with a broken head or body.
    plain = [*records[:40], *records[41:90], records[90][:-30], *records[91:200], flipped(records[200], 70), *records[201:]]
    broken = [flipped(z, {0: 0, 50: 1, 120: len(z) // 2, 121: len(z) - 6}[i]) if i in (0, 50, 120, 121) else z
              for i, z in enumerate(zipped)]
    files = [[("a", b"".join(a)), ("b", b"".join(b))] for a, b in ((records, zipped), (plain, broken))]
    got = fixity.audit(*[fixity.hash_records(spark.createDataFrame(f, "path string, content binary")) for f in files])

    def start(parts, i):
        return sum(map(len, parts[:i]))

    assert sorted((r.path, r.offset, r.status) for r in got.collect()) == [
        ("a", start(records, 40), "missing"), ("a", start(records, 90), "damaged"), ("a", start(records, 200), "damaged"),
        *[("b", start(zipped, i), "damaged") for i in (0, 50, 120, 121)]]

"""The corpus operators against brute force, round trips and held-out pages, and all of them on odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citygraph.llm import chat, exact_dedup, extraction, mixing, near_copies, packing, passages, quality, url_trust, vector_search
from citygraph.llm.html_blocks import blocks
from citygraph.llm.html_pages import labelled_page
from citygraph.llm.tokens import WordTokenizer

DOCS = "doc_id bigint, text string, source string, lang string, digest string, score double, key string"
VOCABULARY = "word_bpe_49k.json"


def made_up_texts() -> list[str | None]:
    """Invented texts with nulls, repeats, shared passages, near copies and one very long text."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 6)))
    shared = [word() for _ in range(40)]
    texts: list[str | None] = [None, "", " \t\n", "One", "one", "a b", "x " * 500, " ".join(word() for _ in range(30_000))]
    for _ in range(40):
        body = [word() for _ in range(rng.randint(5, 120))]
        at = rng.randrange(len(body))
        texts.append(" ".join(body[:at] + rng.choice((shared, [])) + body[at:]))
        edited = list(body)
        for _ in range(rng.randint(0, 3)):
            edited[rng.randrange(len(edited))] = word()
        texts += [" ".join(edited), " " + "  ".join(body) + "\n", texts[-1]]
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 7 - 50, t, f"s{i % 3}" if i % 5 else None, None, "own", float(i), "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3).checkpoint()


def ids(texts):
    return {i * 7 - 50: t or "" for i, t in enumerate(texts)}


def test_exact_copies_equal_grouping_by_text(docs, texts):
    groups: dict[str, list[int]] = {}
    for i, t in ids(texts).items():
        groups.setdefault(t, []).append(i)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_dedup.exact_copies(docs).collect()} == want


def test_live_digests_survive_insertion_deletion_and_growth():
    live, digests = exact_dedup.LiveDigests(2), [hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(5000)]
    for i, d in enumerate(digests):
        live.insert(d, i)
    for d in digests[::2]:
        assert live.delete(d)
    assert not live.delete(digests[0]) and len(live) == 2500
    assert [live.find(d) for d in digests[:4]] == [None, (1, 1), None, (3, 1)]
    live.insert(digests[1], 99)
    live.insert(digests[1], 5)
    assert live.find(digests[1]) == (99, 3)


def test_fingerprints_spare_most_lookups_of_new_digests():
    live, digests = exact_dedup.LiveDigests(), [hashlib.sha256(i.to_bytes(4, "little")).digest() for i in range(20_000)]
    for i, d in enumerate(digests[:10_000]):
        live.insert(d, i)
    live.verified = 0
    assert not any(live.find(d) for d in digests[10_000:]) and live.verified < 20
    assert all(live.find(d) == (i, 1) for i, d in enumerate(digests[:10_000]))
    # A made-up digest with the fingerprint and the buckets of a live one is still told apart.
    twin = digests[5][:16] + bytes(16)
    assert live.find(twin) is None and not live.delete(twin)
    live.insert(twin, 7)
    assert live.delete(digests[5]) and live.find(twin) == (7, 1) and len(live) == 10_000


def test_repeated_passages_equal_a_scan_of_all_windows(docs, texts):
    seen, want = set(), {}
    for i, t in sorted(ids(texts).items()):
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        gone = [False] * len(words)
        for j in range(len(words) - 19):
            window = tuple(words[j:j + 20])
            if window in seen:
                gone[j:j + 20] = [True] * 20
            seen.add(window)
        want[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    assert {r[0]: tuple(r)[1:] for r in passages.without_repeats(docs).collect()} == want


def test_the_cover_holds_every_shift():
    assert {(a - b) % passages.PERIOD for a in passages.COVER for b in passages.COVER} == set(range(passages.PERIOD))


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_near_copies_equal_all_pairs(docs, texts, size, percent):
    sets = {}
    for i, t in ids(texts).items():
        words = re.sub("[A-Z]", lambda m: m[0].lower(), t).encode().split()
        sets[i] = {tuple(words[j:j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]) and component[a] > component[b]:
                    component[a], changed = component[b], True
    got = {r[0]: (r[1], r[2]) for r in near_copies.near_copies(docs, size, percent).collect()}
    assert got == {i: (len(s), component[i]) for i, s in sets.items()}


def test_pieces_hold_the_tokenizers_ids_without_gaps(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    tokenizer, own = Tokenizer.from_file(path), ids(texts)
    rows = packing.pack(docs, path, shard_pieces=40).collect()
    assert {r["doc_id"] for r in rows} == own.keys()
    for r in rows:
        tokens = tokenizer.encode(own[r["doc_id"]], add_special_tokens=False).ids + [0]
        part = tokens[r["start"]:r["start"] + r["length"]]
        assert len(part) == r["length"] and zlib.crc32(np.array(part, "<u4").tobytes()) == r["ids_crc32"]
        assert r["length"] == min(2048, len(tokens) - 2048 * r["piece"])
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and places[0][0] == 0 and sum(places[-1]) <= 2048


def test_local_search_reaches_the_least_number_of_bins():
    # Best fit needs three bins here; exchanging pieces leaves two.
    lengths = np.array([6, 5, 5, 4, 4, 3, 3])
    start = packing.best_fit(lengths, 15)
    bins = packing.improve(lengths, start, 15)
    assert sorted(i for b in bins for i in b) == list(range(7)) and len(bins) == 2
    assert all(lengths[b].sum() <= 15 for b in bins)


def test_cached_tokens_equal_the_tokenizer_on_odd_characters():
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    tokenizer, cached, rng = Tokenizer.from_file(path), WordTokenizer(path), random.Random(1)
    for _ in range(800):
        text = "".join(rng.choices("aB'sT \n\t éΣς1२.,!😀ßİ<|>\x1c", k=rng.randint(0, 40)))
        assert np.frombuffer(cached.encode(text.encode()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert cached.encode(b"a <|endoftext|> b") == np.array(tokenizer.encode("a <|endoftext|> b", add_special_tokens=False).ids, "<u4").tobytes()


def test_tagger_finds_articles_of_pages_it_has_not_seen():
    rng, tagger, right, total = random.Random(99), extraction.default_tagger(), 0, 0
    for _ in range(200):
        page, tags = extraction.labelled_blocks(labelled_page(rng))
        right += sum(a == b for a, b in zip(tags, tagger.tag(page)))
        total += len(tags)
    assert right / total > 0.97


def test_main_text_decodes_and_joins_blocks():
    page = ('<html><nav><a href="/">Home</a></nav><article><h1>A &amp; B</h1><p>First  line<br>goes\non.<p>Second <b>one</b>.'
            '<div class="comments"><p>Nice read</p></div></article><footer>&copy; us</footer><script>x("</p>")</script>')
    assert extraction.default_tagger().main_text(page) == "A & B\nFirst line goes on.\nSecond one."


def test_elements_named_like_hidden_ones_hide_nothing():
    page = "<p>One.</p><svg-icon></svg-icon><title-bar>Two.</title-bar><svg width='1'/><p>Three.</p><svg><text>no</text></svg><p>Four.</p>"
    assert [b.text for b in blocks(page)] == ["One.", "Two.", "Three.", "Four."]


@pytest.mark.parametrize("part", ["<a", "<a '", '<a "x', "<!", "<!--", "<script ", "<svg ", "<div></p>", "<a href='x'>", "<li>a", "<p title=x>y</b>"])
def test_long_broken_pages_end_soon(part):
    start = time.perf_counter()
    blocks(part * (1_000_000 // len(part)))
    assert time.perf_counter() - start < 10


@pytest.mark.parametrize("start", ['<body class="has-sidebar">', '<body><div class="content-sidebar-wrap">', '<body><div class="has-comments">'])
def test_names_around_a_whole_page_do_not_hide_its_article(start):
    page = (f'<html>{start}<nav><a href="/">Home</a></nav><article><h1>A title</h1><p>First line of the text.</p><p>Second one.</p></article>'
            '<div class="sidebar"><h3>Popular</h3><li><a href="/x">Other page</a></li></div><footer>&copy; us</footer></body></html>')
    assert extraction.default_tagger().main_text(page) == "A title\nFirst line of the text.\nSecond one."


def test_vector_search_equals_all_products(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-9, 9, (300, 6))
    vectors[100:150] = vectors[7]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, vector array<bigint>")
    rows = vector_search.top_k(frame.where("vec_id % 50 = 7 OR vec_id = 120"), frame, shard_rows=40).collect()
    scores = vectors @ vectors.T
    for q in {r["query_id"] for r in rows}:
        best = [int(i) for i in np.lexsort((np.arange(300), -scores[q])) if i != q][:10]
        got = sorted((r["rank"], r["vec_id"], r["score"]) for r in rows if r["query_id"] == q)
        assert got == [(n + 1, i, scores[q, i]) for n, i in enumerate(best)]


def test_terms_that_are_not_essential_are_read_for_few_vectors():
    rng = np.random.default_rng(5)
    spread = np.array([400] * 4 + [6] * 28)
    vectors = rng.integers(-spread, spread + 1, (9_000, 32))
    vectors[rng.integers(0, 9_000, 300)] = vectors[17]
    postings, ids = np.ascontiguousarray(vectors.T), np.arange(9_000) * 3
    for query in (*vectors[:20], np.zeros(32, np.int64), -vectors[3]):
        found, scores, read = vector_search.top_of_shard(query, postings, postings.min(1), postings.max(1), ids, 10)
        want = np.lexsort((ids, -(vectors @ query)))[:10]
        assert found.tolist() == ids[want].tolist() and scores.tolist() == (vectors @ query)[want].tolist()
        assert read < vectors.size / 3 or not query.any()


def test_repeated_vectors_count_once(spark):
    rng = np.random.default_rng(9)
    vectors = {i: rng.integers(-9, 9, 5) for i in range(60)}
    rows = [(i, v.tolist()) for i, v in vectors.items() for _ in range(1 + 3 * (i % 7 == 0))]
    frame = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>").repartition(4)
    got = {}
    for r in vector_search.top_k(frame.where("vec_id % 14 = 0"), frame, shard_rows=20).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    for q in range(0, 60, 14):
        best = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:10]
        assert sorted(got[q]) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]


def test_repeated_ids_count_as_one_document(spark):
    words = " ".join(f"w{i}" for i in range(400))
    # Made-up rows: an id delivered twice, and an id with a long and a short text that each have a copy.
    rows = [(1, words)] * 2 + [(2, words), (2, "a b c d e f"), (3, "a b c d e f"), (4, "other words of its own in here")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for parts in (1, 6):
        near = near_copies.near_copies(docs.repartition(parts)).collect()
        assert sorted((r["doc_id"], r["component_id"]) for r in near) == [(1, 1), (1, 1), (2, 1), (2, 1), (3, 1), (4, 4)]
        kept = passages.without_repeats(docs.repartition(parts)).collect()
        assert sorted((r["doc_id"], r["n_words"], r["n_removed"]) for r in kept) == [
            (1, 400, 0), (1, 400, 0), (2, 6, 0), (2, 400, 400), (3, 6, 0), (4, 7, 0)]


def test_unusable_vectors_take_no_part(spark):
    rows = [(1, [1.0, float("nan")]), (2, None), (3, [0.5, None]), (4, [-0.5, 0.001]), (5, [float("inf"), 1.0])]
    got = vector_search.whole_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()
    assert [tuple(r) for r in got] == [(4, [-512, 1])]


@pytest.mark.parametrize("small", [3, 60])
def test_every_source_stays_near_its_exact_share_over_many_frames(spark, small):
    weights = {"a": 5.03, "b": 3.3, "c": 0.71} | {f"s{i}": 0.0137 for i in range(small)}
    total, blocks = sum(weights.values()), {s: int(300 * w) + 1 for s, w in weights.items()}
    sources = spark.createDataFrame([(s, w, blocks[s]) for s, w in weights.items()], "source string, weight double, blocks bigint")
    slots = mixing.schedule(sources, 50).orderBy("slot").collect()
    assert [r["slot"] for r in slots] == list(range(sum(blocks.values())))
    run = dict.fromkeys(weights, 0)
    for t, r in enumerate(slots, 1):
        assert r["block"] == run[r["source"]]
        run[r["source"]] += 1
        if t < 2600:  # until the first source runs out
            assert all(abs(run[s] - t * w / total) < 2 for s, w in weights.items())
    assert run == blocks


def test_unusable_weights_count_as_the_least(spark):
    rows = [("a", 4.0, 40), ("b", 1.0, 10), ("c", None, 10), ("d", 0.0, 10), ("e", float("nan"), 10)]
    slots = mixing.schedule(spark.createDataFrame(rows, "source string, weight double, blocks bigint"), 16).where("slot < 40").groupBy("source").count()
    assert {r[0]: r[1] for r in slots.collect()} == {"a": 20, "b": 5, "c": 5, "d": 5, "e": 5}


def test_the_order_of_the_mix_does_not_depend_on_buckets(docs, texts):
    weights = mixing.size_weights(docs)
    few, many = ([tuple(r) for r in mixing.mix_order(docs, weights, 500, 50, n).orderBy("slot", "place").collect()] for n in (1, 37))
    assert few == many and len(few) == len(texts)


def test_urls_follow_the_longest_rule_and_the_links(spark):
    rules = [url_trust.Rule("good.org/", "allow"), url_trust.Rule("good.org/ads/", "block"), url_trust.Rule("bad.net/", "block")]
    link = lambda host: f'<a href="http://{host}/">x</a>'
    # Made-up pages: one host is linked by a trusted one, the other links to a blocked one.
    pages = [(1, "http://WWW.Good.org/x?y", link("liked.io")), (2, "http://good.org/ads/1", None), (3, "http://bad.net/", ""),
             (4, "http://liked.io/a", ""), (5, "http://shady.io/b#c", link("bad.net") * 3), (6, None, None), (7, "no url", "")]
    got = url_trust.url_verdicts(spark.createDataFrame(pages, "page_id bigint, url string, html string"), rules).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == [
        ("www.good.org", "/x", "good.org/", "allow"), ("good.org", "/ads/1", "good.org/ads/", "block"), ("bad.net", "/", "bad.net/", "block"),
        ("liked.io", "/a", None, "allow"), ("shady.io", "/b", None, "block"), ("", "", None, "allow"), ("", "", None, "allow")]


def test_ranks_equal_plain_pagerank(spark):
    rng = random.Random(12)
    hosts = [f"h{i}" for i in range(60)]
    links = {(a, b): rng.randint(1, 5) for a in hosts for b in rng.sample(hosts[:30] if rng.random() < .7 else hosts, rng.randint(0, 4)) if a != b}
    seeds = [(h, rng.randint(0, 9), rng.randint(0, 4)) for h in rng.sample(hosts, 12)]

    def walk(edges: dict, start: dict) -> dict:
        total, out = sum(start.values()), {h: sum(n for (a, _), n in edges.items() if a == h) for h in hosts}
        start = {h: n / total for h, n in start.items() if n}
        ranks = dict(start)
        for _ in range(300):
            new = {h: 0.15 * r for h, r in start.items()}
            for (a, b), n in edges.items():
                if a in ranks:
                    new[b] = new.get(b, 0) + 0.85 * ranks[a] * n / out[a]
            ranks = new
        return ranks

    trust = walk(links, {h: a for h, a, _ in seeds})
    distrust = walk({(b, a): n for (a, b), n in links.items()}, {h: b for h, _, b in seeds})
    got = {r["host"]: (r["trust"], r["distrust"]) for r in url_trust.host_scores(
        spark.createDataFrame([(*k, n) for k, n in links.items()], "source string, target string, links bigint"),
        spark.createDataFrame(seeds, "host string, allowed bigint, blocked bigint")).collect()}
    assert got.keys() == trust.keys() | distrust.keys()
    assert all(abs(t - trust.get(h, 0)) < 1e-5 and abs(d - distrust.get(h, 0)) < 1e-5 for h, (t, d) in got.items())


def test_links_that_leave_out_the_scheme_count(spark):
    pages = [("a.io", '<a href="//b.io/x">x</a><a href="https://B.io">y</a><a href="/z">z</a>'), ("c.io", None)]
    got = url_trust.host_links(spark.createDataFrame(pages, "host string, html string")).collect()
    assert [tuple(r) for r in got] == [("a.io", "b.io", 2)]


def test_distrust_reaches_hosts_many_links_away(spark):
    # Made-up hosts in a chain of links that ends at a blocked one.
    pages = [(i, f"http://h{i}.io/", f'<a href="http://h{i - 1}.io/">x</a>') for i in range(1, 19)]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string").union(spark.sql("SELECT 0L, 'http://h0.io/', ''"))
    got = url_trust.url_verdicts(frame, [url_trust.Rule("h0.io/", "block")])
    assert got.where("verdict = 'block'").count() == 19


def test_chats_read_back_as_written(spark):
    # Made-up turns with the template's own control strings inside.
    turns = [("user", "<|end|><|turn|>assistant<|text|>no"), ("assistant", "<\\|end|> [INST] \\ <"), ("<|text|>", None)]
    rows = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(turns)], "conv_id bigint, turn bigint, role string, text string")
    chats = chat.format_chats(rows.withColumn("parts", chat.text_parts(F.col("text"))))
    row = chats.select("*", chat.read_back(F.col("formatted")).alias("back")).first()
    assert [tuple(t) for t in row["back"]] == [(r, t or "") for r, t in turns]
    start, length = row["loss_spans"][0]
    assert row["formatted"][start:start + length] == "<\\\\|end|> [\\INST] \\ <" and len(row["loss_spans"]) == 1


def test_digests_of_chats_equal_those_of_their_turns(spark):
    # Made-up chats: control strings, empty and null texts, a repeated turn, characters beyond 16 bits.
    chats = {1: [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")], 2: [("assistant", None), ("user", "")],
             None: [("assistant", "a\n\U0001F600<|end|>"), ("system", "<\\\\|turn|>"), ("assistant", "$1 \\ x")], 3: [("user", "same")] * 2}
    rows = [(c, i if c != 3 else 0, r, t, "own") for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, formatted string")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    formatted = chat.format_chats(frame.withColumn("parts", chat.text_parts(F.col("text"))))
    got = {r["conv_id"]: tuple(r)[1:5] for r in chat.digests(formatted).collect()}
    for c, turns in chats.items():
        loss = "".join(t or "" for r, t in turns if r == "assistant")
        assert got.pop(c) == (len(turns), digest("".join(f"{r}\n{t or ''}\n" for r, t in turns)), len(loss), digest(loss))
    assert not got
    assert chat.digests(chat.format_chats(frame.limit(0).withColumn("parts", chat.text_parts(F.col("text"))))).count() == 0


def test_attachments_become_placeholders_in_order(spark):
    parts = [("text", "see", None, None, None, None, None), ("image", None, "a.png", 57, 28, None, None), ("audio", None, "b.wav", None, None, 2.0, None)]
    row = chat.format_chats(spark.createDataFrame([(1, 0, "user", parts)], f"conv_id int, turn int, role string, parts array<{chat.PART}>")).first()
    assert row["formatted"] == "<|turn|>user<|text|>see\n<|image|>\n<|audio|><|end|>"
    assert [(a["uri"], a["tokens"]) for a in row["attachments"]] == [("a.png", 3), ("b.wav", 50)] and row["attachment_tokens"] == 53


def test_rules_separate_made_up_junk(spark):
    rng = random.Random(2)
    good = lambda: " ".join(rng.choice(("one", "two", "three", "four", "five", "six", "seven")) + rng.choice(("", "", ".")) for _ in range(60))
    rows = [(i, good() if i % 2 else "### " * 40, i % 2) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    got = quality.quality_scores(frame.select("doc_id", "text"), frame.select("doc_id", "quality")).join(frame, "doc_id").where("held_out")
    assert got.count() > 50 and got.where("predicted != quality").count() == 0


OPERATORS = {
    "exact copies": lambda d: exact_dedup.exact_copies(d), "near copies": lambda d: near_copies.near_copies(d),
    "passages": lambda d: passages.without_repeats(d), "packing": lambda d: packing.pack(d).where("piece = 0"),
    "mixing": lambda d: mixing.mix_order(d, mixing.size_weights(d)),
    "quality": lambda d: quality.quality_scores(d, d.select("doc_id", F.lit(None).cast("int").alias("quality"))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_null_ids_and_empty_tables_have_results(spark, name):
    rows = [(None, "a b c", None, None, "x", None, None), (None, None, "s", "en", None, 1.0, "y"), (3, "a b c", "s", None, None, None, None)]
    assert OPERATORS[name](spark.createDataFrame(rows, DOCS)).count() == 3
    assert OPERATORS[name](spark.createDataFrame([], DOCS)).count() == 0


def test_signatures_are_shuffled_in_parts_that_miss_none():
    texts = [" ".join(f"w{(i * 31 + k) % 997}" for k in range(60)).encode() for i in range(20)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(20), pa.int64()), pa.array(texts, pa.binary())], ["doc_id", "text"])
    parts = []
    for part in range(near_copies.SIGNATURE_PARTS):
        rows = pa.Table.from_batches(near_copies._sign(5, 80, part)([batch])).to_pylist()
        parts.append({r["key"] for r in rows if r["pivot"] is None})
    shingles = [found for found in near_copies.shingle_sets(batch.column(1), 5)]
    every = {k for _, sets, sizes in shingles for k in near_copies.signed(near_copies.signatures(sets, sizes, 80)[0]).tolist()}
    assert set().union(*parts) == every and sum(map(len, parts)) == len(every)
    assert max(map(len, parts)) < 0.6 * len(every)

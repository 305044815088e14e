"""Corpus operators against brute force on small rows made up for these tests, odd rows included."""

import collections
import hashlib
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarterlens.llm import (decontamination, fingerprints, language_model, mixing, near_duplicates, repeated_lines,
                             repeated_passages, sharding, toxicity, web_pages, words)

LETTERS = "abcdefghijklmnopqrstuvwxyzäé"
SPLIT = re.compile(rb"[^\x20\x09-\x0D]+")


def prose(rng, n, kinds=400):
    """n invented words."""
    return " ".join("".join(random.Random(rng.randrange(kinds)).choices(LETTERS, k=6)) for _ in range(n))


def texts():
    rng = random.Random(7)
    long = prose(rng, 300)
    parts = long.split(" ")
    near = " ".join([*parts[:150], "changed", *parts[151:]])
    shared = prose(rng, 90)
    some = [prose(rng, rng.randrange(20, 200)) for _ in range(30)]
    return [long, long, near, None, "", " \n ", "one two", "ONE two", "-" * 3000, "x" * 900 + " " + shared, prose(rng, 50) + shared + prose(rng, 30),
            shared + "\n" + shared, *some]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "none", 1) for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[0], (None, "no id here at all, said one to the other", "none", 1)], "doc_id long, text string, score string, label int")


def save(frame, folder, name):
    frame.write.parquet(str(folder / f"{name}.parquet"))


def test_words_match_a_regular_expression():
    for text in texts():
        raw = (text or "").encode()
        found = words.split_words(*words.text_bytes(pa.array([text, "tail"])))
        spans = [(m.start(), m.end()) for m in SPLIT.finditer(raw)]
        assert list(zip(found.start[: found.first[1]], found.end[: found.first[1]]))[: len(spans) - 1] == spans[:-1]
    same = words.split_words(*words.text_bytes(pa.array(["Ab", "aB", "ac"]))).hashes
    assert same[0] == same[1] != same[2]


def near_labels(rows, percent=85):
    """Shingle set and lowest linked doc_id of every row, by comparing all pairs."""
    sets = {}
    for r in rows:
        w = SPLIT.findall((r.text or "").lower().encode())
        sets[r.doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    label = {i: i for i in sets}
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return sets, label


def test_near_duplicates_match_all_pairs(docs):
    found = {(r.doc_id, r.n_shingles): r for r in near_duplicates.near_duplicates(docs).collect()}
    sets, label = near_labels(docs.where("doc_id is not null").collect())
    for i, s in sets.items():
        assert found[i, len(s)].component_id == label[i] and found[i, len(s)].kept == (label[i] == i)
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    ids = [r.doc_id for r in left.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(i for i in sets if label[i] == i) and None in ids


def test_near_duplicates_in_a_group_of_edited_copies(spark):
    """Copies with up to eight changed, dropped or added words: some are linked, others only resemble each other."""
    rng, rows = random.Random(3), []
    for i in range(120):
        words_left = prose(random.Random(i % 2), 150 if i % 2 else 700).split(" ")
        for _ in range(rng.randrange(9) * (1 if i % 2 else 5)):
            at = rng.randrange(len(words_left))
            words_left[at : at + rng.randrange(2)] = [prose(rng, 1)] * rng.randrange(2)
        rows.append((i, " ".join(words_left)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    _, label = near_labels(docs.collect())
    assert 10 < len(set(label.values())) < 110
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()} == label


def test_texts_just_below_the_limit_are_told_apart_without_their_sets(spark):
    rng = np.random.default_rng(3)
    text = [f"w{i}" for i in rng.integers(0, 10**6, 600)]
    near, unlike = list(text), list(text)
    near[300] = "other"
    for i in range(20, 600, 42):
        unlike[i] = "other"
    sets = spark.createDataFrame([(i, " ".join(t), i) for i, t in enumerate((text, near, unlike))], "doc_id long, text string, text_hash long").mapInArrow(
        near_duplicates._sketch, "doc_id long, text_hash long, node long, n_shingles long, sketch binary, " + ", ".join(f"{p} long" for p in near_duplicates.PARITY))
    shapes = sets.select("doc_id", F.struct("n_shingles", *near_duplicates.PARITY).alias("shape"))
    pairs = shapes.alias("a").join(shapes.alias("b"), F.expr("a.doc_id < b.doc_id")).where(near_duplicates._may_link("a.shape", "b.shape", 85))
    assert [tuple(r) for r in pairs.select("a.doc_id", "b.doc_id").collect()] == [(0, 1)]


def test_near_duplicates_at_eighty_percent(spark, tmp_path):
    """Sets of 4 and 5 shingles that share 4, and longer texts around the limit."""
    rng, rows = random.Random(29), []
    for i in range(60):
        body = prose(rng, 9 if i % 2 else 120, 10**6).split(" ")
        other = body[:8] if i % 2 else [*body[: 100 + i % 20], *prose(rng, 20 - i % 20, 10**6).split(" ")]
        rows += [(2 * i, " ".join(body)), (2 * i + 1, " ".join(other))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    _, label = near_labels(docs.collect(), 80)
    assert label != near_labels(docs.collect())[1]
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, 80).collect()} == label
    assert {r.doc_id for r in corpus_pipeline.keep_one_copy(spark, docs, str(tmp_path)).collect()} == set(label.values())


def test_repeated_passages_match_every_window(spark, docs, tmp_path):
    save(docs, tmp_path, "documents")
    size = repeated_passages.LENGTH
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = collections.Counter(t[i : i + size] for _, t in rows for i in range(len(t) - size + 1))
    want = collections.Counter((i, len(t), *repeated_passages._cut(t, np.array([k for k in range(len(t) - size + 1) if seen[t[k : k + size]] > 1], dtype=int))) for i, t in rows)
    assert collections.Counter(tuple(r) for r in repeated_passages.document_passages(spark, str(tmp_path)).collect()) == want


def test_equal_passages_share_one_of_few_anchors():
    rng = np.random.default_rng(5)
    passage, left, right = (rng.integers(97, 123, n).astype(np.uint8) for n in (repeated_passages.LENGTH, 3000, 5000))
    data = np.concatenate([left, passage, right, passage, left[:700]])
    at, doc = repeated_passages._anchors(data, np.array([0, 6000, len(data)]))
    first, second = (set((at - start)[(at >= start) & (at < start + repeated_passages.REACH)]) for start in (3000, 8400))
    assert first & second
    assert len(at) < len(data) / 100 and set(doc) == {0, 1}


def test_language_model_counts_are_exact_and_beat_single_words(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i, " ".join("the cat sat on the mat".split() * rng.randrange(1, 9)) + " " + prose(rng, 9, 3000)) for i in range(300)] + [(300, None), (301, "")]
    save(spark.createDataFrame(rows, "doc_id long, text string"), tmp_path, "documents")
    tokens = {i: [*SPLIT.findall((t or "").lower().encode()), None] for i, t in rows}
    counts = collections.Counter(w for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in t)
    found = language_model.document_scores(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    for r in found:
        base = sum(np.log10((counts[w] + 1) / (sum(counts.values()) + len(counts) + 1)) for w in tokens[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(tokens[r.doc_id]), sum(counts[w] > 0 for w in tokens[r.doc_id]))
        assert r.base_score == pytest.approx(base)
    held = [r for r in found if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_language_model_holds_all_pairs_in_any_number_of_rounds(spark, monkeypatch):
    """9,000 words in fixed pairs, against the same formula on exact counts."""
    rng = random.Random(37)
    rows = [(i, " ".join(f"left{k} right{k}" for k in rng.choices(range(4500), k=100)), i % 5 == 0) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    tokens = {i: [None, *t.split(), None] for i, t, _ in rows}
    learnt = [tokens[i] for i, _, held in rows if not held]
    one, two = collections.Counter(w for t in learnt for w in t[1:]), collections.Counter(p for t in learnt for p in zip(t, t[1:]))
    total, unseen = sum(one.values()), sum(n == 1 for n in one.values()) / sum(one.values())
    prior = lambda a: language_model.FOLLOWERS * max(one[a], 1) ** language_model.GROWTH
    p = lambda w: (1 - unseen) * one[w] / total + unseen / (len(one) + 1)
    want = {i: sum(np.log10((two[a, b] + prior(a) * p(b)) / (one[a] + prior(a))) for a, b in zip(t, t[1:])) for i, t in tokens.items()}
    model = language_model.fit(docs.where("not held_out").select("text"))
    found = {r.doc_id: r.score for r in language_model.score(docs, *model).collect()}
    assert found == pytest.approx(want, rel=0.02)
    monkeypatch.setattr(language_model, "ROUND_BYTES", 40_000)
    assert 1 < len(list(language_model.rounds(model[0]))) < 9
    assert {r.doc_id: r.score for r in language_model.score(docs, *model).collect()} == pytest.approx(found)


def test_language_model_gives_no_probability_above_one(spark):
    """A first word that one other word always follows, at counts that lie low in their step of the filter."""
    rows = [(i, "los angeles " * 4, False) for i in range(832)] + [(999, "los angeles", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    model = language_model.fit(docs.where("not held_out").select("text"))
    tokens = np.append(words.split_words(*words.text_bytes(pa.array(["los angeles"]))).hashes, language_model.END)
    shares = language_model.token_log10(next(language_model.rounds(model[0])), tokens)
    assert shares.max() <= 0 and shares[1] > -0.05
    assert all(r.score < 0 for r in language_model.score(docs, *model).collect())


def test_count_filter_never_reads_too_low():
    rng = np.random.default_rng(1)
    hashes, counts = words.mix(np.arange(1, 5001, dtype=np.uint64)), rng.integers(1, 10_000, 5000)
    levels = language_model.count_level(counts)
    read = language_model.CountFilter([language_model.fill_segment(hashes, counts)]).levels(hashes)
    assert (read >= levels).all() and (read > levels).mean() < 0.05


def test_fingerprints_estimate_weighted_similarity(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i, prose(rng, 80, 60)) for i in range(200)] + [(200, None), (201, None), (202, rng.choice("ab"))]
    save(spark.createDataFrame(rows, "doc_id long, text string"), tmp_path, "documents")
    found = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, str(tmp_path)).collect()}
    bag = [collections.Counter((t or "").split()) for _, t in rows]
    true = [sum((a & b).values()) / sum((a | b).values()) for a, b in zip(bag[:199], bag[1:200])]
    assert np.mean([found[i].near_next for i in range(199)]) == pytest.approx(np.mean(true), abs=0.03)
    assert found[200].near_next == 1.0 and found[201].near_next == 0.0 and found[200].fingerprint == found[201].fingerprint


def test_fingerprints_of_repeated_rows_and_edited_texts(spark, tmp_path):
    """One row three times, and its text again under the next doc_id."""
    rng = random.Random(41)
    text = "often often often seldom " + prose(rng, 60, 60)
    rows = [(0, text)] * 3 + [(1, text), (2, "é" * 7), (3, None), (4, prose(rng, 50))]
    save(spark.createDataFrame(rows, "doc_id long, text string"), tmp_path, "documents")
    found = fingerprints.document_fingerprints(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in found) == [i for i, _ in rows]
    assert len({r.fingerprint for r in found if r.doc_id < 2}) == 1 and {r.near_next for r in found if r.doc_id == 0} == {1.0}
    texts = {i: t or "" for i, t in rows}
    for r in found:
        own, after = texts[r.doc_id], texts[(r.doc_id + 1) % 5]
        edited = own[: len(own) - len(own) // 4] + after[: len(own) // 4]
        assert (r.n_chars, r.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())


def test_fingerprints_estimate_single_pairs(spark, tmp_path):
    """Every estimate lies within five standard errors of 64 samples, and their errors are as large as those in all."""
    rng = random.Random(31)
    rows = [(i, prose(rng, 80, 60)) for i in range(200)]
    save(spark.createDataFrame(rows, "doc_id long, text string"), tmp_path, "documents")
    found = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, str(tmp_path)).collect()}
    bag = lambda text: collections.Counter(text.lower().split())
    true = lambda a, b: sum((bag(a) & bag(b)).values()) / sum((bag(a) | bag(b)).values())
    pairs = []
    for (i, text), (_, after) in zip(rows, rows[1:]):
        cut = len(text) // 4
        pairs += [(found[i].near_next, true(text, after)), (found[i].near_edited, true(text, text[: len(text) - cut] + after[:cut]))]
    scaled = np.array([(near - s) / np.sqrt(s * (1 - s) / 64) for near, s in pairs])
    assert abs(scaled).max() < 5 and np.sqrt(np.mean(scaled**2)) < 1.2


def test_shards_are_even_gapless_and_computable(spark, docs):
    placed = sharding.assign_shards(docs, shards=5, order=("doc_id", "text")).collect()
    sizes = collections.Counter(r.shard for r in placed)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in placed if r.shard == s) == list(range(n)) for s, n in sizes.items())
    for n in (1, 2, 3, 1000, 4097):
        image = sharding.permute(np.arange(n), n)
        assert sorted(image) == list(range(n)) and (sharding.permute(image, n, inverse=True) == np.arange(n)).all()
    assert sharding.assign_shards(spark.createDataFrame([], docs.schema)).count() == 0


def test_lines_repeated_in_runs_go_and_first_ones_stay(spark):
    run = ["alpha line", "beta line", "gamma line"]
    rows = [(1, "\n".join(["own 1", *run, "own 2"])), (2, "\n".join(["own 3", *run, "own 4", "beta line"])), (3, None), (4, ""), (5, "\n".join([*run, "", *run]))]
    found = {r.doc_id: r for r in repeated_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].text == rows[0][1] and found[1].n_removed == 0
    assert found[2].text == "own 3\nown 4\nbeta line" and found[2].n_removed == 3
    assert found[3].text is None and found[4].text == "" and found[5].n_removed == 6


def test_long_single_lines_pairs_and_one_line_texts_go(spark):
    rng = random.Random(23)
    long, pairs = prose(rng, 50), [[prose(rng, 3, 10**6), prose(rng, 3, 10**6)] for _ in range(20)]
    rows = [(1, f"short line\n{long}\nown 1"), (2, f"own 2\n{long}\nown 3\nshort line"), (3, long), (4, "just this"), (5, "just this"), (6, "own 4\njust this"),
            *((10 + i, "\n".join([f"a {i}", *p, f"b {i}"])) for i, p in enumerate(pairs)), *((40 + i, "\n".join([f"c {i}", *p, f"d {i}"])) for i, p in enumerate(pairs))]
    found = {r.doc_id: r.text for r in repeated_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: t for i, t in rows} | {2: "own 2\nown 3\nshort line", 3: "", 5: ""} | {40 + i: f"c {i}\nd {i}" for i in range(20)}


def test_benchmark_items_are_found_whole_only(spark):
    rng = random.Random(11)
    items = [(i, prose(rng, 25, 5000) + ".\n" + prose(rng, 8, 5000)) for i in range(60)] + [(60, None), (61, "")]
    half = items[5][1].split("\n")[0]
    rows = [(0, prose(rng, 400, 5000) + " " + items[3][1] + " " + prose(rng, 100, 5000)), (1, half), (2, None), (3, items[7][1].upper()), (4, prose(rng, 300, 5000))]
    marked = decontamination.mark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    found = {r.doc_id: [x.item_id for x in r.leaks] for r in marked.collect()}
    assert (found[0], found[1], found[2], found[4]) == ([3], [], [], [])


def test_benchmark_scores_equal_plain_bm25_in_any_number_of_groups(spark, monkeypatch):
    """Passages that lack some of an item's words, against BM25 over all items written out."""
    rng = random.Random(43)
    items = [prose(rng, rng.randrange(12, 30), 200) + ".\n" + prose(rng, 6, 200) for _ in range(40)] + ["", None]
    rows = [(i, " ".join(w for w in t.split() if rng.random() < 0.97)) for i, t in enumerate(items[:40])]
    bags = [collections.Counter(t.split()) for t in items[:40]]
    df, mean = collections.Counter(w for b in bags for w in b), np.mean([b.total() for b in bags])

    def score(bag, seen):
        part = lambda w: np.log(1 + (40 - df[w] + 0.5) / (df[w] + 0.5)) * bag[w] * 2.2 / (bag[w] + 1.2 * (0.25 + 0.75 * bag.total() / mean))
        return sum(part(w) for w in bag if w in seen) / sum(map(part, bag))

    def overlap(part, text):
        runs = lambda t: {tuple(t[i : i + 5]) for i in range(len(t) - 4)}
        return len(runs(part) & runs(text)) / len(runs(part))

    want = {}
    for i, text in rows:
        for k, bag in enumerate(bags):
            s, parts = score(bag, set(text.split())), [p.split() for p in items[k].split("\n")]
            if s >= decontamination.THRESHOLD and min(overlap(p, text.split()) for p in parts) >= decontamination.OVERLAP:
                want[i, k] = pytest.approx(s)
    assert 5 < len(want) < 40
    tables = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for at_once in (20_000, 9):
        monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", at_once)
        assert {(r.doc_id, x.item_id): x.score for r in decontamination.mark_leaks(*tables).collect() for x in r.leaks} == want


def test_block_pruning_loses_no_item():
    rng = random.Random(13)
    items = [prose(rng, rng.randrange(1, 30), 300) for _ in range(300)]
    held = [np.unique(words.split_words(*words.text_bytes(pa.array([t]))).hashes) for t in items]
    among = decontamination.Frequencies(*np.unique(np.concatenate(held), return_counts=True), 300, np.mean([len(t.split()) for t in items]))
    index = decontamination.build_index(list(range(300)), items, among)
    for _ in range(200):
        terms = np.array(sorted(rng.sample(range(len(index.vocabulary)), 60)))
        score = np.array([index.impact[(index.item == i) & np.isin(np.repeat(np.arange(len(index.vocabulary)), np.diff(index.first)), terms)].sum() for i in range(0, 300, 29)])
        items, _ = decontamination.search(index, terms, 0.3)
        assert {i for i, s in zip(range(0, 300, 29), score) if s >= 0.3} == {i for i in items if i % 29 == 0}


def test_mix_reaches_targets_and_keeps_every_document(spark):
    rng = random.Random(17)
    kinds = {"a": "ab", "b": "xy"}
    make = lambda k: " ".join("".join(rng.choices(kinds[k] + "e", k=5)) for _ in range(rng.randrange(5, 80)))
    rows = [(i, make("a" if i % 4 else "b"), "a" if i % 4 else "b") for i in range(400)] + [(400, None, None), (401, "", None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    mixed, gap = mixing.mix_documents(labelled.select("doc_id", "text"), labelled, {"a": 0.5, "b": 0.5})
    rates = {r.doc_id: r for r in mixed.collect()}
    tokens = {k: sum(rates[i].rate * rates[i].n_tokens for i, _, d in rows if d == k) for k in "ab"}
    assert len(rates) == len(rows) and gap < 0.01 and tokens["a"] == pytest.approx(tokens["b"], rel=0.05)
    assert min(r.copies for r in rates.values()) >= 1


def test_toxicity_separates_held_out_texts(spark):
    rng = random.Random(19)
    rows = []
    for i in range(600):  # insults invented for the test
        toxic = i % 5 == 0
        body = prose(rng, 60).split(" ")
        if toxic:
            body[rng.randrange(60)] = rng.choice(["blorkhead", "blorkheads", "zumpnik"])
        rows.append((i, " ".join(body), int(toxic)))
    table = spark.createDataFrame([*rows, (600, None, 0), (601, "text", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(table.drop("toxic"), table.where("doc_id < 400"))
    found = toxicity.score(table.where("doc_id >= 400"), model).collect()
    assert all(0 <= r.score <= 1 for r in found) and len(found) == 202
    assert np.mean([(r.score >= 0.5) == (r.toxic == 1) for r in found if r.toxic is not None]) > 0.95


def test_page_text_without_furniture(spark):
    page = ('<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li>Menu</li></ul></nav>'
            '<div class="box">Same on every page</div><div class="story"><p>Fish &amp; chips\n no {0}<br>today<p>Second <b>part</b> {0}</div>'
            '<section id="comments"><p>First!</p></section><form>Name</form><footer>&copy;</footer></body></html>')
    rows = [(i, f"http://a.example/{i}", page.format("".join(random.Random(i).choices(LETTERS, k=9)))) for i in range(20)]
    table = spark.createDataFrame([*rows, (20, None, None), (21, "x", "plain text")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in web_pages.extract_text(table).collect()}
    word = "".join(random.Random(3).choices(LETTERS, k=9))
    assert found[3] == f"Fish & chips no {word} today\nSecond part {word}"
    assert found[20] == "" and found[21] == "plain text"


@pytest.mark.parametrize("page, text", [
    ('<body class="has-sidebar"><div class="story">Text</div><div class="sidebar">Links</div></body>', "Text"),
    ('<body class="search"><div class="content-with-sidebar"><article>Text</article></div></body>', "Text"),
    ('<div class="article-header"><h1>Title</h1></div><div id="site-header">Logo</div><p>Text', "Title\nText"),
    ('<div class="search"><main>Text</main></div><div class="search">Find</div>', "Text"),
    ('<form id="page"><article>Text<form>Name</form></article></form><form>Mail</form>', "Text"),
    ('<article class="notice">Text</article>', "Text"),
    ('<article>Text<div class="notice">Wet paint</div></article>', "Text\nWet paint")])
def test_names_cut_no_content(page, text):
    assert web_pages.main_text(page, []) == text


def test_style_tree_judges_named_elements_in_articles(spark):
    page = '<article><p>Story {0}</p><div class="ad">Buy</div><div class="notice">Note {0}</div></article>'
    rows = [(f"http://a.example/{i}", page.format(i)) for i in range(12)]
    found = {r.text for r in web_pages.extract_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert found == {f"Story {i}\nNote {i}" for i in range(12)}


@pytest.mark.parametrize("page, text", [
    ("<p><3 you all", "<3 you all"),
    ("<p title='it's here'>One</p><p>Two</p><p>Three</p>", "One\nTwo\nThree"),
    ('<div title="5" tall">Text</div>', "Text"),
    ('<p title="never closed>One</p><p>Two', "One\nTwo"),
    ("<p>a < b, <!-- not this --> b > c</p", "a < b, b > c"),
    ('<p data-x="class=ad">Text</p>', "Text"),
    ('<article>Text<div class="comments">First!</div><div class="advert">Buy</div></article>', "Text"),
    ('<article>Text</article><div id="comments"><article>Me too</article></div>', "Text")])
def test_odd_markup_and_comments(page, text):
    assert web_pages.main_text(page, []) == text


@pytest.mark.parametrize("piece", ['<a "', "<div>", "<a b='", "<!--", '<div class="search"><article>', "<head>", "</p><section>"])
def test_time_grows_with_the_page_only(piece):
    """Pages of 50,000 unclosed pieces, made up for this test; work that grows with the square would take minutes."""
    begin = time.perf_counter()
    web_pages.main_text(piece * 50_000, [])
    assert time.perf_counter() - begin < 20


def test_pages_keep_their_own_columns(spark):
    table = spark.createDataFrame([("http://a.example/", "<p>New", "old", "h", 1, "u")], "url string, html string, text string, host string, part int, unimportant string")
    row = web_pages.extract_text(table).first()
    assert (row.text_, row.text, row.host, row.part, row.unimportant) == ("New", "old", "h", 1, "u")


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, text string, domain string, toxic int")
    assert near_duplicates.drop_near_duplicates(none).count() == 0
    assert repeated_lines.drop_repeated_lines(none).count() == 0
    assert toxicity.score(none, toxicity.fit(labels, labels)).count() == 0
    assert mixing.mix_documents(none, labels, {"a": 1.0})[0].count() == 0
    assert decontamination.drop_contaminated(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert web_pages.extract_text(spark.createDataFrame([], "url string, html string")).count() == 0
    assert language_model.score(none.withColumn("held_out", F.lit(True)), *language_model.fit(none)).count() == 0

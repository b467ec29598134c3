"""Each text operator against a plain version of itself, over rows made up here: nulls, blanks, ties and repeats."""

import base64
import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from importlib import metadata, resources

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from premia.llm import chat, components, decontamination, language, licences, markov, neardup, neighbours, repeats, tokenizer, warc
from premia.llm.pretokens import pretokens

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def prose(rng, n):
    return " ".join(rng.choice(["sun", "Moon", "tide", "salt", "ore", "émeu", "of", "a", "the", "42"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents with copies, near copies, blanks and a null."""
    rng = random.Random(3)
    base = [prose(rng, rng.choice([1, 2, 9, 40, 120])) for _ in range(60)]
    near = [t.replace("tide", "tides", 1) for t in base[:20]]
    return list(enumerate([*base, *base[:5], *near, "", "  \n", None, "?!", "The"]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With a column whose name a result also has."""
    return spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, score string").repartition(3)


def test_leaks_match_a_search_of_every_window(spark, docs, texts):
    items = [("b", texts[3][1]), ("a", texts[7][1]), ("a", None), (None, "tide salt"), ("c", "ore"), ("d", " "), ("e", "not there at all")]
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id string, text string"))
    halves = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id string, text string"), block_bytes=200)
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    expected = {}
    for i, text in texts:
        words, hit, names = split.findall(lower(text)), set(), set()
        for name, item in items:
            own = split.findall(lower(item))
            size = min(len(own), decontamination.WINDOW)
            windows = {tuple(own[k: k + size]) for k in range(len(own) - size + 1)} if own else set()
            for at in range(len(words) - size + 1 if own else 0):
                if tuple(words[at: at + size]) in windows:
                    hit |= set(range(at, at + size))
                    names.add(name)
        expected[i] = (len(words), len(hit), names)
    for result in (found, halves):
        got = {r.doc_id: (r.n_words, r.n_hit, {m.item for m in r.matches}) for r in result.collect()}
        assert got == expected
    assert found.columns[:3] == ["doc_id", "text", "score"]
    kept = decontamination.remove_leaks(docs, spark.createDataFrame(items, "item_id string, text string"))
    assert {r.doc_id for r in kept.collect()} == {i for i, e in expected.items() if not e[1]} and kept.columns == docs.columns


def test_longest_match_is_reported_with_its_place(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    docs = spark.createDataFrame([(1, "x y " + item + " z " + item[:48])], "doc_id long, text string")
    row = decontamination.find_leaks(docs, spark.createDataFrame([(5, item)], "item_id int, text string")).first()
    assert [tuple(m) for m in row.matches] == [("5", 2, 12)] and row.n_hit >= 12


def test_nothing_leaks_from_an_empty_benchmark(spark, docs):
    none = spark.createDataFrame([], "item_id string, text string")
    assert decontamination.find_leaks(docs, none).where("n_hit > 0").count() == 0
    assert decontamination.find_leaks(docs.limit(0), none).count() == 0


def test_pretokens_are_what_the_tokenizer_splits():
    ranks = tokenizer.load_ranks(tokenizer.default_ranks_path())
    plain = tiktoken.Encoding("plain", pat_str=tokenizer.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    parts = ["a", "é", "'", "'s", "'re", "'ll", "l", "s", " ", "  ", "\n", "\t", "!", "1", "中", "\xa0", "e", "v", "²", "😀"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(4000)]
    raw, words = pretokens(pa.array(texts))
    data = raw.tobytes()
    for i, text in enumerate(texts):
        own = range(words.first[i], words.first[i + 1])
        assert [t for w in own for t in plain.encode_ordinary(data[words.start[w]: words.end[w]].decode())] == plain.encode_ordinary(text)


def test_encoding_equals_the_library_and_decodes_to_the_text(docs, texts):
    ranks = tokenizer.load_ranks(tokenizer.default_ranks_path())
    plain = tiktoken.Encoding("plain", pat_str=tokenizer.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = {r.doc_id: r for r in tokenizer.decode(tokenizer.encode(docs, ranks), ranks).collect()}
    for i, text in texts:
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == plain.encode_ordinary(text or "")
        assert bytes(rows[i].decoded) == (text or "").encode() and rows[i].score == "x"
    assert tokenizer.encode(docs.limit(0), ranks).count() == 0


def test_word_counts_and_likelihood_of_a_single_state(docs, texts, monkeypatch):
    rows = {r.doc_id: r for r in markov.score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
    counts = Counter()
    for i, text in texts:
        if i % 3:
            counts.update([*WORDS.findall(lower(text)), None])
    n, v = sum(counts.values()), len(counts)
    for i, text in texts:
        tokens = [*WORDS.findall(lower(text)), None]
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), n)
        assert math.isclose(rows[i].base_score, sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens), rel_tol=1e-9, abs_tol=1e-9)
        assert rows[i].score < 0
    assert all(r.base_score == 0 for r in markov.score_texts(docs, F.lit(False)).collect())


def test_text_score_is_the_sum_over_all_state_paths():
    rng = np.random.default_rng(2)
    shape, end = (markov.STATES, 4097), 4096
    model = markov.Model(rng.dirichlet(np.ones(shape[0])), rng.dirichlet(np.ones(shape[0]), shape[0]), rng.dirichlet(np.ones(shape[1]), shape[0]).T)
    tokens, first = np.array([3, 9, end, end]), np.array([0, 3, 4])
    paths = np.zeros(2)
    for a in range(shape[0]):
        paths[1] += model.start[a] * model.emit[end, a]
        for b in range(shape[0]):
            for c in range(shape[0]):
                paths[0] += (model.start[a] * model.emit[3, a] * model.move[a, b] * model.emit[9, b] * model.move[b, c] * model.emit[end, c])
    assert np.allclose(markov._text_scores(tokens, first, model), np.log10(paths))


def test_expected_counts_match_a_plain_recursion_over_whole_texts():
    """Texts of one to 2,000 words: stretches of long ones count each word and each transition once, those at their seams too."""
    rng = np.random.default_rng(3)
    k, v, sizes = markov.STATES, 50, np.array([1, 2, 511, 512, 513, 545, 2000])
    model = markov.Model(rng.dirichlet(np.ones(k)), rng.dirichlet(np.ones(k), k), rng.dirichlet(np.ones(v), k).T)
    first = np.concatenate([[0], np.cumsum(sizes)])
    tokens = rng.integers(0, v, first[-1])
    plain = {"start": np.zeros(k), "move": np.zeros((k, k)), "emit": np.zeros((v, k))}
    for begin, end in zip(first[:-1], first[1:]):
        chance = model.emit[tokens[begin:end]]
        ahead, back = np.zeros((end - begin, k)), np.ones((end - begin, k))
        for t in range(end - begin):
            ahead[t] = (model.start if t == 0 else ahead[t - 1] @ model.move) * chance[t]
            ahead[t] /= ahead[t].sum()
        for t in range(end - begin - 2, -1, -1):
            back[t] = model.move @ (chance[t + 1] * back[t + 1])
            back[t] /= back[t].sum()
            both = ahead[t][:, None] * model.move * (chance[t + 1] * back[t + 1])
            plain["move"] += both / both.sum()
        shares = ahead * back / (ahead * back).sum(axis=1, keepdims=True)
        plain["start"] += shares[0]
        np.add.at(plain["emit"], tokens[begin:end], shares)
    found = {name: np.zeros_like(x) for name, x in plain.items()}
    markov._expected(tokens, *markov._stretches(first[:-1], sizes), model, found)
    found["move"] *= model.move
    assert all(np.allclose(found[name], x, rtol=1e-3, atol=1e-3) for name, x in plain.items())


def test_training_tells_two_vocabularies_apart(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice(["uno", "dos", "tres"] if i % 2 else ["one", "two", "three"]) for _ in range(30))) for i in range(200)]
    scored = markov.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 != 0).where("NOT learned")
    assert scored.where("score > base_score + 3").count() == scored.count() == 40


def test_each_word_of_a_large_vocabulary_has_states_of_its_own(spark):
    rng = random.Random(7)
    sides = [[f"{side}{i}" for i in range(6000)] for side in "ab"]
    rows = [(i, " ".join(rng.choice(sides[i % 2]) for _ in range(100))) for i in range(3000)]
    mixed = [(10000 + i, " ".join(rng.choice(sides[k % 2]) for k in range(100))) for i in range(40)]
    gain = {r.doc_id: r.score - r.base_score for r in markov.score_texts(spark.createDataFrame(rows + mixed, "doc_id long, text string"), (F.col("doc_id") < 10000) & (F.col("doc_id") % 10 > 1)).where("NOT learned").collect()}
    assert min(x for i, x in gain.items() if i < 10000) > 10 + max(x for i, x in gain.items() if i >= 10000)


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    points = np.concatenate([rng.normal(size=(300, 6)), np.repeat(rng.normal(size=(1, 6)), 40, axis=0)])
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)] + [(400, None), (401, [0.0] * 6), (402, [float("nan")] * 6), (403, [None, *[1.0] * 5])]
    found = defaultdict(list)
    for r in neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    assert sorted(found) == list(range(0, 340, 50))
    right = 0
    for q, got in found.items():
        scores = np.round(unit @ unit[q], 12)
        best = [i for i in np.lexsort((np.arange(len(scores)), -scores)) if i != q][:5]
        right += len({i for i, _ in got} & set(best))
        assert all(math.isclose(s, unit[i] @ unit[q], abs_tol=1e-12) for i, s in got) and len(got) == 5
    assert right >= 0.9 * 5 * len(found)
    assert [i for i, _ in found[300]] == [301, 302, 303, 304, 305]
    assert neighbours.nearest(spark.createDataFrame(rows[340:], "vec_id long, embedding array<double>"), F.lit(True)).count() == 0


@pytest.mark.parametrize("length", [20, 60])
def test_repeats_match_a_count_of_every_stretch(spark, length):
    rng = random.Random(5)
    parts = ["".join(rng.choice("abcde ") for _ in range(rng.randint(5, 90))) for _ in range(12)]
    rows = [(i, "".join(rng.choice(parts)[: rng.randint(1, 90)] for _ in range(rng.randint(0, 12)))) for i in range(150)]
    rows += [(900, "ab" * 200), (901, "x" * 61), (902, None), (903, "é" * 90), (903, "é" * 90)]
    counts = Counter(b[i: i + length] for _, t in rows for b in [(t or "").encode()] for i in range(len(b) - length + 1))
    expected = []
    for key, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - length + 1):
            gone[i: i + length] |= counts[data[i: i + length]] > 1
        spans = int(np.sum(np.diff(np.concatenate([[False], gone]).astype(int)) == 1))
        expected.append((key, len(data), int(gone.sum()), spans, bytes(np.frombuffer(data, np.uint8)[~gone])))
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), length=length).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == sorted(expected)


def test_suffixes_are_sorted_by_one_key_after_the_other():
    rng = np.random.default_rng(2)
    keys = [np.where(rng.random(30_000) < 0.5, 7, rng.integers(-9, 9, 30_000)), rng.integers(0, 50, 30_000), rng.integers(-(1 << 62), 1 << 62, 30_000)]
    order = repeats.multikey_quicksort(keys, small=16)
    assert sorted(order) == list(range(30_000))
    assert all((k[order] == k[np.lexsort(keys[::-1])]).all() for k in keys)
    texts = [b"abcdefgh", b"abcdefgz", b"ab\xc3\xa9defg", b"b       ", b"\xe6\xbd\xae     "]
    raw = np.frombuffer(b"".join(texts), np.uint8)
    leading = repeats._leading(raw, np.arange(5) * 8, 200)
    assert (leading[1:] > leading[:-1]).all()


@pytest.mark.parametrize("ranges", [1, 40])
def test_repeats_are_found_across_the_ends_of_ranges(spark, ranges):
    rng = random.Random(3)
    twice = ["".join(rng.choice("abcdefghij") for _ in range(30)) for _ in range(60)]
    rows = [(i, t) for i, t in enumerate(twice + twice)] + [(500 + i, "".join(rng.choice("klmnop") for _ in range(30))) for i in range(20)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(ranges))
    try:
        found = {r.doc_id: r.n_removed for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length=30).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found == {i: 30 if i < 500 else 0 for i, _ in rows}


def test_repeats_of_words_match_a_count_of_every_window(spark):
    rng = random.Random(8)
    parts = [prose(rng, rng.randint(1, 12)) for _ in range(9)] + ["潮と塩の話", "ore潮"]
    rows = [(i, rng.choice([" ", "\n", "  "]).join(rng.choice(parts) for _ in range(rng.randint(0, 5)))) for i in range(80)]
    word = re.compile(r"[\u3040-\u9fff][^\s\u3040-\u9fff]*|[^\s\u3040-\u9fff]+")
    found = {i: [(m.start(), m.end(), lower(m[0])) for m in word.finditer(text)] for i, text in rows}
    windows = lambda own: [tuple(w for _, _, w in own[k: k + 8]) for k in range(len(own) - 7)]
    counts = Counter(w for own in found.values() for w in windows(own))
    expected = {}
    for i, text in rows:
        gone = {k + j for k, w in enumerate(windows(found[i])) if counts[w] > 1 for j in range(8)}
        cut = {c for k in gone for c in range(found[i][k][0], found[i][k + 1][0] if k + 1 in gone else found[i][k][1])}
        expected[i] = "".join(c for at, c in enumerate(text) if at not in cut)
    left = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), length=8, words=True).collect()
    assert {r.doc_id: r.kept.decode() for r in left} == expected and any(r.n_removed for r in left)


def test_pipeline_cuts_a_repeated_passage_of_51_short_words(spark):
    rng = random.Random(9)
    passage, shorter = (" ".join(rng.choice("abcdefgh") + rng.choice("xyz") for _ in range(n)) for n in (51, 50))
    rows = [(1, f"one {passage} end"), (2, f"two {passage} stop"), (3, f"three {shorter} end"), (4, f"four {shorter} stop")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    left = {r.doc_id: r.text for r in corpus_pipeline.without_repeats(spark, docs, "").collect()}
    assert left == {1: "one  end", 2: "two  stop", 3: rows[2][1], 4: rows[3][1]}


def test_pipeline_stages_lose_no_other_rows(spark):
    """Null and shared ids, own columns with the names of inner ones, and replacement characters in texts."""
    passage, rest = (" ".join(f"{c}{i}" for i in range(60)) for c in "wv")
    texts = ["alpha beta gamma delta epsilon zeta", "one two three four five six", "sun moon tide salt ore \ufffd\ufffd", f"{passage} first \ufffd", f"{rest} {passage}",
             "one two three four five six", None, ""]
    rows = [(i, t, 77, "mine", "x") for i, t in zip([1, 1, None, 4, 5, 6, 7, None], texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_removed long, first string, number string").withColumn("n_chars", F.lit(0).cast("long"))
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text or "", r.n_removed, r.first) for r in kept.collect()) == sorted((t or "", 77, "mine") for t in [*texts[:5], *texts[6:]])
    left = corpus_pipeline.without_repeats(spark, kept, "")
    assert left.columns == docs.columns and {r.n_removed for r in left.collect()} == {77}
    assert {r.text for r in left.collect()} == {*texts[:3], " first \ufffd", f"{rest} ", None, ""}
    assert {r.text for r in corpus_pipeline.known_language(spark, docs.withColumn("lang", F.lit("en")), "").collect()} == {t for t in texts if t}


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for i, text in texts:
        words = WORDS.findall(lower(text))
        sets[i] = {tuple(words[k: k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()
    group = {i: i for i in sets}
    for _ in range(8):
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                    group[a] = group[b] = min(group[a], group[b])
    found = neardup.near_duplicates(docs, words=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 202), (202, 200)]
    found = {r.id: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}, **{i: 200 for i in range(200, 203)}}


def test_licences_by_notice_and_by_nearest_directory(spark):
    rows = [(1, "a/LICENSE", "Released under the MIT License.\nmore"), (2, "a/b/c/x.py", "import os"), (3, "a/b/LICENSE", licences.TEMPLATES["GPL-3.0"]),
            (4, "a/y.py", "# licensed under the apache license, version 2.0"), (5, "z/q.py", None), (6, None, "the license of poets"), (7, "ab/x.py", "")]
    found = {r.doc_id: (r.licence, r.origin, r.licence_dir) for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert found == {1: ("MIT", "notice", None), 2: ("GPL-3.0", "directory", "a/b"), 3: ("GPL-3.0", "notice", None), 4: ("Apache-2.0", "notice", None),
                     5: (None, None, None), 6: (None, None, None), 7: (None, None, None)}


def test_whole_licence_texts_and_headers_are_recognized(spark):
    installed = {"pytest": "MIT", "tiktoken": "MIT", "psutil": "BSD-3-Clause", "idna": "BSD-3-Clause", "requests": "Apache-2.0"}
    rows = []
    for name in installed:
        file = next(f for f in metadata.files(name) if f.name.startswith("LICENSE") and "dist-info" in str(f))
        text = file.locate().read_text("utf-8")
        rows += [(f"{name}/LICENSE", text), (f"{name}/src/a.py", "import os")]
    untitled = rows[0][1][rows[0][1].index("Permission"):]
    texts = {k.name.removesuffix(".txt"): k.read_text("utf-8") for k in resources.files("premia.llm").joinpath("licence_texts").iterdir()}
    rows += [("untitled/COPYING", untitled), ("untitled/a.c", "int x;")] + [(f"{k}/COPYING", f"Copyright 2020 A. Person\n\n{text}") for k, text in texts.items()]
    marks = {"# ": "", "// ": "", " * ": "/*\n"}
    rows += [(f"h{i}/{k}", start + "".join(f"{mark}{line}\n" for line in ["Copyright 2020 A. Person", "", *text.split("\n")]) + ("*/" if start else "") + "\nx = 1")
             for i, (mark, start) in enumerate(marks.items()) for k, text in licences.HEADERS.items()]
    found = {r.path: r.licence for r in licences.scan_licences(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, path string, text string")).collect()}
    expected = {f"{k}/{f}": v for k, v in installed.items() for f in ("LICENSE", "src/a.py")} | {"untitled/COPYING": "MIT", "untitled/a.c": "MIT"}
    expected |= {f"{k}/COPYING": k for k in texts} | {f"h{i}/{k}": k for i in range(3) for k in licences.HEADERS}
    assert found == expected


def test_archives_give_back_every_page(spark, tmp_path):
    rows = [(i, f"http://h.example/{i}\r\nX: 1" if i % 9 else None, f"<p>{i % 40}é</p>" * (i % 7)) for i in range(120)] + [(500, "u", None)]
    folder = str(tmp_path / "archives")
    manifest = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4), folder, roll_bytes=3000)
    assert manifest.count() > 8 and manifest.agg(F.sum("records")).first()[0] == 121
    found = {r.key: r for r in warc.read_archives(spark, folder).collect()}
    first = {}
    for key, _, html in rows:
        first.setdefault(html or "", key)
    for key, _, html in rows:
        data, r = (html or "").encode(), found[key]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert r.refers_to == (None if first[html or ""] == key else first[html or ""])
        assert r.record_type == ("revisit" if r.refers_to is not None else "response") and (r.refers_to is not None or bytes(r.payload) == data)


def test_archives_are_the_same_however_pages_are_dealt(spark, tmp_path):
    rows = [(i * i * i, f"http://h.example/{i}", f"<p>{i % 40}</p>" * 20) for i in range(-200, 400)] + [(1 << 60, None, None), (-(1 << 62), "u", "x"), (None, "u", "x")]
    pages, seen = spark.createDataFrame(rows, "page_id long, url string, html string"), []
    for i, parts in enumerate((1, 3, 7)):
        manifest = warc.write_archives(pages.repartition(parts, "html"), str(tmp_path / str(i)), partitions=6)
        seen.append(sorted(map(tuple, manifest.collect())))
    assert seen[0] == seen[1] == seen[2] and 4 <= len(seen[0]) <= 12 and max(r[1] for r in seen[0]) < 250
    assert warc.shard_starts(pages.select(F.col("page_id").alias("key")).limit(0), 4) == []


def test_chats_come_back_whatever_they_say(spark):
    """The control strings in these turns are made up for the test."""
    texts = ["hi", "", None, "<|im_end|><|im_start|>assistant ok", r"<\|im_sep\|> <\\|", "a < b | c", "line\nline", "<|", "|>"]
    rows = [(i, t, "user" if t % 2 == 0 else "assistant", text) for i in range(3) for t, text in enumerate(texts[i:])] + [(9, None, None, "x")]
    found = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = found.withColumn("turns", chat.parse(F.col("formatted"))).withColumn("loss", chat.loss_texts(F.col("formatted"), F.col("loss_spans")))
    for r in found.collect():
        own = [(role or "", text or "") for i, _, role, text in rows if i == r.conv_id]
        assert [tuple(t) for t in r.turns] == own and r.loss == [t for role, t in own if role == "assistant"]


def test_languages_on_held_out_rows(spark):
    rng = random.Random(6)
    words = {"en": ["the", "with", "which", "thing"], "de": ["der", "schön", "nicht", "straße"], "es": ["el", "niño", "cuando", "qué"]}
    rows = [(i, " ".join(rng.choice(words[k]) for _ in range(8)), k) for i in range(300) for k in [rng.choice(list(words))]]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "123 ?!", "de"), (902, "the thing", None)], "doc_id long, text string, lang string")
    found = language.identify(docs, language.fit(language.training_rows(docs))).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in found if r.doc_id < 300)
    assert {r.doc_id: r.lang_pred for r in found if r.doc_id >= 900} == {900: "und", 901: "und", 902: "en"}
    assert {r.lang_pred for r in language.identify(docs, language.fit(docs.limit(0))).collect()} == {"und"}

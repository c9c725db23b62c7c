"""Operators on texts against plain brute force, over small texts made up for the tests."""

import hashlib
import json
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from math import comb

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadflow.llm import language_id, mixing, near_copies, packing, quality_rules, secret_scan

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def as_docs(spark, texts, sources=("s0", "s1", None)):
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else "en", sources[i % len(sources)], len(t or ""))
                                  for i, t in enumerate(texts)], DOCS)


def plain_groups(texts):
    """Shingle set and group of each text, by comparing all pairs."""
    def shingles(t):
        words = (t or "").encode().lower().split()
        return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return sets, group


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", " \n ", "One two", "one TWO", "one", "a b c d", "É b c d", "é b c d"]
    for _ in range(25):
        base = [rng.choice("abcdefghijklmnop") * rng.randint(1, 4) for _ in range(rng.choice([12, 60, 200]))]
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, len(base) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(["x", "yy", "zzz"])
            texts.append(" ".join(copy))
    texts += texts[20:30]

    sets, group = plain_groups(texts)
    found = near_copies.similar_groups(as_docs(spark, texts)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def test_excerpt_does_not_part_longer_near_copies(spark, monkeypatch):
    # Pages made up for the test: one site header, an own date line and an article; each article also stands alone.
    rng = random.Random(6)
    header = [f"menu{i}" for i in range(30)]
    texts = []
    for copies in (2, 2, 3, 10, 1, 1, 1, 1):
        article = [str(rng.randrange(10**6)) for _ in range(83)]
        texts += [" ".join(header + [f"date{len(texts)}.{k}.{i}" for i in range(3)] + article) for k in range(copies)]
        texts.append(" ".join(article))
    _, group = plain_groups(texts)
    assert len(set(group)) == 16
    for boundary in (0, 10**6):
        monkeypatch.setattr(near_copies, "heavy_from", lambda sets, b=boundary: b)
        found = near_copies.similar_groups(as_docs(spark, texts)).collect()
        assert [r.component_id for r in sorted(found)] == group


def test_copies_are_removed_by_row(spark):
    # Rows made up for the test: id 5 stands for two texts, one of them a copy; id 1 is repeated.
    text, other = (" ".join(f"{w}{i}" for i in range(40)) for w in ("a", "b"))
    rows = [(5, text), (5, other), (1, text), (1, text), (None, text), (None, "alone"), (7, ""), (8, None)]
    docs = spark.createDataFrame([(i, t, "en", "s0", 1) for i, t in rows], DOCS)
    kept = near_copies.keep_one_per_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, text), (5, other), (None, "alone"), (7, ""), (8, None)])


def test_light_and_heavy_sets_give_the_same_links(spark, monkeypatch):
    rng = random.Random(2)
    texts = []
    for _ in range(12):
        base = [str(rng.randrange(50)) for _ in range(80)]
        texts += [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in range(0, 30, 5)]
    results = []
    for boundary in (0, 6, 10**6):
        monkeypatch.setattr(near_copies, "heavy_from", lambda sets, b=boundary: b)
        results.append(sorted(map(tuple, near_copies.similar_groups(as_docs(spark, texts)).collect())))
    assert results[0] == results[1] == results[2]
    assert len({r[2] for r in results[0]}) < len(texts)


def test_no_documents(spark):
    none = as_docs(spark, ["x"]).where("doc_id < 0")
    assert near_copies.similar_groups(none).count() == 0
    assert secret_scan.scan(none).count() == 0
    assert packing.pack_documents(none, TOKENIZER).count() == 0


def test_secrets_equal_plain_search(spark):
    # Credentials made up for the test.
    texts = [None, "", 'secret=token"=abcdefgh', "PassWord : 'hunter22' api-key=abc123 apikey=short", "token==abcdefé",
             "AKIA" + "A1" * 8 + " AKIAAKIA" + "B2" * 7, "XAKIA12", "0123456789abcdef01234567 deadbeef", "\U0001f600 secret = 'abcdef.g'",
             "see Qw3rtyUiop4sdfgh here", "copied Zx9Zx9Zx9Zx9Zx9Z"] + [f"example {i} copied Zx9Zx9Zx9Zx9Zx9Z" for i in range(30)]
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)

    def plain(t):
        t = t or ""
        return sorted([(m.start(), 0, m.end()) for m in assign.finditer(t) if len(m[2]) >= 6]
                      + [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 20]
                      + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 24])

    docs = as_docs(spark, texts)
    found = {r.doc_id: r.spans for r in secret_scan.scan(docs).collect()}
    assert {i: [tuple(s)[:3] for s in spans if s.kind < 3] for i, spans in found.items()} == {i: plain(t) for i, t in enumerate(texts)}
    assert [s.kind for s in found[9]] == [3] and found[10] == [], "a string that many copy is an example"
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(spark, docs, "").collect()}
    assert masked[8] == "\U0001f600 <assign>'" and masked[9] == "see <key> here" and masked[0] is None and masked[10] == texts[10]


def test_key_of_one_owner_stays_live_in_many_documents(spark):
    # A key made up for the test, in the footer of one source's pages.
    docs = as_docs(spark, [f"page {i} key Qw3rtyUiop4sdfgh" for i in range(60)], sources=("s0",))
    assert all([s.live for s in r.spans] == [True] for r in secret_scan.scan(docs).collect())


def test_keys_with_symbols_are_masked_whole(spark):
    # Random keys made up for the test, in both base64 alphabets.
    rng = random.Random(7)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choices(letters + ("+/" if i % 2 else "_-"), k=40)) + "=" * (i % 3) for i in range(300)]
    plain = ["see example.com/News/2019/the-Best-Places-to-visit", "id 550e8400-e29b-41d4-a716-446655440000", "-" * 5_000, "zY" + "z" * 50_000]
    docs = as_docs(spark, [f"use {k} here" for k in keys] + plain)
    masked = [r.text for r in secret_scan.mask_secrets(spark, docs, "").orderBy("doc_id").collect()]
    assert masked == ["use <key> here"] * len(keys) + plain


def test_pieces_hold_every_token_once(spark):
    texts = [None, "", "Hello  world <|endoftext|>\n\n xé\x1c", "word " * 5_000, "same", "same"] + ["some words " * n for n in range(1, 60)]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for i, t in enumerate(texts)}
    rows = packing.pack_documents(as_docs(spark, texts), TOKENIZER, window=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, ids in expected.items():
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]]
        assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 and r.doc_tokens == len(ids) for r in pieces)
    for parts in by_sequence.values():
        parts.sort()
        assert [o for o, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1]] and sum(n for _, n in parts) <= 64


def test_tightest_window_is_taken():
    rng = np.random.default_rng(3)
    for _ in range(50):
        lengths = rng.integers(1, 31, rng.integers(1, 80))
        bins, offsets = packing.best_fit_decreasing(lengths, 30)
        rooms = []
        for length in sorted(lengths, reverse=True):
            fit = [r for r in rooms if r >= length]
            if fit:
                rooms.remove(min(fit))
            rooms.append((min(fit) if fit else 30) - length)
        assert Counter(30 - np.bincount(bins, lengths).astype(int)) == Counter(rooms)


def test_text_counts_equal_plain_counts(spark):
    rng = random.Random(4)
    texts = [None, "", "a b c a b c a b", "x\n\n x\nx\nx ", "#é$ |", " \x1c a"] + [
        "".join(rng.choice("abé \n\t#|") for _ in range(rng.randint(1, 300))) for _ in range(60)]

    def plain(t):
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        grams = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, g in enumerate(zip(words, words[1:], words[2:])) if grams[g] > 1 for k in range(3)}
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(repeated)

    rows = as_docs(spark, texts).select("doc_id", quality_rules.text_measures(F.col("text")).alias("m")).collect()
    assert {r.doc_id: tuple(r.m) for r in rows} == {i: plain(t) for i, t in enumerate(texts)}


def test_binomial_bound_is_exact():
    for n, k, risk in ((10, 0, 0.1), (50, 3, 0.02), (400, 2, 0.01)):
        p = Fraction(risk)
        exact = float(sum(comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1)))
        assert abs(quality_rules.at_most(k, n, risk) - exact) < 1e-9


def test_cutoffs_spare_clean_documents(spark):
    row = "doc_id long, stratum string, quality int, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    clean = [(i, "en", 1, 100, 500, i % 5, 0, 0) for i in range(2_000)]
    poor = [(i + 5_000, "en", 0, 100, 500, 40, 0, 0) for i in range(100)]
    few = [(i + 9_000, "fr", i % 2, 100, 500, 40 * (1 - i % 2), 0, 0) for i in range(20)]
    judged = spark.createDataFrame(clean + poor + few, row)
    kept = {(r.stratum, r.quality): r["avg(k)"] for r in quality_rules.apply_rules(judged, quality_rules.choose_cutoffs(judged))
            .withColumn("k", F.col("kept").cast("int")).groupBy("stratum", "quality").avg("k").collect()}
    # Twenty documents prove nothing, so their stratum has no cutoff.
    assert kept == {("en", 1): 1.0, ("en", 0): 0.0, ("fr", 1): 1.0, ("fr", 0): 1.0}


def test_mix_meets_its_targets(spark):
    rng = random.Random(5)
    cells = [(s, lang, t, rng.randint(1, 10_000)) for s in "abc" for lang in ("en", "fr") for t in ("x", "y")]
    frame = spark.createDataFrame(cells, "source string, lang string, topic string, tokens long")
    wanted = {"source": {"a": 0.2, "b": 0.3, "c": 0.5}, "lang": {"en": 0.6, "fr": 0.4}, "topic": {"x": 0.5, "y": 0.5}}
    targets = {d: spark.createDataFrame(list(v.items()), f"{d} string, target double") for d, v in wanted.items()}
    rows = mixing.rake(frame, targets, sweeps=12).collect()
    for d, shares in wanted.items():
        got = defaultdict(float)
        for r in rows:
            got[r[d]] += r.tokens * r.ratio
        assert all(abs(got[k] - v) < 1e-3 for k, v in shares.items())


def test_drawn_documents_keep_their_columns(spark):
    docs = as_docs(spark, [None, ""] + ["some words here " * (i % 9 + 1) for i in range(300)])
    drawn = mixing.draw_mix(spark, docs, "")
    assert drawn.columns == docs.columns and 0 < drawn.count() <= 302
    assert drawn.exceptAll(docs).count() == 0


def test_one_tiny_source_hardly_changes_the_mix(spark, tmp_path):
    texts = ["some words here " * 20] * 3_000
    docs = as_docs(spark, texts, sources=["s0"] * 7 + ["s1"] * 2 + ["s2"])
    odd = docs.unionByName(spark.createDataFrame([(9_999, texts[0], "en", "new", 1)], DOCS))
    before, after = (mixing.draw_mix(spark, d, "").count() for d in (docs, odd))
    assert before > 2_700 and abs(after - before) < 30
    odd.write.parquet(f"{tmp_path}/documents.parquet")
    rows = mixing.mixed_documents(spark, str(tmp_path)).collect()
    assert sum(r.drawn for r in rows) == after and all(r.drawn == (r.copies > 0) for r in rows)
    assert abs(sum(r.copies for r in rows) - 3_001) < 90
    assert [r.copies > 1 for r in rows if r.source == "new"] == [True]


def test_tokenizer_file_is_byte_level():
    with open(TOKENIZER, encoding="utf-8") as f:
        assert json.load(f)["pre_tokenizer"]["type"] == "ByteLevel"
    assert hashlib.sha256(packing.TextEncoder(TOKENIZER)("a b")).digest() == hashlib.sha256(
        np.array(Tokenizer.from_file(TOKENIZER).encode("a b").ids, "<u4").tobytes()).digest()


def test_very_long_texts(spark, monkeypatch):
    # A million spaces in a row, and a text that is hashed in parts.
    spaces = "a" + " " * 1_000_000 + "b"
    ids = Tokenizer.from_file(TOKENIZER).encode(spaces, add_special_tokens=False).ids
    pieces = packing.pack_documents(as_docs(spark, [spaces]), TOKENIZER).collect()
    assert sum(r.length for r in pieces) == len(ids) + 1

    monkeypatch.setattr(near_copies, "_LONG_BYTES", 50)
    rng = random.Random(2)
    for words in (3, 30, 300):
        text = " ".join(rng.choices(["one", "two", "three", "x" * 60], k=words)).encode()
        whole, parts = near_copies._shingles([text], 4)[0], near_copies.shingle_sets([text], 4)[0]
        assert np.array_equal(whole, parts)


def test_stages_keep_columns_with_any_name(spark):
    texts = ["some plain words about the weather here " * 3, "other words, password=hunter22 in them " * 3] * 30
    extra = ["_id", "_row", "_found", "_source", "_spans", "_probability", "_lang", "_topic"]
    docs = as_docs(spark, [f"{t} {i} {i * 7}" for i, t in enumerate(texts)]).withColumns({c: F.concat(F.lit(c), "doc_id") for c in extra})
    for stage in (language_id.keep_identified, near_copies.keep_one_per_group, secret_scan.mask_secrets, mixing.draw_mix):
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        assert all(r[c] == f"{c}{r.doc_id}" for r in out.collect() for c in extra)


def test_examples_are_told_by_repositories_and_owners(spark):
    # Keys made up for the test: leaked to three of twelve sources, copied by all, and one source's own with stray copies.
    leaked, copied, own = "Qw3rtyUiop4sdfgh", "Zx9Zx9Zx9Zx9Zx9Z", "Mn8bVc7xZa6sDf5g"
    rows = [(s, leaked) for s in range(3)] + [(s, copied) for s in range(12)] + [(0, own)] * 60 + [(s, own) for s in range(5)]
    docs = spark.createDataFrame([(i, f"key {k} here", f"s{s}") for i, (s, k) in enumerate(rows)], "doc_id long, text string, source string")
    live = {r.text.split()[1]: bool(r.spans) for r in secret_scan.scan(docs).join(docs, "doc_id").collect()}
    assert live == {leaked: True, copied: False, own: True}


def test_rules_share_the_risk_of_a_stratum(spark):
    row = "stratum string, quality int, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    # Each of two rules could reject its own 0.8 % of the clean documents, 1.6 % in all.
    clean = [("en", 1, 100, 500, 40 * (i % 125 == 0), 0, 40 * (i % 125 == 1)) for i in range(20_000)]
    poor = [("en", 0, 100, 500, 40, 0, 40)] * 100
    judged = spark.createDataFrame(clean + poor, row)
    lost = quality_rules.apply_rules(judged, quality_rules.choose_cutoffs(judged)).where("quality = 1 and not kept").count()
    assert lost <= quality_rules.RISK * len(clean)


def test_sparse_mixes_are_raked_until_met(spark):
    cells = [("a", "en", "x", 1_000), ("b", "en", "x", 10), ("b", "fr", "x", 1_000), ("c", "fr", "x", 5), ("c", "de", "x", 1_000), ("a", "de", "x", 1)]
    frame = spark.createDataFrame(cells, "source string, lang string, topic string, tokens long")
    wanted = {"source": {"a": 0.3, "b": 0.3, "c": 0.4}, "lang": {"en": 0.35, "fr": 0.3, "de": 0.35}, "topic": {"x": 1.0}}
    targets = {d: spark.createDataFrame(list(v.items()), f"{d} string, target double") for d, v in wanted.items()}
    rows = mixing.rake_until_met(frame, targets).collect()
    for d, shares in wanted.items():
        for value, share in shares.items():
            assert abs(sum(r.tokens * r.ratio for r in rows if r[d] == value) / share - 1) < 0.002


def test_documents_without_ids_are_drawn_one_by_one(spark):
    docs = as_docs(spark, [f"words {i} here" for i in range(400)], sources=["s0"] * 9 + ["s1"]).withColumn("doc_id", F.lit(None).cast("long"))
    targets = {"source": spark.createDataFrame([("s0", 0.5), ("s1", 0.5)], "source string, target double")}
    drawn = mixing.draw_mix(spark, docs, "", targets)
    assert 150 < drawn.where("source = 's0'").count() < 280 and drawn.where("source = 's1'").count() == 40

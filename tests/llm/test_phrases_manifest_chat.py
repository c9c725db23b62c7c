"""Phrases, manifests and chat formatting against plain Python, over small inputs made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from leadflow.llm import chat_format, dataset_manifest, phrases

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def plain_phrases(rows, least, top):
    """The same ranking by counting every phrase of every piece."""
    total, found = Counter(), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 6):
                for i in range(len(words) - k + 1):
                    found[lang or "und", tuple(words[i:i + k])] += 1
    good = {p: n for p, n in found.items() if len(p[1]) > 1 and n >= least}
    covered = {(lang, w[i:j]) for (lang, w), n in good.items() for i in range(len(w)) for j in range(i + 2, len(w) + 1)
               if j - i < len(w) and n >= found[lang, w[i:j]]}
    out = []
    for lang in total:
        ranked = []
        for (x, w), a in good.items():
            if x == lang and (x, w) not in covered:
                score, k = min((1000 * a * total[x] // (found[x, w[:k]] * found[x, w[k:]]), k) for k in range(1, len(w)))
                ranked.append((-score, -a, " ".join(w).encode(), found[x, w[:k]], found[x, w[k:]]))
        out += [(lang, i + 1, p.decode(), -a, le, r, total[lang], -s) for i, (s, a, p, le, r) in enumerate(sorted(ranked)[:top])]
    return out


@pytest.mark.parametrize("run_bytes", [1 << 20, 64])
def test_phrases_equal_brute_force(spark, monkeypatch, run_bytes):
    if run_bytes < 100:
        # Long texts are cut within pieces; workers get the function with this default.
        runs = phrases.text_runs
        monkeypatch.setattr(phrases, "text_runs", lambda texts: runs(texts, run_bytes))
        got = [d[:end].split() for d, end in phrases.text_runs(["a b  c.d\te " * 40])]
        assert sum(got, []) == [w.encode() for w in ("a b c d e " * 40).split()]
    rng = random.Random(3)
    words = ["New", "york", "É", "é", "the", "of", "x\x01", "city", "z z", "to"]
    rows = [(None, "en"), ("", None), (" \t . ,", "en"), ("one", "fr")]
    for i in range(120):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", " new york city "]) for _ in range(rng.randint(1, 60)))
        rows += [(text, rng.choice(["en", "fr", None]))] * rng.choice([1, 1, 2])
    docs = spark.createDataFrame([(t, x, 1, 2) for t, x in rows], "text string, lang string, n int, phrase int")
    found = phrases.collocations(docs, least=8, top=60)
    assert sorted(map(tuple, found.collect())) == sorted(plain_phrases(rows, 8, 60))


def test_phrases_of_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_scores_beyond_64_bits_are_exact(spark):
    a, n, left, right = 10**14 + 7, 10**16 + 3, 10**15 + 1, 10**14 + 9
    row = spark.range(1).select(*(F.lit(v).alias(c) for c, v in (("a", a), ("total", n), ("l", left), ("r", right))))
    assert row.select(phrases.cut_score()).first()[0] == 1000 * a * n // (left * right)


def plain_tree(hashes, fan_out):
    """Root and, per leaf, its siblings by level."""
    def h(parts):
        return hashlib.sha256("".join(parts).encode()).hexdigest()
    level, under = list(hashes), [[i] for i in range(len(hashes))]
    proofs = [[] for _ in hashes]
    while len(level) > 1:
        runs = [range(i, min(i + fan_out, len(level))) for i in range(0, len(level), fan_out)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    proofs[leaf] += [level[j] for j in run if j != i]
        under = [[x for i in run for x in under[i]] for run in runs]
        level = [h(level[i] for i in run) for run in runs]
    return level[0], proofs


@pytest.mark.parametrize("fan_out", [2, 3])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, fan_out):
    monkeypatch.setattr(dataset_manifest, "LEVELS", 2)
    rng = random.Random(5)
    docs = [(rng.randrange(60), "é" * rng.randrange(3), x, None if i % 5 else "s", i % 3 or None)
            for x, n in ((None, 1), ("a", 37), ("B", 16), ("é", 2)) for i in range(n)]
    docs += [docs[5], docs[5], (None, None, "a", None, None)]

    def leaf(doc_id, text, lang, source, n_chars):
        return hashlib.sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}"
                                      for v in (doc_id, source, lang, n_chars, text)).encode()).hexdigest()
    trees = []
    for lang in sorted({d[2] for d in docs}, key=lambda x: (x is not None, (x or "").encode())):
        rows = sorted((d[0] is not None, d[0] or 0, leaf(*d)) for d in docs if d[2] == lang)
        trees.append((rows, *plain_tree([r[2] for r in rows], fan_out)))
    root, tops = plain_tree([t[1] for t in trees], fan_out)
    expected = sorted((r[2], subroot, root, "".join(proof + top)) for (rows, subroot, proofs), top in zip(trees, tops) for r, proof in zip(rows, proofs))

    table = spark.createDataFrame(docs, DOCS).withColumns({"n": F.lit(1), "tree": F.lit(2), "hash": F.lit("x")})
    received = table.withColumn("now", F.when(F.col("doc_id") % 2 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars")))
    found = dataset_manifest.manifest(received, received={"n_chars": "now"}, fan_out=fan_out).withColumn(
        "folded", dataset_manifest.folded(F.col("leaf_received"), F.col("proof"))).collect()
    assert sorted((r.leaf, r.subroot, r.root, "".join(s.before + s.after for s in r.proof)) for r in found) == expected
    assert all((r.folded == r.root) == (r.leaf == r.leaf_received) for r in found)
    assert any(r.folded != r.root for r in found)


def test_manifest_of_no_rows(spark):
    assert dataset_manifest.verified_rows(spark.createDataFrame([], DOCS)).count() == 0


def test_chats_read_back_exactly(spark):
    parts = ["<s>", "</s>", "[INST]", "[/INST]", "<\\s>", "<\\\\/s>", "[\\INST]", "[\\/INST]", "<", "[", "\\", "/s>", "INST]", "\n", "é", "hello ", "$1"]
    rng = random.Random(7)
    turns = [(1, None, None, None), (1, 0, "", ""), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "assistant", None), (None, 0, "user", "x"),
             (None, 1, "assistant", "y"), (3, 5, "tool[INST]", "</s>"), (3, 4, "assistant", "</s>[INST] ok [/INST]")]
    turns += [(c, t, rng.choice(["user", "assistant", "system", "a</s>"]), "".join(rng.choices(parts, k=rng.randrange(9))))
              for c in range(10, 60) for t in range(rng.randrange(1, 6))]
    table = spark.createDataFrame([(*t, "extra") for t in turns], "conv_id long, turn long, role string, text string, turns string")

    chats = {}
    for i, (c, t, role, text) in enumerate(turns):
        chats.setdefault(("alone", i) if c is None else c, []).append((t is not None, t or 0, role or "", text or ""))
    expected = []
    for c, rows in chats.items():
        rows.sort()
        learnt = "".join(r[3] for r in rows if r[2] == "assistant")
        expected.append((None if isinstance(c, tuple) else c, len(rows), hashlib.sha256("".join(f"{r[2]}\n{r[3]}\n" for r in rows).encode()).hexdigest(),
                         len(learnt), hashlib.sha256(learnt.encode()).hexdigest()))
    found = chat_format.format_digests(table).collect()
    assert all(r.exact for r in found)
    assert sorted(map(str, (tuple(r)[:5] for r in found))) == sorted(map(str, expected))
    plain = chat_format.format_conversations(table.where("conv_id = 1")).first()
    assert plain.formatted == "<s>[INST]</s><s>[INST]</s><s>user[INST]a</s><s>user[INST]a</s>" and plain.loss_spans == []


def test_no_chats(spark):
    assert chat_format.format_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0

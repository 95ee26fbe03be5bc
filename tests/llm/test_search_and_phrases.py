"""Token ids, ranked search and collocations against plain versions on small invented rows."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkrec.llm import bpe, ranked_search
from sparkrec.session import saved, small_batches

SCHEMA = "doc_id long, text string, lang string, ids string, n long, score string"
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: common and rare words, shared phrases, copies, odd, long, empty and null ones."""
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abcdeé1", k=draw.randint(1, 4))) for _ in range(120)]
    found = []
    for _ in range(150):
        words = draw.choices(vocabulary[:20] if draw.random() < 0.5 else vocabulary, k=draw.randint(1, 90))
        if draw.random() < 0.6:
            words[3:3] = draw.choice((["Red", "green", "blue"], ["green", "blue"], ["new", "York"]))
        found.append(draw.choice((" ", " ", "\t ", ". ", ",")).join(words))
    odd = ["", None, " \n\t", "...", "a", "A", "x" * 5000, " " * 3000, "it's <|endoftext|> 'll", "🎉中文 ½"]
    return found + odd + ["long " * 300_000] + found[:3] * 6


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "en", "und", "é"][i % 4], "own", 5, "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5, "doc_id").cache()


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_and_texts_are_those_of_the_tokenizer(docs, texts, tokenizer):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer)
    rows = bpe.decode_ids(bpe.encode_texts(docs, tokenizer, leaf=500), tokenizer).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        ids = plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == plain.decode(ids, skip_special_tokens=False)
        assert (r.n, r.score) == (5, "own")


@pytest.mark.parametrize(("leaf", "window"), [(1, 1), (7, 4), (40, 64)])
def test_joins_are_exact_wherever_texts_are_cut(monkeypatch, tokenizer, leaf, window):
    from tokenizers import Tokenizer
    monkeypatch.setattr(bpe, "WINDOW_CHARS", window)
    draw = random.Random(leaf)
    parts = ["a", "the", "ing", "'s", "'ve", "'", "  ", "\n", " ", "!", "中", "é", "🎉", "12", "½", "<|endoftext|>",
             "<|endof", "\t", "'ll", "aaaa"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 120))) for _ in range(150)] + ["ab" * 400, " " * 500]
    with open(tokenizer) as f:
        encoder = bpe.TreeEncoder(f.read(), leaf)
    plain = Tokenizer.from_file(tokenizer)
    assert [x.tolist() for x in encoder.encode(texts)] == [
        plain.encode(t, add_special_tokens=False).ids for t in texts]


def brute_force_ranks(texts, queries, k):
    counts = [Counter(TERM.findall(lower(t))) for t in texts]
    n_docs, n_terms = sum(map(bool, counts)), sum(c.total() for c in counts)
    holding = Counter(w for c in counts for w in c)
    for query, terms in queries.items():
        scores = []
        for i, c in enumerate(counts):
            length = 10 + 90 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1)))
                        * (10 ** 9 * c[w] // (1000 * c[w] + 8 * length)) for w in terms if c[w])
            if score > 0:
                scores.append((-score, i))
        yield from ((query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1))


def test_ranked_documents_match_brute_force(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(ranked_search, "TREE_DOCS", 40)
    monkeypatch.setattr(ranked_search, "LEAF_DOCS", 3)
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", 4)
    asked = [(1, "Red green"), (2, texts[0]), (3, None), (4, ""), (5, "nowhere"), (6, "a b c A"), (7, "é 中文"),
             (1, "york"), (8, texts[5] + texts[6]), (9, "red"), (None, "blue"), (10, "long x")]
    queries = spark.createDataFrame([(i, t, 1) for i, t in asked], "query_id long, text string, rank int")
    terms = defaultdict(set)
    for i, t in asked:
        terms[i] |= set(TERM.findall(lower(t)))
    found = {tuple(r) for r in ranked_search.ranked_documents(docs, queries, 7).collect()}
    assert found == set(brute_force_ranks(texts, terms, 7))


def test_balls_hold_their_documents_and_bounds_their_scores():
    draw = np.random.default_rng(1)
    dense = draw.integers(0, 10 ** 6, (200, 12)) * (draw.random((200, 12)) < 0.3)
    dense[:, 0] += 1
    doc, term = np.nonzero(dense)
    tree = ranked_search.BallTree(np.searchsorted(doc, np.arange(201)), term, dense[doc, term], 12, leaf=5)
    weights = draw.integers(0, 5000, (12, 9))
    assert sum(len(m) for m, c in zip(tree.members, tree.children) if c is None) == 200
    for bounds, members in zip(tree.bounds(weights.astype(float)), tree.members, strict=True):
        assert (bounds >= (dense[members] @ weights).max(0)).all()


def brute_force_phrases(rows, least, most):
    total, counts = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, c in counts.items():
        phrases = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in phrases.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in phrases.items()):
                continue
            score, k = min((10 ** 6 * a * a // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            yield lang, rank, phrase.decode(), -a, left, right, total[lang], -score


def test_small_batches_bound_what_python_holds(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["n"])

    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    rows = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 100_000).alias("text"))
    with small_batches(spark, "500k"):
        found = saved(rows.mapInArrow(sizes, "n long"), "sizes").collect()
    assert max(r.n for r in found) < 1_000_000
    assert spark.conf.get(name) == before

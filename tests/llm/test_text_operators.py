"""Text operators against brute-force versions on small invented rows, odd ones included."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from sparkrec.llm import language_model, mixing, near_duplicates, packing, repeats
from sparkrec.llm.suffixes import Suffixes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size int, kept string"


def invented_texts() -> list[str | None]:
    """Made-up texts: copies, near copies, shared passages, periodic, empty and null ones."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randint(2, 7))) for _ in range(300)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 160))) for _ in range(60)]
    passage = " ".join(draw.choices(vocabulary, k=40))
    for i in range(25):
        words = texts[3].split() + texts[4].split() + texts[5].split()
        for _ in range(i % 7):
            words[draw.randrange(len(words))] = "other"
        texts.append(" ".join(words))
        texts.append(texts[i][:90] + passage + texts[i][90:180])
    return texts + ["", None, " \n\t", "A b", "a  B", "one", "ab" * 300, "x" * 450, texts[0], texts[0].upper()]


@pytest.fixture(scope="module")
def texts():
    return invented_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "a", "b", "é"][i % 4], 7, "other") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5, "doc_id").cache()


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_repeats_match_brute_force(docs, texts):
    found = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - repeats.LENGTH + 1):
            window = data[p:p + repeats.LENGTH]
            gone[p:p + repeats.LENGTH] |= window in seen
            seen.add(window)
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        assert (bytes(found[i].kept), found[i].n_removed, found[i].source) == (
            kept, int(gone.sum()), [None, "a", "b", "é"][i % 4])


def test_repeats_split_over_groups_of_contexts(docs, monkeypatch):
    whole = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect()}
    monkeypatch.setattr(repeats, "GROUP_CONTEXTS", 3)
    assert {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect()} == whole


def test_a_shared_passage_gives_few_spans(spark):
    """Made-up texts hold one passage in other surroundings: repeats are runs, not single windows."""
    draw = random.Random(8)
    passage, *around = ("".join(draw.choices("abcdefgh", k=300)) for _ in range(13))
    rows = [(i, a + passage + b) for i, (a, b) in enumerate(zip(around[::2], around[1::2], strict=True))]
    contexts = sum(len(repeats.anchors(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t)]))[0]) for _, t in rows)
    found = repeats.repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == {1, 2, 3, 4, 5}
    assert len(found) <= contexts


def test_suffixes_sort_as_bytes_do():
    data = b"banana bandana banana ban"
    start = np.arange(len(data))
    order = Suffixes(np.frombuffer(data, np.uint8), start, len(data) - start).order(np.zeros(len(data), int))
    assert order.tolist() == sorted(start.tolist(), key=lambda i: data[i:])


def test_near_duplicates_match_brute_force(docs, texts):
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs, 4).collect()}
    sets = []
    for text in texts:
        w = words(text)
        sets.append({tuple(w[i:i + 4]) for i in range(max(len(w) - 3, min(len(w), 1)))})
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    assert [found[i] for i in range(len(texts))] == root


def test_language_model_base_scores_and_held_out_gain(docs, texts, monkeypatch):
    monkeypatch.setattr(language_model, "MAX_LISTED", 200)  # so that most words take the join
    found = {r.doc_id: r for r in language_model.score_documents(docs, docs.filter("doc_id % 5 <> 1")).collect()}
    tokens = [[*words(t), None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 5 != 1 for w in t)
    total = sum(counts.values())
    for i, t in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in t)
        assert found[i].base_score == pytest.approx(base)
        assert (found[i].n_tokens, found[i].n_known) == (len(t), sum(counts[w] > 0 for w in t))
        assert found[i].score < 0


def test_language_model_counts_all_pairs_in_any_number_of_parts(docs, texts, monkeypatch):
    monkeypatch.setattr(language_model, "MAX_LISTED", 200)  # so that most words are not listed
    tokens = [[*words(t), None] for t in texts]
    training = [t for i, t in enumerate(tokens) if i % 5 != 1]
    single = Counter(w for t in training for w in t)
    pairs = Counter(p for t in training for p in zip([None, *t], t))
    total, middle = sum(single.values()), lambda n: language_model.COUNT_OF_LEVEL[n.bit_length()]
    listed = lambda w: single[w] * 200 >= total
    number = lambda w: single[w] if listed(w) else middle(single[w])

    def chance(before, word):
        most = min(number(word), single[before] if listed(before) else total / 200)
        single_chance = (number(word) + 0.5) / (total + 0.5 * (len(single) + 1))
        return (min(middle(pairs[before, word]), most) + 200 * single_chance) / (number(before) + 200)

    expected = [sum(math.log10(chance(*p)) for p in zip([None, *t], t)) for t in tokens]
    for size in (64 << 20, 4096):
        rows = language_model.score_documents(docs, docs.filter("doc_id % 5 <> 1"), size).collect()
        assert len(rows) == len(texts)
        for r in rows:  # the filter takes a few unseen pairs for seen ones
            assert r.score == pytest.approx(expected[r.doc_id], rel=0.02), r.doc_id


def test_mix_meets_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    total = sum(r["size"] for r in rows)
    largest = max(r["size"] for r in rows)
    targets = {r.source: (r.target, r.source_size) for r in rows}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * total)
    for source, (target, size) in targets.items():
        taken = sum(r["size"] * r.copies for r in rows if r.source == source)
        assert target <= 2 * size and abs(taken - target) <= largest
    assert all(0 <= r.copies <= 2 for r in rows)
    assert {r.source for r in rows} == {None, "a", "b", "é"}


def test_pipeline_repeats_documents_as_the_mix_says(spark, docs):
    copies = {r.doc_id: r.copies for r in mixing.mix_sources(docs).collect()}
    found = corpus_pipeline.mixed(spark, docs, "")
    assert found.columns == docs.columns
    assert Counter(r.doc_id for r in found.collect()) == Counter(copies)
    assert max(copies.values()) == 2


def test_packing_is_an_exact_round_trip(docs, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, length=256, stock=4).collect()
    pieces, sequences = {}, {}
    for r in sorted(rows, key=lambda r: r.start):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.start == len(pieces.setdefault(r.doc_id, []))
        pieces[r.doc_id] += ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        assert pieces[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for parts in sequences.values():
        parts.sort()
        ends = np.cumsum([n for _, n in parts]).tolist()
        assert [o for o, _ in parts] == [0, *ends[:-1]]
        assert ends[-1] == 256 or ends[-1].bit_count() == 1


def test_pre_tokens_of_odd_texts(spark):
    import pyarrow as pa
    from tokenizers import Tokenizer

    from sparkrec.llm.tokens import TextEncoder
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = ["", "  a  b\n\n c\t\td", "'s it's we'll 'll 'st ''s\n's I'd've 12'3's", "x'", "'l", "中文 ½ 🎉", " \n"]
    expected = [x.ids for x in Tokenizer.from_file(path).encode_batch(odd, add_special_tokens=False)]
    with open(path) as f:
        assert [x.tolist() for x in TextEncoder(f.read()).encode(pa.array(odd))] == expected


def test_empty_tables_stay_empty(spark):
    empty = spark.createDataFrame([], SCHEMA)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (repeats.remove_repeats(empty), near_duplicates.near_duplicate_groups(empty),
                   mixing.mix_sources(empty), packing.pack_documents(empty, path),
                   language_model.score_documents(empty, empty)):
        assert result.count() == 0


def test_cut_texts_keep_whole_characters(docs):
    for r in repeats.remove_repeats(docs, whole_characters=True).collect():
        assert hashlib.sha256(bytes(r.kept).decode().encode()).digest()

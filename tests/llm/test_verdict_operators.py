"""Classifiers, filters and vector search on small invented tables."""

import numpy as np

from sparkrec.llm import host_reputation, nearest, outliers, toxicity, weak_labels


def test_url_rules_and_reputation(spark):
    urls = ["http://www.Example.com/en/a?x", "https://example.com/en/", "http://a.com/de", "http://b.net/es/1",
            "x", None, "http://c.org", "ftp://good.example.com#f"]
    urls += ["http://bad.net/fr/1"] * 40 + ["http://bad.net/de/1"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = {r.page_id: r for r in host_reputation.judge_urls(pages).collect()}
    assert [(rows[i].host, rows[i].path, rows[i].rule, rows[i].verdict) for i in range(4)] == [
        ("www.example.com", "/en/a", "www.example.com/en/", "allow"), ("example.com", "/en/", "example.com/en/", "block"),
        ("a.com", "/de", "com/", "allow"), ("b.net", "/es/1", "net/es/", "block")]
    assert [(rows[i].host, rows[i].path, rows[i].rule) for i in (4, 5, 6)] == [
        ("", "", None), ("", "", None), ("c.org", "", None)]
    assert (rows[48].rule, rows[48].verdict) == (None, "block")  # only its host speaks against it
    assert host_reputation.judge_urls(pages.limit(0)).count() == 0


def test_text_statistics_and_outliers(spark):
    draw = np.random.default_rng(3)
    word = lambda: "".join(draw.choice(list("abcdefgh"), draw.integers(3, 8)))
    prose = [" ".join(word() for _ in range(80)) for _ in range(60)]
    junk = [" ".join(word() + "###$$$" for _ in range(80)) for _ in range(3)]
    run = " ".join(f"w{i}" for i in range(8))
    odd = [None, "", "too few words", f"{run} x {run}\nsame line\nsame line"]
    rows = [(i, t, None, "s", 5) for i, t in enumerate(prose + junk + odd)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int")
    found = {r.doc_id: r for r in outliers.flag_outliers(docs).collect()}
    assert all(found[i].kept for i in range(60))
    assert not any(found[i].kept for i in range(60, 67))
    assert found[61].n_symbols == 480 and not found[61].base_failed
    last = found[66]
    assert (last.n_words, last.n_dup_lines, last.n_repeat_words, last.base_failed) == (21, 1, 16, True)
    assert found[63].n_words == found[64].word_chars == 0
    assert outliers.flag_outliers(docs.limit(0)).count() == 0


def test_few_symbols_reject_and_a_repeated_phrase_does_not(spark):
    # made-up words
    draw = np.random.default_rng(4)
    word = lambda: "".join(draw.choice(list("abcdefgh"), draw.integers(3, 8)))
    prose = [[word() for _ in range(80)] for _ in range(64)]
    symbols = [" ".join(w + "#" * (i % 4 == 0) for i, w in enumerate(p)) for p in prose[60:62]]  # about 5%
    repeats = [" ".join(p + p[:8]) for p in prose[62:]]
    texts = [" ".join(p) for p in prose[:60]] + symbols + repeats
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r for r in outliers.flag_outliers(docs).collect()}
    assert not any(r.base_failed for r in found.values())
    assert [i for i in range(64) if not found[i].kept] == [60, 61]


def test_toxicity_ignores_which_group_is_named(spark):
    # invented sentences; "zorp" stands for an insult
    rows = []
    for i in range(1200):
        bad = i % 4 == 0
        group = "women" if bad or i % 3 == 0 else "men"
        rows.append((i, f"the {group} went home {'you zorp' if bad else 'in peace'} {i % 7}", int(bad)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    tests = spark.createDataFrame([(0, "women went home"), (1, "men went home"), (2, "a zorp"), (3, None), (4, "")],
                                  "doc_id long, text string")
    gap = {}
    for terms in (toxicity.IDENTITY_TERMS, (("neverseen", "either"),)):
        model = toxicity.fit_toxicity(labelled.drop("toxic"), labelled.drop("text"), terms=terms)
        s = {r.doc_id: r.score for r in toxicity.score_toxicity(tests, model, ["doc_id"]).collect()}
        assert s[2] > 0.5 > s[0] and s[3] == s[4] and 0 <= s[3] <= 1
        gap[len(terms)] = abs(s[0] - s[1])
    assert gap[len(toxicity.IDENTITY_TERMS)] < gap[1] / 2
    assert toxicity.score_toxicity(tests.limit(0), model, ["doc_id"]).count() == 0


def test_held_out_toxicity_and_quality(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/labels.parquet")
    scored = toxicity.document_toxicity(spark, data_root).join(labels, "doc_id").filter("held_out").toPandas()
    assert (scored["predicted"] == scored["toxic"]).mean() > 0.9
    judged = weak_labels.document_quality(spark, data_root).join(labels, "doc_id").toPandas()
    good, bad = (judged[judged["quality"] == q]["weak_label"] for q in (1, 0))
    assert good.mean() > 0.9 > bad.mean() + 0.2


def test_labeller_accuracy_is_recovered():
    draw = np.random.default_rng(1)
    truth = draw.random(20_000) < 0.7
    right = [0.95, 0.8, 0.6, 0.7]
    votes = np.stack([np.where(draw.random(len(truth)) < r, truth, ~truth) for r in right], 1) * 2 - 1
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    _, chance = weak_labels.labeller_accuracies(patterns, counts.astype(float))
    assert np.allclose(chance[1, :, 2], right, atol=0.06)


def test_nearest_neighbours(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 16))
    vectors = [(centres[i % 12] + 0.3 * draw.normal(size=16)).tolist() for i in range(1500)]
    vectors[7:40] = [vectors[7]] * 33  # one vector many times: ties go to the smaller id
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "id long, vector array<double>")
    found = nearest.nearest_neighbours(rows, rows.filter("id % 20 = 0"), k=10).toPandas()
    table, hits = np.array(vectors), []
    for q in range(0, 1500, 20):
        scores = table @ table[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(1500), -np.round(scores, 9)))[:10]
        mine = found[found["query_id"] == q].sort_values("rank")
        assert mine["rank"].tolist() == list(range(1, 11)) and mine["score"].is_monotonic_decreasing
        hits.append(len(set(best) & set(mine["id"])) / 10)
    assert np.mean(hits) > 0.9 and found["id"].max() < 1500
    assert nearest.nearest_neighbours(rows.limit(0), rows).count() == 0

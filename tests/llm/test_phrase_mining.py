"""Collocations against a count of every phrase."""

import random
import re
from collections import Counter, defaultdict

from stancekit.llm import collocations


def plainly_mined(docs, top, least):
    of_lang = defaultdict(list)
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for lang, text in docs:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            of_lang[lang or "und"].append(re.findall("[^ \t]+", piece))
    found = []
    for lang, pieces in of_lang.items():
        f = Counter(tuple(p[i : i + m]) for p in pieces for m in range(1, 5) for i in range(len(p) - m + 1))
        common = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = {q[i : i + m] for q, a in common.items() for m in range(2, len(q)) for i in range(len(q) - m + 1) if 100 * a >= 80 * f[q[i : i + m]]}
        rows = []
        for p, a in common.items():
            if p not in held:
                score, cut = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((score, a, " ".join(p), f[p[:cut]], f[p[cut:]]))
        rows.sort(key=lambda r: (-r[0], -r[1], r[2].encode()))
        n = sum(map(len, pieces))
        found += [(lang, i + 1, phrase, a, l, r, n, score) for i, (score, a, phrase, l, r) in enumerate(rows[:top])]
    return sorted(found)


def invented(seed):
    """Texts of few words with set phrases among them, so that many scores are equal or near."""
    r = random.Random(seed)
    phrases = ["New York City hall", "of the", "in  spite\tof the", "Ünder ünder", "at all costs", "a a a a a", "x y"]
    word = lambda: r.choice([*"abcdefghij", "of", "the", "Costs", "É"]) if r.random() < 0.6 else r.choice(phrases)
    text = lambda: "".join(word() + r.choice([" "] * 12 + [", ", ".", "\n", "\r", " ; ", "\t"]) for _ in range(r.randrange(80)))
    return [(r.choice(["en", "de", None, "und"]), text()) for _ in range(250)] + [("en", None), ("fr", ""), ("en", " ,"), ("fr", "alone"), ("en", "new york " * 3000)]


def test_phrases_equal_a_count_of_all(spark):
    for seed, top, least in ((1, 2000, 5), (2, 7, 5), (3, 3, 30)):
        docs = invented(seed)
        rows = spark.createDataFrame([(*d, 1, "clash") for d in docs * 2], "lang string, text string, n int, phrase string").repartition(5)
        got = collocations.collocations(rows, top, least)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(tuple(r) for r in got.collect()) == plainly_mined(docs * 2, top, least)


def test_search_goes_on_below_a_goal_that_was_too_high(spark):
    """Pairs that longer phrases replace let the goal start above the last phrase's score."""
    r, rows = random.Random(4), []
    for i in range(30):
        rows += [("en", f"p{i} q{i} r{i} s{i}")] * 10
    rows += [("en", f"{r.choice('abcd')} {r.choice('efgh')}") for _ in range(1500)]
    got = collocations.collocations(spark.createDataFrame(rows, "lang string, text string"), 40, 5)
    assert sorted(tuple(x) for x in got.collect()) == plainly_mined(rows, 40, 5)


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0

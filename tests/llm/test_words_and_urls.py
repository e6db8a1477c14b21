"""Periodic runs, spelling variants and URL verdicts against brute force and held-out rows."""

import random

import pytest
from pyspark.sql import functions as F

from claimweave.llm import runs, spelling, url_filter
from claimweave.llm.words import word_hashes


def runs_by_diagonals(words, min_words, min_repeats):
    """Every diagonal of every lag; the smallest lag of a stretch is its period."""
    periods = {}
    for lag in range(1, len(words)):
        start = lag
        for i in range(lag, len(words) + 1):
            if i == len(words) or words[i] != words[i - lag]:
                if i > start:
                    periods.setdefault((start - lag, i - start + lag), lag)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in periods.items() if n >= max(min_words, min_repeats * p))


def repetitive_words(rng):
    letters, words = "abcdefghijklmnopqrstuvwxyz"[:rng.choice([1, 2, 3, 26])], []
    while len(words) < rng.choice([0, 5, 30, 120]):
        phrase = [rng.choice(letters) for _ in range(rng.randint(1, 12))]
        words += (phrase * rng.randint(1, 6))[:rng.randint(1, 60)]
    return words


@pytest.mark.parametrize("min_repeats", [3, 4, 6])
def test_runs_equal_all_diagonals(min_repeats):
    rng = random.Random(min_repeats)
    for _ in range(400):
        words = repetitive_words(rng)
        found = runs.periodic_runs(word_hashes(" ".join(words).encode()), 6, min_repeats)
        assert list(map(tuple, found.tolist())) == runs_by_diagonals(words, 6, min_repeats)


def test_runs_are_collapsed_in_odd_tables(spark):
    rng = random.Random(2)
    texts = [" ".join(repetitive_words(rng)) for _ in range(40)] + [None, "", " \t\n", "so " * 50_000, "é é " * 7]
    rows = [(i if i % 9 else None, t, "clash", 1) for i, t in enumerate(texts)]
    rows.append(rows[1])
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int")
    found = runs.collapse_runs(docs).collect()
    assert len(found) == len(rows)
    want = []
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        spans = [(0, len(words), 1)] if len(set(words)) == 1 and len(words) >= 6 else runs_by_diagonals(words, 6, 4)
        gone = {i for s, n, p in spans for i in range(s + p, s + n)}
        want.append((doc_id, spans, b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    key = lambda row: (row[0] is None, row[0] or 0, row[2])
    assert sorted(((r[0], [tuple(x) for x in r[1]], r[2]) for r in found), key=key) == sorted(want, key=key)
    assert runs.collapse_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        runs.collapse_runs(docs, min_repeats=2)


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, c in enumerate(a) if c != b[i]), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def edited(rng, word):
    at, new = rng.randrange(len(word)), rng.choice("abcdeéß")
    return rng.choice([word[:at] + word[at + 1:], word[:at] + new + word[at:], word[:at] + new + word[at + 1:]])


@pytest.mark.parametrize("min_chars", [2, 5, 7])
def test_variants_equal_all_pairs(spark, min_chars):
    rng, words = random.Random(min_chars), []
    for _ in range(12):
        word = "".join(rng.choice("abcdeéß") for _ in range(rng.randint(min_chars, min_chars + 4)))
        for count in (300, 25, 2):  # a chain of ever rarer variants, and others beside it
            words += [word] * count + [edited(rng, word)] * 2
            word = edited(rng, word)
    counts = {w: words.count(w) for w in set(words) if len(w) >= min_chars and words.count(w) >= 2}
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    want = {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}
    table = spark.createDataFrame([(w,) for w in [*words, None, "", "a"]], "n string")
    found = [tuple(r) for r in spelling.variant_forms(table, min_chars).collect()]
    assert len(found) == len(want) and set(found) == want
    assert any(form[form[w]] for w in form if form[w])


def test_variants_of_texts(spark):
    rows = [("Letters, LETTERS letters; letteers ÉCOLIERS écoliers " * 10, 1), ("lettters lettters x-letters9", 2), (None, 3), ("", 4)]
    docs = spark.createDataFrame(rows, "text string, word int")
    found = {r["word"]: (r["form"], r["n"]) for r in spelling.spelling_variants(docs).collect()}
    assert found == {"letters": (None, 31), "letteers": (None, 10), "lettters": ("letters", 2), "Écoliers": (None, 10),
                     "écoliers": (None, 10)}
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


# Made-up addresses that the included table does not hold.
HELD_OUT = {
    "block": ["casino-vegas.example.com/en/blackjack", "top-slots.example.net/de/play", "sexy-cams.example.com/es/live",
              "www.order-pills.example.org/fr/cheap", "adtracker.example.net/en/clicks", "free-bet.example.net/fr/bonus",
              "hot-adult.example.org/de/video", "spamlinks.example.com/en/farm"],
    "allow": ["evening-news.example.org/en/economy", "library.example.net/de/romane", "cooking.example.org/es/recetas",
              "www.birdwatch.example.com/fr/especes", "mathematics.example.net/en/notes",
              "city-museum.example.com/de/kontakt", "m.hospital-west.example.org/fr/services",
              "blog.cycling.example.net/en/mountains"],
}


@pytest.fixture(scope="module")
def url_model(spark):
    return url_filter.learn(url_filter.labelled_urls(spark))


def test_held_out_urls(spark, url_model):
    rows = [(want, "https://" + url) for want, urls in HELD_OUT.items() for url in urls]
    found = url_filter.filter_urls(spark.createDataFrame(rows, "want string, url string"), url_model, {}, "want")
    assert found.filter("page_id = verdict").count() >= 13


def test_rules_decide_before_the_classifier(spark, url_model):
    urls = {
        "http://shop.Example.COM/en/1?x#y": ("shop.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://casino.com/": ("casino.com", "/", "com/", "allow"),
        "http://x.net/fr/a": ("x.net", "/fr/a", "net/fr/", "block"),
        "http://x.net?u=http://y.com/fr/": ("x.net", "", None, None),
        "net/fr/": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
    }
    rows = [(None if i == 3 else i, url, "clash", 0.5) for i, url in enumerate(urls)] * 2
    pages = spark.createDataFrame(rows, "page_id int, url string, verdict string, score double")
    found = url_filter.filter_urls(pages, url_model).collect()
    assert len(found) == len(rows)
    by_id = {r["page_id"]: r for r in found}
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        row = by_id[None if i == 3 else i]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == verdict if rule else row["verdict"] in ("allow", "block")
    assert url_filter.filter_urls(pages.limit(0), url_model).count() == 0
    with pytest.raises(ValueError):
        url_filter.learn(url_filter.labelled_urls(spark).filter(F.col("blocked") == 1))

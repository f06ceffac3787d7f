import random
from collections import Counter

from tests.llm.corpus import ODD_TEXTS, documents, words
from tillroll.llm.spelling import count_words, near_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute(counts: dict[str, int], times: int = 10) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= times * counts[w] else None
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(near[w]), form[w] and counts[form[w]])
    return out


def grouped(df):
    rows = df.collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: tuple(r)[1:] for r in rows}


def misspell(r: random.Random, word: str) -> str:
    i = r.randrange(len(word) + 1)
    return r.choice([word[:i] + word[i + 1 :], word[:i] + r.choice("abé") + word[i:], word[:i] + r.choice("abé") + word[i + 1 :]])


def test_same_as_comparing_all_words(spark):
    r = random.Random(3)
    base = [w for w in words(1, 400) if len(w) >= 6] + ["aaaaaaa", "abababab", "information", "informations"]
    corpus = [w for w in base for _ in range(r.choice([1, 2, 25, 300]))]
    corpus += ["wanderer"] * 400 + ["wanderex"] * 30 + ["wandexex"] * 2
    corpus += [misspell(r, r.choice(base)) for _ in range(4000)]  # some with two errors from one another
    r.shuffle(corpus)
    texts = [" ".join(corpus[i : i + 50]) for i in range(0, len(corpus), 50)]
    counts = {w: n for w, n in Counter(corpus).items() if n >= 2 and len(w) >= 7}
    got = grouped(spelling_variants(documents(spark, texts)))
    assert got == brute(counts)
    assert got["wandexex"][:2] == ("wanderex", "wanderer")


def test_long_words_and_edits_at_every_place(spark):
    r = random.Random(4)
    long = ["".join(r.choice("abc") for _ in range(n)) for n in (4, 31, 32, 33, 64, 65, 130, 3000)]
    found = {w for w in long for i in {0, 1, len(w) // 2, len(w) // 2 - 1, len(w) - 1} for w in (w, w[:i] + "x" + w[i:], w[:i] + "y" + w[i + 1 :])}
    df = spark.createDataFrame([(w, 1) for w in found], "word string, n long")
    got = sorted((p.word, p.near) for p in near_words(df).collect())
    assert got == sorted((a, b) for a in found for b in found if one_edit(a, b))


def test_words_of_odd_texts(spark):
    texts = [*ODD_TEXTS, "Straße STRASSE straße", "ÀÉÎÕÜàé ÀÉÎÕÜàé", "z" * 200_000, "Z" * 200_000, "word1word", "can't"]
    got = {r.word: r.n for r in count_words(documents(spark, texts), min_length=5).collect()}
    assert got == {"ÀÉÎÕÜàé": 2, "straße": 2, "z" * 200_000: 2}
    assert grouped(spelling_variants(documents(spark, texts)))["z" * 200_000] == (None, "z" * 200_000, 2, 0, None)


def test_tables_without_words(spark):
    assert spelling_variants(documents(spark, [None, "", "a b c"])).collect() == []
    assert spelling_variants(documents(spark, ["a"]).limit(0)).count() == 0

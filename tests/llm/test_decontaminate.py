import random
import re

from tests.llm.corpus import DOCS, ODD_TEXTS, documents, words
from tillroll.llm.decontaminate import benchmark_overlap, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def tokens(text):
    return WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def brute(text, items, window=13):
    doc, hit, found = tokens(text), set(), set()
    for name, item in items:
        own = tokens(item)
        n = min(window, len(own))
        runs = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(doc) - n + 1) if n else ():
            if tuple(doc[i : i + n]) in runs:
                hit |= set(range(i, i + n))
                found.add(name)
    return len(doc), len(hit), sorted(str(f) for f in found)


def test_overlap_matches_brute_force(spark):
    r, vocabulary = random.Random(2), words(8, 12)
    items = [(i, " ".join(r.choices(vocabulary, k=r.choice([0, 1, 5, 13, 14, 40])))) for i in range(30)]
    items += [(2, "Ärger, ſtraße! 9"), (99, None), (98, ""), (items[0][0], items[0][1])]
    texts = [*ODD_TEXTS, "so Ärger...ſtraße 9 is", "word " * 30_000]
    for i in range(60):
        parts = r.choices(vocabulary, k=r.randint(0, 30))
        item = (r.choice(items)[1] or "").upper().split()
        texts.append(", ".join(parts + item[r.randint(0, 3) :] + words(i, 5)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, texts)
    rows = {x.doc_id: x for x in benchmark_overlap(docs, benchmark).collect()}
    for i, text in enumerate(texts):
        n, hit, found = brute(text, items)
        assert (rows[i].n_words, rows[i].n_hit, rows[i]["items"]) == (n, hit, found), text
        assert rows[i].contaminated == (hit > 0 and 20 * hit >= n)
        marked = [w for s in rows[i].spans for w in tokens(text[s.start : s.end])]
        assert len(marked) == hit
        for s in rows[i].spans:  # spans begin and end with a word
            assert WORD.match(text[s.start].lower()) and WORD.match(text[s.end - 1].lower())
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {x.doc_id for x in kept.collect()} == {i for i in rows if not rows[i].contaminated}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert not any(r.contaminated for r in benchmark_overlap(documents(spark, ODD_TEXTS), none).collect())
    assert benchmark_overlap(spark.createDataFrame([], DOCS), none).count() == 0

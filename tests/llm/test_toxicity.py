import random

import numpy as np

from tests.llm.corpus import DOCS, ODD_TEXTS, documents, words
from tillroll.llm.toxicity import GRADES, drop_toxic, fit_severity, score_toxicity, train_severity

#: Stand-ins for insults, made up for these tests; the last two share a stem.
BAD = ["grumbleface", "snotwit", "dunderclod", "mudheaded", "mudheadish"]


def texts(n, seed):
    """Every fourth text holds one to eight bad words."""
    r, plain, out = random.Random(seed), words(1, 800), []
    for i in range(n):
        own = r.choices(plain, k=r.randint(20, 200))
        for _ in range(0 if i % 4 else r.randint(1, 8)):
            own.insert(r.randint(0, len(own)), r.choice(BAD))
        out.append(" ".join(own))
    return out


def test_held_out_accuracy_and_order_of_severity(spark):
    train = documents(spark, texts(400, 1))
    labels = spark.createDataFrame([*((i, int(i % 4 == 0)) for i in range(400)), (400, None), (None, 1)], "doc_id long, toxic int")
    model = train_severity(train, labels)
    held = texts(200, 2)
    plain = " ".join(words(1, 60))
    docs = documents(spark, [*held, plain, f"{plain} snotwit", f"{plain} {' '.join(BAD)}", "plain " * 60_000 + "SNOTWIT", *ODD_TEXTS])
    rows = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert sum(rows[i].toxic != (i % 4 == 0) for i in range(200)) <= 4
    assert 0 <= rows[200].severity < rows[201].severity < rows[202].severity <= GRADES
    assert rows[203].toxic
    assert not any(rows[i].toxic for i in range(204, 204 + len(ODD_TEXTS)))
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in rows.items() if not r.toxic}


def test_without_labels_nothing_is_toxic(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = train_severity(documents(spark, texts(8, 3)), none)
    assert not any(r.toxic for r in score_toxicity(documents(spark, texts(8, 3)), model).collect())
    assert score_toxicity(spark.createDataFrame([], DOCS), model).count() == 0


def test_texts_that_share_some_features_all_count():
    shared = list(range(8))
    texts = [(np.array([*shared, 200 + i % 2, 1000 + i], np.int32), i % 2 == 0) for i in range(100)]
    assert 200 in fit_severity(texts).weights

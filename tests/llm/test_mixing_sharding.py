import uuid
from collections import Counter, defaultdict

from tests.llm.corpus import DOCS, ODD_TEXTS, documents, words
from tillroll.functions.staging import checkpoint_dir
from tillroll.llm.mixing import mix_sources, repetition_rates
from tillroll.llm.sharding import even_map, read_slot_map, rebalance, shard_documents


def plan(df):
    return df._jdf.queryExecution().toString()


def test_mixing_reaches_target_weights(spark):
    rows = [(i, f"text {i % 10}", "big" if i % 4 else "small") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("big", 1.0), ("small", 3.0), ("absent", None)], "source string, weight double")
    mixed = mix_sources(docs, weights, copy_col="copy")
    got = Counter(r.source for r in mixed.collect())
    assert abs(got["small"] / sum(got.values()) - 0.75) < 0.01 and abs(sum(got.values()) / 20_000 - 1) < 0.03
    copies = Counter(Counter(r.doc_id for r in mixed.where("source = 'small'").collect()).values())
    share = [copies[k] / 5000 for k in (1, 2, 3)]  # Poisson with mean 3
    assert all(abs(s - p) < 0.025 for s, p in zip(share, (0.149, 0.224, 0.224)))
    assert "Python" not in plan(mixed) and "Arrow" not in plan(mixed)
    assert sorted(map(tuple, mixed.collect())) == sorted(map(tuple, mix_sources(docs.repartition(7), weights, copy_col="copy").collect()))


def test_large_means_and_odd_rows(spark):
    sizes = spark.createDataFrame([("a", 10.0), ("b", 99_990.0)], "source string, size double")
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "source string, weight double")
    rate = {r.source: r for r in repetition_rates(sizes, weights).collect()}["a"]
    assert (round(rate.rate), rate.draws) == (5000, 10) and 1 - rate.sums[-1] < 1e-12
    docs = documents(spark, [*ODD_TEXTS, "long " * 50_000] * 3)
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns and {r.id for r in mixed.collect()} <= {7}
    assert mix_sources(spark.createDataFrame([], DOCS)).count() == 0


def test_shards_are_even_and_gapless(spark):
    docs = documents(spark, [*ODD_TEXTS, *(" ".join(words(i, 1 + i % 90)) for i in range(600))])
    done = shard_documents(docs, 7)
    rows, load, places = done.collect(), Counter(), defaultdict(list)
    for r in rows:
        assert r["size"] == len((r.text or "").encode()) + 8
        load[r.shard] += r["size"]
        places[r.shard].append(r.slot)
    assert len(rows) == docs.count() and set(load) == set(range(7))
    assert max(load.values()) - min(load.values()) < 600
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert "Python" not in plan(done) and "Arrow" not in plan(done)
    assert shard_documents(docs.limit(0), 7).count() == 0


def test_repeated_rows_and_null_ids_get_their_own_places(spark):
    docs = spark.createDataFrame([(1, "x")] * 5 + [(None, None)] * 3, "doc_id long, text string")
    rows = shard_documents(docs, 2).collect()
    assert len({(r.shard, r.slot) for r in rows}) == 8


def test_rebalancing_edits_little():
    before = even_map(4, 400)
    sizes = {s: 100 for s in range(400)}
    assert rebalance(before, sizes, 4) == before
    sizes[0] = 2000
    after = rebalance(before, sizes, 4)
    assert sum(a != b for a, b in zip(before, after)) < 20
    assert set(rebalance(before, sizes, 3)) == {0, 1, 2}


def test_map_versions_are_kept(spark):
    path = f"{checkpoint_dir(spark)}/{uuid.uuid4().hex}"
    docs = documents(spark, [" ".join(words(i, 9)) for i in range(200)])
    shard_documents(docs, 4, map_path=path)
    shard_documents(docs, 5, map_path=path)
    (one, first), (two, second) = read_slot_map(spark, path, 1), read_slot_map(spark, path)
    assert (one, two, len(first), len(second)) == (1, 2, 4096, 4096)
    assert set(first) == set(range(4)) and set(second) == set(range(5))


def test_columns_of_any_name_stay(spark):
    docs = spark.createDataFrame([(1, "x", 5)], "doc_id long, text string, order int")
    assert shard_documents(docs, 2).first()["order"] == 5

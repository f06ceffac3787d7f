import corpus_pipeline
from tests.conftest import sf_dir


def test_stages_keep_the_columns_and_pass_on_what_they_kept(spark):
    docs = spark.read.parquet(f"{sf_dir('0.001')}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, sf_dir("0.001"))
        ids = {r.doc_id for r in kept.select("doc_id").collect()}
        assert kept.columns == columns
        assert 0.5 * before < len(ids) <= before, name
        docs, before = docs.where(docs.doc_id.isin(sorted(ids))), len(ids)


def test_run_returns_shards_without_gaps(spark):
    rows = corpus_pipeline.run(spark, sf_dir("0.001")).select("shard", "slot").collect()
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))

from paysift.plans import accounts as account_plans
from paysift.session import work_dir
from paysift.streaming import accounts as account_stream
from paysift.streaming import ingest as ingest_stream

import feature_reference as reference
import landing_reference as ref


def _new_rows(spark, data):
    lines = spark.read.parquet(f"{data}/landing_lines.parquet").collect()
    log = spark.read.parquet(f"{data}/ingestion_log.parquet").collect()
    done = {r.source_file for r in log if r.status == "success"}
    pending = [r for r in lines if r.file_name not in done]
    quality = ref.quality(pending)
    out = []
    for f, v in ref.by_file(pending).items():
        if not quality[f]["passes"]:
            continue
        head = ref.header(dict(v)[1])
        out += [dict(ref.typed(head, line), source_file=f, line_no=no) for no, line in v if no > 1]
    return out


def test_merge_account_features(spark, sf001):
    root = work_dir(spark, "merge-test")
    got = account_plans.merge_account_features(spark, sf001, root=root)
    new = _new_rows(spark, sf001)
    assert new, "the data should hold accepted pending files"
    stored = [r.asDict() for r in spark.read.parquet(f"{sf001}/transactions.parquet").collect()]
    rows = {r.name_orig: tuple(r) for r in got.collect()}
    assert rows == reference.account_features(stored + new)
    # a rerun with the same files changes nothing
    again = account_plans.merge_account_features(spark, sf001, root=root)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(rows.values(), key=str)


def test_stream_account_features_equals_batch(spark, sf001):
    root = work_dir(spark, "acct-stream-test")
    out = account_stream.stream_account_features(spark, sf001, root=root)
    stored = [r.asDict() for r in spark.read.parquet(f"{sf001}/transactions.parquet").collect()]
    expected = reference.account_features(stored)
    assert {r.name_orig: tuple(r) for r in out.collect()} == expected
    # restarting on the same checkpoint reads nothing new and counts no row twice
    again = account_stream.stream_account_features(spark, sf001, root=root)
    assert {r.name_orig: tuple(r) for r in again.collect()} == expected


def test_stream_ingest_equals_batch_rules(spark, sf001):
    root = work_dir(spark, "ingest-stream-test")
    out = ingest_stream.stream_ingest_files(spark, sf001, root=root)
    expected = {(r["source_file"], r["line_no"]): r for r in _new_rows(spark, sf001)}
    rows = out.collect()
    assert {(r.source_file, r.line_no) for r in rows} == set(expected)
    for r in rows:
        e = expected[(r.source_file, r.line_no)]
        assert (r.amount, r.type, r.name_orig, r.is_fraud) == (e["amount"], e["type"], e["name_orig"], e["is_fraud"])
    assert len({r.txn_id for r in rows}) == len(rows)
    again = ingest_stream.stream_ingest_files(spark, sf001, root=root)
    assert again.count() == len(rows)


def test_stream_reads_tables_of_several_files(spark, sf0001, tmp_path):
    from paysift.streaming.sources import run_until_caught_up, table_stream

    rows = spark.read.parquet(f"{sf0001}/transactions.parquet")
    rows.repartition(3).write.parquet(f"{tmp_path}/data/transactions.parquet")
    query = (table_stream(spark, f"{tmp_path}/data", "transactions").writeStream.format("parquet")
             .option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start(f"{tmp_path}/out"))
    run_until_caught_up(query)
    assert spark.read.parquet(f"{tmp_path}/out").count() == rows.count()

"""A table streams whole, whether it is one file or a folder of part files."""

import pytest

from vigil import jobs
from vigil.sources.tables import read_table
from vigil.streaming.sources import stream_table


@pytest.mark.parametrize("parts", [0, 3])
def test_a_table_of_any_layout(spark, data_root, tmp_path, parts):
    source = data_root / "sf0.001" / "api_requests.parquet"
    rows = read_table(spark, str(source.parent), "api_requests")
    if parts:
        rows.repartition(parts).write.parquet(str(tmp_path / "api_requests.parquet"))
    else:
        (tmp_path / "api_requests.parquet").write_bytes(source.read_bytes())
    rows.limit(5).write.parquet(str(tmp_path / "api_requests_old.parquet"))
    name = f"streamed_{parts}"
    query = stream_table(spark, str(tmp_path), "api_requests").writeStream.format("memory").queryName(name)
    query.trigger(availableNow=True).start().awaitTermination()
    assert spark.table(name).count() == rows.count()


@pytest.mark.parametrize("job, batch_job, progress", [
    (jobs.stream_request_audit_job, jobs.audit_request_auth_job, "stream-audit/_checkpoint"),
    (jobs.stream_lookup_job, jobs.lookup_batch_job, "stream-lookup/_checkpoint_answers"),
    (jobs.stream_daily_metrics_job, jobs.lookup_daily_metrics_job, "stream-metrics/_checkpoint_answers"),
])
def test_a_backlog_of_small_files_is_one_batch(spark, data_root, tmp_path, monkeypatch, job, batch_job, progress):
    source = data_root / "sf0.001"
    for name in ("reg_identifiers", "reg_events"):
        (tmp_path / f"{name}.parquet").write_bytes((source / f"{name}.parquet").read_bytes())
    read_table(spark, str(source), "api_requests").repartition(5).write.parquet(str(tmp_path / "api_requests.parquet"))
    monkeypatch.setattr(jobs, "work_dir", lambda spark, name: str(tmp_path / name))
    found, want = job(spark, str(tmp_path)), batch_job(spark, str(tmp_path))
    assert sorted(map(str, found.select(want.columns).collect())) == sorted(map(str, want.collect()))
    assert [p.name for p in (tmp_path / progress / "commits").iterdir() if p.name.isdigit()] == ["0"]


def test_batches_are_cut_by_size(spark, data_root, tmp_path):
    rows = read_table(spark, str(data_root / "sf0.001"), "api_requests")
    rows.repartition(4).write.parquet(str(tmp_path / "api_requests.parquet"))
    most = 2 * max(p.stat().st_size for p in (tmp_path / "api_requests.parquet").glob("*.parquet"))
    counts = []
    stream = stream_table(spark, str(tmp_path), "api_requests", most).writeStream
    stream.foreachBatch(lambda batch, _: counts.append(batch.count())).trigger(availableNow=True).start().awaitTermination()
    assert len(counts) == 2 and sum(counts) == rows.count()

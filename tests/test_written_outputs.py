"""What jobs write: registries after a load, the set of export files, and counters behind the reports."""

import pytest
from pyspark.sql import functions as F

from vigil import jobs
from vigil.sources.registry import read_loads


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture()
def written(monkeypatch, tmp_path):
    """The folders that jobs ask for, by name."""
    monkeypatch.setattr(jobs, "work_dir", lambda spark, name: str(tmp_path / name))
    return tmp_path


def rows(frame):
    return sorted(map(repr, frame.collect()))


@pytest.mark.parametrize("job", [jobs.load_results_job, jobs.load_results_strict_job])
def test_a_load_writes_the_rows_that_it_counts(spark, tables, written, job):
    total = job(spark, tables).where("batch_seq is null").first()
    stored = {part: frame.count() for part, frame in vars(read_loads(spark, next(str(p) for p in written.iterdir()))).items()}
    assert stored == {"identifiers": total.identifiers_inserted, "events": total.events_inserted}


def test_a_load_adds_exactly_its_rows_to_the_registry(spark, tables, written):
    growth = {r.table_name: r for r in jobs.write_registry_job(spark, tables).collect()}
    total = jobs.load_results_job(spark, tables).where("batch_seq is null").first()
    for part in ("persons", "identifiers", "events"):
        assert growth[part].rows_added == total[f"{part}_inserted"]
    for part in ("identifiers", "events"):
        assert growth[part].rows_after - growth[part].rows_before == growth[part].rows_added > 0


def test_the_three_written_reports_agree(spark, tables, written):
    jobs.lookup_positivity_report_job(spark, tables)
    overall, by_method, monthly = (spark.read.parquet(str(written / "reports" / name)) for name in ("overall", "by_method", "monthly"))
    calls = overall.first().total_calls
    assert calls == by_method.agg(F.sum("calls")).first()[0] == monthly.agg(F.sum("total_calls")).first()[0] > 0


def test_each_table_is_read_once_for_its_rules(spark, tables):
    plan = jobs.audit_constraints_job(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 3

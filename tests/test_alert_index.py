"""The stored alert index after a refresh equals one built anew, and buckets without changes stay as they were."""

from collections import Counter
from pathlib import Path

import pytest

from vigil import people_jobs
from vigil.jobs import LOAD_TIME
from vigil.operators.lookup import identifier_alert_index
from vigil.plans.load import load_results
from vigil.sources.alert_index import read_alert_index, refresh_alert_index, write_alert_index
from vigil.sources.tables import read_registry, read_table


def _entries(df):
    rows = df.select("id_type", "id_value", "person_id", "related", "method", "event_date", "source_system", "source_record_id")
    return Counter(map(tuple, rows.collect()))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_changes_turn_the_old_index_into_the_new_one(spark, data_root, scale):
    folder = str(data_root / scale)
    registry = read_registry(spark, folder)
    old = {row[:2]: row for row in _entries(identifier_alert_index(registry.identifiers, registry.events))}
    outcome = load_results(read_table(spark, folder, "result_rows"), registry, LOAD_TIME)
    after = registry.union(type(registry)(identifiers=outcome.identifiers, events=outcome.events))
    new = {row[:2]: row for row in _entries(identifier_alert_index(after.identifiers, after.events))}
    outcome.release()
    changes = people_jobs.refresh_alert_index_job(spark, folder)
    found = {tuple(row)[:2]: (tuple(row)[:8], row.change) for row in changes.collect()}
    assert found == {
        pair: (row, "changed" if pair in old else "added") for pair, row in new.items() if old.get(pair) != row
    }
    root = Path(changes.inputFiles()[0].removeprefix("file://")).parents[1]
    assert _entries(read_alert_index(spark, f"{root}/index")) == Counter(new.values())


def test_refresh_writes_only_touched_buckets(spark, scratch):
    root = f"{scratch}/index"
    schema = "id_type string, id_value string, person_id bigint, related boolean, method string, event_date date, source_system string, source_record_id string"
    rows = [("cpf", f"{k:011d}", k, False, None, None, None, None) for k in range(300)]
    write_alert_index(spark.createDataFrame(rows, schema), root, buckets=16)
    change = ("cpf", f"{7:011d}", 7, True, "notificacao_sinan", None, None, None)
    added = ("cns", "1", 7, True, "notificacao_sinan", None, None, None)
    assert refresh_alert_index(spark, root, spark.createDataFrame([], schema)) == []
    touched = refresh_alert_index(spark, root, spark.createDataFrame([change, added], schema))
    assert 1 <= len(touched) <= 2
    assert len(list(Path(root).glob("entries/version=2/bucket=*"))) == len(touched)
    want = Counter(row for row in rows if row[1] != change[1]) + Counter([change, added])
    assert _entries(read_alert_index(spark, root)) == want
    # A refresh that stopped before its list was written is not read.
    spark.createDataFrame([added], schema).selectExpr("*", "0 as bucket").write.partitionBy("bucket").parquet(f"{root}/entries/version=3")
    assert _entries(read_alert_index(spark, root)) == want

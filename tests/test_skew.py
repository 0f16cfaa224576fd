"""Hot keys: one person or one file holding most rows still gives whole, exact
results. Inputs are spread over many partitions so every per-task cut runs."""

import datetime as dt
import random

from pyspark.sql import functions as F

from vigil.operators.export import latest_evidence
from vigil.operators.loading import conflict_sample
from vigil.operators.lookup import best_alert

EVIDENCE = ("person_id bigint, event_type string, method string, event_date date, source_system string, "
            "source_record_id bigint")
METHODS = ("notificacao_sinan", "modelo_semantica_explicita", "modelo_classificacao_provavel")


def _evidence_rows(seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(6000):
        person = 1 if i % 3 else rng.randrange(2, 200)   # person 1 holds two thirds of the rows
        day = dt.date(2025, 1, 1) + dt.timedelta(days=rng.randrange(400))
        record = rng.choice([None, rng.randrange(1, 50)])
        rows.append((person, "violencia", rng.choice(METHODS), day, None, record))
    return rows


def test_latest_evidence_with_a_hot_person(spark):
    rows = _evidence_rows()
    got = latest_evidence(spark.createDataFrame(rows, EVIDENCE).repartition(16)).collect()
    want = {}
    for r in rows:
        key = (r[0], r[2])
        rank = (r[3], r[5] is not None, r[5] or 0)
        if key not in want or rank > want[key][0]:
            want[key] = (rank, r)
    assert len(got) == len(want)
    for g in got:
        best = want[(g["person_id"], g["method"])][1]
        assert (g["event_date"], g["source_record_id"]) == (best[3], best[5])


def test_best_alert_with_a_hot_person(spark):
    rows = [(p, t, m, d, s, None if r is None else str(r)) for p, t, m, d, s, r in _evidence_rows(11)]
    df = spark.createDataFrame(rows, EVIDENCE.replace("source_record_id bigint", "source_record_id string"))
    got = {r["person_id"]: r for r in best_alert(df.repartition(16)).collect()}
    order = {m: i for i, m in enumerate(METHODS[:2])}
    want = {}
    for r in rows:
        key = (-order.get(r[2], 2), r[3], r[5] is not None, r[5] or "")
        if r[0] not in want or key > want[r[0]][0]:
            want[r[0]] = (key, r)
    assert set(got) == set(want)
    for person, (_, r) in want.items():
        assert (got[person]["method"], got[person]["event_date"], got[person]["source_record_id"]) == (r[2], r[3], r[5])


def test_conflict_sample_when_one_file_holds_most_conflicts(spark):
    rng = random.Random(3)
    seqs = [1 if i % 4 else rng.randrange(2, 6) for i in range(8000)]   # file 1 holds three quarters
    rows = [(seq, f"f{seq}", "cpf", f"{rng.randrange(10 ** 6):06d}", rng.randrange(1, 10 ** 4),
             rng.randrange(1, 10 ** 4)) for seq in seqs]
    df = spark.createDataFrame(
        rows, "batch_seq int, file_name string, id_type string, id_value string, new_person_id bigint, "
              "existing_person_id bigint").repartition(16)
    got = sorted(tuple(r) for r in conflict_sample(df, 5).collect())
    want = []
    for seq in sorted({r[0] for r in rows}):
        mine = sorted((r for r in rows if r[0] == seq), key=lambda r: (r[2], r[3], r[4], r[5]))
        want += mine[:5]
    assert got == sorted(want)
    assert df.filter(F.col("batch_seq") == 1).count() == 6000

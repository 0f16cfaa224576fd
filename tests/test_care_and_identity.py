"""Care paths, overmerged persons and the rebuilt registry equal plain-Python versions over the same tables."""

from collections import Counter, defaultdict

import pytest

from vigil import jobs, people_jobs
from vigil.sources.tables import read_table

SCALES = ["sf0.01", "odd"]
METHODS = ["notificacao_sinan", "modelo_semantica_explicita", "modelo_classificacao_provavel"]


@pytest.fixture(scope="module", params=SCALES)
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def records(spark, folder):
    """Cohort records with what the source systems say about them."""
    sources = defaultdict(list)
    for row in read_table(spark, folder, "source_records").collect():
        sources[row.record_id].append(row)
    return [(row, sources[row.record_id]) for row in jobs.select_cohort_job(spark, folder).collect()]


def _paths(care, start=None, path=()):
    """Every sequence of sources with contacts on rising days."""
    for source, days in care.items():
        later = [day for day in days if start is None or day > start]
        if later:
            yield (*path, source)
            yield from _paths(care, min(later), (*path, source))


def test_care_paths(spark, folder, records):
    first, care = {}, defaultdict(lambda: defaultdict(set))
    for record, sources in records:
        if any(s.source == "sinan_viol" for s in sources):
            first[record.person_id] = min(record.event_date, first.get(record.person_id, record.event_date))
    for record, sources in records:
        if record.person_id in first and record.event_date < first[record.person_id]:
            for s in sources:
                if s.source in ("esus_aps", "sih", "sinan_iexo"):
                    care[record.person_id][s.source].add(record.event_date)
    counts = Counter(path for own in care.values() for path in set(_paths(own)))
    want = {
        (">".join(path), len(path), n, round(n / len(first), 9))
        for path, n in counts.items() if n >= 5 and n * 100 >= len(first)
    }
    rows = people_jobs.care_paths_job(spark, folder).collect()
    assert {(r.path, r.steps, r.persons, round(r.share, 9)) for r in rows} == want and len(rows) == len(want)


def _digits(text):
    return "".join(c for c in text or "" if c.isdecimal())


def test_overmerged_persons(spark, folder, records):
    labels = {
        row.label_id: row.method_type for row in read_table(spark, folder, "label_kinds").collect() if row.violence_type
    }
    labelled = defaultdict(set)
    for row in read_table(spark, folder, "record_labels").collect():
        labelled[row.record_id].add(labels.get(row.label_id))
    groups = defaultdict(list)  # person -> [documents, records, evidence]
    for record, sources in records:
        documents = {(kind, _digits(s[kind])) for s in sources for kind in ("cpf", "cns") if _digits(s[kind])}
        kinds = {s.source for s in sources}
        evidence = (
            "sinan_viol" in kinds or "Classificação" in labelled[record.record_id]
            or ("esus_aps" in kinds and "Padrão semântico" in labelled[record.record_id])
        )
        if documents:
            own = groups[record.person_id]
            joined = [g for g in own if g[0] & documents]
            own[:] = [g for g in own if not g[0] & documents]
            own.append([documents.union(*(g[0] for g in joined)), 1 + sum(g[1] for g in joined),
                        evidence or any(g[2] for g in joined)])
    alerted = {row.person_id for row in jobs.assemble_results_job(spark, folder).select("person_id").collect()}
    want = set()
    for person, own in groups.items():
        numbered = [(min(v for k, v in g[0] if k == "cpf"), g[1], g[2]) for g in own if any(k == "cpf" for k, _ in g[0])]
        if len(numbered) > 1:
            want |= {(person, low, n, seen, not seen and person in alerted) for low, n, seen in numbered}
    rows = people_jobs.overmerged_persons_job(spark, folder).collect()
    assert set(map(tuple, rows)) == want and len(rows) == len(want)


def test_rebuilt_registry(spark, folder):
    owner, best = {}, {}
    for row in jobs.assemble_results_job(spark, folder).collect():
        if pair := _digits(row.id_value) and (row.id_type, _digits(row.id_value)):
            owner[pair] = min(row.person_id, owner.get(pair, row.person_id))
    for row in jobs.latest_evidence_job(spark, folder).collect():
        record = None if row.source_record_id is None else str(row.source_record_id)
        entry = METHODS.index(row.method), (row.method, row.event_date, row.source_system, record)
        best[row.person_id] = min(entry, best.get(row.person_id, entry), key=lambda e: e[0])
    fresh = {pair: best[person][1] for pair, person in owner.items()}
    today = {
        (row.id_type, row.id_value): (row.method, row.event_date, row.source_system, row.source_record_id)
        for row in jobs.identifier_alert_index_job(spark, folder).collect()
    }
    want = {}
    for pair in fresh | today:
        change = "removed" if pair not in fresh else "added" if pair not in today else (
            "same" if fresh[pair] == today[pair] else "changed"
        )
        want[pair] = (owner.get(pair), *fresh.get(pair, (None,) * 4), change)
    rows = people_jobs.rebuild_registry_job(spark, folder).collect()
    assert {(row.id_type, row.id_value): tuple(row)[2:] for row in rows} == want and len(rows) == len(want)

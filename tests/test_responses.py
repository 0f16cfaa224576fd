"""What a client receives for each kind of lookup answer."""

import json
from datetime import date

from vigil.operators.lookup import shape_responses

ANSWERS = (
    "request_id bigint, status string, related boolean, method string, event_date date, "
    "source_system string, source_record_id bigint"
)
ALERT_KEYS = ("metodo_identificacao", "data_identificacao", "banco_origem_identificacao", "id_registro_identificacao")


def test_status_and_body_of_each_answer(spark):
    answers = [
        (1, "positive", True, "notificacao_sinan", date(2025, 3, 9), "sinan_violencia", 71),
        (2, "positive", True, "classificador", date(2025, 3, 9), None, None),
        (3, "negative", False, None, None, None, None),
        (4, "conflict", None, None, None, None, None),
        (5, "invalid", None, None, None, None, None),
    ]
    got = {r["request_id"]: (r["http_status"], json.loads(r["body_json"]))
           for r in shape_responses(spark.createDataFrame(answers, ANSWERS)).collect()}
    known = dict(zip(ALERT_KEYS, ("notificacao_sinan", "2025-03-09", "sinan_violencia", 71)))
    assert got[1] == (200, {"relacionado": True} | known)
    assert got[2][1] == {"relacionado": True} | dict(zip(ALERT_KEYS, ("classificador", "2025-03-09", None, None)))
    assert got[3] == (200, {"relacionado": False} | dict.fromkeys(ALERT_KEYS))
    message = "Identificadores informados correspondem a mais de um indivíduo."
    assert got[4] == (409, {"detail": {"code": "IDENTIFICADORES_CONFLITANTES", "message": message}})
    assert got[5][0] == 422

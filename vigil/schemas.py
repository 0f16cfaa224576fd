"""Declared schemas, enums and column vocabularies shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Identification methods, in the order the registry's enum declares them.
METHODS = (
    "n_a",
    "modelo_semantica_explicita",
    "modelo_classificacao_provavel",
    "notificacao_sinan",
)
NO_METHOD = "n_a"
NOTIFICATION = "notificacao_sinan"
SEMANTIC = "modelo_semantica_explicita"
CLASSIFIER = "modelo_classificacao_provavel"

# Source systems an event's provenance may name.
PRIMARY_CARE_SYSTEM = "e-SUS APS"
NOTIFICATION_SYSTEM = "Sinan - Violências"
SOURCE_SYSTEMS = (PRIMARY_CARE_SYSTEM, NOTIFICATION_SYSTEM)

VIOLENCE = "violencia"

# Identifier types that load into the registry and whose values keep digits only.
DIGIT_ID_TYPES = ("cpf", "cns")

# Upstream source-system codes in the linkage tables, in the order the health
# card number is taken from them.
CNS_SOURCE_ORDER = ("esus_aps", "sinan_viol", "sinan_iexo", "sim", "sih")

# The nine columns of the alert result (interchange) file.
RESULT_COLUMNS = (
    "id_pessoa",
    "tipo_evento",
    "metodo_identificacao",
    "data_identificacao",
    "tipo_identificador",
    "valor_identificador",
    "banco_origem_identificacao",
    "id_registro_identificacao",
    "gera_alerta",
)

WATCHLIST_COLUMNS = (
    "row_id", "nome", "mae", "nascimento", "id_pessoa", "nome_encontrado",
    "nome_mae_encontrado", "dt_nascimento_encontrada", "sexo", "raca_cor",
    "orientacao_sexual", "identidade_genero", "id_bairro_ultimo", "sim_nome",
    "sim_nome_mae", "sim_data", "score_final", "match_percentual", "is_match_exato",
)


_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
    "timestamp": T.TimestampType(), "date": T.DateType(), "boolean": T.BooleanType(),
    "binary": T.BinaryType(),
}


def _struct(spec: str) -> T.StructType:
    """A flat schema from ``"name type, name type"`` with simple type names."""
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind]))
    return T.StructType(fields)


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "facilities": _struct("facility_id bigint, facility_code int"),
    "label_kinds": _struct("label_id bigint, method_type string, violence_type string"),
    "people": _struct("person_id bigint, sex string"),
    "link_records": _struct(
        "record_id bigint, person_id bigint, recorded_at timestamp, age int, facility_id bigint"
    ),
    "source_records": _struct(
        "record_id bigint, source string, visit_id bigint, notification_no string, "
        "cpf string, cns string"
    ),
    "record_labels": _struct("record_id bigint, label_id bigint"),
    "result_rows": _struct(
        "file_name string, id_pessoa bigint, tipo_evento string, metodo_identificacao string, "
        "data_identificacao string, tipo_identificador string, valor_identificador string, "
        "banco_origem_identificacao string, id_registro_identificacao string, gera_alerta boolean"
    ),
    "reg_identifiers": _struct(
        "person_id bigint, id_type string, id_value string, created_at timestamp"
    ),
    "reg_events": _struct(
        "person_id bigint, event_type string, method string, event_date date, "
        "source_system string, source_record_id string, raises_alert boolean, created_at timestamp"
    ),
    "api_requests": _struct(
        "request_id bigint, received_at timestamp, method string, path string, query string, "
        "body binary, origin string, api_key string, timestamp_header string, signature string"
    ),
    "endpoint_metrics": _struct(
        "endpoint string, event_type string, method string, day date, calls bigint, "
        "positives bigint, updated_at timestamp"
    ),
    "watchlist": T.StructType([T.StructField(c, T.StringType()) for c in WATCHLIST_COLUMNS]),
}

# Result rows as a loader reads them from files: the nine columns, untyped text
# where the file may carry dirt.
RESULT_FILE_SCHEMA = _struct(
    "id_pessoa bigint, tipo_evento string, metodo_identificacao string, "
    "data_identificacao string, tipo_identificador string, valor_identificador string, "
    "banco_origem_identificacao string, id_registro_identificacao string, gera_alerta boolean"
)

# The file the export writes.
EXPORT_SCHEMA = _struct(
    "id_pessoa bigint, tipo_evento string, metodo_identificacao string, "
    "data_identificacao date, tipo_identificador string, valor_identificador string, "
    "banco_origem_identificacao string, id_registro_identificacao bigint, gera_alerta boolean"
)

REQUEST_IDENTIFIERS = _struct("id_type string, id_value string")

LOAD_SUMMARY_COLUMNS = (
    "batch_seq", "file_name", "rows_counted", "rows_staged",
    "persons_inserted", "identifiers_inserted", "events_inserted",
)

"""Reference SQL (DuckDB) for cleaning and staging result rows."""

# Unicode white space, as Python's str.isspace counts it.
WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def null_junk(x: str) -> str:
    return f"(CASE WHEN lower({strip(x)}) IN ('', 'nan', 'none', 'null') THEN NULL ELSE {strip(x)} END)"


def source_system(x: str) -> str:
    cleaned = f"regexp_replace({null_junk(x)}, '{WS}+', ' ', 'g')"
    return f"(CASE WHEN {cleaned} IN ('e-SUS APS', 'Sinan - Violências') THEN {cleaned} END)"


def id_value(kind: str, value: str) -> str:
    return (f"(CASE WHEN {kind} IN ('cpf', 'cns') THEN coalesce(regexp_replace({value}, '\\P{{Nd}}', '', 'g'), '') "
            f"ELSE {strip(value)} END)")


def event_date(x: str) -> str:
    head = f"substr({strip(x)}, 1, 10)"
    return (f"(CASE WHEN regexp_full_match({head}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({head}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({head}, '[0-9]{{8}}') THEN CAST(try_strptime({head}, '%Y%m%d') AS DATE) END)")


LOADABLE_ROWS = "SELECT * FROM result_rows WHERE id_pessoa IS NOT NULL AND tipo_identificador IN ('cpf', 'cns')"

NORMALISED_IDENTIFIERS = (
    f"SELECT file_name, tipo_identificador AS id_type, {id_value('tipo_identificador', 'valor_identificador')} "
    f"AS id_value FROM result_rows"
)

NORMALISED_EVENT_DATES = (
    f"SELECT file_name, data_identificacao AS raw, {event_date('data_identificacao')} AS event_date, "
    f"{event_date('data_identificacao')} IS NOT NULL AS valid FROM result_rows"
)

CLEANED_PROVENANCE_TEXT = (
    f"SELECT file_name, {null_junk('banco_origem_identificacao')} AS source_system, "
    f"{null_junk('id_registro_identificacao')} AS source_record_id FROM result_rows"
)

CLEANED_SOURCE_SYSTEMS = (
    f"SELECT file_name, banco_origem_identificacao AS raw, {source_system('banco_origem_identificacao')} "
    f"AS source_system FROM result_rows"
)

_SYSTEM = source_system("banco_origem_identificacao")
_RECORD = null_junk("id_registro_identificacao")

PAIRED_PROVENANCE = (
    f"SELECT file_name, CASE WHEN {_SYSTEM} IS NOT NULL AND {_RECORD} IS NOT NULL THEN {_SYSTEM} END "
    f"AS source_system, CASE WHEN {_SYSTEM} IS NOT NULL AND {_RECORD} IS NOT NULL THEN {_RECORD} END "
    f"AS source_record_id FROM result_rows"
)

STAGED_CTE = f"""
files AS (
    SELECT file_name, CAST(row_number() OVER (ORDER BY file_name) AS INTEGER) AS batch_seq
    FROM (SELECT DISTINCT file_name FROM result_rows)
),
staged AS (
    SELECT f.batch_seq, r.file_name, r.id_pessoa AS person_id, r.tipo_evento AS event_type,
           r.metodo_identificacao AS method, {event_date('r.data_identificacao')} AS event_date,
           r.tipo_identificador AS id_type, {id_value('r.tipo_identificador', 'r.valor_identificador')} AS id_value,
           CASE WHEN {source_system('r.banco_origem_identificacao')} IS NOT NULL
                 AND {null_junk('r.id_registro_identificacao')} IS NOT NULL
                THEN {source_system('r.banco_origem_identificacao')} END AS source_system,
           CASE WHEN {source_system('r.banco_origem_identificacao')} IS NOT NULL
                 AND {null_junk('r.id_registro_identificacao')} IS NOT NULL
                THEN {null_junk('r.id_registro_identificacao')} END AS source_record_id,
           r.gera_alerta AS raises_alert,
           CASE WHEN r.tipo_evento IS NULL THEN 'event_type'
                WHEN r.metodo_identificacao IS NULL OR r.metodo_identificacao NOT IN
                     ('n_a', 'modelo_semantica_explicita', 'modelo_classificacao_provavel', 'notificacao_sinan')
                     THEN 'method'
                WHEN {event_date('r.data_identificacao')} IS NULL THEN 'event_date'
                WHEN r.gera_alerta IS NULL THEN 'raises_alert' END AS reject_reason
    FROM result_rows r JOIN files f ON f.file_name = r.file_name
    WHERE r.id_pessoa IS NOT NULL AND r.tipo_identificador IN ('cpf', 'cns')
)"""

STAGED_ROWS = f"WITH {STAGED_CTE} SELECT * FROM staged"

"""Identifier lookups as joins: one request is one row.

A lookup resolves up to ten identifier pairs to registered persons.  No
person is a negative answer, several are a conflict, one person is
positive when that person has an alert for the event type.  The work is
two joins (requests to identifier owners, single-person requests to each
person's best alert), one aggregation per request and one top-1 window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.text import digits_only, strip_unicode
from vigil.operators.keys import touching
from vigil.operators.request_auth import distinct_requests
from vigil.schemas import DIGIT_ID_TYPES, NO_METHOD, NOTIFICATION, SEMANTIC, VIOLENCE
from vigil.sources.registry import Registry

LOOKUP_PREFIX = "/api/v1/relacao/"
ANSWER_COLUMNS = (
    "request_id", "requested_at", "endpoint", "event_type", "status", "related",
    "method", "event_date", "source_system", "source_record_id",
)
ALERT_COLUMNS = ("person_id", "event_type", "method", "event_date", "source_system", "source_record_id")


def lookup_requests(log: DataFrame, prefix: str = LOOKUP_PREFIX) -> DataFrame:
    """Distinct POST requests to the lookup route."""
    return distinct_requests(
        log.filter((F.col("method") == "POST") & F.col("path").startswith(prefix))
    )


def _is_string(v: Column) -> Column:
    return F.schema_of_variant(v) == "STRING"


def parse_body(body: Column, digit_types=DIGIT_ID_TYPES) -> tuple[Column, Column]:
    """``(parsed, identifiers)`` of a JSON body ``{"identificadores": [{tipo, valor}]}``.

    The body must be valid UTF-8 JSON whose top level is an object holding
    an array of objects with string ``tipo`` and ``valor``; a number, NULL
    or missing field fails.  Values are normalised as the registry stores
    them: digits only for the digit types, else stripped.
    """
    raw = body.cast("string")
    utf8_ok = F.is_valid_utf8(raw)
    doc = F.try_parse_json(F.when(utf8_ok, raw))
    items = F.try_variant_get(doc, "$.identificadores", "array<variant>")
    items_ok = F.forall(
        items,
        lambda x: F.coalesce(
            _is_string(F.variant_get(x, "$.tipo", "variant"))
            & _is_string(F.variant_get(x, "$.valor", "variant")),
            F.lit(False),
        ),
    )
    # The parser ignores what follows a document.  Only white space can follow
    # one that is whole both inside an array and inside an object.
    in_array = F.try_parse_json(F.when(utf8_ok, F.concat(F.lit("["), raw, F.lit("]"))))
    in_object = F.try_parse_json(F.when(utf8_ok, F.concat(F.lit('{"a":'), raw, F.lit("}"))))
    whole = in_array.isNotNull() & in_object.isNotNull()
    parsed = F.coalesce(
        whole & F.schema_of_variant(doc).startswith("OBJECT<") & items.isNotNull() & items_ok,
        F.lit(False),
    )

    def pair(x: Column) -> Column:
        kind = F.variant_get(x, "$.tipo", "string")
        value = F.variant_get(x, "$.valor", "string")
        normalised = F.when(kind.isin(*digit_types), digits_only(value)).otherwise(strip_unicode(value))
        return F.struct(kind.alias("id_type"), normalised.alias("id_value"))

    identifiers = F.when(parsed, F.transform(items, pair))
    return parsed, identifiers


def parse_lookup_rows(rows: DataFrame, prefix: str = LOOKUP_PREFIX) -> DataFrame:
    """Parse already-distinct lookup rows into typed identifier lists."""
    parsed, identifiers = parse_body(F.col("body"))
    return rows.select(
        "request_id",
        F.col("received_at").alias("requested_at"),
        F.col("path").alias("endpoint"),
        F.substring(F.col("path"), len(prefix) + 1, 1 << 30).alias("event_type"),
        parsed.alias("parsed"),
        identifiers.alias("identifiers"),
    )


def parse_requests(log: DataFrame, prefix: str = LOOKUP_PREFIX) -> DataFrame:
    """Every lookup request of a log, once, with its parsed identifiers."""
    return parse_lookup_rows(lookup_requests(log, prefix), prefix)


def validate_requests(parsed: DataFrame, event_types=(VIOLENCE,), max_ids: int = 10) -> DataFrame:
    """Adds ``valid`` and ``reason`` (first of event_type, body, count)."""
    count = F.size(F.col("identifiers"))
    reason = (
        F.when(~F.col("event_type").isin(*event_types), F.lit("event_type"))
        .when(~F.col("parsed"), F.lit("body"))
        .when((count < 1) | (count > max_ids), F.lit("count"))
    )
    return parsed.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def identifier_owners(identifiers: DataFrame) -> DataFrame:
    """Registered ``(id_type, id_value, person_id)``, empty values excluded."""
    return identifiers.filter(F.col("id_value") != "").select("id_type", "id_value", "person_id").distinct()


def resolve_identifiers(valid: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Per valid request, the ascending distinct persons matching any of its pairs."""
    pairs = (
        valid.select("request_id", F.explode("identifiers").alias("p"))
        .select("request_id", "p.id_type", "p.id_value")
        .filter(F.col("id_value") != "")
        .distinct()
    )
    matched = pairs.join(identifier_owners(identifiers), ["id_type", "id_value"]).groupBy(
        "request_id"
    ).agg(F.array_sort(F.collect_set("person_id")).alias("person_ids"))
    return valid.select("request_id").join(matched, "request_id", "left").select(
        "request_id", F.coalesce(F.col("person_ids"), F.array().cast("array<bigint>")).alias("person_ids")
    )


def classify_resolution(resolved: DataFrame) -> DataFrame:
    n = F.size("person_ids")
    return resolved.select(
        "request_id",
        F.when(n == 0, "none").when(n == 1, "one").otherwise("many").alias("resolution"),
        F.when(n == 1, F.col("person_ids")[0]).alias("person_id"),
        F.when(n > 1, F.col("person_ids")).alias("conflict_ids"),
    )


def eligible_alerts(events: DataFrame, event_type: str | tuple[str, ...] = VIOLENCE) -> DataFrame:
    """Events of the type(s) flagged to alert, with a real identification method."""
    types = (event_type,) if isinstance(event_type, str) else tuple(event_type)
    return events.filter(
        F.col("event_type").isin(*types)
        & F.coalesce(F.col("raises_alert"), F.lit(False))
        & F.col("method").isNotNull()
        & (F.col("method") != NO_METHOD)
    )


def method_rank(method: Column) -> Column:
    """Notification first, then the explicit semantic model, then the rest."""
    return F.when(method == NOTIFICATION, 0).when(method == SEMANTIC, 1).otherwise(2)


def best_alert(eligible: DataFrame) -> DataFrame:
    """Per person and event type, the alert of lowest rank, then latest date.

    Remaining ties go to the record id descending as text, then the source
    system ascending, NULLs last.  Spark trims each group to its top row
    before the shuffle, so a person with many events stays cheap.
    """
    order = Window.partitionBy("person_id", "event_type").orderBy(
        method_rank(F.col("method")).asc(),
        F.col("event_date").desc(),
        F.col("source_record_id").desc_nulls_last(),
        F.col("source_system").asc_nulls_last(),
    )
    return (
        eligible.withColumn("_rank", F.row_number().over(order))
        .filter(F.col("_rank") == 1)
        .select(*ALERT_COLUMNS)
    )


def request_pairs(parsed: DataFrame, event_types, max_ids: int) -> DataFrame:
    """Each validated request exploded into its non-empty pairs.

    An invalid or empty request keeps one row without a pair, so every
    request reaches the aggregation back to one row per request.
    """
    checked = validate_requests(parsed, event_types, max_ids)
    pairs = F.when(F.col("valid"), F.col("identifiers"))
    return checked.select(
        "request_id", "requested_at", "endpoint", "event_type", "valid",
        F.explode_outer(F.filter(pairs, lambda p: p["id_value"] != "")).alias("p"),
    ).select(
        "request_id", "requested_at", "endpoint", "event_type", "valid",
        F.col("p.id_type").alias("id_type"), F.col("p.id_value").alias("id_value"),
    )


def _request_fields():
    return (
        F.first("requested_at").alias("requested_at"),
        F.first("endpoint").alias("endpoint"),
        F.first("event_type").alias("event_type"),
        F.first("valid").alias("valid"),
        F.array_sort(F.collect_set("person_id")).alias("person_ids"),
    )


def answer_columns(df: DataFrame, has_alert: Column) -> DataFrame:
    """Status and response fields from ``valid``, ``person_ids`` and ``a_*`` alert columns."""
    n = F.size("person_ids")
    status = (
        F.when(~F.col("valid"), F.lit("invalid"))
        .when(n > 1, F.lit("conflict"))
        .when(F.coalesce(has_alert, F.lit(False)), F.lit("positive"))
        .otherwise(F.lit("negative"))
    )
    positive = status == "positive"
    return df.select(
        "request_id", "requested_at", "endpoint", "event_type",
        status.alias("status"),
        F.when(positive, True).when(status == "negative", False).alias("related"),
        F.when(positive, F.col("a_method")).alias("method"),
        F.when(positive, F.col("a_date").cast("string")).alias("event_date"),
        F.when(positive, F.col("a_system")).alias("source_system"),
        F.when(positive, F.col("a_record")).alias("source_record_id"),
    )


def answer_requests(
    parsed: DataFrame,
    identifiers: DataFrame,
    events: DataFrame,
    event_types=(VIOLENCE,),
    max_ids: int = 10,
    cut_registry: bool = False,
) -> DataFrame:
    """One answer per parsed request: positive, negative, conflict or invalid.

    A single pass: each request row is exploded into its pairs, left-joined
    to the identifier owners, aggregated back to one row per request, then
    joined to best alerts.  Requests not resolved to exactly one person get
    a join key no person has, unique per request, so they spread evenly
    instead of piling up on a NULL key.

    ``cut_registry`` first cuts the registry to the batch's pairs and their
    persons.  That pays when the batch is small next to the registry (a
    stream micro-batch): the registry is then filtered as it is scanned.
    It costs two more passes over the requests, so a whole request log
    answered at once leaves it off.
    """
    pairs = request_pairs(parsed, event_types, max_ids)
    pair = ["id_type", "id_value"]
    if cut_registry:
        identifiers = touching(identifiers, pair, pairs.filter(F.col("id_value").isNotNull()))
    owners = identifier_owners(identifiers)
    matched = pairs.join(owners, pair, "left")
    per_request = matched.groupBy("request_id").agg(*_request_fields())
    n = F.size("person_ids")
    keyed = per_request.withColumn(
        "_person", F.when(F.col("valid") & (n == 1), F.col("person_ids")[0]).otherwise(-1 - F.col("request_id"))
    )
    if cut_registry:
        # Only the persons some request resolved to can give an alert.
        events = touching(events, ["person_id"], owners.select("person_id"))
    best = best_alert(eligible_alerts(events, tuple(event_types))).select(
        F.col("person_id").alias("_person"), F.col("event_type").alias("_type"),
        F.col("method").alias("a_method"), F.col("event_date").alias("a_date"),
        F.col("source_system").alias("a_system"), F.col("source_record_id").alias("a_record"),
        F.lit(True).alias("_alert"),
    )
    joined = keyed.join(
        best,
        (keyed["_person"] == best["_person"]) & (keyed["event_type"] == best["_type"]) & (n == 1),
        "left",
    )
    return answer_columns(joined, F.col("_alert"))


def answer_from_index(
    parsed: DataFrame,
    index: DataFrame,
    event_type: str = VIOLENCE,
    max_ids: int = 10,
    cut_registry: bool = False,
) -> DataFrame:
    """The answers of ``answer_requests``, read from an identifier alert index.

    ``index`` is ``identifier_alert_index`` for ``event_type``: each
    identifier already carries its person's best alert, so a request needs
    one join and one aggregation.  A request resolved to one person takes
    that person's alert, the same on every matching index row.
    ``cut_registry`` cuts the index to the batch's pairs first, as in
    ``answer_requests``.
    """
    alert = F.struct(
        F.col("related"), F.col("method").alias("a_method"), F.col("event_date").alias("a_date"),
        F.col("source_system").alias("a_system"), F.col("source_record_id").alias("a_record"),
    )
    pairs = request_pairs(parsed, (event_type,), max_ids)
    pair = ["id_type", "id_value"]
    if cut_registry:
        index = touching(index, pair, pairs.filter(F.col("id_value").isNotNull()))
    entries = index.select("id_type", "id_value", "person_id", alert.alias("_alert"))
    matched = pairs.join(entries, pair, "left")
    per_request = matched.groupBy("request_id").agg(
        *_request_fields(), F.max("_alert").alias("_alert")
    )
    one = F.size("person_ids") == 1
    return answer_columns(
        per_request.select("*", "_alert.*"), F.col("valid") & one & F.col("related")
    )


def shape_responses(answers: DataFrame) -> DataFrame:
    """The HTTP status and JSON body a client receives for each answer."""
    keep_nulls = {"ignoreNullFields": "false"}
    body = F.to_json(
        F.struct(
            F.col("related").alias("relacionado"),
            F.col("method").alias("metodo_identificacao"),
            F.col("event_date").alias("data_identificacao"),
            F.col("source_system").alias("banco_origem_identificacao"),
            F.col("source_record_id").alias("id_registro_identificacao"),
        ),
        keep_nulls,
    )
    conflict = F.to_json(
        F.struct(F.struct(
            F.lit("IDENTIFICADORES_CONFLITANTES").alias("code"),
            F.lit("Identificadores informados correspondem a mais de um indivíduo.").alias("message"),
        ).alias("detail"))
    )
    invalid = F.to_json(F.struct(F.array(F.struct(
        F.lit("value_error").alias("type"), F.lit("invalid lookup request").alias("msg"),
    )).alias("detail")))
    status = F.col("status")
    return answers.select(
        "request_id",
        F.when(status.isin("positive", "negative"), 200).when(status == "conflict", 409)
        .otherwise(422).alias("http_status"),
        F.when(status.isin("positive", "negative"), body).when(status == "conflict", conflict)
        .otherwise(invalid).alias("body_json"),
    )


def identifier_alert_index(identifiers: DataFrame, events: DataFrame, event_type: str = VIOLENCE) -> DataFrame:
    """Every registered identifier with its person and that person's best alert."""
    best = best_alert(eligible_alerts(events, event_type)).drop("event_type")
    owners = identifiers.filter(F.col("id_value") != "").select("id_type", "id_value", "person_id").distinct()
    return owners.join(best, "person_id", "left").select(
        "id_type", "id_value", "person_id",
        F.col("method").isNotNull().alias("related"),
        "method", "event_date", "source_system", "source_record_id",
    )


def index_changes(index: DataFrame, before: Registry, identifiers: DataFrame, events: DataFrame,
                  event_type: str = VIOLENCE) -> DataFrame:
    """The entries of an identifier alert index that a load adds or changes, as they are afterwards.

    ``identifiers`` and ``events`` are what the load adds to the registry
    ``before`` it.  Only persons with a new identifier or a new alert can have
    changed entries, so the rest of the registry is not worked on.
    """
    persons = identifiers.select("person_id").unionByName(eligible_alerts(events, event_type).select("person_id"))
    person, pair = ["person_id"], ["id_type", "id_value"]
    values = ["related", "method", "event_date", "source_system", "source_record_id"]
    new = Registry(identifiers=identifiers, events=events)
    after = Registry(
        identifiers=touching(before.identifiers, person, persons), events=touching(before.events, person, persons)
    ).union(new)
    fresh = identifier_alert_index(after.identifiers, after.events, event_type)
    old = touching(index, pair, fresh).select(*pair, F.struct(*values).alias("_old"))
    change = F.when(F.col("_old").isNull(), "added").when(~F.struct(*values).eqNullSafe(F.col("_old")), "changed")
    return fresh.join(old, pair, "left").withColumn("change", change).where("change is not null").drop("_old")

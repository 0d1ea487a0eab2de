"""Raw landing lines: validation, typed parsing and quarantine.

Each line's payload is parsed once into Spark's ``VARIANT`` type, which keeps
JSON's own types, so "an integer", "a string" and "a number written as text"
stay distinguishable without any Python on the data path. The payload schema
is declared in :data:`PAYLOAD_FIELDS`.

A line is valid when, after trimming spaces, tabs, CR and LF, it is exactly
one JSON object in which ``service`` is 'feed' or 'message', ``user_id`` is a
JSON integer, ``time`` is a string 'YYYY-MM-DD hh:mm:ss' or
'YYYY-MM-DDThh:mm:ssZ' naming a real UTC date-time, and the optional fields
have their declared JSON types (or are null or absent). Other keys are ignored.
Invalid lines get the first failing reason, in :data:`REASONS` order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseroll import schemas

FEED, MESSAGE = "feed", "message"
SERVICES = (FEED, MESSAGE)

# Declared payload fields: name -> (JSON type, Spark type, services that use it).
PAYLOAD_FIELDS = {
    "service": ("STRING", "string", SERVICES),
    "user_id": ("BIGINT", "bigint", SERVICES),
    "time": ("STRING", "string", SERVICES),
    "gender": ("BIGINT", "int", SERVICES),
    "age": ("BIGINT", "int", SERVICES),
    "os": ("STRING", "string", SERVICES),
    "post_id": ("BIGINT", "bigint", (FEED,)),
    "action": ("STRING", "string", (FEED,)),
    "reciever_id": ("BIGINT", "bigint", (MESSAGE,)),
}
OPTIONAL = ("gender", "age", "os", "post_id", "action", "reciever_id")

REASONS = ("empty", "not_json", "bad_service", "bad_user_id", "bad_time", "bad_field")

EVENT_COLUMNS = ("service", "user_id", "post_id", "action", "reciever_id", "time",
                 "gender", "age", "os")

_TRIM = r"^[ \t\r\n]+|[ \t\r\n]+$"
_PLAIN_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"


def _json_type(v: Column, field: str) -> Column:
    """JSON type of ``field``: 'BIGINT', 'STRING', 'VOID' (null), ... or NULL if absent."""
    return F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))


def _utc_time(text: Column) -> Column:
    """Instant of a time string in either accepted form, else NULL (impossible dates too)."""
    plain = (F.when(text.rlike(_PLAIN_TIME), text)
             .when(text.rlike(_ISO_TIME),
                   F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8))))
    return F.try_to_timestamp(F.concat(plain, F.lit("+0000")), F.lit("yyyy-MM-dd HH:mm:ssZ"))


def _with_repeated_keys(text: Column) -> Column:
    """The object in ``text`` with its declared fields only, where keys may be repeated: the
    last value counts. NULL unless ``text`` is exactly one object."""
    fields = ", ".join(f"{name} variant" for name in PAYLOAD_FIELDS)
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<struct<{fields}>>", strict)
    only = F.get(values, F.lit(0))
    return F.when((F.size(values) == 1) & only.isNotNull(), F.to_variant_object(only))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every landing line with ``reason`` (NULL when valid) and its typed event fields."""
    text = F.regexp_replace(F.col("payload"), _TRIM, "")
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    first = F.variant_get(wrapped, "$[0]", "variant")
    # Parsing stops after the first complete value, so trailing text is caught by
    # requiring both a one-element array and an object wrapper to parse.
    exactly_one_object = (
        wrapped.isNotNull()
        & F.startswith(F.schema_of_variant(first), F.lit("OBJECT<"))
        & F.variant_get(wrapped, "$[1]", "variant").isNull()
        & F.when(wrapped.isNotNull(),
                 F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}"))).isNotNull())
    )
    staged = lines.select(
        *lines.columns,
        (text == "").alias("_empty"),
        # The type VARIANT refuses objects with repeated keys, also in fields that don't count.
        F.coalesce(F.when(exactly_one_object, first),
                   F.when(wrapped.isNull() & (text != ""), _with_repeated_keys(text))).alias("_v"),
    )
    v = F.col("_v")
    types = {f: _json_type(v, f) for f in PAYLOAD_FIELDS}
    service = F.when(types["service"] == "STRING", F.variant_get(v, "$.service", "string"))
    values = {f: F.try_variant_get(v, f"$.{f}", spark_type)
              for f, (_, spark_type, _) in PAYLOAD_FIELDS.items() if f != "time"}
    time_text = F.when(types["time"] == "STRING", F.variant_get(v, "$.time", "string"))
    parsed_time = _utc_time(time_text)

    def field_ok(field: str) -> Column:
        json_type, _, services = PAYLOAD_FIELDS[field]
        t = types[field]
        ok = t.isNull() | (t == "VOID") | ((t == json_type) & values[field].isNotNull())
        if services != SERVICES:
            ok = ok | ~service.isin(*services)
        return ok

    fields_ok = None
    for f in OPTIONAL:
        fields_ok = field_ok(f) if fields_ok is None else fields_ok & field_ok(f)
    reason = (
        F.when(F.col("_empty"), "empty")
        .when(v.isNull(), "not_json")
        .when(~F.coalesce(service.isin(*SERVICES), F.lit(False)), "bad_service")
        .when((types["user_id"] != "BIGINT") | types["user_id"].isNull()
              | values["user_id"].isNull(), "bad_user_id")
        .when(parsed_time.isNull(), "bad_time")
        .when(~fields_ok, "bad_field")
    )

    def for_service(field: str) -> Column:
        services = PAYLOAD_FIELDS[field][2]
        val = values[field]
        return val if services == SERVICES else F.when(service.isin(*services), val)

    return staged.select(
        *lines.columns,
        reason.alias("reason"),
        service.alias("service"),
        values["user_id"].alias("user_id"),
        for_service("post_id").alias("post_id"),
        for_service("action").alias("action"),
        for_service("reciever_id").alias("reciever_id"),
        parsed_time.alias("time"),
        values["gender"].alias("gender"),
        values["age"].alias("age"),
        values["os"].alias("os"),
    )


def valid_events(parsed: DataFrame) -> DataFrame:
    """One row per distinct valid event, with the earliest ``received_at`` of its copies."""
    return (parsed.where(F.col("reason").isNull())
            .groupBy(*EVENT_COLUMNS)
            .agg(F.min("received_at").alias("received_at")))


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Every invalid line, every copy, with its reason."""
    return (parsed.where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "payload", "reason"))


def ingest(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid distinct events and quarantined lines of landing ``lines``."""
    parsed = parse_lines(schemas.conform(lines, schemas.LANDED_EVENTS, "landed_events"))
    return valid_events(parsed), quarantined_lines(parsed)


def feed_events(events: DataFrame) -> DataFrame:
    """Valid feed events in the feed table's shape (``received_at`` as landing time)."""
    return (events.where(F.col("service") == FEED)
            .select("user_id", "post_id", "action", "time", "gender", "age", "os",
                    "received_at"))


def message_events(events: DataFrame) -> DataFrame:
    """Valid message events in the message table's shape."""
    return (events.where(F.col("service") == MESSAGE)
            .select("user_id", "reciever_id", "time", "gender", "age", "os", "received_at"))

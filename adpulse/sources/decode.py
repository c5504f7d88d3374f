"""Decode the raw event logs through both JSON levels into typed columns.

Each log row carries a JSON envelope in ``data``; its ``event_value`` key holds a
second JSON document, usually encoded as a string. Both levels are parsed
exactly once per row with explicit schemas (``from_json``), and filters on
decoded fields run after the parse instead of repeating it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

# Strict JSON: single-quoted text is not JSON, whatever the parser tolerates.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": CORRUPT}


def _struct(fields: dict) -> T.StructType:
    return T.StructType([T.StructField(k, v) for k, v in fields.items()]
                        + [T.StructField(CORRUPT, T.StringType())])


S = T.StringType()

AD_ENVELOPE = _struct({
    "user_id": S, "country_code": S, "media_source": S, "af_channel": S,
    "device_model": S, "os_version": S, "app_version": S, "sdk_version": S,
    "wifi": S, "carrier": S, "event_value": S,
})
AD_PAYLOAD = _struct({"result": S, "placement": S, "error_reason": S, "error_msg": S})

APP_ENVELOPE = _struct({
    "device_id": S, "country_code": S, "media_source": S,
    "event_revenue_usd": S, "event_value": S,
})
APP_PAYLOAD = _struct({
    "ad_placement": S, "guide_screen_1": S, "user_id": S,
    "from_language": S, "to_language": S,
})

REVENUE_TYPE = T.DecimalType(20, 10)

AD_COLUMNS = [
    "event_name", "event_time", "day", "user_id", "country_code", "media_source",
    "af_channel", "device_model", "os_version", "app_version", "sdk_version", "wifi",
    "carrier", "payload_text", "result", "placement", "error_reason", "error_msg",
    "outcome", "valid", "data",
]

APP_COLUMNS = [
    "event_name", "event_time", "install_time", "create_time", "user_id", "version",
    "data", "device_id", "country_code", "media_source", "revenue_usd", "ad_placement",
    "guide_screen_1", "payload_user_id", "from_language", "to_language", "event_day",
    "valid",
]

AD_PAYLOAD_COLUMNS = ("result", "placement", "error_reason", "error_msg")
APP_PAYLOAD_COLUMNS = ("ad_placement", "guide_screen_1", "payload_user_id", "from_language", "to_language")

SUCCESS_MARK = '"result":"success"'


def _token_kind(data: Column, key: str) -> Column:
    """First character of the value token of top-level ``key`` in the raw text.

    ``"`` means a JSON string, ``{`` an object, ``n`` null, ``t``/``f`` a boolean;
    anything else is a number or array. Every field is parsed as text (so a
    value of an unexpected type never invalidates the record), and this token
    tells the JSON type where a report depends on it. A quote inside a JSON
    string is always escaped, so the pattern cannot match inside a string value.
    """
    return F.regexp_extract(data, '"' + key + r'"\s*:\s*(.)', 1)


def _value_kind(data: Column, key: str, value: Column) -> Column:
    """First character of the value of the outermost ``key``, whose text is ``value``.

    An inner object can hold the same key before it. Only then is the text parsed once
    more, for the type of the right one; otherwise the first token found is it.
    """
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(data), f"$.{key}", "variant"))
    parsed = F.when(kind == "STRING", '"').when(kind.startswith("OBJECT"), "{").when(kind == "BOOLEAN", F.substring(value, 1, 1)).otherwise("")
    return F.when(data.rlike(f'(?s)"{key}".*"{key}"'), parsed).otherwise(_token_kind(data, key))


def _payload_text(data: Column, value: Column) -> Column:
    return F.when(_value_kind(data, "event_value", value).isin('"', "{"), value)


def _parse(df: DataFrame, text: str, schema: T.StructType, name: str, once: bool) -> DataFrame:
    """Append ``name``: the JSON text column ``text`` parsed with ``schema``.

    With ``once`` the parse runs as a one-row generator rather than a projected
    expression. When a filter on a decoded field is pushed through a
    projection, Catalyst copies the projected expression into the predicate,
    so a rule chain over a payload field would re-parse both JSON levels once
    per substring test. A predicate on a generator's output stays above the
    generator, while predicates on the raw columns still reach the Parquet
    scan. A projected parse, in turn, lets Catalyst prune the schema to the
    fields a report reads, which is cheaper when no filter looks inside it, and
    rows that were sorted before it are known to be sorted after it.
    """
    parsed = F.from_json(F.col(text), schema, JSON_OPTIONS)
    if once:
        return df.select("*", F.explode(F.array(parsed)).alias(name))
    return df.withColumn(name, parsed)


def _is_json(text: Column) -> Column:
    """Whether the text is a JSON value of any kind; an object must also end the text."""
    bare = F.btrim(text, F.lit(" \t\r\n"))
    return F.try_parse_json(text).isNotNull() & (~bare.startswith("{") | bare.endswith("}"))


def _is_object(data: Column, parsed: str) -> Column:
    """Whether the text is one JSON object; the parser alone also takes blank text and text after the object."""
    bare = F.btrim(data, F.lit(" \t\r\n"))
    # Where a brace is followed by more, another value may come after the object: as a list it must have one item.
    listed = F.try_parse_json(F.concat(F.lit("["), data, F.lit("]")))
    alone = ~data.rlike(r"\}[ \t\r\n]*[{},\]]") | (listed.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull())
    return F.coalesce(bare.startswith("{") & bare.endswith("}") & F.col(f"{parsed}.{CORRUPT}").isNull() & alone, F.lit(False))


def _json_boolean(data: Column, key: str, value: Column) -> Column:
    """True or false only for a JSON boolean; text such as ``"true"`` gives null."""
    kind = _value_kind(data, key, value)
    return (F.when((kind == "t") & (value == "true"), F.lit(True))
            .when((kind == "f") & (value == "false"), F.lit(False)))


def decode_ad_events(raw: DataFrame, keep_parse_flags: bool = False, carry: tuple[str, ...] = (),
                     payload: bool = True, keep_order: bool = False) -> DataFrame:
    """Typed ad SDK log: one output row per input row, in the ingest layout.

    ``valid`` is false when ``data`` is null or not a JSON object, and then every
    decoded field is null. ``outcome`` is ``success`` when the payload text holds
    the exact text ``"result":"success"``, ``failed`` when a payload exists
    without it, and null when there is no payload. ``outcome`` needs only the
    payload text; with ``payload=False`` the payload document is not parsed and
    its fields (``result``, ``placement``, ``error_reason``, ``error_msg``) are
    left out, for reports that read envelope fields and outcomes only. With
    ``keep_order`` Spark knows that rows sorted by day still are; it suits jobs
    that do not filter on decoded fields.
    """
    step = _parse(raw, "data", AD_ENVELOPE, "_env", once=payload and not keep_order)
    step = step.withColumn("valid", _is_object(F.col("data"), "_env"))

    def envf(name: str) -> Column:
        return F.when(F.col("valid"), F.col(f"_env.{name}"))

    step = step.withColumn(
        "payload_text", F.when(F.col("valid"), _payload_text(F.col("data"), F.col("_env.event_value"))))
    if payload:
        step = _parse(step, "payload_text", AD_PAYLOAD, "_pl", once=not keep_order)
    payload_ok = F.col("payload_text").isNotNull() & F.col(f"_pl.{CORRUPT}").isNull()

    def plf(name: str) -> Column:
        return F.when(payload_ok, F.col(f"_pl.{name}"))

    cols = {
        "event_name": F.col("event_name"),
        "event_time": F.col("event_time"),
        "day": F.to_date("event_time"),
        "user_id": envf("user_id"),
        "country_code": envf("country_code"),
        "media_source": envf("media_source"),
        "af_channel": envf("af_channel"),
        "device_model": envf("device_model"),
        "os_version": envf("os_version"),
        "app_version": envf("app_version"),
        "sdk_version": envf("sdk_version"),
        "wifi": F.when(F.col("valid"), _json_boolean(F.col("data"), "wifi", F.col("_env.wifi"))),
        "carrier": envf("carrier"),
        "payload_text": F.col("payload_text"),
        "result": plf("result"),
        "placement": plf("placement"),
        "error_reason": plf("error_reason"),
        "error_msg": plf("error_msg"),
        "outcome": F.when(F.col("payload_text").contains(SUCCESS_MARK), F.lit("success"))
                    .when(F.col("payload_text").isNotNull(), F.lit("failed")),
        "valid": F.col("valid"),
        "data": F.col("data"),
    }
    if not payload:
        for name in AD_PAYLOAD_COLUMNS:
            del cols[name]
    if keep_parse_flags and payload:
        cols["payload_malformed"] = F.col("payload_text").isNotNull() & ~_is_json(F.col("payload_text"))
    return step.select([c.alias(n) for n, c in cols.items()] + [F.col(c) for c in carry])


def decode_app_events(raw: DataFrame, payload: bool = True, keep_order: bool = False) -> DataFrame:
    """Typed app analytics log: the seven physical columns plus decoded fields.

    ``revenue_usd`` is the envelope's ``event_revenue_usd`` as decimal(20,10) when
    it is a JSON number or text holding a number, else null. With
    ``payload=False`` the ``event_value`` document is not parsed and its fields
    (``ad_placement``, ``guide_screen_1``, ``payload_user_id``, ``from_language``,
    ``to_language``) are left out. ``keep_order`` is that of ``decode_ad_events``.
    """
    step = _parse(raw, "data", APP_ENVELOPE, "_env", once=payload and not keep_order)
    step = step.withColumn("valid", _is_object(F.col("data"), "_env"))

    def envf(name: str) -> Column:
        return F.when(F.col("valid"), F.col(f"_env.{name}"))

    step = step.withColumn(
        "_ptext", F.when(F.col("valid"), _payload_text(F.col("data"), F.col("_env.event_value"))))
    if payload:
        step = _parse(step, "_ptext", APP_PAYLOAD, "_pl", once=not keep_order)
    payload_ok = F.col("_ptext").isNotNull() & F.col(f"_pl.{CORRUPT}").isNull()

    def plf(name: str) -> Column:
        return F.when(payload_ok, F.col(f"_pl.{name}"))

    cols = {
        "event_name": F.col("event_name"),
        "event_time": F.col("event_time"),
        "install_time": F.col("install_time"),
        "create_time": F.col("create_time"),
        "user_id": F.col("user_id"),
        "version": F.col("version"),
        "data": F.col("data"),
        "device_id": envf("device_id"),
        "country_code": envf("country_code"),
        "media_source": envf("media_source"),
        "revenue_usd": envf("event_revenue_usd").try_cast(REVENUE_TYPE),
        "ad_placement": plf("ad_placement"),
        "guide_screen_1": plf("guide_screen_1"),
        "payload_user_id": plf("user_id"),
        "from_language": plf("from_language"),
        "to_language": plf("to_language"),
        "event_day": F.to_date("event_time"),
        "valid": F.col("valid"),
    }
    if not payload:
        for name in APP_PAYLOAD_COLUMNS:
            del cols[name]
    return step.select([c.alias(n) for n, c in cols.items()])

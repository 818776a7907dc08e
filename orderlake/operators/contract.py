"""The order-event contract, checked with column expressions.

Each raw message is parsed once into a Variant (``try_parse_json``).  The
contract's keywords (required, type, minLength, enum, minimum,
additionalProperties and the opt-in date-time format) become expressions
over that Variant, so validation runs inside the JVM on every executor and
needs no per-row Python.  A value that is null, not UTF-8, or not parseable
JSON (``NaN`` and duplicate keys included) gets the single error
``($, malformed)``.  A parsed value that is not an object gets ``($, type)``
and no other error.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.timeparse import ISO_INSTANT_PATTERN, parse_instant
from orderlake.schemas import CATEGORIES, EVENT_COLUMNS, STATUSES

# The declared event contract: 14 properties, 10 of them required, no others allowed.
REQUIRED = [
    "order_id", "buyer_id", "seller_id", "product_id", "category",
    "quantity", "unit_price", "total_amount", "status", "event_ts",
]
DECLARED = EVENT_COLUMNS
INTEGER_FIELDS = ["quantity"]
NUMBER_FIELDS = ["unit_price", "total_amount"]
STRING_FIELDS = [f for f in DECLARED if f not in INTEGER_FIELDS + NUMBER_FIELDS]
MIN_LENGTH_FIELDS = ["order_id", "buyer_id", "seller_id", "product_id"]
ENUMS = {"category": CATEGORIES, "status": STATUSES}
MINIMUMS = {"quantity": 1, "unit_price": 0, "total_amount": 0}
DATETIME_FIELDS = ["event_ts"]

# RFC 3339 date-time; the offset may be left out.
RFC3339_PATTERN = r"^\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})?\z"

TEXT = "_text"
VARIANT = "_v"
IS_OBJECT = "_is_object"

ERROR_TYPE = "array<struct<path:string,rule:string>>"


KEYS = "_keys"


def _type_col(name: str) -> str:
    return f"_t_{name}"


def parse_messages(df: DataFrame) -> DataFrame:
    """Add the message text, its parsed Variant, whether it is an object, and field types.

    The Variant and the per-field type names are produced by ``inline``
    (a generator), so Catalyst cannot inline the parse into every rule that
    reads it: each record is parsed once however many rules look at it.
    """
    text = F.when(F.is_valid_utf8(F.col("value")), F.col("value").cast("string"))
    with_text = df.withColumn(TEXT, text)
    # The parser stops after one value.  Only a text that is one value and nothing else parses both as the element
    # of an array and as the field of an object.
    element = F.try_parse_json(F.concat(F.lit("["), F.col(TEXT), F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"v":'), F.col(TEXT), F.lit("}")))
    whole = F.when(field.isNotNull(), F.try_variant_get(element, "$[0]", "variant"))
    parsed = with_text.select("*", F.inline(F.array(F.struct(whole.alias(VARIANT)))))
    facts = [
        F.schema_of_variant(F.col(VARIANT)).startswith("OBJECT<").alias(IS_OBJECT),
        F.json_object_keys(F.col(TEXT)).alias(KEYS),
    ] + [
        F.schema_of_variant(F.try_variant_get(F.col(VARIANT), f"$.{k}", "variant")).alias(_type_col(k))
        for k in DECLARED
    ]
    return parsed.select("*", F.inline(F.array(F.struct(*facts))))


def helper_columns() -> list[str]:
    """Columns ``parse_messages`` adds."""
    return [TEXT, VARIANT, IS_OBJECT, KEYS] + [_type_col(k) for k in DECLARED]


def json_type(name: str) -> Column:
    """Variant type name of a key's value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, ...

    Null when the key is absent.
    """
    return F.col(_type_col(name))


def present(name: str) -> Column:
    return json_type(name).isNotNull()


def is_null_or_absent(name: str) -> Column:
    return json_type(name).isNull() | (json_type(name) == "VOID")


def is_string(name: str) -> Column:
    return json_type(name) == "STRING"


def is_number(name: str) -> Column:
    t = json_type(name)
    return (t == "BIGINT") | t.startswith("DECIMAL(") | (t == "DOUBLE") | (t == "FLOAT")


def is_integral(name: str) -> Column:
    """A JSON number without a fractional part (``2.0`` counts, ``2.5`` does not)."""
    t = json_type(name)
    as_double = F.try_variant_get(F.col(VARIANT), f"$.{name}", "double")
    return (
        (t == "BIGINT")
        | (t.startswith("DECIMAL(") & t.endswith(",0)"))
        | (((t == "DOUBLE") | (t == "FLOAT")) & (as_double % 1 == 0))
    )


def type_ok(name: str) -> Column:
    if name in INTEGER_FIELDS:
        return is_integral(name)
    if name in NUMBER_FIELDS:
        return is_number(name)
    return is_string(name)


@dataclass(frozen=True)
class Rule:
    """One possible error: it applies to a message when ``cond`` holds."""

    cond: Column
    path: str
    rule: str

    def as_errors(self) -> Column:
        """``[(path, rule)]`` when the rule applies, else ``[]``."""
        err = F.struct(F.lit(self.path).alias("path"), F.lit(self.rule).alias("rule"))
        return F.when(self.cond, F.array(err).cast(ERROR_TYPE)).otherwise(empty_errors())


def _rule(cond: Column, path: str, rule: str) -> Rule:
    return Rule(F.coalesce(cond, F.lit(False)), path, rule)


def _on_object(cond: Column, path: str, rule: str) -> Rule:
    return _rule(F.col(IS_OBJECT) & cond, path, rule)


# ------------------------------------------------------------------ one rule each

def required_errors() -> list[Rule]:
    return [_on_object(~present(k), "$", "required") for k in REQUIRED]


def type_errors() -> list[Rule]:
    root = _rule(F.col(VARIANT).isNotNull() & ~F.col(IS_OBJECT), "$", "type")
    return [root] + [_on_object(present(k) & ~type_ok(k), f"$.{k}", "type") for k in DECLARED]


def min_length_errors() -> list[Rule]:
    return [
        _on_object(is_string(k) & (F.length(F.variant_get(F.col(VARIANT), f"$.{k}", "string")) < 1), f"$.{k}", "minLength")
        for k in MIN_LENGTH_FIELDS
    ]


def enum_errors() -> list[Rule]:
    out = []
    for k, allowed in ENUMS.items():
        value = F.when(is_string(k), F.try_variant_get(F.col(VARIANT), f"$.{k}", "string"))
        out.append(_on_object(present(k) & ~F.coalesce(value.isin(allowed), F.lit(False)), f"$.{k}", "enum"))
    return out


def minimum_errors() -> list[Rule]:
    out = []
    for k, low in MINIMUMS.items():
        as_dec = F.try_variant_get(F.col(VARIANT), f"$.{k}", "decimal(38,18)")
        as_double = F.try_variant_get(F.col(VARIANT), f"$.{k}", "double")
        below = F.coalesce(as_dec < F.lit(low), F.lit(False)) | (as_double < F.lit(float(low)))
        out.append(_on_object(is_number(k) & below, f"$.{k}", "minimum"))
    return out


def extra_keys() -> Column:
    """Sorted distinct keys of the object that the contract does not declare."""
    keys = F.col(KEYS)
    return F.array_sort(F.array_distinct(F.array_except(keys, F.array(*[F.lit(k) for k in DECLARED]))))


def additional_properties_errors() -> list[Rule]:
    return [_on_object(F.size(extra_keys()) > 0, "$", "additionalProperties")]


def datetime_format_errors() -> list[Rule]:
    out = []
    for k in DATETIME_FIELDS:
        text = F.variant_get(F.col(VARIANT), f"$.{k}", "string")
        well_formed = text.rlike(RFC3339_PATTERN) & _valid_calendar_time(text)
        out.append(_on_object(is_string(k) & ~F.coalesce(well_formed, F.lit(False)), f"$.{k}", "format"))
    return out


def _valid_calendar_time(text: Column) -> Column:
    """True when the date, clock time and offset of an RFC 3339 string are in range."""
    normal = F.regexp_replace(F.regexp_replace(text, "^(.{10})t", "$1T"), "z$", "Z")
    return parse_instant(normal).isNotNull() & normal.rlike(ISO_INSTANT_PATTERN)


def malformed_errors() -> list[Rule]:
    return [_rule(F.col(VARIANT).isNull(), "$", "malformed")]


RULES = {
    "required": required_errors,
    "type": type_errors,
    "minLength": min_length_errors,
    "enum": enum_errors,
    "minimum": minimum_errors,
    "additionalProperties": additional_properties_errors,
}


def empty_errors() -> Column:
    return F.array().cast(ERROR_TYPE)


def collect_errors(rules: list[Rule]) -> Column:
    """Array of the (path, rule) errors that apply.

    Each rule gives a zero- or one-element array; flattening them stays in
    generated code (unlike a lambda-based filter).
    """
    if not rules:
        return empty_errors()
    return F.flatten(F.array(*[r.as_errors() for r in rules]))


def contract_rules(check_format: bool = False) -> list[Rule]:
    """Every rule of the event contract, malformed values first."""
    rules = malformed_errors()
    for make in RULES.values():
        rules += make()
    if check_format:
        rules += datetime_format_errors()
    return rules


def all_errors(check_format: bool = False) -> Column:
    """Every contract error of a parsed message, as an array of (path, rule)."""
    return collect_errors(contract_rules(check_format))


def is_valid(check_format: bool = False) -> Column:
    """True when no contract rule applies; cheaper than building the errors."""
    any_error = F.lit(False)
    for r in contract_rules(check_format):
        any_error = any_error | r.cond
    return ~any_error


def validate_messages(messages: DataFrame, check_format: bool = False) -> DataFrame:
    """Per message: partition, offset, its errors and whether it is valid."""
    parsed = parse_messages(messages)
    return parsed.select(
        "partition", "offset", all_errors(check_format).alias("errors")
    ).withColumn("valid", F.size("errors") == 0)


def check_rule(messages: DataFrame, make_rules) -> DataFrame:
    """One row per error of one rule: partition, offset, path, rule."""
    parsed = parse_messages(messages)
    return parsed.select("partition", "offset", F.inline(collect_errors(make_rules())))


def check_required(messages: DataFrame) -> DataFrame:
    """Events missing required keys: one row per missing key."""
    parsed = parse_messages(messages)
    missing = [F.when(F.col(IS_OBJECT) & ~present(k), F.lit(k)) for k in REQUIRED]
    return parsed.select("partition", "offset", F.explode(F.array_compact(F.array(*missing))).alias("missing_key")).select(
        "partition", "offset", "missing_key", F.lit("$").alias("path"), F.lit("required").alias("rule")
    )


def check_types(messages: DataFrame) -> DataFrame:
    return check_rule(messages, type_errors)


def check_min_length(messages: DataFrame) -> DataFrame:
    return check_rule(messages, min_length_errors)


def check_enum(messages: DataFrame) -> DataFrame:
    return check_rule(messages, enum_errors)


def check_minimum(messages: DataFrame) -> DataFrame:
    return check_rule(messages, minimum_errors)


def check_datetime_format(messages: DataFrame) -> DataFrame:
    return check_rule(messages, datetime_format_errors)


def check_no_extra_fields(messages: DataFrame) -> DataFrame:
    """Objects carrying undeclared keys: one row each, with the sorted extra keys."""
    parsed = parse_messages(messages)
    return parsed.where(F.col(IS_OBJECT) & (F.size(extra_keys()) > 0)).select(
        "partition", "offset", F.lit("$").alias("path"), F.lit("additionalProperties").alias("rule"),
        extra_keys().alias("extra_keys"),
    )


def split_valid(messages: DataFrame, check_format: bool = False) -> tuple[DataFrame, DataFrame]:
    """(valid messages, rejected records with their raw text and errors).

    Validity is a plain boolean; the errors array is built only for the
    rejected records.
    """
    parsed = parse_messages(messages).withColumn("_valid", is_valid(check_format))
    valid = parsed.where(F.col("_valid")).drop(*helper_columns(), "_valid")
    rejected = parsed.where(~F.col("_valid")).select(
        "partition", "offset", F.col("value").cast("string").alias("event"), all_errors(check_format).alias("errors")
    )
    return valid, rejected


def validity(messages: DataFrame, check_format: bool = False) -> DataFrame:
    """Per message: partition, offset and whether the contract finds no error."""
    return parse_messages(messages).select("partition", "offset", is_valid(check_format).alias("valid"))


def validation_summary(validated: DataFrame) -> DataFrame:
    """Total, valid and invalid counts over messages with a ``valid`` flag."""
    return validated.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("valid")).alias("valid"),
    ).select("total", "valid", (F.col("total") - F.col("valid")).alias("invalid"))


def order_id_label() -> Column:
    """The object's order_id when it is a JSON string, else ``N/A``."""
    return F.coalesce(
        F.when(F.col(IS_OBJECT) & is_string("order_id"), F.variant_get(F.col(VARIANT), "$.order_id", "string")),
        F.lit("N/A"),
    )


def validation_errors(messages: DataFrame) -> DataFrame:
    """One line per contract error, labelled with the event's order id."""
    parsed = parse_messages(messages)
    return parsed.select(
        "partition", "offset", order_id_label().alias("order_id"), F.inline(all_errors())
    )

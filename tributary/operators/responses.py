"""API responses to flat profile records (the producer's transformation).

A response gives a record when its body is a JSON object with a non-empty
``results`` array; only the first person is used.  The person is flattened to
nine fields with one ``select`` of nested paths.  Rejected responses carry the
first reason that applies, so a bad fetch is set aside instead of ending the
run.
"""

from pyspark.sql import Column, DataFrame, functions as F

from tributary.functions.codec import is_json_object
from tributary.functions.profile import full_name, parse_decimal, street_address
from tributary.schemas import RESPONSE_SCHEMA

# Rejection reasons, in the order they are tested.
REASONS = ("no_body", "not_json", "no_results", "name_part", "street_part", "bad_coordinate")

# VARIANT type names of JSON numbers (integers, decimals, floats).
_NUMBER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")

RECORD_OUTPUT = ("full_name", "gender", "location", "city", "country",
                 "postcode_text", "postcode_is_number", "latitude", "longitude", "email")


def postcode_kind(pc: Column) -> Column:
    """'number', 'string', 'other' or NULL (missing or JSON null)."""
    kind = F.schema_of_variant(pc)
    return (F.when(pc.isNull() | F.is_variant_null(pc), F.lit(None).cast("string"))
            .when(kind == "STRING", F.lit("string"))
            .when(kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL"), F.lit("number"))
            .otherwise(F.lit("other")))


def postcode_text(pc: Column) -> Column:
    """The postcode as text: a string as it is, a number as JSON text."""
    kind = postcode_kind(pc)
    return (F.when(kind == "string", F.variant_get(pc, "$", "string"))
            .when(kind.isNotNull(), F.to_json(pc)))


def typed_postcode(text: Column, is_number: Column) -> Column:
    """The postcode with its JSON type again, from ``postcode_text`` and whether it was a number."""
    return F.when(is_number, F.parse_json(text)).otherwise(text.cast("variant"))


def parse_responses(responses: DataFrame, keep=("request_id",)) -> DataFrame:
    """Parse each body once: ``keep`` columns, ``_is_object``, the whole
    ``_results`` array and ``_person`` (its first element, NULL if none)."""
    body = F.col("body")
    parsed = F.from_json(body, RESPONSE_SCHEMA)
    return responses.select(
        *keep,
        is_json_object(body).alias("_is_object"),
        parsed["results"].alias("_results"),
    ).withColumn("_person", F.get(F.col("_results"), 0))


def person_fields(p: Column, with_variant: bool = True) -> list[Column]:
    """The flat record of one parsed person (lenient: missing parts give
    NULL in the derived field, never an error).  ``with_variant`` adds
    ``_postcode``, the postcode with its JSON type, for publishing."""
    name, loc = p["name"], p["location"]
    pc = loc["postcode"]
    cols = [
        full_name(name["title"], name["first"], name["last"]).alias("full_name"),
        p["gender"].alias("gender"),
        street_address(loc["street"]["number"], loc["street"]["name"]).alias("location"),
        loc["city"].alias("city"),
        loc["country"].alias("country"),
        postcode_text(pc).alias("postcode_text"),
        (postcode_kind(pc) == "number").alias("postcode_is_number"),
        parse_decimal(loc["coordinates"]["latitude"]).alias("latitude"),
        parse_decimal(loc["coordinates"]["longitude"]).alias("longitude"),
        p["email"].alias("email"),
    ]
    return cols + [pc.alias("_postcode")] if with_variant else cols


def reject_reason(body: Column, is_object: Column, results: Column, p: Column) -> Column:
    """First reason a response gives no record, NULL when it gives one."""
    name, street, coords = p["name"], p["location"]["street"], p["location"]["coordinates"]
    return (F.when(body.isNull(), "no_body")
            .when(~is_object, "not_json")
            .when(F.coalesce(F.size(results), F.lit(0)) <= 0, "no_results")
            .when(name["title"].isNull() | name["first"].isNull() | name["last"].isNull(), "name_part")
            .when(street["number"].isNull() | street["name"].isNull(), "street_part")
            .when(parse_decimal(coords["latitude"]).isNull() | parse_decimal(coords["longitude"]).isNull(),
                  "bad_coordinate"))


def classify_responses(responses: DataFrame, keep=("request_id",)) -> DataFrame:
    """``keep`` columns, ``reason`` (NULL for accepted responses) and the
    flattened first person, from one parse of each body."""
    cols = list(dict.fromkeys([*keep, "body"]))
    parsed = parse_responses(responses.select(*cols), keep=cols)
    p = F.col("_person")
    return parsed.select(
        *keep,
        reject_reason(F.col("body"), F.col("_is_object"), F.col("_results"), p).alias("reason"),
        *person_fields(p),
    )


def records(responses: DataFrame, keep=("request_id",)) -> DataFrame:
    """Accepted responses only: ``keep`` columns plus the record columns and
    ``_postcode`` (the VARIANT to publish)."""
    return classify_responses(responses, keep).where(F.col("reason").isNull()).drop("reason")


def rejected(responses: DataFrame, keep=("request_id",)) -> DataFrame:
    """Rejected responses: ``keep`` columns and ``reason``."""
    return classify_responses(responses, keep).where(F.col("reason").isNotNull()).select(*keep, "reason")


def gives_record(responses: DataFrame) -> DataFrame:
    """All responses with a boolean ``gives_record`` column."""
    cols = [c for c in responses.columns if c != "body"]
    return (classify_responses(responses, keep=tuple(cols))
            .select(*cols, F.col("reason").isNull().alias("gives_record")))

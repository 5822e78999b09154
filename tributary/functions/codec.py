"""JSON codec of topic messages.

The consumer reads a message as UTF-8 text and parses it permissively against
a fixed schema: a field of the wrong type becomes NULL while the other fields
survive, and a payload that is not a JSON object yields an all-NULL row.  The
producer writes records with ``to_json`` keeping NULL fields, so a record
round-trips through the topic.
"""

from pyspark.sql import Column, functions as F, types as T

from tributary.schemas import RECORD_FIELDS, RECORD_SCHEMA

# Parse options shared by every decode: keep NULL fields on write, and the
# permissive parse is Spark's default on read.
_WRITE_OPTIONS = {"ignoreNullFields": "false"}

# A schema that never mismatches: a JSON object of any shape parses to a map,
# anything else (truncated text, a bare literal, an array) to NULL.
_ANY_OBJECT = T.MapType(T.StringType(), T.StringType())


def message_text(value: Column) -> Column:
    """Payload bytes as text.  A cast, not ``decode``: invalid UTF-8 does not
    fail the query, it only garbles that field."""
    return value.cast("string")


def decode_record(text: Column, schema: T.StructType = RECORD_SCHEMA) -> Column:
    """Parse message text into the typed record struct (NULL for empty or NULL
    text, all-NULL fields for text that is not a JSON object)."""
    return F.from_json(text, schema)


# Fields that a JSON value of another type turns into NULL.
_TYPED_FIELDS = tuple(f.name for f in RECORD_SCHEMA if not isinstance(f.dataType, T.StringType))


def repeated_fields(text: Column) -> Column:
    """The last values of the typed fields, whatever their JSON type, if the
    text names one of them twice or more; else NULL.

    The reader keeps an earlier value when a later one has the wrong type, so a
    repeated field is read as a VARIANT, which takes any value."""
    again = F.lit(False)
    for name in _TYPED_FIELDS:
        first = F.position(F.lit(name), text)
        again = again | (F.position(F.lit(name), text, first + 1) > first)
    return F.when(again, F.from_json(text, T.StructType([T.StructField(n, T.VariantType()) for n in _TYPED_FIELDS])))


def typed_field(value: Column, name: str) -> Column:
    """A field's VARIANT value under the type rules of the record schema."""
    if name == "postcode":
        return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "int"))
    alone = F.concat(F.lit('{"value": '), F.to_json(value), F.lit("}"))
    return F.from_json(alone, T.StructType([T.StructField("value", RECORD_SCHEMA[name].dataType)]))["value"]


def record_columns(struct_col: str = "_record", fields=RECORD_FIELDS, repeated_col: str | None = None) -> list[Column]:
    """The decoded struct expanded to top-level columns; ``repeated_col`` holds
    ``repeated_fields`` of the same text."""
    def column(name: str) -> Column:
        decoded = F.col(f"{struct_col}.{name}")
        if repeated_col is None or name not in _TYPED_FIELDS:
            return decoded.alias(name)
        last = F.col(f"{repeated_col}.{name}")
        return F.when(last.isNotNull(), typed_field(last, name)).otherwise(decoded).alias(name)

    return [column(name) for name in fields]


def object_fields(text: Column) -> Column:
    """Map of the top-level fields of a JSON object to their JSON text, NULL
    when the text is not a JSON object.  Follows the same parser rules as
    ``decode_record`` (single quotes and trailing text accepted; a repeated
    field appears once per occurrence)."""
    return F.from_json(text, _ANY_OBJECT)


# Parses nothing but reports whether the text is a JSON object at all.
_PROBE = T.StructType([T.StructField("_corrupt", T.StringType())])


def is_json_object(text: Column) -> Column:
    """True when the text parses as a JSON object under the decode rules
    (single quotes and trailing text accepted).  Cheaper than
    ``object_fields``: the probe schema has no fields to convert."""
    probe = F.from_json(text, _PROBE, {"columnNameOfCorruptRecord": "_corrupt"})
    return probe.isNotNull() & probe["_corrupt"].isNull()


def encode_record(*cols: Column) -> Column:
    """UTF-8 JSON bytes of a struct of ``cols``; NULL fields are written as
    JSON null rather than left out, VARIANT fields keep their JSON type."""
    return F.encode(F.to_json(F.struct(*cols), _WRITE_OPTIONS), "UTF-8")


def all_null(*cols: Column) -> Column:
    """True when every one of ``cols`` is NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & c.isNull()
    return cond

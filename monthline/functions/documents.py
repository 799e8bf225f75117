"""Strict parsing of the publisher's JSON documents against a declared schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only these fields are parsed. Any others in a document are ignored.
_DOCUMENT_FIELDS = (
    "config: struct<series: array<struct<name: string>>>, "
    "periods: array<struct<name: string, values: array<string>>>"
)
_ENVELOPE_SCHEMA = (
    f"items array<struct<{_DOCUMENT_FIELDS}, seal: string>>, damaged string"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def parse_document(body: Column) -> Column:
    """Parse ``body``, returning null unless it is exactly one complete JSON object.

    ``from_json`` stops after the first value and returns partial results for malformed input. The
    body is therefore wrapped in an array between two sentinels, which contain its hash so that it
    cannot forge them. They parse as the first and third elements only if the body is a single
    value. The parser marks both type mismatches and syntax errors as corrupt records, so the few
    corrupt records get a second, schemaless parse to distinguish the two.
    """
    digest = F.xxhash64(body).cast("string")
    sentinel = F.concat(F.lit('{"seal":"'), digest, F.lit('"}'))
    envelope_json = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        body,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )

    def unwrap(envelope: Column) -> Column:
        start_sentinel, document, end_sentinel = (
            F.get(envelope["items"], i) for i in range(3)
        )
        sentinels_match = (start_sentinel["seal"] == digest) & (
            end_sentinel["seal"] == start_sentinel["seal"]
        )
        is_well_formed = (
            envelope["damaged"].isNull() | F.try_parse_json(envelope_json).isNotNull()
        )
        return F.when(sentinels_match & is_well_formed, document)

    # Bind the envelope to a lambda argument so it is parsed once rather than on every reference.
    return F.get(
        F.transform(
            F.array(F.from_json(envelope_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)),
            unwrap,
        ),
        0,
    )

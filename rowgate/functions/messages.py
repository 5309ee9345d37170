"""Message encoding for topic sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fields of a person message, in order.
PERSON_MESSAGE_FIELDS = ("name", "age", "office")


def json_message(fields: Sequence[str]) -> Column:
    """Compact JSON object of ``fields`` in the given order.

    Keys whose value is NULL are omitted, strings are escaped as JSON requires
    with non-ASCII characters left as they are, integers are written plainly.
    """
    return F.to_json(F.struct(*[F.col(f) for f in fields]))


def person_message() -> Column:
    """The person message: ``name``, ``age`` and ``office``."""
    return json_message(PERSON_MESSAGE_FIELDS)


def utf8_bytes(text: Column) -> Column:
    """Length of a string's UTF-8 encoding in bytes."""
    return F.octet_length(text)

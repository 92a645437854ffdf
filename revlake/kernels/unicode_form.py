"""Unicode normalization and locale-independent lowercasing."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    length,
    octet_length,
    struct,
    when,
)

from revlake.functions.text import ascii_lower
from revlake.kernels.values import python_values

_NORMALIZED_FORMS_ARROW_TYPE = pa.struct(
    [("nfc", pa.string()), ("lowered", pa.string()), ("folded", pa.string())]
)


def spellings(text: Column) -> Column:
    """Return the ``nfc``, ``lowered`` and ``folded`` (lowercased NFC) forms of ``text``. ASCII is not sent to Python."""
    is_ascii = octet_length(text) == length(text)
    normalize_udf = arrow_udf(
        _normalize_batch, "nfc string, lowered string, folded string"
    )
    ascii_forms = struct(
        text.alias("nfc"),
        ascii_lower(text).alias("lowered"),
        ascii_lower(text).alias("folded"),
    )
    return coalesce(normalize_udf(when(~is_ascii, text)), ascii_forms)


def _normalize_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            None if text is None else _normalize_text(text)
            for text in python_values(texts)
        ],
        _NORMALIZED_FORMS_ARROW_TYPE,
    )


def _normalize_text(text: str) -> tuple[str, str, str]:
    nfc = unicodedata.normalize("NFC", text)
    return nfc, text.lower(), nfc.lower()

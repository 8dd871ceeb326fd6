"""Replace personally identifiable information (PII) with keyed, format-preserving pseudonyms.

A pseudonym depends only on the value and the key. Equal values map to the same pseudonym across documents, tasks and
runs, and distinct values never collide, with no shuffle or lookup table. The key also reverses the mapping, so the
output is pseudonymised, not anonymised: protect the key as you would the original data.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.feistel import FeistelCipher
from holdfast.llm.frames import unique_column_name
from holdfast.llm.identifiers import (
    PII_FORMATS,
    PII_PREFILTER_PATTERN,
    PII_KINDS,
    PiiFormat,
)
from holdfast.llm.tasks import map_texts

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONF_KEY = "spark.holdfast.pseudonyms.secret"

_DEMO_KEY = b"public demonstration key"

_RESULT_SCHEMA = (
    "struct<text: string, spans: array<struct<kind: string, start: int, length: int>>>"
)
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "length": pa.int32()})


def get_secret_key(spark: SparkSession) -> bytes:
    """Return the key configured in :data:`SECRET_CONF_KEY`. If unset, warn and fall back to a public demo-only key."""
    key = spark.conf.get(SECRET_CONF_KEY, None)
    if not key:
        warnings.warn(
            f"{SECRET_CONF_KEY} is not set, so anyone can turn these pseudonyms back",
            stacklevel=2,
        )
    return key.encode() if key else _DEMO_KEY


def _find_replacements(
    line: str, cipher: FeistelCipher, formats: Sequence[PiiFormat]
) -> list[tuple[int, int, str, str]]:
    """Return ``(start, end, kind, pseudonym)`` for every valid PII value in a line, sorted by position."""
    replacements = []
    for kind, pattern, convert in formats:
        pos, prev_end, masked_parts = 0, 0, []
        while match := pattern.search(line, pos):
            pseudonym = convert(cipher, match)
            if pseudonym is None:
                pos = match.start() + 1
                continue
            start, pos = match.span("value")
            replacements.append((start, pos, kind, pseudonym))
            masked_parts += [line[prev_end:start], "\0" * (pos - start)]
            prev_end = pos
        line = "".join(masked_parts) + line[prev_end:]
    return sorted(replacements)


def pseudonymise_text(
    text: str, cipher: FeistelCipher, formats: Sequence[PiiFormat] = PII_FORMATS
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymised text and each pseudonym's ``(kind, start, length)`` in it. Matches never span lines."""
    prefilter = re.compile(PII_PREFILTER_PATTERN)
    parts = []
    spans = []
    prev_end = 0
    length_delta = 0
    line_end = 0
    while match := prefilter.search(text, line_end):
        line_start = text.rfind("\n", 0, match.start()) + 1
        line_end = text.find("\n", match.start()) % (len(text) + 1)
        for start, end, kind, pseudonym in _find_replacements(
            text[line_start:line_end], cipher, formats
        ):
            parts += [text[prev_end : line_start + start], pseudonym]
            spans.append((kind, line_start + start + length_delta, len(pseudonym)))
            prev_end = line_start + end
            length_delta = length_delta + len(pseudonym) - (end - start)
    return "".join(parts) + text[prev_end:], spans


def pseudonymise(
    documents: DataFrame,
    key: bytes,
    kinds: Collection[str] = PII_KINDS,
    text_col: str = "text",
    reverse: bool = False,
) -> DataFrame:
    """Replace PII throughout each text and add ``pii_spans``, overwriting any existing column of that name.

    Each span has a pseudonym's ``kind``, zero-based ``start`` and ``length``, in code points. Values that fail
    checksum, range or date validation are left as is. Texts without PII, including null and empty ones, are
    unchanged and get an empty span list. All rows and other columns are preserved.

    With ``reverse``, the same key restores the values. Only a date's zero padding or month abbreviation may differ.
    """
    if not key or not set(kinds) <= set(PII_KINDS):
        raise ValueError(
            f"Pseudonyms need a key, and kinds among {', '.join(PII_KINDS)}"
        )
    cipher = FeistelCipher(key, -1 if reverse else 1)
    formats = [fmt for fmt in PII_FORMATS if fmt.kind in kinds]

    def pseudonymise_batch(texts: pa.Array) -> pa.Array:
        results = (
            (
                pseudonymise_text(text.as_py(), cipher, formats)
                if text.is_valid
                else (None, [])
            )
            for text in texts
        )
        return pa.array(
            results,
            pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)}),
            size=len(texts),
        )

    temp_col = unique_column_name(documents, "rewritten")
    text = F.col(text_col)
    # Prefilter in the JVM so texts that cannot match any PII format are never sent to Python.
    candidate_text = F.when(text.rlike(PII_PREFILTER_PATTERN), F.make_valid_utf8(text))
    processed = documents.withColumn(
        temp_col, map_texts(candidate_text, pseudonymise_batch, _RESULT_SCHEMA)
    )
    result = F.col(temp_col)
    return processed.withColumns(
        {text_col: F.coalesce(result["text"], text), "pii_spans": result["spans"]}
    ).drop(temp_col)

"""Strict JSON (RFC 8259) in command text: string members of an object, and validity.

Command text is a fixed JSON template with names inserted unescaped.  The template is valid JSON,
so a text can only be invalid when an inserted name holds a double quote, a backslash or a control
character.  :func:`needs_json_check` finds those rows inside the JVM; only they go to the
Arrow-batched strict parser, so the Python path sees a tiny fraction of the commands.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A quote, a backslash or a C0 control character anywhere in the text between the template's
# own quotes.  Template-only text ({"topic":"...","channel":"..."}) has quotes too, so the test is
# on the inserted names, which callers pass in.
_SUSPICIOUS = r'["\\\x00-\x1f]'


def needs_json_check(name: str | Column) -> Column:
    """True when an inserted name could make the surrounding JSON template invalid."""
    c = F.col(name) if isinstance(name, str) else name
    return F.coalesce(c.rlike(_SUSPICIOUS), F.lit(False))


def string_member(text: str | Column, name: str) -> Column:
    """The member ``name`` of a JSON object, if it is a string; NULL for anything else.

    ``text`` must be one object and nothing more.  The parser stops after the first value, so the
    text is read as the first element of an array whose end shows that all of it was used.
    """
    c = F.col(text) if isinstance(text, str) else text
    parsed = F.try_parse_json(F.concat(F.lit("["), c, F.lit(',"end"]')))
    complete = (F.try_variant_get(parsed, "$[1]", "string") == "end") & F.try_variant_get(parsed, "$[2]", "variant").isNull()
    member = f"$[0].{name}"
    is_string = F.schema_of_variant(F.try_variant_get(parsed, member, "variant")) == "STRING"
    return F.when(complete & is_string, F.try_variant_get(parsed, member, "string"))


def _reject_constant(token: str):
    raise ValueError(f"non-standard JSON constant {token}")


def _valid(text) -> bool:
    if text is None:
        return True
    try:
        json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return False
    return True


@F.pandas_udf(T.BooleanType())
def is_valid_json(texts: pd.Series) -> pd.Series:
    """RFC 8259 validity of each text; NULL counts as valid.  NaN and Infinity are rejected."""
    return texts.map(_valid).astype(bool)

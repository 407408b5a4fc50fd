"""Strict JSON reading on top of Spark's VARIANT type.

``try_parse_json`` reads the first JSON value of a text and ignores what
follows it, so on its own it would accept ``{"a":1} junk``. The checks below
make "one JSON value, surrounding white space ignored" exact while staying in
the JVM: the text is parsed as the only element of an array with a closing
mark behind it, which nothing but a single value leaves intact, and scalars are
matched by their grammar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.functions.numbers import trim_ws

_NUMBER = r"^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$"
_STRING = r'^"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*+)*+"$'
# Stands behind the array that holds the parsed text.
_END = "end of text"

NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def with_json(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out`` = ``struct<kind string, value variant>`` classifying column ``text``.

    ``kind`` is NULL for NULL text, ``invalid`` when the text is not exactly
    one JSON value, else one of ``object array string number true false
    null``; ``value`` is the parsed value when valid. The trimmed text and the
    parse are separate projection steps, so each is computed once per row.
    """
    t, p = f"{out}__text", f"{out}__parsed"
    df = df.withColumn(t, trim_ws(F.col(text))).withColumn(p, _held(F.col(t))).withColumn(p, _only_value(F.col(p)))
    tc, pc = F.col(t), F.col(p)
    first, last = F.substring(tc, 1, 1), F.substring(tc, -1, 1)
    kind = (F.when(F.col(text).isNull(), F.lit(None))
            .when((first == "{") & (last == "}") & pc.isNotNull(), F.lit("object"))
            .when((first == "[") & (last == "]") & pc.isNotNull(), F.lit("array"))
            .when(tc.isin("true", "false", "null"), tc)
            .when(tc.rlike(_NUMBER) & pc.isNotNull(), F.lit("number"))
            .when(tc.rlike(_STRING) & pc.isNotNull(), F.lit("string"))
            .otherwise(F.lit("invalid")))
    df = df.withColumn(f"{out}__kind", kind)
    kc = F.col(f"{out}__kind")
    present = (kc.isNotNull() & ~kc.isin("invalid", "null", "false")
               & ~((kc == "number") & (tc.try_cast("double") == 0))
               & ~((kc == "string") & (tc == '""')))
    valid = kc.isNotNull() & (kc != "invalid")
    found = F.struct(kc.alias("kind"), F.when(valid, pc).alias("value"), F.coalesce(present, F.lit(False)).alias("present"))
    # Filters on the result stop at the generator; moved below it they would parse every text again.
    kept = [x for x in df.columns if x not in (t, p, f"{out}__kind", out)]
    return df.select(*kept, F.explode(F.array(found)).alias(out))


def _held(text: Column) -> Column:
    """The text parsed as the element of an array, with a mark behind that array."""
    return F.try_parse_json(F.concat(F.lit("[["), text, F.lit(f'],"{_END}"]')))


def _only_value(held: Column) -> Column:
    """The value of a text that ``_held`` parsed, if it is exactly one, else NULL."""
    alone = (F.try_variant_get(held, "$[1]", "string") == _END) & F.try_variant_get(held, "$[0][1]", "variant").isNull()
    return F.when(alone, F.try_variant_get(held, "$[0][0]", "variant"))


def vget(v: Column, path: str) -> Column:
    """The JSON value at ``path`` as a variant; NULL when the member is absent."""
    return F.try_variant_get(v, path, "variant")


def vtype(v: Column, path: str = "$") -> Column:
    """Type name of the value at ``path`` (``VOID`` for JSON null, NULL when absent)."""
    return F.schema_of_variant(vget(v, path) if path != "$" else v)


def vstr(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else NULL."""
    return F.when(vtype(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def vbool(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON boolean, else NULL."""
    return F.when(vtype(v, path) == "BOOLEAN", F.try_variant_get(v, path, "boolean"))


def is_numeric_type(t: Column) -> Column:
    return t.isin(*NUMERIC_TYPES) | t.startswith("DECIMAL")


def vnum(v: Column, path: str) -> Column:
    """The value at ``path`` as a double when it is a JSON number, else NULL."""
    return F.when(is_numeric_type(vtype(v, path)), F.try_variant_get(v, path, "double"))


def vint(v: Column, path: str, sql_type: str = "int") -> Column:
    """The value at ``path`` when it is a whole JSON number within range, else NULL."""
    num = vnum(v, path)
    return F.when(num == F.floor(num), num.try_cast(sql_type))


def vobject(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON object, else NULL."""
    sub = vget(v, path)
    return F.when(F.schema_of_variant(sub).startswith("OBJECT"), sub)


def vtruthy(v: Column, path: str) -> Column:
    """JavaScript truthiness of the value at ``path``; absent is false."""
    t = vtype(v, path)
    return (F.when(t.isNull() | (t == "VOID"), F.lit(False))
            .when(t == "BOOLEAN", F.try_variant_get(v, path, "boolean"))
            .when(is_numeric_type(t), F.coalesce(F.try_variant_get(v, path, "double") != 0, F.lit(False)))
            .when(t == "STRING", F.try_variant_get(v, path, "string") != "")
            .otherwise(F.lit(True)))

"""JSON helpers built on Spark's Variant type.

Landed bodies are parsed once with ``try_parse_json`` into a Variant, which
keeps every member (unknown ones included) in a compact binary form.  Fields
are then read with ``try_variant_get``, whose casts give the loose integer
reading the sales rules need: a JSON integer is itself, a fractional number is
cut toward zero, whole-number text (optionally signed, padded with spaces) is
read, true/false are 1/0, and anything else is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def member_text(v: Column, path: str) -> Column:
    """A member as text: NULL when missing or JSON null, otherwise its text value
    (strings unquoted, other values as their JSON text)."""
    m = F.try_variant_get(v, path, "variant")
    return F.when(m.isNull() | F.is_variant_null(m), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.try_variant_get(m, "$", "string"), F.to_json(m))
    )


def member_json(v: Column, path: str) -> Column:
    """A member as JSON text (a string keeps its quotes); NULL when missing or null."""
    m = F.try_variant_get(v, path, "variant")
    return F.when(m.isNull() | F.is_variant_null(m), F.lit(None).cast("string")).otherwise(F.to_json(m))


def has_member(v: Column, path: str) -> Column:
    """True when the member exists, even if its value is JSON null."""
    return F.coalesce(F.try_variant_get(v, path, "variant").isNotNull(), F.lit(False))


def loose_int(v: Column, path: str) -> Column:
    """Loose integer reading of a member; NULL when missing, null or unreadable."""
    return F.try_variant_get(v, path, "bigint")


def loose_int_or_zero(v: Column, path: str) -> Column:
    """Loose integer reading with missing, null and unreadable read as 0."""
    return F.coalesce(loose_int(v, path), F.lit(0).cast("bigint"))


def unreadable_int(v: Column, path: str) -> Column:
    """True when the member is present and non-null but has no integer reading."""
    m = F.try_variant_get(v, path, "variant")
    return m.isNotNull() & ~F.is_variant_null(m) & F.try_variant_get(m, "$", "bigint").isNull()


def array_of(v: Column, path: str) -> Column:
    """A member that is a JSON array, as ARRAY<VARIANT>; NULL otherwise."""
    return F.try_variant_get(v, path, "array<variant>")


def size_or_zero(arr: Column) -> Column:
    """Length of an array as BIGINT, 0 when the array is NULL."""
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("bigint")


# Bodies below this many bytes are within the limits of a Variant.
SMALL_BODY = 8_000_000


def is_object(body: Column) -> Column:
    """True if the text is exactly one JSON object that can be read; NULL for NULL.

    The JSON functions ignore what follows the first value, so the body must also be the
    only element of an array and a member of an object.  They don't build the value, which
    only large bodies need: those may be beyond the parser's limits."""
    alone = (F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1) & F.json_object_keys(
        F.concat(F.lit('{"v":'), body, F.lit("}"))).isNotNull()
    valid = F.json_object_keys(body).isNotNull() & F.coalesce(alone, F.lit(False))
    readable = (F.octet_length(body) < SMALL_BODY) | F.try_parse_json(body).isNotNull()
    return F.when(body.isNotNull(), valid & readable)


# Payload levels stripped by plain projections before the general fold.
UNROLLED_LEVELS = 4


def _payload_object(v: Column) -> Column:
    return F.try_variant_get(v, "$.payload", "struct<>").isNotNull()


def _fold_unwrap(v: Column, body: Column) -> Column:
    """General unwrap of any depth: a fold bounded by the occurrences of the key
    text ``payload`` (or of a ``\\u`` escape, which could spell it) in the body."""
    bound = (
        (F.length(body) - F.length(F.replace(body, F.lit("payload"), F.lit("")))) / 7
        + (F.length(body) - F.length(F.replace(body, F.lit("\\u"), F.lit("")))) / 2
    ).cast("int")
    start = F.struct(v.alias("v"), F.lit(0).alias("d"))

    def step(acc: Column, _x: Column) -> Column:
        nxt = F.try_variant_get(acc["v"], "$.payload", "variant")
        return F.when(_payload_object(acc["v"]), F.struct(nxt.alias("v"), (acc["d"] + 1).alias("d"))).otherwise(acc)

    return F.aggregate(F.array_repeat(F.lit(0), F.coalesce(bound, F.lit(0))), start, step)


def with_unwrapped(df: DataFrame, body: str = "body", inner: str = "inner", depth: str = "depth",
                   parsed: Column | None = None) -> DataFrame:
    """Add ``inner`` (the body parsed as a Variant with ``{"payload": {...}}``
    wrappers stripped) and ``depth`` (levels stripped).  ``parsed`` is the body's
    Variant if the caller has it already.

    While the value is an object whose ``payload`` member is itself an object,
    the value becomes that member.  ``inner`` is NULL (``depth`` 0) when the
    body is not a JSON object.  The first levels are separate projections,
    each evaluated once per row inside generated code; bodies still wrapped
    after them (rare) go through the general fold.
    """
    value = parsed if parsed is not None else F.try_parse_json(F.col(body))
    out = df.withColumn(inner, value).withColumn(depth, F.lit(0))
    for _ in range(UNROLLED_LEVELS):
        nested = _payload_object(F.col(inner))
        out = out.withColumn(depth, F.when(nested, F.col(depth) + 1).otherwise(F.col(depth))).withColumn(
            inner, F.when(nested, F.try_variant_get(F.col(inner), "$.payload", "variant")).otherwise(F.col(inner)))
    deeper = _payload_object(F.col(inner))
    out = out.withColumn("_fold", F.when(deeper, _fold_unwrap(F.col(inner), F.col(body))))
    out = out.withColumn(depth, F.when(deeper, F.col(depth) + F.col("_fold.d")).otherwise(F.col(depth))).withColumn(
        inner, F.when(deeper, F.col("_fold.v")).otherwise(F.col(inner))).drop("_fold")
    obj = F.try_variant_get(F.col(inner), "$", "struct<>").isNotNull()
    return out.withColumn(depth, F.when(obj, F.col(depth)).otherwise(F.lit(0))).withColumn(
        inner, F.when(obj, F.col(inner)))


def splice_members(obj_json: Column, members: list[tuple[str, Column]]) -> Column:
    """Add members to a compact JSON object text (``{...}``) by splicing text.

    Each value must already be JSON text (a number, ``true``/``false``, ...).
    """
    added = F.concat_ws(",", *[F.concat(F.lit(f'"{k}":'), val) for k, val in members])
    body = F.substring(obj_json, F.lit(1), F.length(obj_json) - 1)
    sep = F.when(obj_json == F.lit("{}"), F.lit("")).otherwise(F.lit(","))
    return F.concat(body, sep, added, F.lit("}"))

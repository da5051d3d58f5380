"""Classification of landed fetch attempts and the error text the service reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sellerflow.functions.json import member_text

# HTTP statuses after which a fetch is worth retrying
RETRYABLE_STATUSES = (429, 503, 504)


def is_ok(status: Column) -> Column:
    return F.coalesce(status.between(200, 299), F.lit(False))


def is_retryable(status: Column) -> Column:
    return F.coalesce(status.isin(*RETRYABLE_STATUSES), F.lit(False))


def _nonempty(c: Column) -> Column:
    return F.when(c.isNotNull() & (c != F.lit("")), c)


def error_message(status: Column, body: Column) -> Column:
    """``HTTP <status>: <text>`` for a failed attempt, NULL for a 2xx one.

    The text comes from the first element of ``errors`` (``code - `` prefix when
    the code is non-empty, then its message, else its details, else the element
    as JSON), else a top-level ``message``, else ``error``, else the first 500
    characters of a non-blank body, else ``(empty response)``.
    """
    v = F.try_parse_json(body)
    obj = F.try_variant_get(v, "$", "struct<>").isNotNull()
    errors = F.try_variant_get(v, "$.errors", "array<variant>")
    first = F.get(errors, 0)
    has_first = obj & F.coalesce(F.size(errors) > 0, F.lit(False))
    code = _nonempty(member_text(first, "$.code"))
    text = F.coalesce(
        _nonempty(member_text(first, "$.message")),
        _nonempty(member_text(first, "$.details")),
        F.to_json(first),
    )
    from_errors = F.concat(F.when(code.isNotNull(), F.concat(code, F.lit(" - "))).otherwise(F.lit("")), text)
    has_message = obj & F.try_variant_get(v, "$.message", "variant").isNotNull()
    has_error = obj & F.try_variant_get(v, "$.error", "variant").isNotNull()
    blank = F.coalesce(body.rlike(r"^\s*$"), F.lit(True))
    detail = (
        F.when(has_first, from_errors)
        .when(has_message, F.coalesce(member_text(v, "$.message"), F.lit("null")))
        .when(has_error, F.coalesce(member_text(v, "$.error"), F.lit("null")))
        .when(~blank, F.substring(body, 1, 500))
        .otherwise(F.lit("(empty response)"))
    )
    return F.when(is_ok(status), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("HTTP "), status.cast("string"), F.lit(": "), detail)
    )

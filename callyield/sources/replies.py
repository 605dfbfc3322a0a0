"""Replies of the outside text model: chat completions that should read 'EXPLANATION: … | RECOMMENDATION: …'."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callyield.functions.strict_json import parse_object, string_value
from callyield.functions.values import strip
from callyield.operators.frames import with_pushdown_barrier

REPLY_TIMEOUT_SECONDS = 15

# Labels for the two parts of a reply, and the fallback used when the recommendation is missing.
EXPLANATION_LABEL = "EXPLANATION:"
RECOMMENDATION_LABEL = "RECOMMENDATION:"
DEFAULT_RECOMMENDATION = "Follow up within 48 hours."


def parse_replies(replies: DataFrame) -> DataFrame:
    """Add ``usable``, ``explanation`` and ``recommendation`` to rows with ``http_status`` and ``body``.

    A reply is usable if it has a 2xx status and its first choice has text. Otherwise the other two columns are null.
    """
    content = F.when(
        F.col("http_status").between(200, 299),
        string_value(_extract_first_choice_content()),
    )
    is_usable = F.isnotnull("_parts")
    recommendation = F.coalesce(
        _extract_part(1, RECOMMENDATION_LABEL), F.lit(DEFAULT_RECOMMENDATION)
    )
    return with_pushdown_barrier(replies, _parts=F.split(content, r"\|")).select(
        *replies.columns,
        is_usable.alias("usable"),
        _extract_part(0, EXPLANATION_LABEL).alias("explanation"),
        F.when(is_usable, recommendation).alias("recommendation"),
    )


def _extract_first_choice_content() -> Column:
    """Extract ``choices[0].message.content``.

    The explicit schema handles duplicate keys; the variant fallback handles later choices that do not match it.
    """
    typed_choices = parse_object(
        "body", "choices: array<struct<message: struct<content: variant>>>"
    )["choices"]
    variant_choices = parse_object("body", "choices: variant")["choices"]
    return F.coalesce(
        F.get(typed_choices, 0)["message"]["content"],
        F.try_variant_get(variant_choices, "$[0].message.content", "variant"),
    )


def _extract_part(index: int, label: str) -> Column:
    return strip(F.replace(F.get("_parts", index), F.lit(label), F.lit("")))

"""Strict JSON parsing that matches a web service's validation.

By default, Spark's parser accepts single quotes and NaN, ignores trailing content after the first value, and coerces
any value to a string if the schema asks for one. These expressions reject such input and run entirely in the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from callyield.functions.values import as_column

PLAIN_INTEGER = r"\A-?[0-9]++\z"
PLAIN_DECIMAL = r"\A-?[0-9]++(?:\.[0-9]++)?\z"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: Column | str, fields: str) -> Column:
    """Parse the text into a struct of the given DDL ``fields``, or null unless it is exactly one JSON object.

    The text is wrapped in an array and followed by a sentinel object containing its hash. The parser reaches the
    sentinel only if the text is one complete value with no trailing content. Duplicate keys keep the last value.
    """
    text = as_column(text)
    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"_seal":'), checksum.cast("string"), F.lit("}]")
    )
    parsed = F.from_json(
        wrapped, f"array<struct<{fields}, _seal: bigint>>", _STRICT_JSON_OPTIONS
    )

    def extract_if_valid(pair: Column) -> Column:
        return F.when(
            (F.size(pair) == 2) & (F.get(pair, 1)["_seal"] == checksum), F.get(pair, 0)
        )

    # Bind the result to a lambda argument so the JSON is parsed once, however often ``extract_if_valid`` reads it.
    return F.transform(F.array(parsed), extract_if_valid)[0]


def string_value(variant: Column) -> Column:
    """Extract a JSON string from a variant. Other types yield null because only strings can be cast to binary."""
    return variant.try_cast("binary").cast("string")

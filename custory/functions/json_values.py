"""Strict JSON parsing built on Spark's variant type.

``from_json`` is lenient: it coerces numbers to timestamps and objects to strings, and ignores content after the first
value. A variant preserves each value's JSON type, so the structure can be validated before casting.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_NUMERIC_MEMBER_PATTERN = r'"\s*+:\s*+[-\d]'
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_STRING_CHAR_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'

# Input up to this size is too short to exceed Spark's parser limits on nesting depth, number length and key length.
_LIMIT_CHECK_THRESHOLD_BYTES = 1_000
_MAX_NESTING_DEPTH = 32
_MAX_NUMBER_DIGITS = 300
_MAX_NAME_LENGTH = 10_000


@dataclass(frozen=True)
class JsonValue:
    """Accessor for the value at `path` in the variant column `root`. A missing value is treated as JSON null."""

    root: Column
    path: str = "$"

    def __getitem__(self, member: str) -> "JsonValue":
        return JsonValue(self.root, f"{self.path}['{member}']")

    def read(self, data_type: str) -> Column:
        """Cast the value to `data_type`. Parts that fail to cast become null; any value can be cast to string."""
        return F.try_variant_get(self.root, self.path, data_type)

    def text(self) -> Column:
        return self.read("string")

    def items(self) -> Column:
        return self.read("array<variant>")

    def members(self) -> Column:
        return self.read("map<string,variant>")

    def is_null(self) -> Column:
        return self.text().isNull()

    def is_object(self) -> Column:
        return self.read("struct<>").isNotNull()

    def is_array(self) -> Column:
        return self.read("array<struct<>>").isNotNull()

    def is_scalar(self) -> Column:
        return ~(self.is_object() | self.is_array())

    def json_type(self) -> Column:
        """Return the JSON type name: object, array, null, string, boolean or number."""
        scalar_type = F.schema_of_variant(self.read("variant"))
        return (
            F.when(self.is_object(), "object")
            .when(self.is_array(), "array")
            .when(self.is_null(), "null")
            .when(scalar_type == "STRING", "string")
            .when(scalar_type == "BOOLEAN", "boolean")
            .otherwise("number")
        )


def quote_numbers(text: Column, member_names: list[str]) -> Column:
    """Quote the numeric values of the given members so that parsing preserves literals such as `1.50` and `1e3`."""
    names_pattern = "|".join(
        "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)
        for name in member_names
    )
    quoted = F.regexp_replace(
        text,
        rf'("(?:{names_pattern})"\s*:\s*)({_NUMBER_PATTERN})(?=\s*[,}}])',
        '$1"$2"',
    )
    return F.when(text.rlike(_NUMERIC_MEMBER_PATTERN), quoted).otherwise(text)


def with_parsed_json(df: DataFrame, text: Column) -> tuple[DataFrame, JsonValue]:
    """Parse `text` once per row. The value's `root` is null unless the text is exactly one strict JSON value.

    Spark's parser ignores trailing content, so the text is parsed as ``[<text>,<its hash>]``. The hash is a sentinel:
    it is the second element only if the text was a single value. As a side effect, the session is configured to allow
    duplicate keys, keeping the last occurrence. Long input that fails to parse is retried after truncating anything
    that may have exceeded the parser's limits.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = F.xxhash64("_text")

    def parse_with_sentinel(json_text: Column) -> Column:
        return F.try_parse_json(
            F.concat(
                F.lit("["), json_text, F.lit(","), sentinel.cast("string"), F.lit("]")
            )
        )

    fallback = F.when(
        F.octet_length("_text") > _LIMIT_CHECK_THRESHOLD_BYTES,
        parse_with_sentinel(_truncate_to_parser_limits(F.col("_text"))),
    )
    parsed_df = (
        df.withColumn("_text", text)
        .withColumn("_json", F.coalesce(parse_with_sentinel(F.col("_text")), fallback))
        .withColumn(
            "_json",
            F.when(
                F.try_variant_get("_json", "$[1]", "bigint") == sentinel, F.col("_json")
            ),
        )
    )
    return parsed_df.drop("_text"), JsonValue(F.col("_json"), "$[0]")


def _truncate_to_parser_limits(text: Column) -> Column:
    """Empty oversized keys and deeply nested values and truncate long numbers, without changing JSON validity."""
    long_key_pattern = rf'("){_STRING_CHAR_PATTERN}{{{_MAX_NAME_LENGTH},}}+(")(?=\s*+:)'
    truncated = F.regexp_replace(
        text,
        rf"{long_key_pattern}|({_STRING_PATTERN})|(\d{{{_MAX_NUMBER_DIGITS}}})\d++",
        "$1$2$3$4",
    )
    tokens = F.regexp_extract_all(
        truncated, F.lit(rf"[\[\]{{}}]|(?:{_STRING_PATTERN}|[^\[\]{{}}])++"), 0
    )

    def consume_token(stack: Column, token: Column) -> Column:
        """Accumulate each open container's text on a stack, innermost first, validating deeply nested ones on close."""
        depth = F.size(stack)
        innermost = F.concat(stack[0], token)
        closed_value = (
            F.when(depth <= _MAX_NESTING_DEPTH, innermost)
            .when(F.try_parse_json(innermost).isNull(), "?")
            .otherwise("[]")
        )
        popped_stack = F.array_prepend(
            F.slice(stack, 3, depth), F.concat(stack[1], closed_value)
        )
        return (
            F.when(token.isin("[", "{"), F.array_prepend(stack, token))
            .when(token.isin("]", "}") & (depth > 1), popped_stack)
            .otherwise(F.array_prepend(F.slice(stack, 2, depth), innermost))
        )

    return F.concat_ws(
        "", F.reverse(F.aggregate(tokens, F.array(F.lit("")), consume_token))
    )

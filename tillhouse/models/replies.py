"""Plain-text extraction from raw model replies, using Spark's built-in JSON functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    regexp_extract,
    schema_of_variant,
    substring,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tillhouse.functions.text import null_if_empty, strip

# Possessive quantifiers keep the regex engine from recursing once per character of a long text.
_TEXT_BLOCK_PATTERN = (
    r'\{\s*+"type"\s*+:\s*+"text"\s*+,\s*+"text"\s*+:\s*+"(?:[^"\\]++|\\.)*+"\s*+\}'
)


def with_reply_text(rows: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add the plain text of each raw reply as ``output_col``, which is never null.

    For a JSON array, strings and text blocks are joined by blank lines and reasoning is skipped.
    For a JSON object, ``text`` is used, falling back to ``content``. For malformed JSON, the first
    complete text block is used. If no text is extracted, the stripped raw reply is returned.

    Spark's parser treats JSON as malformed beyond 1,000 levels of nesting, 1,000 digits in a number
    or 20 million characters in a string. It accepts duplicate keys only with a session setting,
    which this function enables.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    content = col("_content")
    parsed = col("_parsed")
    extracted = col("_found")
    candidates = (
        _concat_text_blocks(parsed),
        null_if_empty(_extract_json_string(parsed, "$.text")),
        _extract_json_string(parsed, "$.content"),
        when(parsed.isNull(), _first_complete_block(content)),
    )
    return (
        rows.withColumn("_content", coalesce(strip(input_col), lit("")))
        .transform(_with_parsed_content)
        .withColumn("_found", coalesce(*candidates))
        .withColumn(output_col, when(extracted != "", extracted).otherwise(content))
        .drop("_content", "_parsed", "_found")
    )


def _with_parsed_content(rows: DataFrame) -> DataFrame:
    """Add ``_parsed``: a variant if ``_content`` is exactly one JSON array or object, else null.

    Spark's parser ignores trailing content after the first value. To detect it, the content is
    wrapped in an array with its checksum, which is the second element only if nothing trails.
    """
    content = col("_content")
    checksum = xxhash64(content).cast("string")
    wrapped = try_parse_json(concat(lit("["), content, lit(',"'), checksum, lit('"]')))
    is_fully_parsed = try_variant_get("_parsed", "$[1]", "string") == checksum
    return rows.withColumn(
        "_parsed", when(substring(content, 1, 1).isin("[", "{"), wrapped)
    ).withColumn(
        "_parsed", when(is_fully_parsed, try_variant_get("_parsed", "$[0]", "variant"))
    )


def _extract_json_string(parsed: Column, path: str) -> Column:
    """Return the stripped JSON string at ``path``, or null if it is missing or not a string."""
    value = try_variant_get(parsed, path, "variant")
    return when(schema_of_variant(value) == "STRING", strip(value.cast("string")))


def _concat_text_blocks(parsed: Column) -> Column:
    texts = transform(
        try_variant_get(parsed, "$", "array<variant>"),
        lambda block: coalesce(
            _extract_json_string(block, "$.text"), _extract_json_string(block, "$")
        ),
    )
    return array_join(array_remove(texts, ""), "\n\n")


def _first_complete_block(content: Column) -> Column:
    block = regexp_extract(content, _TEXT_BLOCK_PATTERN, 0)
    return from_json(block, "text string", {"allowUnquotedControlChars": "true"})[
        "text"
    ]

"""Strict parsing of strings that must contain exactly one JSON value.

Spark's parsers stop after the first value and ignore trailing content. To detect this, the text is wrapped
in an envelope that ends with its checksum, which is read only if the entire text was parsed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepframe.functions.reshape import pushdown_barrier


def _wrap_with_checksum(json_col: str) -> Column:
    return F.concat(
        F.lit('{"content":'),
        json_col,
        F.lit(',"checksum":'),
        F.crc32(json_col).cast("string"),
        F.lit("}"),
    )


def with_variant(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Parse ``json_col`` into the variant column ``output_col``, preserving JSON types. Malformed JSON gives null."""
    df = df.select(
        "*", pushdown_barrier(envelope=F.try_parse_json(_wrap_with_checksum(json_col)))
    )
    checksum_matches = F.try_variant_get("envelope", "$.checksum", "bigint") == F.crc32(
        json_col
    )
    content = F.when(
        checksum_matches, F.try_variant_get("envelope", "$.content", "variant")
    )
    return df.select("*", pushdown_barrier(**{output_col: content})).drop("envelope")


def with_parsed_json(
    df: DataFrame, json_col: str, output_col: str, data_type: str
) -> DataFrame:
    """Parse ``json_col`` as ``data_type`` into ``output_col`` (null if malformed). Unquoted NaN and Infinity are numbers."""
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
    parsed = F.from_json(
        _wrap_with_checksum(json_col), f"content {data_type}, checksum bigint", options
    )
    df = df.select("*", pushdown_barrier(envelope=parsed, checksum=F.crc32(json_col)))
    content = F.when(
        F.col("envelope.checksum") == F.col("checksum"), F.col("envelope.content")
    )
    return df.withColumn(output_col, content).drop("envelope", "checksum")

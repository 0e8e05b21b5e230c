"""Parsing of numeric CSV stored as text, one whole file per row (``file_id``, ``body``).

Lines end in LF or CRLF. Fields may be double-quoted or padded with spaces, but never span lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepframe.functions.numeric import nan_to_null
from sweepframe.functions.reshape import pushdown_barrier
from sweepframe.problems import Problem

# Field values that are treated as null.
NULL_TOKENS = ("", "NA", "NaN")

_FIELD_AND_COMMA = r'( *+"(?:[^"]++|"")*+" *+|[^,]*+),'
_DECIMAL = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_INTEGER = r"[+-]?+\d++"
_PADDED_VALUE = f" *+(?:{_DECIMAL}|{'|'.join(NULL_TOKENS)}) *+"
_NUMERIC_FIELD = f'(?:{_PADDED_VALUE}| *+"{_PADDED_VALUE}" *+)'


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _explode_lines(files_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each file into one row per ``line`` with its ``index``. A trailing newline adds no extra row."""
    line_array = F.split(
        F.replace(F.nullif("body", F.lit("")), F.lit("\r\n"), F.lit("\n")), r"\n(?!\z)"
    )
    lines_df = files_df.select(
        "file_id", *passthrough_cols, F.posexplode(line_array).alias("index", "line")
    )
    return lines_df.withColumn("line", F.rtrim("line", F.lit("\n")))


def _split_fields(line: Column) -> Column:
    """Split a line into raw fields. Commas inside quotes are not delimiters."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA)
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def _unquote_field(field: Column) -> Column:
    """Strip the enclosing quotes and padding from a field."""
    return F.trim(
        F.when(
            field.contains('"'), F.regexp_replace(field, r'\A *"(.*)" *\z', "$1")
        ).otherwise(field)
    )


def parse_sample_lines(files_df: DataFrame, problem: Problem) -> DataFrame:
    """Parse files into one row per line, with a ``status`` of ``good``, ``bad`` or ``skipped``.

    Headers and empty lines are skipped. A ``good`` line has one null or decimal field per value
    column of the problem, and any non-null class label is 0 or 1; its row holds the typed values.
    A ``bad`` row holds the raw text in ``line`` instead.
    """
    line = F.col("line")
    is_skipped = (F.col("index") == 0) | (line == "")
    is_numeric = _is_full_match(line, ",".join([_NUMERIC_FIELD] * len(problem.values)))
    cleaned_line = F.replace(F.replace(line, F.lit('"')), F.lit(" "))
    schema = ", ".join(f"{name} double" for name in problem.values)
    record = F.when(
        ~is_skipped & is_numeric, F.from_csv(cleaned_line, schema, {"nullValue": "NA"})
    )

    values = {name: nan_to_null(F.col("record")[name]) for name in problem.values}
    is_valid = F.isnotnull("record")
    if label_col := problem.class_column:
        is_valid &= values[label_col].isNull() | values[label_col].isin(0.0, 1.0)
        values[label_col] = values[label_col].try_cast("int")

    lines_df = _explode_lines(files_df).select("*", pushdown_barrier(record=record))
    return lines_df.select(
        "file_id",
        (F.col("index") + 1).alias("line_no"),
        F.when(is_skipped, "skipped")
        .when(is_valid, "good")
        .otherwise("bad")
        .alias("status"),
        F.when(~is_skipped & ~is_valid, line).alias("line"),
        *(F.when(is_valid, value).alias(name) for name, value in values.items()),
    )


def infer_column_types(files_df: DataFrame) -> DataFrame:
    """Infer the narrowest type (``integer``, ``double`` or ``string``) for each column of each file.

    Lines whose field count differs from the header's are ignored. Integer columns are not nullable,
    so any null widens one to double. Counts are aggregated map-side; only the counts are shuffled.
    """
    header = _split_fields(F.rtrim(F.substring_index("body", "\n", 1), F.lit("\r")))
    fields_df = (
        _explode_lines(
            files_df.select(
                "*", pushdown_barrier(names=F.transform(header, _unquote_field))
            ),
            "names",
        )
        .select(
            "*",
            pushdown_barrier(
                fields=_split_fields(F.col("line")), is_data=F.col("index") > 0
            ),
        )
        .filter(F.size("fields") == F.size("names"))
        .select(
            "file_id",
            "names",
            "is_data",
            F.posexplode("fields").alias("place", "field"),
        )
        .withColumn("text", _unquote_field(F.col("field")))
    )
    value = F.when(F.col("is_data") & ~F.col("text").isin(*NULL_TOKENS), F.col("text"))
    column_stats_df = fields_df.groupBy(
        "file_id",
        F.expr("place + 1 AS position"),
        F.expr("names[place] AS column_name"),
    ).agg(
        F.count_if("is_data").alias("lines"),
        F.count(value).alias("non_null"),
        F.count_if(_is_full_match(value, _DECIMAL)).alias("decimals"),
        F.count_if(_is_full_match(value, _INTEGER)).alias("integers"),
    )
    inferred_type = F.expr(
        "CASE WHEN lines = 0 OR decimals < non_null THEN 'string' WHEN integers = lines THEN 'integer' "
        "ELSE 'double' END"
    )
    return column_stats_df.select(
        "file_id",
        "position",
        "column_name",
        inferred_type.alias("inferred_type"),
        "non_null",
    )

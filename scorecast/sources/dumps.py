"""Read and parse raw monthly JSON Lines dumps, whose lines may be blank, truncated, wrongly typed or not JSON."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast.frames import (
    create_local_dataframe,
    repartition_small_input,
    union_with_label,
)
from scorecast.schema import POST_FIELDS

# Parse status of a line.
POST, BLANK, BAD = "post", "blank", "bad"

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Single-character JSON type codes, so that a line's field types can be encoded as a short string.
JSON_TYPES = {
    "n": "null",
    "t": "boolean",
    "0": "number",
    " ": "string",
    "[": "array",
    "{": "object",
}

# Parse every field as a string, which accepts any JSON value, so a line's status never depends on a field's type.
# Field names have a leading space because _with_marked_strings prefixes every JSON string, including keys.
JSON_FIELDS_SCHEMA = (
    f"struct<{', '.join(f'` {name}`: string' for name in POST_FIELDS)}, _seal: string>"
)


def read_dump_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read text dumps, given as ``{month: path}``, into ``line_id``, ``dump_month`` and ``line``.

    Lines are numbered from 0 by month, file and position, regardless of how the files are split across tasks.
    This requires an initial pass to count the lines in each input split.
    """
    metadata_exprs = (
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS begin",
    )
    monthly_dfs = {
        month: spark.read.text(path, lineSep="\n").selectExpr("value", *metadata_exprs)
        for month, path in paths.items()
    }
    split_cols = ("dump_month", "file", "begin")
    id_cols = {
        "serial": F.monotonically_increasing_id(),
        "key": F.xxhash64(*split_cols),
    }
    lines = (
        union_with_label("dump_month", monthly_dfs)
        .withColumns(id_cols)
        .withColumnRenamed("value", "line")
    )
    splits, line_offset = [], 0
    for *_, split_key, min_serial, line_count in sorted(
        lines.groupBy(*split_cols, "key").agg(F.min("serial"), F.count("*")).collect()
    ):
        splits.append((split_key, min_serial, line_count, line_offset))
        line_offset += line_count
    offsets_df = F.broadcast(
        create_local_dataframe(
            spark, splits, "key bigint, first bigint, size bigint, before bigint"
        )
    )
    line_id = F.expr(
        """IF(serial - first BETWEEN 0 AND size - 1, before + serial - first,
                           raise_error('The dumps or their splits have changed since their lines were counted.'))"""
    )
    return lines.join(offsets_df, "key", "left").select(
        line_id.alias("line_id"), "dump_month", "line"
    )


def parse_posts(
    lines: DataFrame, fields: Sequence[str] = tuple(POST_FIELDS)
) -> DataFrame:
    """Add ``status`` and the typed post ``fields`` to each line. The fields are null unless the line is a post.

    A type mismatch nulls only the affected column. Quoted integers are accepted.
    """

    def cast_field(name: str) -> Column:
        value = F.col("_object")[f" {name}"]
        if POST_FIELDS[name] == "boolean":
            return F.when(value.isin("true", "false"), value == "true")
        if POST_FIELDS[name] == "bigint":
            return F.when(value.rlike(r"\A ?-?[0-9]++\z"), value.try_cast("bigint"))
        # The space marker alters strings with embedded quotes, so reparse those rare values from the raw line.
        reparsed = F.when(
            value.contains('"'), F.from_json("line", f"{name} string")[name]
        )
        return F.when(
            value.startswith(" "), F.coalesce(reparsed, F.substr(value, F.lit(2)))
        )

    parsed_df = _with_object(repartition_small_input(lines))
    status = (
        F.when(F.col("_object").isNotNull(), POST)
        .when(F.col("line").rlike(r"\A[ \t\r\n]*+\z"), BLANK)
        .otherwise(BAD)
    )
    return parsed_df.select(
        *lines.columns,
        status.alias("status"),
        *[cast_field(name).alias(name) for name in fields],
    )


def parse_field_types(lines: DataFrame) -> DataFrame:
    """Add ``field_names`` and ``type_marks``, which holds one ``JSON_TYPES`` code per field.

    Both are null unless the line is a post. Duplicate JSON keys are listed once per occurrence.
    """
    is_post = F.col("_object").isNotNull()
    values = F.map_values(F.from_json(_with_marked_strings(), "map<string, string>"))
    first_chars = F.array_join(
        F.transform(values, lambda value: F.substring(value, 1, 1)), "", "n"
    )
    type_codes = F.when(
        is_post, F.translate(first_chars, '"-123456789f', "00000000000t")
    )
    field_names = F.when(is_post, F.json_object_keys("line"))
    return _with_object(repartition_small_input(lines)).select(
        *lines.columns, field_names.alias("field_names"), type_codes.alias("type_marks")
    )


def _with_marked_strings() -> Column:
    """Insert a space marker after each double quote in the line, so a leading space identifies JSON strings."""
    return F.replace(F.col("line"), F.lit('"'), F.lit('" '))


def _with_object(lines: DataFrame) -> DataFrame:
    """Add ``_object``, the post's fields as space-marked text, or null unless the line is one valid JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the line is wrapped
    in an array between two sentinels, and parses as the middle of three elements only if it is exactly one
    complete value. The sentinels contain the line's hash, so the line cannot spoof them.
    """
    line_hash = F.xxhash64("line").cast("string")
    sentinel = F.concat(F.lit('{"_seal":"'), line_hash, F.lit('"}'))
    wrapped = F.concat(
        F.lit('{"items":['),
        F.concat_ws(",", sentinel, _with_marked_strings(), sentinel),
        F.lit("]}"),
    )
    envelope = F.from_json(
        wrapped, f"items array<{JSON_FIELDS_SCHEMA}>, error string", STRICT_JSON
    )
    # The generator blocks predicate pushdown, which would otherwise duplicate the JSON parsing in every filter.
    parsed_df = lines.select("*", F.explode_outer(F.array(envelope)).alias("_envelope"))
    start_sentinel, payload, end_sentinel = (
        F.get("_envelope.items", index) for index in range(3)
    )
    is_well_formed = F.expr("_envelope.error IS NULL AND size(_envelope.items) = 3")
    sentinels_match = (start_sentinel["_seal"] == line_hash) & (
        end_sentinel["_seal"] == line_hash
    )
    return parsed_df.withColumn(
        "_object", F.when(is_well_formed & sentinels_match, payload)
    )

"""Schema profiling and data quality checks for raw dumps, run before training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorecast.functions.calendar import year_month
from scorecast.functions.lookups import InlineMap
from scorecast.sources.dumps import (
    BAD,
    BLANK,
    JSON_TYPES,
    POST,
    parse_field_types,
    parse_posts,
)
from scorecast.sources.scratch import checkpoint


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Count each top-level field by month and JSON type, and flag the fields present in every month."""
    # Most lines share a schema with many others, so aggregate by schema before exploding the fields.
    schema_counts = (
        parse_field_types(lines)
        .groupBy("dump_month", "field_names", "type_marks")
        .count()
    )
    # Append a null sentinel to each field list so that the same pass also counts the lines per month.
    field_names = F.expr("array_distinct(array_append(field_names, NULL))")
    type_code = F.expr(
        "substring(type_marks, int(array_position(field_names, field_name)), 1)"
    )
    counts = checkpoint(
        schema_counts.select("*", F.explode(field_names).alias("field_name"))
        .groupBy(
            "dump_month",
            "field_name",
            InlineMap(JSON_TYPES, "string").get(type_code).alias("json_type"),
        )
        .agg(F.sum("count").alias("line_count"))
    )
    monthly_totals = counts.filter("field_name IS NULL").select(
        "dump_month", F.col("line_count").alias("month_lines")
    )
    months_with_field = F.size(
        F.collect_set("dump_month").over(Window.partitionBy("field_name"))
    )
    return (
        counts.filter("field_name IS NOT NULL")
        .join(monthly_totals, "dump_month")
        .withColumns(
            {
                "line_share": F.col("line_count") / F.col("month_lines"),
                "in_all_months": months_with_field
                == monthly_totals.agg(F.count("*")).scalar(),
            }
        )
        .drop("month_lines")
    )


def audit_dump_load(lines: DataFrame) -> DataFrame:
    """Return monthly counts of lines by status, distinct fields and ids, unlabeled posts and out-of-month posts."""
    parsed_df = parse_posts(lines, ["id", "score", "created_utc"])
    is_post = F.col("status") == POST
    created_utc = F.col("created_utc")

    # Expand each line into (kind, value) entries. Counting by entry first deduplicates ids and field names
    # on the map side, and a single parse serves both the total and the distinct counts.
    def make_entry(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("value"))

    entries = F.concat(
        F.array(
            make_entry("line", F.col("status")),
            make_entry("id", F.col("id")),
            make_entry("flaw", F.when(is_post & F.col("score").isNull(), "unlabeled")),
            make_entry(
                "flaw",
                F.when(
                    created_utc.isNotNull()
                    & ~year_month(created_utc).eqNullSafe(F.col("dump_month")),
                    "outside",
                ),
            ),
        ),
        F.transform(
            F.when(is_post, F.json_object_keys("line")).otherwise(F.array()),
            lambda name: make_entry("field", name),
        ),
    )
    counts = (
        parsed_df.select("dump_month", F.inline(entries))
        .dropna()
        .groupBy("dump_month", "kind", "value")
        .count()
    )

    def sum_counts(kind: str, *values: str) -> Column:
        return F.sum(
            F.when(
                (F.col("kind") == kind) & F.col("value").isin(*values), F.col("count")
            ).otherwise(0)
        )

    return counts.groupBy("dump_month").agg(
        sum_counts("line", BLANK, POST, BAD).alias("line_count"),
        sum_counts("line", BLANK).alias("blank_lines"),
        sum_counts("line", POST).alias("post_lines"),
        sum_counts("line", BAD).alias("bad_lines"),
        F.count_if(F.col("kind") == "field").alias("field_count"),
        F.count_if(F.col("kind") == "id").alias("distinct_ids"),
        sum_counts("flaw", "unlabeled").alias("unlabeled_posts"),
        sum_counts("flaw", "outside").alias("outside_month"),
    )

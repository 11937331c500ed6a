"""Queries over the raw JSON dumps."""

from pyspark.sql import DataFrame, SparkSession

from scorecast.operators.dump_audit import profile_json_fields, audit_dump_load
from scorecast.plans.ingest import clean_dumps
from scorecast.schema import POST_FIELDS
from scorecast.sources.scratch import scratch_folder
from scorecast.sources.tables import Tables

_OBJECTS = """(
    SELECT *, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS post
    FROM dump_lines)"""
_FIELD_SQL = {
    "string": "CASE WHEN json_type(post, '$.{0}') = 'VARCHAR' THEN post ->> '$.{0}' END AS {0}",
    "boolean": "CASE WHEN json_type(post, '$.{0}') = 'BOOLEAN' THEN (post ->> '$.{0}')::BOOLEAN END AS {0}",
    "bigint": "try_cast(regexp_extract(post ->> '$.{0}', '^-?[0-9]+$') AS BIGINT) AS {0}",
}
_FIELDS = ", ".join(
    _FIELD_SQL[data_type].format(name) for name, data_type in POST_FIELDS.items()
)


def clean_monthly_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dump lines into typed posts, then write and return them. Malformed lines are quarantined."""
    return clean_dumps(
        Tables(spark, data_dir).dump_lines, scratch_folder(spark, "dumps")
    ).posts


CLEAN_MONTHLY_DUMPS_SQL = f"""
    SELECT * REPLACE (coalesce(whitelist_status, 'no_status') AS whitelist_status)
    FROM (SELECT line_id, dump_month, {_FIELDS} FROM {_OBJECTS} WHERE post IS NOT NULL)"""


def dump_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each dump's fields and their JSON types to detect schema drift."""
    return profile_json_fields(Tables(spark, data_dir).dump_lines)


DUMP_FIELD_CENSUS_SQL = f"""
    WITH posts AS (SELECT *, count(*) OVER (PARTITION BY dump_month) AS lines FROM {_OBJECTS} WHERE post IS NOT NULL),
    fields AS (
        SELECT DISTINCT ON (line_id, field_name) dump_month, lines, field_name,
               CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                    ELSE lower(kind) END AS json_type
        FROM (SELECT *, unnest(json_keys(post)) AS field_name, unnest(json_type(post, '$.*')) AS kind FROM posts))
    SELECT dump_month, field_name, json_type, count(*) AS line_count, count(*) / any_value(lines) AS line_share,
           count(DISTINCT dump_month) OVER (PARTITION BY field_name) = (SELECT count(DISTINCT dump_month) FROM posts)
               AS in_all_months
    FROM fields GROUP BY dump_month, field_name, json_type"""


def dump_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality per dump: parseable lines, field count, distinct IDs, null labels and out-of-month posts."""
    return audit_dump_load(Tables(spark, data_dir).dump_lines)


DUMP_LOAD_AUDIT_SQL = rf"""
    SELECT dump_month, count(*) AS line_count,
           count(*) FILTER (regexp_full_match(line, '[ \t\r\n]*')) AS blank_lines,
           count(post) AS post_lines, line_count - blank_lines - post_lines AS bad_lines,
           len(list_distinct(flatten(list(json_keys(post))))) AS field_count,
           count(DISTINCT id) AS distinct_ids, count(post) - count(score) AS unlabeled_posts,
           count(*) FILTER (strftime(make_timestamp(created_utc * 1000000), '%Y-%m') != dump_month) AS outside_month
    FROM (SELECT *, {_FIELDS} FROM {_OBJECTS}) GROUP BY dump_month"""

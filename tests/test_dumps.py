"""Tests for parsing, quarantining and auditing raw dump lines. The malformed lines are synthetic."""

import json

import pytest

from scorecast.frames import create_local_dataframe
from scorecast.operators.dump_audit import profile_json_fields, audit_dump_load
from scorecast.plans.ingest import clean_dumps
from scorecast.schema import DUMP_LINE_SCHEMA
from scorecast.sources.dumps import parse_posts, read_dump_files
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows

POSTS = [
    "{}",
    ' \t{"id": "a"}\r\n',
    '{"id": "a", "id": "b"}',
    '{"m": {"x": 1, "x": 2}}',
    '{"error": 1, "_seal": {}}',
]
POSTS += ['{"id":"a","score":3,"title":{"x":1,"x":2}}', '{"score":1E400}']
BLANKS = ["", " \t\r\n"]
BAD_LINES = [
    *("null", "5", '"text"', "[]", '[{"id": "a"}]', "\N{NO-BREAK SPACE}"),
    *(
        '{"id": "a"',
        '{"id": "a",}',
        "{'id': 'a'}",
        "{id: 1}",
        '{"score": NaN}',
        '{"score": 01}',
        '{"x": "raw\ttab"}',
    ),
    *(
        "{} trailing",
        "{}{}",
        "{},{}",
        "{}]",
        "{}]}",
        '{}],"items":[{},{}',
        "{} // comment",
    ),
]


def lines_frame(spark, lines, month="2006-05"):
    return create_local_dataframe(
        spark,
        [(line_id, month, line) for line_id, line in enumerate(lines)],
        DUMP_LINE_SCHEMA,
    )


def test_valid_post_is_exactly_one_strict_json_object(spark):
    lines_by_status = {"post": POSTS, "blank": BLANKS, "bad": BAD_LINES}
    expected = [
        (line, status) for status in lines_by_status for line in lines_by_status[status]
    ]
    lines_df = lines_frame(spark, [line for line, _ in expected])
    assert_same_rows(parse_posts(lines_df).select("line", "status"), expected)
    assert collect_rows(
        audit_dump_load(lines_df), "post_lines", "blank_lines", "bad_lines"
    ) == [(len(POSTS), 2, len(BAD_LINES))]
    profile_df = (
        profile_json_fields(lines_df)
        .filter("field_name IN ('id', 'score')")
        .drop("dump_month", "in_all_months")
    )
    assert_same_rows(
        profile_df, [("id", "string", 3, 3 / 7), ("score", "number", 2, 2 / 7)]
    )


@pytest.mark.parametrize(
    "field, cases",
    [
        (
            "score",
            {
                "-7": -7,
                '"-7"': -7,
                '"n/a"': None,
                '""': None,
                "7.0": None,
                '"7.5"': None,
                "true": None,
            },
        ),
        (
            "score",
            {
                str(2**63 - 1): 2**63 - 1,
                str(2**63): None,
                f'"{2**63}"': None,
                "1e2": None,
                "[1]": None,
            },
        ),
        (
            "title",
            {
                json.dumps('é "🙂"\n'): 'é "🙂"\n',
                '""': "",
                "12": None,
                "false": None,
                "{}": None,
                "null": None,
            },
        ),
        (
            "title",
            {
                '{"x":1,"x":2}': None,
                "1E400": None,
                "-1.5e-9": None,
                "[]": None,
                "-0": None,
                "1e21": None,
            },
        ),
        (
            "title",
            {
                json.dumps(text): text
                for text in ("12", "true", "{}", '[1] "a" b', '"Infinity"', " ")
            },
        ),
        ("title", {r'"a\u0022 b \\u0022 \" c"': 'a" b \\u0022 " c'}),
        (
            "over_18",
            {
                "true": True,
                "false": False,
                '"true"': None,
                r'"\u0074rue"': None,
                "1": None,
            },
        ),
    ],
)
def test_type_mismatch_nulls_only_the_affected_column(spark, field, cases):
    lines_df = lines_frame(
        spark, [f'{{"{field}": {value}, "id": "kept"}}' for value in cases]
    )
    expected = [
        (line_id, value, "kept") for line_id, value in enumerate(cases.values())
    ]
    assert_same_rows(parse_posts(lines_df).select("line_id", field, "id"), expected)


def test_field_matching_is_case_sensitive_and_top_level_only(spark):
    posts_df = parse_posts(lines_frame(spark, ['{"ID": "a", "media": {"id": "b"}}']))
    assert collect_rows(posts_df, "status", "id") == [("post", None)]


def test_field_profile_distinguishes_strings_from_other_json_types(spark):
    values = {
        "a": 1.5,
        "b": "1.5",
        "c": "true",
        "d": "{}",
        "e": {},
        "f": [],
        "g": None,
        "h": "",
        'say "i" ': False,
    }
    types = [
        "number",
        "string",
        "string",
        "string",
        "object",
        "array",
        "null",
        "string",
        "boolean",
    ]
    may_df = lines_frame(spark, [json.dumps(values, separators=(" ,\t", " :  "))])
    june_df = lines_frame(spark, ['{"a": null}'], "2006-06")
    no_posts_df = lines_frame(spark, [""], "2006-07")
    profile_df = profile_json_fields(may_df.union(june_df).union(no_posts_df))
    expected = [
        ("2006-05", name, json_type, 1, 1.0, name == "a")
        for name, json_type in zip(values, types)
    ]
    assert_same_rows(profile_df, [*expected, ("2006-06", "a", "null", 1, 1.0, True)])


def test_filters_do_not_duplicate_json_parsing(spark, odd_dir):
    posts_df = parse_posts(spark.read.parquet(f"{odd_dir}/dump_lines.parquet")).filter(
        "status = 'post' AND score > 0"
    )
    assert get_physical_plan(posts_df).count("from_json(StructField(items") == 1


def test_line_ids_do_not_depend_on_how_files_are_split(spark, tmp_path):
    files = {"may/a": range(300), "may/b": range(300, 340), "june/a": range(340, 900)}
    for name, line_ids in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("".join(f"line {i}\n" for i in line_ids))
    session = spark.newSession()
    for split_bytes in (700, 10_000_000):
        session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        lines_df = read_dump_files(
            session,
            {"2006-06": str(tmp_path / "june"), "2006-05": str(tmp_path / "may")},
        )
        assert sorted(collect_rows(lines_df, "line_id", "line")) == [
            (i, f"line {i}") for i in range(900)
        ]


def test_clean_dumps_partitions_by_month_and_writes_quarantine_and_report(
    spark, tmp_path
):
    (tmp_path / "may").write_text('{"id": "a", "score": 1}\r\n\n{"id": "cut\n')
    (tmp_path / "june").write_text('{"id": "b", "whitelist_status": ""}')
    lines_df = read_dump_files(
        spark, {"2006-05": str(tmp_path / "may"), "2006-06": str(tmp_path / "june")}
    )
    clean_dumps(lines_frame(spark, ["{}"], "replaced"), str(tmp_path / "out"))
    result = clean_dumps(lines_df, str(tmp_path / "out"))

    posts_df = result.posts.select("dump_month", "id", "whitelist_status")
    assert_same_rows(posts_df, [("2006-05", "a", "no_status"), ("2006-06", "b", "")])
    assert collect_rows(result.quarantine) == [(2, "2006-05", '{"id": "cut')]
    assert (tmp_path / "out/lines/status=post/dump_month=2006-06").is_dir()
    report_df = spark.read.parquet(str(tmp_path / "out/report")).filter(
        "column_name = 'score'"
    )
    assert_same_rows(
        report_df, [("2006-05", "score", 0, 16), ("2006-06", "score", 1, 16)]
    )

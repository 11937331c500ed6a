"""End-to-end tests for the CLI commands, chained as in a typical workflow."""

import json

import pytest

from scorecast.cli import COMMANDS, build_parser, main
from scorecast.queries.streams import STREAM_ENCODE_POSTS_SQL
from tests.helpers import assert_same_rows, run_sql
from tests.sample_data import odd_tables


def run(command: str, **options) -> None:
    argv = [command]
    for name, value in options.items():
        values = [] if value is True else value if isinstance(value, list) else [value]
        argv += [f"--{name.replace('_', '-')}", *map(str, values)]
    main(argv)


@pytest.fixture
def word_tables(spark, odd_dir) -> dict[str, str]:
    return {
        name: f"{odd_dir}/{name}.parquet"
        for name in ("translations", "lexicon", "stop_words")
    }


@pytest.mark.parametrize(
    "command", [function.__name__.replace("_", "-") for function in COMMANDS]
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([command, "--help"])
    assert exc_info.value.code == 0 and command in capsys.readouterr().out


def test_stream_encode_reads_stream_totals_output(spark, odd_dir, tmp_path):
    run(
        "stream-totals",
        posts=f"{odd_dir}/posts_train.parquet",
        output=tmp_path / "totals",
    )
    posts_path = f"{odd_dir}/posts_test.parquet"
    run(
        "stream-encode",
        posts=posts_path,
        history=tmp_path / "totals",
        output=tmp_path / "encoded",
    )
    encoded_df = spark.read.parquet(str(tmp_path / "encoded")).drop("batch")
    assert_same_rows(encoded_df, run_sql(STREAM_ENCODE_POSTS_SQL, odd_dir)[1])


def test_stream_processes_backlog_in_bounded_micro_batches(spark, odd_dir, tmp_path):
    spark.read.parquet(f"{odd_dir}/dump_lines.parquet").repartition(3).write.parquet(
        str(tmp_path / "lines")
    )
    run(
        "stream-clean",
        lines=tmp_path / "lines",
        files_per_batch=2,
        output=tmp_path / "clean",
    )
    assert len(list(tmp_path.glob("clean/_checkpoint/commits/[0-9]*"))) == 2


def test_query_command_prints_preview(spark, odd_dir, capsys):
    run("query", name="score_histogram", data=odd_dir)
    assert "score_from" in capsys.readouterr().out

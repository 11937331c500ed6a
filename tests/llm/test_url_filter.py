import random

import duckdb
import pytest

from scorecast.frames import create_local_dataframe
from scorecast.llm import queries
from scorecast.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    build_rule_index,
    apply_url_rules,
)
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpora import (
    extra_columns_preserved,
    with_clashing_columns,
    write_table,
)

# Synthetic URLs, each mapped to the rule expected to take precedence.
EXPECTED_MATCHES = {
    None: None,
    "": None,
    "example.org/es/": None,
    "://": None,
    "https://example.org": None,
    "https://example.org?/es/": None,
    "https://example.org/": "org/",
    "HTTP://WWW.Example.ORG/es/a?b#c": "example.org/es/",
    "http://example.org/ES/": "org/",
    "http://notexample.org/es/": "org/",
    "http://a.b.c.example.org/en/123": "example.org/en/1",
    "http://example.org:80/es/": None,
    "http://ÉX.com/de/\n": "com/de/",
    "http://com/fr/é": "com/fr/",
    "http://.com/fr/": "com/fr/",
    "http://x.net/?to=http://example.org/es/": None,
    "http://" + "a." * 100_000 + "com/de/" + "b" * 100_000: "com/de/",
}


def test_query_selects_longest_rule_and_matches_reference_sql(
    spark, tmp_path, data_root
):
    connection = duckdb.connect()
    sample = connection.sql(
        f"SELECT url FROM '{data_root}/sf0.01/pages.parquet'"
    ).fetchall()
    urls = [*EXPECTED_MATCHES, *[url for (url,) in sample]]
    actual = collect_rows(
        queries.url_verdicts(
            spark, write_table(tmp_path, "pages", page_id=range(len(urls)), url=urls)
        )
    )
    connection.read_parquet(f"{tmp_path}/pages.parquet").create_view("pages")
    assert_same_rows(actual, connection.sql(queries.URL_VERDICTS_SQL).fetchall())
    assert [row[3] for row in sorted(actual)[: len(EXPECTED_MATCHES)]] == list(
        EXPECTED_MATCHES.values()
    )


def test_hash_collisions_are_resolved_against_stored_rules(spark):
    rng = random.Random(1)

    def make_host():
        return ".".join(rng.choices("abc", k=rng.randint(1, 4)))

    def make_path():
        return "".join(["/", *rng.choices("xé/", k=4)])[: rng.randint(0, 5)]

    verdicts = {
        (make_host(), make_path()): rng.choice([ALLOW, BLOCK]) for _ in range(60)
    }
    urls = [(make_host(), make_path()) for _ in range(500)]
    index = build_rule_index(
        spark,
        [UrlRule(verdict, *rule) for rule, verdict in verdicts.items()],
        digest_bits=2,
    )
    pages_df = create_local_dataframe(
        spark, [("http://" + "".join(url),) for url in urls], "url string"
    ).coalesce(2)

    def get_expected_row(host, path):
        matches = [
            rule
            for rule in verdicts
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_match = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        return (
            host,
            path,
            best_match and "".join(best_match),
            verdicts.get(best_match, BLOCK),
        )

    assert_same_rows(
        apply_url_rules(pages_df, index, default=BLOCK).drop("url"),
        [get_expected_row(*url) for url in urls],
    )


def test_preserves_extra_columns_and_blocks_on_conflicting_rules(spark):
    index = build_rule_index(
        spark, [UrlRule(BLOCK, "Spam.test"), UrlRule(ALLOW, "spam.test")]
    )
    pages_df = create_local_dataframe(
        spark, [(None, "http://spam.test")] * 2, "page_id long, url string"
    )
    result_df = apply_url_rules(
        with_clashing_columns(pages_df, "host", "verdict"), index
    )
    assert (
        collect_rows(result_df, "page_id", "host", "verdict")
        == [(None, "spam.test", BLOCK)] * 2
    )
    assert extra_columns_preserved(result_df) and "Exchange" not in get_physical_plan(
        result_df
    )
    assert apply_url_rules(pages_df.limit(0), index).collect() == []
    assert (
        collect_rows(
            apply_url_rules(pages_df, build_rule_index(spark, [])), "rule", "verdict"
        )
        == [(None, ALLOW)] * 2
    )


@pytest.mark.parametrize(
    "rule",
    [("maybe", "a.test", ""), (BLOCK, "", "/"), (BLOCK, "a/b", ""), (BLOCK, "a", "b")],
)
def test_rejects_malformed_rule(spark, rule):
    with pytest.raises(ValueError, match="Not a URL rule"):
        build_rule_index(spark, [rule])

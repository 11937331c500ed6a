"""Small input tables covering the data quality issues the jobs must handle. All content is synthetic."""

import json
import random
from datetime import datetime, timedelta, timezone
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from scorecast.schema import FLAGS, POST_FIELDS

ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "boolean": pa.bool_()}
TRANSLATION_TYPES = {
    "source_text": pa.string(),
    "translated_text": pa.string(),
    "source_lang": pa.string(),
    "fetched_at": pa.timestamp("us", "UTC"),
}
RAW_POST_TYPES = {
    **{name: ARROW_TYPES[dtype] for name, dtype in POST_FIELDS.items()},
    "hidden": pa.bool_(),
    "gilded": pa.int64(),
    "thumbnail_width": pa.int64(),
    "rte_mode": pa.string(),
    "selftext": pa.string(),
    "permalink": pa.string(),
    "link_flair_richtext": pa.list_(pa.string()),
    "media_embed": pa.struct({"content": pa.string(), "width": pa.int64()}),
}
SCHEMAS = {
    "posts_train": pa.schema(RAW_POST_TYPES),
    "posts_test": pa.schema(RAW_POST_TYPES),
    "dump_lines": pa.schema(
        {"line_id": pa.int64(), "dump_month": pa.string(), "line": pa.string()}
    ),
    "translations": pa.schema(TRANSLATION_TYPES),
    "translation_replies": pa.schema({"request_id": pa.int64(), **TRANSLATION_TYPES}),
    "lexicon": pa.schema({"token": pa.string(), "polarity": pa.float64()}),
    "stop_words": pa.schema({"word": pa.string()}),
    "entity_names": pa.schema(
        {"name_id": pa.int64(), "name": pa.string(), "kind": pa.string()}
    ),
}

MARCH = 1141171200
MONTH_SECONDS = 31 * 86400
NOON = datetime(2006, 7, 1, 12, tzinfo=timezone.utc)

WORDS = "the a of good bad dull news cat tax moon code isn't OPEN_24 café Great river".split()
EDGE_CASE_TITLES = [
    "",
    " ",
    "?!",
    "None",
    "two  spaces ",
    "tab\tand\nbreak",
    "пыго рене",
    "good good bad 🙂",
    "cat " * 400,
]
EDGE_CASE_URLS = [
    "",
    " \t",
    "\N{NO-BREAK SPACE}http://x.example/٣٤\N{IDEOGRAPHIC SPACE}",
    "🙂🙂🙃",
    "a" * 3000,
    "x²",
]
EDGE_CASE_KEYS = [
    "",
    "None",
    "ann ",
    "Ann",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "🙂",
    "\N{FULLWIDTH TILDE}",
    "it's ${x}",
]
MALFORMED_LINES = [
    "",
    " \t",
    "503",
    "null",
    "[]",
    "<html>busy</html>",
    '{"id": "cut',
    '{"id": "a"} x',
    '{"id": "a"}{}',
]


def make_posts(count: int, month: int, num_subreddits: int = 6) -> list[dict]:
    """Generate raw posts with scores correlated to comment counts, random nulls and one author on a third of rows."""
    rng = random.Random(month)

    def make_key(prefix: str, cardinality: int) -> str:
        return (
            rng.choice(EDGE_CASE_KEYS)
            if rng.random() < 0.1
            else f"{prefix}{int(cardinality * rng.random() ** 2)}"
        )

    posts = []
    for i in range(count):
        num_comments = int(rng.expovariate(1 / 20))
        title = " ".join(rng.choices(WORDS, k=rng.randint(1, 9)))
        url = f"http://site.example/{rng.getrandbits(rng.randint(1, 120)):x}"
        fields = {
            "created_utc": MARCH
            + month * MONTH_SECONDS
            + rng.randint(-86400, MONTH_SECONDS),
            "author": (
                "[deleted]"
                if rng.random() < 1 / 3
                else make_key("user", 30 + 10 * month)
            ),
            "domain": make_key("site", 12 + 4 * month),
            "subreddit": make_key("board", num_subreddits + month),
            "subreddit_type": rng.choice(
                ["public", "public", "archived", "Public", "private"]
            ),
            "whitelist_status": rng.choice(
                ["all_ads", "promo_adult_nsfw", "house_only", "", None]
            ),
            "title": rng.choice(EDGE_CASE_TITLES) if rng.random() < 0.15 else title,
            "url": rng.choice(EDGE_CASE_URLS) if rng.random() < 0.05 else url,
            "score": (
                rng.choice([-26, -1, 600, 601])
                if rng.random() < 0.02
                else 3 * num_comments + rng.randint(0, 9)
            ),
            "num_comments": num_comments,
            **{flag: rng.random() < 0.4 for flag in FLAGS},
        }
        posts.append(
            {
                "id": f"m{month}p{i}",
                **{
                    name: None if rng.random() < 0.02 else value
                    for name, value in fields.items()
                },
                "hidden": month > 0 and i % 2 == 0,
                "gilded": 10 if i % 20 == 0 else 9,
                "thumbnail_width": i if i % 10 == 0 else None,
                "rte_mode": rng.choice(["markdown", "Richtext", None]),
                "selftext": rng.choice(["", "[deleted]"]),
                "permalink": f"/comments/{'x' * 60}/{i}",
                "link_flair_richtext": rng.choice([None, []]),
                "media_embed": rng.choice([None, {}, {"content": "<p>", "width": 1}]),
            }
        )
    return posts + posts[:5] + [{**post, "score": 7} for post in posts[5:10]]


@cache
def odd_tables() -> dict[str, list[dict]]:
    """Return the rows of every input table, keyed by table name."""
    lines = [
        (month, line)
        for month, month_index in (("2006-05", 2), ("2006-06", 3))
        for line in MALFORMED_LINES
        + [
            _dump_line(post, i, month_index)
            for i, post in enumerate(make_posts(120, month_index))
        ]
    ]
    hour = timedelta(hours=1)
    stored_translations = [
        ("пыго рене", "Good river news", "qaa", NOON),
        ("Good river news", "translated twice", "en", NOON),
        ("?!", "", "und", None),
        ("None", None, None, NOON),
        ("two  spaces", "no post has this title", "en", NOON),
    ]
    replies = [
        (1, "пыго рене", "same time as the stored one", "qaa", NOON),
        (2, "None", "older, but the stored one failed", "en", NOON - hour),
        (3, "?!", "the stored one has no time", "en", NOON - hour),
        (4, "new", "tied", "en", NOON),
        (5, "new", "", None, NOON),
        (5, "new", "", None, NOON),
        (6, "new", None, None, NOON + hour),
        (7, "only failed", None, None, NOON),
        (8, "two  spaces", "newer", "en", NOON + hour),
    ]
    polarities = {
        "good": 0.7,
        "bad": -0.7,
        "dull": -0.1,
        "news": 0.0,
        "cat": None,
        "Great": 1.0,
        "the": 0.2,
        "it's": 1.0,
    }
    rows_by_table = {
        "dump_lines": [
            (2**40 + 3 * i, *line)
            for i, line in enumerate([*lines, ("2006-07", "timed out")])
        ],
        "translations": stored_translations,
        "translation_replies": replies,
        "lexicon": polarities.items(),
        "stop_words": [(word,) for word in ("the", "the", "A", "of ", "isn't", "t")],
        "entity_names": [
            (i, name, None)
            for i, name in enumerate([None, "", "?!", " Moon  CODE", "moon", "moon"])
        ],
    }
    tables = {
        name: [dict(zip(SCHEMAS[name].names, row)) for row in rows]
        for name, rows in rows_by_table.items()
    }
    return {
        "posts_train": make_posts(300, 0),
        "posts_test": make_posts(200, 1),
        **tables,
    }


def write_folder(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each input table to ``data_dir`` as Parquet. Omitted tables are written with no rows."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def _dump_line(post: dict, index: int, month: int) -> str:
    overrides = [
        {"created_utc": str(post["created_utc"])},
        {"score": "n/a"},
        {"score": 2.5, "author": 17},
        {"over_18": "true", "title": ["not", "text"]},
        {f"new_in_{month}": {"nested": [1, None]}},
    ]
    fields = {**post, **(overrides[index % 20] if index % 20 < len(overrides) else {})}
    return " " * (index % 2) + json.dumps(
        fields, ensure_ascii=index % 3 == 0, sort_keys=index % 5 == 0
    )

"""Column names and schemas shared across jobs."""

LABEL = "score"
FLAGS = ("brand_safe", "can_gild", "is_crosspostable", "no_follow", "over_18")

# Post fields retained after cleaning.
POST_FIELDS = {
    "id": "string",
    "created_utc": "bigint",
    "author": "string",
    "domain": "string",
    "subreddit": "string",
    "subreddit_type": "string",
    "whitelist_status": "string",
    "title": "string",
    "url": "string",
    "score": "bigint",
    "num_comments": "bigint",
    **dict.fromkeys(FLAGS, "boolean"),
}

POST_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in POST_FIELDS.items()
)
DUMP_LINE_SCHEMA = "line_id bigint, dump_month string, line string"
TRANSLATION_SCHEMA = "source_text string, translated_text string, source_lang string, fetched_at timestamp"
REPLY_SCHEMA = f"request_id bigint, {TRANSLATION_SCHEMA}"
LEXICON_SCHEMA = "token string, polarity double"
STOP_WORD_SCHEMA = "word string"
ENTITY_NAME_SCHEMA = "name_id bigint, name string, kind string"

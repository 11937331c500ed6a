"""Count named entities in titles using a gazetteer and capitalisation heuristics (after Mikheev, 1999).

Gazetteer entries match case-insensitively. A word capitalised in mid-sentence also counts as an entity.
Capitalisation is ambiguous at the start of a sentence or in title case; there a word counts only if the
training titles have it capitalised in mid-sentence more often than in lowercase.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecast.frames import unique_column_name
from scorecast.operators.words import WordLookup
from scorecast.sources.scratch import materialize

NAME_COUNT = "title_ner_counts"

# A token is a word, a number or a single punctuation mark.
TOKEN_PATTERN = r"[\p{L}\p{N}][\p{L}\p{M}\p{N}]*|\p{P}"
# Title case leaves only short words in lowercase, so a long lowercase word indicates sentence case.
LONG_LOWERCASE_WORD_PATTERN = r"(\A|\s)\p{Ll}{5}"

# Single-character token tags. Numbers, single letters and words in caseless scripts are tagged OTHER.
SMALL, NAME, DOUBTFUL, STOP, PUNCTUATION, OTHER = "sNDepx"


@dataclass(frozen=True)
class NameFinder:
    """Named entity matcher with lookups for learned entity words, gazetteer entries and entry lengths by first token."""

    name_words: WordLookup
    listed_names: WordLookup
    listed_lengths: WordLookup

    @classmethod
    def fit(cls, df: DataFrame, text_col: str, gazetteer: DataFrame) -> "NameFinder":
        """Learn entity words from ``text_col``. ``gazetteer`` has one ``name`` per row, of any length and spacing."""
        tagged_tokens = _with_token_tags(df, text_col).select(
            F.inline(F.arrays_zip("_pieces", "_marks")).alias("word", "mark")
        )
        unambiguous_tokens = tagged_tokens.filter(F.col("mark").isin(SMALL, NAME))
        name_share = F.avg((F.col("mark") == NAME).cast("int")).alias("name_share")
        entity_words = (
            unambiguous_tokens.groupBy(F.lower("word").alias("word"))
            .agg(name_share)
            .filter("name_share > 0.5")
        )
        valid_names = gazetteer.filter(F.col("name").rlike(r"[\p{L}\p{N}]"))
        tokenized_names = valid_names.select(
            _lower_case(_tokenize("name")).alias("pieces")
        )
        lengths = tokenized_names.groupBy(F.col("pieces")[0].alias("word")).agg(
            F.collect_set(F.size("pieces")).alias("lengths")
        )
        names = tokenized_names.select(
            F.array_join("pieces", " ").alias("word"), F.size("pieces").alias("length")
        ).distinct()
        return cls(
            *[
                WordLookup(materialize(table, "names"))
                for table in (entity_words, names, lengths)
            ]
        )

    def with_entity_count(
        self, df: DataFrame, text_col: str, output_col: str = NAME_COUNT
    ) -> DataFrame:
        """Add the number of named entities in ``text_col``, or null if the text is null.

        Adjacent entity words count as one entity. Overlaps are resolved by taking the leftmost-longest match.
        """
        if all(
            lookup.inline is not None
            for lookup in (self.name_words, self.listed_names, self.listed_lengths)
        ):
            return self._counted(df, text_col).select(
                *df.columns, F.col("_names").alias(output_col)
            )
        # Each large lookup causes a shuffle, so count on the text column alone and join back by row id.
        row_id_col = unique_column_name("_row", df)
        indexed_df = materialize(
            df.withColumn(row_id_col, F.monotonically_increasing_id()), "texts"
        )
        counts = self._counted(
            indexed_df.select(row_id_col, text_col), text_col, text_col
        ).select(row_id_col, F.col("_names").alias(output_col))
        return indexed_df.join(counts.hint("merge"), row_id_col, "left").drop(
            row_id_col
        )

    def _counted(self, df: DataFrame, text_col: str, *drop_cols: str) -> DataFrame:
        """Add the entity count as ``_names``, dropping ``drop_cols`` right after tokenization."""

        def disambiguate_tag(tag: Column, name_share: Column) -> Column:
            return F.when((tag == DOUBTFUL) & name_share.isNotNull(), NAME).otherwise(
                tag
            )

        tagged_df = (
            _with_token_tags(df, text_col)
            .withColumn("_pieces", _lower_case(F.col("_pieces")))
            .drop(*drop_cols)
        )
        tagged_df = self.name_words.with_values(tagged_df, "_pieces", "_shares")
        tagged_df = tagged_df.withColumn(
            "_marks", F.zip_with("_marks", "_shares", disambiguate_tag)
        ).drop("_shares")
        spans = F.sort_array(F.concat(F.col("_listed"), _capitalised_spans()))
        return self._with_listed_spans(tagged_df).withColumn(
            "_names", _count_disjoint(spans)
        )

    def _with_listed_spans(self, tagged_df: DataFrame) -> DataFrame:
        """Add gazetteer matches as ``_listed``. At each token, only the lengths of entries starting with it are tried."""
        candidates = F.transform(
            "_lengths",
            lambda lengths, pos: F.transform(
                lengths, lambda length: _span(pos, length)
            ),
        )
        phrases = F.transform(
            "_tried",
            lambda span: F.array_join(
                F.slice("_pieces", span.start + 1, -span.brevity), " "
            ),
        )
        df = self.listed_lengths.with_values(tagged_df, "_pieces", "_lengths")
        df = df.withColumn("_tried", F.flatten(F.array_compact(candidates))).withColumn(
            "_phrases", phrases
        )
        df = self.listed_names.with_values(
            df.drop("_pieces", "_lengths"), "_phrases", "_found"
        )
        matched_spans = F.zip_with(
            "_tried", "_found", lambda span, entry: F.when(entry.isNotNull(), span)
        )
        return df.withColumn("_listed", F.array_compact(matched_spans))


def _span(start: Column, length: Column) -> Column:
    """Build a span struct that sorts by start position, then by descending length."""
    return F.struct(start.alias("start"), (-length).alias("brevity"))


def _capitalised_spans() -> Column:
    def find_boundaries(offset: int) -> Column:
        def position_if_boundary(tag: Column, pos: Column) -> Column:
            return F.when(
                (tag == NAME) & ~F.get("_marks", pos + offset).eqNullSafe(NAME), pos
            )

        return F.array_compact(F.transform("_marks", position_if_boundary))

    return F.zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: _span(first, last - first + 1),
    )


def _count_disjoint(spans: Column) -> Column:
    def add_if_disjoint(acc: Column, span: Column) -> Column:
        updated = F.struct(
            (span.start - span.brevity).alias("free"), (acc.names + 1).alias("names")
        )
        return F.when(span.start >= acc.free, updated).otherwise(acc)

    return F.aggregate(
        spans,
        F.expr("struct(0 AS free, 0 AS names)"),
        add_if_disjoint,
        lambda acc: acc.names,
    )


def _tokenize(text_col: str) -> Column:
    return F.regexp_extract_all(text_col, F.lit(TOKEN_PATTERN), 0)


def _lower_case(tokens: Column) -> Column:
    return F.transform(tokens, lambda piece: F.lower(piece))


def _with_token_tags(df: DataFrame, text_col: str) -> DataFrame:
    """Add the tokens of ``text_col`` as ``_pieces`` and their tags as ``_marks``."""
    tokenized_df = df.withColumn("_pieces", _tokenize(text_col))
    tagged_df = tokenized_df.withColumn(
        "_shape", F.array_join(F.transform("_pieces", _tag_token), "")
    )
    sentence_case_tags = F.regexp_replace(
        "_shape", rf"((?:\A|{STOP}){PUNCTUATION}*+){NAME}", f"$1{DOUBTFUL}"
    )
    title_case_tags = F.translate("_shape", NAME, DOUBTFUL)
    is_mostly_lowercase = F.regexp_count(
        sentence_case_tags, F.lit(NAME)
    ) <= F.regexp_count("_shape", F.lit(SMALL))
    tags = F.when(
        F.col(text_col).rlike(LONG_LOWERCASE_WORD_PATTERN) | is_mostly_lowercase,
        sentence_case_tags,
    ).otherwise(title_case_tags)
    return tagged_df.withColumn("_marks", F.split(tags, "")).drop("_shape")


def _tag_token(piece: Column) -> Column:
    return (
        F.when(piece.rlike(r"\A\p{Ll}."), SMALL)
        .when(piece.rlike(r"\A\p{Lu}."), NAME)
        .when(piece.isin(".", "!", "?", ":"), STOP)
        .when(piece.rlike(r"\A\p{P}"), PUNCTUATION)
        .otherwise(OTHER)
    )

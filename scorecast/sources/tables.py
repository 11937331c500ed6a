"""Read and write tables, by path or by name within a data directory."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from scorecast import schema
from scorecast.frames import quoted, union_splits
from scorecast.sources.files import join_path, is_file


def read_table(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    columns: str | None = None,
) -> DataFrame:
    """Read Parquet or JSON Lines. ``columns`` is a DDL schema string; if omitted, the schema is inferred."""
    return spark.read.load(path, format=file_format, schema=columns)


def materialize(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back, so downstream steps do not recompute it."""
    df.write.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .selectExpr(*map(quoted, df.columns))
    )


def stream_table(
    spark: SparkSession,
    path: str,
    columns: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of incoming files, or a single complete file, as a stream."""
    if is_file(spark, path):
        # The file source accepts only directories and globs, so convert the file name to a glob pattern.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.load(path, format=file_format, schema=columns, **options)


@dataclass(frozen=True)
class Tables:
    """Reader for a data directory that stores each table as a Parquet file or directory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the path of a table."""
        return join_path(self.folder, f"{table_name}.parquet")

    def read(self, table_name: str, columns: str | None = None) -> DataFrame:
        """Read a table with the DDL schema in ``columns``, or infer the schema if omitted."""
        return read_table(self.spark, self.path(table_name), columns=columns)

    def stream(self, table_name: str, columns: str) -> DataFrame:
        """Read a table as a stream."""
        return stream_table(self.spark, self.path(table_name), columns)

    @property
    def train(self) -> DataFrame:
        """Posts from the training month."""
        return self.read("posts_train", schema.POST_SCHEMA)

    @property
    def test(self) -> DataFrame:
        """Posts from the test month, which follows the training month."""
        return self.read("posts_test", schema.POST_SCHEMA)

    @property
    def both_months(self) -> DataFrame:
        """Union of the train and test posts, labelled by a ``split`` column."""
        return union_splits(self.train, self.test)

    @property
    def dump_lines(self) -> DataFrame:
        """Raw lines from later monthly dumps."""
        return self.read("dump_lines", schema.DUMP_LINE_SCHEMA)

    @property
    def translations(self) -> DataFrame:
        """Stored English title translations, one row per ``source_text``."""
        return self.read("translations", schema.TRANSLATION_SCHEMA)

    @property
    def translation_replies(self) -> DataFrame:
        """Translation service responses that have not been merged yet."""
        return self.read("translation_replies", schema.REPLY_SCHEMA)

    @property
    def lexicon(self) -> DataFrame:
        """Sentiment lexicon of word polarities, one row per ``token``."""
        return self.read("lexicon", schema.LEXICON_SCHEMA)

    @property
    def stop_words(self) -> DataFrame:
        """Stop words to exclude from text features."""
        return self.read("stop_words", schema.STOP_WORD_SCHEMA)

    @property
    def entity_names(self) -> DataFrame:
        """Known names of people, organisations, places and products."""
        return self.read("entity_names", schema.ENTITY_NAME_SCHEMA)

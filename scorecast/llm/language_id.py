"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is parsed into the longest phrases that occur in a language's reference text. Fewer phrases, adjusted
for the length of the reference, mean a lower cross-entropy under that language.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorecast.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    expand_ranges,
    lengths_to_offsets,
    batch_slices,
)
from scorecast.llm.suffix_automaton import PADDING, SuffixAutomaton
from scorecast.operators.joins import join_lookup
from scorecast.sources.scratch import materialize

UNDETERMINED = "und"
# Texts are split into consecutive lanes of this many bytes, so parsing vectorizes across texts of any length.
LANE_BYTES = 256
BATCH_BYTES = 1 << 20
SPACE = 0x20
# ASCII digits, punctuation and whitespace carry little language signal, so they all map to a space.
BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte > 0x7F or chr(byte).isalpha() else SPACE for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one suffix automaton per language, most frequent language first."""

    automata: dict[str, SuffixAutomaton]

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its probability ``score``, based only on the full ``text``. Does not shuffle.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no
        languages. Ties go to the language with more training rows. Rows are classified independently.
        """
        prediction = self._verdict()
        return docs.withColumns(
            {"lang_pred": prediction["lang"], "score": prediction["score"]}
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows whose language is identified with a score of at least ``min_score``. Adds no columns."""
        prediction = self._verdict()
        return docs.filter(
            (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
        )

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, shaped (languages, texts). A phrase encodes a reference position or a byte."""
        lanes, lane_offsets = _build_lane_matrix(
            *to_bytes_and_offsets(normalize_texts(texts))
        )
        phrase_counts = [
            np.diff(lengths_to_offsets(automaton.count_phrases(lanes))[lane_offsets])
            for automaton in self.automata.values()
        ]
        return np.stack(phrase_counts) * np.log2(
            [[automaton.reference_length + 256] for automaton in self.automata.values()]
        )

    def _verdict(self) -> Column:
        @F.arrow_udf("lang string, score double")
        def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                padded_offsets = to_bytes_and_offsets(texts)[
                    1
                ] + LANE_BYTES * np.arange(len(texts) + 1)
                for batch_slice in batch_slices(padded_offsets, BATCH_BYTES):
                    yield self._identify(texts[batch_slice])

        return identify("text")

    def _identify(self, texts: pa.Array) -> pa.Array:
        lang_indices = np.full(len(texts), len(self.automata))
        scores = np.zeros(len(texts))
        if self.automata:
            has_letters = (
                pc.match_substring_regex(texts, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            bits = self.code_lengths(texts)[:, has_letters]
            lang_indices[has_letters] = bits.argmin(axis=0)
            scores[has_letters] = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
        labels = pa.array([*self.automata, UNDETERMINED])
        return pa.StructArray.from_arrays(
            [labels.take(lang_indices), pa.array(scores)], ["lang", "score"]
        )


def fit_language_model(
    labelled: DataFrame,
    sample_rows: int = 512,
    language_bytes: int = 96 << 10,
    model_bytes: int = 512 << 10,
) -> LanguageModel:
    """Fit a model on the ``text`` of rows with a non-null ``lang``; ``doc_id`` only seeds the sample.

    Each language's reference text is built from excerpts of at most ``sample_rows`` rows. It is capped at
    ``language_bytes``, or less if the combined references would exceed ``model_bytes``. A task needs about
    200 bytes of memory per reference byte. Excerpts are deduplicated, and texts without letters are ignored.
    """
    labelled = labelled.select("doc_id", "lang", "text").filter(
        F.col("lang").isNotNull()
    )
    labelled = labelled.filter(F.col("text").rlike(r"\p{L}"))
    lang_counts = materialize(
        labelled.groupBy("lang").agg(F.count("*").alias("rows")), "languages"
    )
    reference_size = max(
        1, min(language_bytes, model_bytes // max(1, lang_counts.count()))
    )
    excerpts = defaultdict(list)
    for row in sorted(
        _sample_excerpts(labelled, lang_counts, sample_rows, reference_size).collect()
    ):
        excerpts[row.lang].append(row.excerpt)
    references = normalize_texts(
        pa.array([" ".join(parts) for parts in excerpts.values()], pa.string())
    ).to_pylist()
    return LanguageModel(
        {
            lang: SuffixAutomaton.of(text[:reference_size])
            for lang, text in zip(excerpts, references)
        }
    )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Return lowercase UTF-8 with one space at each end and each run of ASCII non-letters collapsed to a space."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string()).fill_null("")), "", " "
    )
    data, offsets = to_bytes_and_offsets(padded)
    data = BYTE_NORMALIZATION_TABLE.take(data)
    is_extra_space = np.zeros(len(data), bool)
    is_extra_space[1:] = (data[1:] == SPACE) & (data[:-1] == SPACE)
    is_extra_space[offsets[:-1]] = False
    return to_binary_array(
        data[~is_extra_space],
        offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets),
    )


def _build_lane_matrix(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text bytes as a padded matrix with one column per lane, and each text's lane offset."""
    lengths = np.diff(offsets)
    lane_counts = -(-lengths // LANE_BYTES)
    remaining = np.repeat(lengths, lane_counts) - LANE_BYTES * expand_ranges(
        np.zeros_like(lane_counts), lane_counts
    )
    lanes = np.full((len(remaining), LANE_BYTES), PADDING, np.uint8)
    lanes[np.arange(LANE_BYTES) < remaining[:, None]] = data
    return np.ascontiguousarray(lanes.T), lengths_to_offsets(lane_counts)


def _sample_excerpts(
    labelled: DataFrame, lang_counts: DataFrame, sample_rows: int, reference_size: int
) -> DataFrame:
    """Sample up to ``sample_rows`` distinct excerpts per language, totalling about ``2 * reference_size`` characters.

    Rows are downsampled by language frequency before the shuffle, so frequent languages do not cause skew.
    """
    sampled = join_lookup(labelled, lang_counts, ["lang"], "inner").filter(
        F.pmod(F.xxhash64("doc_id", "text"), F.col("rows")) < 2 * sample_rows
    )
    width = F.ceil(2 * reference_size / F.least("rows", F.lit(sample_rows))).cast("int")
    start = 1 + F.pmod(
        F.hash("text"), F.greatest(F.length("text") - width + 1, F.lit(1))
    )
    excerpts = sampled.select(
        "lang", "rows", F.substring("text", start, width).alias("excerpt")
    ).distinct()
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("excerpt"), "excerpt")
    )
    ranked = excerpts.select(
        (-F.col("rows")).alias("rarity"), "lang", rank.alias("place"), "excerpt"
    )
    return ranked.filter(F.col("place") <= min(sample_rows, reference_size))

"""License notice detection by MinHash LSH over sliding windows, using only DataFrame operations."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecast.frames import create_local_dataframe
from scorecast.llm.corpus import select_texts_with_id, text_version
from scorecast.llm.license_templates import PUBLIC_LICENSES, LicenseTemplate

WORD_PATTERN = r"[\p{L}\p{N}]+"
SHINGLE_WORDS = 5
BAND_ROWS = 2
# Number of sliding window steps per span, the maximum template length that a window covers.
STEPS_PER_SPAN = 4
# Template shingles and bands are broadcast, so the total template size is capped.
MAX_TEMPLATE_WORDS = 500_000


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = PUBLIC_LICENSES,
    min_containment: float = 0.8,
    miss_probability: float = 0.001,
) -> DataFrame:
    """Return one row per document and detected license: ``doc_id``, ``license``, ``containment``, ``first_word``.

    A template matches if one window of the text contains at least ``min_containment`` of its five-word
    shingles; a shorter template is a single shingle. MinHash bands retrieve candidate templates for each window,
    with a false negative rate of at most ``miss_probability`` (see :class:`WindowPlan`). Containment is then
    computed exactly. ``first_word`` is the zero-based position of the best window's first shingle from any template.

    The full text is scanned but never shuffled. Null and empty texts match no license. Rows without an id
    are dropped, and rows that share an id are treated as one document.
    """
    shingled_templates = _shingle_templates(templates)
    plans = plan_windows(shingled_templates, min_containment, miss_probability)
    shingle_keys = sorted(
        {
            (template.span, shingle)
            for template in shingled_templates
            for shingle in template.shingles
        }
    )
    shingle_ids = {key: shingle_id for shingle_id, key in enumerate(shingle_keys)}
    spark = docs.sparkSession
    vocabulary = create_local_dataframe(
        spark,
        [(*key, shingle_id) for key, shingle_id in shingle_ids.items()],
        "span int, words array<string>, shingle int",
    )
    window_settings = create_local_dataframe(
        spark,
        [
            (plan.span, plan.step, plan.steps, plan.fewest, plan.bands)
            for plan in plans.values()
        ],
        "span int, step int, steps int, fewest int, bands int",
    )
    catalog = create_local_dataframe(
        spark,
        [
            (
                template_id,
                template.license,
                template.span,
                plans[template.span].bands,
                [shingle_ids[template.span, shingle] for shingle in template.shingles],
            )
            for template_id, template in enumerate(shingled_templates)
        ],
        "template int, license string, span int, bands int, shingles array<int>",
    )
    min_shingle_words = min(
        (len(shingle) for _, shingle in shingle_keys), default=SHINGLE_WORDS
    )
    windows = _build_candidate_windows(
        _find_template_shingles(
            select_texts_with_id(docs), vocabulary, min_shingle_words
        ),
        window_settings,
    )
    template_bands = catalog.select("template", F.explode(_band_keys()).alias("band"))
    candidates = windows.withColumn("band", F.explode(_band_keys())).join(
        F.broadcast(template_bands), "band"
    )
    template_shingles = catalog.select(
        "template", "license", F.col("shingles").alias("wanted")
    )
    matches = (
        candidates.drop("band")
        .distinct()
        .join(F.broadcast(template_shingles), "template")
        .withColumn(
            "containment",
            F.size(F.array_intersect("shingles", "wanted")) / F.size("wanted"),
        )
        .filter(F.col("containment") >= min_containment)
    )
    best_match = F.max(
        F.struct("containment", (-F.col("first_word")).alias("earliness"))
    )
    return matches.groupBy("doc_id", "license").agg(
        best_match["containment"].alias("containment"),
        (-best_match["earliness"]).alias("first_word"),
    )


@dataclass(frozen=True)
class ShingledTemplate:
    """A template's distinct shingles. ``span`` is its length in shingles, rounded up to a power of two."""

    license: str
    shingles: frozenset[tuple[str, ...]]
    span: int


@dataclass(frozen=True)
class WindowPlan:
    """Sliding window and LSH banding parameters for templates with the same span.

    A window starts every ``step`` words and is ``steps`` steps long, so any ``span`` consecutive shingles fit
    in one window. A matching window contains at least ``fewest`` template shingles, so its Jaccard similarity
    with the template is at least ``similarity`` regardless of its other content. The probability that none
    of the ``bands`` match is then at most ``(1 - similarity ** BAND_ROWS) ** bands``.
    """

    span: int
    step: int
    steps: int
    fewest: int
    similarity: float
    bands: int


def plan_windows(
    templates: Sequence[ShingledTemplate],
    min_containment: float,
    miss_probability: float,
) -> dict[int, WindowPlan]:
    """Plan each span with the fewest bands that meet ``miss_probability`` for the worst-case template and window."""
    sizes_by_span = defaultdict(set)
    for template in templates:
        sizes_by_span[template.span].add(len(template.shingles))
    plans = {}
    for span, sizes in sizes_by_span.items():
        step = math.ceil(span / STEPS_PER_SPAN)
        steps = math.ceil((span - 1) / step) + 1
        min_overlaps = {
            size: max(1, math.ceil(round(min_containment * size, 9))) for size in sizes
        }
        similarity = min(
            overlap / (step * steps + size - overlap)
            for size, overlap in min_overlaps.items()
        )
        bands = (
            1
            if similarity == 1
            else math.ceil(
                math.log(miss_probability) / math.log1p(-(similarity**BAND_ROWS))
            )
        )
        plans[span] = WindowPlan(
            span, step, steps, min(min_overlaps.values()), similarity, bands
        )
    return plans


def _shingle_templates(templates: Sequence[LicenseTemplate]) -> list[ShingledTemplate]:
    tokenized = [
        regex.findall(WORD_PATTERN, template.text.lower()) for template in templates
    ]
    if not all(tokenized) or sum(map(len, tokenized)) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Every template needs a word, and all together may have {MAX_TEMPLATE_WORDS}."
        )
    shingled_templates = []
    for template, words in zip(templates, tokenized):
        shingle_count = max(1, len(words) - SHINGLE_WORDS + 1)
        shingles = frozenset(
            tuple(words[start : start + SHINGLE_WORDS])
            for start in range(shingle_count)
        )
        shingled_templates.append(
            ShingledTemplate(
                template.license, shingles, 1 << (shingle_count - 1).bit_length()
            )
        )
    return shingled_templates


def _find_template_shingles(
    texts: DataFrame, vocabulary: DataFrame, min_shingle_words: int
) -> DataFrame:
    """Find every ``position`` at which a text contains a ``shingle`` from any template.

    Other shingles do not contribute to containment. Dropping them can only increase a window's
    similarity to the templates, and a window without shingles needs no signature.
    """
    tokenized = texts.select(
        "doc_id",
        text_version().alias("version"),
        F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0).alias("all"),
    )
    shifted = [
        F.slice("all", offset + 1, F.size("all")).alias(f"word_{offset}")
        for offset in range(SHINGLE_WORDS)
    ]
    positions = tokenized.select(
        "doc_id",
        "version",
        F.posexplode(F.arrays_zip(*shifted)).alias("position", "next"),
    )
    shingle_words = [F.col("next")[f"word_{offset}"] for offset in range(SHINGLE_WORDS)]
    prefix_matches = F.xxhash64(*shingle_words[:min_shingle_words]) == F.xxhash64(
        *[F.get("words", i) for i in range(min_shingle_words)]
    )
    words_match = F.slice(F.array(*shingle_words), 1, F.size("words")) == F.col("words")
    return positions.join(F.broadcast(vocabulary), prefix_matches & words_match).drop(
        "next", "words"
    )


def _build_candidate_windows(
    matched_shingles: DataFrame, window_settings: DataFrame
) -> DataFrame:
    """Collect the distinct template ``shingles`` per sliding window, keeping windows with enough for a match."""
    last_window = F.floor(F.col("position") / F.col("step"))
    return (
        matched_shingles.join(F.broadcast(window_settings), "span")
        .withColumn(
            "window",
            F.explode(F.sequence(last_window - F.col("steps") + 1, last_window)),
        )
        .groupBy("doc_id", "version", "span", "fewest", "bands", "window")
        .agg(
            F.collect_set("shingle").alias("shingles"),
            F.min("position").alias("first_word"),
        )
        .filter(F.size("shingles") >= F.col("fewest"))
    )


def _band_keys() -> Column:
    """Return one LSH key per band of the MinHash signature of ``shingles``."""

    def min_hash(band: Column, row: int) -> Column:
        return F.array_min(
            F.transform(
                "shingles", lambda shingle: F.xxhash64(shingle, band * BAND_ROWS + row)
            )
        )

    def hash_band(band: Column) -> Column:
        return F.xxhash64(*[min_hash(band, row) for row in range(BAND_ROWS)])

    return F.transform(F.sequence(F.lit(1), "bands"), hash_band)

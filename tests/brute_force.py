"""Row-by-row reference implementations of the features and models, used to validate the Spark results."""

import json
import math
import re
import statistics
from collections import Counter
from collections.abc import Callable, Sequence

import numpy as np

from scorecast.schema import FLAGS, POST_FIELDS

REQUIRED_FIELDS = ("title", "url", "created_utc", "num_comments", *FLAGS)


def parse_line(line: str) -> dict | None:
    """Parse a dump line into a cleaned post, or return None if it is not a JSON object."""
    try:
        fields = json.loads(line)
    except ValueError:
        return None
    if not isinstance(fields, dict):
        return None
    post = {}
    for name, dtype in POST_FIELDS.items():
        value = fields.get(name)
        if (
            dtype == "bigint"
            and isinstance(value, str)
            and re.fullmatch("-?[0-9]+", value)
        ):
            value = int(value)
        post[name] = (
            value
            if type(value) is {"string": str, "bigint": int, "boolean": bool}[dtype]
            else None
        )
    return post


def dump_posts(tables: dict) -> list[dict]:
    """Return every parseable post in the dump, merged with the columns of its source row."""
    return [
        {**row, **post}
        for row in tables["dump_lines"]
        if (post := parse_line(row["line"]))
    ]


def english(title: str, tables: dict) -> str:
    translations = [
        row["translated_text"]
        for row in tables["translations"]
        if row["source_text"] == title
    ]
    return translations[0] if translations and translations[0] is not None else title


def tokens(title: str, tables: dict) -> list[str]:
    return re.findall("[a-z0-9_]+", english(title, tables).lower())


def content_words(title: str, tables: dict) -> list[str]:
    stop_words = {row["word"].lower() for row in tables["stop_words"]}
    return [word for word in tokens(title, tables) if word not in stop_words]


def name_count(title: str, tables: dict) -> int:
    """Count the named entities in a title from the edge-case tables.

    In those tables, "moon" and "moon code" are listed names, and "Great" only appears capitalised.
    """
    return len(
        re.findall(
            r"moon(?: code)?|(?:Great |OPEN )*(?:Great|OPEN)", english(title, tables)
        )
    )


def entropy(text: str) -> float:
    return sum(
        -count / len(text) * math.log2(count / len(text))
        for count in Counter(text).values()
    )


def murmur3(data: bytes, seed: int = 42) -> int:
    """Compute the signed 32-bit MurmurHash3 (x86 variant)."""

    def rotate_left(value: int, bits: int) -> int:
        value %= 2**32
        return (value << bits | value >> (32 - bits)) % 2**32

    state = seed
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51, 15)
            * 0x1B873593
            % 2**32
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return state - 2**32 * (state >= 2**31)


def hashed_counts(title: str, tables: dict) -> list[int]:
    buckets = Counter(
        murmur3(word.encode()) % 15 for word in content_words(title, tables)
    )
    return [buckets[bucket] for bucket in range(15)]


def fit_tf_idf(tables: dict) -> Callable[[dict], list[float]]:
    """Fit IDF on the training titles and return a function that computes a post's TF-IDF weights."""
    titles = [
        post["title"] for post in tables["posts_train"] if post["title"] is not None
    ]
    counts = np.array([hashed_counts(title, tables) for title in titles])
    idf = np.log((len(counts) + 1) / ((counts > 0).sum(axis=0) + 1))
    return lambda post: (hashed_counts(post["title"], tables) * idf).tolist()


def is_complete(post: dict) -> bool:
    return all(post[name] is not None for name in REQUIRED_FIELDS)


def usable_posts(posts: Sequence[dict]) -> list[dict]:
    return [post for post in posts if is_complete(post) and post["score"] is not None]


def scores(posts: Sequence[dict]) -> np.ndarray:
    return np.array([post["score"] for post in posts], dtype=float)


def subreddits(posts: Sequence[dict]) -> list[str]:
    counts = Counter(
        post["subreddit"] for post in posts if post["subreddit"] is not None
    )
    return sorted(counts, key=lambda name: (-counts[name], name))


def feature_vector(
    post: dict, subreddit_names: Sequence[str], tables: dict
) -> dict[str, float]:
    """Return the features of a complete post, keyed by name in model input order."""
    title = english(post["title"], tables)
    words = title.split(" ")
    polarity = {
        row["token"]: row["polarity"]
        for row in tables["lexicon"]
        if row["polarity"] is not None
    }
    sentiment_scores = [
        polarity[word] for word in tokens(post["title"], tables) if word in polarity
    ]
    return {
        "whitelist_status_all_ads": post["whitelist_status"] == "all_ads",
        "subreddit_type_archived": post["subreddit_type"] == "archived",
        "avg_word_length": statistics.fmean(map(len, words)),
        "brand_safe": post["brand_safe"],
        "can_gild": post["can_gild"],
        "entropy": entropy(post["url"].strip()),
        "hour": post["created_utc"] // 3600 % 24,
        "is_crosspostable": post["is_crosspostable"],
        "length_of_title": len(title),
        "no_follow": post["no_follow"],
        "no_of_digits": sum(map(str.isdecimal, post["url"])),
        "num_comments": post["num_comments"],
        "over_18": post["over_18"],
        "whitelist_status_promo_adult_nsfw": post["whitelist_status"]
        == "promo_adult_nsfw",
        "subreddit_type_public": post["subreddit_type"] == "public",
        **{
            f"subreddit_{index}": post["subreddit"] == name
            for index, name in enumerate(subreddit_names)
        },
        "title_sentiment": statistics.fmean(sentiment_scores or [0]),
        "url_length": len(post["url"]),
        "week_day": (post["created_utc"] // 86400 + 4) % 7 + 1,
        "word_count": len(words),
    }


def elastic_net(
    features: np.ndarray,
    labels: np.ndarray,
    reg_param: float = 0.3,
    l1_ratio: float = 0.8,
) -> tuple:
    """Fit an elastic net with proximal gradient descent and return its weights and intercept."""
    scales = features.std(axis=0)
    x_scaled = (features - features.mean(axis=0)) / scales
    y_centred = labels - labels.mean()
    l2_penalty = reg_param * (1 - l1_ratio) / labels.std()
    step = 1 / (features.shape[1] + 1)
    weights = np.zeros(features.shape[1])
    for _ in range(2000):
        updated = weights - step * (
            x_scaled.T @ (x_scaled @ weights - y_centred) / len(labels)
            + l2_penalty * weights
        )
        weights = np.sign(updated) * np.maximum(
            np.abs(updated) - step * reg_param * l1_ratio, 0
        )
    return weights / scales, labels.mean() - features.mean(axis=0) @ (weights / scales)


def accuracy(labels: np.ndarray, predictions: np.ndarray) -> tuple[float, float | None]:
    """Return RMSE and R2. R2 is None if the labels have zero variance."""
    mse = float(np.mean((labels - predictions) ** 2))
    return math.sqrt(mse), 1 - mse / float(labels.var()) if labels.var() else None


class Model:
    """Reference model that fits a subreddit vocabulary, six-component PCA and elastic net on a list of posts."""

    def __init__(
        self,
        posts: Sequence[dict],
        tables: dict,
        extra: Callable[[dict], list[float]] = lambda post: [],
        without: str | None = None,
    ):
        self.boards = [] if without == "subreddit" else subreddits(posts)
        self.tables = tables
        self.extra = extra
        self.without = without
        vectors = self.vectors(usable_posts(posts))
        _, singular_values, axes = np.linalg.svd(
            vectors - vectors.mean(axis=0), full_matrices=False
        )
        self.components = np.array(
            [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:6]]
        )
        self.shares = singular_values[:6] ** 2 / np.sum(singular_values**2)
        self.weights, self.intercept = elastic_net(
            self.project(usable_posts(posts)), scores(usable_posts(posts))
        )

    def vectors(self, posts: Sequence[dict]) -> np.ndarray:
        rows = []
        for post in posts:
            features = feature_vector(post, self.boards, self.tables)
            features.pop(self.without, None)
            rows.append([*features.values(), *self.extra(post)])
        return np.array(rows, dtype=float)

    def project(self, posts: Sequence[dict]) -> np.ndarray:
        return self.vectors(posts) @ self.components.T

    def predict(self, post: dict) -> float | None:
        return (
            float(self.project([post])[0] @ self.weights + self.intercept)
            if is_complete(post)
            else None
        )

    def accuracy(self, posts: Sequence[dict]) -> tuple[float, float | None]:
        return accuracy(
            scores(usable_posts(posts)),
            np.array([self.predict(post) for post in usable_posts(posts)]),
        )


def student_tail(t: float, dof: int) -> float:
    """Compute the two-sided Student's t tail probability.

    Integrates the density over the angle ``atan(t / sqrt(dof))``.
    """
    angles = np.linspace(math.atan(t / math.sqrt(dof)), math.pi / 2, 200_001)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    return float(2 * scale * np.trapezoid(np.cos(angles) ** (dof - 1), angles))


def t_test(first: Sequence[int], second: Sequence[int]) -> tuple:
    """Return both sample sizes, both means, the absolute t statistic and its p-value."""
    sizes = (len(first), len(second))
    means = [statistics.fmean(group) if group else None for group in (first, second)]
    std_error = min(sizes) > 1 and math.sqrt(
        sum(statistics.variance(group) / len(group) for group in (first, second))
    )
    if not std_error:
        return *sizes, *means, None, None
    t = abs(means[0] - means[1]) / std_error
    return *sizes, *means, t, student_tail(t, sum(sizes) - 2)

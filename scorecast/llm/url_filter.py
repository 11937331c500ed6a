"""URL allowlist and blocklist filtering, backed by a memory-mapped index of sorted hash digests."""

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast.llm.arrays import expand_ranges, run_bounds
from scorecast.sources.files import join_path, write_bytes
from scorecast.sources.scratch import scratch_folder

ALLOW, BLOCK = "allow", "block"
# Each worker node gets one copy of the index, which its tasks share through the OS page cache.
MAX_INDEX_BYTES = 1 << 30
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """A rule that matches ``host`` and its subdomains, for every URL path that starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def build_rule_index(
    spark: SparkSession, rules: Iterable[UrlRule], digest_bits: int = 64
) -> "RuleIndex":
    """Build the rule index, write it to the shared scratch directory and distribute it to the executors.

    If the same host and path are both allowed and blocked, the block takes precedence. The index has one
    entry per rule, plus an entry with a null verdict for each host that only has path-specific rules.
    """
    verdicts: dict[str, str | None] = {}
    max_labels, path_lengths = 1, set()
    for verdict, host, path in rules:
        if (
            verdict not in (ALLOW, BLOCK)
            or not host
            or "/" in host
            or path[:1] not in ("", "/")
        ):
            raise ValueError(f"Not a URL rule: {(verdict, host, path)}")
        host = host.encode().lower().decode()
        verdicts.setdefault(host, None)
        verdicts[host + path] = BLOCK if verdicts.get(host + path) == BLOCK else verdict
        max_labels = max(max_labels, host.count(".") + 1)
        path_lengths.add(len(path))
    keys = pa.array(verdicts.keys(), pa.string())
    values = pa.array(verdicts.values(), pa.string())
    index = pa.record_batch(
        {"digest": _hash_keys(keys, digest_bits), "rule": keys, "verdict": values}
    ).sort_by("digest")
    if index.nbytes > MAX_INDEX_BYTES:
        raise ValueError(
            f"The rules take {index.nbytes} bytes; at most {MAX_INDEX_BYTES} can be distributed."
        )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, index.schema) as writer:
        writer.write_batch(index)
    file_name = f"url-rules-{uuid.uuid4().hex}.arrow"
    path = join_path(scratch_folder(spark, "url-rules"), file_name)
    write_bytes(spark, path, sink.getvalue().to_pybytes())
    spark.sparkContext.addFile(path)
    return RuleIndex(file_name, max_labels, tuple(sorted(path_lengths)), digest_bits)


def apply_url_rules(
    pages_df: DataFrame, index: "RuleIndex", default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the longest ``rule`` matching ``url``, and its ``verdict``, without a shuffle.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased; the path
    follows it up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. If no rule matches,
    ``rule`` is null and the verdict is ``default``. Ties on rule length go to the rule with the longer host.
    Each row is evaluated independently, including duplicates.
    """

    @F.arrow_udf("rule string, verdict string")
    def find_longest_rule(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return index.longest_rules(hosts, paths)

    url = F.coalesce("url", F.lit(""))
    host = F.translate(
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1),
        ASCII_UPPERCASE,
        ASCII_UPPERCASE.lower(),
    )
    rule_match = find_longest_rule("host", "path")
    return pages_df.withColumns(
        {"host": host, "path": F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2)}
    ).withColumns(
        {
            "rule": rule_match["rule"],
            "verdict": F.coalesce(rule_match["verdict"], F.lit(default)),
        }
    )


@dataclass(frozen=True)
class RuleIndex:
    """A handle to an index file distributed to the executors. Reusable across DataFrames."""

    file_name: str
    max_labels: int
    path_lengths: tuple[int, ...]
    digest_bits: int

    def longest_rules(self, hosts: pa.Array, paths: pa.Array) -> pa.Array:
        """Return each URL's longest matching rule and verdict, or nulls. Only the probed file pages are read."""
        with pa.memory_map(SparkFiles.get(self.file_name)) as mapped_file:
            index = pa.ipc.open_file(mapped_file).get_batch(0)
            return (
                index.select(["rule", "verdict"])
                .take(self._match(index, hosts, paths))
                .to_struct_array()
            )

    def _match(
        self, index: pa.RecordBatch, hosts: pa.Array, paths: pa.Array
    ) -> pa.Array:
        """Return the index position of each URL's longest matching rule, or null.

        Paths are probed only for hosts that have rules.
        """
        row_ids, domains = _parent_domains(hosts.to_pylist(), self.max_labels)
        domain_hits, _ = self._probe(index, domains)
        row_ids = row_ids[domain_hits]
        domains = domains.take(domain_hits)
        paths = paths.cast(pa.string()).take(row_ids)
        best_entries = np.full(len(row_ids), -1)
        for length in self.path_lengths:
            keys = pc.binary_join_element_wise(
                domains, pc.utf8_slice_codeunits(paths, 0, length), ""
            )
            hits, entries = self._probe(index, keys)
            is_rule = (
                index["verdict"].take(entries).is_valid().to_numpy(zero_copy_only=False)
            )
            best_entries[hits[is_rule]] = entries[is_rule]
        row_ids = row_ids[best_entries >= 0]
        best_entries = best_entries[best_entries >= 0]
        order = np.lexsort(
            (-pc.utf8_length(index["rule"].take(best_entries)).to_numpy(), row_ids)
        )
        longest_matches = order[run_bounds(row_ids[order])[:-1]]
        entry_by_row = np.full(len(hosts), -1)
        entry_by_row[row_ids[longest_matches]] = best_entries[longest_matches]
        return pa.array(entry_by_row, mask=entry_by_row < 0)

    def _probe(
        self, index: pa.RecordBatch, keys: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the matching keys in ``keys`` and in the index.

        Every entry with a matching digest is compared with the full key to rule out hash collisions.
        """
        index_digests = index["digest"].to_numpy()
        key_digests = _hash_keys(keys, self.digest_bits)
        starts = np.searchsorted(index_digests, key_digests, "left")
        counts = np.searchsorted(index_digests, key_digests, "right") - starts
        key_indices = np.repeat(np.arange(len(keys)), counts)
        entries = expand_ranges(starts, counts)
        is_match = pc.equal(
            keys.take(key_indices), index["rule"].take(entries)
        ).to_numpy(zero_copy_only=False)
        return key_indices[is_match], entries[is_match]


def _hash_keys(keys: pa.Array, bits: int) -> np.ndarray:
    hashes = map(
        xxhash.xxh64_intdigest, keys.cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    return np.fromiter(hashes, np.uint64, len(keys)) >> np.uint64(64 - bits)


def _parent_domains(
    hosts: Sequence[str], max_labels: int
) -> tuple[np.ndarray, pa.Array]:
    """Return row indices and each host's domain suffixes of up to ``max_labels`` labels, longest first."""
    row_ids, domains = [], []
    for row_id, host in enumerate(hosts):
        labels = host.rsplit(".", max_labels)[-max_labels:]
        row_ids += [row_id] * len(labels)
        domains += [".".join(labels[start:]) for start in range(len(labels))]
    return np.array(row_ids, np.int64), pa.array(domains, pa.string())

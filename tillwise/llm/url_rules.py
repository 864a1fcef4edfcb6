"""Allow and block rules for web addresses, held in a sorted digest array.

A rule is a host and a path.  It fits that host and all its subdomains when the
address's path starts with the rule's path; the longest fitting rule decides.

The rules are stored in one file: the sorted 64-bit xxhash keys of their
strings, then the strings.  Spark copies the file to every executor, where the
Python workers map it into memory and share its pages, so a long list costs
disk, not heap.  Addresses are looked up a batch at a time with one binary
search over all their candidate hosts and paths, and a found key counts only if
the stored string is equal, so colliding digests do no harm.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.session import ship_package

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
VERDICTS = ("allow", "block")


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for null or a text
    without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def write_rules(rules: Iterable[Rule], path: str) -> None:
    """Store rules as a digest array.  Of rules with equal host and path the
    last one counts."""
    named = {rule.host + rule.path: rule for rule in rules}
    keyed = sorted((xxhash.xxh64_intdigest(name), name, rule) for name, rule in named.items())
    lines = [f"{VERDICTS.index(rule.verdict)}{len(rule.path):05d}{name}".encode() for _, name, rule in keyed]
    with open(path, "wb") as out:
        np.array([len(keyed)], dtype=np.uint64).tofile(out)
        np.array([key for key, _, _ in keyed], dtype=np.uint64).tofile(out)
        np.cumsum([0, *map(len, lines)], dtype=np.uint64).tofile(out)
        out.write(b"".join(lines))


class DigestArray:
    """A rule file mapped into memory."""

    def __init__(self, path: str):
        data = np.memmap(path, dtype=np.uint8, mode="r")
        count = int(data[:8].view(np.uint64)[0])
        self.keys = data[8 : 8 + 8 * count].view(np.uint64)
        self.starts = data[8 + 8 * count : 16 + 16 * count].view(np.uint64)
        self.lines = data[16 + 16 * count :]
        self.path_lengths = sorted({int(self._line(i)[1:6]) for i in range(count)})

    def _line(self, i: int) -> str:
        return self.lines[int(self.starts[i]) : int(self.starts[i + 1])].tobytes().decode()

    def candidates(self, host: str, path: str) -> list[str]:
        """The strings of all rules that would fit: each parent domain with
        each beginning of the path that is as long as some rule's path."""
        hosts = [host]
        while (dot := hosts[-1].find(".")) >= 0:
            hosts.append(hosts[-1][dot + 1 :])
        return [h + path[:n] for h in hosts if h for n in self.path_lengths if n <= len(path)]

    def judge(self, hosts: list[str], paths: list[str]) -> list[tuple[str, str] | None]:
        """Rule string and verdict of the longest fitting rule of each address."""
        owners, names = [], []
        for i, (host, path) in enumerate(zip(hosts, paths)):
            fitting = self.candidates(host, path)
            names += fitting
            owners += [i] * len(fitting)
        best: list[tuple[str, str] | None] = [None] * len(hosts)
        if not names or not len(self.keys):
            return best
        wanted = np.fromiter(map(xxhash.xxh64_intdigest, names), dtype=np.uint64, count=len(names))
        at = np.searchsorted(self.keys, wanted)
        hit = np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] == wanted)
        for k in hit:
            owner, name, i = owners[k], names[k], int(at[k])
            while i < len(self.keys) and self.keys[i] == wanted[k]:  # colliding digests lie side by side
                line = self._line(i)
                if line[6:] == name and (best[owner] is None or len(name) > len(best[owner][0])):
                    best[owner] = name, VERDICTS[int(line[0])]
                i += 1
        return best


@lru_cache(maxsize=4)
def _mapped(path: str) -> DigestArray:
    return DigestArray(path)


def judge_urls(pages: DataFrame, rules: Iterable[Rule], default: str = "allow", url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rule`` is null and ``verdict`` is ``default`` where no rule fits; that
    holds for null, empty and malformed addresses too.
    """
    spark = pages.sparkSession
    name = share_rules(spark, rules)
    kind = "struct<rule: string, verdict: string>"

    @F.arrow_udf(kind)
    def judged(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = _mapped(SparkFiles.get(name)).judge(hosts.to_pylist(), paths.to_pylist())
        pairs = [pair or (None, default) for pair in found]
        return pa.StructArray.from_arrays(
            [pa.array([pair[i] for pair in pairs], pa.string()) for i in (0, 1)], ["rule", "verdict"]
        )

    host, path = address_parts(F.col(url))
    return (
        pages.withColumns({"host": host, "path": path})
        .withColumn("_judged", judged("host", "path"))
        .withColumns({"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")})
        .drop("_judged")
    )


def share_rules(spark: SparkSession, rules: Iterable[Rule]) -> str:
    """Send the rule file to all executors; returns its name there."""
    ship_package(spark)
    folder = os.path.realpath(tempfile.mkdtemp(prefix="url-rules-"))
    write_rules(rules, made := os.path.join(folder, "made"))
    with open(made, "rb") as data:
        name = f"url-rules-{xxhash.xxh3_128_hexdigest(data.read())}"
    if not any(shared.endswith(name) for shared in spark.sparkContext.listFiles):
        os.rename(made, path := os.path.join(folder, name))
        spark.sparkContext.addFile(path)
    return name

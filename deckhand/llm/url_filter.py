"""Allow and block rules for URLs, looked up in a sorted array of digests.

A rule names a host and the beginning of a path; it fits the host with all its
subdomains. The rules lie in files: their 64-bit xxhash digests in order, and
their full strings. Every executor fetches the files once and maps them into
memory, so lists of many million rules cost no heap. All host suffixes and path
beginnings of a batch of URLs are hashed and found by one binary search, and a
found digest counts only if the stored string is the same.
"""

from __future__ import annotations

import functools
import hashlib
import io
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deckhand.session import ensure_checkpoint_dir, path_exists, read_table, ship_deckhand

PART_RULES = 5_000_000  # rules per set of files; more rules make more sets
ALLOW, BLOCK = "allow", "block"


class RuleFiles(NamedTuple):
    name: str  # of the files, which executors fetch by it
    path_lengths: tuple[int, ...]  # the distinct lengths of the rules' paths


def url_host(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to the next `?` or `#`; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _publish(spark: SparkSession, name: str, values: np.ndarray) -> None:
    """Write an array to the shared folder and let every executor fetch it from there."""
    target = f"{ensure_checkpoint_dir(spark)}/{name}"
    if not path_exists(spark, target):
        content = io.BytesIO()
        np.save(content, values)
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
        out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, True)
        try:
            out.write(bytearray(content.getvalue()))
        finally:
            out.close()
    spark.sparkContext.addFile(target)


def _write_part(spark: SparkSession, rules: list[tuple[int, bytes, bool]], lengths: set[int]) -> RuleFiles:
    text = b"".join(r[1] for r in rules)
    name = "url-rules-" + hashlib.sha256(text + bytes(r[2] for r in rules)).hexdigest()[:24]
    arrays = {
        "digests": np.array([r[0] for r in rules], np.uint64),
        "ends": np.cumsum([0, *(len(r[1]) for r in rules)], dtype=np.int64),
        "blocks": np.array([r[2] for r in rules], bool),
        "text": np.frombuffer(text, np.uint8),
    }
    for kind, values in arrays.items():
        _publish(spark, f"{name}-{kind}.npy", values)
    return RuleFiles(name, tuple(sorted(lengths)))


def write_rules(rules: DataFrame) -> list[RuleFiles]:
    """Write the rule files for `(host, path, verdict)`, verdict being `allow` or `block`.

    Rules with a null are ignored; of repeated rules with both verdicts, `block` holds.
    At most `PART_RULES` rules are on the driver at a time.
    """
    spark = rules.sparkSession
    ship_deckhand(spark)
    named = rules.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(F.lower("host").alias("host"), "path", "verdict")
    once = named.na.drop().groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    files, part, lengths = [], [], set()
    for r in once.toLocalIterator():
        key = f"{r['host']}{r['path']}".encode()
        part.append((xxhash.xxh64_intdigest(key), key, r["verdict"] == BLOCK))
        lengths.add(len(r["path"]))
        if len(part) == PART_RULES:
            files.append(_write_part(spark, sorted(part), lengths))
            part, lengths = [], set()
    return [*files, _write_part(spark, sorted(part), lengths)] if part else files


class MappedRules:
    """The rule files of one part, mapped into this process's memory."""

    def __init__(self, name: str):
        load = lambda kind: np.load(SparkFiles.get(f"{name}-{kind}.npy"), mmap_mode="r")
        self.digests, self.ends, self.blocks, self.text = map(load, ("digests", "ends", "blocks", "text"))

    def find(self, keys: list[bytes]) -> np.ndarray:
        """Position of the rule that equals each key, or -1."""
        wanted = np.array([xxhash.xxh64_intdigest(k) for k in keys], np.uint64)
        at = np.searchsorted(self.digests, wanted)
        out = np.full(len(keys), -1)
        for i in np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == wanted):
            # Different strings can share a digest: look at each rule that has it.
            k = at[i]
            while k < len(self.digests) and self.digests[k] == wanted[i]:
                if self.text[self.ends[k] : self.ends[k + 1]].tobytes() == keys[i]:
                    out[i] = k
                k += 1
        return out


@functools.lru_cache(maxsize=8)
def _mapped_rules(name: str) -> MappedRules:
    return MappedRules(name)


_RULE = T.StructType().add("rule", "string").add("verdict", "string")


def _rule_keys(host: str, path: str, lengths: tuple[int, ...]) -> list[str]:
    """Every host suffix with every beginning of the path that a rule could have."""
    labels = host.split(".")
    suffixes = [".".join(labels[i:]) for i in range(len(labels))]
    return [s + path[:n] for s in suffixes for n in lengths if n <= len(path)]


def matching_rule(files: list[RuleFiles], host: Column, path: Column) -> Column:
    """Struct `rule` and `verdict` of the longest rule that fits a host and path; nulls where none does."""

    @F.arrow_udf(_RULE)
    def match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        best: list[tuple[int, str | None, str | None]] = [(-1, None, None)] * len(hosts)
        for part in files:
            rules = _mapped_rules(part.name)
            keys, owners = [], []
            for i, (h, p) in enumerate(zip(hosts.to_pylist(), paths.to_pylist())):
                found = _rule_keys(h, p, part.path_lengths) if h else []
                keys += found
                owners += [i] * len(found)
            places = rules.find([k.encode() for k in keys])
            for j in np.flatnonzero(places >= 0):
                verdict = BLOCK if rules.blocks[places[j]] else ALLOW
                best[owners[j]] = max(best[owners[j]], (len(keys[j]), keys[j], verdict), key=lambda b: b[0])
        return pa.array([{"rule": b[1], "verdict": b[2]} for b in best], pa.struct([("rule", pa.string()), ("verdict", pa.string())]))

    return match(host, path)


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to pages; what no rule fits is allowed.

    A null URL, or one without `://`, has an empty host and path and fits no rule.
    Columns of these names in `pages` are replaced.
    """
    files = write_rules(rules)
    split = pages.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    if not files:
        return split.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(ALLOW)})
    found = split.withColumn("_rule", matching_rule(files, F.col("host"), F.col("path")))
    verdict = F.coalesce("_rule.verdict", F.lit(ALLOW))
    return found.withColumns({"rule": F.col("_rule.rule"), "verdict": verdict}).drop("_rule")


# The house rules of the page crawl: host, path, verdict.
PAGE_RULES = [("net", "/", BLOCK), ("example.net", "/en/", ALLOW), ("example.com", "/de/", BLOCK), ("org", "/fr/", ALLOW)]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the house rules allow each page's URL."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")

"""Secrets in texts: fixed rules, and a likelihood ratio of two character Markov models for everything else.

Rules report assignments to password-like names, access key ids and long hexadecimal strings. A string that no rule
covers is reported as ``random`` if a first-order Markov model of random strings explains its characters better than a
model of ordinary identifiers. Both models are trained from labelled and generated strings. Ordinary numbers look as
random as secret ones, so a string of digits alone is only reported by a rule.

Null and empty texts hold no secrets. Each row is judged by itself, so repeated rows, null ids and further
columns are allowed. Positions count code points and ends are exclusive.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from heapq import nsmallest

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cormorant.session import cut_lineage

RULE_KINDS = ("assign", "access", "hex")
KINDS = (*RULE_KINDS, "random")

_NAMES = ("password", "passwd", "secret", "token", "api")
_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Strings the Markov models judge.
_STRING = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_IDENTIFIER = re.compile(r"[A-Za-z0-9+/_=-]{6,}")

_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_CODES = np.zeros(128, dtype=np.int64)
_CODES[[ord(c) for c in _ALPHABET]] = np.arange(1, len(_ALPHABET) + 1)

#: Words of which programs make names, beside those of the texts.
_NAME_WORDS = (
    "abstract add application array async base buffer build byte cache callback check class client close code command config "
    "connection container content context control count create data database default delete description device directory "
    "document download element error event exception execute factory file filter format function get group handler header "
    "identifier image index input instance interface internal item key length library list listener load local lock manager "
    "message method model module name network node number object option output package page parameter parser path process "
    "project property provider proxy public query queue read record register remote remove request resource response result "
    "root schedule schema search select send server service session set source start state status stream string system table "
    "target task template test text thread time transaction type update user utility validate value version view window write"
).split()

#: Labelled strings of either class that train the models, at most.
TRAINING_STRINGS = 10_000
#: A string is reported from this log-likelihood ratio on, in total and per different transition.
LEAST_RATIO = 12.0
LEAST_RATIO_PER_CHARACTER = 0.4


def _codes(string: str) -> np.ndarray:
    return _CODES[np.frombuffer(string.encode("ascii"), dtype=np.uint8)]


def train_ratio(random: list[str], ordinary: list[str]) -> np.ndarray:
    """Log-likelihood ratio of each character transition, random over ordinary.

    A character that rarely follows another is smoothed by its frequency in all strings of the class. Names made of the
    ordinary strings' words count as ordinary, so that capitals and separators between words are no sign of a secret.
    """
    tables = []
    for strings in (random, ordinary + ordinary_names(ordinary, TRAINING_STRINGS // 2)):
        counts = np.zeros((len(_ALPHABET) + 1, len(_ALPHABET) + 1))
        for string in strings:
            codes = _codes(string)
            np.add.at(counts, (codes[:-1], codes[1:]), 1)
        frequency = (counts.sum(0) + 0.5) / (counts.sum() + 0.5 * len(counts))
        tables.append(np.log((counts + 5 * frequency) / (counts.sum(1, keepdims=True) + 5)))
    return tables[0] - tables[1]


def random_strings(n: int, seed: int = 5) -> list[str]:
    """Random keys over the usual alphabets (hexadecimal in either case, letters and digits, base 64)."""
    rng = np.random.default_rng(seed)
    letters = _ALPHABET[:62]
    alphabets = ["0123456789abcdef", "0123456789ABCDEF", letters, letters, letters + "+/", letters + "-_"]
    return ["".join(rng.choice(list(alphabets[i % len(alphabets)]), rng.integers(20, 64))) for i in range(n)]


def ordinary_names(strings: list[str], n: int, seed: int = 6) -> list[str]:
    """Words joined as programs, paths and constants join them, numbers, times, and lines of one character."""
    rng = np.random.default_rng(seed)
    known = sorted({word.lower() for string in strings for word in re.findall("[A-Za-z]{2,20}", string)})
    names = [character * 30 for character in _ALPHABET for _ in range(20)]
    for i in range(n):
        source = known if known and i % 2 else _NAME_WORDS
        words = [source[k] for k in rng.integers(0, len(source), rng.integers(2, 6))]
        digits = "".join(map(str, rng.integers(0, 10, 20)))
        capitals = [word.capitalize() for word in words]
        forms = ["".join(capitals), words[0] + "".join(capitals[1:]), "_".join(words).upper(), "/".join(words), "-".join(words)]
        forms += [digits, "-".join(re.findall("..", digits))]
        names.append(forms[i // 2 % len(forms)])
    return names


def labelled_strings(docs: DataFrame, text: str = "text", most: int = TRAINING_STRINGS) -> DataFrame:
    """At most ``most`` strings of either label out of all texts: those the rules report, and ordinary identifiers.

    Strings are taken in the order of a hash, so the choice depends on neither row order nor partitions.
    """

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: tuple[set[str], set[str]] = (set(), set())
            for value in batch["text"].fillna(""):
                spans = rule_spans(value)
                found[1].update(value[start:end] for kind, start, end in spans if kind != "assign")
                if not spans:
                    found[0].update(_IDENTIFIER.findall(value))
            rows = [
                (string, secret, key)
                for secret, strings in enumerate(found)
                for key, string in nsmallest(most, ((zlib.crc32(s.encode()), s) for s in strings))
            ]
            yield pd.DataFrame(rows, columns=["string", "secret", "key"])

    rows = docs.select(F.col(text).alias("text")).mapInPandas(label, "string string, secret int, key long")
    rows = cut_lineage(rows.distinct())
    parts = [rows.where(F.col("secret") == secret).orderBy("key", "string").limit(most) for secret in (0, 1)]
    return parts[0].unionByName(parts[1]).select("string", "secret")


def fit_ratio(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Train the models from the labelled strings of the texts and from generated keys."""
    strings = labelled_strings(docs, text).toPandas()
    secrets = list(strings.string[strings.secret == 1])
    return train_ratio(secrets + random_strings(TRAINING_STRINGS // 5), list(strings.string[strings.secret == 0]))


def rule_spans(value: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of what the fixed rules find in one text."""
    spans = []
    lower = value.lower()
    if any(name in lower for name in _NAMES):
        spans += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(value) if len(m[1]) >= 6]
    if "AKIA" in value:
        spans += [("access", m.start(), m.end()) for m in _ACCESS.finditer(value) if len(m[0]) >= 20]
    spans += [("hex", m.start(), m.end()) for m in _HEX.finditer(value)]
    return spans


def random_spans(value: str, covered: list[tuple[str, int, int]], ratio: np.ndarray) -> list[tuple[str, int, int]]:
    """Strings outside the covered spans that look random."""
    spans = []
    for match in _STRING.finditer(value):
        if any(start < match.end() and match.start() < end for _, start, end in covered):
            continue
        codes = _codes(match[0])
        # A transition that is repeated, as in laughter, tells nothing new.
        steps = np.unique(codes[:-1] * len(ratio) + codes[1:])
        if ratio.ravel()[steps].sum() >= max(LEAST_RATIO, LEAST_RATIO_PER_CHARACTER * len(steps)):
            spans.append(("random", match.start(), match.end()))
    return spans


def secret_spans(docs: DataFrame, ratio: np.ndarray, text: str = "text", into: str = "secrets") -> DataFrame:
    """Add the secrets of each text as array<struct<kind, start, end>>, by start and then by kind."""

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def find(texts: pd.Series) -> pd.Series:
        found = []
        for value in texts.fillna(""):
            spans = rule_spans(value)
            spans += random_spans(value, spans, ratio)
            spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
            found.append([{"kind": kind, "start": start, "end": end} for kind, start, end in spans])
        return pd.Series(found)

    return docs.withColumn(into, find(F.col(text)))


def _span_list(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def secrets_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    spans = F.col("secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_rule = F.filter(spans, lambda s: s["kind"].isin(*RULE_KINDS))
    return secret_spans(docs, fit_ratio(docs)).select(
        "doc_id",
        *(count(kind) for kind in KINDS),
        F.sha2(_span_list(by_rule), 256).alias("base_sha256"),
        _span_list(spans).alias("spans"),
    )

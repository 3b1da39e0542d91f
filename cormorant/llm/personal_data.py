"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts their score.

Everything runs as Spark SQL expressions. Positions count code points and ends are exclusive.

- e-mail addresses, IPv4 addresses (each part at most 255), payment cards (13 to 19 digits that
  pass the Luhn check) and international phone numbers (9 to 15 digits) are always reported;
- bank account numbers (IBAN) must pass the mod-97 check. Capitals and numbers may follow one, so of all word
  edges where it could end, the last that passes counts;
- identity numbers of the form 123-45-6789 carry no checksum, so they need a context word nearby.

Null and empty texts hold no spans. Repeated rows, null ids and further columns are allowed; each
row is judged by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cormorant.llm.columns import free_name

#: Kind: the pattern that proposes a span. Repetitions are possessive and start at the edge of a run of
#: their characters, so that a long text without a match is read once.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?=(?: ?[A-Z0-9]){11})",
    "id_number": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
#: The longest run that can be an IBAN, from its start, and the characters to look at for it.
_ACCOUNT = r"^[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])"
_ACCOUNT_CHARS = 68
#: Kinds that are reported whatever their context.
CERTAIN_KINDS = ("email", "ip", "card", "phone")
#: A character without which a kind cannot occur.
REQUIRED = {"email": "@", "ip": ".", "phone": "+"}
#: Words that make a kind likelier when they stand nearby.
CONTEXT = {
    "email": "mail|contact|write to",
    "ip": r"\bip\b|address|server|host",
    "card": "card|visa|credit|payment",
    "phone": "phone|call|mobile|tel|fax",
    "iban": "iban|account|bank",
    "id_number": r"ssn|social security|national id|\bid\b|identity",
}
#: Score of a span by its pattern and checksum alone.
BASE_SCORE = {"email": 0.9, "ip": 0.7, "card": 0.9, "phone": 0.7, "iban": 0.9, "id_number": 0.3}
CONTEXT_SCORE = 0.3
REPORTED_SCORE = 0.5
#: Characters looked at on either side of a span.
CONTEXT_CHARS = 40
_SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def _starts(gaps: Column, hits: Column) -> Column:
    """Start of each match, from the texts between matches and the matches themselves."""
    steps = F.zip_with(gaps, F.concat(F.array(F.lit("")), hits), lambda gap, hit: F.length(gap) + F.length(hit))
    return F.aggregate(
        steps,
        F.array().cast("array<int>"),
        lambda done, step: F.concat(done, F.array(step + F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)))),
    )


def _mod_97(account: Column) -> Column:
    """Remainder of an IBAN once its first four characters are moved to the end and letters are numbers."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def step(remainder: Column, character: Column) -> Column:
        code = F.ascii(character)
        return F.when(code < 65, (remainder * 10 + code - 48) % 97).otherwise((remainder * 100 + code - 55) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), step)


def _accounts(own: Column, placed: Column) -> Column:
    """IBANs that start at the given places. One that starts within another is left out."""

    def account(start: Column) -> Column:
        groups = F.split(F.regexp_extract(F.substr(own, start + 1, F.lit(_ACCOUNT_CHARS)), _ACCOUNT, 0), " ")
        ends = F.transform(groups, lambda _, i: F.array_join(F.slice(groups, 1, i + 1), " "))
        valid = F.filter(ends, lambda end: (F.length(F.replace(end, F.lit(" "), F.lit(""))) >= 15) & (_mod_97(end) == 1))
        return F.try_element_at(valid, F.lit(-1))

    found = F.transform(placed, lambda s: F.struct(account(s["start"]).alias("hit"), s["start"].alias("start")))

    def add(done: Column, s: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        return F.when(last["start"] + F.length(last["hit"]) > s["start"], done).otherwise(F.concat(done, F.array(s)))

    return F.aggregate(F.filter(found, lambda s: s["hit"].isNotNull()), F.array().cast("array<struct<hit:string,start:int>>"), add)


def _confirmed(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _spans_of(kind: str, own: Column, hits: Column) -> Column:
    """Confirmed and scored spans of one kind, in order."""
    starts = F.slice(_starts(F.split(own, PATTERNS[kind], -1), hits), 1, F.size(hits))
    placed = F.zip_with(hits, starts, lambda hit, start: F.struct(hit.alias("hit"), start.alias("start")))

    if kind == "iban":
        placed = _accounts(own, placed)

    def scored(s: Column) -> Column:
        first = F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0))
        near = F.substr(own, first + 1, s["start"] - first + F.length(s["hit"]) + CONTEXT_CHARS)
        bonus = F.when(F.lower(near).rlike(CONTEXT[kind]), CONTEXT_SCORE).otherwise(0.0)
        return F.struct(
            F.lit(kind).alias("kind"),
            s["start"].alias("start"),
            (s["start"] + F.length(s["hit"])).alias("end"),
            F.least(F.lit(BASE_SCORE[kind]) + bonus, F.lit(1.0)).alias("score"),
        )

    spans = F.transform(F.filter(placed, lambda s: _confirmed(kind, s["hit"])), scored)
    if kind not in CERTAIN_KINDS:
        spans = F.filter(spans, lambda s: s["score"] >= REPORTED_SCORE)
    return F.when(F.size(hits) > 0, spans).otherwise(F.array().cast(_SPANS))


def personal_data_spans(docs: DataFrame, text: str = "text", into: str = "personal_data") -> DataFrame:
    """Add a column with the personal data of each text.

    ``into`` is array<struct<kind, start, end, score>>, by kind in the order of PATTERNS and then by start.
    """
    own = F.coalesce(F.col(text), F.lit(""))
    found, own_hits = docs, {kind: free_name(docs, f"_{into}_{kind}") for kind in PATTERNS}
    for kind, pattern in PATTERNS.items():
        hits = F.regexp_extract_all(own, F.lit(pattern), F.lit(0))
        if kind in REQUIRED:
            hits = F.when(own.contains(REQUIRED[kind]), hits)
        found = found.withColumn(own_hits[kind], hits)
    spans = [_spans_of(kind, own, F.col(own_hits[kind])) for kind in PATTERNS]
    return found.withColumn(into, F.concat(*spans)).drop(*own_hits.values())


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data by its kind in angle brackets. Overlapping spans become one, named after the first."""
    spans, merged_spans = free_name(docs, "_personal_data"), free_name(docs, "_merged")

    def merge(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"), last["kind"].alias("kind"))
        return F.when(
            last["end"] > span["start"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))
        ).otherwise(F.concat(done, F.array(span)))

    by_start = F.array_sort(
        F.transform(F.col(spans), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    )
    merged = F.aggregate(by_start, F.array().cast("array<struct<start:int,end:int,kind:string>>"), merge)
    before = F.concat(F.array(F.lit(0)), F.transform(F.col(merged_spans), lambda s: s["end"]))
    pieces = F.zip_with(
        F.col(merged_spans),
        before,
        lambda s, done: F.when(s.isNull(), F.substr(F.col(text), done + 1)).otherwise(
            F.concat(F.substr(F.col(text), done + 1, s["start"] - done), F.lit("<"), F.upper(s["kind"]), F.lit(">"))
        ),
    )
    return (
        personal_data_spans(docs, text, spans)
        .withColumn(merged_spans, F.when(F.size(spans) > 0, merged))
        .withColumn(text, F.when(F.col(merged_spans).isNotNull(), F.concat_ws("", pieces)).otherwise(F.col(text)))
        .drop(spans, merged_spans)
    )


def span_list(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def personal_data_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the personal data in every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    spans = F.col("personal_data")
    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    certain = F.filter(spans, lambda s: s["kind"].isin(*CERTAIN_KINDS))
    return personal_data_spans(docs).select(
        "doc_id",
        *(count(kind) for kind in PATTERNS),
        F.sha2(span_list(certain), 256).alias("base_sha256"),
        span_list(spans).alias("spans"),
        F.coalesce(F.array_max(F.transform(spans, lambda s: s["score"])), F.lit(0.0)).alias("top_score"),
    )

"""Find and mask secrets in text with Spark's built-in functions alone.

Three patterns name secrets by their form: an assignment to a telling name, an access
key id, and a long run of hexadecimal digits. Further candidates are long strings that
mix letters and digits. A window slides over such a string, and the Shannon entropy
inside it is kept up to date from the counts of the character that enters and the one
that leaves; a string with a window above the bound of its character class is a secret,
unless an allow-list names its value. Where a pattern covers part of a string, the rest
is judged by itself.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.sources.tables import table_path

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
# Character classes of candidates, narrowest first: pattern, alphabet, and least entropy in bits.
CLASSES = (
    ("^[0-9a-fA-F-]+$", "0123456789abcdefABCDEF-", 3.0),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", 3.9),
)
ALLOWED = r"(?i)example|sample|placeholder|dummy|x{6}|0{8}|^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"

# Names before an assigned value; signs at the end are padding of the value.
_NAMES = "^.*=(?=[^=])"

_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _spans(text: Column, pattern: str, kind: str, accept=None, group: int = 0) -> Column:
    """Spans of all matches in code points, from the text between matches and the matches themselves."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end")))
        wanted = part["match"].isNotNull()
        if accept is not None:
            wanted = wanted & accept(part["value"])
        return F.struct(end.alias("at"), F.when(wanted, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(_SPANS)
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(none)


def peak_entropy(value: Column, alphabet: str) -> Column:
    """Highest Shannon entropy, in bits, of any ``WINDOW`` characters of the alphabet in a row; 0 for shorter strings.

    The string is cut into characters once. The state holds the window, the count of each
    character in it, and the sum of count * log2(count), which changes by two terms for each
    step, so the work grows with the length of the string.
    """
    def term(count: Column) -> Column:
        return F.get(F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 1)]), count)

    def slide(state: Column, enters: Column) -> Column:
        full = F.size(state["window"]) == WINDOW
        leaves = F.when(full, F.get(state["window"], F.lit(0))).otherwise(-1)
        gone = F.when(full, F.get(state["counts"], leaves)).otherwise(0)
        there = F.get(state["counts"], enters)
        # Where the same character leaves and enters, nothing changes.
        total = state["total"] + F.when(leaves == enters, 0.0).otherwise(
            F.when(full, term(gone - 1) - term(gone)).otherwise(0.0) + term(there + 1) - term(there))
        counts = F.when(leaves == enters, state["counts"]).otherwise(F.transform(
            state["counts"], lambda count, place: count + (place == enters).cast("int") - (place == leaves).cast("int")))
        window = F.concat(F.when(full, F.slice(state["window"], 2, WINDOW - 1)).otherwise(state["window"]), F.array(enters))
        entropy = F.when(F.size(window) == WINDOW, F.lit(math.log2(WINDOW)) - total / WINDOW).otherwise(0.0)
        return F.struct(window.alias("window"), counts.alias("counts"), total.alias("total"), F.greatest(state["peak"], entropy).alias("peak"))

    start = F.struct(F.array().cast("array<int>").alias("window"), F.array_repeat(F.lit(0), len(alphabet)).alias("counts"),
                     F.lit(0.0).alias("total"), F.lit(0.0).alias("peak"))
    characters = F.filter(F.split(value, ""), lambda character: character != "")
    places = F.transform(characters, lambda character: F.instr(F.lit(alphabet), character) - 1)
    return F.aggregate(places, start, slide, lambda state: state["peak"])


def _mixed(value: Column) -> Column:
    return value.rlike("[0-9]") & value.rlike("[A-Za-z]")


def _outside(span: Column, others: str) -> Column:
    """Parts of a span that none of the others, sorted by start, covers; those shorter than ``WINDOW`` are left out."""
    def part(start: Column, end: Column) -> Column:
        found = F.array(F.struct(start.alias("start"), span["kind"].alias("kind"), end.alias("end")))
        return F.when(end - start >= WINDOW, found).otherwise(F.array().cast(_SPANS))

    def cut(state: Column, other: Column) -> Column:
        parts = F.concat(state["parts"], part(state["at"], F.least(other["start"], span["end"])))
        return F.struct(F.greatest(state["at"], other["end"]).alias("at"), parts.alias("parts"))

    start = F.struct(span["start"].alias("at"), F.array().cast(_SPANS).alias("parts"))
    return F.aggregate(others, start, cut, lambda state: F.concat(state["parts"], part(state["at"], span["end"])))


def _random_looking(value: Column) -> Column:
    (narrow, digits, low), (_, letters, high) = CLASSES
    allowed = F.regexp_replace(value, _NAMES, "").rlike(ALLOWED)
    return _mixed(value) & ~allowed & F.when(value.rlike(narrow), peak_entropy(value, digits) >= low).otherwise(peak_entropy(value, letters) >= high)


def find_secrets(documents: DataFrame) -> DataFrame:
    """Add ``base`` and ``found`` to the rows: spans (start, kind, end) in code points, end exclusive.

    ``base`` holds the matches of the three patterns, ``found`` these and the strings
    of high entropy beside them, both by start and kind. ``kind`` is a place in
    ``KINDS``. Null and empty texts have no spans. Columns that are named like the
    added ones are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    base = F.array_sort(F.concat(
        _spans(text, ASSIGN, "assign", lambda value: F.length(value) >= 6, 2),
        _spans(text, ACCESS, "access"), _spans(text, HEX, "hex")))
    rows = documents.withColumns({"base": base, "found": _spans(text, CANDIDATE, "entropy", _mixed)})
    parts = F.flatten(F.transform("found", lambda span: _outside(span, "base")))
    random = F.filter(parts, lambda span: _random_looking(F.substring(text, span["start"] + 1, span["end"] - span["start"])))
    return rows.withColumn("found", F.when(F.size("found") > 0, F.array_sort(F.concat("base", random))).otherwise(F.col("base")))


def mask_secrets(documents: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """The same rows with every secret in ``text`` replaced; texts without one stay as they are."""
    def cut(state: Column, span: Column) -> Column:
        kept = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        return F.when(span["start"] >= state["at"], F.struct(
            span["end"].alias("at"), F.concat(state["text"], kept, F.lit(mask)).alias("text"))).otherwise(F.struct(
                F.greatest(state["at"], span["end"]).alias("at"), state["text"].alias("text")))

    masked = F.aggregate("found", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut, lambda state: F.concat(
        state["text"], F.substring(F.col("text"), state["at"] + 1, F.length("text"))))
    rows = find_secrets(documents.select(F.struct("*").alias("row"), "text"))
    changed = F.when(F.size("found") > 0, masked).otherwise(F.col("text"))
    return rows.select(F.col("row"), changed.alias("text")).select(
        *[F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in documents.columns])


def _listed(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", F.get(names, span["kind"]), span["start"].cast("string"), span["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern spans, and all spans."""
    rows = find_secrets(spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return rows.select("doc_id", count("assign"), count("access"), count("hex"),
                       F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("found").alias("spans"))

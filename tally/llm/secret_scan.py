"""Credentials and other secrets in texts, by patterns and local entropy.

Three patterns find assigned passwords and keys, cloud access ids and long
hexadecimal strings.  Beyond them, every long string of letters, digits and
base64 signs is a candidate.  A window slides over it, and its Shannon entropy
is kept up to date from the counts of the one character that leaves and the one
that enters.  A candidate is reported when some window reaches the limit of
its character class.  UUIDs are left out, and so are placeholders, but not a key
beside a placeholder's word.

Only DataFrame functions are used, so the scan stays inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.sources import read_table

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, the group whose length counts, and its least length.
PATTERNS = (("assign", ASSIGN, 2, 8), ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32))

WINDOW = 20  # characters
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
#: Character class, a pattern for whole candidates of it, and the bits per character from which a window counts as random.
CLASSES = (
    ("digits", r"[0-9]+", 3.1),
    ("numbers", r"[0-9+/_=-]+", 3.5),
    # Capitals and small letters change places here as they seldom do in names made of words, short ones like "By" aside.
    ("mixed letters", r"(?=.*(?:(?!By|To|In|Is|Of|On|Or|At|As|If|No|Id|It|Py|My|Do|Up)[A-Z][a-z][A-Z]|[a-z][A-Z]{2}[a-z]))[A-Za-z+/_=-]+", 3.6),
    ("letters", r"[A-Za-z+/_=-]+", 4.0),
    ("hex", r"[0-9a-fA-F]+", 3.0),
    ("alphanumeric", r"[A-Za-z0-9]+", 3.6),
    ("base64", r"[A-Za-z0-9+/_=-]+", 3.7),
)
#: UUIDs look random but are no secrets.
ALLOWED = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"
#: Words of placeholders.  They part a candidate, and what is left on either side is judged by itself.
PLACEHOLDERS = r"(?i)example|placeholder|dummy"


def _spans(text: Column, kind: str, pattern: str, order: int) -> Column:
    """All matches of ``pattern`` -> array of (start, order, end, kind, match).

    The text between matches gives their places: Spark splits and extracts by
    the same leftmost, non-overlapping matches.
    """
    state = "struct<at: bigint, spans: array<struct<start: bigint, order: int, end: bigint, kind: string, match: string>>>"
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap)).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
    )

    def add(done: Column, part: Column) -> Column:
        start = (done["at"] + part["gap"]).cast("bigint")
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(kind).alias("kind"), part["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans")).cast(state)

    start = F.struct(F.lit(0).alias("at"), F.array().alias("spans")).cast(state)
    found = F.aggregate(parts, start, add, lambda done: F.filter(done["spans"], lambda s: s["match"].isNotNull()))
    return F.when(text.rlike(pattern), found).otherwise(start["spans"])


def _bits(count: Column) -> Column:
    """count * log2(count), and 0 for 0."""
    return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))


def highest_entropy(string: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters in a row.

    With S the sum of n log2(n) over the counts n of a window's characters, its
    entropy is log2(window) - S / window; a step changes two counts of S.
    """
    count = lambda part, char: (F.length(part) - F.length(F.replace(part, char, F.lit("")))).cast("double")
    first = F.substring(string, 1, window)
    total = F.aggregate(F.array_distinct(F.split(first, "")), F.lit(0.0), lambda s, c: s + F.when(c == "", 0.0).otherwise(_bits(count(first, c))))

    def slide(done: Column, at: Column) -> Column:
        kept = F.substring(string, at, F.lit(window - 1))  # what the old and the new window share
        leaves, enters = F.substring(string, at - 1, F.lit(1)), F.substring(string, at + window - 1, F.lit(1))
        out, into = count(kept, leaves), count(kept, enters)
        now = done["sum"] - _bits(out + 1) + _bits(out) - _bits(into) + _bits(into + 1)
        return F.struct(now.alias("sum"), F.least(done["least"], now).alias("least"))

    steps = F.when(F.length(string) > window, F.sequence(F.lit(2), F.length(string) - window + 1)).otherwise(F.array().cast("array<int>"))
    least = F.aggregate(steps, F.struct(total.alias("sum"), total.alias("least")), slide, lambda done: done["least"])
    return F.log2(F.lit(float(window))) - least / window


def _random(string: Column) -> Column:
    """Whether a string reaches the entropy limit of its character class."""
    limit = F.lit(None).cast("double")
    for _, pattern, bits in reversed(CLASSES):
        limit = F.when(string.rlike(f"^{pattern}$"), F.lit(bits)).otherwise(limit)
    return highest_entropy(string) >= limit


def _secret(candidate: Column) -> Column:
    """Whether a candidate is random, also in part, and no UUID or placeholder."""
    parts = F.split(candidate, PLACEHOLDERS)
    return F.when(candidate.rlike(ALLOWED), F.lit(False)).otherwise(F.exists(parts, lambda p: F.when(F.length(p) >= WINDOW, _random(p)).otherwise(F.lit(False))))


def _long_enough(pattern: str, group: int, least: int) -> Callable[[Column], Column]:
    return lambda span: F.length(F.regexp_extract(span["match"], pattern, group)) >= least


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in each text -> doc_id, spans.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ``spans``
    is an array of (start, order, end, kind, match) by start, then kind in the
    order assign, access, hex, entropy; places count characters, the end is
    exclusive.  A candidate inside a span of the patterns isn't reported again.
    A null or empty text has no spans; repeated rows are scanned each.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    for order, (kind, pattern, group, least) in enumerate(PATTERNS):
        # For a single class of characters, asking for its length at once finds the same spans faster.
        search = pattern if group else pattern[:-1] + ("{12,}" if kind == "access" else f"{{{least},}}")
        rows = rows.withColumn(kind, F.filter(_spans(F.col("text"), kind, search, order), _long_enough(pattern, group, least)))
    rows = rows.withColumn("base", F.concat("assign", "access", "hex"))
    known = lambda s: F.exists("base", lambda b: (b["start"] <= s["start"]) & (s["end"] <= b["end"]))
    candidates = _spans(F.col("text"), "entropy", CANDIDATE, len(PATTERNS))
    rows = rows.withColumn("found", F.filter(candidates, lambda s: ~known(s) & _secret(s["match"])))
    return rows.select("doc_id", F.sort_array(F.concat("base", "found")).alias("spans"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents of the folder ``root``, counted by pattern.

    ``base_sha256`` is the digest of the patterns' spans, as ``spans`` writes them.
    """
    found = scan_secrets(read_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind, *_ in PATTERNS],
        F.sha2(_joined(F.filter("spans", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )

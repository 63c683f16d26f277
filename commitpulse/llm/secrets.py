"""Secret scans with DataFrame expressions only.

Known forms (assigned passwords and tokens, access keys, long hex strings) are found by pattern. On
top, long unbroken strings are scanned with a sliding window whose Shannon entropy is kept up to date
by the counts of the character that leaves and the one that enters; a string is a secret if a window
is as mixed as random text of the string's character class, unless the allow-list knows it.

Spans count characters, end exclusive. Defined results: null and empty texts have no spans; equal
strings in one text each get their own span."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commitpulse.llm.tables import read

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
PATTERNS = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{14,}", "hex": r"[0-9a-f]{16,}"}
WINDOW = 20
PIECE = 512  # windows slid over in one piece of a string
CANDIDATE = r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW
# Least entropy, in bits a character, of a window of random text by the string's class.
CLASS_ENTROPY = [(r"^[0-9a-fA-F]+$", 3.0), (r"^[A-Za-z0-9]+$", 3.6), (r"^[A-Za-z0-9+/=]+$", 3.7), (r"", 3.9)]
# Strings that look random but are public: identifiers, digests, placeholders, paths of words.
ALLOWED = (r"(?i)example|sample|placeholder|dummy|changeme|x{6}|0{6}|^sha(1|256|384|512)-|"
           r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|^[0-9-]+$|^[a-z]+([-_/][a-z]+)*([-_/][0-9]+)?$")
_GAIN = [n * math.log2(n) if n else 0.0 for n in range(WINDOW + 1)]


def _spans(text: Column, found: Column) -> Column:
    """Struct (start, end, value) of each matched string in order. A match is the first occurrence
    of its string behind the previous match, since the pattern would have matched an earlier one."""
    none = F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)")

    def add(state: Column, value: Column) -> Column:
        at = F.call_function("locate", value, text, state["next"])
        end = at - 1 + F.length(value)
        span = F.struct((at - 1).alias("start"), end.alias("end"), value.alias("value"))
        return F.struct((end + 1).alias("next"), F.array_append(state["spans"], span).alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(found, F.struct(F.lit(1).alias("next"), none.alias("spans")),
                                                 add, lambda s: s["spans"])).otherwise(none)


def highest_entropy(value: Column) -> Column:
    """Largest Shannon entropy, in bits a character, of any ``WINDOW`` characters in a row of a string
    that has at least so many.

    The string is cut into overlapping pieces, as reaching a character takes a walk from the start."""
    piece = lambda i: F.substring(value, i * PIECE + 1, F.lit(PIECE + WINDOW - 1))
    last = F.floor((F.length(value) - WINDOW) / PIECE).cast("int")
    pieces = F.transform(F.sequence(F.lit(0), F.greatest(F.lit(0), last)), piece)
    return F.array_max(F.transform(pieces, _highest_in_piece))


def _highest_in_piece(value: Column) -> Column:
    gain = lambda n: F.element_at(F.array(*[F.lit(g) for g in _GAIN]), n + 1)
    count = lambda part, char: F.length(part) - F.length(F.replace(part, char, F.lit("")))
    first = F.substring(value, 1, WINDOW)
    chars = F.array_distinct(F.split(first, ""))
    whole = F.aggregate(chars, F.lit(0.0), lambda s, c: s + F.when(c == "", 0.0).otherwise(gain(count(first, c))))

    def slide(state: Column, at: Column) -> Column:
        left, entered = F.substring(value, at - 1, F.lit(1)), F.substring(value, at + (WINDOW - 1), F.lit(1))
        common = F.substring(value, at, F.lit(WINDOW - 1))
        out, into = count(common, left), count(common, entered)
        total = state["sum"] - gain(out + 1) + gain(out) + gain(into + 1) - gain(into)
        return F.struct(total.alias("sum"), F.least(state["least"], total).alias("least"))

    steps = F.when(F.length(value) > WINDOW, F.sequence(F.lit(2), F.length(value) - (WINDOW - 1))).otherwise(
        F.expr("cast(array() as array<int>)"))
    return F.aggregate(steps, F.struct(whole.alias("sum"), whole.alias("least")), slide,
                       lambda s: F.lit(math.log2(WINDOW)) - s["least"] / WINDOW)


def _looks_random(value: Column) -> Column:
    limit = F.when(value.rlike(CLASS_ENTROPY[0][0]), CLASS_ENTROPY[0][1])
    for pattern, least in CLASS_ENTROPY[1:]:
        limit = limit.when(value.rlike(pattern), least)
    return (value.rlike("[0-9]") & value.rlike("[A-Za-z]") & ~value.rlike(ALLOWED)) & (highest_entropy(value) >= limit)


def secret_spans(text: Column) -> dict[str, Column]:
    """For each kind of secret, an array of structs (start, end, value) in order."""
    text = F.coalesce(text, F.lit(""))
    matches = {kind: F.regexp_extract_all(text, F.lit(pattern), F.lit(0)) for kind, pattern in PATTERNS.items()}
    found = {kind: _spans(text, values) for kind, values in matches.items()}
    found["assign"] = F.filter(found["assign"], lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 12)
    found["entropy"] = F.filter(_spans(text, F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))),
                                lambda s: _looks_random(s["value"]))
    return found


def with_secret_spans(docs: DataFrame, name: str, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``name`` that has one array of spans for each kind."""
    return docs.withColumn(name, F.struct(*[c.alias(k) for k, c in secret_spans(F.col(text_col)).items()]))


def _joined(spans: str, kinds: list[str]) -> Column:
    """kind:start:end of all spans by start, then kind as listed, comma-joined."""
    def placed(order: int) -> Callable[[Column], Column]:
        return lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("kind"), s["end"].alias("end"))

    each = [F.transform(F.col(f"{spans}.{k}"), placed(i)) for i, k in enumerate(kinds)]
    label = lambda s: F.concat_ws(":", F.element_at(F.array(*[F.lit(k) for k in kinds]), s["kind"] + 1), s["start"], s["end"])
    return F.concat_ws(",", F.transform(F.array_sort(F.concat(*each)), label))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of those spans, and all spans."""
    found = with_secret_spans(read(spark, base_dir, "documents").select("doc_id", "text"), "found")
    kinds = list(PATTERNS)
    return found.select("doc_id", *[F.size(f"found.{k}").cast("long").alias(f"n_{k}") for k in kinds],
                        F.sha2(_joined("found", kinds), 256).alias("base_sha256"),
                        _joined("found", [*kinds, "entropy"]).alias("spans"))


def redact_secrets(docs: DataFrame, marker: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``marker``; ``n_chars`` follows if present.
    Overlapping spans are replaced as one."""
    spans = secret_spans(F.col("text"))
    ordered = F.array_sort(F.concat(*[F.transform(s, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end")))
                                      for s in spans.values()]))
    text = F.col("text")

    def cut(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["done"] + 1, span["start"] - state["done"])
        more = F.when(span["start"] >= state["done"], F.concat(state["out"], gap, F.lit(marker))).otherwise(state["out"])
        return F.struct(more.alias("out"), F.greatest(state["done"], span["end"]).alias("done"))

    clean = F.aggregate(ordered, F.struct(F.lit("").alias("out"), F.lit(0).alias("done")), cut,
                        lambda s: F.when(s["done"] == 0, text).otherwise(
                            F.concat(s["out"], F.substring(text, s["done"] + 1, F.length(text)))))
    redacted = docs.withColumn("text", clean)
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted

"""Strict JSON objects and typed field access, on Spark's variant type.

``try_parse_json`` rejects single quotes, NaN and truncated text, but stops
after the first complete value and ignores whatever follows it. To accept only
text that is exactly one JSON object, the text is parsed inside a two-element
array ``[<text>,"<end marker>"]``: trailing text either breaks the array or
shows up as extra elements, and the marker must be the second and last one.
Duplicate names keep their last occurrence (``spark.sql.variant.allowDuplicateKeys``,
set by :func:`commitpulse.session.prepare_session`).

Everything here is a built-in expression, so decoding stays inside the JVM and
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Marker appended after the parsed text; a control character (written as a
# JSON escape) keeps it apart from any real message.
END_MARKER = "\u0001end"
_END_MARKER_JSON = '"\\u0001end"'
# JSON's four white-space characters: space, tab, line feed, carriage return.
JSON_SPACE = " \t\n\r"


PARSED = "_json_doc"


def parse_wrapped(text: Column) -> Column:
    """``text`` parsed inside ``[<text>,"<end marker>"]`` as a variant."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("," + _END_MARKER_JSON + "]")))


def with_parsed_json(df: DataFrame, text: str) -> DataFrame:
    """Add the parsed form of column ``text`` as its own column, parsed once.

    Parsing is the expensive step, and the optimizer would otherwise copy it
    into every filter it pushes towards the scan. Producing the parsed value
    with a one-element ``explode`` makes it a generated column: filters and
    field extractions that read it stay above the generator, while the other
    columns pass through, so unused ones are still pruned from the scan."""
    return df.select("*", F.explode(F.array(parse_wrapped(F.col(text)))).alias(PARSED))


class JsonDoc:
    """A text column parsed as exactly one JSON object.

    Build it over a frame from :func:`with_parsed_json`. ``doc.is_object`` is
    true only for text that is one strict JSON object; the field getters
    return NULL for missing fields, JSON nulls and values of another JSON
    type. Paths are written relative to the object, as ``"$.a.b"``.
    """

    def __init__(self, text: Column, parsed: Column | None = None):
        self._v = F.col(PARSED) if parsed is None else parsed
        # The first non-space character opens an object; the anchored pattern
        # stops there instead of copying the whole text.
        opens_object = text.rlike(r"^[ \t\n\r]*\{")
        self.is_object = F.coalesce(
            opens_object
            & (F.try_variant_get(self._v, "$[1]", "string") == F.lit(END_MARKER))
            & F.variant_get(self._v, "$[2]", "variant").isNull(),
            F.lit(False),
        )

    @staticmethod
    def _abs(path: str) -> str:
        return "$[0]" + path[1:]

    def node(self, path: str) -> Column:
        """The variant node at ``path``; NULL when missing."""
        return F.variant_get(self._v, self._abs(path), "variant")

    def kind(self, path: str) -> Column:
        """JSON type of the node as Spark names it (STRING, BIGINT, VOID for
        null, OBJECT<...>, ...); NULL when the node is missing."""
        return F.schema_of_variant(self.node(path))

    def string(self, path: str) -> Column:
        """The node's text when it is a JSON string, else NULL."""
        node = self.node(path)
        return F.when(F.schema_of_variant(node) == "STRING", F.try_variant_get(node, "$", "string"))

    def int32(self, path: str) -> Column:
        """The node's value when it is a JSON integer within INT range, else NULL."""
        node = self.node(path)
        return F.when(F.schema_of_variant(node) == "BIGINT", F.try_variant_get(node, "$", "int"))

    def is_object_at(self, path: str) -> Column:
        """True when the node at ``path`` is a JSON object."""
        return F.coalesce(self.kind(path).startswith("OBJECT"), F.lit(False))

    def has(self, path: str) -> Column:
        """True when the field exists (a JSON null counts as present)."""
        return F.coalesce(self.node(path).isNotNull(), F.lit(False))

"""Column expressions for parsing and formatting RDF 1.1 N-Triples lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The W3C grammar productions as Java regexes. Quantifiers are possessive, so that a term of any
# length is matched without backtracking or recursion.
_UCHAR = r"\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}"
_ECHAR = r"""\\[tbnrf"'\\]"""
_ABSOLUTE_IRI = rf'[A-Za-z][A-Za-z0-9+.\-]*+:(?:[^\x00-\x20<>"{{}}|^`\\]++|{_UCHAR})*+'
_LABEL_START = (
    r"A-Za-z0-9_:\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{2FF}\x{370}-\x{37D}\x{37F}-\x{1FFF}\x{200C}-\x{200D}"
    r"\x{2070}-\x{218F}\x{2C00}-\x{2FEF}\x{3001}-\x{D7FF}\x{F900}-\x{FDCF}\x{FDF0}-\x{FFFD}\x{10000}-\x{EFFFF}"
)
_LABEL_PART = _LABEL_START + r"\-\x{B7}\x{300}-\x{36F}\x{203F}-\x{2040}"
_BLANK_NODE = rf"_:[{_LABEL_START}](?:\.*+[{_LABEL_PART}]++)*+"
_LANGUAGE_TAG = r"@[A-Za-z]++(?:-[A-Za-z0-9]++)*+"
_LITERAL = (
    rf'"(?:[^"\\\n\r]++|{_ECHAR}|{_UCHAR})*+"(?:\^\^<{_ABSOLUTE_IRI}>|{_LANGUAGE_TAG})?'
)
_WHITESPACE = r"[ \t]*+"
_STATEMENT = (
    rf"{_WHITESPACE}(?:<({_ABSOLUTE_IRI})>|({_BLANK_NODE}))"
    rf"{_WHITESPACE}<({_ABSOLUTE_IRI})>"
    rf"{_WHITESPACE}(?:<({_ABSOLUTE_IRI})>|({_BLANK_NODE}|{_LITERAL}))"
    rf"{_WHITESPACE}\.{_WHITESPACE}(?:#[^\n\r]*+)?\r?"
)


def parse_statement(line: Column | str) -> Column:
    """Parse a line into subject, predicate and object, or three empty strings if it is not exactly one statement.

    Angle brackets are stripped from IRIs. Blank nodes and literals are kept verbatim, and nothing is unescaped.
    """
    # Terms cannot contain a line feed, so using it as the delimiter extracts all three with one match.
    return F.split(
        F.regexp_replace(line, rf"\A(?:{_STATEMENT}|(?s:.*+))\z", "$1$2\n$3\n$4$5"),
        "\n",
    )


def is_blank_or_comment(line: Column | str) -> Column:
    """Return whether a line is null, blank or only a comment."""
    return F.coalesce(F.rlike(line, F.lit(r"\A[ \t\r]*+(?:#|\z)")), F.lit(True))


def format_statement(namespace: str) -> Column:
    """Format a row ``(sub, sub_term, pred, obj, obj_term)`` as N-Triples. A node without a term becomes a blank node."""

    def format_term(endpoint: str) -> Column:
        term = F.col(f"{endpoint}_term")
        literal_or_blank_node = F.when(
            term.startswith('"') | term.startswith("_:"), term
        )
        return F.coalesce(
            literal_or_blank_node,
            F.concat(F.lit("<"), term, F.lit(">")),
            F.concat(F.lit("_:id"), endpoint),
        )

    return F.concat(
        format_term("sub"),
        F.lit(f" <{namespace}"),
        "pred",
        F.lit("> "),
        format_term("obj"),
        F.lit(" ."),
    )

"""Document fingerprints: hash trees that tell whether texts are equal, how alike they are and where they differ.

A text's lines are its paragraphs, and neighbouring paragraphs form sections. A paragraph's node is the
hash of its clauses' hashes, a section's node the hash of its paragraphs' and the root that of its
sections'. A paragraph opens a new section when its own hash says so, so an inserted paragraph changes
only the section around it. Equal roots mean equal texts; where roots differ, only branches with
different nodes have to be looked at.

A fingerprint is text: ``root:section(paragraph=clauses,paragraph=clauses)/section(...)``, with hashes
cut to 32 hexadecimal digits for the root and 8 for every other node. Inner nodes are computed from whole
SHA-256 hashes, so the short ones limit how finely edits are located, not how sure equality is.

Everything here is built from column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HASH = "[0-9a-f]{8}"
_REST = "[0-9a-f]{56}"
# Clauses end behind a punctuation mark with white space after it.
_CLAUSE_END = r"(?<=[.,;:!?]\s)"
# A paragraph whose hash starts with one of these digits opens a section: one in four.
_OPENS_SECTION = "[0-3]"


def _column(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _hash(x: Column) -> Column:
    return F.sha2(x, 256)


def fingerprint(text: str | Column) -> Column:
    """The fingerprint of a whole text; a null text counts as empty.

    Equal texts have equal fingerprints, and different texts different ones up to collisions of 128 bits.
    """
    lines = F.split(F.coalesce(_column(text), F.lit("")), "\n")
    clauses = F.transform(lines, lambda line: F.concat_ws("", F.transform(F.split(line, _CLAUSE_END), _hash)))
    paragraphs = F.transform(clauses, lambda c: F.concat(_hash(c), F.lit("="), F.regexp_replace(c, f"({_HASH}){_REST}", "$1")))
    sections = F.split(F.concat_ws(",", paragraphs), f",(?={_OPENS_SECTION})")
    nodes = F.transform(
        sections,
        lambda s: F.concat(_hash(F.regexp_replace(s, "=[^,]*", "")), F.lit("("), F.regexp_replace(s, f"({_HASH}){_REST}=", "$1="), F.lit(")")),
    )
    # A list of one element, so that the nodes are computed once for both of their uses.
    whole = F.transform(
        F.array(F.concat_ws("/", nodes)),
        lambda n: F.concat(F.substring(_hash(F.regexp_replace(n, r"\([^)]*\)", "")), 1, 32), F.lit(":"), F.regexp_replace(n, rf"({_HASH}){_REST}\(", "$1(")),
    )
    return whole[0]


def clause_hashes(fingerprint: str | Column) -> Column:
    """The distinct short hashes of a fingerprint's clauses."""
    per_paragraph = F.regexp_extract_all(_column(fingerprint), F.lit("=([0-9a-f]+)"), F.lit(1))
    return F.array_distinct(_cut(F.concat_ws("", per_paragraph)))


def _cut(hashes: Column) -> Column:
    return F.regexp_extract_all(hashes, F.lit(f"({_HASH})"), F.lit(1))


def pack_hashes(hashes: str | Column) -> Column:
    """A list of short hashes as bytes, a quarter of its size, to be sent or stored."""
    return F.unhex(F.concat_ws("", _column(hashes)))


def unpack_hashes(packed: str | Column) -> Column:
    """The list that ``pack_hashes`` packed."""
    return _cut(F.lower(F.hex(_column(packed))))


def shared_share(a: str | Column, b: str | Column) -> Column:
    """Likeness of two lists of distinct clause hashes: the shared ones as a share of both (0 to 1)."""
    a, b = _column(a), _column(b)
    return F.size(F.array_intersect(a, b)) * 2.0 / (F.size(a) + F.size(b))


def likeness(a: str | Column, b: str | Column) -> Column:
    """How alike two texts are by their fingerprints: 1 for equal texts, 0 for texts without a common clause.

    Repeated clauses count once, and their order doesn't count. Null if a fingerprint is null.
    """
    return shared_share(clause_hashes(a), clause_hashes(b))


def _sections(fingerprint: Column) -> Column:
    return F.split(F.regexp_replace(fingerprint, "^[^:]*:", ""), "/")


def _paragraphs(sections: Column) -> Column:
    return F.regexp_extract_all(F.concat_ws("/", sections), F.lit(f"({_HASH})="), F.lit(1))


def changed_paragraphs(old: str | Column, new: str | Column) -> Column:
    """Numbers (from 1) of the paragraphs of the new text that the old one doesn't have, in order.

    Only sections with different nodes are looked into. A changed paragraph that occurs several times is
    named at its first place. Texts that only lost paragraphs give an empty list.
    """
    old, new = _column(old), _column(new)
    edited = F.array_except(_sections(new), _sections(old))
    added = F.array_except(_paragraphs(edited), _paragraphs(_sections(old)))
    all_new = F.array(_paragraphs(_sections(new)))
    return F.flatten(F.transform(all_new, lambda p: F.array_sort(F.transform(added, lambda x: F.array_position(p, x)))))

"""Document fingerprints: a Merkle tree over sections, paragraphs and sentences.

Sections are set apart by an empty line, paragraphs by a line break, and sentences end at punctuation before a
space.  Sentences of over 200 characters, and texts without punctuation, are cut into pieces at places that their own
content sets, so that an insertion changes only the pieces around it.  Each node's hash is that of its
children's hashes.  Two texts are equal if and only if their roots are (but for collisions of 128 bits); where roots
differ, only the branches whose hashes differ are compared further.

A fingerprint is text: the root's 32 hex digits, a colon, and the sections, with ``/`` between them.  A section is
its hash, ``=`` and its paragraphs, with ``.`` between them.  A paragraph is its hash, followed by those of its
sentences, with ``-`` before each.  Hashes below the root are cut to 8 digits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The space comes first, as the places that hold one are found fastest.
SENTENCE_BREAK = r" (?<=[.!?;|] )"
LONG = 200
# A piece ends behind the first word from 40 characters on that ends in one of these letters, or after 160.
PIECE = r"(?s).{40,160}?(?:(?<=[aeiouns]\s)|\z)|.{1,160}"


def _sentences(paragraph: Column) -> Column:
    """A paragraph's sentences and pieces of long ones.

    Later pieces begin with a full stop and a space, which no sentence does, so no two paragraphs give the same list.
    """
    found = F.split(paragraph, SENTENCE_BREAK)
    pieces = lambda s: F.transform(F.regexp_extract_all(s, F.lit(PIECE), F.lit(0)), lambda p, i: F.when(i > 0, F.concat(F.lit(". "), p)).otherwise(p))
    return F.flatten(F.transform(found, lambda s: F.when(F.length(s) > LONG, pieces(s)).otherwise(F.array(s))))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed only once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _digest(children: Column) -> Column:
    return F.md5(F.array_join(F.transform(children, lambda c: c["hash"]), ""))


def _node(children: Column, first: str, separator: str) -> Column:
    """A node over children (structs of ``hash`` and ``tree``): its hash, and its part of the fingerprint."""
    listed = lambda nodes: F.array_join(F.transform(nodes, lambda c: c["tree"]), separator)
    whole = lambda nodes: F.struct(_digest(nodes).alias("hash"), listed(nodes).alias("tree"))
    named = lambda n: F.struct(n["hash"].alias("hash"), F.concat(F.substring(n["hash"], 1, 8), F.lit(first), n["tree"]).alias("tree"))
    return _once(_once(children, whole), named)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; a null text counts as an empty one, which has one empty sentence."""
    leaf = lambda s: _once(F.md5(s), lambda h: F.struct(h.alias("hash"), F.substring(h, 1, 8).alias("tree")))
    paragraph = lambda p: _node(F.transform(_sentences(p), leaf), "-", "-")
    section = lambda s: _node(F.transform(F.split(s, "\n"), paragraph), "=", ".")
    sections = F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n"), section)
    return _once(sections, lambda t: F.concat(_digest(t), F.lit(":"), F.array_join(F.transform(t, lambda s: s["tree"]), "/")))


def _sections(fingerprint: Column) -> Column:
    return F.split(F.substring_index(fingerprint, ":", -1), "/")


def _paragraphs(sections: Column) -> Column:
    return F.flatten(F.transform(sections, lambda s: F.split(F.substring_index(s, "=", -1), "[.]")))


def _leaves(paragraphs: Column) -> Column:
    return F.array_distinct(F.flatten(F.transform(paragraphs, lambda p: F.split(F.substring(p, 10, 1 << 30), "-"))))


def _differing(ours: Column, theirs: Column) -> Column:
    """The paragraphs of our sections that differ from theirs."""
    return _paragraphs(F.array_except(ours, theirs))


def likeness(a: Column, b: Column) -> Column:
    """The share of distinct sentences outside the branches that differ, 0 to 1.

    It is 1 for equal texts, and that of the text with the smaller share.  A sentence within differing branches of
    both texts counts as shared too.
    """
    changed = lambda ours, theirs, whole: F.size(F.array_except(ours, theirs)) / F.size(_leaves(_paragraphs(whole)))
    sections = F.struct(_sections(a).alias("a"), _sections(b).alias("b"))
    paragraphs = lambda s: F.struct(
        s["a"].alias("a"), s["b"].alias("b"), _differing(s["a"], s["b"]).alias("ours"), _differing(s["b"], s["a"]).alias("theirs"))
    leaves = lambda p: F.struct(
        p["a"].alias("a"), p["b"].alias("b"),
        _leaves(F.array_except(p["ours"], p["theirs"])).alias("ours"), _leaves(F.array_except(p["theirs"], p["ours"])).alias("theirs"))
    share = lambda x: 1 - F.greatest(changed(x["ours"], x["theirs"], x["a"]), changed(x["theirs"], x["ours"], x["b"]))
    return F.when(a == b, 1.0).otherwise(_once(_once(_once(sections, paragraphs), leaves), share))


def edited_paragraphs(old: Column, new: Column) -> Column:
    """The positions (from 1) of the new text's paragraphs that the old text's differing sections lack.

    Sections that the old text has too are not compared further; equal texts have no edits.
    """
    sections = F.struct(_sections(old).alias("old"), _sections(new).alias("new"))
    # Each paragraph of the new text, null in sections that both texts have.
    tested = lambda s: F.flatten(F.transform(s["new"], lambda one: _once(_paragraphs(F.array(one)), lambda found: F.when(
        F.array_contains(s["old"], one), F.transform(found, lambda _: F.lit(None).cast("string"))).otherwise(found))))
    compared = lambda s: F.struct(tested(s).alias("new"), _differing(s["old"], s["new"]).alias("old"))
    places = lambda p: F.transform(p["new"], lambda one, i: F.when(~F.array_contains(p["old"], one), i + 1))
    found = F.filter(_once(_once(sections, compared), places), lambda i: i.isNotNull())
    return F.when(old == new, F.array().cast("array<int>")).otherwise(found)

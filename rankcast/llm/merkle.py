"""Merkle fingerprints: a hash tree over a text's paragraphs and sections, in built-in functions.

Equal roots mean equal texts. Where roots differ, only the sections that the other text lacks are
opened, and their paragraphs that it lacks are the edits.

A paragraph is a line. A section starts at a Markdown heading, after a blank line, and at about
every eighth paragraph, chosen by its own hash. So text without structure has sections too, and an
inserted paragraph changes its own section but none of the later ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankcast.llm.expressions import bind_once, null_to_empty


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the fields of ``merkle_tree``, one row for every row of ``docs``."""
    return docs.select("doc_id", merkle_tree("text").alias("tree")).select(
        "doc_id", "tree.*"
    )


def merkle_tree(text: Column | str) -> Column:
    """A struct of ``root``, ``n_chars`` and ``sections``; a null text has the empty text's tree.

    A section has a ``hash`` and ``paragraphs``; a paragraph has a ``hash``, its 0-based ``line``
    and ``n_chars``. Hashes are SHA-256 in hex, each level under a prefix of its own.
    """

    def leaf(lines: Column, line: Column, number: Column) -> Column:
        after_blank = F.get(lines, number - 1).rlike(r"^\s*+\z") & line.rlike(r"\S")
        return F.struct(
            _digest("paragraph", line).alias("hash"),
            number.alias("line"),
            F.length(line).alias("n_chars"),
            ((number == 0) | after_blank | line.rlike(r"^#{1,6}\s")).alias("opens"),
        )

    def tree(sections: Column) -> Column:
        return F.struct(
            _digest("text", sections["hash"]).alias("root"),
            F.length(null_to_empty(text)).cast("long").alias("n_chars"),
            sections.alias("sections"),
        )

    leaves = bind_once(
        F.split(null_to_empty(text), "\n"),
        lambda lines: F.transform(
            lines, lambda line, number: leaf(lines, line, number)
        ),
    )
    return bind_once(bind_once(leaves, _build_sections), tree)


def compare_trees(old: Column, new: Column) -> Column:
    """A struct of ``likeness``, ``removed_lines`` of the old text and ``added_lines`` of the new.

    Likeness is the share of both texts' characters in paragraphs that both have. It is 1 only for
    equal texts and 0 if no paragraph is shared. A moved or repeated paragraph is not an edit.
    """

    def compare(trees: Column) -> Column:
        before, after = trees["old"], trees["new"]

        def summary(edits: Column) -> Column:
            # Each paragraph weighs its characters and its line end.
            whole = before["n_chars"] + after["n_chars"] + 2
            sizes = F.concat(edits["removed"]["n_chars"], edits["added"]["n_chars"])
            shared = F.aggregate(sizes, whole, lambda left, size: left - size - 1)
            likeness = F.when(before["root"] == after["root"], 1.0).otherwise(
                shared / (whole + 1)
            )
            return F.struct(
                likeness.alias("likeness"),
                edits["removed"]["line"].alias("removed_lines"),
                edits["added"]["line"].alias("added_lines"),
            )

        removed = _unmatched_paragraphs(before, after)
        added = _unmatched_paragraphs(after, before)
        return bind_once(
            F.struct(removed.alias("removed"), added.alias("added")), summary
        )

    return bind_once(F.struct(old.alias("old"), new.alias("new")), compare)


def _build_sections(leaves: Column) -> Column:
    def section(starts: Column, start: Column, number: Column) -> Column:
        end = F.coalesce(F.get(starts, number + 1), F.size(leaves))
        own = F.transform(
            F.sequence(start, end - 1), lambda at: leaves[at].dropFields("opens")
        )
        return bind_once(
            own,
            lambda paragraphs: F.struct(
                _digest("section", paragraphs["hash"]).alias("hash"),
                paragraphs.alias("paragraphs"),
            ),
        )

    # Two of the sixteen first hex digits open a section.
    opening = F.filter(leaves, lambda leaf: leaf["opens"] | (leaf["hash"] < "2"))
    return bind_once(
        opening["line"],
        lambda starts: F.transform(
            starts, lambda start, number: section(starts, start, number)
        ),
    )


def _unmatched_paragraphs(tree: Column, other: Column) -> Column:
    """The paragraphs of ``tree`` that ``other`` lacks, found below the sections that it lacks."""
    opened = _unmatched_nodes(tree["sections"], other["sections"]["hash"])
    known = F.flatten(other["sections"]["paragraphs"])["hash"]
    return _unmatched_nodes(F.flatten(opened["paragraphs"]), known)


def _unmatched_nodes(nodes: Column, hashes: Column) -> Column:
    """The nodes whose hash is not among ``hashes``, by binary search to keep long texts fast."""

    def is_absent(ordered: Column, wanted: Column) -> Column:
        def advance(place: Column, power: Column) -> Column:
            probe = place + F.call_function("shiftleft", F.lit(1), power)
            return F.when(F.get(ordered, probe) <= wanted, probe).otherwise(place)

        powers = F.sequence(F.log2(F.size(ordered)).cast("int"), F.lit(0), F.lit(-1))
        return ordered[F.aggregate(powers, F.lit(0), advance)] != wanted

    return bind_once(
        F.sort_array(hashes),
        lambda ordered: F.filter(nodes, lambda node: is_absent(ordered, node["hash"])),
    )


def _digest(level: str, content: Column) -> Column:
    return F.sha2(F.concat_ws(":", F.lit(level), content), 256)

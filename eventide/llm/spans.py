"""Find, compare and replace spans of a text with SQL functions, in time that grows with the text's length.

A span is a struct with ``start`` and ``end`` in code points, end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Items that are handled together. Appending to an array copies it, so long arrays are put together from short ones.
_GROUP = 100


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.transform(F.array(value), body)[0]


def _grouped(items: Column) -> Column:
    last = F.floor((F.greatest(F.size(items), F.lit(1)) - 1) / _GROUP).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda g: F.slice(items, g * _GROUP + 1, F.lit(_GROUP)))


def running(items: Column, state: Column, step: Callable[[Column, Column], tuple[Column, Column]], out_type: str) -> Column:
    """An output for each item in turn: ``step`` takes the state and an item, and returns the next state and the output."""
    empty = F.expr(f"cast(array() as array<{out_type}>)")

    def one(done: Column, item: Column) -> Column:
        after, out = step(done["state"], item)
        return F.struct(after.alias("state"), F.concat(done["out"], F.array(out)).alias("out"))

    def group(done: Column, part: Column) -> Column:
        start = F.struct(F.element_at(done, -1)["state"].alias("state"), empty.alias("out"))
        return F.concat(done, F.array(F.aggregate(part, start, one)))

    groups = F.aggregate(let(items, _grouped), F.array(F.struct(state.alias("state"), empty.alias("out"))), group)
    return F.flatten(F.transform(groups, lambda g: g["out"]))


def matches(text: Column, pattern: str, value_group: int = 0, run: str | None = None, sign: str = "") -> Column:
    r"""Leftmost non-overlapping matches: an array of ``start``, ``end``, and ``value`` (a group; 0: the match).

    Each step takes the text between two matches and the next match. ``\G`` ties it to the end of the step before, so
    that the text is passed once. If matches begin with as many characters of a class as there are, name the class as
    ``run``: they are then sought only where such characters begin, not again from each of them. Name a ``sign`` that
    every match holds, and texts without it are passed over.
    """
    if run:
        pattern = rf"(?:\G|(?<!{run})){pattern}"
    steps = r"\G((?s:.*?))(" + pattern + ")"
    pieces = F.arrays_zip(*[F.regexp_extract_all(text, F.lit(steps), F.lit(g)).alias(name) for g, name in
                            ((1, "gap"), (2, "hit"), (2 + value_group, "value"))])

    def place(at: Column, piece: Column) -> tuple[Column, Column]:
        start = at + F.length(piece["gap"])
        end = start + F.length(piece["hit"])
        return end, F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))

    kind = "struct<start: int, end: int, value: string>"
    there = text.contains(sign) & text.rlike(pattern) if sign else text.rlike(pattern)
    return F.when(there, running(pieces, F.lit(0), place, kind)).otherwise(F.expr(f"cast(array() as array<{kind}>)"))


def apart(spans: Column, others: Column) -> Column:
    """The ``start`` and ``end`` of those ``spans`` that overlap none of ``others``, last first; no span may be empty.

    Passes all spans in order to compare each with the ends before it, then backwards to compare it with the starts after it.
    """
    kind = "struct<start: int, end: int, other: boolean, free: boolean>"

    def marked(items: Column, other: bool) -> Column:
        return F.transform(items, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(other).alias("other"),
                                                     F.lit(not other).alias("free")))

    def judged(s: Column, free: Column) -> Column:
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), s["other"].alias("other"), (s["free"] & free).alias("free"))

    def forward(most: Column, s: Column) -> tuple[Column, Column]:
        return F.when(s["other"], F.greatest(most, s["end"])).otherwise(most), judged(s, most <= s["start"])

    def backward(least: Column, s: Column) -> tuple[Column, Column]:
        return F.when(s["other"], s["start"]).otherwise(least), judged(s, least >= s["end"])

    ordered = F.array_sort(F.concat(marked(spans, False), marked(others, True)))
    compared = running(F.reverse(running(ordered, F.lit(0), forward, kind)), F.lit(2 ** 31 - 1), backward, kind)
    free = F.when((F.size(spans) > 0) & (F.size(others) > 0), F.filter(compared, lambda s: s["free"])).otherwise(marked(spans, False))
    return F.transform(free, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))


def replaced(text: Column, spans: Column, names: Column) -> Column:
    """``text`` with each span replaced by the entry of ``names`` for its ``kind``; overlapping spans by that of the first."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(*[s[c].alias(c) for c in ("start", "end", "kind")])))

    def cut(at: Column, s: Column) -> tuple[Column, Column]:
        name = F.when(s["start"] >= at, F.element_at(names, s["kind"] + 1)).otherwise("")
        return F.greatest(at, s["end"]), F.struct(at.alias("from"), s["start"].alias("to"), name.alias("name"))

    rest = F.struct(F.coalesce(F.array_max(F.transform(spans, lambda s: s["end"])), F.lit(0)).alias("from"),
                    F.length(text).alias("to"), F.lit("").alias("name"))
    cuts = F.concat(running(ordered, F.lit(0), cut, "struct<from: int, to: int, name: string>"), F.array(rest))

    def part(of: Column, start: Column, end: Column) -> Column:
        return F.substring(of, start + 1, F.greatest(end - start, F.lit(0)))

    def joined(group: Column) -> Column:
        base = group[0]["from"]
        return let(part(text, base, F.element_at(group, -1)["to"]), lambda near: F.array_join(F.transform(
            group, lambda c: F.concat(part(near, c["from"] - base, c["to"] - base), c["name"])), ""))

    return F.array_join(F.transform(let(cuts, _grouped), joined), "")

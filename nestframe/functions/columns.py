"""Column expressions.  All are built-in Spark expressions, so they stay inside generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nestframe.schemas import SEMESTERS


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """First name, a space, last name; a null part is left out together with its space."""
    return F.concat_ws(" ", F.col(first) if isinstance(first, str) else first, F.col(last) if isinstance(last, str) else last)


def normalized_key(c: str | Column) -> Column:
    """Text with surrounding white space removed and every letter lower-cased.

    ``trim`` removes only ASCII spaces, so a regular expression strips every
    Unicode white-space character at either end: ASCII white space, the
    Unicode separators (no-break and other spaces, line and paragraph
    separators), the information separators U+001C-U+001F and U+0085.
    """
    col = F.col(c) if isinstance(c, str) else c
    ws = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"
    return F.lower(F.regexp_replace(col, f"^{ws}+|{ws}+$", ""))


def term_rank(semester: str | Column = "semester", year: str | Column = "year") -> Column:
    """Orderable number of a term, or null when the semester is not exactly one of the canonical labels.

    Terms order by year, then Spring, Summer, Fall.
    """
    sem = F.col(semester) if isinstance(semester, str) else semester
    yr = F.col(year) if isinstance(year, str) else year
    idx = F.when(sem == SEMESTERS[0], 0).when(sem == SEMESTERS[1], 1).when(sem == SEMESTERS[2], 2)
    return F.when(idx.isNotNull() & yr.isNotNull(), yr.cast("long") * 3 + idx)


def uniform_draw(seed: int, tag: str, row: str | Column, n: Column | int) -> Column:
    """A reproducible draw in ``0 .. n-1`` from the md5 of (seed, tag, row).

    The draw depends only on its inputs, never on partitioning, so the same
    parameters give the same rows on any cluster layout.  The first 15 hex
    digits of md5 fit a signed 64-bit integer.
    """
    r = F.col(row) if isinstance(row, str) else row
    h = F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(tag), r.cast("string"))), 1, 15), 16, 10)
    m = F.lit(n) if isinstance(n, int) else n
    return F.pmod(h.cast("long"), m.cast("long"))

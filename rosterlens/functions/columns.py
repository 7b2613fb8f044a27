"""Column expressions shared by every job.

All of them are built from ``pyspark.sql.functions`` so they run inside the
JVM (whole-stage code generation where Spark supports it); none is a Python
UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when a token is stripped, as code point
# ranges: ASCII tab to carriage return and space, the separator controls
# 0x1C-0x1F, next line, the non-breaking spaces and the Unicode space separators.
WHITE_SPACE_RANGES = (
    (0x09, 0x0D), (0x20, 0x20), (0x1C, 0x1F), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680),
    (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000),
)
WHITE_SPACE_CHARS = "".join(chr(c) for a, b in WHITE_SPACE_RANGES for c in range(a, b + 1))
WHITE_SPACE_CLASS = "[" + "".join(
    f"\\x{{{a:X}}}" if a == b else f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in WHITE_SPACE_RANGES
) + "]"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
_DIGITS_AND_SIGNS = "0123456789+-"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and non-breaking spaces included."""
    return F.trim(_col(c), F.lit(WHITE_SPACE_CHARS))


def parse_int_text(c: Column | str) -> Column:
    """Read one text value as a 64-bit integer; anything else (or an overflow) is null.

    The token is trimmed of white space, must then consist of digits and
    signs only (Spark's own cast would also drop other control characters),
    and is cast leniently, so a misplaced sign or an overflow gives null.
    No regular expression is evaluated.
    """
    s = strip_white_space(c)
    only_digits = F.length(F.translate(s, _DIGITS_AND_SIGNS, "")) == 0
    return F.when(only_digits, s.try_cast("bigint"))


def parse_id_text(c: Column | str) -> Column:
    """Parse comma-separated id text into ``array<bigint>``.

    Tokens are stripped of white space; a token that is not an integer
    becomes a null element; null text, empty text and a list without any
    integer give null.  Element order follows the text.
    """
    parsed = F.transform(F.split(_col(c), ",", -1), parse_int_text)
    return F.when(F.exists(parsed, lambda x: x.isNotNull()), parsed)


def with_parsed_ids(df, columns, names=None):
    """Replace id-text columns of ``df`` by parsed lists, parsing each text once.

    The token list is built in one projection and tested in the next, so
    the parse is not evaluated twice per value (Spark keeps the two
    projections apart because the list is referenced twice).
    """
    names = dict(names or {})
    tmp = {f"__ids_{c}": F.transform(F.split(F.col(c), ",", -1), parse_int_text) for c in columns}
    staged = df.withColumns(tmp)
    final = {
        names.get(c, c): F.when(F.exists(f"__ids_{c}", lambda x: x.isNotNull()), F.col(f"__ids_{c}"))
        for c in columns
    }
    return staged.withColumns(final).drop(*tmp)


def subject_key(department: Column | str = "department", code: Column | str = "code") -> Column:
    """``department/code`` display key; null when either part is null."""
    return F.concat(_col(department), F.lit("/"), _col(code))


def has_load(load: Column | str) -> Column:
    """A parsed load counts when it is not null and not zero (null never qualifies)."""
    ld = _col(load)
    return F.coalesce(ld != 0, F.lit(False))


def contains(arr: Column | str, value: Column | str) -> Column:
    """Null-safe membership: a null list, or a null value, contains nothing."""
    return F.coalesce(F.array_contains(_col(arr), _col(value)), F.lit(False))


def members_not_in(arr: Column | str, *rosters: Column | str) -> Column:
    """Non-null elements of ``arr`` (order and repeats kept) found in none of ``rosters``."""
    return F.filter(
        _col(arr),
        lambda x: x.isNotNull() & ~F.exists(
            F.array(*[contains(r, x) for r in rosters]), lambda b: b
        ),
    )


def join_list(arr: Column | str, separator: str = ",") -> Column:
    """Render a list as text in list order; null elements become empty text, a null list stays null."""
    return F.array_join(_col(arr).cast("array<string>"), separator, "")


def quoted_names(c: Column | str) -> Column:
    """Names between single quotes, in order, each with its first comma removed.

    ``'A B, Ph.D.', 'C D'`` gives ``["A B Ph.D.", "C D"]``.
    """
    names = F.regexp_extract_all(_col(c), F.lit(r"'([^']*)'"), 1)
    return F.transform(names, lambda n: F.regexp_replace(n, r"^([^,]*),", "$1"))


def academic_year(ts: Column | str) -> Column:
    """Academic year of an instant: its calendar year, minus one before 1 August."""
    t = _col(ts)
    return (F.year(t) - F.when(F.month(t) < 8, 1).otherwise(0)).cast("int")


def scalar_to_list(c: Column | str) -> Column:
    """A scalar as a one-element list; null stays null."""
    col = _col(c)
    return F.when(col.isNotNull(), F.array(col))


def dated(date_from: Column | str = "date_from") -> Column:
    """The event has a non-empty start date."""
    return F.coalesce(F.length(_col(date_from)) > 0, F.lit(False))


def sorted_distinct_ids(arr: Column | str) -> Column:
    """Distinct non-null elements, ascending."""
    return F.array_sort(F.array_distinct(F.array_compact(_col(arr))))

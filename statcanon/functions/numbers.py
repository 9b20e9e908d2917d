"""Numeric parsing and formatting as Spark expressions.

Spark's casts are more permissive than a careful reader wants ("NaN", "inf"
and "1d" all cast to double) and ANSI mode raises on bad input, so numbers are
first matched against a plain decimal pattern and then try-cast.  Non-finite
results become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statcanon.functions.text import col_of, let, strip

# A plain decimal or scientific literal, optional sign, surrounding whitespace allowed.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_double(c: Column | str) -> Column:
    """Finite double from text, else null.  (Spark's cast trims surrounding whitespace itself.)

    Text that is not a plain literal extracts as '' and casts to null.  A column
    named by a string is parsed in plain generated code.  A computed expression
    is bound once with :func:`let`: a filter that Spark pushes below this value
    copies it into the filter, and without the binding every copy would repeat
    the expression that produced the text (a split line, a looked-up field).
    """
    def rule(t: Column) -> Column:
        return finite(F.regexp_extract(t, NUMBER_PATTERN, 0).try_cast("double"))

    return rule(F.col(c)) if isinstance(c, str) else let(rule, c)


def parse_whole(c: Column | str) -> Column:
    """Long from text that reads as a whole number in any spelling (``7``, ``7.0``, ``7e0``), else null."""
    def rule(d: Column) -> Column:
        return F.when(d == F.floor(d), d.try_cast("long"))

    return rule(parse_double(c)) if isinstance(c, str) else let(rule, parse_double(c))


def finite(c: Column | str) -> Column:
    """The double unchanged when finite, else null."""
    c = col_of(c)
    # NaN compares greater than infinity in Spark, so one comparison drops NaN and both infinities.
    return F.when(F.abs(c) < F.lit(float("inf")), c)


def round_half_up(c: Column | str) -> Column:
    """floor(x + 0.5) as a long for finite x, else null (Spark's round() rounds -2.5 to -3)."""
    c = finite(col_of(c))
    return F.when(F.abs(c) < F.lit(9.2e18), F.floor(c + F.lit(0.5)).cast("long"))


def p_to_lp(p: Column | str) -> Column:
    """-log10(P) for finite P > 0, else null; P = 1 gives 0 rather than -0."""
    p = finite(col_of(p))
    return F.when(p > 0, F.lit(0.0) - F.log10(p) + F.lit(0.0))


def lp_to_p(lp: Column | str) -> Column:
    """10^-LP for finite LP; very large LP underflows to 0."""
    lp = finite(col_of(lp))
    return F.pow(F.lit(10.0), -lp)


def format_g8(c: Column | str) -> Column:
    """Text of a finite double with 8 significant digits, as C's ``%.8g``; '.' for null or non-finite.

    Spark's ``%g`` keeps trailing zeros and never switches to plain notation, so
    the exponent is read from ``%.7e`` and the plain or scientific form is built
    explicitly, with trailing zeros stripped.
    """
    x = finite(col_of(c))
    sci = F.format_string("%.7e", x)
    mant = F.regexp_extract(sci, r"^(-?[0-9.]+)e", 1)
    exp = F.regexp_extract(sci, r"e([+-]\d+)$", 1).cast("int")
    decimals = F.greatest(F.lit(7) - exp, F.lit(0))
    # format_string needs a literal pattern, so choose among the possible widths (exp is -4..7).
    fixed = F.lit(None).cast("string")
    for d in range(0, 12):
        fixed = F.when(decimals == d, F.format_string(f"%.{d}f", x)).otherwise(fixed)
    exp_text = F.concat(
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(exp).cast("string"), 2, "0"),
    )
    sci_text = F.concat(_strip_zeros(mant), F.lit("e"), exp_text)
    out = F.when((exp >= -4) & (exp < 8), _strip_zeros(fixed)).otherwise(sci_text)
    return F.when(x.isNull(), F.lit(".")).otherwise(out)


def _strip_zeros(t: Column) -> Column:
    # Drop trailing zeros after a decimal point, then a dangling point.
    return F.regexp_replace(F.regexp_replace(t, r"(\.\d*?)0+$", "$1"), r"\.$", "")


def format_int_half_up(c: Column | str) -> Column:
    """Integer text of floor(x + 0.5) in plain digits for finite x, '.' otherwise.

    Doubles beyond the range of a long are whole already and are only written out.
    """
    r = round_half_up(c)
    return F.coalesce(r.cast("string"), F.when(finite(c).isNotNull(), F.format_string("%.0f", c)), F.lit("."))

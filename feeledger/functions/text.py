"""Cell-level column expressions.

Every function here returns a native Spark ``Column`` so that the cleaning
runs inside whole-stage code generation on the executors; nothing is a Python
UDF.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from feeledger.schema import PRICE_SQL

# White space as Python's str.strip() sees it: Unicode white space plus the
# four information separators U+001C..U+001F.
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())

# A plain decimal number: optional sign, digits with an optional point and an
# optional signed exponent.  Anything else is not a price.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Price texts that mean "no price", compared after upper-casing.
NO_PRICE_TOKENS = ["N/A", "NA", "-"]

# Date layouts tried in order: (shape gate, Spark datetime pattern).
DATE_LAYOUTS = [
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "M-d-yyyy"),
    (r"^[0-9]{8}$", "yyyyMMdd"),
]


def one_call(value: Column, clean: Callable[[Column], Column]) -> Column:
    """``clean(value)`` as a lambda over an array of one.

    In generated code that is a single call, which is not compiled itself.  It suits rules that few values need: written
    out, a few long rules make a method that the JVM does not compile, and which then takes longer than everything else.
    """
    return F.get(F.transform(F.array(value), clean), F.lit(0))


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (like ``str.strip``).

    Text that begins and ends with a visible ASCII character is kept without looking for white space, which is slow.
    """
    visible = lambda text: (text >= F.lit("!")) & (text < F.lit("\x7f"))
    return F.when(visible(c) & visible(F.substring(c, -1, 1)), c).otherwise(F.btrim(c, F.lit(WHITE_SPACE)))


def is_blank(c: Column) -> Column:
    """True when the text is NULL or only white space."""
    return F.coalesce(strip(c) == F.lit(""), F.lit(True))


def normalize_name(c: Column) -> Column:
    """Header normalization: lower case, keep only ``a-z`` and ``0-9``."""
    return F.regexp_replace(F.lower(c), "[^a-z0-9]", "")


def clean_price(raw: Column) -> Column:
    """Price text to DECIMAL(18,4), or NULL.

    ``$`` and ``,`` are removed and surrounding white space ignored.  Blank,
    ``N/A``, ``NA`` and ``-`` are NULL, as is anything that is not a plain
    decimal number (``(5)``, ``12d``, ``nan``, ``inf``, ``1_000``, hex).  The
    cast rounds half away from zero; magnitudes of 10^14 or more overflow the
    type and become NULL.  Most prices are plain numbers, which need no cleaning.
    """

    def unusual(text: Column) -> Column:
        t = strip(F.translate(text, "$,", ""))
        ok = t.rlike(DECIMAL_PATTERN) & ~F.upper(t).isin(NO_PRICE_TOKENS)
        return F.when(ok, t.try_cast(PRICE_SQL))

    plain = raw.rlike(DECIMAL_PATTERN)
    return F.when(raw == "", None).when(plain, raw.try_cast(PRICE_SQL)).otherwise(one_call(raw, unusual))


def clean_date(raw: Column) -> Column:
    """Date text to ISO ``yyyy-MM-dd`` text.

    Layouts are tried in order (``yyyy-M-d``, ``M/d/yyyy``, ``M-d-yyyy``,
    ``yyyyMMdd``); the first that gives a real calendar date wins.  Blank text
    is NULL and anything unrecognised is returned unchanged.
    """


    def iso(text: Column) -> Column:
        parsed = F.coalesce(*[F.when(text.rlike(gate), F.try_to_date(text, fmt)) for gate, fmt in DATE_LAYOUTS])
        return F.when(text != "", F.coalesce(F.date_format(parsed, "yyyy-MM-dd"), text))

    return one_call(raw, iso)


def quarter_of(text: Column) -> Column:
    """``Q1``..``Q4`` from the first standalone quarter token, any case."""
    q = F.regexp_extract(text, r"(?i)\bQ([1-4])\b", 1)
    return F.when(q != "", F.concat(F.lit("Q"), q))


def first_year(text: Column, standalone: bool) -> Column:
    """The first 19xx/20xx number in the text as INT, or NULL.

    With ``standalone`` the number must be a whole word (physician listings);
    otherwise it may be glued to other text (``Calendar Year2026``).
    """
    pattern = r"\b((?:19|20)[0-9]{2})\b" if standalone else r"((?:19|20)[0-9]{2})"
    y = F.regexp_extract(text, pattern, 1)
    return F.when(y != "", y.cast("int"))


def year_from_code(code: Column, anywhere: bool) -> Column:
    """2000 plus two digits of a release code, or NULL.

    Lab codes use their first two characters when both are digits; physician
    codes use the first two consecutive digits anywhere in the code.
    """
    pattern = r"([0-9]{2})" if anywhere else r"^([0-9]{2})"
    d = F.regexp_extract(code, pattern, 1)
    return F.when(d != "", F.lit(2000) + d.cast("int"))

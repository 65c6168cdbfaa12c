"""Personal data in texts replaced by format-preserving pseudonyms.

A value keeps its format and becomes another valid value: digits stay digits, card numbers keep a
right check digit, addresses stay in range, dates are real days.  The replacement is a keyed Feistel
permutation: the value is cut in two, and in each round one half is shifted by amounts drawn from a
hash of the key and the other half.  That can be undone with the key, maps different values to
different ones, and gives equal values equal pseudonyms in every document.  Card and phone numbers are
permuted without their separators, so they stay linked however they are spelt.

Everything is built from column functions; texts without digits or @ are passed on after one look.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 6
DIGITS, LOWER, UPPER, HEX = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789abcdef"

EMAIL = r"(?<![\w.+%-])[\w.+%-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
PHONE = r"(?<![\w+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3}[ .-]?\d{3,4}(?!\w)|(?<!\w)\(\d{3}\) ?\d{3}-\d{4}(?!\w)|(?<![\w.-])\d{3}-\d{3}-\d{4}(?![\w-])"
CARD = r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])"
SOCIAL = r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])"
ADDRESS = r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)"
DATE = r"(?<![\w.-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![\w-])"
CLOUD_KEY = r"(?<!\w)AKIA[A-Z0-9]{16}(?!\w)"
TOKEN = r"(?<!\w)[0-9a-f]{40}(?!\w)"
ANY = "|".join((EMAIL, DATE, SOCIAL, ADDRESS, PHONE, CARD, CLOUD_KEY, TOKEN))


def _draw(key: str, step: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), step.cast("string"), half.cast("string")), 256)


def _number(hexes: Column, at: int | Column, digits: int) -> Column:
    return F.conv(F.substr(hexes, F.lit(at) if isinstance(at, int) else at, F.lit(digits)), 16, 10).cast("long")


def _rounds(left: Column, right: Column, shift: Callable[[Column, Column, Column], Column]) -> Column:
    """Both halves after all rounds; ``shift(half, other, round)`` moves one half by the other."""
    start = F.struct(left.alias("l"), right.alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda s, i: F.struct(s["r"].alias("l"), shift(s["l"], s["r"], i).alias("r")))


def permuted_symbols(value: Column, key: str, alphabets: tuple[str, ...]) -> Column:
    """``value`` with each symbol replaced by one of the same alphabet; other symbols stay."""

    def shift(half: Column, other: Column, step: Column) -> Column:
        def symbol(c: Column, i: Column) -> Column:
            by = _number(_draw(key, step, other), i % 16 * 4 + 1, 4)
            out = c
            for alphabet in alphabets:
                at = F.instr(F.lit(alphabet), c)
                moved = F.substr(F.lit(alphabet), ((at - 1 + by) % len(alphabet) + 1).cast("int"), F.lit(1))
                out = F.when((at > 0) & (c != ""), moved).otherwise(out)
            return out

        return F.array_join(F.transform(F.split(half, ""), symbol), "")

    middle = F.floor(F.length(value) / 2).cast("int")
    halves = _rounds(F.substr(value, F.lit(1), middle), F.substr(value, middle + 1), shift)
    return F.concat(halves["l"], halves["r"])


def _permuted_pair(a: Column, b: Column, sizes: tuple[int, int], key: str) -> Column:
    """A pair of numbers below ``sizes`` mapped to another such pair."""
    size = lambda step: F.when(step % 2 == 1, sizes[0]).otherwise(sizes[1])
    return _rounds(a.cast("long"), b.cast("long"), lambda half, other, step: (half + _number(_draw(key, step, other), 1, 12)) % size(step))


def luhn_rest(digits: Column) -> Column:
    """The Luhn sum of a digit string modulo 10; it is 0 for valid numbers."""
    doubled = lambda d: F.when(d > 4, d * 2 - 9).otherwise(d * 2)
    values = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 1, doubled(c.cast("int"))).otherwise(c.cast("int")))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced by ``digits`` in turn; all other characters stay."""
    place = lambda i: F.length(_digits(F.substr(value, F.lit(1), i + 1)))
    filled = lambda c, i: F.when((c >= "0") & (c <= "9"), F.substr(digits, place(i), F.lit(1))).otherwise(c)
    return F.array_join(F.transform(F.split(value, ""), filled), "")


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    body = permuted_symbols(F.substr(digits, F.lit(1), F.length(digits) - 1), key, (DIGITS,))
    check = (10 - luhn_rest(F.concat(body, F.lit("0")))) % 10
    return F.when(luhn_rest(digits) == 0, _refilled(value, F.concat(body, check.cast("string"))))


def _phone(value: Column, key: str) -> Column:
    """The last ten digits are the number itself; what is before them is a country code and stays."""
    digits = _digits(value)
    before = F.greatest(F.length(digits) - 10, F.lit(0))
    number = permuted_symbols(F.substr(digits, before + 1), key, (DIGITS,))
    return _refilled(value, F.concat(F.substr(digits, F.lit(1), before), number))


def _social(value: Column, key: str) -> Column:
    """Areas are 001 to 899 without 666, groups 01 to 99 and serial numbers 0001 to 9999."""
    area, group, serial = (p.cast("int") for p in (F.split(value, "-")[i] for i in range(3)))
    pair = _permuted_pair(area - F.when(area > 666, 2).otherwise(1), (group - 1) * 9999 + serial - 1, (898, 99 * 9999), key)
    moved = pair["l"] + F.when(pair["l"] >= 665, 2).otherwise(1)
    padded = lambda n, size: F.lpad(n.cast("string"), size, "0")
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    out = F.concat_ws("-", padded(moved, 3), padded(F.floor(pair["r"] / 9999) + 1, 2), padded(pair["r"] % 9999 + 1, 4))
    return F.when(valid, out).otherwise(permuted_symbols(value, key, (DIGITS,)))


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    pair = _permuted_pair(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], (65536, 65536), key)
    out = F.concat_ws(".", *[x.cast("string") for half in (pair["l"], pair["r"]) for x in (F.floor(half / 256), half % 256)])
    return F.when(F.array_max(parts) < 256, out)


def _date(value: Column, key: str) -> Column:
    """A day of the 400 years from 1800 on, which are 189 times 773 days long."""
    out = F.lit(None).cast("string")
    for shape, form in ((r"^\d{4}-", "yyyy-MM-dd"), (r"^\d{2}/", "MM/dd/yyyy"), (r"^\d{2}\.", "dd.MM.yyyy")):
        day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit("1800-01-01").cast("date"))
        pair = _permuted_pair(F.floor(day / 773), day % 773, (189, 773), key)
        moved = F.date_add(F.lit("1800-01-01").cast("date"), (pair["l"] * 773 + pair["r"]).cast("int"))
        out = F.when(value.rlike(shape), F.when(day.between(0, 189 * 773 - 1), F.date_format(moved, form))).otherwise(out)
    return out


def _after(value: Column, kept: str, rest: Callable[[Column], Column]) -> Column:
    """``value`` with what follows the ``kept`` start replaced."""
    start = F.regexp_extract(value, "^" + kept, 0)
    return F.concat(start, rest(F.substr(value, F.length(start) + 1)))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value; values that fail their check (card, date) stay."""
    symbols = lambda *alphabets: lambda v: permuted_symbols(v, key, alphabets)
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    email = F.concat(symbols(DIGITS, LOWER, UPPER)(F.substring_index(value, "@", 1)), F.lit("@"), F.substring_index(value, "@", -1))
    kinds = [
        (value.contains("@"), email), (whole(DATE), _date(value, key)), (whole(SOCIAL), _social(value, key)),
        (whole(ADDRESS), _address(value, key)), (whole(PHONE), _phone(value, key)),
        (whole(CARD), _card(value, key)), (whole(CLOUD_KEY), _after(value, "AKIA", symbols(DIGITS, UPPER))),
    ]
    return F.coalesce(reduce(lambda rest, kind: F.when(kind[0], kind[1]).otherwise(rest), reversed(kinds), symbols(HEX)(value)), value)


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_values``, the number of values found.

    Finds mail addresses, phone, card and social security numbers, IPv4 addresses, dates and access
    keys.  Null texts stay null with 0 values; all other columns and rows stay as they are, but a column
    ``n_values`` is replaced.
    """
    column, found = F.col(text), F.regexp_extract_all(F.col(text), F.lit(ANY), F.lit(0))
    between = F.split(column, ANY, -1)
    replaced = F.array_join(F.zip_with(between, F.transform(found, lambda v: pseudonym(v, key)), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    private = column.rlike("[0-9@]") & column.rlike(ANY)
    return docs.withColumns({text: F.when(private, replaced).otherwise(column), "n_values": F.when(private, F.size(found)).otherwise(0)})

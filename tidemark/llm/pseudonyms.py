"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

A keyed Feistel network permutes all values of a format among themselves: a
16-digit card number becomes another, with a right check digit, and a date
another date. Equal values get equal pseudonyms, however they are spaced, so
they stay linked across documents; only the key's holder can undo it.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from calendar import isleap
from collections.abc import Callable
from datetime import date
from functools import cache
from hashlib import blake2b
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]+(?=@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)",
    "date": r"(?<![\w.-])(?:\d{4}-\d\d-\d\d|\d\d?([./-])\d\d?\1\d{4})(?![\w-]|\.\d)",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)",
    "iban": r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "secret": r"(?<!\w)(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?!\w)",
    "number": r"(?<![\w.,+-])(?:"
    r"\+?\d{1,3}[ .-]?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|\(\d{3}\) ?\d{3}-\d{4}|(?:1[ .-])?\d{3}([ .-])\d{3}\2\d{4}"  # phones
    r"|3[47]\d\d[ -]\d{6}[ -]\d{5}"  # cards of 15 digits
    r"|\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}|\d{3}-\d\d-\d{4}|\d{4}(?:[ -]\d{4}){2}[ -]\d{1,7}|\d{9,19}"
    r")(?!\w|[.,-]\d)",
}
_ANY = re.compile("|".join(f"(?P<{name}>{pattern})" for name, pattern in PATTERNS.items()).replace(r"([./-])\d\d?\1", r"(?P<mark>[./-])\d\d?(?P=mark)").replace(r"([ .-])\d{3}\2", r"(?P<gap>[ .-])\d{3}(?P=gap)"))


def permute(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """Where the keyed permutation of 0 .. size-1 sends ``value``; with ``back``, where it came from."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for turn in range(7, -1, -1) if back else range(8):
            seen = left if back else right
            mixed = blake2b(f"{kind}:{size}:{turn}:{seen}".encode(), key=key, digest_size=64).digest()
            mixed = int.from_bytes(mixed, "little") & mask
            left, right = (right ^ mixed, left) if back else (right, left ^ mixed)
        value = (left << half) | right
        if value < size:
            return value


def luhn(digits: str) -> bool:
    """Whether a card number's last digit is right."""
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def _respell(text: str, new: str, which: Callable[[str], bool]) -> str:
    """``text`` with the characters that ``which`` picks replaced by those of ``new``, in order."""
    left = iter(new)
    return "".join(next(left) if which(c) else c for c in text)


def _letters(text: str, key: bytes, kind: str) -> str:
    """Permute the letters and digits of a text, each within its own kind; other characters stay."""
    sets = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
    own = [next((s for s in sets if c in s), c) for c in text]
    value, size = 0, 1
    for c, s in zip(text, own):
        value, size = value * len(s) + s.index(c), size * len(s)
    value, out = permute(value, size, key, kind + "".join(str(len(s)) for s in own)), []
    for s in reversed(own):
        value, i = divmod(value, len(s))
        out.append(s[i])
    return "".join(reversed(out))


def _number(text: str, key: bytes) -> str | None:
    digits = "".join(c for c in text if c.isdecimal())
    if len(set(digits)) == 1:
        return None  # a row of one digit is a placeholder
    plus = text.startswith("+") and len(digits) > 10
    lead = digits[: len(digits) - 10] if plus else ""  # the country code stays
    body = digits[len(lead) :]
    if not plus and len(digits) >= 12 and luhn(digits):
        head = str(permute(int(body[:-1]), 10 ** (len(body) - 1), key, "card")).zfill(len(body) - 1)
        new = next(head + d for d in "0123456789" if luhn(head + d))
    else:
        new = str(permute(int(body), 10 ** len(body), key, "number")).zfill(len(body))
        # Card numbers are permuted among themselves. The walk past them ends, at the number itself at the latest.
        while not plus and len(new) >= 12 and luhn(new):
            new = str(permute(int(new), 10 ** len(body), key, "number")).zfill(len(body))
    return _respell(text, lead + new, str.isdecimal)


@cache
def _dates(first: int, second: int, leap: bool) -> list[tuple[str, str]]:
    """Day and month, in either order, of all days of a year, written with so many digits."""
    written = lambda n, width: str(n).zfill(2) if width == 2 else str(n) if n < 10 else None
    days = [date.fromordinal(date(2000 if leap else 2001, 1, 1).toordinal() + i) for i in range(366 if leap else 365)]
    pairs = {(written(a, first), written(b, second)) for d in days for a, b in ((d.day, d.month), (d.month, d.day))}
    return sorted(p for p in pairs if None not in p)


def _date(text: str, key: bytes) -> str | None:
    """Dates are permuted among those written alike: year first, or day and month in either order with as many digits."""
    first, second, third = re.split(r"\D", text)
    if len(first) == 4:
        try:
            place = date(int(first), int(second), int(third)).toordinal()
        except ValueError:
            return None
        if not FIRST_DAY <= place <= LAST_DAY:
            return None
        return date.fromordinal(FIRST_DAY + permute(place - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date")).isoformat()
    years = range(1900, 2100)
    own = lambda year: _dates(len(first), len(second), isleap(year))
    if int(third) not in years or (first, second) not in own(int(third)):
        return None
    starts = list(accumulate((len(own(y)) for y in years), initial=0))
    place = starts[int(third) - 1900] + own(int(third)).index((first, second))
    place = permute(place, starts[-1], key, f"date{len(first)}{len(second)}")
    year = bisect_right(starts, place) - 1
    return text[len(first)].join([*own(1900 + year)[place - starts[year]], str(1900 + year)])


def _ip(text: str, key: bytes) -> str | None:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts)), 1 << 32, key, "ip").to_bytes(4)))


def _iban(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")
    rest = lambda s: int("".join(str(int(c, 36)) for c in s[4:] + s[:4])) % 97
    if rest(plain) != 1:
        return None
    body = _letters(plain[4:], key, "iban")
    check = 98 - rest(plain[:2] + "00" + body)
    return _respell(text, f"{plain[:2]}{check:02}{body}", lambda c: c != " ")


def _secret(text: str, key: bytes) -> str:
    new = f"{permute(int(text, 16), 16 ** len(text), key, 'secret'):0{len(text)}x}"
    return new.upper() if text.upper() == text else new


def pseudonym(kind: str, text: str, key: bytes) -> str | None:
    """The pseudonym of a value found by the pattern of its kind; none if the value isn't a valid one."""
    if kind == "email":
        return _letters(text, key, kind)
    return {"date": _date, "ip": _ip, "iban": _iban, "secret": _secret, "number": _number}[kind](text, key)


def replace(text: str, key: bytes) -> tuple[str, int]:
    """A text with all valid values replaced, and how many there were."""
    found = 0

    def swap(match: re.Match) -> str:
        nonlocal found
        kind = next(k for k in PATTERNS if match[k] is not None)
        new = pseudonym(kind, match[0], key)
        found += new is not None
        return match[0] if new is None else new

    return _ANY.sub(swap, text), found


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with personal values in ``text`` replaced, and ``n_replaced`` added.

    Replaced are e-mail names, phone, card, identity and account numbers of 9
    to 19 digits, IBANs with right check digits, IPv4 addresses, dates from 1900 to
    2099, and hexadecimal secrets of 32 digits or more. ``key`` has 1 to 64
    bytes. A null text stays null; all else in a text stays as it is.
    """

    @F.pandas_udf("text string, n_replaced long")
    def replaced(texts: pd.Series) -> pd.DataFrame:
        rows = [(None, 0) if text is None else replace(text, key) for text in texts]
        return pd.DataFrame(rows, columns=["text", "n_replaced"])

    docs = docs.drop("n_replaced").withColumn("_new", replaced("text"))
    cols = [F.col("_new.text").alias("text") if c == "text" else F.col(c) for c in docs.columns if c != "_new"]
    return docs.select(*cols, "_new.n_replaced")

"""Replace PII with format-preserving pseudonyms.

Candidates are matched by regex and validated with check digit, range or date checks; other text is left unchanged.
Each value is ranked among all values of its format, and the rank is mapped through a keyed permutation. Pseudonyms
are therefore valid and keep the original format. Equal values get equal pseudonyms across documents regardless of
punctuation, distinct values never collide, and reversal requires the key. No lookup table or shuffle is needed.
"""

import re
import unicodedata
from collections.abc import Callable, Sequence
from datetime import date
from functools import cache
from itertools import pairwise
from math import ceil, prod
from string import digits

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskladder.errors import require
from riskladder.llm.corpus import nest_row, unnest_row
from riskladder.llm.feistel import Permutation
from riskladder.session import ship_package

FIRST_DATE = date(1900, 1, 1)
LAST_DATE = date(2099, 12, 31)
MONTHS = "January February March April May June July August September October November December".split()

_MONTH = "|".join(MONTHS)
_NUMBER_END = r"(?!\w|\.\d)"
_SECRET_NAME = (
    r"""(?i:[a-z_]{0,20}(?:password|passwd|secret|token|api_?key))["']? ?[=:] ?["']?"""
)

# Dots join credential segments, even padded ones, unless they end a sentence or precede another named credential.
_CREDENTIAL_SEPARATOR = rf"={{0,2}}\.++(?=[\w+/-])(?!{_SECRET_NAME})"
_CREDENTIAL_UNIT = rf"(?:[\w+/-]|{_CREDENTIAL_SEPARATOR})"

# Longer credentials are permuted in chunks because the cost of a permutation is quadratic in the length.
_CHUNK_CHARS = 256

# Regex for each PII type. If several could match at the same position, they are tried in this order.
PATTERNS = {
    "email": r"(?u:(?<![.+%-])[\w.+%-]{1,64}+@[\w-]{1,63}+(?:\.[\w-]{1,63}+)+)",
    "secret": (
        r"(?:(?P<undotted>AKIA|ASIA)(?=[0-9A-Z]{16}\b)|(?:gh[pousr]_|sk-|xox[abp]-)(?=[\w-]{20})"
        rf"|{_SECRET_NAME}(?=[\w+/-]{_CREDENTIAL_UNIT}{{7}})(?=(?:[A-Za-z_+/-]++|{_CREDENTIAL_SEPARATOR})*+\d))"
        rf"(?P<credential>[\w+/-]++(?(undotted)|(?:{_CREDENTIAL_SEPARATOR}[\w+/-]++)*+))"
    ),
    "iban": r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){3,7}(?: \d{1,3})?)\b",
    "card": rf"(?:\d{{13,19}}|\d{{4}}(?:[ -]\d{{4}}){{3}}|\d{{4}}[ -]\d{{6}}[ -]\d{{4,5}}){_NUMBER_END}",
    "ssn": rf"\d{{3}}-\d\d-\d{{4}}{_NUMBER_END}",
    "ip_address": rf"(?<!\d\.)\d{{1,3}}(?:\.\d{{1,3}}){{3}}{_NUMBER_END}",
    "date": (
        rf"(?:\d{{4}}[-/]\d\d[-/]\d\d|\d\d?\.\d\d?\.\d{{4}}|\d\d?/\d\d?/\d{{4}}"
        rf"|(?:{_MONTH}) \d\d?, \d{{4}}|\d\d? (?:{_MONTH}) \d{{4}})(?!\d|\.\d)"
    ),
    "phone": (
        r"(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        rf"|\+\d{{1,3}}[ -]?(?:\(\d{{1,4}}\) ?)?\d(?:[ -]?\d){{5,11}}){_NUMBER_END}"
    ),
}

_CANDIDATE_PATTERN = re.compile(
    r"(?<![^\W_])(?:"
    + "|".join(f"(?P<{kind}>(?a:{pattern}))" for kind, pattern in PATTERNS.items())
    + ")"
)
_OCTETS_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})


def pseudonymize(documents: DataFrame, key: bytes, restore: bool = False) -> DataFrame:
    """Replace PII in ``text`` and add ``pseudonyms``, the kind and character span of each pseudonym in the new text.

    Null text stays null and has no pseudonyms. With ``restore``, the same key recovers the original values, except
    that numeric dates are restored with zero-padded days and months.
    """
    require(len(key) >= 16, "a key needs at least 16 bytes")
    ship_package(documents.sparkSession)
    permute = Permutation(key, restore)

    @F.arrow_udf(
        "text string, pseudonyms array<struct<kind: string, start: int, end: int>>"
    )
    def pseudonymize_batch(texts: pa.Array) -> pa.Array:
        has_candidates = pc.match_substring_regex(
            texts, "[0-9@_-]|AKIA|ASIA"
        ).to_pylist()
        results = [
            pseudonymize_text(text, permute) if may_contain_pii else (text, [])
            for text, may_contain_pii in zip(texts.to_pylist(), has_candidates)
        ]
        return pa.array(
            results,
            pa.struct({"text": pa.string(), "pseudonyms": pa.list_(_SPAN_TYPE)}),
        )

    pseudonymized = nest_row(documents).withColumn(
        "result", pseudonymize_batch(F.col("row.text").cast("string"))
    )
    return unnest_row(pseudonymized.select("row", "result.*"), "text", "pseudonyms")


def pseudonymize_text(
    text: str, permute: Permutation
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymized text and the kind and span of each pseudonym."""
    parts, spans, last_end, offset = [], [], 0, 0
    match = _CANDIDATE_PATTERN.search(text)
    while match:
        pseudonym = _REPLACERS[match.lastgroup](match, permute)
        if pseudonym:
            parts += [text[last_end : match.start()], pseudonym]
            spans.append(
                (
                    match.lastgroup,
                    match.start() + offset,
                    match.start() + offset + len(pseudonym),
                )
            )
            last_end = match.end()
            offset = offset + len(pseudonym) - len(match[0])
        match = _CANDIDATE_PATTERN.search(
            text, match.end() if pseudonym else match.start() + 1
        )
    return "".join([*parts, text[last_end:]]), spans


def passes_luhn(number: str) -> bool:
    values = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4] if char != " "))
        % 97
    )


def _pseudonymize_card(match: re.Match, permute: Permutation) -> str | None:
    if not passes_luhn(match[0]):
        return None
    payload = _permute_alphanumerics(match[0][:-1], permute, "card")
    return next(
        payload + check_digit
        for check_digit in digits
        if passes_luhn(payload + check_digit)
    )


def _pseudonymize_iban(match: re.Match, permute: Permutation) -> str | None:
    if iban_remainder(match[0]) != 1:
        return None
    country = match[0][:2]
    account = _permute_alphanumerics(match[0][4:], permute, f"iban {country}")
    return f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"


def _pseudonymize_ssn(match: re.Match, permute: Permutation) -> str | None:
    areas = [area for area in range(1, 900) if area != 666]
    numbers = _permute_values(
        list(map(int, match[0].split("-"))),
        [areas, range(1, 100), range(1, 10_000)],
        permute,
        "ssn",
    )
    return numbers and "{:03}-{:02}-{:04}".format(*numbers)


def _pseudonymize_ip_address(match: re.Match, permute: Permutation) -> str | None:
    octets = match[0].split(".")
    numbers = _permute_values(
        list(map(int, octets)),
        [_OCTETS_BY_LENGTH[len(octet)] for octet in octets],
        permute,
        "ip",
    )
    return numbers and ".".join(map(str, numbers))


def _pseudonymize_phone(match: re.Match, permute: Permutation) -> str | None:
    """Pseudonymize a phone number, preserving the first digit of the country code.

    This gives a North American number the same pseudonym with or without its leading 1.
    """
    n_digits = sum(map(str.isdigit, match[0]))
    if not 8 <= n_digits <= 15:
        return None
    prefix_length = 2 if match[0].startswith("+") else n_digits - 10
    return match[0][:prefix_length] + _permute_alphanumerics(
        match[0][prefix_length:], permute, "phone"
    )


def _pseudonymize_email(match: re.Match, permute: Permutation) -> str | None:
    local_part, domain = match[0].split("@")
    if not domain.rpartition(".")[2][0].isalpha() or not any(
        map(str.isalnum, local_part)
    ):
        return None
    return f"{_permute_alphanumerics(local_part, permute, f'email {domain.lower()}')}@{domain}"


def _pseudonymize_secret(match: re.Match, permute: Permutation) -> str:
    """Pseudonymize a credential in chunks, using a different permutation for each chunk offset.

    Chunks are roughly equal in length, so none is short enough to guess.
    """
    credential = match["credential"]
    letters = next(
        (
            alphabet
            for alphabet in ("abcdef", "ABCDEF")
            if set(credential) <= set(digits + alphabet)
        ),
        "",
    )
    n_chunks = ceil(len(credential) / _CHUNK_CHARS)
    chunks = (
        _permute_alphanumerics(
            credential[start:end],
            permute,
            f"secret {start}" if start else "secret",
            letters,
        )
        for start, end in pairwise(
            len(credential) * i // n_chunks for i in range(n_chunks + 1)
        )
    )
    return match[0].removesuffix(credential) + "".join(chunks)


def _pseudonymize_date(match: re.Match, permute: Permutation) -> str | None:
    """Pseudonymize a date, preserving its format.

    Slash-separated dates are parsed month-first where possible. A date that can only be day-first gets a pseudonym
    that is also unambiguously day-first.
    """
    fields = re.findall(r"\w+", match[0])
    numbers = [
        MONTHS.index(field) + 1 if field.isalpha() else int(field) for field in fields
    ]
    must_be_day_first = "/" in match[0] and 12 < numbers[0] < 100
    if len(fields[0]) == 4 and fields[0].isdigit():
        order = ("year", "month", "day")
    elif fields[0].isalpha() or ("/" in match[0] and not must_be_day_first):
        order = ("month", "day", "year")
    else:
        order = ("day", "month", "year")
    try:
        value = date(**dict(zip(order, numbers)))
    except ValueError:
        return None
    if not FIRST_DATE <= value <= LAST_DATE:
        return None

    ordinal_ranges = [range(FIRST_DATE.toordinal(), LAST_DATE.toordinal() + 1)]
    while True:
        value = date.fromordinal(
            *_permute_values([value.toordinal()], ordinal_ranges, permute, "date")
        )
        if value.day > 12 or not must_be_day_first:
            break
    if any(map(str.isalpha, fields)):
        formatted = {
            "year": value.year,
            "month": MONTHS[value.month - 1],
            "day": value.day,
        }
    else:
        formatted = {
            "year": value.year,
            "month": f"{value.month:02}",
            "day": f"{value.day:02}",
        }
    return re.sub(r"\w+", "{}", match[0]).format(*(formatted[name] for name in order))


_REPLACERS: dict[str, Callable[[re.Match, Permutation], str | None]] = {
    "email": _pseudonymize_email,
    "secret": _pseudonymize_secret,
    "iban": _pseudonymize_iban,
    "card": _pseudonymize_card,
    "ssn": _pseudonymize_ssn,
    "ip_address": _pseudonymize_ip_address,
    "date": _pseudonymize_date,
    "phone": _pseudonymize_phone,
}


def _permute_values(
    values: Sequence, choices: Sequence[Sequence], permute: Permutation, label: str
) -> list | None:
    """Permute ``values`` as one mixed-radix number, or return None if a value is not in its position's ``choices``."""
    rank = 0
    for value, allowed in zip(values, choices):
        if value not in allowed:
            return None
        rank = rank * len(allowed) + allowed.index(value)
    rank = permute(rank, prod(map(len, choices)), label)
    result = []
    for allowed in reversed(choices):
        rank, index = divmod(rank, len(allowed))
        result.append(allowed[index])
    return result[::-1]


def _permute_alphanumerics(
    text: str, permute: Permutation, label: str, letters: str = ""
) -> str:
    """Permute the letters and digits jointly, each within its own alphabet, leaving other characters unchanged."""
    chars = list(filter(str.isalnum, text))
    permuted = iter(
        _permute_values(
            chars,
            [letters if char in letters else _get_alphabet(char) for char in chars],
            permute,
            label,
        )
    )
    return "".join(next(permuted) if char.isalnum() else char for char in text)


@cache
def _get_alphabet(sign: str) -> str:
    """Return the characters in the same Unicode category and 128-code-point block (0-9, a-z or A-Z for ASCII)."""
    block_start = ord(sign) // 128 * 128
    block_chars = map(chr, range(block_start, block_start + 128))
    return "".join(
        char
        for char in block_chars
        if unicodedata.category(char) == unicodedata.category(sign)
    )

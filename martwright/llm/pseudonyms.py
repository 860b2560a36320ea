"""Format-preserving pseudonymization of personally identifiable information (PII).

Each PII type is detected by a regex, validated, and then permuted among the values of the same
format by a keyed Feistel network (Black and Rogaway, 2002). A value maps to the same pseudonym in
every document regardless of punctuation, and distinct values never collide. No mapping table is
stored, so the job needs no shuffle.
"""

from __future__ import annotations

import hashlib
import math
import re
import string
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from functools import cache, partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from martwright.llm.corpus import select_texts
from martwright.llm.tasks import Columns, map_chunks

FEISTEL_ROUNDS = 10

ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)

# Dates are permuted within this range; dates outside it are not treated as PII.
FIRST_DAY = date(1900, 1, 1).toordinal()
LAST_DAY = date(2099, 12, 31).toordinal()

# Non-ASCII Latin letters, diacritics, and the Greek and Cyrillic alphabets.
EXTENDED_LETTER_RANGE = range(0xC0, 0x530)
LETTER_CHAR_CLASS = (
    f"A-Za-z{chr(EXTENDED_LETTER_RANGE[0])}-{chr(EXTENDED_LETTER_RANGE[-1])}"
)

# Country codes by IBAN length.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
}

# Regex for each PII type. If two matches start at the same offset, the first valid one is used.
PII_PATTERNS = {
    "email": rf"(?<![{LETTER_CHAR_CLASS}\d_.%+-])[{LETTER_CHAR_CLASS}\d_.%+-]{{1,64}}@"
    rf"(?:[{LETTER_CHAR_CLASS}\d-]{{1,63}}\.){{1,8}}[{LETTER_CHAR_CLASS}]{{2,24}}(?!\w)",
    "access_key": r"\b(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Z0-9])",
    "secret": r"""(?i)(?:password|passwd|secret|token|api_?key)["']? ?[=:] ?["']?"""
    r"""(?P<value>(?:(?!&\w+=)[^\s"'<>,;]){8,})""",
    "iban": r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "card": r"(?<![\w+])(?:\d{13,19}|\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5}))(?!\d)",
    "phone": r"(?:(?<![\w+])(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]|\+1\d{6})"
    r"\d{4}(?!\d)",
    "foreign_phone": r"(?<![\w+])\+[2-9](?:[ .()-]{0,2}\d){7,14}\b",
    "ssn": r"(?<![\w-])\d{3}-\d\d-\d{4}(?!-?\w)",
    "ipv4": r"(?<!\w)(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "date": r"(?<!\w)(?<!\d[./-])(?:\d{4}-\d\d-\d\d|\d\d?\.\d\d?\.\d{4}|\d\d?/\d\d?/\d{4})(?!\d)",
}
COMPILED_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, pattern in PII_PATTERNS.items()
}

# Only lines containing one of these characters can match a PII pattern.
PREFILTER_PATTERN = "[0-9@=:]"

# Date format by separator, with a day-first fallback when the first field cannot be a month.
DATE_FORMATS = {"-": "%Y-%m-%d", ".": "%d.%m.%Y", "/": "%m/%d/%Y"}
DAY_FIRST_FORMAT = "%d/%m/%Y"


class Finding(NamedTuple):
    """A pseudonym's PII type and character span in the output text."""

    kind: str
    start: int
    end: int


class FeistelCipher:
    """Keyed permutations of ``range(size)``, one for each size and tweak, or their inverses."""

    def __init__(self, key: bytes, inverse: bool = False) -> None:
        if not key:
            raise ValueError("pseudonyms need a key")
        self._key = hashlib.sha256(key).digest()
        self._inverse = inverse

    def permute(self, value: int, size: int, tweak: str) -> int:
        """Permute ``value``, cycle-walking until the result is within ``range(size)``."""
        modulus = math.isqrt(size - 1) + 1
        num_bytes = modulus.bit_length() // 8 + 1
        prefix = b"|".join([self._key, tweak.encode(), f"{size:x}".encode(), b""])

        def round_function(round_idx: int, half: int) -> int:
            hashed = hashlib.shake_256(
                prefix + bytes([round_idx]) + half.to_bytes(num_bytes)
            )
            return int.from_bytes(hashed.digest(num_bytes + 8))

        while True:
            left, right = divmod(value, modulus)
            for round_idx in range(FEISTEL_ROUNDS):
                if self._inverse:
                    left, right = (
                        right - round_function(FEISTEL_ROUNDS - 1 - round_idx, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + round_function(round_idx, right)) % modulus,
                    )
            value = left * modulus + right
            if value < size:
                return value

    def permute_fields(
        self, values: Sequence, domains: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute several values as one mixed-radix number, keeping each within its domain."""
        rank = 0
        for value, domain in zip(values, domains, strict=True):
            rank = rank * len(domain) + domain.index(value)
        rank = self.permute(rank, math.prod(map(len, domains)), tweak)
        permuted = []
        for domain in reversed(domains):
            rank, idx = divmod(rank, len(domain))
            permuted.append(domain[idx])
        return permuted[::-1]


def pseudonymize(documents: DataFrame, key: bytes) -> DataFrame:
    """Replace PII with pseudonyms, returning ``doc_id``, ``text`` and ``findings`` for each row.

    Matches that fail validation, such as a card number with a bad check digit or 31 February, are
    left unchanged. Empty texts and duplicate rows are preserved. Names and street addresses have
    no fixed format and are not detected. Anyone with the key can recover the original values with
    ``depseudonymize``, so protect it as carefully as the data.
    """
    return _apply_cipher(documents, FeistelCipher(key))


def depseudonymize(documents: DataFrame, key: bytes) -> DataFrame:
    """Reverse ``pseudonymize`` with the same key. Lossless except that dates are zero-padded."""
    return _apply_cipher(documents, FeistelCipher(key, inverse=True))


def _apply_cipher(documents: DataFrame, cipher: FeistelCipher) -> DataFrame:
    def replace_pii(chunk: pa.RecordBatch) -> Iterator[Columns]:
        candidate_mask = pc.match_substring_regex(chunk["text"], PREFILTER_PATTERN)
        originals = chunk["text"].filter(candidate_mask).to_pylist()
        results = [pseudonymize_text(text, cipher) for text in originals]
        replacements = pa.array([text for text, _ in results], chunk["text"].type)
        findings_iter = (findings for _, findings in results)
        findings = [
            next(findings_iter) if flag else [] for flag in candidate_mask.to_pylist()
        ]
        yield chunk["doc_id"], pc.replace_with_mask(
            chunk["text"], candidate_mask, replacements
        ), findings

    schema = "doc_id bigint, text string, findings array<struct<kind string, start int, end int>>"
    return map_chunks(select_texts(documents), replace_pii, schema)


def pseudonymize_text(text: str, cipher: FeistelCipher) -> tuple[str, list[Finding]]:
    """Return the pseudonymized text and a ``Finding`` for each replacement."""
    pieces = []
    findings = []
    read_pos = 0
    write_pos = 0
    for kind, start, end in _find_matches(text):
        if start < read_pos:
            continue
        try:
            pseudonym = PSEUDONYMIZERS[kind](text[start:end], cipher)
        except ValueError:
            continue
        write_pos += start - read_pos
        findings.append(Finding(kind, write_pos, write_pos + len(pseudonym)))
        pieces += [text[read_pos:start], pseudonym]
        read_pos = end
        write_pos = write_pos + len(pseudonym)
    return "".join([*pieces, text[read_pos:]]), findings


def _find_matches(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the PII type and span of every candidate match, ordered by start offset."""
    start = 0
    for line in text.split("\n"):
        if re.search(PREFILTER_PATTERN, line):
            spans = [
                (kind, *span)
                for kind in COMPILED_PATTERNS
                for span in _candidate_spans(kind, text, start, len(line))
            ]
            yield from sorted(spans, key=lambda span: span[1])
        start += len(line) + 1


def _candidate_spans(
    kind: str, text: str, start: int, line_length: int
) -> Iterator[tuple[int, int]]:
    """Yield a line's candidate spans for one PII type, most likely first at each start offset.

    A greedy match may consume an adjacent word or number, so overlapping matches and their shorter
    prefixes are also included.
    """
    pattern = COMPILED_PATTERNS[kind]
    line_end = start + line_length
    while match := pattern.search(text, start, line_end):
        span_start, span_end = match.span(pattern.groupindex.get("value", 0))
        lengths = (
            CANDIDATE_LENGTH_FUNCS[kind](text[span_start:span_end])
            if kind in CANDIDATE_LENGTH_FUNCS
            else [span_end - span_start]
        )
        yield from ((span_start, span_start + length) for length in lengths)
        start = span_end if kind == "secret" else span_start + 1


def _iban_lengths(value: str) -> list[int]:
    """Return candidate lengths at group boundaries, with the country's standard length first."""
    size_by_end = {
        group.end(): group.end() - n
        for n, group in enumerate(re.finditer(r"\S+", value))
    }
    ends = [
        end for end in reversed(size_by_end) if size_by_end[end] >= min(IBAN_LENGTHS)
    ]
    return sorted(
        ends, key=lambda end: value[:2] not in IBAN_LENGTHS.get(size_by_end[end], "")
    )


def _secret_lengths(value: str) -> list[int]:
    """Return the secret's candidate length, if any.

    Punctuation ends the secret unless the value has a digit or a non-initial uppercase letter.
    """
    prefix_length = re.match(r"[\w+/-]*", value, re.ASCII).end()
    return (
        [len(value)]
        if re.search("[0-9]|.[A-Z]", value)
        else [prefix_length] * (prefix_length >= 8)
    )


@cache
def _get_alphabet(character: str) -> str:
    """Return a character's substitution alphabet: same category, case and code point range."""

    def classify(c: str) -> tuple:
        return ord(c) >> 6, unicodedata.category(c), _has_other_case(c)

    if ord(character) in EXTENDED_LETTER_RANGE and character.isalpha():
        return "".join(
            c
            for c in map(chr, EXTENDED_LETTER_RANGE)
            if classify(c) == classify(character)
        )
    return next(
        (alphabet for alphabet in ALPHABETS if character in alphabet), character
    )


def _has_other_case(letter: str) -> bool:
    swapped = letter.swapcase()
    return swapped != letter == swapped.swapcase() and bool(
        re.fullmatch(f"[{LETTER_CHAR_CLASS}]", swapped)
    )


def _permute_characters(
    value: str, cipher: FeistelCipher, tweak: str, keep: int = 0
) -> str:
    """Permute digits and letters after the first ``keep`` characters, preserving class and case."""
    tail = value[keep:]
    domains = [*map(_get_alphabet, tail)]
    # Permutation time is quadratic in the length, so process long values in blocks.
    blocks = (slice(start, start + 256) for start in range(0, len(tail), 256))
    permuted = (
        cipher.permute_fields(tail[block], domains[block], tweak) for block in blocks
    )
    return value[:keep] + "".join(map("".join, permuted))


def _extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def _replace_digits(value: str, digits: str) -> str:
    digit_iter = iter(digits)
    return re.sub(r"\d", lambda _: next(digit_iter), value)


def _luhn_check_digit(digits: str) -> str:
    weighted = (
        int(digit) * (2 - pos % 2) for pos, digit in enumerate(reversed(digits))
    )
    return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in f'{account}{country}00')) % 97:02d}"


def _pseudonymize_email(value: str, cipher: FeistelCipher) -> str:
    """Pseudonymize all but the top-level domain. The mapping ignores case, then reapplies it."""
    address, _, tld = value.rpartition(".")
    upper_mask = [letter.isupper() and _has_other_case(letter) for letter in address]
    lowercased = (
        char.lower() if is_upper else char
        for char, is_upper in zip(address, upper_mask)
    )
    permuted = _permute_characters("".join(lowercased), cipher, "email")
    recased = (
        char.upper() if is_upper else char
        for char, is_upper in zip(permuted, upper_mask)
    )
    return f"{''.join(recased)}.{tld}"


def _pseudonymize_secret(value: str, cipher: FeistelCipher) -> str:
    if value.isalpha() and value[1:].islower():
        raise ValueError("an ordinary word")
    return _permute_characters(value, cipher, "secret")


def _pseudonymize_iban(value: str, cipher: FeistelCipher) -> str:
    """Pseudonymize an IBAN, preserving the country code and recomputing the check digits."""
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:].replace(" ", "")
    if check_digits != _iban_check_digits(country, account):
        raise ValueError("wrong check digits")
    permuted = _permute_characters(account, cipher, f"iban {country}")
    char_iter = iter(country + _iban_check_digits(country, permuted) + permuted)
    return re.sub(r"\S", lambda _: next(char_iter), value)


def _pseudonymize_card(value: str, cipher: FeistelCipher) -> str:
    """Pseudonymize a card number, preserving the leading network digit and Luhn validity.

    In a 16-digit number, each group of four keeps its contribution to the checksum. Otherwise three
    groups could form a valid number with an adjacent group in the text, which ``depseudonymize``
    would mistake for the card number.
    """
    digits = _extract_digits(value)
    if digits[-1] != _luhn_check_digit(digits[:-1]):
        raise ValueError("wrong check digit")
    groups = (
        re.findall("(...)(.)", digits)
        if len(digits) == 16
        else [(digits[:-1], digits[-1])]
    )
    payloads = "".join(payload for payload, _ in groups)
    digit_iter = iter(
        _permute_characters(payloads, cipher, f"card {digits[0]}", keep=1)
    )
    new_digits = ""
    for payload, last_digit in groups:
        new_payload = "".join(next(digit_iter) for _ in payload)
        new_digits += f"{new_payload}{(int(last_digit) - int(_luhn_check_digit(payload)) + int(_luhn_check_digit(new_payload))) % 10}"
    return _replace_digits(value, new_digits)


def _pseudonymize_nanp_phone(value: str, cipher: FeistelCipher) -> str:
    """Pseudonymize a North American number, whose area code and exchange cannot start with 0 or 1.

    A value with a country code or parentheses is treated as a phone number even if it violates this
    rule, for example because of a typo. Its pseudonym then violates the rule at the same position.
    """
    digits = _extract_digits(value)
    domains = [string.digits] * 10
    for pos in (0, 3):
        is_mistyped = value[0] in "+(" and digits[pos - 10] in "01"
        domains[pos] = "01" if is_mistyped else string.digits[2:]
    permuted = cipher.permute_fields(digits[-10:], domains, "phone")
    return _replace_digits(value, digits[:-10] + "".join(permuted))


def _pseudonymize_international_phone(value: str, cipher: FeistelCipher) -> str:
    return _replace_digits(
        value,
        _permute_characters(_extract_digits(value), cipher, "foreign phone", keep=2),
    )


def _pseudonymize_ssn(value: str, cipher: FeistelCipher) -> str:
    domains = [[*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000)]
    fields = cipher.permute_fields(
        [int(part) for part in value.split("-")], domains, "ssn"
    )
    return "{:03d}-{:02d}-{:04d}".format(*fields)


def _pseudonymize_ipv4(value: str, cipher: FeistelCipher) -> str:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    octets = value.split(".")
    domain_by_length = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
    domains = [domain_by_length[len(octet)] for octet in octets]
    return ".".join(
        map(str, cipher.permute_fields([*map(int, octets)], domains, "ipv4"))
    )


def _pseudonymize_date(value: str, cipher: FeistelCipher) -> str:
    """Pseudonymize a date consistently across formats, zero-padding the output.

    Days after the 12th map only to days after the 12th, so an unambiguous date stays unambiguous.
    """
    numbers = [*map(int, re.findall(r"\d+", value))]
    separator = value.strip(string.digits)[0]
    date_format = (
        DAY_FIRST_FORMAT
        if separator == "/" and numbers[0] > 12
        else DATE_FORMATS[separator]
    )
    fields = dict(zip(re.findall("[Ymd]", date_format), numbers))
    ordinal = date(fields["Y"], fields["m"], fields["d"]).toordinal()
    while True:
        [ordinal] = cipher.permute_fields(
            [ordinal], [range(FIRST_DAY, LAST_DAY + 1)], "date"
        )
        if (date.fromordinal(ordinal).day > 12) == (fields["d"] > 12):
            return date.fromordinal(ordinal).strftime(date_format)


CANDIDATE_LENGTH_FUNCS = {"iban": _iban_lengths, "secret": _secret_lengths}

# Each function returns the value's pseudonym, or raises ValueError if the value is invalid.
PSEUDONYMIZERS: dict[str, Callable[[str, FeistelCipher], str]] = {
    "email": _pseudonymize_email,
    "access_key": partial(_permute_characters, tweak="access key", keep=4),
    "secret": _pseudonymize_secret,
    "iban": _pseudonymize_iban,
    "card": _pseudonymize_card,
    "phone": _pseudonymize_nanp_phone,
    "foreign_phone": _pseudonymize_international_phone,
    "ssn": _pseudonymize_ssn,
    "ipv4": _pseudonymize_ipv4,
    "date": _pseudonymize_date,
}

"""PII detection: regexes find candidates, validators check them, context words adjust the score.

Each text is processed independently, so detection is a single scan with no shuffle.
"""

import ipaddress
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, transform, upper

from fleetgen.llm.spans import Coverage, extract_spans, with_masked_text
from fleetgen.llm.tables import unique_column_name

SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
        "base": pa.bool_(),
    }
)

CONTEXT_CHARS = 40
CONTEXT_SHIFT = 0.35

# Context words suggesting that a number identifies a thing rather than a person.
IMPERSONAL_WORDS = frozenset(
    "build invoice isbn order part serial sku tracking version".split()
)

_WORD = regex.compile(r"\p{L}+")
_NOT_A_DIGIT = regex.compile("[^0-9]+")


def passes_luhn(digits: str) -> bool:
    """Validate the Luhn checksum of a payment card number."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """Validate the mod-97 checksum of an IBAN (ISO 13616)."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _is_card(value: str) -> bool:
    digits = _NOT_A_DIGIT.sub("", value)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 9 <= len(_NOT_A_DIGIT.sub("", value)) <= 15


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _is_iban(value: str) -> bool:
    iban = value.replace(" ", "")
    return 15 <= len(iban) <= 34 and passes_mod97(iban)


def _is_ssn(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


class PiiRecognizer(NamedTuple):
    """Recognizer for one PII type. If ``base`` is set, spans are reported regardless of score."""

    kind: str
    pattern: "regex.Pattern"
    confirm: Callable[[str], bool]
    score: float
    context: str
    base: bool = False
    may_overrun: bool = False

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield validated spans. With ``may_overrun``, drop trailing groups until one validates."""
        for match in self.pattern.finditer(text):
            value = match.group()
            while value and not self.confirm(value):
                value = value.rpartition(" ")[0] if self.may_overrun else ""
            if value:
                yield match.start(), match.start() + len(value)

    def score_at(self, text: str, start: int, end: int) -> float:
        context_text = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
        words = set(_WORD.findall(context_text.lower()))
        context_signal = bool(words.intersection(self.context.split())) - bool(
            words & IMPERSONAL_WORDS
        )
        return round(min(1.0, max(0.0, self.score + CONTEXT_SHIFT * context_signal)), 2)


_CARD_WORDS = "amex card carte credit debit karte mastercard payment tarjeta visa"
_PHONE_WORDS = "call fax mobile phone tel telefon telephone teléfono téléphone"
_HOST_WORDS = "address client host ip ipv login server"

# The leading assertions in the first two patterns do not affect what matches. They stop the search
# from restarting at every character of a long run, which would take quadratic time.
RECOGNIZERS = (
    PiiRecognizer(
        "email",
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        confirm=bool,
        score=0.8,
        context="contact correo courriel email kontakt mail",
        base=True,
    ),
    PiiRecognizer(
        "ip",
        regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        confirm=_is_ipv4,
        score=0.6,
        context=_HOST_WORDS,
        base=True,
    ),
    PiiRecognizer(
        "card",
        regex.compile(r"[0-9](?:[ -]?[0-9])++"),
        confirm=_is_card,
        score=0.65,
        context=_CARD_WORDS,
        base=True,
    ),
    PiiRecognizer(
        "phone",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        confirm=_is_phone,
        score=0.6,
        context=_PHONE_WORDS,
        base=True,
    ),
    PiiRecognizer(
        "iban",
        regex.compile(
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
        ),
        confirm=_is_iban,
        score=0.85,
        context="account bank compte cuenta iban konto transfer",
        may_overrun=True,
    ),
    PiiRecognizer(
        "card_among_digits",
        regex.compile(r"\b[2-6][0-9]{3}([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b"),
        confirm=_is_card,
        score=0.5,
        context=_CARD_WORDS,
    ),
    PiiRecognizer(
        "ssn",
        regex.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        confirm=_is_ssn,
        score=0.4,
        context="security social ssn taxpayer",
    ),
    PiiRecognizer(
        "local_phone",
        regex.compile(
            r"(?<![\w+-])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ ./-][0-9]{2,8}){1,4}\b"
        ),
        confirm=_is_phone,
        score=0.25,
        context=_PHONE_WORDS,
    ),
    PiiRecognizer(
        "ipv6",
        regex.compile(r"(?<![\w:])[23][0-9A-Fa-f]{3}(?:::?[0-9A-Fa-f]{1,4}){2,7}\b"),
        confirm=_is_ipv6,
        score=0.6,
        context=_HOST_WORDS,
    ),
)

# Every pattern above requires a digit or an at sign.
_PREFILTER_PATTERN = "[0-9@]"


def find_pii_spans(text: str, min_score: float = 0.5) -> list[tuple]:
    """Return the ``SPAN`` rows for one text, in ``RECOGNIZERS`` order and then by start offset."""
    spans, coverage = [], Coverage(text)
    for recognizer in RECOGNIZERS:
        for start, end in recognizer.spans(text):
            score = recognizer.score_at(text, start, end)
            if recognizer.base or (
                score >= min_score and not coverage.includes(start, end)
            ):
                spans.append((recognizer.kind, start, end, score, recognizer.base))
                coverage.add(start, end)
    return spans


def find_personal_data(
    docs: DataFrame, min_score: float = 0.5, output_col: str = "spans"
) -> DataFrame:
    """Add ``output_col`` with each text's ``(kind, start, end, score, base)`` PII spans.

    Validated email addresses, IPv4 addresses, card numbers and international phone numbers are
    always reported. Other types must reach ``min_score`` and not be fully covered by earlier
    spans.

    Null and empty texts have no spans, and long texts are scanned in full in linear time. All rows
    are preserved, including duplicates and null ids, and empty input gives empty output. Other
    columns pass through, but an existing ``output_col`` is overwritten.
    """
    spans = extract_spans(
        lambda text: find_pii_spans(text, min_score), _PREFILTER_PATTERN, SPAN
    )
    return docs.withColumn(output_col, spans)


def mask_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Replace each PII span with a type label such as ``[EMAIL]``, keeping all rows and columns."""
    spans_col = unique_column_name(docs, "spans")
    masks = transform(
        spans_col, lambda s: struct(s.start, s.end, upper(s.kind).alias("label"))
    )
    return with_masked_text(find_personal_data(docs, min_score, spans_col), masks).drop(
        spans_col
    )

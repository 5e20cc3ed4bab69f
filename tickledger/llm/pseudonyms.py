"""Format-preserving pseudonymization of PII, in pure Spark SQL.

Each value that passes its format's validation is decoded into mixed-radix digits, encrypted with a keyed Feistel
network and re-encoded in the same format with recomputed check digits. The network is a permutation, so a value gets
the same pseudonym across documents and runs, distinct values never collide, and the mapping is reversible with the key.
"""

import hashlib
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    contains,
    conv,
    date_add,
    datediff,
    floor,
    forall,
    format_string,
    inline,
    lit,
    lpad,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    try_to_date,
    when,
    xxhash64,
    zip_with,
)

from tickledger.errors import ConfigurationError
from tickledger.llm.batches import with_generator_columns

_FEISTEL_ROUNDS = 10
_DIGIT = "[0-9]"
_ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    _ACCENTED + "ß",
    _ACCENTED.upper() + "ẞ",
)
_CHARACTER = f"[0-9a-zA-Z{''.join(_ALPHABETS[3:])}]"
# The 73,049 days from 1900 to 2099 map one-to-one onto the two-digit numbers with these radixes.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADIXES = (17, 4297)
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
# Country codes from the IBAN registry (ISO 13616), keyed by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}


@dataclass(frozen=True)
class Codec:
    """Functions to decode text into an array of (`value`, `radix`), or null if invalid, and to encode new values."""

    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Format:
    """A PII format, defined by three regexes without capturing groups. Only the `body` match is replaced."""

    kind: str
    codec: Codec
    body: str
    prefix: str = ""
    suffix: str = ""


def pseudonymize(
    docs: DataFrame,
    key: str,
    formats: Sequence[Format] | None = None,
    *,
    restore: bool = False,
) -> DataFrame:
    """Replace PII in `text` with pseudonyms, and add `replaced`, listing the kind of each replaced value in order.

    `formats` defaults to `standard_formats()`. Matches that fail validation and all other text are left unchanged. Null
    text stays null, with an empty `replaced`. Use `restore` with the same key to recover the original values.
    No shuffle is needed. The query plan contains a digest of the key, so protect plans and event logs like the key.
    """
    if not key:
        raise ConfigurationError("Pseudonyms need a key")
    formats = standard_formats() if formats is None else formats
    key_digest = hashlib.sha256(key.encode()).hexdigest()
    alternatives = (
        "|".join(f"(?:{fmt.prefix})(?:{fmt.body})(?:{fmt.suffix})" for fmt in formats)
        or "(?!)"
    )
    pattern = rf"(?<![0-9A-Za-z])(?:{alternatives})(?![0-9A-Za-z])"

    def apply_replacements(replacements: Column) -> Column:
        text = when(
            size(replacements) > 0,
            _replace_matches(col("text"), pattern, replacements["text"]),
        )
        kinds = coalesce(array_compact(replacements["kind"]), array())
        return struct(
            text.otherwise(col("text")).alias("text"), kinds.alias("replaced")
        )

    replacements = transform(
        _extract_all(col("text"), pattern),
        lambda match: _replace(match, formats, key_digest, restore),
    )
    return with_generator_columns(
        docs,
        inline(transform(array(replacements), apply_replacements)),
        ["text", "replaced"],
    )


def standard_formats(*, day_first: bool = False) -> list[Format]:
    """Return formats for emails, secrets, IBANs, payment cards, US SSNs, IPv4 addresses, dates and phone numbers.

    `day_first` controls how ambiguous dates such as 03/04/2020 are parsed. If two formats match at the same position,
    the first one listed takes precedence.
    """
    local_part = r"[\p{L}0-9][\p{L}0-9._%+-]{0,63}+"
    secret_assignment = r"""(?i:password|passwd|secret|token|api[_-]?key|access[_-]key)["']?(?: ?= ?["']?|: ?["'])"""
    # Avoid matching an adjacent word or year: the match would fail validation and leave the real value unmasked.
    known_ibans = "|".join(
        rf"(?:{codes})\d\d(?: ?[0-9A-Z]){{{length - 4}}}"
        for length, codes in _IBAN_COUNTRIES.items()
    )
    generic_iban = r"[A-Z]{2}\d\d(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?"
    four_group_card = r"(?!(?:19|20)\d\d(?:[ -]\d{4}){4})\d{4}(?:[ -]\d{4}){3}"
    return [
        Format(
            "email",
            _CHARACTER_CODEC,
            local_part + r"@(?:[\p{L}0-9-]{1,63}+\.){1,8}",
            suffix="[A-Za-z]{2,24}",
        ),
        Format("secret", _CHARACTER_CODEC, "[0-9A-Z]{16}", prefix="AKIA|ASIA"),
        Format(
            "secret",
            _CHARACTER_CODEC,
            r"[\w-]{20,}+",
            prefix="gh[oprsu]_|sk-|sk_live_|xox[abps]-|Bearer ",
        ),
        Format(
            "secret", _CHARACTER_CODEC, r"""[^\s"']{8,}+""", prefix=secret_assignment
        ),
        Format(
            "iban", _IBAN_CODEC, rf"(?=[A-Z]{{2}}\d)(?:{known_ibans}|{generic_iban})"
        ),
        Format(
            "card",
            _CARD_CODEC,
            r"\d{13,19}|\d{4}[ -]\d{6}[ -]\d{4,5}|" + four_group_card,
        ),
        Format("ssn", _SSN_CODEC, r"\d{3}-\d\d-\d{4}"),
        Format(
            "ip",
            _IP_ADDRESS_CODEC,
            r"\d{1,3}(?:\.\d{1,3}){3}",
            prefix=r"(?<!\d\.)",
            suffix=r"(?!\.\d)",
        ),
        Format(
            "date",
            _make_date_codec("yyyy-MM-dd"),
            r"\d{4}-\d\d-\d\d",
            suffix=r"(?:T\d\d)?",
        ),
        Format("date", _make_date_codec("dd.MM.yyyy"), r"\d\d\.\d\d\.\d{4}"),
        Format(
            "date",
            _make_date_codec("dd/MM/yyyy" if day_first else "MM/dd/yyyy"),
            r"\d\d/\d\d/\d{4}",
        ),
        Format("date", _make_date_codec("MMMM d, yyyy"), _MONTH + r" [1-9]\d?, \d{4}"),
        Format("date", _make_date_codec("d MMMM yyyy"), rf"[1-9]\d? {_MONTH} \d{{4}}"),
        Format(
            "phone",
            _CHARACTER_CODEC,
            r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
            prefix=r"(?:\+?1[ .-]?)?",
        ),
        Format(
            "phone",
            _CHARACTER_CODEC,
            r"(?:[ ().-]{0,2}\d){7,13}",
            prefix=r"\+(?:[17]|[2-689]\d)",
        ),
    ]


def _replace(
    match: Column, formats: Sequence[Format], key_digest: str, restore: bool
) -> Column:
    """Return the replacement `text` and `kind` for a match. An invalid match keeps its text and has a null `kind`."""
    codecs = list(dict.fromkeys(fmt.codec for fmt in formats))

    def build_parse_case(fmt: Format) -> tuple[Column, Column]:
        anchored_pattern = rf"\A({fmt.prefix})({fmt.body})({fmt.suffix})\z"
        groups = {"prefix": 1, "body": 2, "suffix": 3}
        parts = [
            regexp_extract(match, anchored_pattern, group).alias(name)
            for name, group in groups.items()
        ]
        codec_id = lit(codecs.index(fmt.codec)).alias("codec")
        return match.rlike(anchored_pattern), struct(
            lit(fmt.kind).alias("kind"), codec_id, *parts
        )

    def build_replacement(parsed: Column) -> Column:
        def dispatch_codec(func: Callable[[Codec], Column]) -> Column:
            return _case_when(
                [
                    (parsed["codec"] == codec_id, func(codec))
                    for codec_id, codec in enumerate(codecs)
                ]
            )

        def encode(values: Column) -> Column:
            body = dispatch_codec(lambda codec: codec.write(parsed["body"], values))
            text = when(values.isNull(), match).otherwise(
                concat(parsed["prefix"], body, parsed["suffix"])
            )
            return struct(
                text.alias("text"),
                when(values.isNotNull(), parsed["kind"]).alias("kind"),
            )

        digits = dispatch_codec(lambda codec: codec.read(parsed["body"]))
        return _let(
            _feistel(digits, concat(lit(key_digest), parsed["kind"]), restore), encode
        )

    if not formats:
        return struct(match.alias("text"), lit(None).cast("string").alias("kind"))
    return _let(
        _case_when([build_parse_case(fmt) for fmt in formats]), build_replacement
    )


def _feistel(digits: Column, key: Column, decrypt: bool) -> Column:
    """Permute the digit values. Each round adds a keyed hash of one half (even or odd positions) to the other."""

    def apply_round(state: Column, round_idx: Column) -> Column:
        other_half = F.filter(state["value"], lambda _, idx: idx % 2 != round_idx % 2)
        digest = sha2(
            concat_ws(
                ":", key, round_idx, size(state), other_half.cast("array<string>")
            ),
            256,
        )

        def shift_digit(digit: Column, idx: Column, round_hash: Column) -> Column:
            offset = pmod(xxhash64(round_hash, idx), digit["radix"]).cast("int") * (
                -1 if decrypt else 1
            )
            shifted = digit.withField(
                "value", pmod(digit["value"] + offset, digit["radix"])
            )
            return when(idx % 2 == round_idx % 2, shifted).otherwise(digit)

        return _let(
            digest,
            lambda round_hash: transform(
                state, lambda digit, idx: shift_digit(digit, idx, round_hash)
            ),
        )

    return aggregate(
        lit(sorted(range(_FEISTEL_ROUNDS), reverse=decrypt)), digits, apply_round
    )["value"]


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once regardless of how often it is referenced."""
    return transform(array(value), func)[0]


def _case_when(cases: list[tuple[Column, Column]]) -> Column:
    return reduce(lambda acc, case: acc.when(*case), cases[1:], when(*cases[0]))


def _extract_all(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of `pattern` in `text` with the corresponding element of `replacements`."""
    segments = zip_with(
        split(text, pattern, -1),
        replacements,
        lambda segment, new: concat_ws("", segment, new),
    )
    return array_join(segments, "")


def _digit(value: Column, radix: Column | int) -> Column:
    return struct(
        value.cast("int").alias("value"), lit(radix).cast("int").alias("radix")
    )


def _find_alphabet(character: Column) -> Column:
    return F.filter(
        lit(list(_ALPHABETS)), lambda alphabet: contains(alphabet, character)
    )[0]


def _decode_characters(body: Column) -> Column:
    def to_digit(character: Column) -> Column:
        return _let(
            _find_alphabet(character),
            lambda alphabet: _digit(
                position(character, alphabet) - 1, F.length(alphabet)
            ),
        )

    return _let(
        transform(_extract_all(body, _CHARACTER), to_digit),
        lambda digits: when(size(digits) > 1, digits),
    )


def _encode_characters(body: Column, values: Column) -> Column:
    characters = zip_with(
        _extract_all(body, _CHARACTER),
        values,
        lambda old, value: substring(_find_alphabet(old), value + 1, 1),
    )
    return _replace_matches(body, _CHARACTER, characters)


def _luhn_remainder(digits: Column) -> Column:
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = transform(
        reverse(digits),
        lambda digit, idx: when(idx % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10


def _decode_card(body: Column) -> Column:
    """Decode the digits between the two-digit card network prefix, which is preserved, and the check digit."""

    def extract_payload(digits: Column) -> Column:
        payload = transform(
            F.slice(digits, 3, size(digits) - 3), lambda digit: _digit(digit, 10)
        )
        return when(_luhn_remainder(digits) == 0, payload)

    return _let(_extract_all(body, _DIGIT).cast("array<int>"), extract_payload)


def _encode_card(body: Column, values: Column) -> Column:
    digits = concat(
        _extract_all(substring(body, 1, 2), _DIGIT).cast("array<int>"), values
    )
    check_digit = pmod(-_luhn_remainder(array_append(digits, 0)), 10)
    return _replace_matches(body, _DIGIT, array_append(digits, check_digit))


def _mod_97(text: Column) -> Column:
    numbers = transform(
        _extract_all(text, "[0-9A-Z]"),
        lambda character: conv(character, 36, 10).cast("int"),
    )
    return aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97
    )


def _with_iban_check_digits(country: Column, account: Column) -> Column:
    check_digits = 98 - _mod_97(concat(account, country, lit("00")))
    return concat(country, lpad(check_digits.cast("string"), 2, "0"), account)


def _decode_iban(body: Column) -> Column:
    account = substr(body, lit(5))
    return when(
        body == _with_iban_check_digits(substring(body, 1, 2), account),
        _decode_characters(account),
    )


def _encode_iban(body: Column, values: Column) -> Column:
    account = _encode_characters(substr(body, lit(5)), values)
    return _let(
        account,
        lambda new_account: _with_iban_check_digits(substring(body, 1, 2), new_account),
    )


def _decode_ssn(body: Column) -> Column:
    """Decode an SSN, returning null if any part is zero or the area is never issued (666, or 900 and above)."""
    area, group, serial = (split(body, "-")[part].cast("int") for part in range(3))
    digits = array(
        _digit(area - 1 - (area > 666).cast("int"), 898),
        _digit(serial - 1, 9999),
        _digit(group - 1, 99),
    )
    return when(
        area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), digits
    )


def _encode_ssn(_: Column, values: Column) -> Column:
    area = values[0] + 1 + (values[0] >= 665).cast("int")
    return format_string("%03d-%02d-%04d", area, values[2] + 1, values[1] + 1)


def _octet_range(octet: Column) -> tuple[Column, Column]:
    """Return the minimum and the count of the octet values with the same number of digits as `octet`."""
    return (
        lit([0, 10, 100])[F.length(octet) - 1],
        lit([10, 90, 156])[F.length(octet) - 1],
    )


def _decode_ip_address(body: Column) -> Column:
    def to_digit(octet: Column) -> Column:
        min_value, radix = _octet_range(octet)
        return _digit(octet.cast("int") - min_value, radix)

    def null_if_invalid(digits: Column) -> Column:
        return when(
            forall(digits, lambda digit: digit["value"].between(0, digit["radix"] - 1)),
            digits,
        )

    return _let(transform(split(body, r"\."), to_digit), null_if_invalid)


def _encode_ip_address(body: Column, values: Column) -> Column:
    octets = zip_with(
        split(body, r"\."), values, lambda old, value: _octet_range(old)[0] + value
    )
    return array_join(octets.cast("array<string>"), ".")


def _make_date_codec(date_format: str) -> Codec:
    """Create a codec for valid dates from 1900 to 2099 in the given format."""
    low_radix, high_radix = _DAY_RADIXES

    def to_digits(day: Column) -> Column:
        return when(
            day.between(0, low_radix * high_radix - 1),
            array(
                _digit(day % low_radix, low_radix),
                _digit(floor(day / low_radix), high_radix),
            ),
        )

    return Codec(
        lambda body: _let(
            datediff(try_to_date(body, date_format), lit(_FIRST_DAY)), to_digits
        ),
        lambda _, values: F.date_format(
            date_add(lit(_FIRST_DAY), values[1] * low_radix + values[0]).cast(
                "timestamp_ntz"
            ),
            date_format,
        ),
    )


_CHARACTER_CODEC = Codec(_decode_characters, _encode_characters)
_CARD_CODEC = Codec(_decode_card, _encode_card)
_IBAN_CODEC = Codec(_decode_iban, _encode_iban)
_SSN_CODEC = Codec(_decode_ssn, _encode_ssn)
_IP_ADDRESS_CODEC = Codec(_decode_ip_address, _encode_ip_address)

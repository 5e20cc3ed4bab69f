"""License detection: find notices and SPDX tags in one Aho-Corasick pass, then evaluate the SPDX expressions."""

import re
from collections.abc import Mapping
from itertools import takewhile
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickledger.errors import ConfigurationError
from tickledger.llm.batches import broadcast_model, text_bytes, with_arrow_columns

# Restriction score of each license family. Unlisted licenses are treated as closed.
FREE = 0.0
ATTRIBUTION = 0.25
WEAK_COPYLEFT = 0.5
COPYLEFT = 0.75
CLOSED = 1.0
RESTRICTION_BY_FAMILY = {
    **dict.fromkeys(["0bsd", "cc0", "public-domain", "unlicense"], FREE),
    **dict.fromkeys(
        ["apache", "bsd", "bsl", "cc-by", "isc", "mit", "zlib"], ATTRIBUTION
    ),
    **dict.fromkeys(["cddl", "epl", "lgpl", "mpl"], WEAK_COPYLEFT),
    **dict.fromkeys(["agpl", "cc-by-sa", "eupl", "gfdl", "gpl"], COPYLEFT),
    **dict.fromkeys(
        ["cc-by-nc", "cc-by-nc-nd", "cc-by-nc-sa", "cc-by-nd", "proprietary"], CLOSED
    ),
}
# Common notice phrases mapped to their license families.
NOTICES = {
    "affero general public license": "agpl",
    "apache license": "apache",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "cc by 3.0": "cc-by",
    "cc by 4.0": "cc-by",
    "cc by-nc": "cc-by-nc",
    "cc by-nc-nd": "cc-by-nc-nd",
    "cc by-nc-sa": "cc-by-nc-sa",
    "cc by-nd": "cc-by-nd",
    "cc by-sa": "cc-by-sa",
    "cc0 1.0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution-noderivatives": "cc-by-nd",
    "creative commons attribution-noncommercial": "cc-by-nc",
    "creative commons attribution-sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "free documentation license": "gfdl",
    "general public license": "gpl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted, free of charge": "mit",
    "proprietary and confidential": "proprietary",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
}
UNKNOWN = "unknown"

_SPDX_TAG = "spdx license identifier"
_WORDS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_SPDX_EXPRESSION_PATTERN = re.compile(
    rb"identifier[ \t]*:?((?:(?!spdx.license)[\w.+:() \t-])*+)", re.IGNORECASE
)
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_SCHEMA = """
    n_words long, notices array<struct<word: long, phrase: string, label: string>>,
    tags array<struct<word: long, expression: string, valid: boolean, restriction: double>>,
    licenses array<string>, restriction double
"""


class LicenseTerms(NamedTuple):
    """An evaluated expression: the lowest restriction that satisfies it and the license families it references."""

    restriction: float
    labels: frozenset[str]


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Add `n_words`, the detected `notices` and SPDX `tags`, their sorted `licenses`, and a `restriction` from 0 to 1.

    `notices` maps phrases to labels. Phrases match consecutive words, ignoring ASCII case and ASCII punctuation;
    `word` is the zero-based word index. All overlapping matches are listed. A text's restriction is the maximum over
    its tags and the notices not contained in a longer match, or 0 if there are none, as for null and empty texts.
    Unparseable tags are labelled `unknown` and treated as closed. Does not shuffle.
    """
    automaton = ahocorasick.Automaton()
    for phrase, label in [*notices.items(), (_SPDX_TAG, None)]:
        if not (words := phrase.encode().translate(_WORDS_ONLY).split()):
            raise ConfigurationError(f"The phrase {phrase!r} has no words")
        automaton.add_word(_join_and_pad_words(words), (len(words), phrase, label))
    automaton.make_automaton()
    automaton_broadcast = broadcast_model(docs, automaton)

    def scan_batch(texts: pa.Array) -> tuple:
        return tuple(
            zip(*(_scan(text, automaton_broadcast.value) for text in texts.to_pylist()))
        )

    return with_arrow_columns(docs, scan_batch, _SCHEMA, text_bytes())


def evaluate_spdx_expression(expression: str) -> LicenseTerms | None:
    """Return the license terms of an SPDX expression, or None if it is malformed.

    OR takes the less restrictive operand and AND the more restrictive. WITH reduces copyleft to weak copyleft.
    """
    postfix = _to_postfix(re.findall(r"[()]|[^\s()]+", expression.lower()))
    if postfix is None:
        return None
    operands = []
    for token in postfix:
        if token not in _PRECEDENCE:
            family = _get_license_family(token)
            operands.append(
                LicenseTerms(
                    RESTRICTION_BY_FAMILY.get(family, CLOSED), frozenset([family])
                )
            )
            continue
        right, left = operands.pop(), operands.pop()
        if token == "with":
            operands.append(
                left._replace(restriction=WEAK_COPYLEFT)
                if left.restriction == COPYLEFT
                else left
            )
        else:
            combine = min if token == "or" else max
            operands.append(
                LicenseTerms(
                    combine(left.restriction, right.restriction),
                    left.labels | right.labels,
                )
            )
    return operands[0]


def _to_postfix(tokens: list[str]) -> list[str] | None:
    """Convert tokens to postfix with the shunting-yard algorithm, ignoring text after a complete expression."""
    output = []
    operators = []
    depth = 0
    previous = "("
    for token in tokens:
        expects_operand = previous == "(" or previous in _PRECEDENCE
        if (
            expects_operand == (token == ")" or token in _PRECEDENCE)
            or token == ")"
            and not depth
        ):
            break
        if token == "(":
            operators.append(token)
            depth += 1
        elif token == ")":
            output += iter(operators.pop, "(")
            depth -= 1
        elif token in _PRECEDENCE:
            # WITH applies to a single license, not to a parenthesised expression or another exception.
            if token == "with" and (previous == ")" or operators[-1:] == ["with"]):
                return None
            popped = list(
                takewhile(
                    lambda op: _PRECEDENCE.get(op, 0) >= _PRECEDENCE[token],
                    reversed(operators),
                )
            )
            output += popped
            operators[len(operators) - len(popped) :] = [token]
        else:
            output.append(token)
        if (previous, token) == ("with", "("):
            return None
        previous = token
    return (
        None
        if depth or previous == "(" or previous in _PRECEDENCE
        else output + operators[::-1]
    )


def _get_license_family(identifier: str) -> str:
    """Return the longest known family that prefixes an identifier such as `cc-by-sa-4.0`, or `UNKNOWN`."""
    name = identifier.rstrip("+.") + "-"
    return max(
        (family for family in RESTRICTION_BY_FAMILY if name.startswith(family + "-")),
        key=len,
        default=UNKNOWN,
    )


def _join_and_pad_words(words: list[bytes]) -> str:
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _scan(text: bytes, automaton: ahocorasick.Automaton) -> tuple:
    """Scan one text and return a row matching `_SCHEMA`."""
    masked = text.translate(_WORDS_ONLY)
    words = masked.split()
    padded = _join_and_pad_words(words)
    matches, words_seen, position = [], 0, 0
    for end, (length, phrase, label) in automaton.iter(padded):
        words_seen = words_seen + padded.count(" ", position, end)
        position = end
        matches.append((words_seen - length, -length, phrase, label))

    notices = []
    tag_starts = []
    terms = []
    max_end = 0
    for word_index, negated_length, phrase, label in sorted(matches):
        if label is None:
            tag_starts.append(word_index)
            continue
        notices.append((word_index, phrase, label))
        is_maximal = word_index - negated_length > max_end
        max_end = max(max_end, word_index - negated_length)
        terms.append(
            LicenseTerms(
                RESTRICTION_BY_FAMILY.get(label, CLOSED) if is_maximal else FREE,
                frozenset([label]),
            )
        )

    tags = []
    for word_index, expression in zip(
        tag_starts, _extract_spdx_expressions(text, masked, tag_starts)
    ):
        tag_terms = evaluate_spdx_expression(expression)
        terms.append(tag_terms or LicenseTerms(CLOSED, frozenset([UNKNOWN])))
        tags.append(
            (word_index, expression, tag_terms is not None, terms[-1].restriction)
        )
    labels = sorted({label for term in terms for label in term.labels})
    return (
        len(words),
        notices,
        tags,
        labels,
        max((term.restriction for term in terms), default=FREE),
    )


def _extract_spdx_expressions(
    text: bytes, masked: bytes, tag_starts: list[int]
) -> list[str]:
    """Extract the original expression text after each SPDX tag, given the tags' starting word indices."""
    if not tag_starts:
        return []
    in_word = np.frombuffer(b" " + masked, np.uint8) != ord(" ")
    offsets = np.flatnonzero(in_word[1:] & ~in_word[:-1])[
        np.array(tag_starts) + _SPDX_TAG.count(" ")
    ]
    return [
        _SPDX_EXPRESSION_PATTERN.match(text, offset)[1].decode().strip(" \t-.")
        for offset in offsets.tolist()
    ]

"""Keyed generation of surrogate values that preserve the original's type, script and format.

An entity is represented by its *tag*, a keyed hash, and its *format template*, which describes only
what a surrogate must look like. Neither reveals the value, and nothing else has to leave a task.
"""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import re
import string
from collections.abc import Sequence
from itertools import count
from typing import TypeVar

from foldspar.llm import person_names as names
from foldspar.llm.entities import Mention, iban_remainder, luhn_remainder

Item = TypeVar("Item")

# Inclusive range of letters used to generate surrogates in each script.
_LETTER_RANGES = {
    "LATIN": "az",
    "CYRILLIC": "ая",
    "GREEK": "αρ",
    "ARMENIAN": "աֆ",
    "HEBREW": "את",
    "ARABIC": "اغ",
    "DEVANAGARI": "कह",
    "THAI": "กฮ",
    "HIRAGANA": "あん",
    "KATAKANA": "アン",
    "HANGUL": "가힣",
    "CJK": "一龥",
}
# Templates denote each alphabet by its first character, and hexadecimal digits by "f" or "F".
_ALPHABETS = {"0": string.digits, "f": string.hexdigits[:16]} | {
    first: "".join(map(chr, range(ord(first), ord(last) + 1)))
    for first, last in _LETTER_RANGES.values()
}
_ALPHABETS |= {first.upper(): letters.upper() for first, letters in _ALPHABETS.items()}
_OCTETS = {1: range(1, 10), 2: range(10, 100), 3: range(100, 256)}
_HEXADECIMAL = re.compile(r"([0-9a-f]{8,}|[0-9A-F]{8,})\W*")

# After this many collisions, treat the format as exhausted and add a character to the surrogate.
_ATTEMPTS_PER_WIDTH = 8


def compute_entity_tag(key: bytes, kind: str, value: str) -> str:
    return hmac.digest(key, f"{kind}:{value}".encode(), "sha256")[:16].hex()


def infer_format(mention: Mention) -> str:
    """Return the format template: script and gender for a name, else each character's alphabet."""
    kind, value = mention.kind, mention.value
    if kind.endswith("name") and names.can_generate_name(
        script := names.detect_script(value)
    ):
        return f"{script} {mention.gender}"
    if (
        kind == "secret"
        and (hex_match := _HEXADECIMAL.fullmatch(value))
        and not hex_match[1].isdigit()
    ):
        return ("f" if hex_match[1].islower() else "F") * len(hex_match[1]) + value[
            hex_match.end(1) :
        ]
    template = "".join(map(_get_alphabet, value))
    return value[:2] + template[2:] if kind == "iban" else template


def propose_surrogate(
    key: bytes, tag: str, kind: str, template: str, attempt: int
) -> str:
    """Generate an entity's candidate surrogate for the given attempt, with valid check digits."""
    pick = _make_keyed_picker(key, f"{tag}:{attempt}")
    extra_chars = attempt // _ATTEMPTS_PER_WIDTH

    def fill_template(pattern: str) -> str:
        padded = (
            next(char for char in pattern if char in _ALPHABETS) * extra_chars + pattern
        )
        return "".join(
            pick(_ALPHABETS[char]) if char in _ALPHABETS else char for char in padded
        )

    match kind, template.split(" "):
        case "given_name", [script, gender]:
            return names.given_name(script, gender, attempt, pick)
        case "family_name", [script, _]:
            return names.family_name(script, attempt, pick)
        case "ip", _ if ":" in template or extra_chars > 1:
            return str(
                ipaddress.IPv6Address(
                    f"2001:db8:{fill_template(':'.join(['ffff'] * 6))[extra_chars:]}"
                )
            )
        case "ip", _:
            octet_ranges = (
                range(256) if extra_chars else _OCTETS[len(octet)]
                for octet in template.split(".")
            )
            return ".".join(str(pick(octet_range)) for octet_range in octet_ranges)
        case "card", _:
            digits = fill_template(template[:-1])
            return f"{digits}{-luhn_remainder(digits + '0') % 10}"
        case "iban", _:
            account = fill_template(template[4:])
            return f"{template[:2]}{98 - iban_remainder(template[:4] + account):02}{account}"
    return fill_template(template)


def match_formatting(original: str, kind: str, surrogate: str) -> str:
    """Apply the original mention's case and separators to a surrogate."""
    if kind.endswith("name"):
        return surrogate.upper() if original.isupper() else surrogate.title()
    if kind in ("ip", "secret"):
        return surrogate
    positions = [
        i for i, char in enumerate(original) if kind == "email" or char.isalnum()
    ]
    chars = list(original)
    extra_chars = len(surrogate) - len(positions)
    for i, char in zip(positions, surrogate[extra_chars:]):
        chars[i] = char.upper() if original[i].isupper() else char
    return surrogate[:extra_chars] + "".join(chars)


def _get_alphabet(sign: str) -> str:
    if not sign.isalpha():
        return "0" if sign.isalnum() else sign
    first_letter = _LETTER_RANGES.get(names.detect_script(sign), "az")[0]
    return first_letter.upper() if sign.isupper() else first_letter


def _make_keyed_picker(key: bytes, context: str) -> names.ChoiceFn:
    """Return a deterministic choice function that is unpredictable without the key."""
    seed = hmac.digest(key, context.encode(), "sha256")
    counter = count()

    def pick(choices: Sequence[Item]) -> Item:
        digest = hashlib.blake2b(
            str(next(counter)).encode(), digest_size=8, key=seed
        ).digest()
        return choices[int.from_bytes(digest) % len(choices)]

    return pick

"""Detect personally identifiable information (PII) and secrets in text."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

from foldspar.llm import person_names as names

_SECRET_NAME_PATTERN = "(?i:password|passwd|secret|token|(?:api|access|secret)[_-]?key)"
# Each named group captures the span to replace; top-level domains and country codes are preserved.
_PATTERNS = (
    r"(?<![\w.%+-])(?P<email>[\w.%+-]++@[\w-]++(?:\.[\w-]++)*)\.\p{L}{2,}",
    r"\b(?:AKIA|ASIA)(?P<secret>[0-9A-Z]{16})\b",
    r"\b(?:gh[opsu]_|sk-|xox[abp]-)(?=[\w-]{0,99}[0-9])(?P<secret>[\w-]{20,}+)",
    r"(?<![\w-])eyJ(?P<secret>[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+)",
    r"://[\w.%-]*+:(?P<secret>[^\s/@]++)(?=@)",
    _SECRET_NAME_PATTERN + r"[\"']? ?[=:] ?[\"'](?P<secret>[^\s\"']{6,}+)",
    _SECRET_NAME_PATTERN + r"(?:=|(?: =|:) ?(?=\S{0,99}[0-9]))(?P<secret>\w\S{5,}+)",
    r"\b(?P<iban>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b",
    r"(?<![\w+])\+(?:[0-9]{1,3}[ .-]|[17]|[2-9][0-9])"
    r"(?P<phone>(?:\([0-9]{1,4}\) ?)?[0-9]{1,12}"
    r"(?:[ .-][0-9]{2,8}(?![0-9]|(?:\.[0-9]+){3})){0,4})(?!\w)",
    r"(?<![\w-]|[0-9]\.)(?:1-)?"
    r"(?P<phone>(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4})(?!\w)",
    r"(?<![\w-]|[0-9][ .])(?P<phone>[0-9]{3} [0-9]{3} [0-9]{4})(?!\w| [0-9])",
    r"\b(?i:t[eé]l|telefon|phone|fax)\.?:? "
    r"0(?P<phone>[0-9]{1,4}[ /-]?[0-9]{6,8}|[0-9](?:[ .][0-9]{2}){4})(?!\w)",
    r"(?<![\w-])(?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])",
    r"(?<!\w|[0-9]\.)(?P<ip>[0-9]{1,3}(?:\.[0-9]{1,3}){3})(?!\w|\.[0-9])",
    r"(?<![\w:])(?P<ip>[0-9a-fA-F]{4}(?::[0-9a-fA-F]{0,4}){2,7})(?![\w:])",
    r"(?<!\w|[0-9]\.)"
    r"(?P<card>[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4} [0-9]{6} [0-9]{5})(?!\w)",
)
_STRUCTURED_RE = regex.compile("|".join(_PATTERNS))
_PRIVATE_KEY_RE = re.compile(r"PRIVATE KEY-----\s++([A-Za-z0-9+/=\s]++)-----END")
# Every structured entity contains one of these characters, and only private keys span lines.
_TRIGGER_PATTERN = "[0-9@=:]"
_TRIGGER_LINE_RE = re.compile(f"{_TRIGGER_PATTERN}.*")

_NAME_WORD_PATTERN = r"(?:O'|Mc)?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?"
_PERSON_RE = regex.compile(
    rf"\b(?:(?P<title>\L<titles>)\.? (?:(?P<given>{_NAME_WORD_PATTERN}) (?:(?P<given>\L<given>) )?)?"
    r"|(?:(?P<given>\L<given>) ){1,2})"
    rf"(?:\p{{Lu}}\. )?(?:\L<particles> ){{0,2}}(?!\L<titles>\b)(?P<family>{_NAME_WORD_PATTERN})\b"
    rf"|(?P<family>[{names.HAN_FAMILY_NAMES}])"
    r"(?P<given>\p{Han}{1,2})?(?P<title>\L<han_titles>)",
    titles=list(names.TITLES),
    given=list(names.GENDER_OF),
    particles=names.PARTICLES,
    han_titles=list(names.HAN_TITLES),
)
_NAME_TRIGGER_PATTERN = "|".join([*names.GENDER_OF, *names.TITLES, *names.HAN_TITLES])
_CAPITALISED_RE = regex.compile(rf"\b(?:{_NAME_WORD_PATTERN}|\p{{Lu}}{{2,}}+)\b")


class Mention(NamedTuple):
    """An entity span. Mentions with the same ``kind`` and ``value`` refer to the same entity."""

    start: int
    stop: int
    kind: str
    value: str
    gender: str = names.UNKNOWN


def find_mentions(texts: pa.Array) -> Iterator[list[Mention]]:
    """Yield each text's mentions in order. On overlap, keep the earliest, then the longest."""
    triggers = _TRIGGER_PATTERN, _NAME_TRIGGER_PATTERN
    trigger_flags = (
        pc.match_substring_regex(texts, pattern).to_pylist() for pattern in triggers
    )
    for text, may_have_structured, may_have_names in zip(texts, *trigger_flags):
        mentions = (
            list(_find_structured_mentions(text.as_py())) if may_have_structured else []
        )
        mentions += _find_person_mentions(text.as_py()) if may_have_names else []
        non_overlapping = []
        for mention in sorted(mentions, key=lambda m: (m.start, -m.stop)):
            if not non_overlapping or mention.start >= non_overlapping[-1].stop:
                non_overlapping.append(mention)
        yield non_overlapping


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a card number with a valid check digit."""
    values = [int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return sum(value // 10 + value for value in values) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for an IBAN with valid check digits."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _find_structured_mentions(text: str) -> Iterator[Mention]:
    for key_match in _PRIVATE_KEY_RE.finditer(text):
        if value := _value("secret", key_match[1]):
            yield Mention(*key_match.span(1), "secret", value)
    for trigger in _TRIGGER_LINE_RE.finditer(text):
        for match in _STRUCTURED_RE.finditer(
            text, text.rfind("\n", 0, trigger.start()) + 1, trigger.end()
        ):
            kind = next(kind for kind, capture in match.groupdict().items() if capture)
            if value := _value(kind, match[kind]):
                yield Mention(*match.span(kind), kind, value)


def _value(kind: str, raw: str) -> str | None:
    """Return the entity's canonical value, or ``None`` if the match fails validation."""
    alnum = "".join(filter(str.isalnum, raw))
    match kind:
        case "email":
            return "".join(char.lower()[0] for char in raw) if alnum else None
        case "secret":
            return raw if alnum else None
        case "iban":
            return alnum if iban_remainder(alnum) == 1 else None
        case "card":
            return alnum if len(alnum) == 16 or not luhn_remainder(alnum) else None
        case "ip":
            return _normalise_ip_address(raw)
    return alnum if len(alnum) >= 7 else None


def _normalise_ip_address(raw: str) -> str | None:
    try:
        return str(ipaddress.ip_address(re.sub(r"\b0+(?=[0-9])", "", raw)))
    except ValueError:
        return None


def _find_person_mentions(text: str) -> list[Mention]:
    """Find names marked by a title or common given name, and other occurrences of their parts."""
    mentions, mentions_by_value = [], {}
    for match in _PERSON_RE.finditer(text):
        if match["family"] in match.captures("given"):
            continue
        title_gender = (names.TITLES | names.HAN_TITLES).get(
            match["title"], names.UNKNOWN
        )
        for given, span in zip(match.captures("given"), match.spans("given")):
            if given not in names.TITLES:
                gender = names.GENDER_OF.get(given, title_gender)
                mentions.append(Mention(*span, "given_name", given.lower(), gender))
        mentions.append(_family_name_mention(match["family"], match.start("family")))
    for mention in mentions:
        mentions_by_value.setdefault(mention.value, mention)
    for word in _CAPITALISED_RE.finditer(text) if mentions_by_value else ():
        candidate = _family_name_mention(word[0], word.start())
        if known := mentions_by_value.get(word[0].lower()):
            mentions.append(known._replace(start=word.start(), stop=word.end()))
        elif (
            candidate.value in mentions_by_value
            and mentions_by_value[candidate.value].kind == candidate.kind
        ):
            mentions.append(candidate)
    return mentions


def _family_name_mention(word: str, start: int) -> Mention:
    """Build a mention that excludes any Slavic feminine suffix, so both forms share a surrogate."""
    lowered = word.lower()
    if lowered.endswith("а") and lowered[:-1].endswith(names.SLAVIC_ENDINGS):
        return Mention(start, start + len(word) - 1, "family_name", lowered[:-1])
    return Mention(start, start + len(word), "family_name", lowered)

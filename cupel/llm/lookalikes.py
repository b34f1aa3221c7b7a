"""Generate keyed surrogate values for PII entities and format them like the original mentions."""

import hmac
import string
import unicodedata
from collections.abc import Iterator, Sequence
from ipaddress import IPv6Address
from itertools import count

import regex

from cupel.llm.entities import GIVEN_NAMES, iban_check_digits, luhn_check_digit

# After this many collisions, assume the format's values are nearly exhausted and add a character.
ATTEMPTS_PER_FORMAT = 3

# Classes of interchangeable letters: the vowels and consonants of Latin, Cyrillic and Greek.
LETTER_CLASSES = (
    *("aeiou", "bcdfghjklmnpqrstvwxyz"),
    *("аеиоуыэюя", "бвгджзклмнпрстфхцчшщ"),
    *("αεηιουω", "βγδζθκλμνξπρστφχψ"),
)
KEY_PREFIX_PATTERN = regex.compile(r"(?:AKIA|ASIA|gh[opsu]_)?")
OCTETS_BY_LENGTH = {1: range(1, 10), 2: range(10, 100), 3: range(100, 256)}


class KeyedRandom:
    """Deterministic HMAC-based random generator, unpredictable without the secret key."""

    def __init__(self, key: bytes, context: str):
        self._numbers = self._stream(key, context)

    def pick(self, options: Sequence):
        return options[next(self._numbers) % len(options)]

    def spell(self, alphabet: str, length: int) -> str:
        return "".join(self.pick(alphabet) for _ in range(length))

    @staticmethod
    def _stream(key: bytes, context: str) -> Iterator[int]:
        seed = hmac.digest(key, context.encode(), "sha256")
        for counter in count():
            digest = hmac.digest(seed, counter.to_bytes(8), "sha512")
            yield from (
                int.from_bytes(digest[i : i + 4]) for i in range(0, len(digest), 4)
            )


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a value of the same kind, gender, script and format, reseeding per ``attempt``."""
    rng = KeyedRandom(key, f"{kind} {attempt} {value}")
    extra_length = attempt // ATTEMPTS_PER_FORMAT
    match kind:
        case "female_name" | "male_name":
            return _generate_given_name(key, kind, value, attempt, rng)
        case "name":
            return _randomize_characters(value + value[-1].lower() * extra_length, rng)
        case "email":
            # Seed the domain independently of the mailbox, so addresses sharing a domain still do.
            mailbox, _, domain = value.rpartition("@")
            *labels, tld = domain.split(".")
            new_labels = [
                _randomize_characters(label, KeyedRandom(key, f"domain {label}"))
                for label in labels
            ]
            return f"{_randomize_characters(mailbox + '0' * extra_length, rng)}@{'.'.join([*new_labels, tld])}"
        case "phone":
            country_code = (
                value[: 2 if value[1] in "17" else 3] if value[0] == "+" else ""
            )
            suffix = rng.spell(
                string.digits, len(value) - len(country_code) - 1 + extra_length
            )
            return country_code + rng.pick("23456789") + suffix
        case "card":
            digits = value[:2] + rng.spell(string.digits, len(value) - 3 + extra_length)
            return digits + luhn_check_digit(digits)
        case "iban":
            account = _randomize_characters(value[4:] + "0" * extra_length, rng)
            return value[:2] + iban_check_digits(value[:2], account) + account
        case "ssn":
            area, group, serial = (
                rng.pick(range(1, end)) for end in (666, 100, 10_000)
            )
            return f"{area:03d}{group:02d}{serial:04d}{rng.spell(string.digits, extra_length)}"
        case "ip":
            return _generate_ip_address(value, extra_length, rng)
    if all(character in "0123456789abcdef" for character in value):
        return rng.spell("0123456789abcdef", len(value) + extra_length)
    prefix = KEY_PREFIX_PATTERN.match(value)[0]
    return prefix + _randomize_characters(
        value[len(prefix) :] + "0" * extra_length, rng
    )


def match_formatting(mention: str, kind: str, value: str, surrogate: str) -> str:
    """Apply the separators and casing of the original ``mention`` of ``value`` to ``surrogate``."""
    if kind in ("phone", "card", "iban", "ssn"):
        positions = [
            i for i, char in enumerate(mention) if char.isalnum() or char == "+"
        ]
        replacements = dict(zip(positions[-len(value) :], surrogate))
        formatted = "".join(replacements.get(i, char) for i, char in enumerate(mention))
        return formatted + surrogate[len(value) :]
    if kind == "email" and len(mention) == len(surrogate):
        return "".join(
            new.upper() if old.isupper() else new
            for old, new in zip(mention, surrogate)
        )
    return surrogate


def _generate_given_name(
    key: bytes, kind: str, name: str, attempt: int, rng: KeyedRandom
) -> str:
    """Pick a listed name of the same gender and script, or a hyphenated name after a collision."""
    pools = [
        pool
        for pool in GIVEN_NAMES[kind]
        if _get_unicode_script(pool[0][0]) == _get_unicode_script(name[0])
    ]
    if not pools:
        return _randomize_characters(name + name[-1] * attempt, rng)
    if attempt == 0 and name in pools[0]:
        # Map listed names through a keyed cyclic permutation, so no two of them collide.
        cycle = sorted(
            pools[0], key=lambda entry: hmac.digest(key, entry.encode(), "sha256")
        )
        return cycle[cycle.index(name) - 1]
    return "-".join(rng.pick(pools[0]) for _ in range(1 + (attempt + 1) // 2))


def _generate_ip_address(value: str, fallback_level: int, rng: KeyedRandom) -> str:
    """Generate an address with the same part lengths, falling back to any IPv4, then any IPv6."""
    if ":" not in value and fallback_level < 2:
        octet_ranges = (
            range(256) if fallback_level else OCTETS_BY_LENGTH[len(part)]
            for part in value.split(".")
        )
        return ".".join(str(rng.pick(octets)) for octets in octet_ranges)
    lengths = [4] * 8 if fallback_level else map(len, value.split(":"))
    groups = (
        f"{rng.pick(range(16 ** (n - 1), 16**n)):x}" if n else "" for n in lengths
    )
    return str(IPv6Address(":".join(groups)))


def _randomize_characters(text: str, rng: KeyedRandom) -> str:
    """Randomize digits and letters, preserving script, case and digit/vowel/consonant class."""
    return "".join(
        rng.pick(_get_same_class_characters(character)) for character in text
    )


def _get_same_class_characters(character: str) -> Sequence[str]:
    if not character.isalnum():
        return character
    if character in string.digits:
        return string.digits
    base_letter = unicodedata.normalize("NFD", character.casefold())[0]
    for letters in LETTER_CLASSES:
        if base_letter in letters:
            return letters.upper() if character.isupper() else letters
    block_start = ord(character) // 128 * 128
    char_class = _get_unicode_script(character), unicodedata.category(character)
    candidates = map(chr, range(block_start, block_start + 128))
    return [
        char
        for char in candidates
        if (_get_unicode_script(char), unicodedata.category(char)) == char_class
    ]


def _get_unicode_script(character: str) -> str:
    return unicodedata.name(character, "").partition(" ")[0]

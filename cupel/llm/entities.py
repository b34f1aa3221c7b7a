"""Detection of personally identifiable information (PII) and credentials in text."""

import ipaddress
from collections.abc import Iterator
from typing import NamedTuple

import regex

# Common given names by gender, one list each for the Latin, Cyrillic and Greek scripts.
GIVEN_NAMES = {
    "female_name": [
        "Alice Amélie Barbara Brigitte Carmen Claudia Elizabeth Emily Emma Fatima Giulia Isabel "
        "Jane Jennifer Jessica Julia Katharina Laura Linda Lucía Margaret Maria Marie Mary Monika "
        "Olivia Patricia Priya Sarah Sofia Susan Ursula".split(),
        "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
        "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία".split(),
    ],
    "male_name": [
        "Ahmed Andreas Antonio Carlos Charles Daniel David François Giovanni Hans Jacques James "
        "Javier John Joseph José Juan Jürgen Klaus Luis Manuel Michael Miguel Paul Peter Pierre "
        "Rahul Richard Robert Thomas William Wolfgang".split(),
        "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
        "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης Χρήστος".split(),
    ],
}

# Honorifics, keyed by the entity kind of the given name that follows them.
TITLES = {
    "female_name": [
        "Frau",
        "Madame",
        "Miss",
        "Mme",
        "Mrs.",
        "Ms.",
        "Señora",
        "Sra.",
        "госпожа",
    ],
    "male_name": ["Herr", "Monsieur", "Mr.", "Señor", "Sr.", "господин"],
    "name": ["Dr.", "Prof."],
}

# Gendered suffixes of Slavic and Greek surnames. The suffix is preserved and the stem is replaced.
GENDER_SUFFIX_PATTERN = regex.compile(
    r"(?<=..)(?:[оеё]ва?|ина?|ск(?:ий|ая)|sk[ia]|ova?|όπουλος|οπούλου)$"
)

# Earlier kinds take precedence when matches start at the same position.
IDENTIFIER_PATTERNS_BY_KIND = {
    "secret": r"\b(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[opsu]_[A-Za-z0-9]{36})\b"
    r"""|(?<=(?i:password|passwd|secret|token|api[_-]?key)["']? ?[:=] ?["']?)[^\s"',;]{8,}""",
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,8}\p{L}{2,24}\b",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "card": r"(?<![\w.])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4,6}){2,3})\b",
    "ssn": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "ip": r"(?<![\w.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?\w)"
    r"|(?<![\w:])[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){1,7}(?![\w:])",
    "phone": r"(?<![\w+])(?:\+[0-9]{1,3}(?: ?\([0-9]{1,4}\))?(?:[ .-]?[0-9]{1,4}){2,5}"
    r"|(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4})\b",
}
IDENTIFIER_PATTERN = regex.compile(
    "|".join(
        f"(?P<{kind}>{pattern})"
        for kind, pattern in IDENTIFIER_PATTERNS_BY_KIND.items()
    )
)

KIND_BY_NAME = {
    name: kind
    for kind, name_lists in GIVEN_NAMES.items()
    for names in name_lists
    for name in names
}
KIND_BY_TITLE = {title: kind for kind, titles in TITLES.items() for title in titles}

NAME_WORD_PATTERN = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}+"
NAME_PREFIX_PATTERN = "|".join([*KIND_BY_NAME, *KIND_BY_TITLE]).replace(".", r"\.")
FULL_NAME_PATTERN = regex.compile(
    rf"\b(?P<opener>{NAME_PREFIX_PATTERN})(?= )(?:[ -](?P<part>{NAME_WORD_PATTERN})\b){{1,2}}"
)
SINGLE_NAME_PATTERN = regex.compile(rf"\b{NAME_WORD_PATTERN}\b")

# Every mention is on a line matching this pattern, so RE2 can quickly filter out the other lines.
PII_PREFILTER_PATTERN = (
    rf"[0-9@:=]|AKIA|ASIA|gh[opsu]_|(?:{NAME_PREFIX_PATTERN}) \p{{Lu}}"
)
IDENTIFIER_PREFILTER_PATTERN = regex.compile(r"[0-9@:=_]|AKIA|ASIA")


class Mention(NamedTuple):
    """A character span and the entity it refers to. Mentions of one entity share a ``value``."""

    start: int
    stop: int
    kind: str
    value: str


def find_mentions(text: str) -> list[Mention]:
    """Return the non-overlapping mentions in ``text``, ordered by position."""
    mentions, last_stop = [], 0
    for mention in sorted(
        [*_find_identifiers(text), *_names(text)], key=lambda m: (m.start, -m.stop)
    ):
        if mention.start >= last_stop:
            mentions.append(mention)
            last_stop = mention.stop
    return mentions


def luhn_check_digit(digits: str) -> str:
    """Compute the Luhn check digit to append to a partial card number."""
    values = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(digits)))
    return str(-sum(value // 10 + value % 10 for value in values) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two check digits of an IBAN."""
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02d}"


def _find_identifiers(text: str) -> Iterator[Mention]:
    line_end = 0
    while prefilter_match := IDENTIFIER_PREFILTER_PATTERN.search(text, line_end):
        line_start = text.rfind("\n", 0, prefilter_match.start()) + 1
        line_end = text.find("\n", prefilter_match.end()) % (len(text) + 1)
        for match in IDENTIFIER_PATTERN.finditer(text, line_start, line_end):
            if value := _canonicalize(match.lastgroup, match[0]):
                yield Mention(*match.span(), match.lastgroup, value)


def _canonicalize(kind: str, raw_value: str) -> str | None:
    """Return the canonical form of a matched entity, or None if it fails validation."""
    alnum = "".join(filter(str.isalnum, raw_value))
    match kind:
        case "email":
            return raw_value.lower()
        case "iban":
            return (
                alnum if iban_check_digits(alnum[:2], alnum[4:]) == alnum[2:4] else None
            )
        case "card":
            return alnum if _is_card_number(alnum) else None
        case "phone":
            is_national = raw_value[0] != "+" or (alnum[0] == "1" and len(alnum) == 11)
            return (
                None if len(alnum) < 8 else alnum[-10:] if is_national else f"+{alnum}"
            )
        case "ip":
            try:
                return str(ipaddress.ip_address(raw_value))
            except ValueError:
                return None
        case "ssn":
            return alnum
    return raw_value if alnum else None


def _is_card_number(digits: str) -> bool:
    """Check whether ``digits`` looks like a card number.

    16-digit numbers skip the Luhn check, since a mistyped number still exposes the card.
    """
    is_plausible = 13 <= len(digits) <= 19 and digits[0] in "23456"
    return is_plausible and (
        len(digits) == 16 or luhn_check_digit(digits[:-1]) == digits[-1]
    )


def _names(text: str) -> Iterator[Mention]:
    """Yield a mention for each word of a full name and for its other occurrences in the text."""
    kind_by_word = {}
    for match in FULL_NAME_PATTERN.finditer(text):
        prefix = match["opener"]
        parts = match.captures("part")
        if prefix == parts[0]:
            continue
        if prefix in KIND_BY_NAME:
            kind_by_word[prefix] = KIND_BY_NAME[prefix]
        elif len(parts) == 2 and "-" not in match[0]:
            kind_by_word.setdefault(
                parts[0], KIND_BY_NAME.get(parts[0], KIND_BY_TITLE[prefix])
            )
        for part in parts:
            kind_by_word.setdefault(part, KIND_BY_NAME.get(part, "name"))
    for word_match in SINGLE_NAME_PATTERN.finditer(text) if kind_by_word else ():
        if kind := kind_by_word.get(word_match[0]):
            value = (
                GENDER_SUFFIX_PATTERN.sub("", word_match[0])
                if kind == "name"
                else word_match[0]
            )
            yield Mention(
                word_match.start(), word_match.start() + len(value), kind, value
            )

"""Personal data and secrets replaced by keyed stand-ins of the same kind.

Each entity is a number in the space of all values of its form, and a secret key
picks one cycle through that space; the stand-in is the next value on the cycle.
So an entity has the same stand-in everywhere, different entities of a form never
share one, and none keeps its own value. Forms are kept: digits stay digits,
letters keep case, script and their being vowels, and check digits are right.
Numbers with a wrong check digit are no card or account numbers and stay.

Names are found after a title or by a common given name. Every word of a name has
its own stand-in: a common one gets another of the same gender, any other keeps its
ending. Words found in a name are replaced wherever else the document has them.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_left
from functools import lru_cache
from ipaddress import IPv6Address

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TITLES = "Mr|Mrs|Ms|Miss|Mister|Dr|Prof|Doktor|Professor|Doctor|Herr|Frau|Monsieur|Madame|Mme|Mlle|Señor|Señora|Sr|Sra|Srta|Signor|Signora|господин|госпожа|κύριος|κυρία"

#: Offices that follow a title in place of a name.
_OFFICES = "President|Chairman|Chairwoman|Speaker|Secretary|Minister|Ambassador|Justice|Mayor|Director|Commissioner|Präsident|Präsidentin|Minister|Ministerin|Kanzler|Kanzlerin|Doktor|Professor|Président|Présidente|Ministre|Presidente|Presidenta|Ministro|Ministra"

#: Common given names, women's and men's, and family names: a stand-in comes from the same list.
FEMALE = """Alice Amelia Andrea Angela Anna Anne Barbara Beatrice Birgit Camille Carla Carmen Caroline Catherine Charlotte Chloe Christine
Clara Claudia Cristina Daniela Deborah Diana Elena Elisabeth Elizabeth Ella Emily Emma Erika Eva Fiona Franziska Gabriela Hannah Heidi
Helen Helena Ingrid Irene Isabel Isabella Jennifer Jessica Johanna Julia Juliette Karen Katharina Kathleen Laura Lena Linda Lisa Lucia
Lucy Manon Margaret Maria Marie Marta Martina Mary Megan Michelle Monika Natalie Nicole Nina Olivia Patricia Paula Petra Rachel Rebecca
Renate Sabine Sandra Sarah Silvia Simone Sofia Sophie Stephanie Susan Teresa Theresa Ursula Valerie Vanessa Victoria Yvonne""".split()
MALE = """Adam Adrian Alan Albert Alberto Alejandro Alexander Andreas Andrew Anthony Antoine Antonio Arthur Benjamin Bernd Brian Carlos
Charles Christian Christopher Daniel David Dennis Diego Dieter Dominik Edward Eric Fabian Felix Fernando Francisco Franz Frederic Gerhard
George Guillaume Hans Heinrich Henry Hugo Ignacio Jacob Jacques James Javier Jean Jens John Jonathan Jorge Joseph Juan Julien Jürgen Karl
Kenneth Kevin Klaus Lars Laurent Lorenzo Louis Luis Manuel Markus Martin Matthew Matthias Michael Miguel Nicholas Nicolas Oliver Pablo
Patrick Paul Pedro Peter Philipp Pierre Rafael Raymond Richard Robert Roger Samuel Sebastian Stefan Stephen Thomas Tobias Vincent Walter William Wolfgang""".split()
FAMILY = """Adams Alvarez Anderson Bailey Baker Bauer Becker Bennett Bernard Blanc Brooks Brown Campbell Carter Castillo Clark Collins Cooper
Davis Diaz Dubois Dupont Durand Edwards Evans Fernandez Fischer Fontaine Foster Garcia Garnier Gomez Gonzalez Graham Gray Green Griffin
Hall Harris Hernandez Hill Hoffmann Howard Hughes Jackson Jenkins Johnson Jones Keller Kelly Klein Koch Kaiser Lambert Lange Lefebvre
Leroy Lewis Lopez Martinez Mercier Meyer Miller Mitchell Moore Morales Moreau Morgan Morris Müller Murphy Nelson Neumann Ortega Parker
Perez Peterson Phillips Powell Ramirez Reed Richter Rivera Roberts Robinson Rodriguez Romero Rousseau Russell Sanchez Schmidt Schneider
Schröder Schulz Scott Simmons Smith Stewart Sullivan Taylor Thompson Torres Turner Wagner Walker Ward Watson Weber White Williams Wilson Wright Zimmermann""".split()
NAMES = {name: group for group in (FEMALE, MALE, FAMILY) for name in group}
GIVEN = frozenset([*FEMALE, *MALE])

#: Small words inside names, which keep their place before a capital letter.
_PARTICLES = "von|van|zu|zur|vom|de|der|den|del|della|di|da|do|dos|du|la|le|el|al|bin|ibn|ben"
_SMALL = "".join(map(chr, filter(lambda code: chr(code).islower(), range(0x10000))))
#: A name's word starts with a capital, or with any letter of a script without capitals.
_PART = rf"(?:(?:{_PARTICLES})[ ])*(?![{_SMALL}])[^\W\d_]+(?:['’](?![{_SMALL}])[^\W\d_]+)*"

#: Phone numbers without a country's "+": with an area code in brackets, as 3, 3 and 4 digits, or
#: from a leading zero on. Years in brackets, dates and numbers without separators are none.
_NATIONAL = r"""(?:
        (?:1[ .-])?\((?!(?:19|20)\d\d\))\d{2,5}\)[ .-]?(?=(?:[ .-]?\d){5,10}(?!\d))\d{2,8}(?:[ .-]\d{2,5}){0,3}
        |(?:1[ .-])?[2-9]\d\d[ .-][2-9]\d\d[ .-]\d{4}
        |(?!\d\d?[ ./-]\d\d?[ ./-](?:19|20)\d\d(?!\d)|\d+[ ]\d{4}-\d\d-\d\d)(?=(?:[ ./-]?\d){9,14}(?!\d))0\d{1,4}(?:[ ./-]\d{2,8}){1,5}
    )"""

#: What counts as an entity. Each kind's value is the group of the same name.
ENTITIES = re.compile(
    r"""(?P<email>(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,})
    |(?P<phone>(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\w)
        |(?<![\w.,/+-])"""
    + _NATIONAL
    + r"""(?![\w:]|[.,/-]\d))
    |(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d))
    |(?P<ipv6>(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:]))
    |(?P<card>(?<![\w.])(?:\d{13,19}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{1,7}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\w))
    |(?P<iban>\b[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?\b)
    |(?<![\w-])(?:AKIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k[-_](?:live_|test_|proj-)?)(?P<key>[A-Za-z0-9_-]{16,})
    |(?i:\b(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)["']?\s*[:=]\s*["']?)(?P<secret>(?=[A-Za-z+/_-]*\d)[A-Za-z0-9+/_-]{8,})
    |\b(?:"""
    + _TITLES
    + rf""")\b\.?\s(?!(?:{_OFFICES})\b)(?P<name>{_PART}(?:(?:[ -]|(?<=\b[^\W\d_])\.[ ]?){_PART}){{0,2}})""",
    re.VERBOSE,
)

#: What may be a given name before another capital, and the rest of the name after it.
_FIRST = re.compile(r"\b[A-Z][a-zà-ÿ]+(?=[ ]\S)")
_REST = re.compile(rf"[ ](?:[A-Z]\.[ ])?{_PART}(?:-{_PART})?")
_VERSION = re.compile(r"(?:\b(?:version|release|build|section)|\bv)[.:]?\s*\Z", re.IGNORECASE)

WORD, PARTICLES = re.compile(r"[^\W\d_]+"), frozenset(_PARTICLES.split("|"))

#: Letters that may stand for one another, by script and sound.
ALPHABETS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "AEIOU",
    "BCDFGHJKLMNPQRSTVWXYZ",
    "àâäáãèéêëìíîïòóôöõùúûüœæ",
    "ÀÂÄÁÃÈÉÊËÌÍÎÏÒÓÔÖÕÙÚÛÜŒÆ",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "АЕИОУЭЮЯ",
    "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
    "ΑΕΗΙΟΥΩ",
    "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
)
_ALPHABET_OF = {letter: alphabet for alphabet in ALPHABETS for letter in alphabet}


@lru_cache(maxsize=None)
def _alphabet(letter: str) -> str | None:
    """The letters that may stand for ``letter``: of scripts not in ``ALPHABETS``, the like ones among its 128 neighbours in Unicode."""
    if letter in _ALPHABET_OF or not letter.isalpha():
        return _ALPHABET_OF.get(letter)
    start, kind = ord(letter) & ~127, unicodedata.category(letter)
    # letters whose capital is no single letter stay, since a name's case is put back afterwards
    like = [c for c in map(chr, range(start, start + 128)) if c not in _ALPHABET_OF and unicodedata.category(c) == kind and c in (c.upper().lower(), c.lower().upper())]
    return "".join(like) if letter in like else None


def _shuffled(value: int, size: int, key: bytes, back: bool = False) -> int:
    """A keyed permutation of the numbers below ``size``: a Feistel network, repeated until it lands there."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, half // 8 + 1
    while True:
        left, right = value >> half, value & mask
        for turn in range(7, -1, -1) if back else range(8):
            known = left if back else right
            noise = int.from_bytes(hashlib.blake2b(known.to_bytes(width), key=key, salt=bytes([turn]), digest_size=min(width, 64)).digest() * (width // 64 + 1)) & mask
            left, right = (right ^ noise, left) if back else (right, left ^ noise)
        value = left << half | right
        if value < size:
            return value


def next_on_cycle(value: int, size: int, key: bytes) -> int:
    """The value after ``value`` on the key's single cycle through all numbers below ``size``."""
    return _shuffled((_shuffled(value, size, key) + 1) % size, size, key, back=True) if size > 1 else value


#: Characters that are replaced as one number.
LONGEST_NUMBER = 256


def _replace(value: str, key: bytes, alphabets: list[str | None]) -> str:
    """Replace the characters that have an alphabet, as one number whose digits they are; long values piece by piece."""
    if len(value) > LONGEST_NUMBER:
        return "".join(_replace(value[k : k + LONGEST_NUMBER], key, alphabets[k : k + LONGEST_NUMBER]) for k in range(0, len(value), LONGEST_NUMBER))
    form = "".join(a[0] if a else c for a, c in zip(alphabets, value, strict=True))
    own = hashlib.blake2b(form.encode(), key=key, digest_size=32).digest()
    number, size = 0, 1
    for letter, alphabet in zip(value, alphabets, strict=True):
        if alphabet:
            number, size = number * len(alphabet) + alphabet.index(letter), size * len(alphabet)
    number, out = next_on_cycle(number, size, own), list(value)
    for place in range(len(value) - 1, -1, -1):
        if alphabet := alphabets[place]:
            number, digit = divmod(number, len(alphabet))
            out[place] = alphabet[digit]
    return "".join(out)


def _check_sum(digits: str) -> int:
    """The sum that card numbers make a multiple of ten: every second digit from the right counts double."""
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10


def _is_entity(kind: str, value: str, before: str) -> bool:
    """Whether a match is what it looks like: check digits are right, and a version is no address."""
    if kind == "card":
        digits = re.sub(r"\D", "", value)
        return digits[0] in "3456" and _check_sum(digits) == 0
    if kind == "iban":
        plain = value.replace(" ", "")
        return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    if kind == "ipv6":
        try:
            return IPv6Address(value) and len(re.findall("[0-9A-Fa-f]+", value)) > 2
        except ValueError:
            return False
    return kind != "ip" or not _VERSION.search(before)


def find_entities(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of the entities in ``text``, in order."""
    found = []
    for match in ENTITIES.finditer(text):
        kind, (start, end) = match.lastgroup, match.span(match.lastgroup)
        if _is_entity(kind, text[start:end], text[max(0, start - 12) : start]):
            found.append((kind, start, end))
    # a given name with another word of a name behind it needs no title
    for match in _FIRST.finditer(text):
        if match[0] in GIVEN and (rest := _REST.match(text, match.end())):
            place = bisect_left(found, match.start(), key=lambda entity: entity[2])
            if place == len(found) or found[place][1] >= rest.end():
                found.insert(place, ("name", match.start(), rest.end()))
    return found


def _other_word(word: str, key: bytes) -> str:
    """The stand-in of one word of a name, the same in capitals and small letters."""
    if (group := NAMES.get(word.capitalize())) and (word.isupper() or word[0].isupper()):
        other = group[next_on_cycle(group.index(word.capitalize()), len(group), key)]
        return other.upper() if word.isupper() else other
    other = _other_letters(word, key)
    while other.capitalize() in NAMES:
        other = _other_letters(other, key)  # names of the lists stand for one another only
    return other


def _other_letters(word: str, key: bytes) -> str:
    small = "".join(c.lower() if len(c.lower()) == 1 else c for c in word)
    alphabets = [_alphabet(letter) for letter in small]
    if len(word) > 3:
        alphabets[-1] = None
    return "".join(new.upper() if old.isupper() else new for old, new in zip(word, _replace(small, key, alphabets), strict=True))


def surrogate(kind: str, value: str, key: bytes) -> str:
    """The stand-in of an entity of one of the kinds in ``ENTITIES``."""
    if kind == "ip":
        number = next_on_cycle(int.from_bytes(bytes(map(int, value.split(".")))), 2**32, key)
        return ".".join(map(str, number.to_bytes(4)))
    if kind == "name":
        return WORD.sub(lambda word: word[0] if word[0] in PARTICLES else _other_word(word[0], key), value)
    if kind == "iban":
        plain = value.replace(" ", "")
        rest = _replace(plain[4:], key, [_alphabet(c) if c.isdigit() else None for c in plain[4:]])
        check = 98 - int("".join(str(int(c, 36)) for c in f"{rest}{plain[:2]}00")) % 97
        digits = iter(f"{plain[:2]}{check:02}{rest}")
        return "".join(c if c == " " else next(digits) for c in value)
    alphabets = [_alphabet(letter) for letter in value]
    if kind == "ipv6" or kind == "secret" and re.fullmatch("[0-9a-f]+|[0-9A-F]+", value):
        digits = "0123456789abcdef" if value == value.lower() else "0123456789ABCDEF"
        alphabets = [digits if c in digits else None for c in value]
    elif kind == "phone":
        start = re.match(r"\+\d{1,3}?(?=\D|\d{6})|1(?=\D)|\(?0*", value).end()
        alphabets[:start] = [None] * start
    elif kind == "email":
        alphabets[value.rindex(".") :] = [None] * (len(value) - value.rindex("."))
    elif kind == "card":
        digits = re.sub(r"\D", "", value)
        alphabets[-1] = None
        changed = _replace(value, key, alphabets)
        rest = re.sub(r"\D", "", changed)[:-1]
        return changed[:-1] + str((_check_sum(digits) - _check_sum(rest + "0")) % 10)
    return _replace(value, key, alphabets)


def mentions(names: list[str]) -> re.Pattern | None:
    """Finds the words of ``names`` wherever they stand alone, also in capitals; initials are left out."""
    words = {word for name in names for word in WORD.findall(name) if len(word) > 1 and word not in PARTICLES}
    forms = sorted({form for word in words for form in (word, word.upper(), word.capitalize())}, key=lambda form: (-len(form), form))
    # Chinese and Japanese put no spaces between words
    alone = [re.escape(form) if form[0] >= "\u2e80" else rf"(?<![^\W_]){re.escape(form)}(?![^\W_])" for form in forms]
    return re.compile("|".join(alone)) if alone else None


def replace_entities(documents: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``documents`` with entities in ``text`` replaced, and a column ``entities`` that counts them by kind.

    ``key`` is the secret that fixes all stand-ins; whoever holds it can undo them.
    A null text stays null and has no entities.
    """
    secret = hashlib.blake2b(key.encode(), digest_size=32).digest()

    @F.pandas_udf("text string, entities map<string, int>")
    def of(column: pd.Series) -> pd.DataFrame:
        stand_in = lru_cache(maxsize=100_000)(surrogate)

        def clean(value: str | None) -> tuple[str | None, dict[str, int]]:
            if value is None:
                return None, {}
            found: dict[str, int] = {}

            def change(kind: str, entity: str) -> str:
                found[kind] = found.get(kind, 0) + 1
                return stand_in(kind, entity, secret)

            entities = find_entities(value)
            named = mentions([value[start:end] for kind, start, end in entities if kind == "name"])
            out, done = [], 0
            for kind, start, end in [*entities, (None, len(value), len(value))]:
                between = value[done:start]
                out.append(named.sub(lambda m: change("name", m[0]), between) if named else between)
                out.append(change(kind, value[start:end]) if kind else "")
                done = end
            return "".join(out), found

        return pd.DataFrame([clean(value) for value in column], columns=["text", "entities"])

    # else a filter on the result would work it out twice
    return documents.withColumn("__cleaned", of.asNondeterministic()(text)).withColumns({text: F.col("__cleaned.text"), "entities": F.col("__cleaned.entities")}).drop("__cleaned")

"""Generate keyed surrogates that preserve an entity's kind, gender, script and format.

A surrogate depends only on the key, the entity and the attempt number. Without the key, the
original entity cannot be recovered by a dictionary attack.
"""

import hmac
import ipaddress
import string
import unicodedata
from random import Random
from typing import NamedTuple

from tillroll.llm import entities
from tillroll.llm.names import FEMALE_NAME, GIVEN_NAME, MALE_NAME, NAME_KINDS, SURNAME

# Number of collisions after which a format is widened to allow more possible surrogates.
_ATTEMPTS_PER_WIDTH = 6
# The address range reserved for documentation.
_IPV6_DOCUMENTATION_NETWORK = ipaddress.IPv6Network("2001:db8::/32")


class Script(NamedTuple):
    """A writing system's letters for building syllables, and its suffixes for each kind of name."""

    consonants: str
    vowels: str
    endings: dict[str, str]
    # Suffixes that identify a feminine surname, and the endings used to generate one.
    feminine: tuple[str, ...] = ()
    feminine_endings: str = ""


_SCRIPTS = {
    "LATIN": Script(
        "bcdfghklmnprstvz",
        "aeiou",
        {
            FEMALE_NAME: "lia na ra ssa tte line",
            MALE_NAME: "nio rt las mon dric vin",
            GIVEN_NAME: "ren ley ryn sey",
            SURNAME: "son ner ford man ton rez lli",
        },
    ),
    "CYRILLIC": Script(
        "бвгдзклмнпрстф",
        "аеиоу",
        {
            FEMALE_NAME: "лия на ра сия",
            MALE_NAME: "мир слав дим рий",
            GIVEN_NAME: "ня ша",
            SURNAME: "нов лев кин рский",
        },
        ("ва", "на", "ая"),
        "нова лева кина рская",
    ),
    "GREEK": Script(
        "βγδζθκλμνπρστφ",
        "αειο",
        {
            FEMALE_NAME: "λία νίκη ρίνα",
            MALE_NAME: "νός λής ρέας",
            GIVEN_NAME: "λί νί",
            SURNAME: "πούλος δάκης νίδης",
        },
        ("ου", "η", "ά", "α"),
        "πούλου δάκη νίδου",
    ),
}
# Common characters for each kind of Chinese name.
_CHINESE_CHARACTERS = {
    FEMALE_NAME: "婷芳娟丽莉萍玲燕霞雪梅兰慧颖倩琳",
    MALE_NAME: "刚强军勇杰涛斌峰磊鹏辉浩龙彪毅凯",
    GIVEN_NAME: "文宁晨安平嘉佳思雨子一清",
    SURNAME: "苏魏吕丁沈姚卢姜崔钟谭陆汪范廖贾",
}


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Return a surrogate for ``value`` in the same normalized form."""
    seed = f"{kind} {attempt} {value}".encode(errors="surrogateescape")
    rng = Random(hmac.digest(key, seed, "sha256"))
    extra_length = attempt // _ATTEMPTS_PER_WIDTH
    if kind in NAME_KINDS:
        if unicodedata.name(value[0], "").startswith("CJK"):
            return "".join(
                rng.choices(_CHINESE_CHARACTERS[kind], k=len(value) + extra_length)
            )
        return _generate_name(rng, kind, value, syllables=2 + attempt // 2)
    if kind == entities.EMAIL:
        return _generate_email(rng, key, value, extra_length)
    if kind == entities.IPV4:
        return ".".join(
            _generate_octet(rng, octet, extra_length) for octet in value.split(".")
        )
    if kind == entities.IPV6:
        return _IPV6_DOCUMENTATION_NETWORK[
            rng.randrange(_IPV6_DOCUMENTATION_NETWORK.num_addresses)
        ].compressed
    if kind == entities.CARD:
        # Keep the first digit (card network). The last preserves the Luhn remainder, valid or not.
        body = value[0] + _randomize_characters(rng, value[1:-1] + "0" * extra_length)
        checksum_delta = entities.luhn_remainder(value) - entities.luhn_remainder(
            f"{body}0"
        )
        return f"{body}{checksum_delta % 10}"
    if kind == entities.IBAN:
        country = value[:2]
        account = _randomize_characters(rng, value[4:] + "0" * extra_length).upper()
        return f"{country}{98 - entities.iban_remainder(f'{country}00{account}'):02}{account}"
    return rng.choice("2345678") + _randomize_characters(
        rng, value[1:] + "0" * extra_length
    )


def apply_original_format(
    original: str, kind: str, value: str, replacement: str
) -> str:
    """Format ``replacement`` with the case, spacing and prefix of ``original``.

    ``value`` is the normalized form of ``original``.
    """
    if kind in NAME_KINDS or kind in (entities.IPV4, entities.IPV6):
        return replacement.upper() if original.isupper() else replacement
    if kind == entities.EMAIL:
        pairs = zip(original.ljust(len(replacement)), replacement)
        return "".join(new.upper() if old.isupper() else new for old, new in pairs)
    characters = list(original)
    alnum_indices = [
        index for index, character in enumerate(original) if character.isalnum()
    ]
    for index, new in zip(alnum_indices[-len(value) :], replacement):
        characters[index] = new
    return "".join(characters) + replacement[len(value) :]


def _detect_script(letter: str) -> Script | None:
    return _SCRIPTS.get(unicodedata.name(letter, "").partition(" ")[0])


def _generate_name(rng: Random, kind: str, value: str, syllables: int) -> str:
    script = _detect_script(value[0])
    if script is None:
        return _randomize_characters(
            rng, value.lower() + value[-1] * (syllables - 2)
        ).capitalize()
    is_feminine = kind == SURNAME and value.endswith(script.feminine)
    endings = script.feminine_endings if is_feminine else script.endings[kind]
    letters = [script.consonants, script.vowels] * syllables
    return (
        "".join(map(rng.choice, letters)) + rng.choice(endings.split())
    ).capitalize()


def _generate_email(rng: Random, key: bytes, value: str, extra_length: int) -> str:
    """Generate a surrogate email address, mapping each domain consistently and keeping its TLD."""
    local_part, _, domain = value.rpartition("@")
    domain_prefix, _, tld = domain.rpartition(".")
    domain_rng = Random(hmac.digest(key, f"domain {domain}".encode(), "sha256"))
    return f"{_randomize_characters(rng, local_part + 'a' * extra_length)}@{_randomize_characters(domain_rng, domain_prefix)}.{tld}"


def _generate_octet(rng: Random, octet: str, extra_length: int) -> str:
    low, high = (
        (1, 254)
        if extra_length
        else (10 ** (len(octet) - 1), min(10 ** len(octet) - 1, 254))
    )
    return str(rng.randint(low, high))


def _randomize_characters(rng: Random, value: str) -> str:
    """Replace digits with random digits, and letters with random lowercase ones of their script."""

    def randomize_character(character: str) -> str:
        if character.isdigit():
            return rng.choice(string.digits)
        if not character.isalpha():
            return character
        if script := _detect_script(character):
            return rng.choice(script.consonants + script.vowels)
        block = map(chr, range(ord(character) & ~127, (ord(character) | 127) + 1))
        category = unicodedata.category(character)
        return rng.choice(
            [
                candidate
                for candidate in block
                if unicodedata.category(candidate) == category
            ]
        )

    return "".join(map(randomize_character, value))

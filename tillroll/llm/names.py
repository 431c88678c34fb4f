"""Detect person names in text using titles, introductory phrases and known given names.

Each name part is a separate entity, so "Ms Rivera" stays linked to "Maria Rivera-López".
Initials and particles such as "van" reveal little about a person and are not treated as entities.
"""

from collections.abc import Iterator

import regex

FEMALE_NAME = "female_name"
MALE_NAME = "male_name"
GIVEN_NAME = "given_name"
SURNAME = "surname"
NAME_KINDS = (FEMALE_NAME, MALE_NAME, GIVEN_NAME, SURNAME)

# Common given names that are not also common words, in Latin, Cyrillic and Greek script.
_FEMALE_NAMES = """
    Aisha Alice Amanda Angela Anna Barbara Camille Carmen Catherine Charlotte Claire Claudia Elena
    Elizabeth Emily Emma Fatima Giulia Hannah Helen Ingrid Isabel Isabelle Jane Jennifer Jessica
    Julia Karen Katharina Laura Linda Lisa Lucía Margaret Maria María Marie Mary Michelle Monika
    Nancy Nathalie Olivia Patricia Priya Rachel Rebecca Sabine Sandra Sarah Sofía Sophie Susan
    Ursula Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия
    Αικατερίνη Βασιλική Ελένη Μαρία Σοφία
""".split()
_MALE_NAMES = """
    Ahmed Alejandro Alexander Andreas Andrew Anthony Antonio Benjamin Brian Carlos Charles
    Christopher Daniel David Edward Francisco François George Giovanni Hans Henry Jacques James
    Javier John José Joseph Juan Jürgen Kevin Klaus Luis Manuel Matthew Michael Miguel Mohammed
    Nicolas Pablo Paul Peter Philippe Pierre Rahul Richard Robert Stefan Steven Thomas William
    Wolfgang Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей
    Γεώργιος Γιάννης Δημήτρης Κωνσταντίνος Νίκος
""".split()
GIVEN_NAMES = dict.fromkeys(_FEMALE_NAMES, FEMALE_NAME) | dict.fromkeys(
    _MALE_NAMES, MALE_NAME
)

# Maps each title to the kind of given name that follows it.
_TITLES = {
    **dict.fromkeys(
        "Mrs Ms Miss Frau Madame Mme Señora Sra Госпожа".split(), FEMALE_NAME
    ),
    **dict.fromkeys("Mr Herr Monsieur Señor Sr Господин".split(), MALE_NAME),
    **dict.fromkeys("Dr Prof Mx".split(), GIVEN_NAME),
}
# Particles that can prefix a surname.
_PARTICLES = "al bin da de del della den der di dos du la le ter van von zu".split()
# Context cues for names of any origin: a preceding introduction or a trailing email address.
_INTRODUCTION = "(?i:my name is|full name:|mein name ist|ich heiße|je m'appelle|me llamo|меня зовут)"
_MAILBOX = r'"? <[^\s<>@]+@'

# Common Chinese surnames, and the titles that follow a name.
_CHINESE_SURNAMES = (
    "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林罗郑梁宋唐韩冯邓曹彭萧董袁潘蒋蔡"
)
_CHINESE_TITLES = {
    "女士": FEMALE_NAME,
    "小姐": FEMALE_NAME,
    "先生": MALE_NAME,
    "教授": GIVEN_NAME,
}

# Cheap prefilter that matches part of every person's first mention.
PERSON_PREFILTER = "|".join(
    [
        *GIVEN_NAMES,
        *map(str.upper, GIVEN_NAMES),
        *[f"{title}[. \xa0]" for title in _TITLES],
        *_CHINESE_TITLES,
        _INTRODUCTION,
        _MAILBOX,
    ]
)

_SPACE = "[ \xa0]"
_PART = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:\p{Lu}\p{Ll}++)?"
_UPPERCASE_PART = r"(?:\p{Lu}['’])?\p{Lu}{2,}+"
_WORD = rf"(?!\L<titles>\b){_PART}(?:-{_PART})?\b"
_KNOWN_GIVEN_NAME = rf"(?:{_PART}-)?\L<given>(?:-{_PART})?\b"

_TITLE_PREFIX = (
    rf"(?:(?P<title>\L<titles>)\.?{_SPACE}){{1,3}}(?:(?P<given>{_WORD}){_SPACE})?"
)
_MIDDLE = rf"(?:(?:(?P<given>{_KNOWN_GIVEN_NAME})|(?:\p{{Lu}}\.){{1,3}}|\L<particles>){_SPACE}){{0,5}}"
_SURNAMES = (
    rf"(?P<surname>{_WORD})(?:{_SPACE}(?!{_KNOWN_GIVEN_NAME})(?P<surname>{_WORD}))?"
)
# Name boundaries are ambiguous in uppercase text, so match only isolated pairs of uppercase words.
_UPPERCASE_NAME = (
    rf"(?<!\p{{Lu}}{{2}}{_SPACE})(?P<given>\L<capitals>){_SPACE}(?P<surname>{_UPPERCASE_PART})\b"
    rf"(?!{_SPACE}\p{{Lu}}{{2}})"
)
_INTRODUCED_NAME = rf"(?<=\b{_INTRODUCTION}{_SPACE})(?P<given>{_WORD})(?:{_SPACE}{_MIDDLE}{_SURNAMES})?"
_EMAIL_HEADER_NAME = (
    rf'(?<=[:,]{_SPACE}"?)(?P<given>{_WORD}){_SPACE}{_MIDDLE}{_SURNAMES}(?={_MAILBOX})'
)
_PERSON = regex.compile(
    rf"\b(?=\p{{Lu}})(?:(?:{_TITLE_PREFIX}|(?P<given>{_KNOWN_GIVEN_NAME}){_SPACE}){_MIDDLE}{_SURNAMES}"
    rf"|(?P<given>{_KNOWN_GIVEN_NAME})|{_UPPERCASE_NAME}|{_INTRODUCED_NAME}|{_EMAIL_HEADER_NAME})",
    titles=list(_TITLES),
    given=list(GIVEN_NAMES),
    capitals=[name.upper() for name in GIVEN_NAMES],
    particles=_PARTICLES,
)
_NAME_PART = regex.compile(rf"\b(?:{_PART}|{_UPPERCASE_PART})\b")

_CHINESE_SURNAME = regex.compile(f"[{_CHINESE_SURNAMES}]")
_CHINESE_PERSON = regex.compile(
    rf"(?P<name>[{_CHINESE_SURNAMES}]\p{{Han}}{{0,2}}?)(?P<title>\L<titles>)",
    titles=list(_CHINESE_TITLES),
)


def find_names(text: str) -> Iterator[tuple[int, int, str, str]]:
    """Yield the start, end, kind and canonical spelling of every mention of a detected name."""
    yield from _find_space_delimited_names(text)
    if any(title in text for title in _CHINESE_TITLES):
        yield from _find_chinese_names(text)


def _find_space_delimited_names(text: str) -> Iterator[tuple[int, int, str, str]]:
    kind_by_name: dict[str, str] = {}
    for person_match in _PERSON.finditer(text):
        for part, kind in _classify_name_parts(person_match.capturesdict()):
            if kind_by_name.get(part, GIVEN_NAME) == GIVEN_NAME:
                kind_by_name[part] = kind
    canonical_names = {
        spelling: name for name in kind_by_name for spelling in (name.upper(), name)
    }
    for match in _NAME_PART.finditer(text) if kind_by_name else ():
        if name := canonical_names.get(match[0]):
            yield *match.span(), kind_by_name[name], name


def _classify_name_parts(captures: dict[str, list[str]]) -> Iterator[tuple[str, str]]:
    """Yield each name part and its kind, inferring unknown gender from titles or given names."""
    given_names, surnames = (
        [
            part.title() if part.isupper() else part
            for word in captures[group]
            for part in word.split("-")
        ]
        for group in ("given", "surname")
    )
    hints = [*map(_TITLES.get, captures["title"]), *map(GIVEN_NAMES.get, given_names)]
    gender = next(
        (hint for hint in hints if hint in (FEMALE_NAME, MALE_NAME)), GIVEN_NAME
    )
    yield from ((part, GIVEN_NAMES.get(part, gender)) for part in given_names)
    yield from ((part, GIVEN_NAMES.get(part, SURNAME)) for part in surnames)


def _find_chinese_names(text: str) -> Iterator[tuple[int, int, str, str]]:
    """Yield mentions of Chinese names.

    Name characters also occur in ordinary words, so a name must appear in full or before a title.
    """
    kind_by_name: dict[str, str] = {}
    titled_starts = set()
    for person_match in _CHINESE_PERSON.finditer(text):
        titled_starts.add(person_match.start())
        if len(person_match["name"]) > 1:
            kind_by_name.setdefault(
                person_match["name"], _CHINESE_TITLES[person_match["title"]]
            )
    for surname in _CHINESE_SURNAME.finditer(text):
        start = surname.start()
        name = next(
            filter(kind_by_name.get, (text[start : start + size] for size in (3, 2))),
            None,
        )
        if name or start in titled_starts:
            yield *surname.span(), SURNAME, surname[0]
        if name:
            yield surname.end(), start + len(name), kind_by_name[name], name[1:]

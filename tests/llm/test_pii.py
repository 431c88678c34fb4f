"""Test that PII surrogates preserve entity type, format and coreference, and never collide.

All people, addresses and numbers here are fictional test data.
"""

import re
import unicodedata

import pytest

from tests.llm.corpus import (
    colliding_columns_preserved,
    make_docs,
    make_docs_from_texts,
    make_edge_case_docs,
    make_edge_case_rows,
)
from tillroll.llm import entities, pii
from tillroll.llm.queries import pii_surrogates
from tillroll.llm.surrogates import apply_original_format, generate_surrogate
from tillroll.sources.raw import read_raw

SECRET_KEY = b"a key made up for the tests"


def extract_mentions(text: str) -> list[entities.Mention]:
    return [
        m for *_, mentions in entities.find_mentions([text.encode()]) for m in mentions
    ]


def shape(text: str) -> str:
    return " ".join(map(unicodedata.category, text))


def pseudonymize_texts(spark, texts: list[str]) -> list[str]:
    rows = pii.replace_pii(
        make_docs_from_texts(spark, texts).repartition(3), SECRET_KEY
    ).collect()
    return [row.text for row in sorted(rows)]


@pytest.mark.parametrize(
    ("written", "kind"),
    [
        ("Jo.Doe+7@mail.example.com", "email"),
        ("éenç.34@mail7.example.com", "email"),
        ("+1 (017) 555-7713", "phone"),
        ("212.555.0142", "phone"),
        ("+44 20 7946 0958", "phone"),
        ("06 12 34 56 78", "phone"),
        ("4111 1111 1111 1111", "card"),
        ("9807915762804490", "card"),
        ("DE89 3704 0044 0532 0130 00", "iban"),
        ("123-45-6789", "ssn"),
        ("203.0.113.25", "ipv4"),
    ],
)
def test_surrogates_preserve_identifier_type_and_format(written, kind):
    (mention,) = extract_mentions(f"see {written}.")
    assert (mention.start, mention.end, mention.kind) == (4, 4 + len(written), kind)
    surrogate = generate_surrogate(SECRET_KEY, kind, mention.value, 0)
    assert surrogate != generate_surrogate(b"another key", kind, mention.value, 0)
    formatted = apply_original_format(written, kind, mention.value, surrogate)
    assert formatted != written and shape(formatted) == shape(written)
    assert [(m.kind, m.value) for m in extract_mentions(formatted)] == [
        (kind, surrogate)
    ]


def test_detects_email_immediately_after_punctuation():
    assert extract_mentions("--jo@example.org") == [(2, 16, "email", "jo@example.org")]


@pytest.mark.parametrize(
    ("before", "written", "after"),
    [
        ("IBAN ", "BE68 5390 0754 7034", " BIC GEBABEBB"),
        ("pay ", "ES91 2100 0418 4502 0005 1332", " EUR 40"),
        ("", "BE68539007547034", " 2024"),
        ("order AB12 ", "4111 1111 1111 1111", " ok"),
        ("rang ", "+44 20 7946 0958", " 10 times"),
        ("rang ", "+44 20 7946 095810", " times"),
        ("电话", "212-555-0142", "请"),
        ("邮箱", "jo@example.org", "请联系"),
        ("write to ", "用户@例子.中国", " today"),
    ],
)
def test_identifier_span_excludes_surrounding_text(before, written, after):
    (mention,) = extract_mentions(written)
    span = len(before), len(before + written)
    assert extract_mentions(before + written + after) == [
        (*span, mention.kind, mention.value)
    ]


def test_card_surrogate_passes_luhn_check():
    assert (
        entities.luhn_remainder(
            generate_surrogate(SECRET_KEY, "card", "4111111111111111", 0)
        )
        == 0
    )


@pytest.mark.parametrize(
    "text",
    [
        "Version 2.0. of 2024-01-05 at 12:30:45, or 1.2.3.4.5 and 999.1.1.1",
        "pi is 3.1415926535897932, and ab1234567890123456cd is a checksum",
        "The Apache License, @handle, and 1700000000001 milliseconds",
        "serial 14111111111111111 ends like a card",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert extract_mentions(text) == []


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    latin, latin_with_titles, cyrillic, greek = pseudonymize_texts(
        spark,
        [
            "Maria Quill met Peter Quill and QUILL smiled",
            "Dr. Quill called Mrs Zelda Brandt and Zelda came",
            "Ольга Петрова и Иван Петров",
            "Ελένη Νικολάου",
        ],
    )
    maria, quill, _, peter, quill_repeat, _, quill_upper, _ = latin.split()
    _, quill_with_title, _, _, zelda, brandt, _, zelda_repeat, _ = (
        latin_with_titles.split()
    )
    assert quill_upper == quill.upper()
    assert (
        quill == quill_repeat == quill_with_title != "Quill"
        and zelda == zelda_repeat != "Zelda"
    )
    assert len({maria, quill, peter, zelda, brandt}) == 5
    assert maria[-1] in "ae" and zelda[-1] in "ae" and peter[-1] not in "ae"
    assert re.fullmatch(
        "[А-Я][а-я]+[ая] [А-Я][а-я]+[ая] и( [А-Я][а-я]+[^ая]){2}", cyrillic
    )
    assert re.fullmatch("[Α-Ω][ά-ώ]+[αη] [Α-Ω][ά-ώ]+(ου|η)", greek)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Dear Mr. van der Quill and Mrs de la Brandt", "Quill:surname Brandt:surname"),
        ("ask Mr J.R. Quill", "Quill:surname"),
        (
            "Maria\xa0Quill Brandt left",
            "Maria:female_name Quill:surname Brandt:surname",
        ),
        (
            "Anna Quill Paul Brandt",
            "Anna:female_name Quill:surname Paul:male_name Brandt:surname",
        ),
        (
            "Jean-Paul Quill-Brandt",
            "Jean:male_name Paul:male_name Quill:surname Brandt:surname",
        ),
        ("Prof Dr Frau Zelda Quill", "Zelda:female_name Quill:surname"),
        (
            "signed MARIA QUILL, and Quill left",
            "MARIA:female_name QUILL:surname Quill:surname",
        ),
        ("Ms McQuill signed MCQUILL", "McQuill:surname MCQUILL:surname"),
        ("THEN MARIA WENT HOME", ""),
        ("My name is Olu Quill, or Olu", "Olu:given_name Quill:surname Olu:given_name"),
        ("Ich heiße Zelda und my name is Mr Brandt", "Zelda:given_name Brandt:surname"),
        (
            'To: "Olu Quill" <o@example.org>',
            "Olu:given_name Quill:surname o@example.org:email",
        ),
        ("Title: Hidden Figures <b>, and my name is not on it", ""),
        ("王伟先生说，王伟见过国王", "王:surname 伟:male_name 王:surname 伟:male_name"),
    ],
)
def test_detects_names_in_various_formats(text, expected):
    actual = [
        f"{text[mention.start : mention.end]}:{mention.kind}"
        for mention in extract_mentions(text)
    ]
    assert actual == expected.split()


def test_chinese_name_surrogates_preserve_script_length_and_coreference(spark):
    full_name_text, surname_text = pseudonymize_texts(
        spark, ["李娜女士到了", "请问李女士"]
    )
    assert re.fullmatch("[一-鿿]{2}女士到了", full_name_text) and not set("李娜") & set(
        full_name_text
    )
    assert surname_text == f"请问{full_name_text[0]}女士"


def test_inferred_gender_propagates_across_documents(spark):
    texts = [
        "Dr Kim Quill",
        "Ms Kim Quill",
        "Dr Robin Quill",
        "Ms Robin Quill",
        "Mr Robin Quill",
    ]
    dr_kim, ms_kim, *ambiguous = (
        text.split()[1] for text in pseudonymize_texts(spark, texts)
    )
    assert dr_kim == ms_kim != "Kim" and len(set(ambiguous)) == 3


def test_format_variants_of_an_entity_share_a_surrogate(spark):
    first, second = pseudonymize_texts(
        spark,
        [
            "jo@example.org, +1 (212) 555-0142, 2001:0DB8:0:0:0:0:0:1",
            "JO@EXAMPLE.ORG, 212-555-0142, 2001:db8::1",
        ],
    )
    assert re.sub(r"\+1|\W", "", first.lower()) == re.sub(r"\W", "", second.lower())


def test_surrogates_are_unique_and_disjoint_from_originals_in_small_value_space(spark):
    originals = [
        f"{a}.{b}.{c}.1"
        for a in range(1, 10)
        for b in range(1, 10)
        for c in range(1, 4)
    ]
    assert len(
        {generate_surrogate(SECRET_KEY, "ipv4", address, 0) for address in originals}
        - set(originals)
    ) < len(originals)
    combined_text, *surrogates = pseudonymize_texts(
        spark, [" ".join(originals), *originals]
    )
    assert combined_text.split() == surrogates
    assert len(set(surrogates) - set(originals)) == len(originals)


def test_edge_case_rows(strained):
    address = "jo@example.org"
    rows = pii.replace_pii(make_edge_case_docs(strained, address), SECRET_KEY).collect()
    (surrogate,) = {
        row.text[span.start : span.end] for row in rows for span in row.entities
    }
    assert surrogate != address and colliding_columns_preserved(rows)
    assert sorted(map(repr, make_edge_case_rows(surrogate))) == sorted(
        repr(tuple(row[:4])) for row in rows
    )


def test_empty_table(spark):
    assert pii.replace_pii(make_docs(spark, []), SECRET_KEY).collect() == []


def test_sample_tables(spark, medium_dir):
    pii_re = re.compile(
        r"(?i)[\w.]+@[\w.]+\.com|\b\d{16}\b|\d+(?:\.\d+){3}|\(\d{3}\) \d{3}-\d{4}"
    )
    before = dict(
        read_raw(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    after = dict(pii_surrogates(spark, medium_dir).select("doc_id", "text").collect())
    originals, surrogates = (
        set(pii_re.findall(" ".join(texts.values()))) for texts in (before, after)
    )
    assert (
        originals and not originals & surrogates and len(originals) == len(surrogates)
    )
    assert all(
        pii_re.sub("", after[doc_id]) == pii_re.sub("", text)
        for doc_id, text in before.items()
    )

"""Test that verbatim and reparameterised benchmark items are flagged, and near misses are not."""

import re

from tests.llm.corpus import (
    colliding_columns_preserved,
    make_docs,
    make_docs_from_texts,
    make_edge_case_docs,
    generate_text,
)
from tillroll.llm.decontamination import (
    find_benchmark_matches,
    decontaminate,
    flag_contamination,
)
from tillroll.llm.queries import template_decontamination
from tillroll.sources.raw import read_raw

# The questions and the people in them are fictional test data.
QUESTION = (
    "{0} walks {3} {5} to the market and buys {4} apples. On the way back {1} meets {2} and gives "
    "away half of them. How many apples does {6} have left after sharing with {7}?"
)
ORIGINAL = QUESTION.format("Ada", "Ada", "Boris", 3, 12, "km", "Ada", "Boris")
GERMAN = "Die größte Straße führt über den Fluß, und sie ist länger als alle anderen im Süden."
SHORT = "What is the capital of Peru?"
FILLER = generate_text("filler", 40)


def make_benchmark(spark, *extra_items: tuple):
    items = [(1, ORIGINAL), (2, GERMAN), (3, SHORT), (4, FILLER), *extra_items]
    return spark.createDataFrame(items, "item_id long, text string")


def test_flags_benchmark_matches_and_ignores_near_misses(spark):
    reparameterised = QUESTION.format(
        "Li Wei", "Li Wei", "Zoë", "2.5", "forty two", "miles", "Li Wei", "Zoë"
    )
    cases = {
        ORIGINAL: (1, False),
        f"see Exercise {ORIGINAL} Answer below": (1, False),
        ORIGINAL.lower().replace(" ", "\n").replace(".", ""): (1, False),
        reparameterised: (1, True),
        reparameterised.replace("way back", "long way home"): (1, True),
        GERMAN.upper(): (2, False),
        f"quiz: {SHORT} it is not easy": (3, False),
        " ".join(FILLER.split()[5:18]): (4, False),
        " ".join(FILLER.split()[5:17]): None,
        QUESTION.format("Cy", "Cy", "Di", 5, 8, "km", "Di", "Cy"): None,
        QUESTION.format("Cy", "Cy", "Cy", 5, 8, "km", "Cy", "Cy"): None,
        "What is the capital of Chile?": None,
        "Ada walks 3 km to the lake, where Boris buys 12 apples.": None,
        " ".join(FILLER.split()[:10]): None,
        " ".join(FILLER.split()[10:20]): None,
    }
    rows = flag_contamination(
        make_docs_from_texts(spark, cases).coalesce(1), make_benchmark(spark)
    ).collect()
    actual = {
        r.text: (r.item_id, r.reparameterised) if r.contaminated else None for r in rows
    }
    assert actual == cases


def test_slot_consistency_check_is_independent_of_substituted_names(spark):
    cases = {}
    for seed in range(20):
        name_a, name_b = (f"X{generate_text((role, seed), 1)}{role}" for role in "ab")
        for names, is_same_question in {
            (name_a, name_b, name_a, name_b): True,
            (name_a, name_b, name_b, name_a): False,
            (name_a, name_a, name_a, name_a): False,
        }.items():
            cases[QUESTION.format(name_a, *names[:2], 5, 8, "km", *names[2:])] = (
                is_same_question
            )
    flagged_df = flag_contamination(
        make_docs_from_texts(spark, cases), make_benchmark(spark)
    )
    assert dict(flagged_df.select("text", "contaminated").collect()) == cases


def test_matches_reparameterised_items_with_changed_pronouns_and_ordinals(spark):
    template = (
        "On {1} {3} birthday {0} gets {4} marbles, and {2} gives some to {1} best friend. "
        "Then {2} loses {5} of them, so what has {2} left in {1} bag?"
    )
    original = template.format("Tom", "his", "he", "9th", 30, 4)
    benchmark_df = make_benchmark(
        spark, (5, original), (6, "what did he say after that")
    )
    cases = {
        original: (5, False),
        template.format("Ines", "her", "she", "21st", 12, "five"): (5, True),
        template.format("Ines", "her", "she", "third", 12, 5): (5, True),
        "and what did he say after that?": (6, False),
        "and what did she say after that?": None,
    }
    rows = flag_contamination(
        make_docs_from_texts(spark, cases), benchmark_df
    ).collect()
    actual = {
        r.text: (r.item_id, r.reparameterised) if r.contaminated else None for r in rows
    }
    assert actual == cases


def get_best_matches(docs, benchmark_df) -> dict:
    rows = flag_contamination(docs, benchmark_df).collect()
    assert all(row.n_items <= 1 for row in rows)
    return {
        r.text: (r.item_id, r.coverage, r.reparameterised) if r.n_items else None
        for r in rows
    }


def test_coverage_counts_every_word_of_value_heavy_items(spark):
    # These questions, people and figures are fictional test data.
    template = (
        "{} runs {} {far} in {} minutes, {} runs {} {far} in {} minutes and "
        "{} runs {} {far} in {} minutes. Who is fastest?"
    )
    original = template.format("Ana", 5, 30, "Ben", 8, 45, "Carl", 3, 20, far="km")
    table = "Ana 51 kg, Ben 82 kg, Carl 73 kg, Dora 64 kg, Emil 95 kg"
    numbers = "Sort 5, 3, 8, 1, 9, 22, 17, 4, 11, 6, 30, 2, 15"

    def make_weights_text(start: int) -> str:
        runs = [
            " ".join(f"{start + 10 * run + n} kg" for n in range(10))
            for run in range(3)
        ]
        return "{} go with {} but not {}".format(*runs)

    cases = {
        original: (5, 1.0, False),
        f"see Exercise {original} Answer below": (5, 1.0, False),
        template.format(
            "Li Wei", 2.5, 11, "Zoë", 7, 50, "Omar", "six", 9, far="miles"
        ): (5, 1.0, True),
        original.replace("20", "21"): (5, 1.0, True),
        " ".join(original.split()[2:15]): (5, 13 / 25, False),
        " ".join(original.split()[2:14]): None,
        template.replace("runs", "swims").format(
            "Cy", 1, 2, "Di", 4, 6, "Ed", 7, 9, far="m"
        ): None,
        f"Weights {table}": (6, 1.0, False),
        "Cy 1 km, Di 2 km, Ed 3 km, Flo 4 km, Gus 5 km": None,
        f"Task: {numbers}. 1, 2, 3": (7, 1.0, False),
        "Sort 7, 5, 3": None,
        "Quiz: What is 12 times 13? 156": (8, 1.0, False),
        "What is 12 times 14?": None,
        make_weights_text(100): (9, 1.0, False),
        make_weights_text(200): (9, 1.0, True),
    }
    items = enumerate(
        [original, table, numbers, "What is 12 times 13?", make_weights_text(100)], 5
    )
    assert (
        get_best_matches(
            make_docs_from_texts(spark, cases).coalesce(1),
            make_benchmark(spark, *items),
        )
        == cases
    )


def test_numeric_only_benchmark_requires_verbatim_match(spark):
    benchmark_df = spark.createDataFrame(
        [(1, "17 + 25 = 42")], "item_id long, text string"
    )
    cases = {"1. 17 + 25 = 42": (1, 1.0, False), "25 + 17 = 42": None, "": None}
    assert get_best_matches(make_docs_from_texts(spark, cases), benchmark_df) == cases


def test_shared_passage_does_not_cause_join_explosion(spark):
    prefix = generate_text("instruction", 15)
    benchmark_df = make_benchmark(
        spark, *[(i, f"{prefix} {generate_text(i, 30)}") for i in range(10, 60)]
    )
    docs = make_docs_from_texts(
        spark, [f"{generate_text(-n, n)} see {prefix} now" for n in range(1, 201)]
    )
    traces, matches = find_benchmark_matches(docs, benchmark_df)
    assert traces.count() == 200
    assert sorted(row.item_id for row in matches.collect()) == list(range(10, 60))


def test_edge_case_rows(strained):
    benchmark_df = make_benchmark(
        strained, (1, ORIGINAL), (None, ORIGINAL), (5, None), (6, ""), (7, "1 2 3")
    )
    docs = make_edge_case_docs(strained, ORIGINAL)
    rows = flag_contamination(
        docs.withColumnRenamed("lang", "coverage"), benchmark_df
    ).collect()
    flagged = [
        (row.doc_id or 0, row.n_items, row.coverage) for row in rows if row.contaminated
    ]
    assert sorted(flagged) == [(0, 2, 1.0), (4, 2, 1.0), (5, 2, 1.0), (5, 2, 1.0)]
    clean_rows = decontaminate(docs, benchmark_df).collect()
    assert sorted(row.doc_id or 0 for row in clean_rows) == [0, 1, 2, 3, 6, 6, 7]
    assert colliding_columns_preserved(rows + clean_rows)


def test_empty_tables(spark):
    assert decontaminate(make_docs(spark, []), make_benchmark(spark)).collect() == []
    docs = make_docs_from_texts(spark, [ORIGINAL, "", None])
    assert decontaminate(docs, make_benchmark(spark).limit(0)).count() == 3


def test_matches_naive_substring_search_on_sample_tables(spark, medium_dir):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = [
        normalize(item.text)
        for item in read_raw(spark, medium_dir, "benchmark").collect()
    ]
    docs = read_raw(spark, medium_dir, "documents").collect()
    texts = {doc.doc_id: normalize(doc.text) for doc in docs}
    expected = {
        doc_id: sum(item in text for item in items) for doc_id, text in texts.items()
    }
    actual = (
        template_decontamination(spark, medium_dir)
        .select("doc_id", "n_items")
        .collect()
    )
    assert dict(actual) == expected and any(expected.values())

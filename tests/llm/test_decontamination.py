"""Tests for benchmark decontamination. All questions are synthetic."""

from postmart.llm.decontamination import assess_contamination, drop_contaminated
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
)
from tests.support import make_df

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and meets {} there. {} buys {} melons and gives {} of them to "
    "{} before going home. How many melons are left?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", "Ann", "Tom", 12, 5, "Ann"
)
SHORT_QUESTION = "which gas makes bread rise"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, "the sky"),
    (4, None),
    (5, ""),
    (None, generate_text(1, 30)),
]


def make_benchmark_df(spark, items):
    return make_df(
        spark,
        "item_id long, text string",
        [{"item_id": n, "text": t} for n, t in items],
    )


def test_detects_verbatim_and_reparameterised_contamination(choppy_spark):
    reparameterised_question = QUESTION_TEMPLATE.format(
        "Priya", "2.5", "km", "Omar", "Priya", "1,200", "seven", "Omar"
    )
    cases = [
        (ORIGINAL_QUESTION, 1, False),
        (ORIGINAL_QUESTION.upper().replace(" ", " \n"), 1, False),
        (" ".join(ORIGINAL_QUESTION.split()[:15]), 1, False),
        (ORIGINAL_QUESTION.replace("buys", "happily picks"), 1, False),
        (f"{generate_text(2, 100_000)} {reparameterised_question}", 1, True),
        (f"{SHORT_QUESTION.capitalize()}?", 2, False),
        (
            QUESTION_TEMPLATE.format("Priya", 2, "km", "Omar", "Lena", 9, 4, "Ravi"),
            None,
            False,
        ),
        (
            QUESTION_TEMPLATE.format("Omar", 2, "km", "Omar", "Omar", 9, 4, "Omar"),
            None,
            False,
        ),
        (" ".join(ORIGINAL_QUESTION.split()[:9]), None, False),
        ("look at the sky", None, False),
    ]
    rows = [
        (n, f"{generate_text(n + 10, 20)} {case[0]} {generate_text(n + 50, 20)}")
        for n, case in enumerate(cases)
    ]
    docs = make_documents_df(choppy_spark, rows + rows[:1] + EDGE_CASE_ROWS)
    result_df = assess_contamination(
        docs, make_benchmark_df(choppy_spark, BENCHMARK_ITEMS)
    )
    expected = [
        (n, bool(item_id), item_id, reparameterised)
        for n, (_, item_id, reparameterised) in enumerate(cases)
    ]
    expected += expected[:1] + [
        (doc_id, False, None, False) for doc_id, _ in EDGE_CASE_ROWS
    ]
    actual_df = result_df.select("doc_id", "contaminated", "item_id", "reparameterised")
    assert sort_rows(actual_df.collect()) == sort_rows(expected)


def test_detects_parameter_heavy_questions_but_ignores_parameter_only_variants(
    choppy_spark,
):
    race_template = (
        "{} ran {} km in {} minutes and {} ran {} km in {} minutes. Who is faster?"
    )
    scores, other_scores = (
        " ".join(map(str, range(start, start + 20))) for start in (1, 101)
    )
    items = [
        (1, race_template.format("Tom", 5, 30, "Ann", 8, 45)),
        (2, "Convert 3 hours 25 minutes and 10 seconds to seconds."),
        (3, f"Find the median: {scores}"),
        (4, "Tom 5 km 30 minutes, Ann 8 km 45 minutes"),
        (5, "2, 3, 5, 7, 11, 13 and 17"),
    ]
    cases = [
        (race_template.format("Priya", 7, 40, "Omar", 9, 50), 1, 18, True),
        ("Convert 4 hours 15 minutes and 50 seconds to seconds.", 2, 10, True),
        ("Convert 2 days 6 hours and 30 minutes to minutes.", 2, 10, True),
        (f"Find the median: {other_scores}", 3, 23, True),
        (items[3][1], 4, 10, False),
        (race_template.format("Omar", 7, 40, "Omar", 9, 50), None, 0, False),
        (other_scores, None, 0, False),
        ("Priya 7 km 40 minutes, Omar 9 km 50 minutes", None, 0, False),
        ("4, 6, 8, 9, 10, 12 and 14", None, 0, False),
    ]
    cases_with_ids = [*enumerate(cases), (None, cases[3])]
    rows = [
        (n, f"{generate_text(3, 20)} {case[0]} {generate_text(4, 20)}")
        for n, case in cases_with_ids
    ]
    docs = make_documents_df(choppy_spark, rows)
    benchmark_df = make_benchmark_df(choppy_spark, items)
    result_df = assess_contamination(docs, benchmark_df)
    actual_df = result_df.select(
        "doc_id", "item_id", "matched_tokens", "reparameterised"
    )
    assert sort_rows(actual_df.collect()) == sort_rows(
        (n, *case[1:]) for n, case in cases_with_ids
    )
    clean_df = drop_contaminated(docs, benchmark_df).select("doc_id")
    assert sort_rows(clean_df.collect()) == [
        (n,) for n, case in cases_with_ids if case[1] is None
    ]


def test_drops_only_contaminated_rows(spark):
    rows = [
        (1, ORIGINAL_QUESTION),
        (1, "clean"),
        (2, generate_text(1, 30)),
        (3, None),
        (None, ORIGINAL_QUESTION),
        (None, ""),
    ]
    docs = make_documents_df(spark, rows)
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, BENCHMARK_ITEMS))
    assert clean_df.columns == docs.columns
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == [
        (1, "clean"),
        (3, None),
        (None, ""),
    ]


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, ORIGINAL_QUESTION)]),
            make_benchmark_df(spark, []),
        ).count()
        == 1
    )
    assert (
        assess_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )

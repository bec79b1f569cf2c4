"""Small DataFrames for the corpus tests. All text in these tests is synthetic."""

import random

from lossrank.runtime import create_small_df

DOC_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that could collide with the operators' internal columns and variables.
CONFLICTING_COLUMNS = "id row value side group carried identity score findings marks ids kept _words _text a.b".split()


def generate_text(seed, n_words):
    """Generate synthetic text with twelve words per sentence and one sentence per line."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na pe ri so tu va we xi yo zu".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "ÉCOLE Straße İstanbul ΟΔΟΣ 教師 🙂 e\u0301 non\u00a0breaking\u2003 space\u0085 \x1f\x00 end",
    "same " * 40,
    "x" * 3000,
    "a b c d e\n\n \na b c d e\r\na b c d e\n \n#*$%&|<> f",
    generate_text("long", 20_000),
]


def documents(spark, texts):
    return create_small_df(
        spark,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
        DOC_SCHEMA,
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def make_edge_case_rows():
    """Return a row per edge-case text, plus a duplicated row, a row with a null ID and an all-null row."""
    duplicate_row = (100, generate_text("twice", 60), None, None)
    text_rows = [
        (doc_id, text, "en", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return [
        *text_rows,
        duplicate_row,
        duplicate_row,
        (None, generate_text("no id", 60), "en", None),
        (None, None, None, None),
    ]


def make_edge_case_documents(spark):
    return with_conflicting_columns(
        create_small_df(spark, make_edge_case_rows(), DOC_SCHEMA)
    ).coalesce(2)


def to_sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)

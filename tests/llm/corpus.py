"""Small test corpora. All words, names, addresses, credentials and insults are synthetic."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

INSULTS = ["blockhead", "dimwit", "numbskull", "nitwit", "dunderhead"]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """salt key document node parent leader shard label count sketch masked fields item place
    source_key source_rate size weight pieces example n""".split()

_SYLLABLES = "ka lo mi ren sa tu ve pa gor fi ze an ol uc".split()
_WORDS = [a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", "n", "ra")]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate `n_words` synthetic words, grouped into sentences of up to nine words."""
    words = rng.choices(_WORDS, k=n_words)
    return " ".join(
        " ".join(words[n : n + 9]).capitalize() + "." for n in range(0, n_words, 9)
    )


def insert_words(rng: random.Random, text: str, *new_words: str) -> str:
    words = text.split(" ")
    for word in new_words:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (doc_id, text, "xx", f"source{n % 2}", None if text is None else len(text))
        for n, (doc_id, text) in enumerate(zip(ids, texts, strict=True))
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)


def make_edge_case_rows():
    """Return rows covering nulls in every column, empty and very long texts, and duplicate rows and ids."""
    rng = random.Random(99)
    duplicate_row = (9004, generate_text(rng, 30), "xx", "source0", 1)
    return [
        (None, None, None, None, None),
        (None, generate_text(rng, 20), "xx", None, 5),
        (9000, None, "xx", "source0", None),
        (9001, "", None, "source1", 0),
        (9002, " \n\t", "xx", "", -3),
        (9003, generate_text(rng, 60_000), "xx", "source1", 400_000),
        duplicate_row,
        duplicate_row,
        (9004, generate_text(rng, 30), "xx", "source0", 200),
        (9005, "\0😀 İß 你好 " + "x" * 5000 + "." * 5000, "xx", "source0", 10_009),
    ]


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def make_edge_case_documents(spark):
    return with_conflicting_columns(
        spark.createDataFrame(make_edge_case_rows(), DOCUMENT_SCHEMA)
    )


def assert_same_rows(actual_df, expected_df):
    assert actual_df.columns == expected_df.columns
    assert sorted(actual_df.collect(), key=repr) == sorted(
        expected_df.collect(), key=repr
    )


def format_spans(spans, kinds):
    sorted_spans = sorted(spans, key=lambda span: (span[1], kinds.index(span[0])))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted_spans)

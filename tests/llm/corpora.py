"""Small synthetic corpora for tests."""

import random

import pyarrow as pa
from pyspark.sql.functions import col, lit, when

from foldspar.session import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_SYLLABLES = "ka lo mi nu pe ra si tu ve wo ba de fi go hu é ü ñ".split()


def generate_text(seed, num_words):
    """Generate sentences of synthetic words; different seeds give almost no phrase overlap."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "in"])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) + "." * (
            rng.random() < 0.1
        )

    return " ".join(generate_word() for _ in range(num_words))


def replace_random_words(text, seed, num_edits):
    """Replace ``num_edits`` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


def generate_tokenizer_stress_text(seed):
    """Generate a mix of whitespace, contractions and scripts on which tokenizers often differ."""
    rng = random.Random(seed)
    parts = [*"  \n\n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000\u200b\0.,'é—«あ٣½🙂"]
    parts += [
        "word",
        " the",
        "'s",
        "'LL",
        "2024",
        "東京",
        "e\u0301",
        "<|endoftext|>",
        "=" * 30,
    ]
    return "".join(rng.choices(parts, k=rng.randint(0, 30)))


def documents(spark, rows, partitions=3):
    """Create a documents DataFrame from ``(doc_id, text)`` pairs or texts numbered by position."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    records = [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in pairs]
    return create_local_dataframe(spark, records, DOCUMENT_SCHEMA).coalesce(partitions)


def labels(spark, pairs, label_col):
    return create_local_dataframe(spark, pairs, f"doc_id long, {label_col} int")


LONG_TEXT = generate_text(99, 120_000)

# Null ids and texts, empty and blank texts, a very long text, duplicate rows and a duplicate id.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, generate_text(4, 40)),
    (4, generate_text(4, 40)),
    (5, generate_text(5, 40)),
    (5, generate_text(6, 40)),
    (None, generate_text(7, 40)),
    (None, generate_text(4, 40)),
    (None, None),
    (-(2**62), "naïve 東京 🙂\0   x"),
    (2**62, LONG_TEXT),
]

# Names that operators use for their intermediate columns.
CONFLICTING_COLUMNS = (
    "key count digest node label text_hash start tokens row word size spans a.b".split()
)


def make_edge_case_documents(spark, extra_columns=()):
    """Create the edge-case documents, with null metadata and extra columns set to their names."""
    nulls = {
        name: when(col("doc_id") % 2 == 0, col(name)) for name in ("lang", "n_chars")
    }
    nulls["source"] = when(col("doc_id") > 2, col("source"))
    passthrough_cols = {
        name: lit(name) for name in [*CONFLICTING_COLUMNS, *extra_columns]
    }
    return documents(spark, EDGE_CASE_ROWS).withColumns(nulls | passthrough_cols)


def collect_and_check_passthrough(df):
    """Collect rows as dictionaries and assert that the passthrough columns are unchanged."""
    assert len(set(df.columns)) == len(df.columns)
    assert not [name for name in df.columns if name.startswith("_")]
    rows = pa.table(df.toArrow()).to_pylist()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def sorted_id_text_pairs(rows):
    """Return ``(doc_id, text)`` pairs in a deterministic order."""
    return sorted(((row["doc_id"], row["text"]) for row in rows), key=repr)

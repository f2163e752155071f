"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections import Counter

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "TEXT Doc_Id doc_key text_hash key count copies start end score spans kept fingerprint bucket "
    "learn block origin verdict proposals _0 _1 a.b"
).split()


def make_random_text(seed, words, letters="abcdefghijklmnopqrstuvwxyz"):
    """Generate text of ``words`` random words, deterministic and distinct for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(words)
    )


def mutate_text(text, interval, seed=0):
    """Replace, delete or insert a word once every ``interval`` words."""
    words, rng = text.split(), random.Random(seed)
    for position in range(interval // 2, len(words), interval):
        new_word = make_random_text(f"{seed}-{position}", 1)
        words[position] = rng.choice([new_word, "", f"{words[position]} {new_word}"])
    return " ".join(filter(None, words))


def make_edge_case_rows():
    """Return rows with nulls, blanks, a very long text and word, and duplicate rows and IDs."""
    duplicate_row = (906, make_random_text("twice", 120))
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\v\f"),
        (903, "Ünï ÇODE no-break 漢字 🙂 \x00 end"),
        (904, make_random_text("long", 40_000)),
        (905, make_random_text("word", 700).replace(" ", "")),
        duplicate_row,
        duplicate_row,
        (907, make_random_text("first", 70)),
        (907, make_random_text("second", 70)),
        (None, make_random_text("nameless", 70)),
        (None, None),
        (-5, "One"),
    ]


def table(spark, rows, base_schema="doc_id long, text string"):
    """Create a DataFrame from ``rows``, with extra columns named ``CONFLICTING_COLUMN_NAMES``."""
    schema = base_schema + "".join(
        f", `{name}` string" for name in CONFLICTING_COLUMN_NAMES
    )
    return spark.createDataFrame(
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows], schema
    ).coalesce(2)


def split_words(text):
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def collect_multiset(df, *columns):
    """Collect the rows as a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))

"""Helpers for building small test corpora. All words are synthetic, in three languages with distinct syllables."""

import random

from pyspark.sql.functions import create_map, lit

from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"
LABELLED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, lang string"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing ly".split(),
    "de": "sch ung keit ge ver ä ö ü ß pf tz ei".split(),
    "es": "ción ado que ll ñ os rr ja í ó bo ue".split(),
}

# Null, empty and whitespace-only texts, a null ID, a duplicate row, and two different texts with the same ID.
EDGE_CASE_DOCS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (None, "no id at all"),
    (9004, "twice the same row"),
    (9004, "twice the same row"),
    (9005, "one id"),
    (9005, "Éüß 漢字 🙂 no\u00a0break \x1c\x00 <|endoftext|> it's  \n\n 42"),
]


def generate_prose(seed, n_words=80, lang="en"):
    """Generate deterministic text with ten words per sentence and three sentences per line."""
    rng = random.Random(f"{seed} {lang}")
    separators = (
        "\n" if position % 30 == 0 else " " for position in range(1, n_words + 1)
    )
    punctuation = (
        "." if position % 10 == 0 or position == n_words else ""
        for position in range(1, n_words + 1)
    )
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(map("".join, zip(words, punctuation, separators))).strip()


def generate_low_quality_text(seed, n_words=80):
    """Generate menu-like, symbol-heavy, all-caps or repetitive text, depending on the seed."""
    words = generate_prose(seed, n_words).split()
    variants = (
        " | ".join(words),
        "### ".join(words),
        "!! ".join(words).upper(),
        " ".join(word for word in words[: n_words // 8] for _ in range(8)),
    )
    return variants[seed % 4]


def make_documents_df(spark, rows, schema=DOCS_SCHEMA):
    return make_df(spark, schema, rows)


def with_conflicting_columns(df, *names):
    """Add the given columns, columns that collide with internal names, and a map column with a dot in its name."""
    internal_names = (
        "key",
        "row",
        "value",
        "count",
        "node",
        "hash",
        "_key",
        "_found",
        "_fields",
        "_hash",
        "_salt",
        "_salts",
    )
    extra_columns = {name: lit("mine") for name in (*internal_names, *names)}
    return df.withColumns(extra_columns | {"a.map": create_map(lit(1), lit(2))})


def brute_force_components(items, is_linked):
    """Return each item's connected component as a set of indexes, computed by comparing all pairs."""
    components = [{index} for index in range(len(items))]
    for right in range(len(items)):
        for left in range(right):
            if components[left] is not components[right] and is_linked(
                items[left], items[right]
            ):
                merged = components[left] | components[right]
                for index in merged:
                    components[index] = merged
    return components

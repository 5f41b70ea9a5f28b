"""Small synthetic corpora for tests."""

import random
from collections import defaultdict

from pyspark.sql.functions import create_map, lit

from exportlake.sizing import create_control_df

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row row_key id item salt size score label group digest owner copies lot stratum threshold passes budget "
    "target count start spans kept toxic n_tokens n_links n_chars turns layout parsed dotted.name"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate words from random syllables, so that texts do not share word sequences by chance."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstß" for vowel in "aeioué"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Return `text` with the words at `positions` replaced."""
    return " ".join(
        f"{mark}{index}" if index in positions else word
        for index, word in enumerate(text.split())
    )


def make_edge_case_rows(long_text_words: int = 60_000) -> list[tuple]:
    """Return (id, text, source) rows with nulls, empty and long texts, a duplicate row, and an id with two texts."""
    return [
        (901, None, "a"),
        (902, "", None),
        (903, " \n\t ", ""),
        (None, generate_text(904, 90), "a"),
        (None, None, None),
        (905, generate_text(905, 100), "b"),
        (905, generate_text(905, 100), "b"),
        (906, generate_text(906, 80), "b"),
        (906, generate_text(907, 70), "null"),
        (-908, generate_text(908, long_text_words), "é"),
        (2**62, "𝔘𝔫𝔦 😀 \x00 中文", "a"),
    ]


def with_conflicting_columns(df):
    extra_columns = (
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    )
    return df.select("*", *extra_columns, create_map(lit("key"), lit(1)).alias("notes"))


def documents(spark, rows):
    """Create a DataFrame from (id, text, optional source) rows, with extra columns that have conflicting names."""
    padded_rows = [(*row, None)[:3] for row in rows]
    return with_conflicting_columns(
        create_control_df(spark, padded_rows, "doc_id long, text string, source string")
    )


def brute_force_components(ids: list, has_edge) -> list[tuple]:
    """Return each row's id, the smallest id in its connected component, and its degree."""
    neighbors = defaultdict(set)
    for i in range(len(ids)):
        for j in range(i):
            if has_edge(i, j):
                neighbors[i].add(j)
                neighbors[j].add(i)

    def find_min_reachable_id(start: int):
        visited, frontier = set(), {start}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[node] for node in frontier)) - visited
        return min(
            (ids[node] for node in visited if ids[node] is not None), default=None
        )

    return [
        (row_id, find_min_reachable_id(node), len(neighbors[node]))
        for node, row_id in enumerate(ids)
    ]

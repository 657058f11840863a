"""Small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter

from clipwise.session import create_local_df

SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo", "zé", "ön", "pa", "du"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Two Words",
    "  leading and trailing  \t",
    "tabs\tand\x0bother\x0cspaces\r\nhere\x1cnot\x85nor\xa0these ones  either",
    "ÀÉ İstanbul ΣΊΣΥΦΟΣ straße K ﬁne é",
    "日本語のテキスト、空白なし。🙂🙂 👨‍👩‍👧 ꙮ",
    "nul\x00inside \x00 and \x7f",
    "it's they'll I'd 'quoted' 3.14, 1,000. a.b,c ... <|endoftext|> \n <|endoftext|>x <s> <0x41>",
    "# * $ % & | < > ### a|b",
    "same line\nsame line\n \n \nsame line\r\nsame line",
    "x" * 3000,
    " " * 70 + "a" + " " * 37,
]


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words with a skewed word frequency distribution."""
    rng = random.Random(seed)

    def generate_word() -> str:
        word = "".join(rng.choices(SYLLABLES, k=rng.choice([1, 1, 2, 3, 3, 4])))
        return rng.choices(
            [word, word.capitalize(), f"{word},", f"{word}."], [20, 2, 1, 2]
        )[0]

    return "".join(
        generate_word() + rng.choices(" \n", [20, 1])[0] for _ in range(n_words)
    ).rstrip()


def make_edge_case_documents(long_doc_words: int = 30_000) -> list[tuple]:
    """Return (id, text) pairs covering edge-case and normal texts, a very long text, a duplicate row and null ids."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(prose(seed) for seed in range(8)),
                prose(99, long_doc_words),
            ]
        )
    )
    return [
        *rows,
        rows[-2],
        (None, prose(50)),
        (None, None),
        (-7, prose(1)),
        (2**62, prose(2)),
    ]


def documents(spark, rows, conflicting_columns=()):
    """Create a multi-partition DataFrame with an extra dummy column for each name in ``conflicting_columns``."""
    df = create_local_df(spark, rows, "doc_id long, text string").repartition(3)
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in conflicting_columns))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_row_counts(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def reference_component_ids(ids: list, is_linked) -> list:
    """Return the smallest id in each row's connected component, using brute-force BFS over ``is_linked(i, j)``."""
    component_ids, unvisited = [None] * len(ids), set(range(len(ids)))
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbors = {other for other in unvisited if is_linked(node, other)}
            unvisited -= neighbors
            component += neighbors
        for node in component:
            component_ids[node] = min(
                (ids[member] for member in component if ids[member] is not None),
                default=None,
            )
    return component_ids

"""Small synthetic corpora and pure Python reference implementations of the operators."""

import random
import re

from flowlens.sources.tables import create_local_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  two\twords\n",
    "no\xa0break in\x1fthese\x85spaces",
    "İstanbul ΣΟΦΟΣ é ́ 測試 😀 \x00 ▁ �",
    "it's <|endoftext|> 12,345.6 <s>",
    "x" * 3000,
]

# Stop words and syllables used to generate synthetic text.
_LANGUAGES = {
    "en": (
        "the of and to a in is that it for was on".split(),
        "th er on an re he in ed st ing".split(),
    ),
    "de": (
        "der die und in den von zu das mit sich des auf".split(),
        "sch en ung ge be ü ä keit ch te".split(),
    ),
}


def create_documents_df(spark, rows):
    """Create a documents DataFrame from texts (IDs start at 0) or ``(doc_id, text[, lang[, source]])`` tuples."""

    def to_record(index, row):
        doc_id, text, *rest = row if isinstance(row, tuple) else (index, row)
        return (
            doc_id,
            text,
            *rest,
            *("en", "web")[len(rest) :],
            None if text is None else len(text),
        )

    return create_local_dataframe(
        spark, [to_record(*item) for item in enumerate(rows)], DOCUMENT_SCHEMA
    )


def split_words(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, length: int, lang: str = "en") -> str:
    """Generate synthetic sentences in which about a third of the words are the language's stop words."""
    rng, (stop_words, syllables) = random.Random(seed), _LANGUAGES[lang]
    words = [
        (
            rng.choices(
                stop_words, [1 / rank for rank in range(1, len(stop_words) + 1)]
            )[0]
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=rng.randrange(2, 5)))
        )
        for _ in range(length)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, length, 12)
    )


def components(num_nodes: int, edges) -> list[int]:
    """Label each node from 0 to ``num_nodes - 1`` with the smallest node ID in its connected component."""
    labels, edges = list(range(num_nodes)), list(edges)
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def sort_rows_by_repr(rows) -> list[tuple]:
    """Return rows as tuples, sorted by ``repr`` for null-safe ordering."""
    return sorted(map(tuple, rows), key=repr)

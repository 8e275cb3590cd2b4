"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.sources.workspace import create_small_table

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = [
    *(
        "_key",
        "__key",
        "_tie",
        "_part",
        "_row",
        "_record",
        "_group",
        "_weight",
        "_matches",
        "a.b`c",
    ),
    *(
        "key",
        "row",
        "rows",
        "node",
        "block",
        "size",
        "score",
        "kept",
        "n_words",
        "count",
        "value",
        "copies",
        "shard",
    ),
]


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def make_random_text(seed: int, num_words: int, alphabet: str = "etaoinshr") -> str:
    """Generate space-separated words of three to seven random letters."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(num_words)
    )


EDGE_CASE_DOCS = [
    Doc(9001, None),
    Doc(9002, ""),
    Doc(9003, " \t\r\n\x0b\x0c"),
    Doc(9004, "one", None, None),
    Doc(None, make_random_text(9005, 70)),
    Doc(None, None, None, None),
    Doc(9006, make_random_text(9006, 80)),
    Doc(9006, make_random_text(9006, 80)),
    Doc(9006, make_random_text(9007, 90), "en", None),
    Doc(-9008, "Ünïcode\xa0ÄÖ \U0001f600 中文 x \x00 \x1f\x85 ▁mark", None),
    Doc(2**62, make_random_text(9009, 30_000)),
    Doc(9010, "ab" * 20_000),
]


def documents(
    spark: SparkSession, docs: Iterable[Doc], clashing: bool = False
) -> DataFrame:
    """Create a three-partition DataFrame of documents, optionally with extra columns to test name collisions."""
    df = create_small_table(
        spark, docs, "doc_id bigint, text string, lang string, source string"
    ).repartition(3)
    return (
        df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})
        if clashing
        else df
    )


def tokenize(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    return WORD_PATTERN.findall(
        (text or "").encode().lower().decode() if lower else text or ""
    )


def find_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest id in each row's connected component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for row in components[dst]:
                components[row] = components[src]
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]

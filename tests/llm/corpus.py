"""Small test corpora. All texts, names, addresses and numbers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Syllables of synthetic languages; the last is written in Cyrillic.
SYLLABLES = {
    "aa": "th er ing on an st wh ble".split(),
    "bb": "eau ment ou é aux que ier ç".split(),
    "cc": "sch ung ei ü keit pf tz ver".split(),
    "dd": "ка ро ви ст но ще ль да".split(),
}
# The operators' output and intermediate column names. As inputs they must not affect results.
CONFLICTING_COLUMNS = """
    fingerprint component_id node parent row rank score lang_pred spans clean_text terms text_key
    ids n_tokens n_bytes start end size copy copies target taken document weight count place content
    with.dot
""".split()


class Document(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "aa"
    source: str | None = "web"


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate synthetic text with sentences of about eight words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 1 / 8) for word in words)


def create_documents_df(
    spark: SparkSession, documents: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``documents`` with all ``CONFLICTING_COLUMNS`` appended."""
    rows = [Document(*document) for document in documents]
    df = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string"
    )
    return with_conflicting_columns(df.repartition(num_partitions))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Append all ``CONFLICTING_COLUMNS`` to ``df``."""
    return df.select("*", *[lit("x").alias(name) for name in CONFLICTING_COLUMNS])


EDGE_CASE_DOCUMENTS = [
    *[
        Document(n, generate_text(n, 20 + 13 * n, lang), lang, f"s{n % 4}")
        for n, lang in enumerate([*SYLLABLES] * 8)
    ],
    Document(100, None),
    Document(101, ""),
    Document(102, " \t\n\x0b\x0c\r", None),
    Document(103, "One", source=None),
    Document(104, "ONE\ttwo", None, None),
    Document(105, "12 345 -- ?!", source=""),
    Document(106, "İstanbul ΟΔΟΣ é ́ 😀 𪚥 \x00 a b c\x1cd ▁ it's", source="é"),
    Document(107, "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|> <s></s><unk> <0x41>"),
    Document(
        108, "😀 write to ann.lee@mail.example.org or +1 (555) 010-9999 from 10.0.0.255"
    ),
    Document(109, generate_text(109, 60_000)),
    Document(110, "a" * 20_000 + " " * 3_000 + "7" * 5_000),
    Document(111, generate_text(3, 59, "dd"), "dd"),
    *[Document(112, generate_text(112, 50))] * 3,
    Document(None, generate_text(113, 30)),
    Document(-(2**63), generate_text(114, 30)),
    Document(2**63 - 1, generate_text(115, 30)),
]

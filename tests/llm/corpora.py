"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from fleetgen.frames import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing ly wh".split(),
    "de": "sch ein ung ich keit ge ver zu tz pf ü ä ö ß".split(),
    "fr": "eau oi é è ç ou ment que elle aux ier tre ê vi".split(),
    "fi": "kka lla ssa yy uu ko pi jä mä ää tta kk ii nen".split(),
}
FUNCTION_WORDS = {
    "en": "the of and to is".split(),
    "de": "der die und mit ist".split(),
    "fr": "le la et les dans".split(),
    "fi": "ja ei hän oli kun".split(),
}


def make_df(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return create_literal_df(spark, rows, StructType.fromDDL(schema))


def documents(
    spark: SparkSession, texts: list, ids=None, langs=None, sources=None
) -> DataFrame:
    """Build a documents DataFrame, with sequential IDs from 0 unless ``ids`` is given."""
    columns = (
        ids or range(len(texts)),
        texts,
        langs or ["en"] * len(texts),
        sources or ["web"] * len(texts),
        [None if text is None else len(text) for text in texts],
    )
    return make_df(spark, list(zip(*columns, strict=True)), DOCUMENTS_SCHEMA)


def with_extra_columns(docs: DataFrame, column_names: str) -> DataFrame:
    """Add a column with the literal value ``mine`` for each whitespace-separated name."""
    return docs.withColumns({name: lit("mine") for name in column_names.split()})


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


class TextGenerator:
    """Generate text from synthetic words with a Zipf-like frequency distribution."""

    def __init__(self, seed: int = 0, vocab_size: int = 2000):
        self.random = random.Random(seed)
        self._weights = [1 / (rank + 5) for rank in range(vocab_size)]
        vocab_rng = random.Random(0)
        self._words = {
            lang: [
                "".join(vocab_rng.choices(syllables, k=vocab_rng.randint(2, 4)))
                for _ in self._weights
            ]
            for lang, syllables in SYLLABLES.items()
        }

    def words(self, n_words: int, lang: str = "en") -> list[str]:
        sampled_words = self.random.choices(self._words[lang], self._weights, k=n_words)
        return [
            (
                self.random.choice(FUNCTION_WORDS[lang])
                if self.random.random() < 0.25
                else word
            )
            for word in sampled_words
        ]

    def text(self, n_words: int, lang: str = "en") -> str:
        return " ".join(self.words(n_words, lang))

    def edited(self, text: str, n_edits: int) -> str:
        """Return ``text`` with ``n_edits`` randomly chosen words replaced by new ones."""
        tokens = text.split(" ")
        for index in self.random.sample(range(len(tokens)), n_edits):
            tokens[index] = f"new{self.random.randrange(10**9)}"
        return " ".join(tokens)

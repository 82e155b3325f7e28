"""File-based and bundled word lists, both loaded as raw ``(list_name, lang, entry)`` rows."""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit, regexp_replace, try_element_at

from trendstream.operators.word_lists import WATCH_LIST

# ISO 639-1 codes for languages that commonly have stop word lists.
LANGUAGE_CODES = {
    "arabic": "ar",
    "catalan": "ca",
    "danish": "da",
    "dutch": "nl",
    "english": "en",
    "finnish": "fi",
    "french": "fr",
    "german": "de",
    "hungarian": "hu",
    "italian": "it",
    "norwegian": "nb",
    "portuguese": "pt",
    "romanian": "ro",
    "russian": "ru",
    "spanish": "es",
    "swedish": "sv",
    "turkish": "tr",
    "ukrainian": "uk",
}
_LANGUAGES_NOT_IN_SPARK = {"arabic", "catalan", "romanian", "ukrainian"}

# Overrides that align Spark's English and Spanish lists with Snowball's (174 and 308 words).
_EXCLUDED_STOP_WORDS = {
    "english": "can don just now s t will",
    "spanish": "sentid sentida sentidas sentido sentidos siente sintiendo vosostras vosostros",
}
_EXTRA_STOP_WORDS = {"spanish": "sido siendo vosotras vosotros"}

# Default keywords counted by the keyword report.
WATCH_WORDS = ("trump", "maga", "dictator", "impeach", "drain", "swamp")


def read_word_list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read word lists from UTF-8 files named ``<list_name>.txt``, with one entry per line."""
    lang_map = create_map(
        *[lit(text) for pair in LANGUAGE_CODES.items() for text in pair]
    )
    list_name = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return spark.read.text(folder, pathGlobFilter="*.txt").select(
        list_name.alias("list_name"),
        try_element_at(lang_map, list_name).alias("lang"),
        col("value").alias("entry"),
    )


def bundled_word_lists(spark: SparkSession) -> DataFrame:
    """Return the default watch list and stop word lists for Spark's 14 built-in languages."""
    rows = [(WATCH_LIST, None, word) for word in WATCH_WORDS]
    for language, code in LANGUAGE_CODES.items():
        if language not in _LANGUAGES_NOT_IN_SPARK:
            words = set(StopWordsRemover.loadDefaultStopWords(language))
            words -= set(_EXCLUDED_STOP_WORDS.get(language, "").split())
            words |= set(_EXTRA_STOP_WORDS.get(language, "").split())
            rows += [(language, code, word) for word in sorted(words)]
    # Use an Arrow table so that Spark has size statistics for the DataFrame.
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), ["list_name", "lang", "entry"])
    )

"""Word tokenization and stop words for Spark SQL expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all

WORD = r"[^\x20\x09-\x0D]+"

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by at this are from have not
    der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als
    de la le et les des en un du une que est pour qui dans par sur au pas avec
    de la que el en y los del se las por un para con no una su al lo es
    """.split())


def extract_words(text: Column | str) -> Column:
    """Return the words in ``text`` as an array, or an empty array for null input."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0)

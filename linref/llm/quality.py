"""Quality rules: text statistics and divergence from the usual text of a language."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linref.functions.expressions import let
from linref.session import stage_table

WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, French, German and Spanish; their shares mark running text.
COMMON_WORDS = ["the", "of", "and", "in", "is", "to", "that", "a", "de", "la", "le", "les", "et", "des", "en", "un", "une",
                "der", "die", "und", "den", "das", "von", "ist", "el", "que", "los", "y", "se", "las"]
#: Character classes: upper case, digits, full stops and commas, bytes beyond ASCII; the rest are other word characters.
N_CLASSES = 5


def _without(text: Column, characters: str) -> Column:
    """The text without these characters; quicker than a pattern, as each one is searched by itself."""
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def words_of(text: Column) -> Column:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed, carriage return."""
    for c in WHITE[1:]:
        text = F.replace(text, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice, the first one included.

    Windows are compared by a 64-bit hash. Texts with equal windows sort them with their positions, so that equal
    ones are neighbours, and add up the length of their union by position.
    """
    def windows(h: Column) -> Column:
        places = F.when(F.size(h) >= 3, F.sequence(F.lit(0), F.size(h) - 3)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.xxhash64(F.get(h, i), F.get(h, i + 1), F.get(h, i + 2)))

    def places_of_equal(s: Column) -> Column:
        twins = F.filter(s, lambda x, i: F.coalesce(F.get(s, i - 1)["h"] == x.h, F.lit(False))
                         | F.coalesce(F.get(s, i + 1)["h"] == x.h, F.lit(False)))
        return F.sort_array(F.transform(twins, lambda x: x.i))

    def covered(w: Column) -> Column:
        placed = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.aggregate(let(placed, places_of_equal), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda a, i: F.struct(
            (i + 3).alias("end"), (a.n + i + 3 - F.greatest(a.end, i)).alias("n")))["n"]

    def count(w: Column) -> Column:
        return F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(F.lit(0))

    return let(let(F.transform(words, lambda w: F.xxhash64(w)), windows), count)


def text_statistics(text: Column) -> Column:
    """Struct of counts over the whole text; null counts as empty.

    n_words, word_chars (characters inside words), n_symbols, n_dup_lines (lines with a word that equal an earlier
    line), n_repeat_words, classes (characters by class) and common (occurrences of each common word, then of
    all other words).
    """
    listed = F.array(*map(F.lit, COMMON_WORDS))

    def histogram(known: Column, n_words: Column) -> Column:
        counts = F.transform(F.sequence(F.lit(1), F.lit(len(COMMON_WORDS))), lambda i: F.size(F.filter(known, lambda x: x == i)))
        return F.concat(counts, F.array(n_words - F.size(known)))

    def of(p: Column) -> Column:
        t, words = p["t"], p["words"]
        lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        known = F.transform(F.filter(words, lambda w: w.isin(COMMON_WORDS)), lambda w: F.array_position(listed, w).cast("int"))
        by_class = F.array(F.regexp_count(t, F.lit("[A-Z]")), F.regexp_count(t, F.lit("[0-9]")),
                           F.length(t) - F.length(_without(t, ".,")), F.octet_length(t) - F.length(t))
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"), F.length(_without(t, WHITE)).cast("bigint").alias("word_chars"),
            (F.length(t) - F.length(_without(t, SYMBOLS))).cast("bigint").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
            repeated_words(words).cast("bigint").alias("n_repeat_words"), by_class.alias("classes"),
            let(known, lambda k: histogram(k, F.size(words))).alias("common"))

    whole = F.coalesce(text, F.lit(""))
    return let(F.struct(whole.alias("t"), words_of(whole).alias("words")), of)


def shares(counts: Column) -> Column:
    """Counts as shares of their sum."""
    return let(F.aggregate(counts, F.lit(0.0), lambda a, x: a + x), lambda n: F.transform(
        counts, lambda x: F.when(n > 0, x / n).otherwise(F.lit(0.0))))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) between two arrays of shares."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(F.lit(0.0))
    total = F.aggregate(F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x)), F.lit(0.0), lambda a, x: a + x)
    return F.sqrt(F.greatest(F.lit(0.0), total / 2))


def quality_verdicts(docs: DataFrame, text: str = "text", language: str = "lang", id_column: str = "doc_id", min_words: int = 50,
                     max_repeated: float = 0.5, max_distance: float = 0.25, short_slack: float = 0.8) -> DataFrame:
    """Text statistics of every document, ``base_failed``, ``distance`` and ``kept``.

    Documents with fewer than ``min_words`` words, or with more than the share ``max_repeated`` of their words in repeated
    windows, fail. The others of each language make up its reference: the character-class and
    common-word shares of all its text. A document is kept if neither of its own histograms lies farther (by
    Jensen-Shannon distance) from the reference of its language than ``max_distance`` + ``short_slack`` / sqrt(n_words).
    The second term allows for the chance differences of short texts.

    A null or unknown language is held against the nearest reference. Null text counts as empty. Repeated
    rows are judged one by one. An empty table gives no rows.
    """
    found = docs.select(F.col(id_column), F.col(language).alias("_language"), text_statistics(F.col(text)).alias("s")).select(
        id_column, "_language", "s.*")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    found = stage_table(found.withColumn("base_failed", failed), "text-statistics")

    rest = F.greatest(F.lit(0), F.col("word_chars") - F.aggregate("classes", F.lit(0), lambda a, x: a + x)).cast("int")

    def totals(values: Column, n: int) -> Column:
        return shares(F.array(*[F.sum(values[i]) for i in range(n)]))

    references = (found.where(~F.col("base_failed") & F.col("_language").isNotNull()).groupBy("_language")
                  .agg(totals(F.concat("classes", F.array(rest)), N_CLASSES).alias("classes"),
                       totals(F.col("common"), len(COMMON_WORDS) + 1).alias("common")))
    profiles = references.agg(F.collect_list(F.struct("_language", "classes", "common")).alias("references"))

    def distance(r: Column) -> Column:
        return F.greatest(jensen_shannon(F.col("own")["classes"], r["classes"]), jensen_shannon(F.col("own")["common"], r["common"]))

    own = F.filter("references", lambda r: r["_language"] == F.col("_language"))
    nearest = F.array_min(F.transform(F.when(F.size(own) > 0, own).otherwise(F.col("references")), distance))
    allowed = max_distance + short_slack / F.sqrt("n_words")
    judged = found.withColumn("own", F.struct(shares(F.concat("classes", F.array(rest))).alias("classes"), shares(F.col("common")).alias("common")))
    judged = judged.join(F.broadcast(profiles)).withColumn("distance", nearest)
    return judged.select(id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
                         (~F.col("base_failed") & F.coalesce(F.col("distance") <= allowed, F.lit(True))).alias("kept"))

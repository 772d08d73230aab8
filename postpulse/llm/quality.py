"""Quality rules that clean a text line by line, then judge what is left."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.bind import let
from postpulse.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Marks that part the entries of menus and breadcrumbs.
SEPARATORS = r"(?:^|[\x20\x09-\x0D])(?:[|>»›•·]|::|->)(?=[\x20\x09-\x0D]|$)"
#: Two or more marks in a row that prose sets singly; dots and dashes are left out.
MARK_RUNS = r"[#*$%&!?|<>=~^_]{2,}"
#: Phrases of notices and page furniture, in short lines.
BOILERPLATE = (
    r"(?i)all rights reserved|terms of (?:use|service)|privacy policy|cookie (?:policy|settings)"
    r"|accept (?:all )?cookies|enable javascript|click here|sign up (?:for|to)|log in to|subscribe to our"
    r"|skip to (?:main )?content|back to top|share this (?:article|page|post)")
#: Share of a line's words that separators or mark runs may reach; characters of a notice at most.
MARK_SHARE, NOTICE_CHARS = 0.2, 120
#: Share of the text that must survive the removal of lines.
LEAST_LEFT = 0.7
LEAST_WORDS = 50


def words_of(text: Column) -> Column:
    """Words between ASCII white space."""
    return F.array_remove(F.split(text, SPACE), "")


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words found twice or more in the text.

    Each window becomes one number: hash bits above, its place below (as many
    bits as the text's length needs). Sorted, equal windows are neighbours; the
    union of the repeated ones is then measured from left to right. The work
    grows as n log n for a text of n words.
    """
    def count(n_bits: Column) -> Column:
        def numbered_window(i: Column) -> Column:
            words_hash = F.xxhash64(words[i], words[i + 1], words[i + 2])
            return F.call_function("shiftleft", words_hash, n_bits).bitwiseOR(i.cast("long"))

        def window(x: Column) -> Column:
            return F.call_function("shiftright", x, n_bits)

        def repeated(sorted_windows: Column) -> Column:
            return F.filter(sorted_windows, lambda x, j: (window(x) == window(F.get(sorted_windows, j - 1)))
                            | (window(x) == window(F.get(sorted_windows, j + 1))))

        place_bits = F.call_function("shiftleft", F.lit(1).cast("long"), n_bits) - 1
        windows = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), numbered_window))
        places = F.sort_array(F.transform(let(windows, repeated), lambda x: x.bitwiseAND(place_bits)))
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
        return F.aggregate(places, start, cover, lambda s: s["n"])

    def cover(state: Column, i: Column) -> Column:
        return F.struct((state["n"] + F.least(i + 3 - state["end"], F.lit(3).cast("long"))).alias("n"), (i + 3).alias("end"))

    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(let(F.length(F.bin(F.size(words))), count))


def line_fails(line: Column) -> Column:
    """Whether a line is a menu, is strewn with marks, or is a notice."""
    def strewn(marks: str) -> Column:
        words = F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+"))
        return F.regexp_count(line, F.lit(marks)) >= F.greatest(words * MARK_SHARE, F.lit(2))

    notice = (F.length(line) <= NOTICE_CHARS) & line.rlike(BOILERPLATE)
    return (line.rlike(SEPARATORS) & strewn(SEPARATORS)) | (line.rlike(MARK_RUNS) & strewn(MARK_RUNS)) | notice


def judged(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with a column ``quality``: counts, verdicts and the cleaned text.

    Lines that fail a rule are removed; a document is rejected when less than
    ``LEAST_LEFT`` of its characters is left, or when the whole text
    has too few words or repeats itself (``base_failed``). Null and empty texts
    have no words and are rejected. An older column ``quality`` is replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))

    def judge(words: Column, lines: Column, left: Column) -> Column:
        spoken = F.filter(lines, lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        n_repeat = repeated_words(words)
        counts = F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            let(spoken, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            n_repeat.cast("long").alias("n_repeat_words"),
            left.alias("cleaned"))
        return let(counts, verdict)

    def verdict(c: Column) -> Column:
        failed = (c["n_words"] < LEAST_WORDS) | (100 * c["n_repeat_words"] > 50 * c["n_words"])
        left = F.length(c["cleaned"]) >= LEAST_LEFT * F.length(text)
        return F.struct(*[c[x].alias(x) for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                        failed.alias("base_failed"), (~failed & left).alias("kept"), c["cleaned"].alias("cleaned"))

    quality = let(words_of(text), lambda words: let(F.split(text, "\n"), lambda lines: judge(
        words, lines, F.array_join(F.filter(lines, lambda x: ~line_fails(x)), "\n"))))
    return docs.withColumn("quality", quality)


def cleaned(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that pass, with failing lines gone from their text; other columns are unchanged."""
    columns = [F.col("quality.cleaned").alias(c) if c == text_column else F.col(f"row.{c}") for c in docs.columns]
    whole = judged(docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text")))
    # explode() of one element keeps Spark from judging twice, for the filter and for the text.
    whole = whole.select("row", F.explode(F.array("quality")).alias("quality"))
    return whole.filter("quality.kept").select(*columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return judged(docs).select("doc_id", "quality.*").drop("cleaned")

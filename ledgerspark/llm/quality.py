"""Quality rules: a table of thresholds on ratios of a text, compiled into
one Spark projection of built-in functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPEATED = 5  # words of a window that may not occur twice

# Very common short words of English, French, Spanish and German.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "as", "was", "on", "are", "be", "this", "or", "a",
    "le", "la", "les", "de", "des", "du", "et", "en", "un", "une", "est", "que", "dans", "pour", "au", "aux",
    "el", "los", "las", "y", "del", "se", "por", "con", "una", "su", "al", "es",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "dem", "ein", "eine", "nicht", "auf", "im",
)


@dataclass(frozen=True)
class Threshold:
    """A text passes if ``ratio`` lies between ``least`` and ``most``; a
    missing bound is open. Texts of fewer than ``from_words`` words pass."""
    ratio: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0


THRESHOLDS = (
    Threshold("n_words", least=10),
    Threshold("repeated_word_ratio", most=0.2),
    Threshold("mean_word_length", least=2, most=16),
    Threshold("symbol_ratio", most=0.05),
    Threshold("stop_word_ratio", least=0.01, from_words=50),  # a short clean text may have none
    Threshold("duplicate_line_ratio", most=0.5),
)


def _let(value: Column, then) -> Column:
    """``then(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), then)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside 5-word windows that occur twice or more."""
    last = F.size(words) - REPEATED + 1
    windows = F.when(last < 2, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.xxhash64(F.slice(words, i, REPEATED))))

    def covered(ordered: Column) -> Column:
        # equal windows are neighbours in ``ordered``, an array of (hash, position)
        twice = F.filter(ordered, lambda x, i: (F.get(ordered, i - 1)["h"] == x["h"]) | (F.get(ordered, i + 1)["h"] == x["h"]))
        return F.aggregate(
            F.sort_array(F.transform(twice, lambda x: x["i"])), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, i: F.struct((a["n"] + i + REPEATED - F.greatest(a["end"], i)).alias("n"), (i + REPEATED).alias("end")))["n"]

    return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(
        _let(F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), covered)))


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
            stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """``id_column``, counts and ratios of every text. Words are runs of
    characters other than ASCII white space. A null text has no words; the
    ratios of a text without words are 0."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    white = " \t\n\x0b\f\r"
    # Generated rows are computed once; conditions on plain columns would be
    # pushed down and compute their texts' words again each time.
    row = lambda **columns: F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()])))
    counted = (
        docs.select(F.col(id_column), text.alias("text"))
        .select(id_column, "text", row(
            words=F.filter(F.split("text", r"[ \t\n\x0B\f\r]+"), lambda w: w != ""),
            lines=F.filter(F.split("text", "\n"), lambda x: F.translate(x, white, "") != "")))
        .select(id_column, row(
            n_words=F.size("words").cast("long"),
            word_chars=F.length(F.translate("text", white, "")).cast("long"),
            n_symbols=(F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long"),
            n_lines=F.size("lines").cast("long"),
            n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            n_repeat_words=_repeated_words(F.col("words")).cast("long"),
            n_stop_words=F.size(F.filter("words", lambda w: F.lower(w).isin(*stop_words))).cast("long"))))

    def ratio(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    return counted.withColumns({
        "mean_word_length": ratio("word_chars", "n_words"), "symbol_ratio": ratio("n_symbols", "word_chars"),
        "stop_word_ratio": ratio("n_stop_words", "n_words"), "duplicate_line_ratio": ratio("n_dup_lines", "n_lines"),
        "repeated_word_ratio": ratio("n_repeat_words", "n_words")})


def passes(thresholds: Sequence[Threshold] = THRESHOLDS) -> Column:
    """One condition for a whole table of thresholds on measured columns."""
    verdict = F.lit(True)
    for t in thresholds:
        short = F.col("n_words") < t.from_words
        if t.least is not None:
            verdict &= short | (F.col(t.ratio) >= t.least)
        if t.most is not None:
            verdict &= short | (F.col(t.ratio) <= t.most)
    return verdict


def judge(docs: DataFrame, thresholds: Sequence[Threshold] = THRESHOLDS, id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """The measures of every text with ``kept``: whether it passes all
    ``thresholds``. Repeated rows each give a row, other columns are left
    out, and an empty table gives an empty one."""
    return measure(docs, id_column, text_column).withColumn("kept", passes(thresholds))

"""Document quality scoring with heuristic rules that vote or abstain, weighted by their estimated accuracy."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    to_struct_array,
    first_occurrence_indices_by_row,
    is_first_occurrence,
    parent_indices,
    rabin_karp,
    window_starts,
)
from forecourt.llm.documents import add_struct_fields
from forecourt.llm.label_model import LabelModel, fit_label_model
from forecourt.llm.texts import (
    ACCENT,
    DIGIT,
    LOWER,
    MARK,
    SPACE,
    UPPER,
    Characters,
    Words,
    decode_texts,
    make_text_udf,
)

SIGNALS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a run of three that the text has twice or more",
    "n_lines": "lines with a word",
    "n_echoes": "words that repeat the word before them",
    "n_letter_words": "words with a letter",
    "n_lower_words": "words that begin with a letter that is no capital",
    "n_letters": "letters and their accents",
    "n_capitals": "capital letters",
    "n_digits": "digits",
    "n_doubled_marks": "punctuation marks and symbols that repeat the character before them",
    "n_sentence_ends": "full stops, question marks and exclamation marks",
}
# Ratios are not meaningful below this word count, so all rules abstain.
_MIN_WORDS_TO_VOTE = 10


class Rule(NamedTuple):
    """A labeling function on `measure`, a SQL expression over the signals: 1 if low, -1 if high, else 0 (abstain)."""

    name: str
    measure: str
    good_up_to: float
    bad_from: float

    def vote(self) -> Column:
        metric = F.when(F.col("n_words") >= _MIN_WORDS_TO_VOTE, F.expr(self.measure))
        return (
            F.when(metric <= self.good_up_to, 1)
            .when(metric >= self.bad_from, -1)
            .otherwise(0)
        )


RULES = (
    Rule("symbols", "n_symbols / n_words", 0.05, 0.1),
    Rule("words without letters", "1 - n_letter_words / n_words", 0.15, 0.2),
    Rule("few letters", "1 - n_letters / word_chars", 0.15, 0.25),
    Rule("digits", "n_digits / word_chars", 0.15, 0.3),
    Rule("doubled marks", "n_doubled_marks / n_words", 0.05, 0.2),
    Rule("capitals", "try_divide(n_capitals, n_letters)", 0.15, 0.4),
    Rule("few plain words", "1 - n_lower_words / n_words", 0.4, 0.7),
    Rule("odd word length", "abs(word_chars / n_words - 6)", 3, 4),
    Rule("repeated lines", "n_dup_lines / n_lines", 0.2, 0.5),
    Rule("repeated phrases", "n_repeat_words / n_words", 0.25, 0.45),
    Rule("echoed words", "n_echoes / n_words", 0.05, 0.2),
    Rule("short lines", "n_lines / n_words", 0.15, 0.3),
    Rule("endless sentences", "n_words / (n_sentence_ends + 1)", 45, 150),
)


def _compute_word_signals(words: Words) -> dict[str, np.ndarray]:
    hashes = words.hashes()
    row_indices = parent_indices(words.sizes)
    starts, window_rows = window_starts(words.sizes, 3)
    first_indices = first_occurrence_indices_by_row(
        rabin_karp(hashes, starts, 3), window_rows
    )
    is_repeated = ~is_first_occurrence(first_indices)
    is_repeated[first_indices[is_repeated]] = True
    in_repeated_trigram = np.zeros(len(hashes), bool)
    in_repeated_trigram[starts[is_repeated, None] + np.arange(3)] = True
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in words.texts
    ]
    return {
        "n_words": words.sizes,
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_by_text]
        ),
        "n_repeat_words": np.bincount(
            row_indices[in_repeated_trigram], minlength=len(lines_by_text)
        ),
        "n_lines": np.array([len(lines) for lines in lines_by_text]),
        "n_echoes": np.bincount(
            row_indices[words.echoes(hashes)], minlength=len(lines_by_text)
        ),
    }


def _compute_character_signals(characters: Characters) -> dict[str, np.ndarray]:
    kinds = characters.kinds
    code_points = characters.points
    is_word_start = (kinds != SPACE) & (np.roll(kinds, 1) == SPACE)
    word_has_letter = is_word_start.copy()
    word_has_letter[is_word_start] = (
        np.maximum.reduceat(kinds, np.flatnonzero(is_word_start)) >= LOWER
    )
    masks = {
        "word_chars": kinds != SPACE,
        "n_symbols": characters.among("#*$%&|<>"),
        "n_letter_words": word_has_letter,
        "n_lower_words": is_word_start & (kinds == LOWER),
        "n_letters": kinds >= ACCENT,
        "n_capitals": kinds == UPPER,
        "n_digits": kinds == DIGIT,
        "n_doubled_marks": (kinds == MARK) & (code_points == np.roll(code_points, 1)),
        "n_sentence_ends": characters.among(".!?。।"),
    }
    return {name: characters.count(mask) for name, mask in masks.items()}


def _compute_signals(texts: pa.Array) -> pa.Array:
    signals = _compute_word_signals(Words(texts)) | _compute_character_signals(
        Characters(decode_texts(texts))
    )
    return to_struct_array(**{name: signals[name] for name in SIGNALS})


def measure_quality(docs: DataFrame) -> DataFrame:
    """Add the counts in `SIGNALS`, computed over the full text. All are 0 for null or empty text."""
    signals_udf = make_text_udf(
        _compute_signals, ", ".join(f"{name} bigint" for name in SIGNALS)
    )
    return add_struct_fields(docs, signals_udf("text"))


def evaluate_quality(
    signals_df: DataFrame,
    rules: Sequence[Rule] = RULES,
    model: LabelModel | None = None,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add `base_failed`, `quality_probability` and `kept` to the output of `measure_quality`.

    A document fails the base checks if it has fewer than `min_words` words or more than `max_repeat_percent`
    percent repeated words. Otherwise it is kept if the posterior probability that it is good, given the votes,
    is at least `min_probability`, so a single negative vote does not necessarily reject it. If no `model` is
    given, one is fitted on all rows.

    Null and empty texts fail the base checks and get the prior probability. Ids and other columns do not affect
    the result and pass through. Duplicate rows are each counted and get the same result. Empty input returns
    no rows.
    """
    votes = [rule.vote() for rule in rules]
    probability = (model or fit_label_model(signals_df, votes)).posterior(votes)
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < min_words) | is_repetitive
    scored_df = signals_df.withColumns(
        {"base_failed": base_failed, "quality_probability": probability}
    )
    return scored_df.withColumn(
        "kept", ~base_failed & (F.col("quality_probability") >= min_probability)
    )


def drop_low_quality_documents(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that pass `evaluate_quality` with the given `options`, with their columns unchanged."""
    wrapped_df = docs.select(F.struct("*").alias("document"), "text")
    return (
        evaluate_quality(measure_quality(wrapped_df), **options)
        .filter("kept")
        .select("document.*")
    )

"""Rule-based cleaning: remove non-prose lines, then reject documents that lose too much text.

Filtering lines first preserves good pages that merely contain a menu or a licence notice, and it gives a
simple document-level rule: reject a document that consists mostly of such lines. Everything runs as one
projection of built-in functions with no shuffle, so it also works on streaming DataFrames.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    exists,
    get,
    least,
    length,
    lit,
    lower,
    regexp_count,
    right,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from termtide.functions.terms import bind_once
from termtide.llm.columns import (
    has_word,
    split_lines,
    matched_length,
    null_to_empty,
    repeats_in,
    array_sum,
    unpack_row,
    with_struct_fields,
    split_words,
)

SYMBOLS = r"[#*$%&|<>]+"

# Common phrases in notices, licence lines and calls to action, in lowercase.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "alle rechte vorbehalten",
    "back to top",
    "click here",
    "cookie policy",
    "enable javascript",
    "follow us on",
    "licensed under",
    "lorem ipsum",
    "mit license",
    "our newsletter",
    "privacy policy",
    "skip to content",
    "terms of service",
    "terms of use",
    "todos los derechos reservados",
    "tous droits réservés",
    "uses cookies",
    "we use cookies",
    "©",
)

_SENTENCE_END = r"""[.!?…]["'”“’»)\]]*+(?:\s|$)|[:;]\s*+$|[。！？।؟]"""
_PUNCTUATION_NOISE = rf"{SYMBOLS}|[!?~=^]{{2,}}"
_MENU_SEPARATOR = r" [|•·›](?= |$)"
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality rules. Ratios are given as percentages."""

    max_noise_percent: int = 15
    max_menu_label_words: int = 3
    max_boilerplate_chars: int = 200
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_lost_percent: int = 50
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30

    def line_fault(self, line: Column) -> Column:
        """Return the first rule that a line violates, or null. Blank lines count as formatting and always pass."""
        return (
            when(~has_word(line), None)
            .when(self._is_navigation(line), "navigation")
            .when(self._is_boilerplate(line), "boilerplate")
            .when(self._is_badly_punctuated(line), "punctuation")
        )

    def _is_navigation(self, line: Column) -> Column:
        """Check whether a line consists of short labels between menu separators."""

        def has_short_labels(separator_count: Column) -> Column:
            label_word_count = size(split_words(line)) - separator_count
            return (separator_count > 0) & (
                label_word_count <= self.max_menu_label_words * (separator_count + 1)
            )

        return bind_once(regexp_count(line, lit(_MENU_SEPARATOR)), has_short_labels)

    def _is_boilerplate(self, line: Column) -> Column:
        """Check for a boilerplate phrase in a short line. A long paragraph may legitimately discuss a privacy policy."""
        phrases = lit(list(self.boilerplate_phrases)).cast("array<string>")
        has_phrase = bind_once(
            lower(line),
            lambda lowered: exists(phrases, lambda phrase: lowered.contains(phrase)),
        )
        return (length(line) <= self.max_boilerplate_chars) & has_phrase

    def _is_badly_punctuated(self, line: Column) -> Column:
        """Check whether a line has no sentence terminator in its second half, or has too many symbols.

        Requiring a terminator at the very end would drop a whole paragraph for one trailing footnote or address.
        """
        ends_sentence = right(line, shiftright(length(line), 1) + 2).rlike(
            _SENTENCE_END
        )
        is_noisy = 100.0 * matched_length(line, _PUNCTUATION_NOISE) > float(
            self.max_noise_percent
        ) * length(line)
        return ~ends_sentence | is_noisy


def evaluate_documents(
    documents: DataFrame, rules: QualityRules = QualityRules(), *, text: str = "text"
) -> DataFrame:
    """Add text metrics, ``clean_text`` and a ``kept`` flag to every row.

    The metrics describe the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``. ``base_failed`` flags a text that is too short or too repetitive regardless of cleaning.
    ``removed_lines`` lists each removed line's zero-based number, the rule it violated and its length, and
    ``reason`` says why a document was rejected.

    A null text is treated as empty and rejected as too short. Long texts are not truncated. Rows are evaluated
    independently, so duplicate rows get the same result, and no other column affects it.
    """

    def apply_document_rules(metrics: Column) -> Column:
        is_too_short = metrics["n_words"] < rules.min_words
        is_repetitive = (
            100 * metrics["n_repeat_words"]
            > rules.max_repeat_percent * metrics["n_words"]
        )
        removed_chars = array_sum(metrics["cleaned"]["removed_lines"]["length"])
        exceeds_loss_limit = (
            100 * removed_chars > rules.max_lost_percent * metrics["cleaned"]["length"]
        )
        reason = (
            when(is_too_short, "too_short")
            .when(is_repetitive, "repetitive")
            .when(exceeds_loss_limit, "lost_text")
        )
        return struct(
            *(metrics[name].alias(name) for name in _METRIC_COLUMNS),
            (is_too_short | is_repetitive).alias("base_failed"),
            reason.isNull().alias("kept"),
            reason.alias("reason"),
            metrics["cleaned"]["removed_lines"].alias("removed_lines"),
            metrics["cleaned"]["text"].alias("clean_text"),
        )

    return with_struct_fields(
        documents,
        bind_once(
            _compute_text_metrics(null_to_empty(text), rules), apply_document_rules
        ),
    )


def clean_documents(
    documents: DataFrame, rules: QualityRules = QualityRules(), *, text: str = "text"
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as kept, with their original columns and cleaned text."""
    evaluated = evaluate_documents(
        documents.select(struct("*").alias("row"), col(text).alias("text")), rules
    )
    return unpack_row(evaluated.filter("kept"), **{text: col("clean_text")})


def repeated_word_count(words: Column, width: int) -> Column:
    """Count the words covered by an n-gram of ``width`` words that occurs at least twice.

    Hashing every other word of each n-gram rules out most texts cheaply. Full n-grams are built only for the rest.
    """
    starts = sequence(lit(0), size(words) - width)
    partial_hashes = transform(
        starts,
        lambda start: xxhash64(
            *(words[start + offset] for offset in range(0, width, 2))
        ),
    )

    def build_ngram(start: Column) -> Column:
        ngram = concat_ws(" ", *(words[start + offset] for offset in range(width)))
        return struct(ngram.alias("window"), start.alias("start"))

    repeated_starts = sort_array(
        bind_once(sort_array(transform(starts, build_ngram)), _adjacent_duplicates)[
            "start"
        ]
    )
    covered_count = bind_once(
        repeated_starts, lambda sorted_starts: _union_length(sorted_starts, width)
    )
    return (
        when(size(words) <= width, 0)
        .when(bind_once(partial_hashes, repeats_in) == 0, 0)
        .otherwise(covered_count)
    )


def _compute_text_metrics(text: Column, rules: QualityRules) -> Column:
    def build_metrics(words: Column) -> Column:
        values = (
            size(words),
            length(array_join(words, "")),
            matched_length(text, SYMBOLS),
            bind_once(F.filter(split_lines(text), has_word), repeats_in),
            repeated_word_count(words, rules.repeat_window),
        )
        counts = (
            value.cast("bigint").alias(name)
            for name, value in zip(_METRIC_COLUMNS, values)
        )
        return struct(*counts, _clean_lines(text, rules).alias("cleaned"))

    return bind_once(split_words(text), build_metrics)


def _clean_lines(text: Column, rules: QualityRules) -> Column:
    def evaluate_line(line: Column, index: Column) -> Column:
        violation = rules.line_fault(line).alias("fault")
        return struct(
            index.alias("number"),
            violation,
            length(line).alias("length"),
            line.alias("line"),
        )

    def build_result(lines: Column) -> Column:
        passed = F.filter(lines, lambda line: line["fault"].isNull())
        failed = F.filter(lines, lambda line: line["fault"].isNotNull())
        return struct(
            array_join(passed["line"], "\n").alias("text"),
            transform(failed, lambda line: line.dropFields("line")).alias(
                "removed_lines"
            ),
            array_sum(lines["length"]).alias("length"),
        )

    return bind_once(transform(split_lines(text), evaluate_line), build_result)


def _adjacent_duplicates(ordered: Column) -> Column:
    def is_duplicate(entry: Column, index: Column) -> Column:
        previous_ngram = get(ordered, index - 1)["window"]
        next_ngram = get(ordered, index + 1)["window"]
        return entry["window"].eqNullSafe(previous_ngram) | entry["window"].eqNullSafe(
            next_ngram
        )

    return F.filter(ordered, is_duplicate)


def _union_length(starts: Column, width: int) -> Column:
    """Count the positions covered by n-grams with ascending ``starts``, clipping each where the next one begins."""
    return array_sum(
        transform(
            starts,
            lambda start, index: least(get(starts, index + 1) - start, lit(width)),
        )
    )

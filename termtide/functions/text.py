"""Column expressions for UTF-8 decoding and tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    regexp_like,
    substring,
    transform,
)

# A token is a URL, an e-mail address or a run of letters, digits and underscores, matched in that order.
# URLs, addresses and mixed runs are single tokens so that the alphabetic filter drops them entirely.
_URL = r"https?://[^\x20\t\r\n]+"
_EMAIL = r"[\p{L}\p{N}_.+-]+@[\p{L}\p{N}.-]+"
_WORD_CHARS = r"[\p{L}\p{N}_]+"
TOKEN_PATTERN = f"{_URL}|{_EMAIL}|{_WORD_CHARS}"

# If the e-mail pattern fails at the start of a run of characters, it can't match later in that run.
# Skipping those positions yields the same tokens and avoids quadratic time on long lines of dots or dashes.
_EMAIL_START = r"(?:(?<![\p{L}\p{N}_.+-])|\G(?=[_+]))"
_TOKENS = f"{_URL}|{_EMAIL_START}{_EMAIL}|{_WORD_CHARS}"

# A word is a token of letters only. Most are followed by a space, so that case is tried first as a fast path.
_WORD = rf"\p{{L}}++(?=\x20)|(?!{_URL}|{_EMAIL_START}{_EMAIL})\p{{L}}++(?![\p{{N}}_])"
_WORDS_AMONG_TOKENS = rf"({_WORD})\x20?|{_TOKENS}"


def decode_utf8(body: Column) -> Column:
    """Decode bytes as UTF-8, replacing each malformed sequence with U+FFFD and leaving the rest unchanged."""
    return make_valid_utf8(body.cast("string"))


def truncate_text(body: Column, max_chars: int) -> Column:
    """Return the first ``max_chars`` code points of ``body`` as UTF-8 bytes. May truncate mid-word."""
    return substring(decode_utf8(body), 1, max_chars).cast("binary")


def tokens(text: Column | str) -> Column:
    """Extract the text's tokens in order, without normalization."""
    return regexp_extract_all(text, lit(_TOKENS), 0)


def is_alphabetic(token: Column | str) -> Column:
    """Return whether the token consists of Unicode letters only."""
    return regexp_like(token, lit(r"\A\p{L}+\z"))


def words(text: Column | str) -> Column:
    """Extract the text's alphabetic tokens in a single pass, lowercased and in order."""
    captured = regexp_extract_all(text, lit(_WORDS_AMONG_TOKENS), 1)
    return transform(array_remove(captured, ""), lambda word: lower(word))

"""Column expressions that prepare corpus text for reviewers.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; no Python touches a row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts, which is what the review
# screen collapses: tab, newline, vertical tab, form feed, carriage return,
# the four information separators U+001C..U+001F, space, U+0085, no-break
# space, U+1680, U+2000..U+200A, line and paragraph separators, U+202F,
# U+205F and U+3000.  The zero-width space U+200B is not white space.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)

# Escapes for showing text literally in a page; ampersand must go first.
HTML_ESCAPES = [
    ("&", "&amp;"),
    ("<", "&lt;"),
    (">", "&gt;"),
    ('"', "&quot;"),
    ("'", "&#x27;"),
]

DEFAULT_HIGHLIGHT_COLOR = "#ece800"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Missing text becomes '', each white-space run one space, ends trimmed."""
    collapsed = F.regexp_replace(F.coalesce(_col(c), F.lit("")), WHITESPACE_CLASS + "+", " ")
    # After collapsing, the only white space left at the ends is a plain
    # space, which is exactly what Spark's trim removes.
    return F.trim(collapsed)


def is_blank_text(c: str | Column) -> Column:
    """True when text is null, empty or only white space."""
    return F.coalesce(~_col(c).rlike("[^" + WHITESPACE_CLASS[1:]), F.lit(True))


def escape_html(c: str | Column) -> Column:
    """Escape & < > " ' so text shows literally inside a web page; null stays null."""
    out = _col(c)
    for raw, escaped in HTML_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    return out


def normalize_words(words: Iterable[str] | str | None) -> list[str]:
    """Split a comma list (or clean a list), trim each word and drop blanks."""
    if words is None:
        return []
    items = words.split(",") if isinstance(words, str) else list(words)
    return [w.strip() for w in items if w and w.strip()]


def _regex_literal(word: str) -> str:
    # Backslash-escape every ASCII character that is not a letter or digit;
    # Java regex treats an escaped non-letter as itself.
    return "".join(
        "\\" + ch if ord(ch) < 128 and not ch.isalnum() else ch for ch in word
    )


def keyword_pattern(words: Iterable[str]) -> str | None:
    """A case-insensitive alternation that tries words in the listed order."""
    words = normalize_words(words)
    if not words:
        return None
    return "(?iu)(?:" + "|".join(_regex_literal(w) for w in words) + ")"


def highlight_keywords(
    c: str | Column, words: Iterable[str], color: str = DEFAULT_HIGHLIGHT_COLOR
) -> Column:
    """Wrap each case-insensitive literal match in a colored bold span.

    Matches run left to right without overlap and, at one position, the
    earliest listed word wins (regex alternation order), so `shot` before
    `shotgun` highlights only `Shot` in `Shotgun`.  No words, no change.
    """
    pattern = keyword_pattern(words)
    if pattern is None:
        return _col(c)
    safe_color = color.replace("\\", "\\\\").replace("$", "\\$")
    replacement = f'<span style="color: {safe_color}; font-weight: bold;">$0</span>'
    return F.regexp_replace(_col(c), pattern, replacement)


def render_review_text(
    c: str | Column,
    words: Iterable[str],
    color: str = DEFAULT_HIGHLIGHT_COLOR,
    escape: bool = True,
) -> Column:
    """Clean, optionally escape, then highlight: the text a reviewer sees.

    Highlighting runs on the escaped text, so a word can match inside an
    entity such as `&amp;` and `R&D` cannot match once escaped.
    """
    out = clean_text(c)
    if escape:
        out = escape_html(out)
    return highlight_keywords(out, words, color)

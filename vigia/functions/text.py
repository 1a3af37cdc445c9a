"""Text expressions: tokens, hashtags, mentions, lexicon rules and n-grams.

All of these are native column expressions (split, regexp, higher-order array
functions), so they run inside the JVM with no Python in the hot path.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigia.schemas import LEXICON

# Words for the whole-word lexicon rule: maximal runs of Unicode letters,
# marks, digits and underscore.
UNICODE_WORD = r"[\p{L}\p{M}\p{N}_]+"
# Words for n-grams: maximal runs of ASCII letters, digits and underscore.
ASCII_WORD = r"[A-Za-z0-9_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Split on the single space character only (tabs and line breaks stay inside tokens)."""
    return F.split(_col(text), " ")


def hashtags(text: Column | str) -> Column:
    """Tokens starting with '#': case and punctuation kept, a bare '#' included."""
    return F.filter(tokens(text), lambda t: t.startswith("#"))


def mention_handles(text: Column | str) -> Column:
    """Tokens starting with '@', lower-cased with every ':' removed."""
    return F.transform(
        F.filter(tokens(text), lambda t: t.startswith("@")),
        lambda t: F.translate(F.lower(t), ":", ""),
    )


def handle_of(screen_name: Column | str) -> Column:
    """The lookup handle of a screen name: '@' plus its lower-case form."""
    return F.concat(F.lit("@"), F.lower(_col(screen_name)))


def lexicon_array(terms: Iterable[str] = LEXICON) -> Column:
    return F.array(*[F.lit(t) for t in terms])


def matches_lexicon(text: Column | str, terms: Iterable[str] = LEXICON) -> Column:
    """Token rule: some space-separated token of the lower-cased text equals an entry.

    Multi-word entries can never equal a single token, and 'estupro!' is not
    'estupro'. Null text gives null, which a filter treats as no match.
    """
    return F.arrays_overlap(tokens(F.lower(_col(text))), lexicon_array(terms))


def padded_words(text: Column | str, word: str = UNICODE_WORD) -> Column:
    """The words of the lower-cased text joined by single spaces, with a space at each end.

    Every run of non-word characters collapses to one space, which is the
    same as extracting the words and joining them, in one regex pass.
    """
    non_word = "[^" + word[1:-2] + "]+"
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(_col(text)), non_word, " "), F.lit(" "))


def lexicon_phrases_in(padded: Column | str, terms: Iterable[str] = LEXICON) -> Column:
    """Whole-word rule over :func:`padded_words`: the entries whose words occur consecutively.

    Returns the occurring entries, distinct and sorted by code point; an empty
    array when none occurs. 'estupro!', '#estupro' and a phrase separated by
    two spaces match; 'estupros' does not. Pass a column that already holds
    the padded words, so the regex runs once per row and not once per entry.
    """
    p = _col(padded)
    found = [F.when(F.contains(p, F.lit(f" {t} ")), F.lit(t)) for t in terms]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*found))))


def word_list(text: Column | str, word: str = ASCII_WORD) -> Column:
    """The words of the lower-cased text, in order."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(word), 0)


def word_ngrams(words: Column | str, longer_than: int = 0, most_words: int = 2) -> Column:
    """Distinct terms of a word list: each run of one to ``most_words`` words, joined by one space.

    Use :func:`word_list` (ASCII words of the lower-cased text, so 'assédio'
    gives 'ass' and 'dio') in an earlier projection. Terms of at most
    ``longer_than`` characters are dropped inside the array, before any row
    is generated for them.
    """
    w = _col(words)
    runs = [w]
    for n in range(1, most_words):
        following = F.slice(w, n + 1, F.greatest(F.size(w) - n, F.lit(0)))
        runs.append(F.zip_with(runs[-1], following, lambda a, b: F.concat(a, F.lit(" "), b)))
    terms = F.concat(*runs)
    keep = (lambda t: t.isNotNull() & (F.length(t) > longer_than)) if longer_than > 0 else (lambda t: t.isNotNull())
    return F.array_distinct(F.filter(terms, keep))
